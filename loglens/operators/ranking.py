"""Rankings that stay distributed.

- :func:`top_n_per_group` numbers rows inside each group and keeps the first
  n. Spark plans the ``row_number() <= n`` filter as a ``WindowGroupLimit``
  that also runs before the shuffle, so a hot group sends only n rows per
  input partition.
- :func:`rank_by_histogram` and :func:`dense_rank_by_histogram` give the
  global ``rank()`` / ``dense_rank()`` of a count column without an
  unpartitioned window (which moves every row into one task). They count
  rows per distinct value and rank that histogram instead; counts summing to
  T have fewer than sqrt(2T) distinct values, so the histogram is small. It
  is joined back without a hint: adaptive execution broadcasts it once its
  measured size is known to be small.
- :func:`global_position` numbers all rows 1..N in a total order: a range
  partitioned sort, materialized with ``checkpoint()`` so partition contents
  are fixed, then per-partition offsets added to each row's index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.workspace import ensure_checkpoint_dir


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows numbered 1..n within each group by ``order``; later rows are dropped."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n)


def rank_by_histogram(df: DataFrame, metric: str, rank_col: str, among: DataFrame | None = None) -> DataFrame:
    """Add ``rank() OVER (ORDER BY metric DESC)``: 1 + rows with a larger value.

    ``among`` holds the rows to rank against when ``df`` is a selection of them.
    """
    hist = (df if among is None else among).groupBy(metric).agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.orderBy(F.col(metric).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        metric, (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return df.join(ranks, metric)


def dense_rank_by_histogram(df: DataFrame, metric: str, rank_col: str) -> DataFrame:
    """Add ``dense_rank() OVER (ORDER BY metric DESC)``: 1 + distinct larger values."""
    values = df.select(metric).distinct()
    ranks = values.select(
        metric, F.dense_rank().over(Window.orderBy(F.col(metric).desc())).cast("int").alias(rank_col)
    )
    return df.join(ranks, metric)


def global_position(
    df: DataFrame, order: list[Column], pos_col: str = "pos", pos_type: str = "bigint"
) -> DataFrame:
    """Number every row 1..N in ``order`` (which should be total), sorted by position.

    Needs a checkpoint directory (``spark.checkpoint.dir``); the sorted rows are
    written there once so that both passes see the same partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # A unique last key lets the range partitioner split runs of equal rows,
    # so one very common row cannot land whole in one sort task.
    unique = df.withColumn("__tie", F.monotonically_increasing_id())
    ordered = unique.orderBy(*order, F.col("__tie")).drop("__tie").checkpoint(eager=True)
    indexed = ordered.withColumn("__part", F.spark_partition_id()).withColumn(
        "__row", F.monotonically_increasing_id()
    )
    sizes = indexed.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    in_part = F.col("__row") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    numbered = indexed.join(F.broadcast(offsets), "__part").withColumn(
        pos_col, (F.col("__offset") + in_part + 1).cast(pos_type)
    )
    return numbered.drop("__part", "__row", "__offset").sortWithinPartitions(pos_col)
