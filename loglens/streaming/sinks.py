"""Micro-batch sinks that survive restarts.

A restarted query replays the batch that was running when it stopped, so
every sink here writes batch ``N`` into its own folder ``<path>/batch_id=N``
with overwrite: a replay replaces that batch's earlier output instead of
adding to it. Reading ``<path>`` back gives a ``batch_id`` column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Default micro-batch trigger: one batch every five seconds of processing time.
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def batch_folder(path: str, batch_id: int) -> str:
    """Folder of one batch's output."""
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to its own folder, replacing a replayed batch's output."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(path, batch_id))


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing ``transform(batch)`` per batch folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        write_batch(out, path, batch_id, fmt)

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batch outputs under ``path``, with ``batch_id`` as BIGINT."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def latest_batch(spark: SparkSession, path: str) -> int:
    """Number of the last batch written under ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    return max(int(name.partition("=")[2]) for name in names if name.startswith("batch_id="))


def read_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The output of the last batch only (for sinks that re-emit full totals), even if it has no rows."""
    return spark.read.parquet(batch_folder(path, latest_batch(spark, path)))


def read_latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """For sinks that emit only updated keys: each key's row from its latest batch."""
    batches = read_batches(spark, path)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    latest = batches.withColumn("__n", F.row_number().over(w)).where("__n = 1")
    return latest.drop("__n", "batch_id")


def table_updater(path: str, key: str, live: Column):
    """A ``foreachBatch`` function that keeps a table with one row per ``key`` under ``path``.

    Each batch's changes replace the rows of their keys; rows that are not ``live`` are left
    out. The new table goes to the batch's own folder, made from the one before it, so a
    replayed batch gives the same table again. Read it with :func:`read_latest_batch`.
    """

    def update(changes: DataFrame, batch_id: int) -> None:
        rows = changes.withColumn("__batch", F.lit(batch_id))
        if batch_id > 0:
            table = changes.sparkSession.read.schema(changes.schema).parquet(batch_folder(path, batch_id - 1))
            rows = rows.unionByName(table.withColumn("__batch", F.lit(batch_id - 1)))
        newest = rows.groupBy(key).agg(F.max_by(F.struct(*changes.columns), "__batch").alias("row"))
        write_batch(newest.select("row.*").where(live), path, batch_id)

    return update


def run_until_caught_up(query) -> None:
    """Let a query with a periodic trigger process everything present, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_to_end(query) -> None:
    """Wait for a query started with an ``availableNow`` trigger and surface its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
