"""What changed between two versions of the IPv4 rule table.

Both versions are laid over each other along the address line, where only the starts and ends of
rules matter. The line is cut into blocks of 65,536 addresses, which are swept side by side; what
holds at the start of a block comes from a table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.plans.access import load_rules

# There are 65,536 such blocks, so a window over one row for each fits any task.
BLOCK_BITS = 16


def _edges(rules: DataFrame, version: str) -> DataFrame:
    """``at, <version>``: from address ``at`` on, the version's region is the one in the struct, NULL for none."""
    start = rules.select(F.col("start_num").alias("at"), "region", F.lit(1).alias("opens"))
    end = rules.select((F.col("end_num") + 1).alias("at"), F.lit(None).cast("string").alias("region"), F.lit(0).alias("opens"))
    # Where one rule follows another directly, the start of the second counts.
    return start.unionByName(end).groupBy("at").agg(F.max_by(F.struct("region"), "opens").alias(version))


def changed_ranges(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """The longest runs of addresses with one old and one new region that differ.

    Columns: ``start_num``, ``end_num`` (both inside), ``old_region``, ``new_region``. A region is
    NULL where no rule covers the addresses, which differs from an empty name. Malformed lines are
    skipped and repeated ones count once. Fails with ``ValueError`` when distinct rules of one
    version overlap. Versions that give every address the same region have no rows.
    """
    versions = ["old", "new"]
    old, new = (_edges(load_rules(lines).rules, version) for lines, version in zip((old_lines, new_lines), versions))
    edges = old.join(new, "at", "full").withColumn("block", F.shiftright("at", BLOCK_BITS))

    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    nowhere = F.struct(F.lit(None).cast("string").alias("region"))
    leaving = edges.groupBy("block").agg(*(F.max_by(v, F.when(F.col(v).isNotNull(), F.col("at"))).alias(v) for v in versions))
    entering = [F.coalesce(F.last(v, ignorenulls=True).over(earlier), nowhere).alias(v) for v in versions]
    blocks = leaving.select("block", F.struct(*entering).alias("entering"))

    by_address = Window.partitionBy("block").orderBy("at")
    holding = [F.coalesce(F.last(v, ignorenulls=True).over(by_address), f"entering.{v}").alias(v) for v in versions]
    swept = edges.join(blocks, "block").select("block", "at", F.struct(*holding).alias("here"), "entering")
    swept = swept.withColumn("before", F.coalesce(F.lag("here").over(by_address), "entering"))
    turns = swept.where(F.col("here") != F.col("before")).select(
        "block", "at", F.col("here.old.region").alias("old_region"), F.col("here.new.region").alias("new_region")
    )

    firsts = turns.groupBy("block").agg(F.min("at").alias("first"))
    firsts = firsts.select("block", F.lead("first").over(Window.orderBy("block")).alias("later"))
    end = F.coalesce(F.lead("at").over(by_address), "later") - 1
    runs = turns.join(firsts, "block").withColumn("end_num", end).where(~F.col("old_region").eqNullSafe(F.col("new_region")))
    return runs.select(F.col("at").alias("start_num"), "end_num", "old_region", "new_region")
