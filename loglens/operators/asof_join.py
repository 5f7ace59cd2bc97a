"""As-of join: each row with the latest event at or before its own time.

An event holds from its own time until just before the next one, so the join is a lookup of points
in disjoint ranges. The next event's time is found within slices of time and, for the last event of
a slice, in a table with one row per slice; no window ever orders all events in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.range_join import MAX_BROADCAST_ROWS, plan_from_stats, range_join, range_stats
from loglens.workspace import new_folder

# Copies of an event's range on average, one for each bucket of time that it touches. Each row is
# compared with all ranges of its bucket, and at this bound those are few as well.
MAX_COPIES = 2.0


def holding_ranges(events: DataFrame, event_time: str, order: list[str], slice_seconds: int = 60) -> DataFrame:
    """``__from, __to, __event``: the microseconds during which each event is the latest, the newest for one only."""
    event = F.max_by(F.struct(*events.columns), F.struct(*order))
    moments = events.where(F.col(event_time).isNotNull()).groupBy(F.unix_micros(event_time).alias("__from")).agg(event.alias("__event"))
    moments = moments.withColumn("__slice", F.floor(F.col("__from") / (slice_seconds * 1_000_000)))
    firsts = moments.groupBy("__slice").agg(F.min("__from").alias("__first"))
    firsts = firsts.select("__slice", F.lead("__first").over(Window.orderBy("__slice")).alias("__later"))
    following = F.lead("__from").over(Window.partitionBy("__slice").orderBy("__from"))
    ranges = moments.withColumn("__following", following).join(firsts, "__slice")
    return ranges.select("__from", F.coalesce(F.coalesce("__following", "__later") - 1, "__from").alias("__to"), "__event")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def asof_join(
    rows: DataFrame, time: str, events: DataFrame, event_time: str, order: list[str], max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """``rows`` with the columns of ``events`` from the event of largest ``event_time`` up to ``time``.

    Among events of one time the one with the greatest ``order`` columns is taken, NULL being the
    least. Rows without an earlier event, or without a time, are kept with NULLs; events without a
    time are not used. Times are timestamps and compared in full. The events are written once to the
    shared folder and measured, which decides whether the rows stay where they are or are shuffled;
    rows to be shuffled are written there once too, so that whatever made them runs only once.
    """
    ranges = _stored(holding_ranges(events, event_time, order), "events_by_time")
    measured = ranges.agg(F.max("__from").alias("newest"), *range_stats("__from", "__to")).first().asDict()
    plan = plan_from_stats(measured, max_expansion=MAX_COPIES, max_broadcast_rows=max_broadcast_rows)
    if not plan.broadcast:
        # A shuffled join reads the rows twice, first only their times to find crowded moments.
        rows = _stored(rows, "rows_to_join")
    # From the newest event on, every row is looked up at that event's own moment.
    point = F.least(F.unix_micros(time), F.lit(measured["newest"]).cast("long"))
    point = F.when(F.col(time).isNotNull(), point)
    joined = range_join(rows.withColumn("__time", point), "__time", ranges, "__from", "__to", "left", plan)
    return joined.select(*rows.columns, "__event.*")
