"""As-of joins and changes between rule tables on small rows made up for each case."""

import importlib
import random

import pytest
from pyspark.sql import functions as F

from loglens.operators.asof_join import asof_join
from loglens.plans.rule_changes import changed_ranges


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_asof_join_takes_the_latest_event_whether_or_not_events_are_broadcast(spark, broadcast_rows):
    draw = random.Random(3)
    # Microseconds close together, pauses of days, several events of one moment, and copies.
    times = [draw.choice([10**15, 10**15 + 10**12]) + draw.randrange(50) * draw.choice([1, 10**8]) for _ in range(80)]
    events = [(t, draw.choice(["a", "b", None]), draw.randrange(3)) for t in times] + [(None, "z", 9)]
    events += events[:5]
    asked = [*(t + draw.randrange(-2, 3) for t in times), 0, 2 * 10**15, None] * 2
    rows = spark.createDataFrame([(t,) for t in asked], "t long").withColumn("time", F.timestamp_micros("t"))
    table = spark.createDataFrame(events, "e long, name string, n int").withColumn("at", F.timestamp_micros("e"))
    got = asof_join(rows, "time", table, "at", ["name", "n"], max_broadcast_rows=broadcast_rows).drop("time", "at")

    def expected(t):
        before = [e for e in events if t is not None and e[0] is not None and e[0] <= t]
        return max(before, key=lambda e: (e[0], e[1] or "", e[2])) if before else (None, None, None)

    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((t, *expected(t)) for t in asked), key=repr)
    assert asof_join(rows, "time", table.limit(0), "at", ["n"]).where("at IS NULL").count() == len(asked)


def test_rows_of_a_shuffled_asof_join_are_computed_once(spark, tmp_path):
    spark.range(20).select(F.timestamp_seconds("id").alias("time")).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    events = spark.range(0, 20, 5).select(F.timestamp_seconds("id").alias("at"), "id")
    shuffled = asof_join(rows, "time", events, "at", ["id"], max_broadcast_rows=0)
    assert not set(shuffled.inputFiles()) & set(rows.inputFiles())
    assert shuffled.where("id = unix_seconds(time) - unix_seconds(time) % 5").count() == 20
    # Rows that stay where they are need no copy.
    assert set(asof_join(rows, "time", events, "at", ["id"]).inputFiles()) >= set(rows.inputFiles())


def test_an_asof_join_copies_few_events(spark, monkeypatch):
    plans = []
    module = importlib.import_module("loglens.operators.asof_join")
    join = module.range_join
    monkeypatch.setattr(module, "range_join", lambda *args: plans.append(args[-1]) or join(*args))
    events = spark.range(2000).select(F.timestamp_millis(F.col("id") * 1940).alias("at"), "id")
    got = asof_join(events.select(F.col("at").alias("time")), "time", events, "at", ["id"])
    assert got.where("time = at").count() == 2000
    assert plans[0].expanded_rows <= 2 * plans[0].intervals


def rules(spark, *ranges):
    return spark.createDataFrame([(f"x|x|{low}|{high}|x|x|{region}",) for low, high, region in ranges] + [("#",), (None,)], "line string")


def test_changes_are_the_longest_runs_within_and_across_blocks(spark):
    far = 1 << 20
    old = rules(spark, (0, far, "a"), (far + 1, far + 9, ""), (far + 20, far + 29, "b"), ((1 << 32) - 2, (1 << 32) - 1, "end"))
    new = rules(spark, (5, 9, "a"), (10, far, "c"), (far + 1, far + 4, "c"), (far + 20, far + 22, "b"), (far + 23, far + 29, "b"))
    got = sorted(map(tuple, changed_ranges(old, new).collect()))
    assert got == [
        (0, 4, "a", None), (10, far, "a", "c"), (far + 1, far + 4, "", "c"), (far + 5, far + 9, "", None),
        ((1 << 32) - 2, (1 << 32) - 1, "end", None),
    ]
    assert changed_ranges(old, old).count() == 0 and changed_ranges(rules(spark), rules(spark)).count() == 0


def test_overlapping_rules_of_a_version_are_refused(spark):
    with pytest.raises(ValueError, match="overlapping"):
        changed_ranges(rules(spark, (0, 9, "a")), rules(spark, (0, 5, "a"), (5, 9, "b")))
