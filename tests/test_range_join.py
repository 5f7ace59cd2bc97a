"""Bucketed range join and lookup against brute force, on rows built here."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.operators import overlapping_ranges, plan_ranges, range_join, range_lookup
from loglens.operators.range_join import RangePlan, assert_disjoint

RULE_SCHEMA = "lo bigint, hi bigint, label string"


def rules_df(spark, rules):
    return spark.createDataFrame(rules, RULE_SCHEMA)


def points_df(spark, points):
    return spark.createDataFrame([(i, p) for i, p in enumerate(points)], "pid int, p bigint")


def brute_join(points, rules):
    return sorted(
        (i, p, lo, hi, label)
        for i, p in enumerate(points)
        for lo, hi, label in rules
        if p is not None and lo <= p <= hi
    )


interval = st.tuples(st.integers(0, 5000), st.integers(0, 3000)).map(lambda t: (t[0], t[0] + t[1]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    intervals=st.lists(interval, min_size=0, max_size=12),
    points=st.lists(st.one_of(st.none(), st.integers(0, 9000)), min_size=0, max_size=25),
    shift=st.sampled_from([None, 4, 8, 12]),
)
def test_range_join_equals_brute_force(spark, intervals, points, shift):
    rules = [(lo, hi, f"r{i}") for i, (lo, hi) in enumerate(intervals)]
    plan = plan_ranges(rules_df(spark, rules), "lo", "hi", shift=shift)
    joined = range_join(points_df(spark, points), "p", rules_df(spark, rules), "lo", "hi", "inner", plan)
    got = sorted(tuple(r) for r in joined.select("pid", "p", "lo", "hi", "label").collect())
    assert got == brute_join(points, rules)


def test_bounds_gaps_nulls_and_bucket_edges(spark):
    rules = [(0, 10, "a"), (20, 30, "b"), (65530, 65545, "edge")]
    points = [0, 10, 11, 20, 30, 31, None, 65535, 65536, 65545]
    plan = RangePlan(shift=16, intervals=3, expanded_rows=4, broadcast=True)
    df = range_lookup(points_df(spark, points), "p", rules_df(spark, rules), "lo", "hi", "label", "none", plan=plan)
    got = [r.region for r in df.orderBy("pid").collect()]
    assert got == ["a", "a", "none", "b", "b", "none", "none", "edge", "edge", "edge"]


def test_lookup_without_rules_gives_default(spark):
    df = range_lookup(points_df(spark, [1, None]), "p", rules_df(spark, []), "lo", "hi", "label", "none")
    assert [r.region for r in df.collect()] == ["none", "none"]


def test_reversed_intervals_are_ignored(spark):
    joined = range_join(points_df(spark, [5]), "p", rules_df(spark, [(10, 0, "bad")]), "lo", "hi")
    assert joined.count() == 0


def test_overlapping_rules_are_listed_once_per_pair(spark):
    rules = [(0, 10, "a"), (5, 20, "b"), (5, 20, "b"), (21, 30, "c"), (30, 30, "d"), (100, 200, "e")]
    got = sorted(tuple(r) for r in overlapping_ranges(rules_df(spark, rules), "lo", "hi", "label").collect())
    assert got == [(0, 10, "a", 5, 20, "b"), (21, 30, "c", 30, 30, "d")]


def test_lookup_rejects_overlapping_rules(spark):
    rules = rules_df(spark, [(0, 10, "a"), (5, 20, "b")])
    with pytest.raises(ValueError, match="overlapping"):
        assert_disjoint(rules, "lo", "hi", "label")
    range_join_rows = range_join(points_df(spark, [7]), "p", rules, "lo", "hi").count()
    assert range_join_rows == 2


def test_identical_rules_do_not_count_as_overlap(spark):
    rules = rules_df(spark, [(0, 10, "a"), (0, 10, "a")])
    assert_disjoint(rules, "lo", "hi", "label")
    df = range_lookup(points_df(spark, [3]), "p", rules, "lo", "hi", "label", "none")
    assert [r.region for r in df.collect()] == ["a"]


def test_plan_is_a_hash_join_not_a_nested_loop(spark):
    rules = rules_df(spark, [(0, 10, "a"), (20, 30, "b")])
    joined = range_join(points_df(spark, [1, 25]), "p", rules, "lo", "hi", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_large_interval_tables_are_not_broadcast(spark):
    rules = rules_df(spark, [(0, 10, "a"), (20, 30, "b")])
    plan = plan_ranges(rules, "lo", "hi", max_broadcast_rows=1)
    assert not plan.broadcast
    joined = range_join(points_df(spark, [1, 25, 15]), "p", rules, "lo", "hi", "left", plan)
    assert sorted((r.pid, r.label) for r in joined.collect()) == [(0, "a"), (1, "b"), (2, None)]


def test_sql_range_function_matches_lookup_and_checks_its_input(spark):
    from loglens.operators.range_function import register_range_function

    rules = rules_df(spark, [(20, 30, "b"), (0, 10, "a"), (0, 10, "a"), (40, 40, "c")])
    register_range_function(spark, "test_region_of", rules, "lo", "hi", "label", "none")
    points_df(spark, [0, 10, 11, 25, 40, 41, None]).createOrReplaceTempView("test_points")
    got = [r.r for r in spark.sql("SELECT test_region_of(p) AS r FROM test_points ORDER BY pid").collect()]
    assert got == ["a", "a", "none", "b", "c", "none", "none"]
    with pytest.raises(ValueError, match="overlapping"):
        register_range_function(spark, "bad", rules_df(spark, [(0, 10, "a"), (5, 6, "b")]), "lo", "hi", "label", "x")
    hits = spark.sql("SELECT r, count(*) AS n FROM (SELECT test_region_of(p) AS r FROM test_points) GROUP BY r")
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan


def test_only_crowded_buckets_copy_their_intervals(spark):
    from loglens.operators.range_join import expand_ranges, split_buckets

    rules = spark.createDataFrame([(i * 256, i * 256 + 255, str(i)) for i in range(50)], "lo bigint, hi bigint, label string")
    points = spark.createDataFrame([(5, i) for i in range(40)] + [(i * 256, i) for i in range(50)] + [(None, 0)], "p bigint, n int")
    keyed = points.withColumn("__point_key", F.coalesce("p", F.lit(-1).cast("bigint")))
    split, copied = split_buckets(keyed, expand_ranges(rules, "lo", "hi", 8), 8, F.xxhash64("p", "n"), None, 10)
    # 41 points in the first bucket make five parts.
    assert copied.count() == 49 + 5 and split.where("p = 5").select("__salt").distinct().count() == 5
    plan = plan_ranges(rules, "lo", "hi", max_broadcast_rows=1)
    joined = range_join(points, "p", rules, "lo", "hi", "left", plan, points_per_part=10)
    assert joined.count() == 91 and joined.where("label = shiftright(p, 8)").count() == 90
