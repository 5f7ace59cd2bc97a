"""Physical plans of the jobs: join strategies, partial aggregation, pruning and Python use."""

import os

import pytest

from loglens.plans import on_tables


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        on_tables.hits_by_region,
        on_tables.hits_by_region_matched,
        on_tables.region_per_hit,
        on_tables.range_join_hits,
        on_tables.ip_rule_overlaps,
        on_tables.top_ips_per_region,
    ],
)
def test_range_joins_are_hash_joins(spark, tiny, job):
    plan = plan_of(job(spark, tiny))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "job",
    [
        on_tables.top_ips_per_region,
        on_tables.top_words_per_topic,
        on_tables.top_teachers_per_subject_list,
        on_tables.top_teachers_for_subjects,
        on_tables.top_teachers_global_rank_before_cut,
    ],
)
def test_top_n_runs_a_group_limit_before_the_shuffle(spark, tiny, job):
    plan = plan_of(job(spark, tiny))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("job", [on_tables.word_count, on_tables.hits_by_region, on_tables.latency_geomean_by_site])
def test_aggregations_are_partial_before_the_shuffle(spark, tiny, job):
    plan = plan_of(job(spark, tiny))
    assert "partial_" in plan


def test_scans_read_only_needed_columns(spark, tiny):
    plan = plan_of(on_tables.join_members_countries(spark, tiny))
    assert "ReadSchema: struct<id:bigint,name:string,country:string>" in plan
    assert "PushedFilters: [IsNotNull(country)]" in plan


def test_log_jobs_run_without_python(spark, tiny):
    python_nodes = ("EvalPython", "AggregatePython", "AggregateInPandas", "InPandas")
    for job in [
        on_tables.hits_by_region,
        on_tables.top_ips_per_region,
        on_tables.latency_geomean_by_region,
        on_tables.word_count,
        on_tables.tokenize,
        on_tables.parse_json_records,
        on_tables.students_sorted,
        on_tables.latency_geomean_by_site_sql,
    ]:
        plan = plan_of(job(spark, tiny))
        assert not any(node in plan for node in python_nodes), job.__name__
    by_function = plan_of(on_tables.hits_by_region_sql_function(spark, tiny))
    assert "Python" not in by_function and "NestedLoop" not in by_function and "Cartesian" not in by_function


def test_unbroadcast_range_join_is_salted_shuffle_join(spark):
    from loglens.operators import plan_ranges, range_join

    rules = spark.createDataFrame([(0, 10, "a"), (20, 30, "b")], "lo bigint, hi bigint, label string")
    points = spark.createDataFrame([(1,), (25,), (None,)], "p bigint")
    plan = plan_ranges(rules, "lo", "hi", max_broadcast_rows=1)
    joined = range_join(points, "p", rules, "lo", "hi", "left", plan)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_of(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "xxhash64" in text and "NestedLoop" not in text
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
    assert sorted((r.p, r.label) for r in joined.collect() if r.p is not None) == [(1, "a"), (25, "b")]
