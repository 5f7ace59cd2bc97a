"""Visitor and service reports on a few log lines made up for each case."""

import datetime
import os

from pyspark.sql import functions as F

from loglens.plans import records, traffic, usage


def log(spark, *hits):
    """Access lines from (time of 2 March 2026 as HHmmssSSS, address, path, latency)."""
    lines = [(f"20260302{at}|{ip}|s|{path}|agent|-|200|1|{ms}",) for at, ip, path, ms in hits]
    return spark.createDataFrame([*lines, (None,), ("",), ("no time|1.1.1.1|s|/p",)], "line string")


def test_a_visit_ends_only_after_more_than_the_gap(spark):
    access = log(
        spark,
        ("103000001", "0.0.0.1", "/late", "1"),
        ("100000000", "0.0.0.1", "/b", "1"),
        ("100000000", "0.0.0.1", "/a", "1"),
        ("102959999", "0.0.0.2", "/x", "1"),
        ("105959999", "0.0.0.2", "/y", "1"),
    )
    got = sorted((r.ip_num, r.hits, r.entry_page, r.exit_page) for r in traffic.sessions(access).collect())
    assert got == [(1, 1, "s/late", "s/late"), (1, 2, "s/a", "s/a"), (2, 2, "s/x", "s/y")]


def test_days_of_return_do_not_depend_on_the_session_time_zone(spark):
    access = log(spark, ("233000000", "0.0.0.1", "/", "1"), ("003000000", "0.0.0.1", "/", "1"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        rows = traffic.retention_by_site(access).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [("s", datetime.date(2026, 3, 2), 0, 1, 1.0)]


def test_quantiles_count_equal_values_each_and_never_interpolate(spark):
    access = log(spark, *[("100000000", "x", "/", ms) for ms in ("3", "1.5", "1.5", "1.25", "-", "5.", ".5")])
    assert [tuple(r) for r in traffic.exact_latency_quantiles(access).collect()] == [("s", 4, 1.5, 3.0)]


def test_rules_merge_when_they_touch_or_nest_within_and_across_blocks(spark):
    wide = 1 << 20
    ranges = [(0, wide, "a"), (5, 9, "a"), (wide + 1, wide + 2, "a"), (wide + 4, wide + 4, "a"), (3, 3, "b"), (3, 3, "b")]
    lines = spark.createDataFrame([(f"x|x|{lo}|{hi}|x|x|{region}",) for lo, hi, region in ranges], "line string")
    got = sorted(map(tuple, traffic.compact_rules(lines).collect()))
    assert got == [("a", 0, wide + 2, 3), ("a", wide + 4, wide + 4, 1), ("b", 3, 3, 1)]


def test_reports_of_an_empty_log(spark):
    nothing = spark.createDataFrame([], "line string")
    for report in (traffic.sessions, traffic.retention_by_site, traffic.exact_latency_quantiles, traffic.compact_rules, usage.peak_concurrency, usage.purchase_funnel):
        assert report(nothing).count() == 0


def test_merging_a_feed_twice_changes_nothing_and_sets_faulty_records_aside(spark, scratch):
    members = spark.createDataFrame([(1, "Ada", 30, "XX"), (2, None, None, None)], "id long, name string, age int, country string")
    feed = ['{"id":1,"name":null,"age":31}', '[{"id":3,"name":"Cy"},{"id":"4"}]', '{"id":2,"age":1}', '{"id":2,"age":2}', "{", None]
    values = spark.createDataFrame([(v,) for v in feed], "value string")

    def merge(table, run):
        return records.merge_records_into_members(values, table, os.path.join(scratch, f"feed{run}"), os.path.join(scratch, f"aside{run}"))

    once = merge(members, 1)
    want = [(1, "Ada", 31, "XX"), (2, None, None, None), (3, "Cy", None, None)]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, merge(once, 2).collect())) == want
    aside = spark.read.parquet(os.path.join(scratch, "aside1")).groupBy("reason").agg(F.count("*").alias("n"))
    assert {r.reason: r.n for r in aside.collect()} == {"contradictory": 2, "no integer id": 1, "not JSON": 2}


def test_requests_that_only_touch_are_not_in_progress_together(spark):
    access = log(
        spark,
        ("100000000", "x", "/", "10.5"), ("100000010", "x", "/", "0.5"), ("100000010", "x", "/", "0"), ("100000011", "x", "/", "7200000"),
        ("115959000", "x", "/", "1"), ("100000000", "x", "/", "-"), ("100000000", "x", "/", "-5"),
    )
    at = datetime.datetime(2026, 3, 2, 10, 0, 0, 10_000)
    assert [tuple(r) for r in usage.peak_concurrency(access).collect()] == [("s", 5, 2, at)]
    assert [tuple(r) for r in usage.peak_concurrency(log(spark, ("100000000", "x", "/", "0"))).collect()] == [("s", 1, 0, None)]


def test_a_funnel_needs_its_steps_in_order_within_one_visit(spark):
    search, item, cart = "/search?q=1", "/item.php?id=1", "/api/v2/cart/add"
    access = log(
        spark,
        ("100000000", "0.0.0.1", item, "1"), ("100000001", "0.0.0.1", search, "1"), ("100000002", "0.0.0.1", cart, "1"),
        ("100000003", "0.0.0.1", item, "1"), ("100000003", "0.0.0.1", cart, "1"),
        ("100000000", "0.0.0.2", search, "1"), ("101500000", "0.0.0.2", item, "1"), ("104500000", "0.0.0.2", cart, "1"), ("104500000", "0.0.0.2", cart, "1"),
        ("110000000", "0.0.0.3", search, "1"), ("110000000", "0.0.0.3", item, "1"), ("114000000", "0.0.0.3", item, "1"),
    )
    assert [tuple(r) for r in usage.purchase_funnel(access).collect()] == [("s", 4, 3, 2, 1)]
