"""Results that have no exact reference SQL, checked against laws and exact counterparts."""

from pyspark.sql import functions as F

from loglens.plans import on_tables
from loglens.streaming import on_tables as streams


def test_approx_distinct_ips_within_ten_percent(spark, sf001):
    exact = {r.region: r.distinct_ips for r in on_tables.distinct_ips_by_region(spark, sf001).collect()}
    approx = {r.region: r.approx_ips for r in on_tables.approx_distinct_ips_by_region(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for region, n in exact.items():
        assert approx[region] >= 0
        assert abs(approx[region] - n) <= 0.1 * n


def test_approx_distinct_words_within_ten_percent(spark, sf001):
    exact = on_tables.distinct_word_count(spark, sf001).first().n_words
    approx = on_tables.approx_distinct_word_count(spark, sf001).first().approx_words
    assert abs(approx - exact) <= 0.1 * exact


def test_per_batch_word_counts_sum_to_word_count(spark, sf001):
    batches = streams.stream_batch_word_count(spark, sf001)
    summed = batches.groupBy("word").agg(F.sum("counts").alias("counts"))
    total = on_tables.word_count(spark, sf001)
    assert summed.exceptAll(total).count() == 0 and total.exceptAll(summed).count() == 0
    assert batches.where("batch_id < 0").count() == 0


def test_per_batch_region_hits_sum_to_hits_by_region(spark, sf001):
    batches = streams.stream_hits_by_region_per_batch(spark, sf001)
    summed = batches.groupBy("region").agg(F.sum("counts").cast("bigint").alias("counts"))
    total = on_tables.hits_by_region(spark, sf001)
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, total.collect()))


def test_hits_sum_to_line_count_and_matched_drops_only_the_default(spark, sf001):
    hits = {r.region: r.counts for r in on_tables.hits_by_region(spark, sf001).collect()}
    lines = on_tables.count_access_lines(spark, sf001).first().n_lines
    assert sum(hits.values()) == lines
    matched = {r.region: r.counts for r in on_tables.hits_by_region_matched(spark, sf001).collect()}
    hits.pop("未知")
    # Repeated rule lines each match, so matched counts can only exceed the one-label counts.
    assert set(matched) == set(hits)
    assert all(matched[region] >= n for region, n in hits.items())


def test_region_per_hit_keeps_every_row(spark, sf001):
    assert on_tables.region_per_hit(spark, sf001).count() == on_tables.count_access_lines(spark, sf001).first().n_lines


def test_flagship_rows_come_by_counts_descending(spark, sf001):
    counts = [r.counts for r in on_tables.hits_by_region(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)


def test_json_lines_inference_reads_every_document(spark, sf001, scratch):
    import os

    from loglens.sources.files import read_json_inferred
    from loglens.sources.tables import read_table

    path = os.path.join(scratch, "lines")
    values = read_table(spark, sf001, "json_records").select("value")
    values.write.text(path)
    inferred = read_json_inferred(spark, path)
    assert {"id", "name", "age", "city", "tags", "profile"} <= set(inferred.columns)
    assert inferred.count() >= values.where(F.trim("value") != "").count()


def test_latency_quantiles_are_within_the_sketch_rank_error(spark, sf001):
    import math

    from tests.oracle import duckdb_result

    got = {r.site: (r.median_latency, r.p95_latency, r.n_values) for r in on_tables.latency_quantiles_by_site(spark, sf001).collect()}
    values = duckdb_result(
        sf001,
        r"""SELECT f[3] AS site, list(TRY_CAST(f[9] AS DOUBLE) ORDER BY TRY_CAST(f[9] AS DOUBLE)) FILTER (
                 WHERE regexp_full_match(f[9], '[+-]?[0-9]+([.][0-9]+)?')) AS v
            FROM (SELECT string_split(line, '|') AS f FROM access_log WHERE line IS NOT NULL) WHERE len(f) >= 3
            GROUP BY 1""",
    )
    assert set(got) == {site for site, _ in values}
    for site, v in values:
        v = v or []
        median, p95, n = got[site]
        assert n == len(v)
        if not v:
            assert median is None and p95 is None
            continue
        for q, est in ((0.5, median), (0.95, p95)):
            slack = max(1, math.ceil(len(v) / 10000))
            target = math.ceil(q * len(v)) - 1
            lo, hi = v[max(0, target - slack)], v[min(len(v) - 1, target + slack)]
            assert lo <= est <= hi, (site, q, est, lo, hi)
