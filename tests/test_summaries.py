"""Reports from bounded summaries: their errors, and what is added twice (all rows made up)."""

import os

from pyspark.sql import functions as F

from loglens.functions.ipv4 import long_to_ipv4
from loglens.plans import visitor_sketches, words


def log(ids, day):
    line = F.concat(F.lit(f"202603{day:02}120000000|"), long_to_ipv4("id"), F.lit("|s|/p"))
    return ids.select(line.alias("line"))


def test_full_sketches_stay_within_five_percent_and_count_repeats_once(spark, scratch):
    store = os.path.join(scratch, "store")
    # 200,000 visitors on the first day, the last 50,000 of them and 100,000 new ones two days later.
    for ids, day in ((spark.range(200_000), 1), (spark.range(150_000, 300_000), 3), (spark.range(200_000), 1)):
        visitor_sketches.store_summaries(log(ids, day), store)
    stored = spark.read.parquet(store)
    found = {r["day"].day: r for r in visitor_sketches.rolling_visitors(stored).collect()}
    assert set(found) == {1, 3} and found[1].returning == 0
    for got, want in ((found[1].visitors, 200_000), (found[3].visitors, 150_000), (found[3].visitors_7d, 300_000)):
        assert abs(got - want) < 0.05 * want
    assert abs(found[3].returning - 50_000) < 0.05 * 300_000
    month = visitor_sketches.visitors(stored, F.month("day").alias("month")).first()
    assert month.month == 3 and abs(month.visitors - 300_000) < 15_000
    assert visitor_sketches.rolling_visitors(stored.where("site = 'x'")).count() == 0


def test_frequent_pairs_are_exact_among_many_rare_ones(spark, scratch):
    rare = F.concat(F.lit("r"), F.col("id"), F.lit(" r"), F.col("id") + 1)
    text = F.when(F.col("id") % 1000 == 0, "  a a a  b").when(F.col("id") % 1000 == 1, "a\tb c,").otherwise(rare)
    message = {"key": F.lit(None).cast("binary"), "value": text.cast("binary"), "topic": F.lit("t"), "partition": F.lit(0), "offset": F.col("id")}
    records = spark.range(150_000).select(*(column.alias(name) for name, column in message.items()))
    got = words.frequent_word_pairs(records.union(records.limit(5000)), os.path.join(scratch, "texts"), least_share=1000)
    # 150,300 pairs in all: 150 occurrences of (a<tab>b, c,) are too few for one in a thousand.
    assert sorted(map(tuple, got.collect())) == [("a", "a", 300)]
    again = words.frequent_word_pairs(records, os.path.join(scratch, "more"), least_share=1002)
    assert sorted(map(tuple, again.collect())) == [("a", "a", 300), ("a", "b", 150), ("a\tb", "c,", 150)]
    assert words.frequent_word_pairs(records.limit(0), os.path.join(scratch, "none")).count() == 0


def test_funnel_sorts_the_moments_of_an_address_once(spark):
    from loglens.plans import usage

    funnel = usage.purchase_funnel(spark.createDataFrame([("20260301000000000|0.0.0.1|s|/search",)], "line string"))
    plan = funnel._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") >= 1 and funnel._jdf.queryExecution().executedPlan().toString().count("+- Sort [") == 1
    assert [tuple(r) for r in funnel.collect()] == [("s", 1, 1, 0, 0)]
