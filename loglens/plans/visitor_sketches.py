"""Distinct visitors from small daily summaries, so that no report reads the log again.

A summary is a theta sketch of a site's client addresses on one day, at most 256 KB however many
they are. Sketches can be united and intersected, so visitors of any set of days, and those who came
back, are estimated from the stored summaries alone. Up to 32,768 distinct addresses the numbers are
exact; beyond that their standard error is about 0.6% of the addresses looked at together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans.access import access_fields
from loglens.sources.tables import read_table
from loglens.workspace import new_folder

# Number of addresses that a sketch holds, as a power of two.
SKETCH_BITS = 15


def daily_summaries(access: DataFrame) -> DataFrame:
    """``site, day, visitors``: one sketch per site and UTC day with a hit from a valid address."""
    hits = access_fields(access).where("n_fields >= 3 AND ts IS NOT NULL AND ip_num IS NOT NULL")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    return hits.groupBy("site", day.alias("day")).agg(F.theta_sketch_agg("ip_num", SKETCH_BITS).alias("visitors"))


def store_summaries(access: DataFrame, store: str) -> None:
    """Add the summaries of new log lines to the folder ``store``.

    Lines may belong to days that are already there, or be stored twice: united summaries count each
    address once.
    """
    daily_summaries(access).write.mode("append").parquet(store)


def visitors(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """Distinct visitors per ``keys`` over all given ``summaries``; filter these by site or day first."""
    united = F.theta_union_agg("visitors", SKETCH_BITS)
    return summaries.groupBy(*keys).agg(F.theta_sketch_estimate(united).alias("visitors"))


def rolling_visitors(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per site and day with a hit: its visitors, those of ``days`` days up to it, and those of the day who had come before.

    Columns: ``site, day, visitors, visitors_<days>d, returning``; a visitor is returning if one of
    the ``days - 1`` calendar days before also has a hit. Each summary is sent to the days that it counts for.
    """
    after = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("after")
    sent = summaries.select("site", "day", "visitors", after).withColumn("day", F.date_add("day", F.col("after")))
    unite = lambda condition: F.theta_union_agg(F.when(condition, F.col("visitors")), SKETCH_BITS)
    found = sent.groupBy("site", "day").agg(
        F.count_if(F.col("after") == 0).alias("own"),
        unite(F.col("after") == 0).alias("today"), unite(F.col("after") > 0).alias("before"), unite(F.lit(True)).alias("all"),
    )
    return found.where("own > 0").select(
        "site",
        "day",
        F.theta_sketch_estimate("today").alias("visitors"),
        F.theta_sketch_estimate("all").alias(f"visitors_{days}d"),
        F.theta_sketch_estimate(F.theta_intersection("today", "before")).alias("returning"),
    )


def rolling_visitors_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and returning visitors per site, from summaries stored first."""
    store = new_folder(spark, "daily_visitors")
    store_summaries(read_table(spark, folder, "access_log"), store)
    return rolling_visitors(spark.read.parquet(store))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Exact numbers, which the estimates equal as long as no sketch is full.
ROLLING_VISITORS_BY_SITE_SQL = r"""
WITH fields AS (SELECT string_split(line, '|') AS f FROM access_log WHERE line IS NOT NULL),
seen AS (
  SELECT DISTINCT f[3] AS site, CAST(TRY_STRPTIME(substr(f[1], 1, 14), '%Y%m%d%H%M%S') AS DATE) AS day,
         CAST(string_split(f[2], '.') AS INT[]) AS ip
  FROM fields
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[0-9]{17}') AND regexp_full_match(f[2], '[0-9]{1,3}([.][0-9]{1,3}){3}')
),
visits AS (SELECT * FROM seen WHERE day IS NOT NULL AND list_max(ip) <= 255),
days AS (SELECT DISTINCT site, day FROM visits),
counted AS (
  SELECT d.site, d.day, v.ip, bool_or(v.day = d.day) AS today, bool_or(v.day < d.day) AS earlier
  FROM days d JOIN visits v ON v.site = d.site AND v.day BETWEEN d.day - 6 AND d.day GROUP BY ALL
)
SELECT site, day, count_if(today) AS visitors, count(*) AS visitors_7d, count_if(today AND earlier) AS returning
FROM counted GROUP BY ALL
"""
