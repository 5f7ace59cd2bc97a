"""Visitor and service reports over the access log, and a compact form of the rule table.

Inputs are the raw lines described in :mod:`loglens.plans.access`. Each report
first reduces the log to rows whose number is bounded by the calendar or by the
distinct values, with map-side partial aggregation, and only then looks at the
rows of one address or site together. So a crawler that sends a tenth of all
lines costs no task more than a few rows for every half hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.aggregates import geometric_mean_call, register_geometric_mean
from loglens.operators.asof_join import asof_join
from loglens.plans.access import (
    ACCESS_FIELDS,
    LATENCY_SQL,
    RULES_SQL,
    access_fields,
    geomean_sql,
    load_rules,
    utc_hour,
)
from loglens.sources.tables import read_table

# Pause after which an address's next hit starts a new visit.
VISIT_GAP_SECONDS = 30 * 60
# Rules are merged within blocks of 2^16 addresses first; there are 65,536 such blocks.
BLOCK_BITS = 16


# ---------------------------------------------------------------- visits


def sessions(access: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits per client address: a hit more than ``gap_seconds`` after the last one starts a new visit.

    Two hits in the same ``gap_seconds``-wide slice of time always belong to one
    visit. Hits are therefore merged per address and slice first, and the window
    over an address sees one row per slice, however many hits it sent. Of several
    hits at the first or last moment of a visit, the smallest page counts.
    """
    hits = access_fields(access).where("n_fields >= 4 AND ts IS NOT NULL AND ip_num IS NOT NULL")
    at = F.unix_micros("ts")
    hits = hits.select("ip_num", at.alias("at"), F.concat("site", "path").alias("page"))
    gap = gap_seconds * 1_000_000
    first, last = F.struct("at", "page"), F.struct((-F.col("at")).alias("before"), "page")
    slices = hits.groupBy("ip_num", F.floor(F.col("at") / gap).alias("slice")).agg(
        F.min(first).alias("first"), F.min(last).alias("last"), F.count(F.lit(1)).alias("hits")
    )
    by_time = Window.partitionBy("ip_num").orderBy("slice")
    pause = F.col("first.at") + F.lag("last.before").over(by_time)
    numbered = slices.withColumn("starts", F.coalesce((pause > gap).cast("int"), F.lit(1)))
    numbered = numbered.withColumn("visit", F.sum("starts").over(by_time))
    visits = numbered.groupBy("ip_num", "visit").agg(
        F.min("first").alias("first"), F.min("last").alias("last"), F.sum("hits").alias("hits")
    )
    return visits.select(
        "ip_num",
        F.timestamp_micros("first.at").alias("started"),
        F.timestamp_micros(-F.col("last.before")).alias("ended"),
        "hits",
        F.col("first.page").alias("entry_page"),
        F.col("last.page").alias("exit_page"),
    )


def retention_by_site(access: DataFrame) -> DataFrame:
    """Addresses that return to a site N days after their first day there, and their share of that day's newcomers.

    Days are UTC dates. An address's days on a site are gathered in one set, which
    the length of the log's calendar bounds.
    """
    hits = access_fields(access).where("n_fields >= 3 AND ts IS NOT NULL AND ip_num IS NOT NULL")
    day = F.floor(F.unix_seconds("ts") / 86400).cast("int")
    seen = hits.groupBy("site", "ip_num").agg(F.collect_set(day).alias("days"))
    returns = seen.select("site", F.array_min("days").alias("first"), F.explode("days").alias("day"))
    cohorts = returns.groupBy("site", "first", (F.col("day") - F.col("first")).alias("days_after")).agg(
        F.count(F.lit(1)).alias("visitors")
    )
    newcomers = F.first("visitors").over(Window.partitionBy("site", "first").orderBy("days_after"))
    return cohorts.select(
        "site",
        F.date_from_unix_date("first").alias("cohort_day"),
        "days_after",
        "visitors",
        (F.col("visitors") / newcomers).alias("share"),
    )


# ---------------------------------------------------------------- service


def exact_latency_quantiles(access: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of latency per site: always a value from the log.

    Equal values of a site are counted together first. The running count that finds
    the two positions goes over whole milliseconds, then over the values within the
    one that holds a position, so no task sorts all values of a busy site.
    """
    hits = access_fields(access).where("n_fields >= 3").select("site", "latency_ms")
    values = hits.groupBy("site", "latency_ms").agg(F.count("latency_ms").alias("n"))
    values = values.withColumn("ms", F.floor("latency_ms"))
    steps = values.groupBy("site", "ms").agg(F.sum("n").alias("n_ms"))
    site = Window.partitionBy("site")
    before = F.sum("n_ms").over(site.orderBy("ms")) - F.col("n_ms")
    steps = steps.select("site", "ms", "n_ms", before.alias("before"), F.sum("n_ms").over(site).alias("n_values"))

    def position(percent: int) -> Column:
        return F.ceil(F.col("n_values") * percent / 100)

    def holds(percent: int, n: str) -> Column:
        return (position(percent) > F.col("before")) & (position(percent) <= F.col("before") + F.col(n))

    # A site without values has one row, whose value and milliseconds are NULL.
    wanted = steps.where(holds(50, "n_ms") | holds(95, "n_ms") | (F.col("n_values") == 0))
    same = (F.col("v.site") == F.col("w.site")) & F.col("v.ms").eqNullSafe(F.col("w.ms"))
    near = values.alias("v").join(wanted.alias("w"), same).select("v.*", "before", "n_values")
    running = F.sum("n").over(Window.partitionBy("site", "ms").orderBy("latency_ms"))
    near = near.withColumn("before", F.col("before") + running - F.col("n"))
    return near.groupBy("site").agg(
        F.max("n_values").alias("n_values"),
        F.max(F.when(holds(50, "n"), F.col("latency_ms"))).alias("median_latency"),
        F.max(F.when(holds(95, "n"), F.col("latency_ms"))).alias("p95_latency"),
    )


# Requests, errors and latency per site and hour (level 0), per site (1) and overall (2).
SITE_HOUR_REPORT_SQL = """
SELECT CAST(grouping(site) + grouping(hour) AS INT) AS level, site, hour,
       count(*) AS requests,
       count_if(status BETWEEN 500 AND 599) AS server_errors,
       count(latency_ms) AS n_values,
       {geometric_mean} AS geomean_latency
FROM {view}
GROUP BY ROLLUP (site, hour)
"""


def site_hour_report(access: DataFrame, view: str = "site_hours", function: str = "geometric_mean") -> DataFrame:
    """Requests, server errors and geometric mean latency per site and hour, with both totals.

    One SQL statement over a view of the complete lines with a valid time. An empty log still
    gives the row of the grand total. The registered function finishes built-in aggregates:
    those run partially before the shuffle, so the total over the whole log is cheap.
    """
    spark = access.sparkSession
    lines = access_fields(access).where((F.col("n_fields") >= ACCESS_FIELDS) & F.col("ts").isNotNull())
    lines.select("site", utc_hour("ts").alias("hour"), "status", "latency_ms").createOrReplaceTempView(view)
    register_geometric_mean(spark, function)
    return spark.sql(SITE_HOUR_REPORT_SQL.format(view=view, geometric_mean=geometric_mean_call(function, "latency_ms")))


# ---------------------------------------------------------------- rules


def _largest_before(rules: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among the region's rules that come earlier by start and end.

    Looked up within the rule's own block, and over the largest value of each earlier block.
    """
    within = Window.partitionBy("region", "block").orderBy("start_num", "end_num")
    blocks = rules.groupBy("region", "block").agg(F.max(value).alias("__max"))
    earlier = Window.partitionBy("region").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("region", "block", F.max("__max").over(earlier).alias("__carried"))
    inside = F.max(value).over(within.rowsBetween(Window.unboundedPreceding, -1))
    return rules.withColumn(name, inside).join(blocks, ["region", "block"]).withColumn(
        name, F.greatest(name, "__carried")
    ).drop("__carried")


def compact_rules(rule_lines: DataFrame) -> DataFrame:
    """The rule table with overlapping and touching ranges of one region merged; lookups stay the same."""
    rules = load_rules(rule_lines, check_disjoint=False).rules
    rules = rules.withColumn("block", F.shiftright("start_num", BLOCK_BITS))
    rules = _largest_before(rules, "end_num", "covered_to")
    apart = F.col("covered_to").isNull() | (F.col("start_num") > F.col("covered_to") + 1)
    rules = rules.withColumn("opens", F.when(apart, F.col("start_num")))
    runs = _largest_before(rules, "opens", "opened").withColumn("run", F.coalesce("opens", "opened"))
    merged = runs.groupBy("region", "run").agg(F.max("end_num").alias("end_num"), F.count(F.lit(1)).alias("n_rules"))
    return merged.select("region", F.col("run").alias("start_num"), "end_num", "n_rules")


# ---------------------------------------------------------------- over a folder of tables


def visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per client address with their length, hits, entry page and exit page."""
    return sessions(read_table(spark, folder, "access_log"))


def latest_message_per_hit(spark: SparkSession, folder: str) -> DataFrame:
    """Each access line that has a valid time, with the newest message published by then."""
    hits = access_fields(read_table(spark, folder, "access_log")).where("ts IS NOT NULL").select("line", F.col("ts").alias("time"))
    messages = read_table(spark, folder, "topic_messages").select("topic", "partition", "offset", "timestamp")
    return asof_join(hits, "time", messages, "timestamp", order=["topic", "partition", "offset"])


def visitor_retention_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """How many of a day's new visitors return to the site on each later day."""
    return retention_by_site(read_table(spark, folder, "access_log"))


def exact_latency_quantiles_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 95th percentile of latency per site."""
    return exact_latency_quantiles(read_table(spark, folder, "access_log"))


def site_hour_report_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, server errors and latency per site and hour, with totals, from one SQL statement."""
    return site_hour_report(read_table(spark, folder, "access_log"))


def compact_ip_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule ranges merged per region."""
    return compact_rules(read_table(spark, folder, "ip_ranges"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

HITS_SQL = f"""
hits AS (
  SELECT f, f[3] AS site, {LATENCY_SQL} AS latency_ms,
         CASE WHEN regexp_full_match(f[1], '[0-9]{{17}}')
              THEN TRY_STRPTIME(substr(f[1], 1, 14), '%Y%m%d%H%M%S') + to_milliseconds(CAST(substr(f[1], 15, 3) AS INT)) END AS ts,
         CASE WHEN regexp_full_match(f[2], '[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}')
              THEN CAST(string_split(f[2], '.') AS BIGINT[]) END AS ip
  FROM (SELECT string_split(line, '|') AS f FROM access_log WHERE line IS NOT NULL)
),
visitors AS (
  SELECT *, ip[1] * 16777216 + ip[2] * 65536 + ip[3] * 256 + ip[4] AS ip_num
  FROM hits WHERE ts IS NOT NULL AND list_max(ip) <= 255
)
"""
VISIT_SESSIONS_SQL = f"""
WITH {HITS_SQL}, steps AS (
  SELECT ip_num, ts, f[3] || f[4] AS page,
         coalesce(ts - lag(ts) OVER (PARTITION BY ip_num ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts
  FROM visitors WHERE len(f) >= 4
), numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY ip_num ORDER BY ts) AS visit FROM steps
), bounds AS (
  SELECT *, min(ts) OVER v AS started, max(ts) OVER v AS ended FROM numbered WINDOW v AS (PARTITION BY ip_num, visit)
)
SELECT ip_num, started, ended, count(*) AS hits,
       min(page) FILTER (WHERE ts = started) AS entry_page, min(page) FILTER (WHERE ts = ended) AS exit_page
FROM bounds GROUP BY ip_num, visit, started, ended
"""
LATEST_MESSAGE_PER_HIT_SQL = f"""
WITH {HITS_SQL}, messages AS (
  SELECT "timestamp", max((topic, "partition", "offset")) AS m FROM topic_messages GROUP BY "timestamp"
)
SELECT array_to_string(f, '|') AS line, ts AS time, m[1] AS topic, m[2] AS "partition", m[3] AS "offset", "timestamp"
FROM (SELECT f, ts FROM hits WHERE ts IS NOT NULL) ASOF LEFT JOIN messages ON ts >= "timestamp"
"""
VISITOR_RETENTION_BY_SITE_SQL = f"""
WITH {HITS_SQL}, days AS (SELECT DISTINCT site, ip_num, CAST(ts AS DATE) AS day FROM visitors WHERE len(f) >= 3),
firsts AS (SELECT *, min(day) OVER (PARTITION BY site, ip_num) AS cohort_day FROM days),
cohorts AS (SELECT site, cohort_day, CAST(day - cohort_day AS INT) AS days_after, count(*) AS visitors FROM firsts GROUP BY ALL)
SELECT c.*, c.visitors / z.visitors AS share
FROM cohorts c JOIN cohorts z ON z.site = c.site AND z.cohort_day = c.cohort_day AND z.days_after = 0
"""
EXACT_LATENCY_QUANTILES_BY_SITE_SQL = f"""
WITH {HITS_SQL}, v AS (
  SELECT site, list_sort(list(latency_ms) FILTER (WHERE latency_ms IS NOT NULL)) AS v FROM hits WHERE len(f) >= 3 GROUP BY site
)
SELECT site, coalesce(len(v), 0) AS n_values, v[(len(v) + 1) // 2] AS median_latency, v[(len(v) * 95 + 99) // 100] AS p95_latency
FROM v
"""
SITE_HOUR_REPORT_REFERENCE_SQL = f"""
WITH {HITS_SQL}, t AS (
  SELECT site, date_trunc('hour', ts) AS hour, latency_ms,
         CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS INT) END AS status
  FROM hits WHERE len(f) >= 9 AND ts IS NOT NULL
)
SELECT grouping(site) + grouping(hour) AS level, site, hour, count(*) AS requests,
       count_if(status BETWEEN 500 AND 599) AS server_errors, count(latency_ms) AS n_values,
       {geomean_sql('latency_ms')} AS geomean_latency
FROM t GROUP BY ROLLUP (site, hour)
"""
COMPACT_IP_RULES_SQL = (
    "WITH"
    + RULES_SQL
    + """, steps AS (
  SELECT *, max(end_num) OVER (PARTITION BY region ORDER BY start_num, end_num
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to FROM rules
), numbered AS (
  SELECT *, sum(CASE WHEN start_num <= covered_to + 1 THEN 0 ELSE 1 END)
            OVER (PARTITION BY region ORDER BY start_num, end_num) AS run FROM steps
)
SELECT region, min(start_num) AS start_num, max(end_num) AS end_num, count(*) AS n_rules FROM numbered GROUP BY region, run"""
)
