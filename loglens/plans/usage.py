"""How sites are used: requests in progress at the same moment, and the way from search to cart.

Both depend on the order of events, so events are merged by moment before any are sorted: however busy
a site or an address is, it has at most one row per millisecond. The requests of a site are then taken in
order hour by hour; what earlier hours leave open comes from a table with one row per site and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.fields import field, split_fields
from loglens.plans.access import access_fields
from loglens.plans.traffic import HITS_SQL, VISIT_GAP_SECONDS
from loglens.sources.tables import read_table

HOUR = 3_600_000_000
# Latencies are taken to a trillionth of a microsecond.
MOMENT = "decimal(38,12)"


def peak_concurrency(access: DataFrame) -> DataFrame:
    """``site, requests, peak, peak_at``: the most requests of a site in progress at once, and when first.

    A request lasts from its time for its latency in milliseconds, the end excluded; lines without
    a valid time or an unsigned latency are skipped. ``peak_at`` is NULL where all latencies are 0.
    """
    latency = field(split_fields("line", "|"), 8)
    requests = (
        access_fields(access)
        .where(F.col("ts").isNotNull() & latency.rlike(r"^[0-9]+([.][0-9]+)?\z"))
        .select("site", F.unix_micros("ts").cast(MOMENT).alias("at"), (latency.cast("decimal(26,12)") * 1000).cast(MOMENT).alias("lasts"))
    )
    # Each request is one more at its start and one less at its end; equal moments are merged.
    edge = lambda at, step, n: F.struct(at.cast(MOMENT).alias("at"), F.lit(step).alias("step"), F.lit(n).alias("n"))
    edges = requests.select("site", F.inline(F.array(edge(F.col("at"), 1, 1), edge(F.col("at") + F.col("lasts"), -1, 0))))
    moments = edges.groupBy("site", "at").agg(F.sum("step").alias("step"), F.sum("n").alias("n"))
    moments = moments.withColumn("slice", F.floor(F.col("at") / HOUR))

    earlier = Window.partitionBy("site").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = moments.groupBy("site", "slice").agg(F.sum("step").alias("left"))
    slices = slices.select("site", "slice", F.coalesce(F.sum("left").over(earlier), F.lit(0)).alias("before"))
    running = F.sum("step").over(Window.partitionBy("site", "slice").orderBy("at"))
    levels = moments.withColumn("level", running).join(slices, ["site", "slice"]).withColumn("level", F.col("level") + F.col("before"))
    top = F.max(F.struct("level", (-F.col("at")).alias("earlier")))
    found = levels.groupBy("site").agg(F.sum("n").alias("requests"), top.alias("top"))
    peak_at = F.timestamp_micros((-F.col("top.earlier")).cast("long"))
    return found.select("site", "requests", F.col("top.level").alias("peak"), F.when(F.col("top.level") > 0, peak_at).alias("peak_at"))


# How the path of each step of the funnel starts.
STEPS = {"search": "/search", "item": "/item.php", "cart": "/api/v2/cart/"}


def purchase_funnel(access: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """``site, visits, searched, viewed, carted``: how many visits search, later open an item, and later use the cart.

    A visit is a run of hits of one address on one site with pauses up to ``gap_seconds``. Later means
    a greater time, whatever lies between. Repeated lines change nothing.
    """
    hits = access_fields(access).where("n_fields >= 4 AND ts IS NOT NULL AND ip_num IS NOT NULL")
    kinds = [F.coalesce(F.max(F.col("path").startswith(start)), F.lit(False)).alias(name) for name, start in STEPS.items()]
    moments = hits.groupBy("ip_num", "site", F.unix_micros("ts").alias("at")).agg(*kinds)
    # Every step looks back in one and the same order, so an address's moments are sorted once.
    client = Window.partitionBy("ip_num", "site").orderBy("at")
    paused = F.coalesce(F.col("at") - F.lag("at").over(client) > gap_seconds * 1_000_000, F.lit(True))
    moments = moments.withColumn("starts", paused).withColumn("started", F.max(F.when(F.col("starts"), F.col("at"))).over(client))

    def earlier(step: str) -> Column:
        """Whether the visit has taken ``step`` before this moment."""
        latest = F.max(F.when(F.col(step), F.col("at"))).over(client.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(latest >= F.col("started"), F.lit(False))

    # An item counts after a search, the cart after such an item; a visit counts where it first takes a step.
    moments = moments.withColumn("searched", earlier("search"))
    moments = moments.withColumn("view", F.col("item") & F.col("searched")).withColumn("viewed", earlier("view"))
    moments = moments.withColumn("buy", F.col("cart") & F.col("viewed")).withColumn("carted", earlier("buy"))
    firsts = [F.count_if(F.col(step) & ~F.col(done)).alias(done) for step, done in (("search", "searched"), ("view", "viewed"), ("buy", "carted"))]
    return moments.groupBy("site").agg(F.count_if("starts").alias("visits"), *firsts)


def peak_concurrency_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """The most requests that each site had in progress at the same moment, and when."""
    return peak_concurrency(read_table(spark, folder, "access_log"))


def purchase_funnel_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per site that search, then open an item, then use the cart."""
    return purchase_funnel(read_table(spark, folder, "access_log"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PEAK_CONCURRENCY_BY_SITE_SQL = f"""
WITH {HITS_SQL}, requests AS (
  SELECT site, epoch_us(ts) AS low, epoch_us(ts) + CAST(f[9] AS DECIMAL(26, 9)) * 1000 AS high
  FROM hits WHERE len(f) >= 9 AND ts IS NOT NULL AND regexp_full_match(f[9], '[0-9]+([.][0-9]+)?')
),
edges AS (SELECT site, low AS moment, 1 AS step FROM requests UNION ALL SELECT site, high, -1 FROM requests),
levels AS (SELECT site, moment, sum(sum(step)) OVER (PARTITION BY site ORDER BY moment) AS level FROM edges GROUP BY site, moment),
tops AS (SELECT site, max(level) AS peak, arg_max(moment, (level, -moment)) AS peak_at FROM levels GROUP BY site)
SELECT site, n AS requests, CAST(peak AS BIGINT) AS peak, CASE WHEN peak > 0 THEN make_timestamp(CAST(peak_at AS BIGINT)) END AS peak_at
FROM tops JOIN (SELECT site, count(*) AS n FROM requests GROUP BY site) USING (site)
"""
PURCHASE_FUNNEL_BY_SITE_SQL = f"""
WITH {HITS_SQL}, paused AS (
  SELECT ip_num, site, ts, f[4] AS path, coalesce(ts - lag(ts) OVER (PARTITION BY ip_num, site ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts
  FROM visitors WHERE len(f) >= 4
),
numbered AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY ip_num, site ORDER BY ts) AS visit FROM paused),
kinds AS (
  SELECT ip_num, site, visit, list(ts) FILTER (WHERE starts_with(path, '/search')) AS s,
         list(ts) FILTER (WHERE starts_with(path, '/item.php')) AS i, list(ts) FILTER (WHERE starts_with(path, '/api/v2/cart/')) AS c
  FROM numbered GROUP BY ALL
),
found AS (SELECT *, list_min(list_filter(i, lambda t: t > list_min(s))) AS viewed_at FROM kinds)
SELECT site, count(*) AS visits, count(s) AS searched, count(viewed_at) AS viewed, count_if(coalesce(list_max(c) > viewed_at, false)) AS carted
FROM found GROUP BY site
"""
