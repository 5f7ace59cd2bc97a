"""Access-log jobs: attributing hits to regions through IPv4 range rules.

Inputs are raw text as landed:

- rule lines, ``|``-separated: field 2 and 3 are the first and last address
  of a range as decimal numbers (both inclusive) and field 6 is its region.
  A header, short lines, non-numeric or reversed bounds are malformed.
- access-log lines, ``|``-separated: 0 time ``yyyyMMddHHmmssSSS`` (UTC),
  1 client IPv4, 2 site, 3 path, 4 user agent, 5 referrer, 6 status,
  7 bytes, 8 latency in ms.

Every access-log row is one hit. A hit whose address is malformed, or lies
in no range, is counted under a default label.

Scale notes. The rule table is reference data; it is measured once
(:func:`load_rules`) and its bucketed form is broadcast only when that
measured size is under the cap. Queries that only need counts aggregate hits
per address before the lookup when the rules are too large to broadcast, so a
crawler address sending a tenth of all lines becomes one row per partition
before any shuffle.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from loglens.functions.fields import (
    field,
    field_count,
    nth_field,
    parse_compact_time,
    parse_double,
    parse_int,
    parse_long,
    split_fields,
)
from loglens.functions.ipv4 import MAX_IPV4, long_to_ipv4, with_ipv4_number
from loglens.operators.aggregates import (
    geometric_mean,
    geometric_mean_call,
    geometric_mean_from_totals,
    geometric_mean_totals,
    register_geometric_mean,
)
from loglens.operators.range_join import (
    MAX_BROADCAST_ROWS,
    RangePlan,
    assert_disjoint,
    overlapping_ranges,
    plan_from_stats,
    range_join,
    range_lookup,
    range_stats,
)
from loglens.operators.ranking import top_n_per_group
from loglens.sources.files import read_accepted, write_accepted_and_rejected
from loglens.workspace import new_folder

log = logging.getLogger(__name__)

# Label for hits that no rule covers: the word for "unknown".
DEFAULT_REGION = "未知"
# Rule line layout: positions of the numeric bounds and the region, and the minimum field count.
RULE_START_FIELD, RULE_END_FIELD, RULE_REGION_FIELD, RULE_MIN_FIELDS = 2, 3, 6, 7
# Access line layout: number of fields of a complete line.
ACCESS_FIELDS = 9
# Typed columns of a converted access line.
ACCEPTED_ACCESS_COLUMNS = [
    "ts", "ip", "ip_num", "site", "path", "agent", "referrer", "status", "bytes", "latency_ms"
]

RULE_COLUMNS = ["start_num", "end_num", "region"]
RULE_SCHEMA = "start_num BIGINT, end_num BIGINT, region STRING"


# ---------------------------------------------------------------- parsing


def parse_rule_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``start_num``, ``end_num``, ``region`` and ``valid`` to raw rule lines.

    The three fields are cut out with ``substring_index`` rather than a full
    split, so the validity test stays cheap wherever the optimizer repeats it.
    """
    start = parse_long(nth_field(line, "|", RULE_START_FIELD))
    end = parse_long(nth_field(line, "|", RULE_END_FIELD))
    region = nth_field(line, "|", RULE_REGION_FIELD)
    valid = F.coalesce(
        region.isNotNull() & (start >= 0) & (start <= end) & (end <= MAX_IPV4), F.lit(False)
    )
    return lines.select(
        F.col(line),
        F.when(valid, start).alias("start_num"),
        F.when(valid, end).alias("end_num"),
        F.when(valid, region).alias("region"),
        valid.alias("valid"),
    )


def valid_rules(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per valid rule line, repeats included: start_num, end_num, region."""
    return parse_rule_lines(lines, line).where("valid").select(*RULE_COLUMNS)


def rejected_rules(lines: DataFrame, line: str = "line") -> DataFrame:
    """The malformed rule lines as read (header and NULL rows included)."""
    return parse_rule_lines(lines, line).where(~F.col("valid")).select(line)


@dataclass
class RuleTable:
    """Valid, de-duplicated rules with their measured join plan."""

    rules: DataFrame
    plan: RangePlan
    malformed: int


def load_rules(
    lines: DataFrame,
    line: str = "line",
    check_disjoint: bool = True,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    folder: str | None = None,
    distinct: bool = True,
) -> RuleTable:
    """Parse, de-duplicate and measure rule lines; fail on overlapping ranges.

    The de-duplicated rules are written once as a Parquet table under the
    session's shared checkpoint folder (or ``folder``), which cuts their
    lineage and survives lost executors. Malformed lines are counted and
    logged, and the written table is measured (interval count and bucket
    expansion, which pick the shift and decide broadcasting); it may be empty.
    A last job checks that no two distinct ranges share an address, which a
    one-label lookup requires; the caller's query then joins against the
    written table.
    With ``distinct=False`` every valid line is kept, repeats included (for
    joins where a repeated rule matches again); the overlap check then does
    not apply.
    """
    spark = lines.sparkSession
    parsed = parse_rule_lines(lines, line)
    valid = parsed.where("valid").select(*RULE_COLUMNS)
    if distinct:
        valid = valid.distinct()
    path = folder or new_folder(spark, "ip_rules")
    valid.write.parquet(path)
    malformed = parsed.where(~F.col("valid")).count()
    if malformed:
        log.warning("skipped %d malformed rule lines", malformed)
    rules = spark.read.schema(RULE_SCHEMA).parquet(path)
    measured = rules.agg(*range_stats("start_num", "end_num")).first().asDict()
    plan = plan_from_stats(measured, max_broadcast_rows=max_broadcast_rows)
    if check_disjoint and distinct:
        assert_disjoint(rules, "start_num", "end_num", "region", plan, already_distinct=True)
    return RuleTable(rules, plan, malformed)


def access_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """All typed fields of access-log lines, plus ``n_fields`` and the line itself.

    Each line is split once; later projections read the split array.
    """
    split = lines.select(F.col(line).alias("line"), split_fields(line, "|").alias("__f"))
    f = F.col("__f")
    raw = split.select(
        "line",
        field_count(f).alias("n_fields"),
        parse_compact_time(field(f, 0)).alias("ts"),
        nth_field("line", "|", 1).alias("ip"),
        field(f, 2).alias("site"),
        field(f, 3).alias("path"),
        field(f, 4).alias("agent"),
        field(f, 5).alias("referrer"),
        parse_int(field(f, 6)).alias("status"),
        parse_long(field(f, 7)).alias("bytes"),
        parse_double(field(f, 8)).alias("latency_ms"),
    )
    typed = with_ipv4_number(raw, "ip", "ip_num")
    return typed.select(
        "line", "n_fields", "ts", "ip", "ip_num", "site", "path", "agent", "referrer", "status", "bytes", "latency_ms"
    )


def parse_access_log(lines: DataFrame, line: str = "line") -> tuple[DataFrame, Observation]:
    """``line, ip, ip_num`` per row; the observation counts malformed addresses once run."""
    parsed = access_fields(lines, line).select("line", "ip", "ip_num")
    seen = Observation("access_lines")
    observed = parsed.observe(
        seen,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("ip_num").isNull()).alias("malformed"),
    )
    return observed, seen


# ---------------------------------------------------------------- lookups


def label(points: DataFrame, rules: RuleTable, default: str = DEFAULT_REGION) -> DataFrame:
    """Add ``region`` for column ``ip_num``: one row per point, ``default`` on a miss."""
    return range_lookup(
        points,
        "ip_num",
        rules.rules,
        "start_num",
        "end_num",
        "region",
        default,
        plan=rules.plan,
        check_disjoint=False,
        already_distinct=True,
    )


def count_hits(hits: DataFrame, rules: RuleTable, keys: list[str], default: str) -> DataFrame:
    """``keys + [region], counts`` over hits with ``ip_num`` and the extra ``keys``.

    With broadcast rules each hit is looked up map-side and only region
    counts are shuffled. Otherwise hits are first counted per address (and
    key), which collapses hot addresses before the shuffle join.
    """
    if rules.plan.broadcast:
        labelled = label(hits.select("ip_num", *keys), rules, default)
        return labelled.groupBy("region", *keys).agg(F.count(F.lit(1)).alias("counts"))
    per_ip = hits.groupBy("ip_num", *keys).agg(F.count(F.lit(1)).alias("__hits"))
    labelled = label(per_ip, rules, default)
    return labelled.groupBy("region", *keys).agg(F.sum("__hits").cast("bigint").alias("counts"))


# ---------------------------------------------------------------- queries


def hits_by_region(access: DataFrame, rule_lines: DataFrame, default: str = DEFAULT_REGION) -> DataFrame:
    """Hits per region, misses under ``default``; rows by counts descending."""
    rules = load_rules(rule_lines)
    hits = access_fields(access)
    counts = count_hits(hits, rules, [], default)
    return counts.select("region", "counts").orderBy(F.desc("counts"), "region")


def hits_by_region_and_site(
    access: DataFrame, rule_lines: DataFrame, default: str = DEFAULT_REGION
) -> DataFrame:
    """Hits per (region, site); site is field 2, NULL for short or NULL lines."""
    rules = load_rules(rule_lines)
    counts = count_hits(access_fields(access), rules, ["site"], default)
    return counts.select("region", "site", "counts")


def utc_hour(ts: str) -> Column:
    """The UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def hits_by_region_hour(
    access: DataFrame, rule_lines: DataFrame, default: str = DEFAULT_REGION
) -> DataFrame:
    """Hits per (region, hour of the access time); hour is NULL for a missing time."""
    rules = load_rules(rule_lines)
    hits = access_fields(access).withColumn("hour", utc_hour("ts"))
    counts = count_hits(hits, rules, ["hour"], default)
    return counts.select("region", "hour", "counts")


def daily_hits_by_region(
    access: DataFrame, rule_lines: DataFrame, default: str = DEFAULT_REGION
) -> DataFrame:
    """Hits per region and UTC day, with the hits of the calendar day before and the change.

    A day without hits counts as 0 and has no row of its own.

    Lines without a valid time cannot be placed on a day and are left out.
    The window runs per region over its days, so each task holds one region's
    calendar, never its hits.
    """
    rules = load_rules(rule_lines)
    hits = access_fields(access).where(F.col("ts").isNotNull())
    hits = hits.withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")))
    days = count_hits(hits, rules, ["day"], default)
    w = Window.partitionBy("region").orderBy("day")
    follows = F.lag("day").over(w) == F.date_sub("day", 1)
    previous = F.when(follows, F.lag("counts").over(w)).otherwise(F.lit(0)).cast("bigint")
    return days.select(
        "region",
        "day",
        "counts",
        previous.alias("previous_counts"),
        (F.col("counts") - previous).alias("change"),
    )


def hits_by_region_matched(access: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Matches per region of an inner point-in-range join; misses and bad addresses dropped.

    Every valid rule line takes part, so a repeated line matches twice. Hits
    are counted per address before the join.
    """
    rules = load_rules(rule_lines, check_disjoint=False, distinct=False)
    per_ip = access_fields(access).groupBy("ip_num").agg(F.count(F.lit(1)).alias("__hits"))
    joined = range_join(per_ip, "ip_num", rules.rules, "start_num", "end_num", "inner", rules.plan)
    counts = joined.groupBy("region").agg(F.sum("__hits").cast("bigint").alias("counts"))
    return counts.orderBy(F.desc("counts"), "region")


def region_per_hit(access: DataFrame, rule_lines: DataFrame, default: str = DEFAULT_REGION) -> DataFrame:
    """Each access line with its address number and region; one row per input row."""
    rules = load_rules(rule_lines)
    parsed = access_fields(access).select("line", "ip_num")
    return label(parsed, rules, default).select("line", "ip_num", "region")


def range_join_hits(access: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Every (access row, valid rule line) pair whose range holds the row's address."""
    rules = load_rules(rule_lines, check_disjoint=False, distinct=False)
    points = access_fields(access).select("line", "ip_num")
    joined = range_join(points, "ip_num", rules.rules, "start_num", "end_num", "inner", rules.plan)
    return joined.select("line", "ip_num", "start_num", "end_num", "region")


def ip_rule_overlaps(rule_lines: DataFrame) -> DataFrame:
    """Pairs of distinct valid rules sharing an address; empty when lookups are safe."""
    rules = load_rules(rule_lines, check_disjoint=False)
    return overlapping_ranges(
        rules.rules, "start_num", "end_num", "region", rules.plan, already_distinct=True
    )


def ipv4_numbers(access: DataFrame) -> DataFrame:
    """Each distinct address text of field 1 with its number (NULL when malformed)."""
    texts = access_fields(access).where(F.col("n_fields") >= 2).select("ip").distinct()
    return with_ipv4_number(texts, "ip", "ip_num")


def top_ips_per_region(
    access: DataFrame, rule_lines: DataFrame, n: int = 10, default: str = DEFAULT_REGION
) -> DataFrame:
    """The n addresses with most hits in each region; ties by address number."""
    rules = load_rules(rule_lines)
    per_ip = (
        access_fields(access)
        .where(F.col("ip_num").isNotNull())
        .groupBy("ip_num")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    labelled = label(per_ip, rules, default)
    top = top_n_per_group(labelled, ["region"], [F.desc("hits"), F.asc("ip_num")], n, "rank")
    return top.select(
        "region", F.col("rank").cast("int").alias("rank"), long_to_ipv4("ip_num").alias("ip"), "ip_num", "hits"
    )


def distinct_ips_by_region(
    access: DataFrame, rule_lines: DataFrame, default: str = DEFAULT_REGION
) -> DataFrame:
    """Exact number of distinct valid addresses per region."""
    rules = load_rules(rule_lines)
    ips = access_fields(access).where(F.col("ip_num").isNotNull()).select("ip_num").distinct()
    labelled = label(ips, rules, default)
    return labelled.groupBy("region").agg(F.count(F.lit(1)).alias("distinct_ips"))


def approx_distinct_ips_by_region(
    access: DataFrame, rule_lines: DataFrame, rsd: float = 0.02, default: str = DEFAULT_REGION
) -> DataFrame:
    """HyperLogLog++ estimate of distinct valid addresses per region (relative error ``rsd``)."""
    rules = load_rules(rule_lines)
    hits = access_fields(access).where(F.col("ip_num").isNotNull()).select("ip_num")
    if not rules.plan.broadcast:
        hits = hits.distinct()
    labelled = label(hits, rules, default)
    return labelled.groupBy("region").agg(F.approx_count_distinct("ip_num", rsd).alias("approx_ips"))


def latency_geomean_by_region(
    access: DataFrame, rule_lines: DataFrame, default: str = DEFAULT_REGION
) -> DataFrame:
    """Geometric mean of latency (field 8) per region, with the number of values used.

    With rules too large to broadcast, latencies are first added up per address.
    """
    rules = load_rules(rule_lines)
    hits = access_fields(access).select("ip_num", "latency_ms")
    if rules.plan.broadcast:
        mean, n_values = geometric_mean("latency_ms"), F.count("latency_ms")
    else:
        hits = hits.groupBy("ip_num").agg(geometric_mean_totals("latency_ms").alias("totals"))
        mean, n_values = geometric_mean_from_totals("totals"), F.sum("totals.n")
    return label(hits, rules, default).groupBy("region").agg(mean.alias("geomean_latency"), n_values.alias("n_values"))


def latency_geomean_by_site(access: DataFrame) -> DataFrame:
    """Geometric mean of latency per site, over lines with at least a site field."""
    hits = access_fields(access).where(F.col("n_fields") >= 3)
    return hits.groupBy("site").agg(
        geometric_mean("latency_ms").alias("geomean_latency"),
        F.count("latency_ms").alias("n_values"),
    )


def latency_quantiles_by_site(access: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of latency per site, with the value count.

    ``percentile_approx`` keeps a mergeable sketch per site, so the estimate
    is built map-side like any partial aggregate and a hot site costs one
    sketch per partition; the rank error is at most 1/``accuracy`` of the
    site's value count.
    """
    hits = access_fields(access).where(F.col("n_fields") >= 3)
    quantiles = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    per_site = hits.groupBy("site").agg(quantiles.alias("__q"), F.count("latency_ms").alias("n_values"))
    return per_site.select(
        "site",
        F.col("__q")[0].alias("median_latency"),
        F.col("__q")[1].alias("p95_latency"),
        "n_values",
    )


# Partial states per (site, input partition), merged per site, so no task holds a whole site.
LATENCY_GEOMEAN_BY_SITE_SQL = """
SELECT site, {geometric_mean} AS geomean_latency, count(latency_ms) AS n_values
FROM {view} GROUP BY site
"""


def latency_geomean_by_site_sql(access: DataFrame, view: str = "site_latency", function: str = "geometric_mean") -> DataFrame:
    """The per-site geometric mean through SQL and the registered geometric-mean function."""
    spark = access.sparkSession
    register_geometric_mean(spark, function)
    access_fields(access).where(F.col("n_fields") >= 3).select("site", "latency_ms").createOrReplaceTempView(view)
    return spark.sql(LATENCY_GEOMEAN_BY_SITE_SQL.format(view=view, geometric_mean=geometric_mean_call(function, "latency_ms")))


# Hits per region through the registered lookup function, over named views. Hits are counted per
# address first, so that a busy address is looked up once.
HITS_BY_REGION_FUNCTION_SQL = """
SELECT region, sum(hits) AS counts
FROM (SELECT {function}(ip_num) AS region, hits FROM (SELECT ip_num, count(*) AS hits FROM {view} GROUP BY ip_num))
GROUP BY region
ORDER BY counts DESC, region
"""


def hits_by_region_sql_function(
    access: DataFrame,
    rule_lines: DataFrame,
    default: str = DEFAULT_REGION,
    function: str = "ip_to_region",
    view: str = "access_hits",
) -> DataFrame:
    """Hits per region by a SQL statement calling a registered address-to-region function."""
    from loglens.operators.range_function import register_range_function

    spark = access.sparkSession
    rules = load_rules(rule_lines)
    register_range_function(
        spark,
        function,
        rules.rules,
        "start_num",
        "end_num",
        "region",
        default,
        plan=rules.plan,
        check_disjoint=False,
        already_distinct=True,
    )
    access_fields(access).select("ip_num").createOrReplaceTempView(view)
    return spark.sql(HITS_BY_REGION_FUNCTION_SQL.format(function=function, view=view))


def status_class(status: str = "status") -> Column:
    """``'2xx'``-style class of an HTTP status in 100..599; NULL otherwise."""
    code = F.col(status)
    return F.when(code.between(100, 599), F.concat((code / 100).cast("int").cast("string"), F.lit("xx")))


def traffic_by_region_and_status(
    access: DataFrame, rule_lines: DataFrame, default: str = DEFAULT_REGION
) -> DataFrame:
    """Requests and response bytes per (region, status class); unknown bytes are skipped.

    With broadcast rules each hit is looked up map-side; otherwise hits are
    first summed per (address, status class), which collapses hot addresses.
    """
    rules = load_rules(rule_lines)
    hits = access_fields(access).select("ip_num", status_class().alias("status_class"), "bytes")
    keys = ["region", "status_class"]
    if rules.plan.broadcast:
        labelled = label(hits, rules, default)
        return labelled.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes")
        )
    per_ip = hits.groupBy("ip_num", "status_class").agg(
        F.count(F.lit(1)).alias("__requests"), F.sum("bytes").alias("__bytes")
    )
    labelled = label(per_ip, rules, default)
    return labelled.groupBy(*keys).agg(
        F.sum("__requests").cast("bigint").alias("requests"), F.sum("__bytes").cast("bigint").alias("bytes")
    )


# Scheme and host of a referrer URL; the host ends at '/', '?', '#', ':' or the end.
REFERRER_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)"


def top_referrer_hosts_by_site(access: DataFrame, n: int = 10) -> DataFrame:
    """For each requested site, the n referring hosts with most hits (ties by host)."""
    fields = access_fields(access).where(F.col("referrer").rlike(REFERRER_HOST_PATTERN))
    refs = fields.select("site", F.regexp_extract("referrer", REFERRER_HOST_PATTERN, 1).alias("referrer_host"))
    counts = refs.groupBy("site", "referrer_host").agg(F.count(F.lit(1)).alias("hits"))
    top = top_n_per_group(counts, ["site"], [F.desc("hits"), F.asc("referrer_host")], n, "rank")
    return top.select("site", F.col("rank").cast("int"), "referrer_host", "hits")


def count_access_lines(access: DataFrame) -> DataFrame:
    """Number of rows of the raw log, NULL and broken lines included."""
    return access.agg(F.count(F.lit(1)).alias("n_lines"))


def accepted_access_rows(access: DataFrame) -> DataFrame:
    """Typed rows of lines that are not NULL and split into all nine fields."""
    parsed = access_fields(access)
    return parsed.where(F.col("n_fields") >= ACCESS_FIELDS).select(*ACCEPTED_ACCESS_COLUMNS)


def quarantined_access_lines(access: DataFrame, line: str = "line") -> DataFrame:
    """Lines that are NULL or split into fewer than nine fields, as read."""
    n = access_fields(access, line).select("line", "n_fields")
    return n.where(~F.coalesce(F.col("n_fields") >= ACCESS_FIELDS, F.lit(False))).select("line")


def access_log_to_parquet(access: DataFrame, output: str, mode: str = "errorifexists") -> DataFrame:
    """Convert raw lines to typed Parquet in one pass, with a quarantine beside it.

    Lines that are not NULL and split into all nine fields land typed in
    ``output/row_kind=accepted``; the others land as written in
    ``output/row_kind=rejected``. Returns the accepted folder read back.
    """
    parsed = access_fields(access)
    ok = F.coalesce(F.col("n_fields") >= ACCESS_FIELDS, F.lit(False))
    rows = parsed.select(
        *[F.when(ok, F.col(c)).alias(c) for c in ACCEPTED_ACCESS_COLUMNS],
        F.when(~ok, F.col("line")).alias("line"),
        ok.alias("__ok"),
    )
    write_accepted_and_rejected(rows, "__ok", output, mode)
    return read_accepted(access.sparkSession, output, rows.select(*ACCEPTED_ACCESS_COLUMNS))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Shared CTEs over views ip_ranges(line) and access_log(line).
RULES_SQL = r"""
rule_fields AS (SELECT string_split(line, '|') AS f FROM ip_ranges WHERE line IS NOT NULL),
rule_lines AS (
  SELECT TRY_CAST(f[3] AS BIGINT) AS start_num, TRY_CAST(f[4] AS BIGINT) AS end_num, f[7] AS region
  FROM rule_fields
  WHERE len(f) >= 7 AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
),
valid_rules AS (
  SELECT * FROM rule_lines
  WHERE start_num >= 0 AND start_num <= end_num AND end_num <= 4294967295
),
rules AS (SELECT DISTINCT * FROM valid_rules),
hits AS (
  SELECT line, ip,
         CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                   AND TRY_CAST(string_split(ip, '.')[1] AS INT) <= 255
                   AND TRY_CAST(string_split(ip, '.')[2] AS INT) <= 255
                   AND TRY_CAST(string_split(ip, '.')[3] AS INT) <= 255
                   AND TRY_CAST(string_split(ip, '.')[4] AS INT) <= 255
              THEN TRY_CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216
                 + TRY_CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
                 + TRY_CAST(string_split(ip, '.')[3] AS BIGINT) * 256
                 + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num,
         f
  FROM (SELECT line, string_split(line, '|') AS f, string_split(line, '|')[2] AS ip FROM access_log)
),
labelled AS (
  SELECT h.*, coalesce(r.region, '未知') AS region
  FROM hits h LEFT JOIN rules r ON h.ip_num BETWEEN r.start_num AND r.end_num
)
"""

HITS_BY_REGION_SQL = (
    "WITH" + RULES_SQL + "SELECT region, count(*) AS counts FROM labelled GROUP BY region"
)
HITS_BY_REGION_MATCHED_SQL = (
    "WITH"
    + RULES_SQL
    + """SELECT r.region, count(*) AS counts FROM hits h
JOIN valid_rules r ON h.ip_num BETWEEN r.start_num AND r.end_num GROUP BY r.region"""
)
HITS_BY_REGION_AND_SITE_SQL = (
    "WITH" + RULES_SQL + "SELECT region, f[3] AS site, count(*) AS counts FROM labelled GROUP BY ALL"
)
REGION_PER_HIT_SQL = "WITH" + RULES_SQL + "SELECT line, ip_num, region FROM labelled"
RANGE_JOIN_HITS_SQL = (
    "WITH"
    + RULES_SQL
    + """SELECT h.line, h.ip_num, r.start_num, r.end_num, r.region FROM hits h
JOIN valid_rules r ON h.ip_num BETWEEN r.start_num AND r.end_num"""
)
PARSE_IP_RULES_SQL = "WITH" + RULES_SQL + "SELECT start_num, end_num, region FROM valid_rules"
IP_RULE_OVERLAPS_SQL = (
    "WITH"
    + RULES_SQL
    + """SELECT a.start_num AS a_start, a.end_num AS a_end, a.region AS a_region,
       b.start_num AS b_start, b.end_num AS b_end, b.region AS b_region
FROM rules a JOIN rules b
  ON a.start_num <= b.end_num AND b.start_num <= a.end_num
 AND (a.start_num, a.end_num, a.region) < (b.start_num, b.end_num, b.region)"""
)
PARSE_ACCESS_LOG_SQL = "WITH" + RULES_SQL + "SELECT line, ip, ip_num FROM hits"
IPV4_TO_LONG_SQL = (
    "WITH" + RULES_SQL + "SELECT DISTINCT ip, ip_num FROM hits WHERE len(f) >= 2"
)
DISTINCT_IPS_BY_REGION_SQL = (
    "WITH"
    + RULES_SQL
    + """SELECT region, count(DISTINCT ip_num) AS distinct_ips FROM labelled
WHERE ip_num IS NOT NULL GROUP BY region"""
)
TOP_IPS_PER_REGION_SQL = (
    "WITH"
    + RULES_SQL
    + """, per_ip AS (SELECT region, ip_num, count(*) AS hits FROM labelled
WHERE ip_num IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY hits DESC, ip_num) AS rank
FROM per_ip)
SELECT region, CAST(rank AS INT) AS rank,
       concat_ws('.', ip_num // 16777216, (ip_num // 65536) % 256, (ip_num // 256) % 256, ip_num % 256) AS ip,
       ip_num, hits
FROM ranked WHERE rank <= 10"""
)
HITS_BY_REGION_HOUR_SQL = (
    "WITH"
    + RULES_SQL
    + """SELECT region,
       CASE WHEN regexp_full_match(f[1], '[0-9]{17}')
            THEN date_trunc('hour', TRY_STRPTIME(substr(f[1], 1, 14), '%Y%m%d%H%M%S')) END AS hour,
       count(*) AS counts
FROM labelled GROUP BY ALL"""
)
COUNT_ACCESS_LINES_SQL = "SELECT count(*) AS n_lines FROM access_log"


def geomean_sql(x: str) -> str:
    return f"""CASE WHEN count({x}) = 0 THEN NULL
            WHEN count_if({x} = 0) > 0 THEN 0.0
            WHEN count({x}) = 1 THEN max({x})
            WHEN count_if({x} < 0) % 2 = 1 THEN CAST('NaN' AS DOUBLE)
            ELSE exp(sum(CASE WHEN {x} <> 0 THEN ln(abs({x})) END) / count({x})) END"""


LATENCY_SQL = r"""CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+([.][0-9]+)?')
                   THEN TRY_CAST(f[9] AS DOUBLE) END"""

LATENCY_GEOMEAN_BY_SITE_REFERENCE_SQL = f"""
WITH t AS (SELECT f[3] AS site, {LATENCY_SQL} AS x
           FROM (SELECT string_split(line, '|') AS f FROM access_log WHERE line IS NOT NULL) WHERE len(f) >= 3)
SELECT site, {geomean_sql('x')} AS geomean_latency, count(x) AS n_values FROM t GROUP BY site
"""
LATENCY_GEOMEAN_BY_REGION_SQL = (
    "WITH"
    + RULES_SQL
    + f""", t AS (SELECT region, {LATENCY_SQL} AS x FROM labelled)
SELECT region, {geomean_sql('x')} AS geomean_latency, count(x) AS n_values FROM t GROUP BY region"""
)

ACCESS_LOG_TO_PARQUET_SQL = r"""
WITH f AS (SELECT string_split(line, '|') AS f FROM access_log WHERE line IS NOT NULL)
SELECT
  CASE WHEN regexp_full_match(f[1], '[0-9]{17}')
       THEN TRY_STRPTIME(substr(f[1], 1, 14), '%Y%m%d%H%M%S') + to_milliseconds(CAST(substr(f[1], 15, 3) AS INT)) END AS ts,
  f[2] AS ip,
  CASE WHEN regexp_full_match(f[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
            AND TRY_CAST(string_split(f[2], '.')[1] AS INT) <= 255 AND TRY_CAST(string_split(f[2], '.')[2] AS INT) <= 255
            AND TRY_CAST(string_split(f[2], '.')[3] AS INT) <= 255 AND TRY_CAST(string_split(f[2], '.')[4] AS INT) <= 255
       THEN TRY_CAST(string_split(f[2], '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(f[2], '.')[2] AS BIGINT) * 65536
          + TRY_CAST(string_split(f[2], '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(f[2], '.')[4] AS BIGINT) END AS ip_num,
  f[3] AS site, f[4] AS path, f[5] AS agent, f[6] AS referrer,
  CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS INT) END AS status,
  CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS bytes,
  CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[9] AS DOUBLE) END AS latency_ms
FROM f WHERE len(f) >= 9
"""

TRAFFIC_BY_REGION_AND_STATUS_SQL = (
    "WITH"
    + RULES_SQL
    + """, t AS (
  SELECT region,
         CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS INT) END AS status,
         CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS bytes
  FROM labelled
)
SELECT region,
       CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' END AS status_class,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM t GROUP BY ALL"""
)
TOP_REFERRER_HOSTS_BY_SITE_SQL = r"""
WITH f AS (SELECT string_split(line, '|') AS f FROM access_log WHERE line IS NOT NULL),
r AS (
  SELECT f[3] AS site, regexp_extract(f[6], '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)', 1) AS referrer_host
  FROM f WHERE len(f) >= 6 AND regexp_matches(f[6], '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)')
),
c AS (SELECT site, referrer_host, count(*) AS hits FROM r GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY hits DESC, referrer_host) AS INT) AS rank FROM c)
SELECT site, rank, referrer_host, hits FROM k WHERE rank <= 10
"""

DAILY_HITS_BY_REGION_SQL = (
    "WITH"
    + RULES_SQL
    + """, d AS (
  SELECT region, CAST(TRY_STRPTIME(substr(f[1], 1, 8), '%Y%m%d') AS DATE) AS day
  FROM labelled
  WHERE regexp_full_match(f[1], '[0-9]{17}') AND TRY_STRPTIME(substr(f[1], 1, 14), '%Y%m%d%H%M%S') IS NOT NULL
), c AS (SELECT region, day, count(*) AS counts FROM d GROUP BY ALL)
SELECT c.region, c.day, c.counts, coalesce(p.counts, 0) AS previous_counts, c.counts - coalesce(p.counts, 0) AS change
FROM c LEFT JOIN c p ON p.region = c.region AND p.day = c.day - 1"""
)
