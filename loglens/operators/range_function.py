"""A range lookup callable by name from SQL.

SQL users sometimes need ``region_of(ip_num)`` as a plain function. The function registered here
is SQL itself: a lookup of the point's bucket in a table of rules by bucket, which Spark turns into
an equi-join, and a choice among that bucket's rules. Nothing runs in Python, and the rules may
grow to any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.range_join import RangePlan, assert_disjoint, expand_ranges, plan_ranges

_BUCKET = "__range_bucket"


def register_range_function(
    spark: SparkSession,
    name: str,
    intervals: DataFrame,
    start: str,
    end: str,
    label: str,
    default: str | None,
    plan: RangePlan | None = None,
    check_disjoint: bool = True,
    already_distinct: bool = False,
) -> None:
    """Register SQL function ``name(point BIGINT) -> STRING`` over disjoint intervals.

    ``plan`` (from :func:`loglens.operators.plan_ranges`) supplies the bucket width; without it
    one aggregate measures the table first. Call the function in the select list of a subquery
    and aggregate outside it. The session also gets a view ``<name>_buckets`` and a function
    ``<name>_pick``, which it uses.
    """
    rules = intervals.select(start, end, label)
    if not already_distinct:
        rules = rules.distinct()
    plan = plan or plan_ranges(rules, start, end)
    if check_disjoint:
        assert_disjoint(rules, start, end, label, plan, already_distinct=True)
    rule = F.struct(F.col(start).cast("bigint").alias("low"), F.col(end).cast("bigint").alias("high"), F.col(label).cast("string").alias("label"))
    buckets = expand_ranges(rules, start, end, plan.shift).groupBy(F.col(_BUCKET).alias("bucket")).agg(F.collect_list(rule).alias("rules"))
    buckets.createOrReplaceTempView(f"{name}_buckets")
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}_pick(
              rules ARRAY<STRUCT<low: BIGINT, high: BIGINT, label: STRING>>, point BIGINT)
            RETURNS STRING
            RETURN get(filter(rules, r -> point BETWEEN r.low AND r.high), 0).label"""
    )
    fallback = "NULL" if default is None else "'" + default.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(point BIGINT) RETURNS STRING
            RETURN coalesce({name}_pick(
              (SELECT max(b.rules) FROM {name}_buckets b WHERE b.bucket = shiftright(point, {plan.shift})), point), {fallback})"""
    )
