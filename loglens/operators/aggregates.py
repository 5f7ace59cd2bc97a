"""Aggregates: the geometric mean, in a JVM form and a SQL-registered form.

The geometric mean is the n-th root of the product of n values. Multiplying
doubles overflows quickly (the integers 1..171 already reach infinity), so the
mean is taken over logarithms. ``ln(0)`` is NULL in Spark, and a sign is lost
by ``abs``, so zeros and negatives are counted alongside:

- no values: NULL
- any zero: 0
- a single value: that value
- an odd number of negatives: NaN
- otherwise: ``exp(sum(ln|x|) / n)``

:func:`geometric_mean` builds this from built-in aggregates, so Spark runs it
with partial (map-side) aggregation and a hot group costs nothing extra.
:func:`register_geometric_mean` gives SQL a function of such totals, so that a statement runs the
same built-in aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loglens.functions.fields import _col


def _mean_of_totals(n: Column, zeros: Column, negatives: Column, log_sum: Column, largest: Column) -> Column:
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(zeros > 0, F.lit(0.0))
        .when(n == 1, largest.cast("double"))
        .when(negatives % 2 == 1, F.lit(float("nan")))
        .otherwise(F.exp(log_sum / n))
    )


def _totals(x: Column) -> dict[str, Column]:
    return {
        "n": F.count(x),
        "zeros": F.count_if(x == 0),
        "negatives": F.count_if(x < 0),
        "log_sum": F.sum(F.when(x != 0, F.ln(F.abs(x)))),
        "largest": F.max(x),
    }


def geometric_mean(x: Column | str) -> Column:
    """Aggregate expression for the geometric mean of ``x``; NULL values are skipped."""
    return _mean_of_totals(**_totals(_col(x)))


def geometric_mean_totals(x: Column | str) -> Column:
    """Aggregate expression for what a group adds to the geometric mean of a larger one."""
    return F.struct(*[total.alias(name) for name, total in _totals(_col(x)).items()])


def geometric_mean_from_totals(totals: str) -> Column:
    """Aggregate expression for the geometric mean over groups with :func:`geometric_mean_totals`."""
    merged = {name: F.sum(f"{totals}.{name}") for name in ("n", "zeros", "negatives", "log_sum")}
    return _mean_of_totals(**merged, largest=F.max(f"{totals}.largest"))


# Finishes the totals of a group; NULL for one without values.
GEOMETRIC_MEAN_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
  v STRUCT<n: BIGINT, zeros: BIGINT, negatives: BIGINT, log_sum: DOUBLE, largest: DOUBLE>)
RETURNS DOUBLE
RETURN CASE WHEN v.n = 0 THEN NULL
            WHEN v.zeros > 0 THEN 0D
            WHEN v.n = 1 THEN v.largest
            WHEN v.negatives % 2 = 1 THEN double('NaN')
            ELSE exp(v.log_sum / v.n) END
"""


def register_geometric_mean(spark: SparkSession, name: str = "geometric_mean") -> None:
    """Register the SQL function ``name``, to be called as :func:`geometric_mean_call` writes it."""
    spark.sql(GEOMETRIC_MEAN_FUNCTION_SQL.format(name=name))


def geometric_mean_call(name: str, value: str) -> str:
    """SQL text that aggregates the expression ``value`` with the registered function ``name``."""
    return (
        f"{name}(named_struct('n', count({value}), 'zeros', count_if({value} = 0), 'negatives', count_if({value} < 0), "
        f"'log_sum', sum(ln(abs(nullif({value}, 0)))), 'largest', CAST(max({value}) AS DOUBLE)))"
    )
