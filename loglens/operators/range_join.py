"""Point-in-interval joins without a nested loop.

Spark plans ``point BETWEEN lo AND hi`` as a broadcast nested loop or a
cartesian product, which compares every point with every interval. Here each
interval is expanded to the fixed-width buckets it touches
(``explode(sequence(lo >> s, hi >> s))``) and points are equi-joined on
``point >> s``, with the ``BETWEEN`` kept as the join's residual condition.
A point has exactly one bucket, so no deduplication is needed, and the join
is an ordinary hash join that Spark can broadcast or shuffle.

The shift ``s`` trades expansion for candidates per bucket. It is chosen from
one small aggregate over the interval table: the smallest shift whose
expansion stays within ``max_expansion`` times the interval count. The same
pass gives the expanded row count, which is the checked size that decides
whether the interval side may be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bucket widths tried, as powers of two, smallest first.
SHIFT_CANDIDATES = (8, 12, 16, 20, 24, 28, 32)
# Default cap on expanded interval rows that may be broadcast (tens of MB).
MAX_BROADCAST_ROWS = 2_000_000
# A bucket of a shuffled join with more points than this is split.
POINTS_PER_PART = 500_000

_BUCKET = "__range_bucket"
_POINT_KEY = "__point_key"
_SALT = "__salt"
_CROWDED = "__crowded_bucket"
_PARTS = "__parts"


@dataclass(frozen=True)
class RangePlan:
    """How an interval table will be joined: bucket shift, size and strategy."""

    shift: int
    intervals: int
    expanded_rows: int
    broadcast: bool


def range_stats(start: str, end: str, shift: int | None = None) -> list[Column]:
    """Aggregate columns that measure an interval table for :func:`plan_from_stats`.

    They can run as their own aggregate or ride along another job as an
    ``Observation``.
    """
    shifts = (shift,) if shift is not None else SHIFT_CANDIDATES
    ok = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))
    aggs = [F.count_if(ok).alias("n")]
    for s in shifts:
        width = F.shiftright(F.col(end), s) - F.shiftright(F.col(start), s) + 1
        aggs.append(F.coalesce(F.sum(F.when(ok, width)), F.lit(0)).alias(f"e{s}"))
    return aggs


def plan_from_stats(
    stats: dict,
    shift: int | None = None,
    max_expansion: float = 4.0,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> RangePlan:
    """Pick the smallest shift whose expansion stays within ``max_expansion`` per interval."""
    shifts = (shift,) if shift is not None else SHIFT_CANDIDATES
    n = int(stats.get("n") or 0)
    chosen = shifts[-1]
    for s in shifts:
        if (stats.get(f"e{s}") or 0) <= max(max_expansion * n, 1):
            chosen = s
            break
    expanded = int(stats.get(f"e{chosen}") or 0)
    return RangePlan(chosen, n, expanded, expanded <= max_broadcast_rows)


def plan_ranges(
    intervals: DataFrame,
    start: str,
    end: str,
    shift: int | None = None,
    max_expansion: float = 4.0,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> RangePlan:
    """Measure an interval table in one aggregate and pick the bucket shift and strategy."""
    stats = intervals.agg(*range_stats(start, end, shift)).first().asDict()
    return plan_from_stats(stats, shift, max_expansion, max_broadcast_rows)


def expand_ranges(intervals: DataFrame, start: str, end: str, shift: int) -> DataFrame:
    """One row per (interval, bucket touched); reversed or NULL intervals are dropped."""
    ok = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))
    buckets = F.sequence(F.shiftright(F.col(start), shift), F.shiftright(F.col(end), shift))
    return intervals.where(ok).withColumn(_BUCKET, F.explode(buckets))


def split_buckets(
    keyed: DataFrame, expanded: DataFrame, shift: int, row_hash: Column, salt: int | None, points_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Points and intervals of a shuffled join with the part of their bucket that they go to.

    One hot address would put all of its rows into one bucket's task. Its bucket is spread over
    several parts by a hash of the whole point row, and the bucket's intervals are copied to each
    of them. All other intervals travel once.
    """
    if salt is None:
        bucket = F.shiftright(_POINT_KEY, shift)
        # Points without a number are counted as none: they lie in no bucket and are spread out already.
        size = F.count(F.when(F.col(_POINT_KEY) >= 0, 1))
        sizes = keyed.groupBy(F.greatest(bucket, F.lit(-1)).alias(_CROWDED)).agg(size.alias(_PARTS))
        parts = F.ceil(F.col(_PARTS) / points_per_part).cast("bigint").alias(_PARTS)
        crowded = F.broadcast(sizes.where(F.col(_PARTS) > points_per_part).select(_CROWDED, parts))
        keyed = keyed.join(crowded, bucket == F.col(_CROWDED), "left")
        expanded = expanded.join(crowded, F.col(_BUCKET) == F.col(_CROWDED), "left")
        parts = F.coalesce(F.col(_PARTS), F.lit(1).cast("bigint"))
    else:
        parts = F.lit(salt).cast("bigint")
    keyed = keyed.withColumn(_SALT, F.pmod(row_hash, parts)).drop(_CROWDED, _PARTS)
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))
    return keyed, expanded.withColumn(_SALT, copies).drop(_CROWDED, _PARTS)


def range_join(
    points: DataFrame,
    point: str,
    intervals: DataFrame,
    start: str,
    end: str,
    how: str = "inner",
    plan: RangePlan | None = None,
    extra_condition: Column | None = None,
    salt: int | None = None,
    points_per_part: int = POINTS_PER_PART,
) -> DataFrame:
    """Join each point with every interval holding it, both bounds inclusive.

    ``how`` is ``"inner"`` (points in no interval are dropped; a point in k
    intervals gives k rows) or ``"left"`` (points in no interval, and NULL
    points, are kept with NULL interval columns). Column names of the two
    sides must not collide. When the intervals are too large to broadcast,
    both sides are shuffled, and a bucket with more than ``points_per_part``
    points is split, so that a point with many rows gets its share of the
    tasks; ``salt`` splits every bucket in so many parts instead.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"range_join supports inner and left joins, not {how!r}")
    plan = plan or plan_ranges(intervals, start, end)
    expanded = expand_ranges(intervals, start, end, plan.shift)
    # A NULL point becomes a negative number, which lies in no bucket and no interval.
    # The key is then never NULL, so the optimizer adds no IS NOT NULL filter below the
    # join, which would evaluate the point's (possibly costly) expression twice.
    row_hash = F.xxhash64(*[F.col(c) for c in points.columns])
    # In a shuffle these numbers differ from row to row, so that NULL points are spread over all tasks.
    nowhere = F.lit(-1).cast("bigint") if plan.broadcast else F.lit(-1) - F.shiftrightunsigned(row_hash, 2)
    keyed = points.withColumn(_POINT_KEY, F.coalesce(F.col(point), nowhere))
    cond = (F.shiftright(keyed[_POINT_KEY], plan.shift) == expanded[_BUCKET]) & keyed[
        _POINT_KEY
    ].between(expanded[start], expanded[end])
    if plan.broadcast:
        expanded = F.broadcast(expanded)
    else:
        keyed, expanded = split_buckets(keyed, expanded, plan.shift, row_hash, salt, points_per_part)
        at = F.col(_POINT_KEY)
        cond = (F.shiftright(at, plan.shift) == F.col(_BUCKET)) & at.between(F.col(start), F.col(end)) & (keyed[_SALT] == expanded[_SALT])
    if extra_condition is not None:
        cond = cond & extra_condition
    return keyed.join(expanded, cond, how).drop(_POINT_KEY, _BUCKET, _SALT)


def overlapping_ranges(
    intervals: DataFrame,
    start: str,
    end: str,
    label: str,
    plan: RangePlan | None = None,
    already_distinct: bool = False,
) -> DataFrame:
    """Every unordered pair of distinct intervals sharing an address.

    Intervals are de-duplicated on (start, end, label) first (skipped when
    ``already_distinct``). A pair is written once, with ``a`` sorting before
    ``b`` on (start, end, label). Since ``a.start <= b.start``, the two
    overlap exactly when ``b.start`` lies in ``a``, so this is a range join of
    interval starts against the intervals.
    """
    rules = intervals.select(start, end, label).where(F.col(start) <= F.col(end))
    if not already_distinct:
        rules = rules.distinct()
    a = rules.select(
        F.col(start).alias("a_start"), F.col(end).alias("a_end"), F.col(label).alias("a_region")
    )
    b = rules.select(
        F.col(start).alias("b_start"), F.col(end).alias("b_end"), F.col(label).alias("b_region")
    )
    plan = plan or plan_ranges(intervals, start, end)
    a_first = F.struct("a_start", "a_end", "a_region") < F.struct("b_start", "b_end", "b_region")
    pairs = range_join(b, "b_start", a, "a_start", "a_end", "inner", plan, a_first)
    return pairs.select("a_start", "a_end", "a_region", "b_start", "b_end", "b_region")


def assert_disjoint(
    intervals: DataFrame,
    start: str,
    end: str,
    label: str,
    plan: RangePlan | None = None,
    already_distinct: bool = False,
) -> None:
    """Raise ``ValueError`` when two distinct intervals share an address.

    The search stops at the first few pairs, which the error names.
    """
    pairs = overlapping_ranges(intervals, start, end, label, plan, already_distinct).limit(3).collect()
    if pairs:
        shown = "; ".join(
            f"[{r.a_start}, {r.a_end}] {r.a_region!r} and [{r.b_start}, {r.b_end}] {r.b_region!r}" for r in pairs
        )
        raise ValueError(f"interval table has overlapping range pairs, for example {shown}")


def range_lookup(
    points: DataFrame,
    point: str,
    intervals: DataFrame,
    start: str,
    end: str,
    label: str,
    default: str | None,
    output: str = "region",
    plan: RangePlan | None = None,
    check_disjoint: bool = True,
    already_distinct: bool = False,
) -> DataFrame:
    """Label every point with the interval holding it: exactly one row per input row.

    Points in no interval, and NULL points, get ``default``. The intervals
    must be disjoint after removing exact duplicates; this is checked unless
    ``check_disjoint`` is false (then a point in k intervals gives k rows).
    """
    rules = intervals.select(start, end, label)
    if not already_distinct:
        rules = rules.distinct()
    plan = plan or plan_ranges(rules, start, end)
    if check_disjoint:
        assert_disjoint(rules, start, end, label, plan, already_distinct=True)
    renamed = rules.select(
        F.col(start).alias("__lo"), F.col(end).alias("__hi"), F.col(label).alias("__label")
    )
    joined = range_join(points, point, renamed, "__lo", "__hi", "left", plan)
    return joined.withColumn(output, F.coalesce(F.col("__label"), F.lit(default))).drop(
        "__lo", "__hi", "__label"
    )
