"""DataFrame operators that Spark does not offer as a single call."""

from loglens.operators.aggregates import geometric_mean, geometric_mean_call, register_geometric_mean
from loglens.operators.asof_join import asof_join
from loglens.operators.lookup import dictionary_lookup
from loglens.operators.range_join import (
    RangePlan,
    assert_disjoint,
    expand_ranges,
    overlapping_ranges,
    plan_from_stats,
    plan_ranges,
    range_join,
    range_lookup,
    range_stats,
)
from loglens.operators.ranking import (
    dense_rank_by_histogram,
    global_position,
    rank_by_histogram,
    top_n_per_group,
)

__all__ = [
    "RangePlan",
    "asof_join",
    "assert_disjoint",
    "dense_rank_by_histogram",
    "dictionary_lookup",
    "expand_ranges",
    "geometric_mean",
    "geometric_mean_call",
    "global_position",
    "overlapping_ranges",
    "plan_from_stats",
    "plan_ranges",
    "range_join",
    "range_lookup",
    "range_stats",
    "rank_by_histogram",
    "register_geometric_mean",
    "top_n_per_group",
]
