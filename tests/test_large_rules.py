"""Region jobs with a rule table too large to broadcast give the same results."""

import functools

import pytest

from loglens.plans import access, on_tables
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (on_tables.hits_by_region, access.HITS_BY_REGION_SQL),
        (on_tables.hits_by_region_matched, access.HITS_BY_REGION_MATCHED_SQL),
        (on_tables.region_per_hit, access.REGION_PER_HIT_SQL),
        (on_tables.range_join_hits, access.RANGE_JOIN_HITS_SQL),
        (on_tables.latency_geomean_by_region, access.LATENCY_GEOMEAN_BY_REGION_SQL),
        (on_tables.traffic_by_region_and_status, access.TRAFFIC_BY_REGION_AND_STATUS_SQL),
    ],
    ids=lambda case: getattr(case, "__name__", ""),
)
def test_shuffled_rules_give_the_same_rows(spark, sf001, monkeypatch, job, sql):
    monkeypatch.setattr(access, "load_rules", functools.partial(access.load_rules, max_broadcast_rows=0))
    assert_same(job(spark, sf001), sf001, sql)
