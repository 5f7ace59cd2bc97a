"""Vector search against brute force; quotas, flow and the mix against their definitions."""

import numpy as np
from pyspark.sql import functions as F

from loglens.llm import mixing
from loglens.llm.vector_search import search_shard, top_k_inner_product


def brute_force(queries, vectors, k):
    found = {}
    for q, a in queries.items():
        scored = sorted((-sum(int(x) * int(y) for x, y in zip(a, b)), v) for v, b in vectors.items() if v != q)
        found[q] = [(v, -s) for s, v in scored[:k]]
    return found


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(3)
    vectors = {i: random.integers(-9, 9, 12).tolist() for i in range(300)}
    vectors |= {300 + i: vectors[i] for i in range(40)} | {400: [], 401: [5, 5]}
    queries = {i: vectors[i] for i in [0, 7, 20, 310, 401]}
    schema = "id long, vector array<long>"
    everything = [*vectors.items(), (500, None), (501, [1, None]), (None, [1, 2]), (7, vectors[7])]
    got = top_k_inner_product(
        spark.createDataFrame(list(queries.items()), schema), spark.createDataFrame(everything, schema).withColumn("score", F.lit(1)), 6
    ).collect()
    by_query = {q: [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in queries}
    assert by_query == brute_force(queries, vectors, 6)


def test_search_of_an_empty_table_is_empty(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    assert top_k_inner_product(none, none, 5).collect() == []


def test_pruned_search_and_large_integers_are_exact():
    random = np.random.default_rng(5)
    for scale in (50, 2**40):
        vectors = (random.standard_normal((3000, 16)) * scale * np.r_[np.full(4, 20), np.ones(12)]).astype(np.int64)
        ids = np.arange(3000)
        q, v, s = search_shard(ids[:9], vectors[:9], ids, vectors, 7)
        expected = brute_force({i: vectors[i] for i in range(9)}, dict(enumerate(vectors)), 7)
        clip = lambda x: min(max(x, -(2**63)), 2**63 - 1)
        got = {i: [(int(b), int(c)) for a, b, c in zip(q, v, s) if a == i] for i in range(9)}
        assert got == {i: [(b, clip(c)) for b, c in rows] for i, rows in expected.items()}


def test_targets_share_everything_and_respect_the_limit():
    sizes = {"a": 100, "b": 10, "c": 100, None: 0}
    targets = mixing.quotas_by_rank(sizes)
    assert abs(sum(targets.values()) - 210) < 1e-6
    assert targets["b"] <= 30 and targets[None] == 0
    assert abs(targets["c"] / targets["a"] - 3) < 1e-6


def test_flow_fills_quotas_and_repeats_only_where_needed():
    taken = mixing.route({("a",): 100, ("a", "b"): 50, ("b",): 10}, {"a": 100, "b": 90})
    assert sum(taken.values()) == 190
    assert taken[("a",)] == 100 and taken[("a", "b")] + taken[("b",)] == 90 and taken[("b",)] <= 30


def test_mix_is_near_its_quotas_and_repeatable(spark):
    rows = [(i, ["x", "y", None][i % 3], 5 + i % 7) for i in range(900)] + [(900, "x", 0), (901, "z", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("copies", F.lit("old"))
    mix = lambda d: mixing.mix_to_quotas(d, F.array("source"), F.col("size"), {"x": 3000, "y": 500, None: 5000})
    got = {r.doc_id: r.copies for r in mix(docs).collect()}
    assert len(got) == 902 and max(got.values()) <= 3 and got[900] == 0 and got[901] == 0
    for source, quota in (("x", 3000), ("y", 500), (None, 5000)):
        assert abs(sum(got[i] * n for i, s, n in rows if s == source) - quota) <= 6
    assert {r.doc_id: r.copies for r in mix(docs.repartition(5)).collect()} == got
    assert mix(docs.limit(0)).collect() == []
