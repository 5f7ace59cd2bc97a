"""Exact top-k search by inner product with MaxScore.

Each vector component is a term with a posting per vector. Inside a shard every term's largest
possible contribution to a query is known, so once ``k`` good vectors are found, the terms split
into essential ones, whose postings are traversed for all vectors, and non-essential ones, which
are probed only for vectors that can still enter the top k. Shard results are merged by rank.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.sources.tables import read_table

QUERY_BLOCK = 4096
VECTOR_BLOCK = 8192
QUERIES_AT_ONCE = 256
SEED_VECTORS = 1024
TERMS_AT_ONCE = 8
PROBE_BELOW = 0.05


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows padded with zeros to ``width``."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width), np.int64)
    row = np.repeat(np.arange(len(lists)), lengths)
    column = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, column] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _magnitude(matrix: np.ndarray) -> int:
    return max(abs(int(matrix.min(initial=0))), abs(int(matrix.max(initial=0))))


def search_shard(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query id, vector id, score)`` of each query's best ``k`` vectors of one shard and their ties."""
    # Doubles add integers exactly below 2^53; beyond that, Python's integers do.
    exact = float if _magnitude(queries) * _magnitude(vectors) * queries.shape[1] < 2**53 else object
    queries, vectors = queries.astype(exact), vectors.astype(exact)
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    # Widest terms first, so that what is left open after the essential terms is small.
    order = np.argsort(-((high - low) * abs(queries).sum(axis=0)).astype(float), kind="stable")
    queries, vectors, low, high = queries[:, order], vectors[:, order], low[order], high[order]
    width = queries.shape[1]
    found = []
    for begin in range(0, len(queries), QUERIES_AT_ONCE):
        part, part_ids = queries[begin : begin + QUERIES_AT_ONCE], query_ids[begin : begin + QUERIES_AT_ONCE]
        most = np.maximum(part * low, part * high)
        least = np.minimum(part * low, part * high)
        rest = np.concatenate([np.cumsum(most[:, ::-1], axis=1)[:, ::-1], np.zeros((len(part), 1))], axis=1)
        own = part_ids[:, None] == ids[None, :]
        bar = np.full(len(part), -math.inf, dtype=object if exact is object else float)
        seed = part @ vectors[:SEED_VECTORS].T
        seed = np.where(own[:, :SEED_VECTORS], -math.inf, seed)
        if seed.shape[1] >= k:
            bar = np.sort(seed, axis=1)[:, -k]
        # Terms from `essential` on cannot lift a vector to the bar by themselves.
        gain = np.cumsum((most - least)[:, ::-1], axis=1)[:, ::-1]
        weak = gain + least.sum(axis=1)[:, None] < bar[:, None]
        essential = int((~weak).sum(axis=1).max(initial=0))
        score = part[:, :essential] @ vectors[:, :essential].T
        at = essential
        alive = (score + rest[:, at, None] >= bar[:, None]) & ~own
        while at < width and alive.mean() > PROBE_BELOW:
            to = min(width, at + TERMS_AT_ONCE)
            score = score + part[:, at:to] @ vectors[:, at:to].T
            at = to
            alive = (score + rest[:, at, None] >= bar[:, None]) & ~own
        q, v = np.nonzero(alive)
        total = score[q, v]
        while at < width and len(q):
            to = min(width, at + TERMS_AT_ONCE)
            total = total + (part[q, at:to] * vectors[v, at:to]).sum(axis=1)
            at = to
            still = total + rest[q, at] >= bar[q]
            q, v, total = q[still], v[still], total[still]
        if len(q):
            best = np.lexsort((ids[v], -total, q))
            q, v, total = q[best], v[best], total[best]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            q, v, total = q[rank < k], v[rank < k], total[rank < k]
            found.append((part_ids[q], ids[v], total))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    names, hits, totals = (np.concatenate(x) for x in zip(*found))
    if exact is object:
        totals = np.array([min(max(int(t), -(2**63)), 2**63 - 1) for t in totals], np.int64)
    return names, hits, totals.astype(np.int64)


def top_k_inner_product(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors of largest inner product, ties to the smaller id.

    Both inputs are ``(id long, vector array<long>)``. A query never finds the vector of its own
    id. Shorter vectors count as padded with zeros; exact repeats count once; null vectors, or
    those with null components, take no part. Fewer than ``k`` vectors give all of them, and an
    empty input gives no rows. A score beyond 64 bits is returned as the nearest long.

    Queries and vectors meet in blocks of bounded size, so no task holds more than one block of each.
    """
    usable = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    queries = queries.select("id", "vector").where(usable).distinct()
    vectors = vectors.select("id", "vector").where(usable).distinct()
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    vector_blocks = max(1, math.ceil(vectors.count() / VECTOR_BLOCK))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.select("*", block(query_blocks).alias("query_block"), numbers(vector_blocks).alias("vector_block"))
    right = vectors.select("*", block(vector_blocks).alias("vector_block"), numbers(query_blocks).alias("query_block"))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not stored.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        width = max(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))) for t in (asked, stored))
        if not width:
            asked_matrix, stored_matrix = np.zeros((asked.num_rows, 1), np.int64), np.zeros((stored.num_rows, 1), np.int64)
        else:
            asked_matrix, stored_matrix = _matrix(asked["vector"], width), _matrix(stored["vector"], width)
        found = search_shard(asked["id"].to_numpy(), asked_matrix, stored["id"].to_numpy(), stored_matrix, k)
        return pa.table(list(map(pa.array, found)), names)

    keys = ["query_block", "vector_block"]
    shards = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return shards.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, components scaled to whole 64ths."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors = (
        read_table(spark, folder, "embeddings")
        .where(F.forall("embedding", finite))
        .select(
            F.col("vec_id").alias("id"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"),
        )
    )
    return top_k_inner_product(vectors.where("id % 20 = 0"), vectors, 20)
