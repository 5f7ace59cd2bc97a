"""Near-duplicate documents by order MinHash.

A document's five-word runs are labelled with their occurrence number. Each of several hash
functions picks the document's three smallest labelled runs and keeps them in text order, so two
documents share a key only if they share runs *and* their order, which follows edit similarity.
Documents that share a key are candidates; a banded alignment of their runs verifies them.

Similarity is the number of runs aligned in order over the number of runs in either document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.shingles import Shingles, mix, occurrence, shingles, slices, words
from loglens.llm.storage import written
from loglens.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold shares one key with probability 0.8^3; of 16 keys it misses all once in 10^5.
KEYS = 16
PICKED = 3
# Larger groups of texts under one key are compared with more centres before what stays apart is compared.
SMALL_GROUP = 32
# Such a group is compared in blocks of about this many texts, each block with each.
BLOCK = 256

_LAST = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9FB21C651E98DF25)


def labelled_runs(texts: pa.Array, n: int = WORDS) -> tuple[Shingles, np.ndarray]:
    """The texts' runs of ``n`` words and a hash of each run with its occurrence number."""
    runs = shingles(words(texts), n)
    label = occurrence(runs.row, runs.hash).astype(np.uint64)
    return runs, np.where(label > 0, mix(runs.hash + label * _STEP), runs.hash)


def order_minhash(runs: Shingles, labelled: np.ndarray, keys: int = KEYS, picked: int = PICKED) -> np.ndarray:
    """A ``(texts, keys)`` array: hashes of each text's smallest labelled runs in text order."""
    filled = np.flatnonzero(np.diff(runs.first))
    out = np.zeros((len(runs.first) - 1, keys), np.uint64)
    if not len(filled):
        return out
    begin = runs.first[filled]
    group = np.repeat(np.arange(len(filled)), np.diff(runs.first)[filled])
    for k in range(keys):
        value = mix(labelled ^ mix(np.full(1, k + 1, np.uint64)))
        places = np.full((picked, len(filled)), len(labelled), np.int64)
        for p in range(picked):
            least = np.minimum.reduceat(value, begin)
            at = np.flatnonzero(value == least[group])
            at = at[least[group[at]] != _LAST]
            places[p, group[at]] = at
            value[at] = _LAST
        places.sort(axis=0)
        key = np.full(len(filled), k, np.uint64)
        padded = np.append(labelled, np.uint64(0))
        for p in range(picked):
            key = mix(key * _STEP + padded[places[p]])
        out[filled, k] = key
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of labelled runs that align in order, 0 if it cannot reach ``least``.

    Runs further apart than the band are not matched: any alignment that reaches ``least`` lies
    within it.
    """
    total = len(a) + len(b)
    needed = least / (1 + least) * total
    if not total or min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=False, return_indices=True)
    inside = abs(i - j) <= max(len(a), len(b)) - needed + 1e-9
    i, j = i[inside], j[inside]
    if len(i) < needed - 1e-9:
        return 0.0
    chain = j[np.argsort(i)]
    if (np.diff(chain) > 0).all():
        aligned = len(chain)
    else:
        ends: list[int] = []
        for place in chain.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        aligned = len(ends)
    similarity = aligned / (total - aligned)
    return similarity if similarity >= least - 1e-9 else 0.0


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        runs, labelled = labelled_runs(batch.column("text"))
        keys = pa.array(order_minhash(runs, labelled).view(np.int64).ravel())
        lists = pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, KEYS, dtype=np.int32), keys)
        counts = pa.array(np.diff(runs.first).astype(np.int32))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "low", "high")), counts, lists], ["id", "low", "high", "runs", "keys"])


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        runs, labelled = labelled_runs(batch.column("text"))
        data = labelled.astype(np.uint32)
        packed = [data[a:b].tobytes() for a, b in zip(runs.first, runs.first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], ["id", "runs"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similarity = np.array(
            [aligned_similarity(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)) for x, y in zip(batch.column("runs_a"), batch.column("runs_b"))],
            float,
        )
        checked = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similarity)], ["a", "b", "similarity"])
        yield checked.filter(pa.array(similarity > 0))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``(a, b, similarity)`` of those ``pairs (a, b)`` whose texts align."""
    pairs = written(pairs, "pairs")
    wanted = written(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "pair-ids")
    runs = written(texts.join(wanted, "id", "left_semi").mapInArrow(_runs_of, "id long, runs binary"), "pair-runs")
    side = lambda x: runs.select(F.col("id").alias(x), F.col("runs").alias(f"runs_{x}"))
    return written(
        pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_verify, "a long, b long, similarity double"), "links"
    )


def _alike(x: str, y: str) -> Column:
    """Whether two numbers of runs are close enough for the texts to reach the threshold."""
    return F.least(x, y) >= F.lit(SIMILARITY) * F.greatest(x, y)


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _stars(links: DataFrame) -> DataFrame:
    """``(id, part)``: documents linked to one centre get the same part."""
    both = links.union(links.select("b", "a"))
    nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(nearest.withColumnRenamed("a", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("least").alias("part"))


def _with_centre(members: DataFrame, order: Column) -> DataFrame:
    """Pairs ``(a, b)`` of each key's greatest member by ``order`` with the members outside its part."""
    part = F.col("part") if "part" in members.columns else F.col("id")
    members = members.withColumn("part", part)
    centre = members.groupBy("key").agg(F.max(F.struct(order.alias("order"), "id", "runs", "part")).alias("c"))
    centre = centre.select("key", F.col("c.id").alias("a"), F.col("c.runs").alias("runs_a"), F.col("c.part").alias("part_a"))
    return _ordered(members.join(centre, "key").where((F.col("part") != F.col("part_a")) & _alike("runs", "runs_a")).select("a", F.col("id").alias("b")))


def _across_parts(members: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` that share a key but stand in different parts."""
    other = members.select("key", F.col("id").alias("b"), F.col("runs").alias("runs_b"), F.col("part").alias("part_b"))
    return _ordered(members.join(other, "key").where((F.col("part") < F.col("part_b")) & _alike("runs", "runs_b")).select(F.col("id").alias("a"), "b"))


def _common_runs(texts: list[np.ndarray]) -> np.ndarray:
    """How many labelled runs each two texts have in common, in any order."""
    value = np.unique(np.concatenate(texts), return_inverse=True)[1]
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    order = np.argsort(value, kind="stable")
    value, row = value[order], row[order]
    common = np.zeros((len(texts), len(texts)), np.float32)
    width = 1 << 13
    for begin in range(0, int(value[-1]) + 1, width):
        a, b = np.searchsorted(value, [begin, begin + width])
        there = np.zeros((len(texts), width), np.float32)
        there[row[a:b], value[a:b] - begin] = 1
        common += there @ there.T
    return common


def _compare_blocks(group: pa.Table) -> pa.Table:
    """Links between texts of two blocks that stand in different parts."""
    ids, part, block = (group[c].to_numpy() for c in ("id", "part", "block"))
    texts = [np.frombuffer(x.as_py(), np.uint32) for x in group["words"]]
    length = np.array([len(t) for t in texts])
    # No more runs can align than the texts have in common.
    enough = _common_runs(texts) >= SIMILARITY / (1 + SIMILARITY) * (length[:, None] + length) - 1e-3
    one_block = group["x"][0].as_py() == group["y"][0].as_py()
    open_ = enough & (part[:, None] != part) & (ids[:, None] < ids) & (one_block | (block[:, None] != block))
    links = [(ids[i], ids[j]) for i, j in np.argwhere(open_) if aligned_similarity(texts[i], texts[j])]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})


def _linked_across_parts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """All links ``(a, b)`` between texts that share a key but stand in different parts, for large groups."""
    split = members.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x < y").select("key")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    open_ = written(members.join(split, "key").select("key", "id", "part", blocks.alias("blocks")), "split-groups")
    runs = texts.join(open_.select("id").distinct(), "id", "left_semi").mapInArrow(_runs_of, "id long, runs binary")
    runs = written(runs.dropDuplicates(["id"]).withColumnRenamed("runs", "words"), "split-runs")
    dealt = open_.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("key", "id", "part", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    return written(dealt.join(runs, "id").groupBy("key", "x", "y").applyInArrow(_compare_blocks, "a long, b long").distinct(), "links")


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, class_id)`` per document id: all members of a class carry its smallest id.

    Documents are in one class if links of similarity 0.8 or more join them, over any number of
    steps. Texts are compared whole and by their words alone; a text of fewer than five words is
    one run. Texts without words, empty and null ones among them, match only exact copies. Rows
    that share an id are one document; rows without an id take no part.

    Exact copies are represented by one of them. Of the documents under a key, the one that shares
    most keys overall is compared with each other one. What stays apart is compared across all
    parts in groups of up to 32. In larger ones it is compared with three more centres first: the
    two documents that lie closest to another and one at random. What still stays
    apart is compared in blocks, each with each, so no link between texts that share a key is missed.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).where("id is not null")
    hashed = texts.select("id", F.xxhash64("text").alias("low"), F.xxhash64(F.lit(1), "text").alias("high"), "text")
    sketches = written(hashed.mapInArrow(_sketch, "id long, low long, high long, runs int, keys array<long>"), "sketches")
    copies = written(
        sketches.join(sketches.groupBy("low", "high").agg(F.min("id").alias("first")), ["low", "high"]).select("id", "first"), "copies"
    )
    originals = sketches.join(copies.where("id = first").select("id").distinct(), "id", "left_semi").where("runs > 0")
    entries = originals.select("id", "runs", F.explode("keys").alias("key")).distinct()
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = written(entries.join(shared, "key"), "members")
    popular = members.groupBy("id").agg(F.sum("n").alias("shared"))
    first = verified(_with_centre(members.join(popular, "id"), F.struct("shared", "id")), texts)
    links = first.select("a", "b")

    parts = _stars(links)
    placed = members.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
    split = placed.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x < y").select("key")
    open_ = written(placed.join(split, "key"), "open-keys")
    closest = first.select("a", "similarity").union(first.select("b", "similarity")).groupBy(F.col("a").alias("id")).agg(F.max("similarity").alias("near"))
    large = written(open_.where(F.col("n") > SMALL_GROUP).join(closest, "id", "left"), "large-groups")
    pairs = _across_parts(open_.where(F.col("n") <= SMALL_GROUP))
    # A centre and the text closest to it tie for ``near``: the two orders of ids pick one each.
    for order in (F.struct("near", "id"), F.struct("near", -F.col("id")), F.xxhash64("key", "id")):
        pairs = pairs.union(_with_centre(large, order))
    links = links.union(verified(pairs.distinct(), texts).select("a", "b"))
    joined = written(connected_components(links).withColumnRenamed("component", "part"), "parts")
    regrouped = large.drop("part").join(joined, "id", "left").withColumn("part", F.coalesce("part", "id"))
    links = links.union(_linked_across_parts(regrouped, texts))
    same_text = copies.select(F.col("id").alias("a"), F.col("first").alias("b"))
    return connected_components(links.union(same_text)).withColumnRenamed("component", "class_id")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
