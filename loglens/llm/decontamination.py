"""Benchmark passages in training text, found by SimHash and verified by weighted shingles.

A document is read as windows as long as the benchmark items. Every window and item gets a 64-bit
SimHash of its word pairs. Windows start on a grid of up to eight words; each item is hashed from
every offset to the grid, so a verbatim passage always meets a fingerprint equal to its own. Four
16-bit blocks index the item fingerprints: of two that differ in at most ``RADIUS`` bits, one block
differs in at most a quarter of them, and all such block values are in the index. Candidates are
verified by weighted similarity of five-word shingles over the item's full length.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.shingles import Words, mix, shingles, slices, words
from loglens.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
RADIUS = 11
GRID = 8
ITEMS_AT_ONCE = 4096

_BLOCKS = 4
_FLIPS = np.array(
    [sum(1 << b for b in bits) for n in range(RADIUS // _BLOCKS + 1) for bits in combinations(range(16), n)], np.uint16
)


def grid_of(length: int) -> int:
    """Grid for items of ``length`` words: the widest of 1, 2, 4, 8 at which each offset leaves a window."""
    return min(GRID, 1 << int(math.log2(max(1, length // 2))))


def pair_bits(hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A row of 64 bits for each word with the word after it; ``last`` marks words that have none."""
    following = np.append(hashes[1:], np.uint64(0))
    pairs = mix(hashes * np.uint64(3) + np.where(last, np.uint64(0), following))
    return np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1)


def fingerprints(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash from the number of pairs that have each bit set, out of ``size`` pairs."""
    return np.packbits(sums * 2 > size, axis=1).view(np.uint64).ravel()


class Index:
    """Fingerprints of benchmark items by grid and window size, ready to look windows up."""

    def __init__(self, found: Words):
        self.items = [found.hash[a:b] for a, b in zip(found.first, found.first[1:])]
        by_size = defaultdict(list)
        for item, hashes in enumerate(self.items):
            if len(hashes) < WORDS:
                continue
            grid = grid_of(len(hashes))
            bits = pair_bits(hashes, np.arange(len(hashes)) == len(hashes) - 1).astype(np.int32)
            for offset in range(grid):
                size = (len(hashes) - 1 - offset) // grid * grid
                by_size[grid, size].append((fingerprints(bits[None, offset : offset + size].sum(axis=1), size)[0], item, offset))
        self.sizes = {key: self._blocks(entries) for key, entries in by_size.items()}
        self.shingles = [Counter(runs_of(h).tolist()) for h in self.items]
        seen = Counter(run for runs in self.shingles for run in runs)
        self.rarest = 1 + math.log(max(1, len(self.items)))
        self.weights = {run: 1 + math.log(len(self.items) / n) for run, n in seen.items()}

    @staticmethod
    def _blocks(entries: list[tuple[np.uint64, int, int]]) -> tuple:
        prints = np.array([e[0] for e in entries], np.uint64)
        lookups = []
        for block in range(_BLOCKS):
            own = (prints >> np.uint64(16 * block)).astype(np.uint16)
            values = (own[:, None] ^ _FLIPS[None, :]).ravel()
            order = np.argsort(values, kind="stable")
            begins = np.searchsorted(values[order], np.arange(65537)).astype(np.int32)
            lookups.append((begins, np.repeat(np.arange(len(entries), dtype=np.int32), len(_FLIPS))[order]))
        return prints, np.array([e[1] for e in entries]), np.array([e[2] for e in entries]), lookups

    def near(self, grid: int, size: int, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(window, item, offset)`` of all pairs of fingerprints within the radius."""
        prints, items, offsets, lookups = self.sizes[grid, size]
        for block, (begins, entries) in enumerate(lookups):
            value = (windows >> np.uint64(16 * block)).astype(np.uint16).astype(np.int64)
            count = begins[value + 1] - begins[value]
            window = np.repeat(np.arange(len(windows)), count)
            entry = entries[np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begins[value], count)]
            close = np.bitwise_count(windows[window] ^ prints[entry]) <= RADIUS
            yield window[close], items[entry[close]], offsets[entry[close]]

    def similarity(self, item: int, passage: np.ndarray) -> float:
        """Weighted Jaccard similarity of shingles; one that few items have weighs more."""
        ours, theirs = self.shingles[item], Counter(runs_of(passage).tolist())
        both = every = 0.0
        for run in ours.keys() | theirs.keys():
            weight = self.weights.get(run, self.rarest)
            both += weight * min(ours[run], theirs[run])
            every += weight * max(ours[run], theirs[run])
        return both / every if every else 0.0


def runs_of(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the runs of five words in one sequence of word hashes."""
    return shingles(Words(hashes, np.array([0, len(hashes)])), WORDS).hash


def passages(found: Words, index: Index) -> list[tuple[int, int, int, float]]:
    """``(text, item, first word, similarity)`` of every benchmark item's passages in a batch of texts."""
    counts = np.diff(found.first)
    candidates = set()
    last = np.zeros(len(found.hash), bool)
    last[found.first[1:][counts > 0] - 1] = True
    bits = pair_bits(found.hash, last)
    for grid in sorted({g for g, _ in index.sizes}):
        # Every text starts a new cell of the grid, so a result never depends on its neighbours.
        cells = -(-counts // grid)
        first = np.concatenate([[0], np.cumsum(cells)])
        padded = np.zeros((first[-1] * grid, 64), np.uint8)
        padded[np.repeat(first[:-1] * grid - found.first[:-1], counts) + np.arange(len(found.hash))] = bits
        sums = np.zeros((first[-1] + 1, 64), np.int32)
        np.cumsum(padded.reshape(-1, grid, 64).sum(axis=1, dtype=np.uint8), axis=0, dtype=np.int32, out=sums[1:])
        row = np.repeat(np.arange(len(counts)), cells)
        for size in (s for g, s in index.sizes if g == grid):
            wide = size // grid
            if len(sums) <= wide:
                continue
            prints = fingerprints(sums[wide:] - sums[:-wide], size)
            for window, item, offset in index.near(grid, size, prints):
                text = row[window]
                start = (window - first[text]) * grid - offset
                inside = start + offset + size <= counts[text]
                candidates.update(zip(text[inside].tolist(), item[inside].tolist(), np.maximum(start[inside], 0).tolist()))
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for text, item, start in sorted(candidates):
        at = found.first[text] + start
        passage = found.hash[at : min(at + len(index.items[item]), found.first[text + 1])]
        similarity = index.similarity(item, passage)
        if similarity >= SIMILARITY and similarity > best.get((text, item), (0.0, 0))[0]:
            best[text, item] = similarity, start
    return [(text, item, start, similarity) for (text, item), (similarity, start) in best.items()]


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """``(id, item_id, similarity, first_word)``: each document's best passage for each item it holds.

    Words are compared without case and punctuation; ``first_word`` counts from 0. Benchmark items
    of fewer than five words are too short to tell from common phrases and match nothing, as do
    null and empty texts. Repeated rows give repeated results; an empty input gives no rows.

    The benchmark is taken in blocks of bounded size, each held by every task that scans documents.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item"), F.col(f"`{text_column}`").alias("text")).where("item is not null and text is not null")
    blocks = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item_id long, similarity double, first_word int"

    def scan(block: pa.Table):
        names = block["item"].to_pylist()

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Index(words(block["text"].combine_chunks()))
            for batch in slices(batches):
                found = passages(words(batch.column("text")), index)
                text, item, start, similarity = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(text, pa.int64())),
                        pa.array([names[i] for i in item], pa.int64()),
                        pa.array(similarity, pa.float64()),
                        pa.array(start, pa.int32()),
                    ],
                    ["id", "item_id", "similarity", "first_word"],
                )

        return find

    found = [
        texts.mapInArrow(scan(items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == n).toArrow()), schema) for n in range(blocks)
    ]
    return reduce(DataFrame.union, found)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in the documents."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")
