"""Words, word hashes and shingles of Arrow text batches, computed with numpy.

A word is a run of ASCII letters and digits or non-ASCII characters, lower-cased; every Chinese,
Japanese or Korean character is a word of its own. Case, punctuation and white space therefore
never tell two texts apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are usable as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    for byte in range(128):
        if not chr(byte).isalnum():
            values[byte] = 0
    return values


_VALUES = _byte_values()
_IS_WORD = _VALUES != 0


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.cumprod(powers, dtype=np.uint64))
        return cls.up, cls.down


class Words(NamedTuple):
    """Words of a batch of texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    hash: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset at which each begins; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Places(NamedTuple):
    """Where the words of a batch stand: their bytes in ``data`` are ``start:start + length``."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray


def words(texts: pa.Array) -> Words:
    """Hash every word of every text."""
    return located_words(texts)[0]


def located_words(texts: pa.Array) -> tuple[Words, Places]:
    """Hash every word of every text, and say where it stands in the lower-cased texts."""
    data, offsets = text_buffer(pc.utf8_lower(texts))
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[rows] = inside[rows]
    begins |= (data >= 0xE3) & (data <= 0xED)
    start = np.flatnonzero(begins)
    if not len(start):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)), Places(data, start, start)
    up, down = _Powers.of(len(data))
    sums = np.add.reduceat(_VALUES[data] * up[: len(data)], start)
    length = np.add.reduceat(inside, start, dtype=np.int64)
    return Words(mix(sums * down[start]), np.searchsorted(start, offsets)), Places(data, start, length)


class Shingles(NamedTuple):
    """Runs of ``n`` words: the text of each run, its first word's position, and its hash."""

    row: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def shingles(found: Words, n: int) -> Shingles:
    """All runs of ``n`` consecutive words; a text of fewer words has one run of all its words."""
    counts = np.diff(found.first)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(counts)), runs)
    position = np.arange(first[-1]) - first[row]
    at = found.first[row] + position
    sums = np.zeros(len(at), np.uint64)
    padded = np.concatenate([found.hash, np.zeros(n, np.uint64)])
    for k in range(n):
        value = padded[at + k]
        if k:
            value = np.where(at + k < found.first[row + 1], value, np.uint64(0))
        sums = sums * _STEP + value
    return Shingles(row, position, mix(sums), first)


def runs_from(found: Words, at: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place ``at`` among all words of the batch; they must lie in one text."""
    up, down = _Powers.of(len(found.hash) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hash * up[: len(found.hash)], dtype=np.uint64)])
    return mix((sums[at + n] - sums[at]) * down[at])


def occurrence(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many equal values stand earlier in the same row."""
    order = np.lexsort((values, row))
    same = (row[order][1:] == row[order][:-1]) & (values[order][1:] == values[order][:-1])
    run_start = np.flatnonzero(np.concatenate([[True], ~same])) if len(values) else np.zeros(0, np.int64)
    rank = np.arange(len(values)) - np.repeat(run_start, np.diff(np.append(run_start, len(values))))
    out = np.empty(len(values), np.int64)
    out[order] = rank
    return out


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about 1 MB of text; one longer text is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)
