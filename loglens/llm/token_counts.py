"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are split into words, and the distinct words of a batch lie end to end in one numpy array of
symbols. Every round looks up the rank of all neighbouring pairs and merges, in all words at once,
each word's pair of lowest rank. Words without a pair left drop out; the symbols that survive are
their tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from loglens.sources.tables import read_table

# How byte-level vocabularies cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A word never reaches over the place where white space follows other text.
CUT = regex.compile(r"(?<=\S)\s")
PIECE = 1 << 20
NO_PAIR = np.iinfo(np.int64).max
TOKEN_LIMIT = 512


@dataclass(frozen=True)
class Merges:
    """The merges of a vocabulary as arrays, some 2 MB for 50,000 of them."""

    byte_symbols: np.ndarray  # symbol of each byte
    pairs: np.ndarray  # the pairs that merge, as left * symbols + right, sorted
    ranks: np.ndarray  # rank of each of these pairs
    merged: np.ndarray  # symbol that the pair of each rank becomes
    symbols: int
    specials: tuple[str, ...]  # texts that are one token wherever they stand
    unknown_letters: frozenset[str]  # letters and digits too new for the vocabulary's own library


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next one free from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


def _unknown_letters() -> frozenset[str]:
    """Letters and digits for :data:`WORDS` that the tokenizer library, with older Unicode tables, takes for neither."""
    split = pre_tokenizers.ByteLevel(add_prefix_space=False)
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    unknown = set()
    for kind, mark in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        characters = regex.findall(kind, everything)
        spans = (span for _, span in split.pre_tokenize_str("".join(f" {mark}{c}{mark}" for c in characters)))
        unknown |= set(characters) - {characters[start // 4] for start, end in spans if end - start == 4}
    return frozenset(unknown)


def load_merges(path: str) -> Merges:
    """Read a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, splitter = content["model"], content["pre_tokenizer"]
    if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or content["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    ids = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right, merged = (np.array([ids[word] for word in column]) for column in zip(*((a, b, a + b) for a, b in merges)))
    # Merging all places of a pair at once is only right if no symbol is used before it can arise.
    arises = np.full(max(ids.values()) + 1, -1)
    np.maximum.at(arises, merged, np.arange(len(merged)))
    if (np.maximum(arises[left], arises[right]) >= np.arange(len(merged))).any():
        raise ValueError(f"{path} has merges out of order")
    pairs = left * len(arises) + right
    order = np.argsort(pairs)
    return Merges(
        np.array([ids[letter] for letter in _byte_letters()]), pairs[order], order, merged, len(arises),
        tuple(t["content"] for t in content["added_tokens"]), _unknown_letters(),
    )


def _ranks(merges: Merges, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    wanted = left * merges.symbols + right
    at = np.minimum(np.searchsorted(merges.pairs, wanted), len(merges.pairs) - 1)
    return np.where(merges.pairs[at] == wanted, merges.ranks[at], NO_PAIR)


def tokens_per_word(words: list[bytes], merges: Merges) -> np.ndarray:
    """Number of tokens of each non-empty word."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    symbols = merges.byte_symbols[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), counts)
    # The pair at a place is its symbol with the next one of the same word.
    rank = np.full(len(symbols), NO_PAIR)
    inside = np.flatnonzero(word[:-1] == word[1:])
    rank[inside] = _ranks(merges, symbols[inside], symbols[inside + 1])
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lengths = np.diff(np.r_[starts, len(word)])
        lowest = np.minimum.reduceat(rank, starts)
        open_words = np.repeat(lowest < NO_PAIR, lengths)
        if not open_words.all():
            counts[word[starts]] = lengths
            symbols, word, rank = symbols[open_words], word[open_words], rank[open_words]
            lengths, lowest = lengths[lowest < NO_PAIR], lowest[lowest < NO_PAIR]
            if not len(symbols):
                break
        hits = np.flatnonzero(rank == np.repeat(lowest, lengths))
        # In a run like "aaaa" the pairs overlap: every second one merges.
        run_starts = np.r_[True, (np.diff(hits) != 1) | (word[hits[1:]] != word[hits[:-1]])]
        in_run = np.arange(len(hits)) - np.maximum.accumulate(np.where(run_starts, np.arange(len(hits)), 0))
        hits = hits[in_run % 2 == 0]
        symbols[hits] = merges.merged[rank[hits]]
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        changed = (np.cumsum(keep) - 1)[hits]
        symbols, word, rank = symbols[keep], word[keep], rank[keep]
        changed = np.r_[changed, changed[changed > 0] - 1]
        rank[changed] = NO_PAIR
        changed = changed[changed < len(word) - 1]
        changed = changed[word[changed] == word[changed + 1]]
        rank[changed] = _ranks(merges, symbols[changed], symbols[changed + 1])
    return counts


def _pieces(text: str) -> Iterator[str]:
    """``text`` in parts of about a million characters that no word reaches over."""
    start = 0
    while len(text) - start > PIECE:
        cut = CUT.search(text, start + PIECE)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _words(text: str, merges: Merges) -> list[str]:
    if text.isascii() or merges.unknown_letters.isdisjoint(text):
        return WORDS.findall(text)
    split = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return [text[start:end] for _, (start, end) in split.pre_tokenize_str(text)]


def count_tokens(texts: list[str], merges: Merges) -> np.ndarray:
    """Number of tokens of each text."""
    totals = np.zeros(len(texts), np.int64)
    special = regex.compile("|".join(map(regex.escape, merges.specials))) if merges.specials else None
    owners: list[int] = []
    held: list[list[str]] = []
    size = 0

    def flush() -> None:
        number = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(held)))}
        if number:
            tokens = tokens_per_word([word.encode() for word in number], merges)
            for owner, words in zip(owners, held):
                totals[owner] += tokens[np.fromiter(map(number.__getitem__, words), np.int64, len(words))].sum()
        owners.clear()
        held.clear()

    for i, text in enumerate(texts):
        parts = [text]
        if special is not None and special.search(text):
            parts = special.split(text)
            totals[i] += len(parts) - 1
        for piece in chain.from_iterable(map(_pieces, parts)):
            owners.append(i)
            held.append(_words(piece, merges))
            size += len(piece)
            if size >= PIECE:
                flush()
                size = 0
    flush()
    return totals


def token_counts(texts: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row ``(id, n_bytes, n_tokens)`` per text: its length in UTF-8 and in tokens.

    ``tokenizer`` is the path of the vocabulary file, which the driver reads and sends to the tasks.
    Special tokens are counted where a text spells them, none are added. A null or empty text has 0
    of both. Repeated rows each give their row, an empty table none; other columns are not read.
    Long texts are worked on piece by piece.
    """
    merges = texts.sparkSession.sparkContext.broadcast(load_merges(tokenizer))
    narrow = texts.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(count_tokens(batch.column("text").to_pylist(), merges.value))
            yield pa.RecordBatch.from_arrays([batch.column("id"), counts], ["id", "n_tokens"])

    sized = narrow.select(F.struct("id", F.octet_length("text").cast("long").alias("n_bytes")).alias("id"), "text")
    kind = narrow.schema["id"].dataType.simpleString()
    counted = sized.mapInArrow(count, f"id struct<id:{kind},n_bytes:long>, n_tokens long")
    return counted.select("id.id", "id.n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(read_table(spark, folder, "documents"), tokenizer)
    return counts.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )
