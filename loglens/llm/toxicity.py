"""Toxicity of whole texts from a string-kernel support vector machine.

The kernel of two sentences adds up how alike their words are, each with each. Two words are alike
by the letter subsequences they share, gaps allowed and discounted, so ``id-iot``, ``idxiot`` and
``i d i o t`` stay close to the insult they hide. A Nyström map over landmark words turns every
sentence into a small vector.

Labels are known for documents, not for their sentences. The machine is first trained on all
sentences under the label of their document; then, in turns, a toxic document speaks only through
the sentences that the machine finds toxic, its worst one at least, and the machine is trained
again. A text is judged by its worst sentence and by how many and how large a share of its
sentences fall on the toxic side, on a scale fitted to the labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.shingles import Places, Words, located_words, slices
from loglens.llm.storage import written
from loglens.sources.tables import read_table

TOXIC_TEXTS = 1000
CLEAN_TEXTS = 4000
# At most so many sentences of either label train the machine.
SENTENCES = 40000
SENTENCE_WORDS = 32
TOXIC_LANDMARKS = 256
CLEAN_LANDMARKS = 64
TURNS = 5
RIDGE = 3e-5
DECAY = 0.7
SPAN = 5
POWER = 3
LONGEST = 20
_LETTERS = 32
_CODES = _LETTERS**3
_SENTENCE_END = r"[.!?]+(\s|$)"
# Everything but letters and white space; inside a word it hides letters.
_FILLING = r"[^\p{L}\s]+"
THRESHOLD = 0.7
REMEMBERED_WORDS = 1 << 21
_AT_ONCE = 128


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes as numbers below 32: a to z are 1 to 26, the bytes of other letters share the rest."""
    return np.where((data >= 97) & (data <= 122), data - 96, np.where(data >= 128, 27 + data % 5, 0)).astype(np.int64)


def subsequences(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and weights of the three-letter subsequences, at most ``SPAN`` long, of words of one length.

    ``words`` has a row per word, already as letter numbers. Equal subsequences of a word are
    added up in the first of them, so the squared weights sum to the kernel of the word with itself.
    """
    n = words.shape[1]
    triples = [(i, j, k) for i in range(n) for j in range(i + 1, n) for k in range(j + 1, min(n, i + SPAN))]
    i, j, k = np.array(triples).T
    codes = (words[:, i] * _LETTERS + words[:, j]) * _LETTERS + words[:, k]
    weights = np.broadcast_to(DECAY ** (k - i - 2.0), codes.shape)
    order = np.argsort(codes, axis=1, kind="stable")
    codes, weights = np.take_along_axis(codes, order, 1), np.take_along_axis(weights, order, 1)
    starts = np.ones(codes.shape, bool)
    starts[:, 1:] = codes[:, 1:] != codes[:, :-1]
    at = np.flatnonzero(starts)
    summed = np.zeros(codes.size)
    summed[at] = np.add.reduceat(weights.ravel(), at)
    return codes, summed.reshape(codes.shape)


def _as_letters(words: list[str]) -> list[np.ndarray]:
    """Letter numbers of each word between two zeros, which mark where it begins and ends."""
    return [np.pad(_letters(np.frombuffer(w.encode()[:LONGEST], np.uint8)), 1) for w in words]


class ToxicityModel(NamedTuple):
    """``plane`` holds the machine's weights on the kernels with the ``landmarks``, which are words.

    A sentence's margin is the sum of its words' values and ``offset``.
    """

    landmarks: tuple[str, ...]
    plane: np.ndarray
    offset: float
    scale: tuple[float, ...] = (1.0, 0.0, 0.0, 0.0)
    name: int = 0

    def kernels(self, words: np.ndarray) -> np.ndarray:
        """Kernel of words of one length with every landmark."""
        codes, weights = subsequences(words)
        weights = weights / np.sqrt((weights**2).sum(axis=1, keepdims=True))
        out = np.einsum("wt,wtl->wl", weights.astype(np.float32), _landmark_table(self.landmarks)[codes], optimize=False)
        return out**POWER

    def values(self, words: np.ndarray) -> np.ndarray:
        """What each word adds to the margin of its sentence."""
        return np.concatenate([self.kernels(words[a : a + _AT_ONCE]) @ self.plane for a in range(0, len(words), _AT_ONCE)])

    def scores(self, signals: np.ndarray) -> np.ndarray:
        return _logistic(signals @ np.array(self.scale))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@lru_cache(maxsize=1)
def _landmark_table(landmarks: tuple[str, ...]) -> np.ndarray:
    """Subsequence weights of each landmark. Every Python worker makes its own: the words travel, not the table."""
    table = np.zeros((_CODES, len(landmarks)), np.float32)
    for at, word in enumerate(_as_letters(landmarks)):
        codes, weights = subsequences(word[None, :])
        np.add.at(table[:, at], codes[0], (weights[0] / math.sqrt((weights**2).sum())).astype(np.float32))
    return table


def nystrom_map(model: ToxicityModel) -> np.ndarray:
    """Matrix from kernels with the landmarks to vectors whose inner products are the kernels."""
    kernels = _by_length(list(model.landmarks), model.kernels)
    values, vectors = np.linalg.eigh((kernels + kernels.T) / 2)
    kept = values > 1e-3 * values.max()
    return (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)


def _fit_plane(x: np.ndarray, label: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Newton steps on the squared hinge loss; the last column of ``x`` is constant and free."""
    plane = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * RIDGE
    ridge[-1, -1] = 1e-9
    for _ in range(30):
        inside = np.flatnonzero((label * (x @ plane) < 1) & (cost > 0))
        gram, pull = ridge.copy(), np.zeros(x.shape[1])
        for at in np.array_split(inside, len(inside) // 4096 + 1):
            rows = x[at].astype(np.float64)
            gram += (rows * cost[at, None]).T @ rows
            pull += rows.T @ (cost[at] * label[at])
        new = np.linalg.solve(gram, pull)
        if np.allclose(new, plane, atol=1e-6):
            break
        plane = new
    return plane


def train_machine(x: np.ndarray, toxic: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Weights of the plane between sentences ``x`` of clean texts and the toxic ones of toxic texts.

    ``text`` numbers the text of each sentence, ``toxic`` is that text's label.
    """
    label = np.where(toxic, 1.0, -1.0)
    cost = 1.0 / np.bincount(text)[text]
    for _ in range(TURNS):
        for side in (toxic, ~toxic):
            cost[side] *= 0.5 / cost[side].sum()
        plane = _fit_plane(x, label, cost)
        margin = x @ plane
        worst = np.full(text.max() + 1, -np.inf)
        np.maximum.at(worst, text, margin)
        cost = np.where(~toxic | (margin >= 0.5) | (margin == worst[text]), 1.0, 0.0)
    return plane


def _by_length(words: list[str], function) -> np.ndarray:
    """Apply ``function`` to words grouped by length, results in the order of ``words``."""
    coded = _as_letters(words)
    lengths = np.array([len(w) for w in coded])
    out = None
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        found = np.concatenate([function(np.stack([coded[i] for i in at[a : a + _AT_ONCE]])) for a in range(0, len(at), _AT_ONCE)])
        out = np.zeros((len(words), *found.shape[1:]), np.float32) if out is None else out
        out[at] = found
    return out


class _Known:
    """Values of words met before, by hash; a Python worker keeps them from task to task."""

    name = None
    hashes = np.zeros(0, np.uint64)
    values = np.zeros(0, np.float32)


def _values_of(model: ToxicityModel, hashes: np.ndarray, start: np.ndarray, length: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Values of distinct words; a long one is as toxic as its worst piece of ``LONGEST`` letters."""
    step = LONGEST // 2
    pieces = np.maximum(1, -(-(length - LONGEST) // step) + 1)
    word = np.repeat(np.arange(len(start)), pieces)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin, size = start[word] + nth * step, np.minimum(LONGEST, length[word] - nth * step)
    out = np.full(len(start), -np.inf, np.float32)
    for n in range(3, LONGEST + 1):
        at = np.flatnonzero(size == n)
        if len(at):
            np.maximum.at(out, word[at], model.values(np.pad(_letters(data[begin[at][:, None] + np.arange(n)]), ((0, 0), (1, 1)))))
    return out


def word_values(model: ToxicityModel, found: Words, places: Places) -> np.ndarray:
    """The value of every word, computed once per distinct word."""
    if _Known.name != model.name or len(_Known.hashes) > REMEMBERED_WORDS:
        _Known.name, _Known.hashes, _Known.values = model.name, np.zeros(0, np.uint64), np.zeros(0, np.float32)
    hashes, first, back = np.unique(found.hash, return_index=True, return_inverse=True)
    at = np.searchsorted(_Known.hashes, hashes)
    new = np.ones(len(hashes), bool)
    inside = at < len(_Known.hashes)
    new[inside] = _Known.hashes[at[inside]] != hashes[inside]
    values = np.empty(len(hashes), np.float32)
    values[~new] = _Known.values[at[~new]]
    source = first[new]
    values[new] = _values_of(model, hashes[new], places.start[source], places.length[source], places.data)
    _Known.hashes = np.insert(_Known.hashes, at[new], hashes[new])
    _Known.values = np.insert(_Known.values, at[new], values[new])
    return values[back]


def _plain(texts: pa.Array) -> pa.Array:
    """Letters and white space only, each sentence on a line of its own."""
    return pc.replace_substring_regex(pc.replace_substring_regex(texts, _SENTENCE_END, "\n"), _FILLING, "")


class Sentences(NamedTuple):
    """Words of three bytes or more, by number, where each sentence begins among them, and its text's row."""

    word: np.ndarray
    first: np.ndarray
    row: np.ndarray


def sentences(found: Words, places: Places) -> Sentences:
    """The sentences of plain texts; one of more than ``SENTENCE_WORDS`` words is cut into pieces."""
    word = np.flatnonzero(places.length >= 3)
    row = found.row[word]
    line = np.searchsorted(np.flatnonzero(places.data == 10), places.start[word])
    new = np.ones(len(word), bool)
    new[1:] = (row[1:] != row[:-1]) | (line[1:] != line[:-1])
    begin = np.flatnonzero(new)
    place = np.arange(len(word)) - np.repeat(begin, np.diff(np.append(begin, len(word))))
    first = np.flatnonzero(place % SENTENCE_WORDS == 0)
    return Sentences(word, first, row[first])


def _spelled_out(found: Words, places: Places) -> Iterator[tuple[int, str]]:
    """Words spelled as single letters with gaps: the text's row and the letters joined."""
    single = places.length == 1
    edge = np.flatnonzero(np.diff(np.concatenate([[0], single.astype(np.int8), [0]])))
    row = found.row
    for begin, end in zip(edge[::2], edge[1::2]):
        if end - begin >= 4:
            for text in np.unique(row[begin:end]):
                own = np.arange(begin, end)[row[begin:end] == text]
                yield int(text), bytes(places.data[places.start[own]]).decode("latin-1")


def text_signals(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """A row per text: its worst margin, its number and share of toxic sentences, each bounded, and 1."""
    found, places = located_words(_plain(texts))
    spoken = sentences(found, places)
    worst, hits = np.full(len(texts), -np.inf), np.zeros(len(texts))
    if len(spoken.first):
        used = Words(found.hash[spoken.word], found.first)
        values = word_values(model, used, Places(places.data, places.start[spoken.word], places.length[spoken.word]))
        margins = np.add.reduceat(values.astype(np.float64), spoken.first) + model.offset
        np.maximum.at(worst, spoken.row, margins)
        hits += np.bincount(spoken.row, weights=margins > 0, minlength=len(texts))
    for text, word in _spelled_out(found, places):
        for begin in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2):
            margin = model.values(_as_letters([word[begin : begin + LONGEST]])[0][None, :])[0] + model.offset
            worst[text] = max(worst[text], margin)
            hits[text] += margin > 0
    share = hits / np.maximum(np.bincount(spoken.row, minlength=len(texts)), 1)
    return np.column_stack([np.clip(worst, -2, 4), np.minimum(hits, 5), np.minimum(10 * share, 3), np.ones(len(texts))])


def _sentence_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of every sentence, joined by spaces, with the id and label of its text."""
    for batch in slices(batches):
        found, places = located_words(_plain(batch.column("text")))
        spoken = sentences(found, places)
        data, start, end = places.data.tobytes(), places.start[spoken.word], (places.start + places.length)[spoken.word]
        words = [data[a:b] for a, b in zip(start.tolist(), end.tolist())]
        cuts = [*spoken.first.tolist(), len(words)]
        joined = pa.array([b" ".join(words[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()).cast(pa.string())
        row = pa.array(spoken.row)
        yield pa.RecordBatch.from_arrays([batch.column("id").take(row), batch.column("toxic").take(row), joined], ["id", "toxic", "words"])


def _sentence_vectors(model: ToxicityModel, nystrom: np.ndarray):
    """Arrow function from ``words`` to the sentence's vector: the sum of those of its words."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                spoken = [s.split(" ") for s in part.column("words").to_pylist()]
                distinct, at = np.unique([w for s in spoken for w in s], return_inverse=True)
                words = _by_length(distinct.tolist(), model.kernels) @ nystrom
                out = np.add.reduceat(words[at], np.cumsum([0, *map(len, spoken[:-1])]))
                packed = pa.array([v.tobytes() for v in out], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("toxic"), packed], ["id", "toxic", "vector"])

    return vectors


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on ``docs (id, text)`` and ``labels (id, toxic 0 or 1)``; None without words of both labels.

    At most ``TOXIC_TEXTS`` toxic and ``CLEAN_TEXTS`` clean documents are used, and ``SENTENCES``
    sentences of each, those of smallest hash, so that the same input gives the same model.
    Landmarks are the words that stand out most in toxic texts, and the commonest others.
    """
    chosen = labels.where("id is not null and toxic is not null").select("id", F.col("toxic").cast("int").alias("toxic")).distinct()
    first = lambda toxic, n: chosen.where(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(n)
    ids = written(first(1, TOXIC_TEXTS).union(first(0, CLEAN_TEXTS)), "toxicity-sample")
    sample = written(docs.select("id", "text").join(ids, "id"), "toxicity-texts")
    id_type = sample.schema["id"].dataType.simpleString()
    spoken = written(sample.mapInArrow(_sentence_words, f"id {id_type}, toxic int, words string"), "toxicity-sentences")
    texts = {r.toxic: r.n for r in spoken.groupBy("toxic").agg(F.count_distinct("id").alias("n")).collect()}
    if len(texts) < 2:
        return None

    share = texts[1] / (texts[0] + texts[1])
    counts = spoken.select("id", "toxic", F.explode(F.split("words", " ")).alias("word")).distinct()
    counts = written(counts.groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")), "toxicity-words")
    # How far a word's toxic texts exceed those that chance would give it.
    excess = (F.col("t") - share * F.col("n")) / F.sqrt("n")
    toxic = [r.word for r in counts.where(excess > 0).orderBy(excess.desc(), "word").limit(TOXIC_LANDMARKS).collect()]
    clean = [r.word for r in counts.where(~F.col("word").isin(toxic)).orderBy(F.desc("n"), "word").limit(CLEAN_LANDMARKS).collect()]
    model = ToxicityModel((*toxic, *clean), np.zeros(0), 0.0)
    nystrom = nystrom_map(model)

    some = lambda toxic: spoken.where(F.col("toxic") == toxic).orderBy(F.xxhash64("id", "words"), "id", "words").limit(SENTENCES)
    used = written(some(1).union(some(0)), "toxicity-used").repartition(32, "id", "words")
    rows = used.mapInArrow(_sentence_vectors(model, nystrom), f"id {id_type}, toxic int, vector binary").toArrow().sort_by([("id", "ascending"), ("vector", "ascending")])
    x = np.ones((len(rows), nystrom.shape[1] + 1), np.float32)
    for at, vector in enumerate(rows["vector"]):
        x[at, :-1] = np.frombuffer(vector.as_buffer(), np.float32)
    text = rows["id"].combine_chunks().dictionary_encode().indices.to_numpy()
    plane = train_machine(x, rows["toxic"].to_numpy() == 1, text)
    model = model._replace(plane=(nystrom @ plane[:-1]).astype(np.float32), offset=float(plane[-1]))
    model = model._replace(name=hash((model.landmarks, model.plane.tobytes())))

    def signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = text_signals(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *map(pa.array, found.T)], ["toxic", "a", "b", "c", "d"])

    seen = sample.select("toxic", "text").mapInArrow(signals, "toxic int, a double, b double, c double, d double").toPandas()
    return model._replace(scale=fit_scale(seen[["a", "b", "c", "d"]].to_numpy(), seen["toxic"].to_numpy()))


def fit_scale(signals: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression of labels on signals by Newton steps, halved while they raise the loss."""
    weights = np.zeros(signals.shape[1])
    ridge = np.diag([1.0] * (len(weights) - 1) + [1e-6])

    def loss(w: np.ndarray) -> float:
        x = signals @ w
        return float((np.logaddexp(0, x) - toxic * x).sum() + 0.5 * w @ ridge @ w)

    for _ in range(50):
        p = _logistic(signals @ weights)
        gradient = signals.T @ (p - toxic) + ridge @ weights
        step = np.linalg.solve((signals * (p * (1 - p))[:, None]).T @ signals + ridge, gradient)
        while loss(weights - step) > loss(weights) and abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())


def score_toxicity(texts: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``(id, score)`` for each row of ``texts (id, text)``: 0 to 1, higher where toxic is likelier.

    Texts without words, null and empty ones among them, get the lowest score. Without a model
    every score is 0. Repeated rows each give a row.
    """
    narrow = texts.select("id", "text")
    if model is None:
        return narrow.select("id", F.lit(0.0).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.scores(text_signals(model, batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    return narrow.mapInArrow(score, f"id {narrow.schema['id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of training to measure it by."""
    held_out = F.crc32(F.col("id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "toxic").where(~held_out)
    return score_toxicity(docs, train(docs, labels)).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
