"""Language of texts and web pages by Bayesian fusion of several kinds of evidence.

The likelihood of a text under each language comes from its letter triples. It is combined with
the language that the page's markup declares, with a language code in its address, and with a
prior for its host. Host priors are counted over the whole corpus and smoothed towards those of
the host's address suffix, and these towards the corpus as a whole, so a host with few pages says
little by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.shingles import slices, text_buffer
from loglens.llm.storage import written
from loglens.sources.tables import read_table

UNKNOWN = "und"
TRAINING_TEXTS = 4000
BUCKETS = 1 << 14
# Neighbouring triples overlap, so each counts as a third of an independent observation.
TRIPLE_WEIGHT = 1 / 3
# How often a declared language, or a language code in an address, is right.
MARKUP_TRUST = 0.9
ADDRESS_TRUST = 0.8
# A host's, or suffix's, prior weighs as much as its parent's once it has this many texts.
SMOOTHING = 20.0


class LanguageModel(NamedTuple):
    """Log-probabilities of letter triples, one row of ``triples`` per language."""

    languages: list[str]
    triples: np.ndarray


def letter_triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all byte triples made of letters and spaces, and the text each belongs to."""
    data, offsets = text_buffer(pc.utf8_lower(texts))
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    byte = np.where(letter, data, 32).astype(np.uint32)
    code = byte[:-2] * np.uint32(65599 * 65599 % 2**32) + byte[1:-1] * np.uint32(65599) + byte[2:]
    bucket = (code * np.uint32(2654435761)) >> np.uint32(18)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    keep = (row[:-2] == row[2:]) & (letter[:-2] | letter[1:-1]) & (letter[1:-1] | letter[2:])
    return bucket[keep].astype(np.int64), row[:-2][keep]


def sampled_ids(ids: DataFrame, texts: int) -> DataFrame:
    """The ``texts`` ids of smallest hash per language of ``ids (language, id)``, repeats counting once.

    No task orders all ids of a common language: those whose hash lies in twice the share that is
    wanted are more than enough, and only they are ordered.
    """
    ids = ids.distinct()
    share = 2 * texts / F.count(F.lit(1))
    # Where there are few ids, all of them are ordered.
    shares = ids.groupBy("language").agg(F.when(F.count(F.lit(1)) > 4 * texts, share).otherwise(1.0).alias("share"))
    hashed = ids.join(shares, "language").withColumn("hash", F.xxhash64("id"))
    low = hashed.where(F.col("hash").cast("double") <= F.col("share") * 2.0**64 - 2.0**63)
    place = F.row_number().over(Window.partitionBy("language").orderBy("hash", "id"))
    return low.withColumn("place", place).where(F.col("place") <= texts).select("language", "id")


def train(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit triple probabilities on at most ``texts`` ids per language of ``labelled (id, text, language)``.

    A language's are those of smallest hashed id, so the same table gives the same model, and a rare
    language is learned however large the table is. Rows without
    text or language are left out; with no row at all the model knows no language.
    """
    usable = labelled.where("text is not null and language is not null")
    ids = written(sampled_ids(usable.select("language", "id"), texts), "language-sample")
    sample = usable.join(ids, ["language", "id"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bucket, row = letter_triples(batch.column("text"))
            names = batch.column("language").dictionary_encode()
            found = np.bincount(names.indices.to_numpy()[row] * BUCKETS + bucket, minlength=1)
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(at // BUCKETS)), pa.array((at % BUCKETS).astype(np.int32)), pa.array(found[at].astype(np.int64))],
                ["language", "bucket", "n"],
            )

    counts = sample.select("text", "language").mapInArrow(count, "language string, bucket int, n long")
    rows = counts.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(rows["language"].to_pylist()))
    matrix = np.full((len(languages), BUCKETS), 0.5)
    if languages:
        at = pc.index_in(rows["language"], pa.array(languages)).to_numpy()
        matrix[at, rows["bucket"].to_numpy()] += rows["n"].to_numpy()
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32))


def _scorer(model: LanguageModel):
    """Arrow function from ``text`` to the log-likelihood of each language, null where no language fits."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = -math.log(BUCKETS)
        for batch in slices(batches):
            bucket, row = letter_triples(batch.column("text"))
            counts = np.bincount(row, minlength=batch.num_rows)
            logs = np.stack([np.bincount(row, weights=line[bucket], minlength=batch.num_rows) for line in model.triples], axis=1)
            # No better than random letters under any language: this is not text.
            fits = (counts > 0) & (logs.max(axis=1) > chance * counts)
            values = pa.array(logs.ravel() * TRIPLE_WEIGHT)
            lists = pa.ListArray.from_arrays(np.arange(0, len(values) + 1, len(model.languages), dtype=np.int32), values)
            columns = {n: batch.column(n) for n in batch.schema.names if n != "text"}
            columns["logs"] = pc.if_else(pa.array(fits), lists, pa.scalar(None, lists.type))
            yield pa.RecordBatch.from_pydict(columns)

    return score


def _declared(code: str, languages: list[str], trust: float) -> Column:
    """Log-likelihood of a stated language code under each language; nothing where none is stated."""
    wrong = math.log((1 - trust) / max(1, len(languages) - 1))
    known = F.col(code).isin(languages)
    return F.array(*(F.when(known, F.when(F.col(code) == x, math.log(trust)).otherwise(wrong)).otherwise(0.0) for x in languages))


def _sum(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _posterior(logs: Column) -> Column:
    best = F.array_max(logs)
    total = F.aggregate(logs, F.lit(0.0), lambda t, x: t + F.exp(x - best))
    return F.transform(logs, lambda x: F.exp(x - best) / total)


def identify_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``(id, language, probability)`` for each row of ``texts (id, text, markup, address, host)``.

    ``markup`` is the declared language, ``address`` a language code found in the address and
    ``host`` the site; each may be null and then says nothing. Texts without letters, null and
    empty ones among them, and texts that fit no language better than random letters get the
    language ``und`` and probability 0. Ties go to the language first in alphabetical order.
    Repeated rows each give a row.
    """
    languages = model.languages
    if not languages:
        return texts.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"))
    code = lambda c: F.lower(F.substring_index(F.col(c), "-", 1)).alias(c)
    narrow = texts.select("id", "text", code("markup"), code("address"), F.coalesce("host", F.lit("")).alias("host"))
    schema = f"id {narrow.schema['id'].dataType.simpleString()}, markup string, address string, host string, logs array<double>"
    declared = _sum(_declared("markup", languages, MARKUP_TRUST), _declared("address", languages, ADDRESS_TRUST))
    scored = written(
        narrow.mapInArrow(_scorer(model), schema).select("id", "host", _sum(F.col("logs"), declared).alias("logs")), "language-evidence"
    )

    n = range(len(languages))
    each = [f"n{i}" for i in n]
    own = scored.where("logs is not null").select("host", _posterior(F.col("logs")).alias("p"))
    hosts = written(own.groupBy("host").agg(*(F.sum(F.col("p")[i]).alias(each[i]) for i in n)), "host-languages")
    hosts = hosts.withColumn("suffix", F.substring_index("host", ".", -1))
    corpus = hosts.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in each)).first()
    base = [(x + 1) / (sum(corpus) + len(languages)) for x in corpus]

    def smoothed(counts: list[Column], parent: list[Column]) -> list[Column]:
        total = sum(counts, F.lit(0.0))
        return [(c + SMOOTHING * p) / (total + SMOOTHING) for c, p in zip(counts, parent)]

    suffixes = hosts.groupBy("suffix").agg(*(F.sum(c).alias(c) for c in each))
    suffixes = suffixes.select("suffix", F.array(*smoothed([F.col(c) for c in each], [F.lit(b) for b in base])).alias("parent"))
    prior = F.array(*(F.log(p) for p in smoothed([F.col(c) for c in each], [F.col("parent")[i] for i in n])))
    priors = written(hosts.join(suffixes, "suffix").select("host", prior.alias("prior")), "host-priors")

    posterior = _posterior(_sum(F.col("logs"), F.col("prior")))
    names = F.array(*map(F.lit, languages))
    return (
        scored.join(priors, "host", "left")
        .select("id", posterior.alias("p"))
        .select("id", F.array_max("p").alias("probability"), F.array_position("p", F.array_max("p")).cast("int").alias("at"))
        .select("id", F.coalesce(F.get(names, F.col("at") - 1), F.lit(UNKNOWN)).alias("language"), F.coalesce("probability", F.lit(0.0)).alias("probability"))
    )


def identify_document_languages(docs: DataFrame) -> DataFrame:
    """Languages of ``docs (doc_id, text, lang, source)``; ``lang`` only trains the model."""
    model = train(docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("language")))
    nothing = F.lit(None).cast("string")
    # Most texts hold no markup at all, which is seen without decoding them.
    markup = F.when(F.contains("text", F.lit("<")), F.regexp_extract("text", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1))
    texts = docs.select(F.col("doc_id").alias("id"), "text", markup.alias("markup"), nothing.alias("address"), F.col("source").alias("host"))
    return identify_languages(texts, model)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return identify_document_languages(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("language")))
    host = F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)
    pages = read_table(spark, folder, "pages").select(
        F.col("page_id").alias("id"),
        F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*+>|&\w++;", " ").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z-]+)", 1).alias("markup"),
        F.coalesce(
            F.nullif(F.regexp_extract("url", r"^[a-z]+://[^/]+/([a-z]{2})(?:/|$)", 1), F.lit("")), F.substring_index(host, ".", -1)
        ).alias("address"),
        host.alias("host"),
    )
    return identify_languages(pages, model).withColumnRenamed("id", "page_id")
