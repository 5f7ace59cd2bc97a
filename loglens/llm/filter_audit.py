"""What each of several text filters removes, alone and in every order of application.

Documents are reduced to the set of filters that they fail, and counted by that set. From the
counts follow the removals of all coalitions of filters, and from those everything else: a step of
an order removes what its filters remove together less what the earlier ones do. A filter's fair
share of all removals (its Shapley value) is the solution of a least-squares problem over the
coalitions, solved in exact fractions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.storage import written
from loglens.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 200
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
WHITE_SPACE = b" \t\n\v\f\r"
# Bytes of UTF-8 that continue a character.
CONTINUATION = bytes(range(0x80, 0xC0))
# Words of long texts are told apart in slices of this many bytes.
SLICE = 1 << 22


# ---------------------------------------------------------------- shares


@cache
def _normal_matrix(n: int) -> list[list[Fraction]]:
    """The left side of the normal equations for ``n`` filters, bordered by the constraint on the sum."""
    weights = _kernel(n)
    rows = [[sum((w for s, w in weights.items() if s >> i & 1 and s >> j & 1), Fraction()) for j in range(n)] + [Fraction(1)] for i in range(n)]
    return [*rows, [Fraction(1)] * n + [Fraction(0)]]


@cache
def _kernel(n: int) -> dict[int, Fraction]:
    """Weight of every coalition that is neither empty nor complete."""
    sizes = {s: s.bit_count() for s in range(1, 2**n - 1)}
    return {s: Fraction(n - 1, comb(n, k) * k * (n - k)) for s, k in sizes.items()}


def solved(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The solution of a regular system of linear equations, by elimination."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k, row in enumerate(rows):
            if k != i and row[i]:
                rows[k] = [x - row[i] * y for x, y in zip(row, rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Each filter's share of ``removed[all]``, given the removals of every coalition (bit ``i`` for filter ``i``)."""
    n = (len(removed) - 1).bit_length()
    if n == 1:
        return [Fraction(removed[1])]
    right = [sum((w * removed[s] for s, w in _kernel(n).items() if s >> i & 1), Fraction()) for i in range(n)]
    return solved(_normal_matrix(n), [*right, Fraction(removed[-1])])[:n]


def order_steps(counts: np.ndarray, names: str) -> Iterator[tuple]:
    """Every step of every order of the filters ``names``.

    ``counts[s]`` holds, for the documents that fail exactly the filters in ``s``, how many they
    are, how many of them are good and how many toxic.
    """
    n = len(names)
    sets = np.arange(2**n)
    removed = np.array([counts[(sets & s) > 0].sum(axis=0) for s in sets])
    total, everything = int(counts[:, 0].sum()), 2**n - 1
    shares = [int(share * factorial(n)) for share in shapley_values(removed[:, 0].tolist())]
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here, good, toxic = (removed[after] - removed[before]).tolist()
            alone = int(removed[everything, 0] - removed[everything ^ 1 << i, 0])
            failing = int(removed[1 << i, 0])
            yield (
                "".join(names[k] for k in order), step, total - int(removed[after, 0]), here, failing - here, alone, good, toxic, shares[i],
            )
            before = after


STEP_COLUMNS = "filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def filter_interactions(checked: DataFrame, names: str, part: Column, fails: Column, good: Column, toxic: Column) -> DataFrame:
    """Audit rows for every ``part`` of ``checked``, order of filters and step.

    ``fails`` is a number whose bit ``i`` says that a row fails filter ``names[i]``; ``good`` and
    ``toxic`` are conditions, null counting as false. ``shapley`` is the filter's share summed over
    all orders, a whole number. An empty table gives no rows. Only the counts of the ``2^n`` sets of
    each part leave the rows' own tasks.
    """
    counted = checked.groupBy(part.alias("part"), fails.cast("int").alias("fails")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic")
    )
    columns = ["part", *(c.split()[0] for c in STEP_COLUMNS.split(", "))]

    def audit(group: pa.Table) -> pa.Table:
        counts = np.zeros((2 ** len(names), 3), np.int64)
        counts[group["fails"].to_numpy()] = np.column_stack([group[c].to_numpy() for c in ("n", "good", "toxic")])
        steps = [(group["part"][0].as_py(), *step) for step in order_steps(counts, names)]
        arrays = [pa.array(column) for column in zip(*steps)]
        arrays[2] = arrays[2].cast(pa.int32())
        return pa.table(arrays, columns)

    return counted.groupBy("part").applyInArrow(audit, f"part string, {STEP_COLUMNS}")


# ---------------------------------------------------------------- the filters of documents


def _slices(text: bytes) -> Iterator[bytes]:
    """``text`` in slices that end at white space."""
    start = 0
    while len(text) - start > SLICE:
        end = start + SLICE
        while end < len(text) and text[end] not in WHITE_SPACE:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def failed_by_form(text: bytes) -> int:
    """The filters that a text fails by itself: A few words (bit 0), B repetitive, C capitals, D symbols."""
    words, distinct = 0, set()
    for part in _slices(text):
        found = part.split()
        words += len(found)
        distinct.update(found)
    characters = len(text.translate(None, CONTINUATION))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        (words < MIN_WORDS)
        | (100 * len(distinct) < 50 * words) << 1
        | (100 * capitals > 3 * characters) << 2
        | (symbols > 0) << 3
    )


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(text.as_py() or "").encode() for text in batch.column("text")]
        fails = pa.array(map(failed_by_form, texts), pa.int32())
        content = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), fails, content], ["id", "part", "fails", "content"])


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Interactions of five filters on ``docs (doc_id, text, lang)``, per language.

    A removes texts under 200 words, B those whose distinct words are under half of all, C those
    with over 3% capital letters A to Z, D those with any of ``#$%&*|``, and E those equal to the
    text of a smaller ``doc_id``. ``labels (doc_id, quality, toxic)`` says which documents are good
    (``quality`` 1) and toxic (``toxic`` 1); those without a label are neither.

    A null text is empty and a null language the empty string. Repeated rows of one document each
    count and are no copies of each other; a document without an id is no copy of any and makes none.
    Copies are found by a digest of the whole text, so that texts are read once and never moved.
    """
    examined = docs.select(
        F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"), "text"
    ).mapInArrow(_examine, f"id {docs.schema['doc_id'].dataType.simpleString()}, part string, fails int, content binary")
    examined = written(examined, "examined-texts")
    firsts = examined.groupBy("content").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1)).alias("good"), F.max((F.col("toxic") == 1)).alias("toxic")
    )
    known = examined.join(firsts, ["id", "content"], "left").join(marks, "id", "left")
    copy = F.col("first").isNull() & F.col("id").isNotNull()
    fails = F.col("fails") + F.when(copy, 16).otherwise(0)
    return filter_interactions(known, FILTERS, F.col("part"), fails, F.col("good"), F.col("toxic"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each language, in all 120 orders."""
    return audit_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Applies the filters one after the other in each order, and sums removals over the orders.
DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
words AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w, min(doc_id) OVER (PARTITION BY text) AS first_id FROM texts),
fails AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
         concat(CASE WHEN len(w) < 200 THEN 'A' END,
                CASE WHEN 100 * len(list_distinct(w)) < 50 * len(w) THEN 'B' END,
                CASE WHEN 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * len(text) THEN 'C' END,
                CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
                CASE WHEN doc_id > first_id THEN 'E' END) AS failed
  FROM words LEFT JOIN labels USING (doc_id)
),
sets AS (SELECT part, failed, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM fails GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
steps AS (
  SELECT part, filter_order, CAST(step AS INT) AS step, filter_order[step] AS f,
         sum(CASE WHEN translate(failed, filter_order[1:step], '') = failed THEN n ELSE 0 END) AS kept,
         sum(CASE WHEN contains(failed, f) AND translate(failed, filter_order[1:step - 1], '') = failed THEN n ELSE 0 END) AS removed,
         sum(CASE WHEN contains(failed, f) AND translate(failed, filter_order[1:step - 1], '') <> failed THEN n ELSE 0 END) AS redundant,
         sum(CASE WHEN failed = f THEN n ELSE 0 END) AS unique_fails,
         sum(CASE WHEN contains(failed, f) AND translate(failed, filter_order[1:step - 1], '') = failed THEN good ELSE 0 END) AS good_lost,
         sum(CASE WHEN contains(failed, f) AND translate(failed, filter_order[1:step - 1], '') = failed THEN toxic ELSE 0 END) AS toxic_lost
  FROM sets, orders, range(1, 6) AS r(step) GROUP BY ALL
)
SELECT part, filter_order, step, CAST(kept AS BIGINT), CAST(removed AS BIGINT), CAST(redundant AS BIGINT), CAST(unique_fails AS BIGINT),
       CAST(good_lost AS BIGINT), CAST(toxic_lost AS BIGINT), CAST(sum(removed) OVER (PARTITION BY part, f) AS BIGINT) AS shapley
FROM steps
"""
