"""Token counts against the tokenizer library, the filter audit against SQL and brute force, whitening against numpy."""

import os
import random
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import filter_audit, token_counts, whitening
from tests.oracle import assert_same

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXT_SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def expected_tokens():
    library = Tokenizer.from_file(VOCABULARY)
    return lambda texts: [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]


@pytest.fixture(scope="module")
def merges():
    return token_counts.load_merges(VOCABULARY)


def test_token_counts_equal_the_library_on_odd_texts(spark, expected_tokens):
    texts = [
        "", " ", "\n\n \t x", "a" * 4999, "aaa  aaaa", "We'll say 'tis DON'T", "12³ ½ 四五六 Ω　x", "é​🏳️‍🌈",
        "\U00012550\U00012551 and ՘", "one<|endoftext|>two<|endoftext|>", "<|endoftext|>", "<|endoftext", "\x00\x1f\x85\xa0",
    ]
    rows = [*enumerate(texts), (len(texts), None), (3, texts[3])]
    docs = spark.createDataFrame(rows, TEXT_SCHEMA).withColumn("id", F.lit("x")).withColumn("n_tokens", F.lit("y"))
    got = sorted(tuple(r) for r in token_counts.token_counts(docs, VOCABULARY).collect())
    want = zip((i for i, _ in rows), (len((t or "").encode()) for _, t in rows), expected_tokens([t or "" for _, t in rows]))
    assert got == sorted(want)
    assert token_counts.token_counts(docs.limit(0), VOCABULARY).collect() == []


def test_token_counts_equal_the_library_on_random_and_long_texts(expected_tokens, merges, monkeypatch):
    draw = random.Random(4)
    texts = ["".join(draw.choices("abeinorst '\n\t 019é中!-", k=draw.randrange(300))) for _ in range(500)]
    texts.append("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5000)))
    # Long texts are cut into pieces: here after 50 characters.
    for piece in (token_counts.PIECE, 50):
        monkeypatch.setattr(token_counts, "PIECE", piece)
        assert token_counts.count_tokens(texts, merges).tolist() == expected_tokens(texts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filter_audit_equals_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(filter_audit.document_filter_audit(spark, folder), folder, filter_audit.DOCUMENT_FILTER_AUDIT_SQL)


def test_shares_are_averages_over_all_orders():
    draw = random.Random(2)
    for n in (1, 2, 3, 5):
        value = [0] + [draw.randrange(1000) for _ in range(2**n - 1)]
        sums = [0] * n
        orders = list(permutations(range(n)))
        for order in orders:
            before = 0
            for i in order:
                sums[i] += value[before | 1 << i] - value[before]
                before |= 1 << i
        assert filter_audit.shapley_values(value) == [Fraction(s, len(orders)) for s in sums]


def test_filters_see_whole_texts_and_copies_across_languages(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SLICE", 7)
    long_text = " ".join(f"w{i}" for i in range(250))
    assert filter_audit.failed_by_form(long_text.encode()) == 0
    assert filter_audit.failed_by_form((long_text + " w1" * 260).encode()) == 2
    assert filter_audit.failed_by_form("ÄÖ Aü".encode()) == 1 | 4
    rows = [(1, None, None), (2, "", "de"), (2, "", "de"), (None, "", "de"), (3, long_text + "#", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("part", F.lit(1)).withColumn("fails", F.lit(1))
    labels = spark.createDataFrame([(2, 1, None), (2, 1, None), (3, 0, 1)], "doc_id long, quality int, toxic int")
    steps = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_documents(docs, labels).collect()}
    assert len(steps) == 3 * 120 * 5
    first = steps["de", "EABCD", 1]
    assert (first.kept, first.removed, first.unique_fails, first.good_lost, first.shapley) == (1, 2, 0, 2, 120)
    assert steps["", "EABCD", 1].removed == 0 and steps["en", "DABCE", 1].toxic_lost == 1
    assert filter_audit.audit_documents(docs.limit(0), labels).collect() == []


def test_whitening_equals_numpy_on_large_offsets_and_odd_rows(spark):
    random_numbers = np.random.default_rng(6)
    spread = random_numbers.standard_normal((700, 5)) @ random_numbers.standard_normal((5, 5)) * 300
    matrix = spread.astype(np.int64) + 10**9
    rows = [(i, v) for i, v in enumerate(matrix.tolist())] + [(3, matrix[3].tolist())]
    matrix = np.vstack([matrix, matrix[3]])
    odd = [(900, None), (901, [1, None, 2, 3, 4])]
    frame = spark.createDataFrame(rows + odd, "id long, vector array<long>").withColumn("row", F.lit(0)).repartition(7)
    got = whitening.whitened_vectors(frame, 3).collect()
    assert len(got) == 3 * len(rows) and {r.n for r in got} == {len(rows)} and got[0].identity_error < 1e-9
    centred = matrix - matrix.sum(axis=0) / len(matrix)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(matrix))
    for component in (1, 2, 3):
        want = centred @ directions[:, -component] / np.sqrt(variances[-component])
        of = {r.id: r for r in got if r.component == component}
        side = np.sign(of[0].whitened * want[0])
        assert max(abs(of[i].whitened * side - w) for (i, _), w in zip(rows, want)) < 1e-6
        assert abs(of[0].explained - variances[-component] / variances.sum()) < 1e-9
    deviation = sum((len(matrix) * int(x) - int(s)) ** 2 for x, s in zip(matrix[0], matrix.sum(axis=0)))
    assert next(r.deviation for r in got if r.id == 0) == deviation


def test_blocks_are_built_once_for_all_products(spark):
    built = spark.sparkContext.accumulator(0)

    def block(i):
        built.add(1)
        return (i, 0), Matrices.dense(2, 2, [1.0, 0.0, 0.0, float(i)])

    matrix = BlockMatrix(spark.sparkContext.parallelize(range(4), 2).map(block), 2, 2, 8, 2)
    before = built.value
    with whitening.kept_on_disk(matrix):
        for _ in range(2):
            assert whitening.scatter(matrix).tolist() == [[4.0, 0.0], [0.0, 14.0]]
    assert built.value - before == 4
    assert not matrix._java_matrix_wrapper._java_model.blocks().getStorageLevel().useDisk()


def test_whitening_leaves_out_what_has_no_variance(spark):
    make = lambda rows: whitening.whitened_vectors(spark.createDataFrame(rows, "id long, vector array<long>")).collect()
    assert make([]) == [] and make([(1, [5, 6])]) == [] and make([(1, []), (2, [])]) == [] and make([(1, [2, 2]), (2, [2, 2])]) == []
    # The shorter vector counts as (0, 0): both lie on one line.
    assert sorted((r.id, r.component, round(abs(r.whitened), 9)) for r in make([(1, []), (2, [3, 4])])) == [(1, 1, 1.0), (2, 1, 1.0)]
