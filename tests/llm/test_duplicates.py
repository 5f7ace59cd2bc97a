"""Lines, near-duplicates, shared passages, benchmark leaks and components, on small made-up texts."""

import random

import numpy as np
import pyarrow as pa

from loglens.llm.components import connected_components
from loglens.llm.decontamination import benchmark_passages
from loglens.llm.line_dedup import without_repeated_lines
from loglens.llm.near_duplicates import aligned_similarity, near_duplicate_classes
from loglens.llm.shingles import shingles, words

SCHEMA = "doc_id long, text string"


def prose(seed, n):
    """Made-up words; equal seeds give equal texts."""
    pick = random.Random(seed)
    return [pick.choice("ba ke li mo nu ra se ti vo wa".split()) + pick.choice("dan fer gol hum jin".split()) + str(pick.randrange(90)) for _ in range(n)]


def edited(text, at):
    return [*text[:at], "changed", *text[at + 1 :]]


def test_words_do_not_depend_on_case_punctuation_or_neighbours():
    texts = ["Hello, World!", None, "", "hello world", "...", "été 東京"]
    found = words(pa.array(texts))
    assert np.diff(found.first).tolist() == [2, 0, 0, 2, 0, 3]
    assert (found.hash[:2] == found.hash[2:4]).all()
    assert (words(pa.array(["x", *texts])).hash[1:] == found.hash).all()
    runs = shingles(words(pa.array(["a b c", "a b c d e f", ""])), 5)
    assert np.diff(runs.first).tolist() == [1, 2, 0]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100 + i, 99) for i in range(1, 20)] + [(7, 7), (500, 500)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 99 for i in [99, *range(101, 120)]} | {500: 500}


def test_later_copies_of_three_lines_go(spark):
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\n b\nc \nd\ne\ny"), (3, "a\nb"), (4, None), (5, ""), (6, "q\nr\ns\nq\nr\ns"), (None, "a\nb\nc"), (7, "\n\n\n\n")]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], SCHEMA + ", lines_removed string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in without_repeated_lines(docs).collect()}
    assert got == {
        1: (rows[0][1], 0), 2: ("x\ny", 4), 3: ("a\nb", 0), 4: (None, 0), 5: ("", 0), 6: ("q\nr\ns", 3), None: ("a\nb\nc", 0), 7: ("\n\n\n\n", 0),
    }


def test_line_removal_equals_a_plain_scan(spark):
    pick = random.Random(5)
    texts = {i: "\n".join(pick.choice(["a", "b", "c ", "\tc", "", " d"]) for _ in range(pick.randrange(0, 14))) for i in range(60)}
    texts |= {60: "\n".join(f"line {i}" for i in range(30000)), 61: "\n".join(f"line {i}" for i in range(100, 30100)), 62: texts[3]}
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        lines = text.split("\n")
        covered = set()
        for at in range(len(lines) - 2):
            run = tuple(x.strip(" ") for x in lines[at : at + 3])
            if any(run):
                if run in seen:
                    covered |= {at, at + 1, at + 2}
                seen.add(run)
        expected[i] = ("\n".join(x for at, x in enumerate(lines) if at not in covered), len(covered))
    docs = spark.createDataFrame(list(texts.items()), SCHEMA).repartition(7)
    assert {r.doc_id: (r.text, r.lines_removed) for r in without_repeated_lines(docs).collect()} == expected
    assert without_repeated_lines(docs.limit(0)).count() == 0


def common_in_order(a, b):
    """Length of the longest common subsequence, by the plain table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_near_duplicate_classes_equal_a_comparison_of_all_pairs(spark):
    pick, texts = random.Random(11), []
    for family in range(6):
        text = prose(family, 70)
        for _ in range(7):
            texts.append(text)
            at = pick.randrange(60)
            # Copies drift apart: some steps stay above the threshold, some fall below it.
            text = pick.choice([edited(text, at), text[:at] + text[at + 1 :], edited(edited(text, at), 69 - at), text[35:] + text[:35]])
    runs = []
    for text in texts:
        grams = [tuple(text[i : i + 5]) for i in range(len(text) - 4)]
        runs.append([(g, grams[:i].count(g)) for i, g in enumerate(grams)])
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = common_in_order(runs[i], runs[j])
            if common >= 0.8 * (len(runs[i]) + len(runs[j]) - common):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], SCHEMA)
    assert 6 < len(set(parent)) < len(texts)
    assert {r.id: r.class_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(parent))


def longest_common_run(a, b):
    best, row = 0, [0] * (len(b) + 1)
    for x in a:
        row = [0, *(row[j] + 1 if x == y else 0 for j, y in enumerate(b))]
        best = max(best, *row)
    return best


def test_near_duplicates_share_a_class_and_others_do_not(spark):
    base, other = prose(1, 200), prose(2, 200)
    texts = {
        1: base, 2: edited(base, 90), 3: edited(edited(base, 20), 150), 4: other, 5: other[100:] + other[:100],
        6: base[:100] + other[:100], 7: ["short", "text"], 8: ["Short,", "TEXT"],
    }
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(9, " ".join(base)), (10, None), (11, ""), (1, " ".join(base)), (None, "x")]
    got = {r.id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 9: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 10: 10, 11: 10}
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_text_close_only_to_the_middle_of_a_large_group_joins_it(spark):
    base = prose(31, 200)
    far = base
    for at in (30, 75, 120, 165):
        far = edited(far, at)
    copies = [base[:at] + [f"edit{at}"] + base[at + 1 :] for at in range(10, 190, 3)]
    rows = [(i, " ".join(t)) for i, t in enumerate([*copies, base, far, prose(32, 200)])]
    got = {r.id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: 0 for i in range(len(rows) - 1)} | {len(rows) - 1: len(rows) - 1}


def test_every_link_in_a_large_group_is_found(spark):
    base, rows = prose(41, 200), []
    # Pairs of near copies; texts of different pairs share half of their words only.
    for n in range(60):
        own = base[:130] + prose(4000 + n, 70)
        rows += [(2 * n, " ".join(own)), (2 * n + 1, " ".join(edited(edited(edited(own, 150), 165), 180)))]
    got = {r.id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: i - i % 2 for i in range(120)}


def test_alignment_counts_runs_in_order():
    a = np.arange(100)
    assert aligned_similarity(a, a) == 1.0
    assert abs(aligned_similarity(a, np.r_[a[:95], a[95:] + 1000]) - 95 / 105) < 1e-9
    assert aligned_similarity(a, a[::-1]) == 0.0


def test_benchmark_passages_are_found_anywhere_and_only_there(spark):
    items = {1: prose(21, 15), 2: prose(22, 57), 3: prose(23, 7), 4: ["too", "short"]}
    rows = []
    for shift in range(9):
        rows += [(10 * shift + i, prose(99 + shift, shift) + item + prose(77, 11)) for i, item in items.items()]
    rows += [(900, edited(items[2], 30)), (901, items[2][:30]), (902, prose(5, 400))]
    docs = spark.createDataFrame([(i, " ".join(t).upper() + ".") for i, t in rows] + [(903, None), (904, "")], SCHEMA)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(5, None)], "item_id long, text string")
    got = {(r.id, r.item_id): r.first_word for r in benchmark_passages(docs, benchmark).collect()}
    assert got == {(10 * s + i, i): s for s in range(9) for i in (1, 2, 3)} | {(900, 2): 0}
