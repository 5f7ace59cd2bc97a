"""Rankings on a small visit log built here, and distributed positions against row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from loglens.operators import dense_rank_by_histogram, global_position, rank_by_histogram
from loglens.plans import visits

VISIT_COUNTS = {
    ("botany", "ines"): 17,
    ("botany", "tomas"): 9,
    ("optics", "bela"): 7,
    ("optics", "carl"): 7,
    ("logic", "dora"): 4,
    ("botany", "emil"): 2,
}


def visit_lines(spark):
    lines = [f"http://{s}.cn/{t}" for (s, t), n in VISIT_COUNTS.items() for _ in range(n)]
    lines += ["", None, "not a url", "HTTP://botany.cn/ines"]
    return spark.createDataFrame([(v,) for v in lines], "line string")


def test_top_three_with_dense_global_rank(spark):
    got = [tuple(r) for r in visits.top_teachers_per_subject(visit_lines(spark)).collect()]
    assert got == [
        ("botany", "ines", 17, 1, 1),
        ("botany", "tomas", 9, 2, 2),
        ("optics", "bela", 7, 1, 3),
        ("optics", "carl", 7, 2, 3),
        ("logic", "dora", 4, 1, 4),
        ("botany", "emil", 2, 3, 5),
    ]


def test_rank_before_cut_and_row_number_after_cut(spark):
    before = {(r.subject, r.teacher): r.g_rk for r in visits.top_teachers_global_rank_before_cut(visit_lines(spark), 1).collect()}
    assert before == {("botany", "ines"): 1, ("optics", "bela"): 3, ("logic", "dora"): 5}
    after = {(r.subject, r.teacher): r.g_rk for r in visits.top_teachers_global_row_number(visit_lines(spark), 1).collect()}
    assert after == {("botany", "ines"): 1, ("optics", "bela"): 2, ("logic", "dora"): 3}
    full = {(r.subject, r.teacher): r.g_rk for r in visits.top_teachers_global_row_number(visit_lines(spark), 3).collect()}
    assert full[("optics", "carl")] == 4 and full[("botany", "emil")] == 6


def test_list_form_flattens_to_the_partitioned_form(spark):
    lines = visit_lines(spark)
    lists = visits.top_teachers_per_subject_list(lines).collect()
    flat = sorted((r.subject, e.teacher, e.counts, i + 1) for r in lists for i, e in enumerate(r.top))
    rows = sorted(tuple(r) for r in visits.top_teachers_partitioned(lines).collect())
    assert flat == rows
    assert ("botany", "ines", 18, 1) in rows  # the upper-case scheme counts in positional form


def test_teacher_frequency_positions(spark):
    rows = visits.teacher_frequency_ranking(visit_lines(spark)).collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert (rows[0].teacher, rows[0].counts) == ("ines", 18)


def test_histogram_ranks_equal_window_ranks(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 3, 5, 1, 9, 3, 3, 7])], "id int, v bigint")
    w = Window.orderBy(F.desc("v"))
    want = {r.id: (r.r, r.d) for r in df.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d")).collect()}
    r = {x.id: x.r for x in rank_by_histogram(df, "v", "r").collect()}
    d = {x.id: x.d for x in dense_rank_by_histogram(df, "v", "d").collect()}
    assert {k: (r[k], d[k]) for k in want} == want


def test_global_position_equals_row_number_and_keeps_duplicates(spark):
    rows = [(i % 7, f"n{i % 5}") for i in range(300)] + [(3, "dup")] * 4
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    order = [F.desc("a"), F.asc("b")]
    got = global_position(df, order, "pos").collect()
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    keys = [(r.a, r.b) for r in got]
    assert keys == sorted(keys, key=lambda k: (-k[0], k[1]))
