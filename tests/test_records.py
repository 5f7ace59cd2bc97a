"""Record parsing and file round trips on rows built here."""

import os

import pytest
from pyspark.errors import PySparkException

from loglens.plans import records


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


STUDENTS = ["1,Ada,16,88.5", "2, Bo,17,89", "3,Cy,x,70", "4,Di", "", None, "5,Ed,15,89,extra", "6,Fa,15,89"]


def test_permissive_parse_gives_null_per_field(spark):
    got = [tuple(r) for r in records.parse_students(lines(spark, STUDENTS)).collect()]
    assert got[1] == ("2, Bo,17,89", 2, " Bo", 17, 89.0)
    assert got[2] == ("3,Cy,x,70", 3, "Cy", None, 70.0)
    assert got[3] == ("4,Di", 4, "Di", None, None)
    assert got[4] == ("", None, "", None, None) or got[4] == ("", None, None, None, None)
    assert got[5] == (None, None, None, None, None)
    assert got[6] == ("5,Ed,15,89,extra", 5, "Ed", 15, 89.0)


def test_strict_parse_fails_on_a_bad_line(spark):
    with pytest.raises(PySparkException, match="malformed student line"):
        records.parse_students(lines(spark, STUDENTS), strict_mode=True).collect()
    ok = records.parse_students(lines(spark, ["1,Ada,16,88.5"]), strict_mode=True).collect()
    assert ok[0].age == 16


def test_sorted_students_and_custom_order(spark):
    df = lines(spark, STUDENTS + ["6,Fa,15,89"])
    by_score = [(r.pos, r.id) for r in records.students_sorted(df).collect()]
    assert by_score == [(1, 5), (2, 6), (3, 6), (4, 2), (5, 1)]
    by_age = [(r.pos, r.id) for r in records.students_sorted_custom(df).collect()]
    assert by_age == [(1, 5), (2, 6), (3, 6), (4, 1), (5, 2)]


def test_valid_students_counts_malformed_lines(spark):
    valid, seen = records.valid_students(lines(spark, STUDENTS))
    assert valid.count() == 4
    assert seen.get["malformed"] == 4


JSON_ROWS = [
    '{"id": 1, "name": "A\\u00e9", "age": 30, "city": "X", "tags": ["a"], "profile": {"score": 1.5, "vip": true}}',
    '  {"name": "B", "id": 2, "age": "31", "extra": "long text"}  ',
    '[{"id": 3}, 7, {"id": 4, "profile": {"score": 2, "vip": "no"}}]',
    '{"id": 5, "tags": null, "name": 9}',
    '{"id": 6,',
    "",
    None,
    "42",
]


def test_json_records_take_fields_of_the_declared_type_only(spark):
    got = {r.id: r for r in records.parse_json_records(lines(spark, JSON_ROWS)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1].name == "Aé" and got[1].tags == ["a"] and got[1].profile.vip is True
    assert got[2].age is None and got[2].name == "B"
    assert got[4].profile.score == 2.0 and got[4].profile.vip is None
    assert got[5].tags is None and got[5].name is None
    rejected = sorted(("<null>" if r.value is None else r.value) for r in records.rejected_json(lines(spark, JSON_ROWS)).collect())
    assert rejected == ["", "<null>", '{"id": 6,']


def test_json_records_to_parquet_writes_records_and_quarantine_once(spark, scratch):
    df = lines(spark, JSON_ROWS)
    out = os.path.join(scratch, "out")
    assert records.json_records_to_parquet(df, out).count() == 5
    quarantine = spark.read.parquet(os.path.join(out, "row_kind=rejected"))
    assert sorted(("<null>" if r.value is None else r.value) for r in quarantine.collect()) == ["", "<null>", '{"id": 6,']
    with pytest.raises(PySparkException):
        records.json_records_to_parquet(df, out)


MEMBERS = [(1, "Ann", 10, "EN"), (2, None, None, "cn"), (3, "  padded ", 13, None), (4, "", 14, " FR"), (5, "a,b", 9, "FR")]


def members(spark):
    return spark.createDataFrame(MEMBERS, "id bigint, name string, age int, country string")


def test_csv_round_trip_keeps_null_empty_padding_and_commas(spark, scratch):
    back = records.members_csv_round_trip(members(spark), os.path.join(scratch, "csv"))
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("1", "Ann", "EN"), ("2", None, "cn"), ("3", "  padded ", None), ("4", "", " FR"), ("5", "a,b", "FR")]
    with pytest.raises(PySparkException):
        records.members_csv_round_trip(members(spark), os.path.join(scratch, "csv"))


def test_json_and_parquet_round_trips(spark, scratch):
    back = records.members_json_round_trip(members(spark), os.path.join(scratch, "json"))
    assert back.columns == ["age", "country", "id", "name"]
    assert dict(back.dtypes)["age"] == "bigint"
    assert sorted((tuple(r) for r in back.collect()), key=lambda t: t[2])[1] == (None, "cn", 2, None)
    pq = records.members_parquet_round_trip(members(spark), os.path.join(scratch, "pq"))
    assert pq.dtypes == members(spark).dtypes
    assert sorted((tuple(r) for r in pq.collect()), key=lambda t: t[0]) == MEMBERS


def test_country_joins(spark):
    countries = spark.createDataFrame([("EN", "Endoria"), ("FR", "Francine")], "code string, label string")
    inner = sorted(tuple(r) for r in records.join_members_countries(members(spark), countries).collect())
    assert inner == [(1, "Ann", "EN", "Endoria"), (5, "a,b", "FR", "Francine")]
    left = records.join_members_countries_left(members(spark), countries)
    assert left.count() == len(MEMBERS)
    merged = records.join_members_sort_merge(members(spark), countries)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(tuple(r) for r in merged.collect())[0] == (1, "Ann", "EN", "EN", "Endoria")
    inline = records.members_with_inline_labels(spark, members(spark))
    assert sorted(r.id for r in inline.collect()) == [1, 5]


def test_json_array_of_equal_objects_gives_equal_rows(spark):
    got = records.parse_json_records(lines(spark, ['[{"id":81,"name":"Çelik"},{"id":81,"name":"Çelik"}]'])).collect()
    assert [(r.id, r.name) for r in got] == [(81, "Çelik"), (81, "Çelik")]


def test_dictionary_lookup_defaults_on_a_miss(spark):
    from loglens.operators import dictionary_lookup

    keys = spark.createDataFrame([(i, k) for i, k in enumerate(["amber", "cobalt", "slate", "amber", "cobalt"])], "i int, k string")
    weights = spark.createDataFrame([("cobalt", 0.4), ("amber", 1.9)], "term string, weight double")
    got = dictionary_lookup(keys, "k", weights, "term", "weight", "w", 0).orderBy("i").collect()
    assert [r.w for r in got] == [1.9, 0.4, 0.0, 1.9, 0.4]


def student_model(value):
    """Permissive student parse: id, name, age, score by position; NULL per unparsable field."""
    import re

    if value is None:
        return (None, None, None, None)
    parts = value.split(",")

    def get(i):
        return parts[i] if i < len(parts) else None

    def integer(text, bits):
        if text is None or not re.fullmatch(r"-?[0-9]+", text):
            return None
        n = int(text)
        return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None

    def number(text):
        if text is None or not re.fullmatch(r"[+-]?[0-9]+([.][0-9]+)?", text):
            return None
        return float(text)

    return (integer(get(0), 64), get(1), integer(get(2), 32), number(get(3)))


def test_student_parse_equals_its_rules(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    pieces = st.sampled_from(["1", "42", "-7", " 3", "x", "", ",", ".5", "8.", "Ann", " Bo", "99999999999"])
    texts = st.lists(st.lists(pieces, max_size=9).map("".join), min_size=1, max_size=30)

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(values=texts)
    def check(values):
        rows = records.parse_students(lines(spark, values)).collect()
        for r in rows:
            assert (r.id, r.name, r.age, r.score) == student_model(r.value), r.value

    check()


def test_objects_with_a_repeated_name_are_kept_and_the_session_is_left_alone(spark, scratch):
    # Made-up records: the last value of a repeated name counts.
    values = spark.createDataFrame([('{"id":1,"id":2,"name":"a"}',), ('[{"id":3,"id":"x"}]',), ('{"id":4',)], "value string")
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    want = [(2, "a"), (None, None)]
    ids = lambda df: sorted(((r.id, r.name) for r in df.select("id", "name").collect()), key=repr)
    assert ids(records.parse_json_records(values)) == want
    assert ids(records.json_records_to_parquet(values, os.path.join(scratch, "out"))) == want
    members = spark.createDataFrame([], "id long, name string, age int, country string")
    merged = records.merge_records_into_members(values, members, os.path.join(scratch, "feed"), os.path.join(scratch, "aside"))
    assert ids(merged) == [(2, "a")]
    assert [r.value for r in records.rejected_json(values).collect()] == ['{"id":4'] and spark.conf.get(setting) == before


def test_field_report_counts_records_once_per_path_and_type(spark):
    # Made-up feed with nested, repeated and invalid values.
    feed = [
        ' {"a":1,"a":"x","tags":["t",2,"u",[true]],"p":{"q":null,"é":{}}} ', '[{"a":2.5},3,[{"a":1}],{"a":"\\u0041"}]',
        '{"a":NaN}', '{"a":1} x', "", None, "7", '{"tags":[]}',
    ]
    got = {(r.path, r.type): r.records for r in records.field_report(spark.createDataFrame([(v,) for v in feed], "value string")).collect()}
    assert got == {
        ("a", "string"): 2, ("a", "number"): 1, ("tags", "array"): 2, ("tags[]", "string"): 1, ("tags[]", "number"): 1, ("tags[]", "array"): 1,
        ("tags[][]", "boolean"): 1, ("p", "object"): 1, ("p.q", "null"): 1, ("p.é", "object"): 1,
    }
