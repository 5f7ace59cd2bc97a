"""Column functions on small rows built here, including odd ones."""

import datetime
import math

import pytest

from loglens.functions import (
    decode_utf8,
    host_subject,
    host_teacher,
    ipv4_to_long,
    last_segment,
    long_to_ipv4,
    parse_compact_time,
    parse_double,
    parse_int,
    positional_subject,
    positional_teacher,
    split_tokens,
)
from loglens.functions.ipv4 import with_ipv4_number


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_tokens_follow_single_space_split(spark):
    values = ["a  b  ", " a", "", "  ", None, "x\ty", "Hol, hol!"]
    got = [r.t for r in one_column(spark, values).select(split_tokens("v").alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], None, ["x\ty"], ["Hol,", "hol!"]]


def test_tokens_keep_a_trailing_newline_token(spark):
    got = one_column(spark, [" \n"]).select(split_tokens("v").alias("t")).first().t
    assert got == ["", "\n"]


@pytest.mark.parametrize(
    "text,number",
    [
        ("0.0.0.0", 0),
        ("255.255.255.255", 4294967295),
        ("61.7.200.9", 1023920137),
        ("1.2.3", None),
        ("1.2.3.256", None),
        ("1.2.3.4.5", None),
        ("a.b.c.d", None),
        (" 1.2.3.4", None),
        ("1.2.3.4\n", None),
        ("2001:db8::17", None),
        ("", None),
        (None, None),
        ("001.002.003.004", 16909060),
    ],
)
def test_ipv4_to_long(spark, text, number):
    df = one_column(spark, [text])
    assert df.select(ipv4_to_long("v").alias("n")).first().n == number
    assert with_ipv4_number(df, "v", "n").first().n == number


def test_long_to_ipv4_is_canonical(spark):
    df = spark.createDataFrame([(0,), (16909060,), (4294967295,), (None,)], "n bigint")
    got = [r.ip for r in df.select(long_to_ipv4("n").alias("ip")).collect()]
    assert got == ["0.0.0.0", "1.2.3.4", "255.255.255.255", None]


def test_ipv4_numbers_sort_like_addresses(spark):
    ips = ["10.0.0.9", "9.255.255.255", "10.0.0.10", "10.0.1.0"]
    rows = one_column(spark, ips).select("v", ipv4_to_long("v").alias("n")).orderBy("n").collect()
    assert [r.v for r in rows] == ["9.255.255.255", "10.0.0.9", "10.0.0.10", "10.0.1.0"]


def test_url_parsers_disagree_as_documented(spark):
    df = one_column(spark, ["http://a.b.cn/x/y?q=1", "http://a.cn/x/", "  http://python.site.cn/qin ", "http://nodot/x", None, ""])
    rows = df.select(
        host_subject("v").alias("hs"),
        host_teacher("v").alias("ht"),
        positional_subject("v").alias("ps"),
        positional_teacher("v").alias("pt"),
        last_segment("v").alias("ls"),
    ).collect()
    assert tuple(rows[0]) == ("a", "y?q=1", "a.b", "x", "y?q=1")
    assert tuple(rows[1]) == ("a", "", "a", "x", "x")
    assert tuple(rows[2]) == ("python", "qin ", "python.site", "qin ", "qin ")
    assert tuple(rows[3]) == (None, None, "nodot", "x", "x")
    assert tuple(rows[4]) == (None, None, None, None, None)
    assert tuple(rows[5]) == (None, None, None, None, "")


def test_decode_replaces_each_invalid_byte(spark):
    raw = [b"ok", b"ab \xff\xfe", b"\xe9\x9c\x81x", b"cut \xe9\x9c", None]
    df = spark.createDataFrame([(v,) for v in raw], "v binary")
    got = [r.s for r in df.select(decode_utf8("v").alias("s")).collect()]
    assert got == ["ok", "ab ��", "霁x", "cut ��", None]


def test_number_parsers_reject_padding_and_text(spark):
    df = one_column(spark, ["12", " 12", "12 ", "1e3", "-4", "", None, "99999999999"])
    rows = df.select(parse_int("v").alias("i"), parse_double("v").alias("d")).collect()
    assert [r.i for r in rows] == [12, None, None, None, -4, None, None, None]
    assert [r.d for r in rows] == [12.0, None, None, None, -4.0, None, None, 99999999999.0]


def test_compact_time_is_utc_and_strict(spark):
    df = one_column(spark, ["20260301000055857", "2026030100005585", "20260230000055857", "20260301246055857", None])
    got = [r.t for r in df.select(parse_compact_time("v").alias("t")).collect()]
    assert got[0] == datetime.datetime(2026, 3, 1, 0, 0, 55, 857000)
    assert got[1:] == [None, None, None, None]


def test_geometric_mean_rules(spark):
    from loglens.operators import geometric_mean

    groups = {
        "zero": [0.0, 4.0],
        "even_neg": [-2.0, -8.0],
        "odd_neg": [-2.0, 8.0],
        "single_neg": [-8.0],
        "with_null": [None, 4.0],
        "only_null": [None],
        "big": [float(i) for i in range(1, 172)],
        "ten": [float(i) for i in range(1, 11)],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.m for r in df.groupBy("g").agg(geometric_mean("x").alias("m")).collect()}
    assert got["zero"] == 0.0
    assert got["even_neg"] == pytest.approx(4.0)
    assert math.isnan(got["odd_neg"])
    assert got["single_neg"] == -8.0
    assert got["with_null"] == 4.0
    assert got["only_null"] is None
    assert math.isfinite(got["big"])
    assert got["ten"] == pytest.approx(3628800 ** 0.1)


def test_geometric_mean_in_sql(spark):
    from loglens.operators import geometric_mean_call, register_geometric_mean

    register_geometric_mean(spark, "gm")
    rows = [("a", 1.0), ("a", 2.0), ("a", 4.0), ("b", -2.0), ("b", -8.0), ("c", 0.0), ("c", 5.0), ("d", -3.0), ("e", None)]
    spark.createDataFrame(rows, "g string, x double").repartition(3).createOrReplaceTempView("gm_input")
    got = {r.g: r.m for r in spark.sql(f"SELECT g, {geometric_mean_call('gm', 'x')} AS m FROM gm_input GROUP BY g").collect()}
    assert got.pop("a") == pytest.approx(2.0) and got.pop("b") == pytest.approx(4.0)
    assert got == {"c": 0.0, "d": -3.0, "e": None}


def test_nth_field_equals_split_field(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from loglens.functions.fields import field, nth_field, split_fields

    lines = st.lists(st.text(alphabet="ab|é ", max_size=12), min_size=1, max_size=30)

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(values=lines)
    def check(values):
        df = one_column(spark, values + [None])
        cols = []
        for i in range(4):
            cols += [nth_field("v", "|", i).alias(f"n{i}"), field(split_fields("v", "|"), i).alias(f"s{i}")]
        for row in df.select(*cols).collect():
            for i in range(4):
                assert row[f"n{i}"] == row[f"s{i}"]

    check()


def java_style_split(text):
    """Model of the single-space split rules: trailing empty tokens dropped, '' gives ['']."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokens_equal_the_split_model(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    texts = st.lists(st.text(alphabet="a é\t,", max_size=10), min_size=1, max_size=40)

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(values=texts)
    def check(values):
        got = [r.t for r in one_column(spark, values).select(split_tokens("v").alias("t")).collect()]
        assert got == [java_style_split(v) for v in values]

    check()


def test_geometric_mean_of_an_integer_range(spark):
    from loglens.operators import geometric_mean

    got = spark.range(1, 11).agg(geometric_mean("id").alias("m")).first().m
    assert got == pytest.approx(3628800 ** 0.1)


def host_form_model(line):
    """Host-form rules: trimmed line starts with http:// or https://, host up to / ? # or the end."""
    if line is None:
        return (None, None)
    trimmed = line.strip(" ")
    for scheme in ("http://", "https://"):
        if trimmed.startswith(scheme):
            rest = trimmed[len(scheme):]
            cut = min([i for i in (rest.find("/"), rest.find("?"), rest.find("#")) if i >= 0] or [len(rest)])
            host = rest[:cut]
            if "." in host:
                return (host.split(".")[0], line.rsplit("/", 1)[-1])
            return (None, None)
    return (None, None)


def positional_model(line):
    """Positional rules: split on '/', trailing empty parts dropped, at least four parts."""
    if line is None:
        return (None, None)
    parts = line.split("/")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) < 4:
        return (None, None)
    return (parts[2].replace(".cn", ""), parts[3])


def test_url_parsers_equal_their_rules(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    pieces = st.sampled_from(["http://", "https://", "HTTP://", " ", "a", "B", ".", ".cn", "/", "?", "#", "x=1", "é"])
    urls = st.lists(st.lists(pieces, max_size=10).map("".join), min_size=1, max_size=30)

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(values=urls)
    def check(values):
        rows = one_column(spark, values + [None]).select(
            "v",
            host_subject("v").alias("hs"),
            host_teacher("v").alias("ht"),
            positional_subject("v").alias("ps"),
            positional_teacher("v").alias("pt"),
        ).collect()
        for r in rows:
            assert (r.hs, r.ht) == host_form_model(r.v), r.v
            assert (r.ps, r.pt) == positional_model(r.v), r.v

    check()


def ipv4_model(text):
    """Four '.'-separated groups of 1-3 ASCII digits, each 0..255, nothing else."""
    if text is None:
        return None
    groups = text.split(".")
    if len(groups) != 4 or not all(1 <= len(g) <= 3 and all(c in "0123456789" for c in g) for g in groups):
        return None
    values = [int(g) for g in groups]
    if any(v > 255 for v in values):
        return None
    return values[0] * 16777216 + values[1] * 65536 + values[2] * 256 + values[3]


def test_ipv4_numbers_equal_their_rules(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    pieces = st.sampled_from(["0", "1", "9", "25", "255", "256", "099", "1000", ".", " ", "a", "-", ":", "\n"])
    texts = st.lists(st.lists(pieces, max_size=9).map("".join), min_size=1, max_size=40)

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(values=texts)
    def check(values):
        rows = one_column(spark, values).select("v", ipv4_to_long("v").alias("n")).collect()
        for r in rows:
            assert r.n == ipv4_model(r.v), r.v

    check()
