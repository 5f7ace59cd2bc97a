"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "access_log",
    "ip_ranges",
    "page_visits",
    "topic_messages",
    "json_records",
    "member_rows",
    "student_lines",
    "term_weights",
    "country_names",
    "documents",
    "labels",
]


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if value is None:
        return ("~null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("~nan",)
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, np.generic):
        return _norm(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    try:
        if pd.isna(value):
            return ("~null",)
    except (TypeError, ValueError):
        pass
    return value


def rows_of(records: list[tuple]) -> list[tuple]:
    out = []
    for rec in records:
        out.append(tuple(_norm(pd.Timestamp(v) if isinstance(v, datetime.datetime) else v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    rows = df.collect()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = v.asDict(recursive=True)
            elif isinstance(v, list):
                v = [x.asDict(recursive=True) if hasattr(x, "asDict") else x for x in v]
            if isinstance(v, datetime.datetime):
                v = pd.Timestamp(v)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same(df, folder: str, sql: str) -> None:
    got = spark_rows(df)
    want = rows_of(duckdb_result(folder, sql))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
