"""Removal of repeated passages found as windows of three consecutive lines.

Every run of three lines is hashed. A run that occurs more than once in the corpus stays only at
its first occurrence, by document id and then line; all lines that later occurrences cover are
removed, overlapping runs merged. Lines are compared without surrounding spaces;
tabs and carriage returns count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.tables import read_table

WINDOW = 3


def line_windows(texts: DataFrame, lines: int = WINDOW) -> DataFrame:
    """``(id, line, low, high)``: a 128-bit hash of each run of ``lines`` lines, runs of blank lines left out."""
    split = texts.select("id", F.transform(F.split("text", "\n", -1), lambda x: F.trim(x)).alias("lines"))
    runs = split.where(F.size("lines") >= lines).select(
        "id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.size("lines") - lines + 1),
                lambda at: F.array_join(F.slice("lines", at, lines), "\n"),
            )
        ).alias("line", "run"),
    )
    return runs.where(F.length("run") >= lines).select(
        "id", "line", F.xxhash64("run").alias("low"), F.xxhash64(F.lit(1), "run").alias("high")
    )


def later_occurrences(windows: DataFrame) -> DataFrame:
    """``(id, line)`` of every window whose run of lines occurs earlier in the corpus."""
    place = F.struct("id", "line")
    repeated = (
        windows.groupBy("low", "high").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    )
    return windows.join(repeated, ["low", "high"]).where(place > F.col("earliest")).select("id", "line")


def without_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lines: int = WINDOW
) -> DataFrame:
    """``docs`` with repeated runs of lines cut from ``text``, and ``lines_removed`` (long) added.

    All rows and columns stay. A null text stays null, an empty one or one of fewer than ``lines``
    lines stays as it is, and a text that repeats throughout becomes empty. Rows that share an id
    count as one document; rows without an id are kept unchanged. An existing ``lines_removed``
    column is replaced.
    """
    docs = docs.drop("lines_removed")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    starts = later_occurrences(line_windows(texts, lines)).groupBy("id").agg(F.collect_set("line").alias("__starts"))

    @F.pandas_udf("text string, lines_removed long")
    def cut(text: pd.Series, starts: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for value, begins in zip(text, starts):
            if value is None or begins is None:
                kept.append(None)
                removed.append(0)
                continue
            rows = value.split("\n")
            change = np.zeros(len(rows) + 1, np.int64)
            begins = np.asarray(begins, np.int64)
            begins = begins[begins + lines <= len(rows)]
            np.add.at(change, begins, 1)
            np.add.at(change, begins + lines, -1)
            covered = np.cumsum(change[:-1]) > 0
            kept.append("\n".join(row for row, gone in zip(rows, covered) if not gone))
            removed.append(int(covered.sum()))
        return pd.DataFrame({"text": pd.Series(kept, dtype=object), "lines_removed": removed})

    joined = docs.join(starts.withColumnRenamed("id", "__id"), F.col(id_column) == F.col("__id"), "left")
    hit = F.col("__starts").isNotNull()
    result = joined.withColumn("__cut", cut(F.when(hit, F.col(text_column)), "__starts"))
    return result.select(
        *(F.when(hit, F.col("__cut.text")).otherwise(F.col(c)).alias(c) if c == text_column else F.col(c) for c in docs.columns),
        F.col("__cut.lines_removed").alias("lines_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with later copies of three-line runs removed."""
    return without_repeated_lines(read_table(spark, folder, "documents"))
