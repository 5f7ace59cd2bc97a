"""File sinks and scans: text, CSV, JSON Lines and Parquet.

Every writer takes ``mode`` and defaults to ``"errorifexists"``, so a rerun
into an existing folder fails instead of silently mixing two runs. Readers
return plain DataFrames; schemas are declared where the format loses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options of CSV written and read here. NULL is written as \N, which no escaped text can be, the empty
# string as "", and a quote inside a text is doubled.
CSV_OPTIONS = {
    "header": "false",
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A line end for texts that may hold line breaks: an invisible record separator, then a line feed.
LINE_END = "\u001e\n"


def read_text(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """One row per line of text, in a column ``value``; lines end at any line break by default."""
    return spark.read.text(path, lineSep=line_end)


def write_text(df: DataFrame, line: Column, path: str, mode: str = "errorifexists", line_end: str = "\n") -> None:
    """Write one text line per row."""
    df.select(line.alias("value")).write.mode(mode).text(path, lineSep=line_end)


def tuple_line(*cols: Column | str) -> Column:
    """The tuple form ``(a,b,...)`` of the given columns, values written as is."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *[p.cast("string") for p in parts]), F.lit(")"))


def _escaped(text: Column) -> Column:
    """``text`` on one line: backslashes and line breaks as ``\\\\``, ``\\n`` and ``\\r``."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def _unescaped(text: Column) -> Column:
    """The text that :func:`_escaped` was given."""
    breaks = lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.array_join(F.transform(F.split(text, r"\\\\"), breaks), "\\")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless CSV that keeps every text, NULL and the empty string apart.

    Line breaks and backslashes inside texts are escaped, so each row is one line and large files
    can still be read in parts.
    """
    texts = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    rows = df.select(*(_escaped(F.col(c)).alias(c) if c in texts else c for c in df.columns))
    rows.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_positional(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read CSV written by :func:`write_csv` without a schema: all columns as text, named by position."""
    rows = spark.read.options(**CSV_OPTIONS).csv(path).toDF(*names)
    return rows.select(*(_unescaped(F.col(c)).alias(c) for c in names))


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines, one object per row; duplicates are kept."""
    df.write.mode(mode).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines with a schema inferred from the data (columns in name order)."""
    return spark.read.json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Typed columns as Parquet."""
    df.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with the types stored in its footers."""
    return spark.read.parquet(path)


# Name of the partition column that separates accepted rows from quarantined ones.
ROW_KIND = "row_kind"


def write_accepted_and_rejected(
    df: DataFrame, accepted: str, root: str, mode: str = "errorifexists"
) -> tuple[str, str]:
    """Write ``df`` once, split by the boolean column ``accepted`` into two folders.

    Rows land in ``root/row_kind=accepted`` or ``root/row_kind=rejected``
    (without the ``accepted`` column): one pass over the input produces both
    folders, instead of one scan for the accepted rows and another for the
    quarantine. Returns the two folder paths.
    """
    kind = F.when(F.col(accepted), F.lit("accepted")).otherwise(F.lit("rejected"))
    out = df.withColumn(ROW_KIND, kind).drop(accepted)
    out.write.mode(mode).partitionBy(ROW_KIND).parquet(root)
    base = root.rstrip("/")
    return f"{base}/{ROW_KIND}=accepted", f"{base}/{ROW_KIND}=rejected"


def read_accepted(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    """Accepted rows below ``root`` with the columns of ``like``; none if every row was rejected."""
    kinds = T.StructType([*like.schema.fields, T.StructField(ROW_KIND, T.StringType())])
    return spark.read.schema(kinds).parquet(root).where(F.col(ROW_KIND) == "accepted").select(*like.columns)
