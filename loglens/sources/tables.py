"""Reading the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the landed tables that streams read (file streams need them up front).
ACCESS_LOG_SCHEMA = "line STRING"
IP_RANGES_SCHEMA = "line STRING"
PAGE_VISITS_SCHEMA = "line STRING"
TOPIC_MESSAGES_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` landed as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))
