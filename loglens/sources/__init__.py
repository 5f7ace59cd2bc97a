"""Readers and writers: landed tables, files, JDBC and message records."""

from loglens.sources.files import (
    read_csv_positional,
    read_json_inferred,
    read_parquet,
    read_text,
    tuple_line,
    write_accepted_and_rejected,
    write_csv,
    write_json,
    write_parquet,
    write_text,
)
from loglens.sources.messages import (
    decode_records,
    distinct_records,
    kafka_options,
    read_kafka_stream,
    select_topics,
)
from loglens.sources.tables import read_table, table_path

__all__ = [
    "decode_records",
    "distinct_records",
    "kafka_options",
    "read_csv_positional",
    "read_json_inferred",
    "read_kafka_stream",
    "read_parquet",
    "read_table",
    "read_text",
    "select_topics",
    "table_path",
    "tuple_line",
    "write_accepted_and_rejected",
    "write_csv",
    "write_json",
    "write_parquet",
    "write_text",
]
