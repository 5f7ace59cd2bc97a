"""Message-topic records with the broker's schema.

Records carry ``key`` and ``value`` as bytes plus ``topic``, ``partition``,
``offset`` and ``timestamp``. A record is identified by (topic, partition,
offset); exact copies of a record (a replay) are removed on that key.
Live topics are read with Spark's Kafka source; records already landed as
files with the same columns are read with the same decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import decode_utf8

RECORD_KEY = ["topic", "partition", "offset"]


def kafka_options(
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> dict:
    """Options of a Kafka read that subscribes to ``topics``.

    Without a saved checkpoint the read starts at ``starting_offsets``
    (earliest by default); afterwards the checkpoint's offsets win.
    ``max_offsets_per_trigger`` bounds each micro-batch over a large backlog.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_kafka_stream(spark: SparkSession, options: dict) -> DataFrame:
    """A stream of records from Kafka (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()


def select_topics(records: DataFrame, topics: list[str] | None) -> DataFrame:
    """Records of the listed topics only; all topics when ``topics`` is None."""
    return records if topics is None else records.where(F.col("topic").isin(list(topics)))


def distinct_records(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset), given that repeats are exact copies.

    Comparing whole rows lets Spark hash them; keeping one row per key would sort the texts.
    """
    return records.select(*RECORD_KEY, "value").distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes as U+FFFD, NULL kept)."""
    return records.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "timestamp",
    )
