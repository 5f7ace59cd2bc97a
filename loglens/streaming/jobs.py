"""Streaming jobs: the batch jobs' logic over arriving data.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder, and returns the started ``StreamingQuery``. The checkpoint holds
the source position and any aggregation state, so a restarted job resumes
where it stopped: running totals are neither lost nor counted twice, and
output written per batch folder is replaced when a batch is replayed.

Running totals use streaming aggregation state (one entry per key, in the
RocksDB state store). Per-batch counts keep no state: they aggregate inside
``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import decode_utf8, split_tokens, token_count
from loglens.plans import access as access_plans
from loglens.plans import visits as visit_plans
from loglens.sources.messages import RECORD_KEY, decode_records, select_topics
from loglens.streaming.sinks import DEFAULT_TRIGGER, batch_writer, table_updater, write_batch


# Keeps streaming state on the executors' disks instead of in their memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_query(df: DataFrame, mode: str, sink, checkpoint: str, trigger: dict | None):
    """Start a query; its state is kept in RocksDB unless the session names another store."""
    conf = df.sparkSession.conf
    if STATE_STORE not in conf.getAll:
        conf.set(STATE_STORE, ROCKSDB)
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).foreachBatch(sink).start()


# ---------------------------------------------------------------- messages


def unique_records(
    records: DataFrame, topics: list[str] | None = None, copies_within: str | None = None
) -> DataFrame:
    """Records of the chosen topics, each (topic, partition, offset) once across the whole stream.

    By default every record key seen is kept in the state store, which is
    exact but grows with the topic. When copies are known to arrive within a
    bounded delay of each other, ``copies_within`` (for example ``"1 hour"``)
    keeps keys only that long, measured on the record timestamp.
    """
    chosen = select_topics(records, topics)
    if copies_within is None:
        return chosen.dropDuplicates(RECORD_KEY)
    return chosen.withWatermark("timestamp", copies_within).dropDuplicatesWithinWatermark(RECORD_KEY)


def stream_words(records: DataFrame, copies_within: str | None = None) -> DataFrame:
    """One row per token of each unique record's value, in a column ``word``."""
    values = unique_records(records, copies_within=copies_within).select(decode_utf8("value").alias("value"))
    return values.select(F.explode(split_tokens("value")).alias("word"))


def running_word_count(
    records: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    copies_within: str | None = None,
):
    """Emit the full table of word totals after every batch (complete mode)."""
    totals = stream_words(records, copies_within).groupBy("word").agg(F.count(F.lit(1)).alias("counts"))
    return start_query(totals, "complete", batch_writer(output), checkpoint, trigger)


def batch_word_count(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Word counts of each micro-batch alone, written with the batch id; no state is kept."""

    def count(batch: DataFrame) -> DataFrame:
        values = batch.dropDuplicates(RECORD_KEY).select(decode_utf8("value").alias("value"))
        tokens = values.select(F.explode(split_tokens("value")).alias("word"))
        return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("counts"))

    return start_query(records, "append", batch_writer(output, count), checkpoint, trigger)


def keyed_state_sum(
    records: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    copies_within: str | None = None,
):
    """Per record key: total = this batch's token counts plus the previous total.

    The fold is a streaming ``sum`` whose running value lives in the state
    store; update mode writes only the keys a batch touched, and
    :func:`loglens.streaming.sinks.read_latest_per_key` gives the totals.
    """
    values = unique_records(records, copies_within=copies_within).select(
        decode_utf8("key").alias("key"), token_count(decode_utf8("value")).alias("n")
    )
    totals = values.groupBy("key").agg(F.sum("n").cast("bigint").alias("total"))
    return start_query(totals, "update", batch_writer(output), checkpoint, trigger)


def keyed_state(
    rows: DataFrame,
    key: str,
    rule: Column,
    deliver: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
):
    """Keep a state per ``key`` by the caller's rule and hand each batch's changes to the caller's output.

    ``rule`` is any aggregate expression over the rows of a key, say ``F.max("n")``: Spark
    applies it to a batch's rows before the shuffle, then to the result and the stored state.
    ``deliver(changes, batch_id)`` gets the ``key`` and ``state`` of every key in the batch; a
    batch interrupted by a stop is delivered again under the same id.
    """
    states = rows.groupBy(key).agg(rule.alias("state"))
    return start_query(states, "update", deliver, checkpoint, trigger)


def newest_record() -> Column:
    """The rule for the newest record: the latest time, then the greatest topic, partition and offset."""
    return F.max(F.struct("timestamp", "topic", "partition", "offset", "value"))


def latest_message_per_key(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Keep a table of the newest message of each key; a newest message without a value deletes the key.

    Records without a key are ignored. The state of a deleted key stays, so that an older
    message arriving later cannot bring it back.
    """
    texts = decode_records(records).where(F.col("key").isNotNull())
    update = table_updater(output, "key", F.col("state.value").isNotNull())
    return keyed_state(texts, "key", newest_record(), update, checkpoint, trigger)


def decoded_records(
    records: DataFrame, topics: list[str] | None = None, copies_within: str | None = None
) -> DataFrame:
    """Unique records of the chosen topics with key and value decoded as text."""
    return unique_records(records, topics, copies_within).select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "timestamp",
    )


def messages_to_parquet(
    records: DataFrame,
    output: str,
    checkpoint: str,
    topics: list[str] | None = None,
    trigger: dict | None = None,
    copies_within: str | None = None,
):
    """Write every decoded record of every batch to ``output/batch_id=N``."""
    return start_query(decoded_records(records, topics, copies_within), "append", batch_writer(output), checkpoint, trigger)


def forward_messages(
    records: DataFrame,
    output: str | Callable[[DataFrame, int], None],
    checkpoint: str,
    topics: list[str],
    trigger: dict | None = None,
):
    """Hand each record's text to an output, then let the checkpoint save the next positions.

    ``output`` is a folder, or a function of ``(batch, batch_id)`` that delivers the batch.

    Spark records a batch's end offsets before running it and marks the batch
    done only after ``foreachBatch`` returns, so a stop in between replays
    the batch: delivery is at least once. The per-batch folder makes a replay
    overwrite rather than duplicate; a function can tell it by its batch id.
    """
    texts = select_topics(records, topics).select(
        "topic", "partition", "offset", decode_utf8("value").alias("value")
    )
    deliver = output if callable(output) else batch_writer(output)
    return start_query(texts, "append", deliver, checkpoint, trigger)


# ---------------------------------------------------------------- access log


def access_to_parquet(
    lines: DataFrame, output: str, quarantine: str, checkpoint: str, trigger: dict | None = None
):
    """Typed rows of complete lines to ``output``, other lines to ``quarantine``, per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Each output reads the source itself: its files are far smaller than their lines kept in memory.
        accepted = access_plans.accepted_access_rows(batch).select("ts", "ip", "ip_num", "site", "status", "bytes", "latency_ms")
        write_batch(accepted, output, batch_id)
        write_batch(access_plans.quarantined_access_lines(batch), quarantine, batch_id)

    return start_query(lines, "append", write, checkpoint, trigger)


def running_hits_by_region(
    lines: DataFrame,
    rules: access_plans.RuleTable,
    output: str,
    checkpoint: str,
    default: str = access_plans.DEFAULT_REGION,
    trigger: dict | None = None,
):
    """Emit every region's running hit total after each batch (complete mode)."""
    hits = access_plans.access_fields(lines).select("ip_num")
    labelled = access_plans.label(hits, rules, default)
    totals = labelled.groupBy("region").agg(F.count(F.lit(1)).alias("counts"))
    return start_query(totals, "complete", batch_writer(output), checkpoint, trigger)


def batch_hits_by_region(
    lines: DataFrame,
    rules: access_plans.RuleTable,
    output: str,
    checkpoint: str,
    default: str = access_plans.DEFAULT_REGION,
    trigger: dict | None = None,
):
    """Hits per region of each batch alone, written with the batch id."""

    def count(batch: DataFrame) -> DataFrame:
        return access_plans.count_hits(access_plans.access_fields(batch), rules, [], default)

    return start_query(lines, "append", batch_writer(output, count), checkpoint, trigger)


# ---------------------------------------------------------------- visits


def running_subject_teacher_counts(
    lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
):
    """Emit every (subject, teacher) running visit total after each batch (complete mode)."""
    totals = visit_plans.count_pairs(visit_plans.parsed_visits(lines))
    return start_query(totals, "complete", batch_writer(output), checkpoint, trigger)


# ---------------------------------------------------------------- preview


def preview_word_count(records: DataFrame, checkpoint: str, num_rows: int = 10, trigger: dict | None = None):
    """Print the ``num_rows`` largest running word totals after each batch."""
    totals = stream_words(records).groupBy("word").agg(F.count(F.lit(1)).alias("counts"))

    def show(batch: DataFrame, batch_id: int) -> None:
        # Only the rows shown leave the executors. The order makes Spark read, and so save the state of, every partition.
        print(f"Batch {batch_id}")
        batch.orderBy(F.desc("counts"), "word").show(num_rows, truncate=False)

    return start_query(totals, "complete", show, checkpoint, trigger)


def socket_word_count(spark, host: str, port: int, output: str, checkpoint: str, trigger: dict | None = None):
    """Per-batch word counts of text lines read from a TCP socket.

    The socket source cannot replay data after a failure; use it for
    previews, not for totals that must survive a restart.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()

    def count(batch: DataFrame) -> DataFrame:
        tokens = batch.select(F.explode(split_tokens("value")).alias("word"))
        return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("counts"))

    return start_query(lines, "append", batch_writer(output, count), checkpoint, trigger)
