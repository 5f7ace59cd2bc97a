"""Streaming jobs run over a folder of landed tables.

A landed table is read as a file stream (new files in the folder would be
picked up by later batches). Each function runs its job until all data
present has been processed, then returns what the job wrote, read back.
Jobs that report on a clock run with their five-second trigger, the others
with ``availableNow``. Output and checkpoint folders are fresh folders under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.plans import access as access_plans
from loglens.plans.words import MESSAGE_WORDS_CTE
from loglens.sources.tables import (
    ACCESS_LOG_SCHEMA,
    PAGE_VISITS_SCHEMA,
    TOPIC_MESSAGES_SCHEMA,
    read_table,
)
from loglens.streaming import jobs, live
from loglens.streaming.sinks import (
    read_batches,
    read_latest_batch,
    read_latest_per_key,
    run_to_end,
    run_until_caught_up,
)
from loglens.workspace import new_folder

# Run until everything present is processed, then stop.
UNTIL_CAUGHT_UP = {"availableNow": True}
# Files in one micro-batch at most.
MAX_FILES = 1000
# Topics consumed by the message-forwarding and decoding jobs.
TEXT_TOPICS = ["text_lines", "text_lines_backfill"]


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: str, max_files_per_trigger: int = MAX_FILES
) -> DataFrame:
    """Table ``name`` of ``folder`` as a file stream: the file ``<name>.parquet``, or the files in that folder.

    ``max_files_per_trigger`` bounds each micro-batch when a large backlog is waiting.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern the path may name a single file as well as a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}}}.parquet")


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    return new_folder(spark, f"{name}_out"), new_folder(spark, f"{name}_checkpoint")


def stream_hits_by_region_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running hits per region over the access log as a stream; the last batch's totals."""
    out, ckpt = _folders(spark, "hits_running")
    rules = access_plans.load_rules(read_table(spark, folder, "ip_ranges"))
    lines = table_stream(spark, folder, "access_log", ACCESS_LOG_SCHEMA)
    run_until_caught_up(jobs.running_hits_by_region(lines, rules, out, ckpt))
    return read_latest_batch(spark, out).select("region", "counts")


def stream_hits_by_region_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per region within each micro-batch of the access log stream, with the batch id."""
    out, ckpt = _folders(spark, "hits_per_batch")
    rules = access_plans.load_rules(read_table(spark, folder, "ip_ranges"))
    lines = table_stream(spark, folder, "access_log", ACCESS_LOG_SCHEMA)
    run_until_caught_up(jobs.batch_hits_by_region(lines, rules, out, ckpt))
    return read_batches(spark, out).select("batch_id", "region", "counts")


def stream_access_log_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Typed access rows written per batch (replays overwrite), read back; bad lines quarantined."""
    out, ckpt = _folders(spark, "access_stream")
    quarantine = new_folder(spark, "access_stream_quarantine")
    lines = table_stream(spark, folder, "access_log", ACCESS_LOG_SCHEMA)
    run_to_end(jobs.access_to_parquet(lines, out, quarantine, ckpt, trigger=UNTIL_CAUGHT_UP))
    return read_batches(spark, out).select("ts", "ip", "ip_num", "site", "status", "bytes", "latency_ms")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "topic_messages", TOPIC_MESSAGES_SCHEMA)


def stream_batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts within each micro-batch of the message stream, with the batch id."""
    out, ckpt = _folders(spark, "words_per_batch")
    run_until_caught_up(jobs.batch_word_count(_records(spark, folder), out, ckpt))
    return read_batches(spark, out).select("batch_id", "word", "counts")


def stream_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word totals over the message stream; the last batch's full table."""
    out, ckpt = _folders(spark, "words_running")
    run_until_caught_up(jobs.running_word_count(_records(spark, folder), out, ckpt))
    return read_latest_batch(spark, out).select("word", "counts")


def stream_resume_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts; a second run on the same checkpoint resumes and adds nothing twice."""
    out, ckpt = _folders(spark, "words_resume")
    for _ in range(2):
        run_to_end(jobs.running_word_count(_records(spark, folder), out, ckpt, trigger=UNTIL_CAUGHT_UP))
    return read_latest_batch(spark, out).select("word", "counts")


def stream_keyed_state_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running token totals per message key, folded batch by batch in the state store."""
    out, ckpt = _folders(spark, "keyed_sum")
    run_to_end(jobs.keyed_state_sum(_records(spark, folder), out, ckpt, trigger=UNTIL_CAUGHT_UP))
    return read_latest_per_key(spark, out, ["key"]).select("key", "total")


def stream_kafka_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the text topics from the earliest position, key and value decoded, copies dropped."""
    out, ckpt = _folders(spark, "decoded")
    query = jobs.messages_to_parquet(
        _records(spark, folder), out, ckpt, topics=TEXT_TOPICS, trigger=UNTIL_CAUGHT_UP
    )
    run_to_end(query)
    return read_batches(spark, out).select("topic", "partition", "offset", "key", "value", "timestamp")


def stream_messages_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded record of every batch written per batch folder, read back."""
    out, ckpt = _folders(spark, "messages")
    run_to_end(jobs.messages_to_parquet(_records(spark, folder), out, ckpt, trigger=UNTIL_CAUGHT_UP))
    return read_batches(spark, out).select("topic", "partition", "offset", "key", "value", "timestamp")


def stream_forward_messages_resumable(spark: SparkSession, folder: str) -> DataFrame:
    """Record texts of the text topics handed to an output in two resumed runs, repeats removed."""
    out, ckpt = _folders(spark, "forwarded")
    for _ in range(2):
        query = jobs.forward_messages(
            _records(spark, folder), out, ckpt, topics=TEXT_TOPICS, trigger=UNTIL_CAUGHT_UP
        )
        run_to_end(query)
    return read_batches(spark, out).select("topic", "partition", "offset", "value").distinct()


def stream_subject_teacher_counts_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running visits per (subject, teacher) over the visit log as a stream."""
    out, ckpt = _folders(spark, "visits_running")
    lines = table_stream(spark, folder, "page_visits", PAGE_VISITS_SCHEMA)
    run_until_caught_up(jobs.running_subject_teacher_counts(lines, out, ckpt))
    return read_latest_batch(spark, out).select("subject", "teacher", "counts")


def stream_latest_message_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest message of every key that has one, kept current from the message stream."""
    out, ckpt = _folders(spark, "latest_messages")
    run_to_end(jobs.latest_message_per_key(_records(spark, folder), out, ckpt, trigger=UNTIL_CAUGHT_UP))
    fields = [f"state.{name}" for name in ("value", "topic", "partition", "offset", "timestamp")]
    return read_latest_batch(spark, out).select("key", *fields)


def _access_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "access_log", ACCESS_LOG_SCHEMA)


def stream_rate_limit_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Hits beyond an allowance of three at once and one more every ten minutes, per address and time."""
    out, ckpt = _folders(spark, "refused_hits")
    run_to_end(live.refused_hits(_access_lines(spark, folder), out, ckpt, trigger=UNTIL_CAUGHT_UP))
    return live.read_refused_hits(spark, out)


def stream_visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per client address, followed live: the same rows as the batch job's."""
    out, ckpt = _folders(spark, "visits_live")
    run_to_end(live.visits(_access_lines(spark, folder), out, ckpt, trigger=UNTIL_CAUGHT_UP))
    return live.read_visits(spark, out)


def stream_match_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Each record of one topic with its first follow-up on the other within an hour, if any."""
    out, ckpt = _folders(spark, "replies")
    run_to_end(live.replies(_records(spark, folder), *TEXT_TOPICS, out, ckpt, trigger=UNTIL_CAUGHT_UP))
    return live.read_replies(spark, out)


def stream_region_traffic_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per region and five minutes of log time, with those that came after a window was closed."""
    out, ckpt = _folders(spark, "region_windows")
    rules = access_plans.load_rules(read_table(spark, folder, "ip_ranges"))
    run_to_end(live.region_windows(_access_lines(spark, folder), rules, out, ckpt, trigger=UNTIL_CAUGHT_UP))
    return live.read_region_windows(spark, out)


def stream_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Print the ten largest running word totals per batch, then return the totals."""
    ckpt = new_folder(spark, "preview_checkpoint")
    run_to_end(jobs.preview_word_count(_records(spark, folder), ckpt, trigger=UNTIL_CAUGHT_UP))
    return stream_running_word_count(spark, folder)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DECODED_SQL = (
    "WITH"
    + MESSAGE_WORDS_CTE
    + 'SELECT topic, "partition", "offset", key, value, "timestamp" FROM msgs'
)
STREAM_MESSAGES_TO_PARQUET_SQL = _DECODED_SQL
STREAM_KAFKA_DECODE_SQL = _DECODED_SQL + " WHERE topic IN ('text_lines', 'text_lines_backfill')"
STREAM_FORWARD_MESSAGES_RESUMABLE_SQL = (
    "WITH"
    + MESSAGE_WORDS_CTE
    + """SELECT topic, "partition", "offset", value FROM msgs
WHERE topic IN ('text_lines', 'text_lines_backfill')"""
)
STREAM_KEYED_STATE_SUM_SQL = (
    "WITH"
    + MESSAGE_WORDS_CTE
    + """, n AS (
  SELECT m.key, coalesce(len(s.toks), 0) AS n
  FROM msgs m LEFT JOIN split s USING (topic, "partition", "offset")
)
SELECT key, CAST(sum(n) AS BIGINT) AS total FROM n GROUP BY key"""
)
STREAM_ACCESS_LOG_TO_PARQUET_SQL = r"""
WITH f AS (SELECT string_split(line, '|') AS f FROM access_log WHERE line IS NOT NULL)
SELECT
  CASE WHEN regexp_full_match(f[1], '[0-9]{17}')
       THEN TRY_STRPTIME(substr(f[1], 1, 14), '%Y%m%d%H%M%S') + to_milliseconds(CAST(substr(f[1], 15, 3) AS INT)) END AS ts,
  f[2] AS ip,
  CASE WHEN regexp_full_match(f[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
            AND TRY_CAST(string_split(f[2], '.')[1] AS INT) <= 255 AND TRY_CAST(string_split(f[2], '.')[2] AS INT) <= 255
            AND TRY_CAST(string_split(f[2], '.')[3] AS INT) <= 255 AND TRY_CAST(string_split(f[2], '.')[4] AS INT) <= 255
       THEN TRY_CAST(string_split(f[2], '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(f[2], '.')[2] AS BIGINT) * 65536
          + TRY_CAST(string_split(f[2], '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(f[2], '.')[4] AS BIGINT) END AS ip_num,
  f[3] AS site,
  CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS INT) END AS status,
  CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS bytes,
  CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[9] AS DOUBLE) END AS latency_ms
FROM f WHERE len(f) >= 9
"""
STREAM_LATEST_MESSAGE_PER_KEY_SQL = (
    "WITH"
    + MESSAGE_WORDS_CTE
    + """, newest AS (
  SELECT * FROM msgs WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT key, value, topic, "partition", "offset", "timestamp" FROM newest WHERE value IS NOT NULL"""
)
STREAM_MATCH_TOPICS_SQL = """
WITH records AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" AS ts FROM topic_messages),
answers AS (
  SELECT key, ts, min(struct_pack(p := "partition", o := "offset")) AS reply
  FROM records WHERE topic = 'text_lines_backfill' AND key IS NOT NULL GROUP BY key, ts
),
found AS (
  SELECT q."partition", q."offset", q.ts, a.reply, a.ts AS reply_ts
  FROM (SELECT * FROM records WHERE topic = 'text_lines') q ASOF LEFT JOIN answers a ON q.key = a.key AND a.ts >= q.ts
)
SELECT "partition", "offset", ts AS "timestamp",
       CASE WHEN near THEN reply.p END AS reply_partition, CASE WHEN near THEN reply.o END AS reply_offset,
       CASE WHEN near THEN reply_ts END AS reply_timestamp
FROM (SELECT *, reply_ts <= ts + INTERVAL 1 HOUR AS near FROM found)
"""
