"""Streams over files that arrive one by one, stopped and restarted (all rows made up here)."""

import datetime
import os

from pyspark.sql import functions as F

from loglens.sources.tables import ACCESS_LOG_SCHEMA, TOPIC_MESSAGES_SCHEMA
from loglens.streaming import jobs
from loglens.streaming.sinks import read_batches, read_latest_batch, read_latest_per_key, run_to_end, write_batch

ONCE = {"availableNow": True}
T0 = datetime.datetime(2026, 3, 1)


class Arrivals:
    """An input folder that receives one Parquet file per call, plus a stream over it."""

    def __init__(self, spark, root, schema):
        self.spark, self.schema = spark, schema
        self.folder = os.path.join(root, "in")
        self.count = 0

    def add(self, rows):
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(
            os.path.join(self.folder, f"part{self.count:03d}")
        )
        self.count += 1

    def stream(self):
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true")
            .parquet(self.folder)
        )


def record(key, value, partition, offset, topic="text_lines"):
    raw = None if value is None else value.encode("utf-8")
    kb = None if key is None else key.encode("utf-8")
    return (kb, raw, topic, partition, offset, T0 + datetime.timedelta(seconds=offset), 0)


def totals(spark, out):
    return {r.word: r.counts for r in read_latest_batch(spark, out).collect()}


def test_running_word_count_resumes_after_restart(spark, scratch):
    src = Arrivals(spark, scratch, TOPIC_MESSAGES_SCHEMA)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    src.add([record("k1", "a b", 0, 1)])
    src.add([record("k1", "b c", 0, 2)])
    run_to_end(jobs.running_word_count(src.stream(), out, ckpt, ONCE))
    batches = {r.batch_id: None for r in read_batches(spark, out).select("batch_id").distinct().collect()}
    assert len(batches) == 2
    first = {r.word: r.counts for r in read_batches(spark, out).where("batch_id = 0").collect()}
    assert first == {"a": 1, "b": 1}
    assert totals(spark, out) == {"a": 1, "b": 2, "c": 1}
    src.add([record("k2", "a", 1, 1), record("k1", "b c", 0, 2)])
    run_to_end(jobs.running_word_count(src.stream(), out, ckpt, ONCE))
    assert totals(spark, out) == {"a": 2, "b": 2, "c": 1}


def test_batch_word_count_forgets_earlier_batches(spark, scratch):
    src = Arrivals(spark, scratch, TOPIC_MESSAGES_SCHEMA)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    src.add([record("k", "a b", 0, 1), record("k", "a b", 0, 1)])
    src.add([record("k", "b  c ", 0, 2), record(None, None, 0, 3), record(None, "   ", 0, 4)])
    run_to_end(jobs.batch_word_count(src.stream(), out, ckpt, ONCE))
    got = sorted((r.batch_id, r.word, r.counts) for r in read_batches(spark, out).collect())
    assert got == [(0, "a", 1), (0, "b", 1), (1, "", 1), (1, "b", 1), (1, "c", 1)]


def test_keyed_state_sum_survives_restart(spark, scratch):
    src = Arrivals(spark, scratch, TOPIC_MESSAGES_SCHEMA)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    src.add([record("k1", "a b", 0, 1), record(None, "x", 0, 2)])
    run_to_end(jobs.keyed_state_sum(src.stream(), out, ckpt, ONCE))
    src.add([record("k1", "c", 0, 3), record("k2", None, 0, 4), record(None, "y z", 0, 5)])
    run_to_end(jobs.keyed_state_sum(src.stream(), out, ckpt, ONCE))
    got = {r.key: r.total for r in read_latest_per_key(spark, out, ["key"]).collect()}
    assert got == {"k1": 3, None: 3, "k2": 0}


def test_access_stream_to_parquet_and_running_hits(spark, scratch):
    from loglens.plans import access

    rules = spark.createDataFrame(
        [("x|x|0|16777215|x|x|low",), ("x|x|16777216|33554431|x|x|next",), ("#header",)], "line string"
    )
    table = access.load_rules(rules)
    src = Arrivals(spark, scratch, ACCESS_LOG_SCHEMA)
    full = "20260301000055857|{ip}|site|/p|agent|-|200|12|1.5"
    src.add([(full.format(ip="0.0.0.1"),), (full.format(ip="1.0.0.1"),), ("20260301|0.0.0.2",)])
    src.add([(full.format(ip="9.9.9.9"),), (None,), (full.format(ip="0.0.0.1"),)])
    out, ckpt = os.path.join(scratch, "hits"), os.path.join(scratch, "hits_ckpt")
    run_to_end(jobs.running_hits_by_region(src.stream(), table, out, ckpt, trigger=ONCE))
    got = {r.region: r.counts for r in read_latest_batch(spark, out).collect()}
    assert got == {"low": 3, "next": 1, "未知": 2}
    rows, quarantine = os.path.join(scratch, "rows"), os.path.join(scratch, "quarantine")
    run_to_end(jobs.access_to_parquet(src.stream(), rows, quarantine, os.path.join(scratch, "c2"), ONCE))
    assert read_batches(spark, rows).count() == 4
    assert read_batches(spark, quarantine).count() == 2


def test_replayed_batch_replaces_its_output(spark, scratch):
    out = os.path.join(scratch, "out")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch(df, out, 0)
    write_batch(df, out, 0)
    write_batch(df.where(F.col("x") == 1), out, 1)
    assert read_batches(spark, out).count() == 3


def test_bounded_copy_window_still_drops_close_copies(spark, scratch):
    src = Arrivals(spark, scratch, TOPIC_MESSAGES_SCHEMA)
    src.add([record("k", "a", 0, 1), record("k", "a", 0, 1), record("k", "b", 0, 2)])
    out = os.path.join(scratch, "out")
    unique = jobs.unique_records(src.stream(), copies_within="1 hour").select("offset")
    query = unique.writeStream.option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(
        availableNow=True
    ).foreachBatch(lambda df, i: write_batch(df, out, i)).start()
    run_to_end(query)
    assert sorted(r.offset for r in read_batches(spark, out).collect()) == [1, 2]


def test_kafka_options_subscribe_from_the_earliest_offsets():
    from loglens.sources.messages import kafka_options

    opts = kafka_options("broker:9092", ["text_lines", "text_lines_backfill"], max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "text_lines,text_lines_backfill"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_bounded_batches_process_a_backlog_in_steps(spark, scratch):
    src = Arrivals(spark, scratch, TOPIC_MESSAGES_SCHEMA)
    for i in range(3):
        src.add([record("k", f"w{i}", 0, i)])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_to_end(jobs.batch_word_count(src.stream(), out, ckpt, ONCE))
    assert read_batches(spark, out).select("batch_id").distinct().count() == 3


def test_running_visit_counts_resume_after_restart(spark, scratch):
    src = Arrivals(spark, scratch, "line string")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    src.add([("http://python.site.cn/zhao",), ("http://python.site.cn/zhao",), ("not a url",)])
    run_to_end(jobs.running_subject_teacher_counts(src.stream(), out, ckpt, ONCE))
    src.add([("https://java.site.cn/li?x=1",), ("  http://python.site.cn/zhao",), (None,)])
    run_to_end(jobs.running_subject_teacher_counts(src.stream(), out, ckpt, ONCE))
    got = {(r.subject, r.teacher): r.counts for r in read_latest_batch(spark, out).collect()}
    assert got == {("python", "zhao"): 3, ("java", "li?x=1"): 1}


def test_newest_message_per_key_survives_restarts_late_records_and_deletions(spark, scratch):
    src = Arrivals(spark, scratch, TOPIC_MESSAGES_SCHEMA)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def table_after(*arrived):
        src.add(list(arrived))
        run_to_end(jobs.latest_message_per_key(src.stream(), out, ckpt, ONCE))
        return {r.key: r.state.value for r in read_latest_batch(spark, out).collect()}

    assert table_after(record("k1", "new", 0, 5), record("k2", "", 0, 1), record(None, "x", 0, 9)) == {"k1": "new", "k2": ""}
    assert table_after(record("k1", "old", 0, 4), record("k2", None, 0, 2)) == {"k1": "new"}
    assert table_after(record("k2", "older than its deletion", 0, 1), record("k1", None, 0, 6)) == {}
    assert table_after(record("k2", "back", 0, 3)) == {"k2": "back"}


def test_streams_to_files_take_only_new_data_after_a_restart(spark, scratch):
    messages = Arrivals(spark, scratch, TOPIC_MESSAGES_SCHEMA)
    delivered = []
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for offset in (1, 2):
        messages.add([record("k", f"text {offset}", 0, offset)])
        run_to_end(jobs.messages_to_parquet(messages.stream(), out, ckpt, trigger=ONCE))
        run_to_end(
            jobs.forward_messages(
                messages.stream(),
                lambda batch, batch_id: delivered.extend((batch_id, r.value) for r in batch.collect()),
                f"{ckpt}-forward",
                ["text_lines"],
                ONCE,
            )
        )
    assert sorted((r.batch_id, r.value) for r in read_batches(spark, out).collect()) == [(0, "text 1"), (1, "text 2")]
    assert delivered == [(0, "text 1"), (1, "text 2")]


def test_access_stream_keeps_no_lines_in_memory(spark, scratch, monkeypatch):
    def persist(*_):
        raise AssertionError("a batch of lines was kept in memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    source, out, bad, ckpt = (os.path.join(scratch, name) for name in ("in", "out", "bad", "ckpt"))
    # Made-up lines, one of them too short.
    spark.createDataFrame([("20260301000000000|0.0.0.1|s|/p|a|-|200|1|1",), ("short",)], "line string").write.parquet(source)
    lines = spark.readStream.schema("line string").parquet(source)
    run_to_end(jobs.access_to_parquet(lines, out, bad, ckpt, trigger={"availableNow": True}))
    assert spark.read.parquet(out).count() == 1 and [r.line for r in spark.read.parquet(bad).collect()] == ["short"]
