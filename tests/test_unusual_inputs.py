"""Rule tables without a valid line, text after a JSON document, other time zones, tables landed as folders."""

import os

from pyspark.sql import functions as F

from loglens.plans import access, records, words
from loglens.sources import read_table
from loglens.sources.tables import TOPIC_MESSAGES_SCHEMA
from loglens.streaming import jobs
from loglens.streaming import on_tables as streams
from loglens.streaming.sinks import run_to_end

TIME = "20260301200000000"


def log_lines(spark, times=(TIME,)):
    return spark.createDataFrame([(f"{t}|1.2.3.4|site|/|agent|-|200|1|1.0",) for t in times], "line string")


def rule_lines(spark, *lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_without_valid_rules_every_hit_takes_the_default(spark):
    rules = rule_lines(spark, "# header", "not a rule")
    assert [tuple(r) for r in access.hits_by_region(log_lines(spark), rules, default="none").collect()] == [("none", 1)]
    assert access.hits_by_region_matched(log_lines(spark), rules).collect() == []
    by_function = access.hits_by_region_sql_function(log_lines(spark), rules, default="it's none")
    assert [tuple(r) for r in by_function.collect()] == [("it's none", 1)]


def test_text_after_a_json_document_makes_it_invalid(spark):
    values = ['{"id":1} xyz', '{"id":2}{"id":3}', '{"id":4},5', ' {"id":6} ', '[{"id":7},{"id":8}]', "null", "", None]
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    assert sorted(r.id for r in records.parse_json_records(rows).collect()) == [6, 7, 8]
    assert {r.value for r in records.rejected_json(rows).collect()} == {values[0], values[1], values[2], "", None}


def test_days_are_utc_and_missing_days_count_as_zero(spark):
    lines = log_lines(spark, [TIME, TIME, "20260305010000000", "20260306010000000"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    for name in ("UTC", "Asia/Shanghai"):
        spark.conf.set("spark.sql.session.timeZone", name)
        try:
            days = access.daily_hits_by_region(lines, rule_lines(spark, "#"), default="none").orderBy("day").collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)
        assert [(str(r.day), r.counts, r.previous_counts, r.change) for r in days] == [
            ("2026-03-01", 2, 0, 2), ("2026-03-05", 1, 0, 1), ("2026-03-06", 1, 1, 0),
        ]


def test_streams_read_a_table_landed_as_a_folder(spark, sf001, scratch):
    visits = read_table(spark, sf001, "page_visits")
    visits.repartition(3).write.parquet(f"{scratch}/page_visits.parquet")
    assert len(os.listdir(f"{scratch}/page_visits.parquet")) > 3
    order = ["subject", "teacher"]
    whole = streams.stream_subject_teacher_counts_running(spark, sf001).orderBy(*map(F.col, order)).collect()
    assert streams.stream_subject_teacher_counts_running(spark, scratch).orderBy(*order).collect() == whole


def test_conversion_that_rejects_every_row_gives_an_empty_table(spark, scratch):
    broken = spark.createDataFrame([("{",), (None,)], "value string")
    found = records.json_records_to_parquet(broken, f"{scratch}/json")
    assert found.columns == records.RECORD_SCHEMA.fieldNames() and found.collect() == []
    assert access.access_log_to_parquet(rule_lines(spark, "short"), f"{scratch}/log").collect() == []
    assert access.access_log_to_parquet(log_lines(spark), f"{scratch}/good").count() == 1


def test_csv_keeps_line_breaks_backslashes_quotes_and_null_markers(spark, scratch):
    names = ["a\nb", "a\r\nb", "\\N", "\\n", "\\\\n\n", "\\", 'say "x"', 'end\\"', '"', "", None, " , "]
    rows = spark.createDataFrame([(i, n, None) for i, n in enumerate(names)], "id long, name string, country string")
    back = records.members_csv_round_trip(rows, f"{scratch}/csv").collect()
    assert {int(r.id): r.name for r in back} == dict(enumerate(names)) and len(back) == len(names)


def messages(spark, *texts):
    rows = [(None, t.encode(), "t", 0, i, None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TOPIC_MESSAGES_SCHEMA)


def test_words_with_line_breaks_stay_on_one_line(spark, scratch):
    lines = words.word_count_text_output(messages(spark, "a\nb c", "c\r"), f"{scratch}/text").collect()
    assert sorted(r.line for r in lines) == ["(a\nb,1)", "(c\r,1)", "(c,1)"]


def test_messages_go_to_a_callers_function(spark, scratch):
    messages(spark, "x", "y z").write.parquet(f"{scratch}/in")
    seen = []
    stream = spark.readStream.schema(TOPIC_MESSAGES_SCHEMA).parquet(f"{scratch}/in")
    deliver = lambda batch, batch_id: seen.extend((batch_id, r.value) for r in batch.collect())
    run_to_end(jobs.forward_messages(stream, deliver, f"{scratch}/checkpoint", ["t"], {"availableNow": True}))
    assert sorted(seen) == [(0, "x"), (0, "y z")]
