"""Jobs over a folder of landed tables.

Each function takes a session and the folder holding ``<table>.parquet``
files, reads the tables it needs and returns the job's result as a
DataFrame. Jobs that write output put it in a fresh folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.plans import access, records, visits, words
from loglens.sources.tables import read_table
from loglens.workspace import new_folder


def _access(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log")


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ip_ranges")


# ---------------------------------------------------------------- access log


def hits_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per region, misses under ``default``; rows by counts descending."""
    return access.hits_by_region(_access(spark, folder), _rules(spark, folder))


def hits_by_region_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per region by a SQL statement calling a registered address-to-region function."""
    return access.hits_by_region_sql_function(_access(spark, folder), _rules(spark, folder))


def hits_by_region_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Matches per region of an inner point-in-range join; misses and bad addresses dropped."""
    return access.hits_by_region_matched(_access(spark, folder), _rules(spark, folder))


def hits_by_region_and_site(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per (region, site); site is field 2, NULL for short or NULL lines."""
    return access.hits_by_region_and_site(_access(spark, folder), _rules(spark, folder))


def hits_by_region_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per (region, hour of the access time); hour is NULL for a missing time."""
    return access.hits_by_region_hour(_access(spark, folder), _rules(spark, folder))


def region_per_hit(spark: SparkSession, folder: str) -> DataFrame:
    """Each access line with its address number and region; one row per input row."""
    return access.region_per_hit(_access(spark, folder), _rules(spark, folder))


def range_join_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every (access row, valid rule line) pair whose range holds the row's address."""
    return access.range_join_hits(_access(spark, folder), _rules(spark, folder))


def parse_ip_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rules; malformed lines are written to a reject folder first."""
    lines = _rules(spark, folder)
    access.rejected_rules(lines).write.parquet(new_folder(spark, "ip_rules_rejected"))
    return access.valid_rules(lines)


def ip_rule_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct valid rules sharing an address; empty when lookups are safe."""
    return access.ip_rule_overlaps(_rules(spark, folder))


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each access line with its client address text and number (NULL when malformed)."""
    parsed, _ = access.parse_access_log(_access(spark, folder))
    return parsed


def ipv4_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct address text of field 1 with its number (NULL when malformed)."""
    return access.ipv4_numbers(_access(spark, folder))


def top_ips_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """The n addresses with most hits in each region; ties by address number."""
    return access.top_ips_per_region(_access(spark, folder), _rules(spark, folder))


def distinct_ips_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct valid addresses per region."""
    return access.distinct_ips_by_region(_access(spark, folder), _rules(spark, folder))


def approx_distinct_ips_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct valid addresses per region (relative error ``rsd``)."""
    return access.approx_distinct_ips_by_region(_access(spark, folder), _rules(spark, folder))


def latency_geomean_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Geometric mean of latency (field 8) per region, with the number of values used."""
    return access.latency_geomean_by_region(_access(spark, folder), _rules(spark, folder))


def latency_geomean_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Geometric mean of latency per site, over lines with at least a site field."""
    return access.latency_geomean_by_site(_access(spark, folder))


def latency_quantiles_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of latency per site, with the value count."""
    return access.latency_quantiles_by_site(_access(spark, folder))


def latency_geomean_by_site_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The per-site geometric mean through SQL and the registered geometric-mean aggregates."""
    return access.latency_geomean_by_site_sql(_access(spark, folder))


def daily_hits_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per region and UTC day, with the change from the region's previous day with hits."""
    return access.daily_hits_by_region(_access(spark, folder), _rules(spark, folder))


def traffic_by_region_and_status(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and response bytes per (region, status class); unknown bytes are skipped."""
    return access.traffic_by_region_and_status(_access(spark, folder), _rules(spark, folder))


def top_referrer_hosts_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """For each requested site, the n referring hosts with most hits (ties by host)."""
    return access.top_referrer_hosts_by_site(_access(spark, folder))


def count_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows of the raw log, NULL and broken lines included."""
    return access.count_access_lines(_access(spark, folder))


def access_log_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed rows of complete lines as Parquet, other lines to a quarantine; read back."""
    return access.access_log_to_parquet(_access(spark, folder), new_folder(spark, "access_log_parquet"))


# ---------------------------------------------------------------- visit log


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_visits")


def url_fields_host(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with its host-form subject and teacher (NULL for invalid lines)."""
    return visits.url_fields_host(_visits(spark, folder))


def url_fields_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with its positional subject and teacher (NULL for short lines)."""
    return visits.url_fields_positional(_visits(spark, folder))


def subject_teacher_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per (subject, teacher), answered by SQL over a named view of the parsed lines."""
    return visits.subject_teacher_counts(_visits(spark, folder))


def distinct_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct positional subjects."""
    return visits.distinct_subjects(_visits(spark, folder))


def top_teachers_per_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's top n teachers, with a gapless global rank over the kept rows."""
    return visits.top_teachers_per_subject(_visits(spark, folder))


def top_teachers_global_rank_before_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Top n per subject, each with its gapped rank among all pairs taken before the cut."""
    return visits.top_teachers_global_rank_before_cut(_visits(spark, folder))


def top_teachers_global_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Top n per subject, numbered 1..k across the kept rows after the cut."""
    return visits.top_teachers_global_row_number(_visits(spark, folder))


def teacher_frequency_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All teachers (last path segment of every non-NULL line) by visits, numbered 1..N."""
    return visits.teacher_frequency_ranking(_visits(spark, folder))


def top_teachers_per_subject_list(spark: SparkSession, folder: str) -> DataFrame:
    """One row per subject (positional form) with its top n as an ordered list."""
    return visits.top_teachers_per_subject_list(_visits(spark, folder))


def top_teachers_for_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Top n teachers of the listed subjects, all read from one checkpointed count table."""
    return visits.top_teachers_for_subjects(_visits(spark, folder))


def top_teachers_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Top n teachers of every subject as flat rows, each subject ranked in one partition."""
    return visits.top_teachers_partitioned(_visits(spark, folder))


# ---------------------------------------------------------------- message words


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token: topic, partition, offset, pos (0-based), token."""
    return words.tokenize(_records(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word, by counts descending."""
    return words.word_count(_records(spark, folder))


def distinct_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct words."""
    return words.distinct_word_count(_records(spark, folder))


def approx_distinct_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (relative error ``rsd``)."""
    return words.approx_distinct_word_count(_records(spark, folder))


def top_k_words(spark: SparkSession, folder: str) -> DataFrame:
    """The k most frequent words, ties by word; numbered 1..k."""
    return words.top_k_words(_records(spark, folder))


def top_words_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The n most frequent words of each topic, ranked within the topic."""
    return words.top_words_per_topic(_records(spark, folder))


def word_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts with the dictionary weight of each word; ``default`` when absent."""
    return words.word_weights(_records(spark, folder), read_table(spark, folder, "term_weights"))


def word_count_text_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write the counts as text lines ``(word,count)`` and return the folder read back."""
    return words.word_count_text_output(_records(spark, folder), new_folder(spark, "word_count_text"))


def frequent_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of adjacent words that make up at least one in 10,000 of all pairs."""
    return words.frequent_word_pairs(read_table(spark, folder, "topic_messages"), new_folder(spark, "message_texts"))


def message_word_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of every message weighed by TF-IDF."""
    return words.message_word_relevance(_records(spark, folder), new_folder(spark, "message_words"))


# ---------------------------------------------------------------- records


def _students(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "student_lines")


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "member_rows")


def _countries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_names")


def _json(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "json_records")


def parse_students(spark: SparkSession, folder: str) -> DataFrame:
    """``value`` plus typed id, name, age, score; NULL per unparsable field."""
    return records.parse_students(_students(spark, folder))


def students_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Valid students numbered by score descending, age, id, name."""
    return records.students_sorted(_students(spark, folder))


def students_sorted_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Valid students numbered by one composite key: age up, then score down (then id, name)."""
    return records.students_sorted_custom(_students(spark, folder))


def parse_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records from JSON text rows; rows that are not valid JSON are written to a folder of their own."""
    values = _json(spark, folder)
    records.rejected_json(values).write.parquet(new_folder(spark, "json_rejected"))
    return records.parse_json_records(values)


def json_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fields that the JSON records really hold, with their types and how many records have them."""
    return records.field_report(_json(spark, folder))


def json_records_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed records as Parquet and invalid rows to a quarantine; return the records read back."""
    return records.json_records_to_parquet(_json(spark, folder), new_folder(spark, "json_records"))


def join_members_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose country equals a code exactly, with its label, joined in SQL."""
    return records.join_members_countries(_members(spark, folder), _countries(spark, folder))


def join_members_countries_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every member with the label of its country code, NULL when none matches."""
    return records.join_members_countries_left(_members(spark, folder), _countries(spark, folder))


def join_members_sort_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The inner join planned as a sort-merge join (no broadcast), keeping both key columns."""
    return records.join_members_sort_merge(_members(spark, folder), _countries(spark, folder))


def members_with_inline_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Members joined to a literal (code, label) table built in the job."""
    return records.members_with_inline_labels(spark, _members(spark, folder))


def members_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write id, name, country as headerless CSV and read them back as text columns."""
    return records.members_csv_round_trip(_members(spark, folder), new_folder(spark, "members_csv"))


def members_json_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write members as JSON Lines and read them back with an inferred schema."""
    return records.members_json_round_trip(_members(spark, folder), new_folder(spark, "members_json"))


def members_parquet_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write members as Parquet and read them back with their stored types."""
    return records.members_parquet_round_trip(_members(spark, folder), new_folder(spark, "members_parquet"))


def merge_json_records_into_members(spark: SparkSession, folder: str) -> DataFrame:
    """The member table updated from the JSON records; faulty and contradictory ones are set aside."""
    feed, quarantine = new_folder(spark, "member_feed"), new_folder(spark, "member_feed_rejected")
    return records.merge_records_into_members(_json(spark, folder), _members(spark, folder), feed, quarantine)
