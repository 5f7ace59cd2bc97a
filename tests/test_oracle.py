"""Every batch and streaming job against its reference SQL, run by DuckDB on the same tables."""

import pytest

from loglens.plans import access, on_tables, records, traffic, usage, visitor_sketches, visits, words
from loglens.streaming import on_tables as streams
from tests.oracle import assert_same

CASES = [
    (on_tables.hits_by_region, access.HITS_BY_REGION_SQL),
    (on_tables.hits_by_region_matched, access.HITS_BY_REGION_MATCHED_SQL),
    (on_tables.hits_by_region_sql_function, access.HITS_BY_REGION_SQL),
    (on_tables.hits_by_region_and_site, access.HITS_BY_REGION_AND_SITE_SQL),
    (on_tables.hits_by_region_hour, access.HITS_BY_REGION_HOUR_SQL),
    (on_tables.region_per_hit, access.REGION_PER_HIT_SQL),
    (on_tables.range_join_hits, access.RANGE_JOIN_HITS_SQL),
    (on_tables.parse_ip_rules, access.PARSE_IP_RULES_SQL),
    (on_tables.ip_rule_overlaps, access.IP_RULE_OVERLAPS_SQL),
    (on_tables.parse_access_log, access.PARSE_ACCESS_LOG_SQL),
    (on_tables.ipv4_to_long, access.IPV4_TO_LONG_SQL),
    (on_tables.top_ips_per_region, access.TOP_IPS_PER_REGION_SQL),
    (on_tables.distinct_ips_by_region, access.DISTINCT_IPS_BY_REGION_SQL),
    (on_tables.latency_geomean_by_region, access.LATENCY_GEOMEAN_BY_REGION_SQL),
    (on_tables.latency_geomean_by_site, access.LATENCY_GEOMEAN_BY_SITE_REFERENCE_SQL),
    (on_tables.latency_geomean_by_site_sql, access.LATENCY_GEOMEAN_BY_SITE_REFERENCE_SQL),
    (on_tables.count_access_lines, access.COUNT_ACCESS_LINES_SQL),
    (on_tables.traffic_by_region_and_status, access.TRAFFIC_BY_REGION_AND_STATUS_SQL),
    (on_tables.daily_hits_by_region, access.DAILY_HITS_BY_REGION_SQL),
    (on_tables.top_referrer_hosts_by_site, access.TOP_REFERRER_HOSTS_BY_SITE_SQL),
    (on_tables.access_log_to_parquet, access.ACCESS_LOG_TO_PARQUET_SQL),
    (on_tables.url_fields_host, visits.URL_FIELDS_HOST_SQL),
    (on_tables.url_fields_positional, visits.URL_FIELDS_POSITIONAL_SQL),
    (on_tables.subject_teacher_counts, visits.SUBJECT_TEACHER_COUNTS_SQL),
    (on_tables.distinct_subjects, visits.DISTINCT_SUBJECTS_SQL),
    (on_tables.top_teachers_per_subject, visits.TOP_TEACHERS_PER_SUBJECT_SQL),
    (on_tables.top_teachers_global_rank_before_cut, visits.TOP_TEACHERS_GLOBAL_RANK_BEFORE_CUT_SQL),
    (on_tables.top_teachers_global_row_number, visits.TOP_TEACHERS_GLOBAL_ROW_NUMBER_SQL),
    (on_tables.teacher_frequency_ranking, visits.TEACHER_FREQUENCY_RANKING_SQL),
    (on_tables.top_teachers_per_subject_list, visits.TOP_TEACHERS_PER_SUBJECT_LIST_SQL),
    (on_tables.top_teachers_for_subjects, visits.TOP_TEACHERS_FOR_SUBJECTS_SQL),
    (on_tables.top_teachers_partitioned, visits.TOP_TEACHERS_PARTITIONED_SQL),
    (on_tables.tokenize, words.TOKENIZE_SQL),
    (on_tables.word_count, words.WORD_COUNT_SQL),
    (on_tables.distinct_word_count, words.DISTINCT_WORD_COUNT_SQL),
    (on_tables.top_k_words, words.TOP_K_WORDS_SQL),
    (on_tables.top_words_per_topic, words.TOP_WORDS_PER_TOPIC_SQL),
    (on_tables.word_weights, words.WORD_WEIGHTS_SQL),
    (on_tables.word_count_text_output, words.WORD_COUNT_TEXT_OUTPUT_SQL),
    (on_tables.parse_students, records.PARSE_STUDENTS_SQL),
    (on_tables.students_sorted, records.STUDENTS_SORTED_SQL),
    (on_tables.students_sorted_custom, records.STUDENTS_SORTED_CUSTOM_SQL),
    (on_tables.parse_json_records, records.PARSE_JSON_RECORDS_SQL),
    (on_tables.json_records_to_parquet, records.JSON_RECORDS_TO_PARQUET_SQL),
    (on_tables.join_members_countries, records.JOIN_MEMBERS_COUNTRIES_SQL),
    (on_tables.join_members_countries_left, records.JOIN_MEMBERS_COUNTRIES_LEFT_SQL),
    (on_tables.join_members_sort_merge, records.JOIN_MEMBERS_SORT_MERGE_SQL),
    (on_tables.members_with_inline_labels, records.MEMBERS_WITH_INLINE_LABELS_SQL),
    (on_tables.members_csv_round_trip, records.MEMBERS_CSV_ROUND_TRIP_SQL),
    (on_tables.members_json_round_trip, records.MEMBERS_JSON_ROUND_TRIP_SQL),
    (on_tables.members_parquet_round_trip, records.MEMBERS_PARQUET_ROUND_TRIP_SQL),
    (streams.stream_hits_by_region_running, access.HITS_BY_REGION_SQL),
    (streams.stream_access_log_to_parquet, streams.STREAM_ACCESS_LOG_TO_PARQUET_SQL),
    (streams.stream_running_word_count, words.WORD_COUNT_SQL),
    (streams.stream_resume_word_count, words.WORD_COUNT_SQL),
    (streams.stream_keyed_state_sum, streams.STREAM_KEYED_STATE_SUM_SQL),
    (streams.stream_kafka_decode, streams.STREAM_KAFKA_DECODE_SQL),
    (streams.stream_messages_to_parquet, streams.STREAM_MESSAGES_TO_PARQUET_SQL),
    (streams.stream_forward_messages_resumable, streams.STREAM_FORWARD_MESSAGES_RESUMABLE_SQL),
    (streams.stream_subject_teacher_counts_running, visits.SUBJECT_TEACHER_COUNTS_SQL),
    (streams.stream_latest_message_per_key, streams.STREAM_LATEST_MESSAGE_PER_KEY_SQL),
    (streams.stream_visit_sessions, traffic.VISIT_SESSIONS_SQL),
    (streams.stream_match_topics, streams.STREAM_MATCH_TOPICS_SQL),
    (traffic.visit_sessions, traffic.VISIT_SESSIONS_SQL),
    (traffic.latest_message_per_hit, traffic.LATEST_MESSAGE_PER_HIT_SQL),
    (visitor_sketches.rolling_visitors_by_site, visitor_sketches.ROLLING_VISITORS_BY_SITE_SQL),
    (on_tables.frequent_word_pairs, words.FREQUENT_WORD_PAIRS_SQL),
    (usage.peak_concurrency_by_site, usage.PEAK_CONCURRENCY_BY_SITE_SQL),
    (usage.purchase_funnel_by_site, usage.PURCHASE_FUNNEL_BY_SITE_SQL),
    (traffic.visitor_retention_by_site, traffic.VISITOR_RETENTION_BY_SITE_SQL),
    (traffic.exact_latency_quantiles_by_site, traffic.EXACT_LATENCY_QUANTILES_BY_SITE_SQL),
    (traffic.site_hour_report_sql, traffic.SITE_HOUR_REPORT_REFERENCE_SQL),
    (traffic.compact_ip_rules, traffic.COMPACT_IP_RULES_SQL),
    (on_tables.message_word_relevance, words.MESSAGE_WORD_RELEVANCE_SQL),
    (on_tables.merge_json_records_into_members, records.MERGE_JSON_RECORDS_INTO_MEMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
