"""Visit-log jobs: counting and ranking the most visited teachers per subject.

Each visit is one URL line ``http[s]://<subject>.<site>/<teacher>``. The
shared aggregate is visits per (subject, teacher); every ranking reads it.
Per-subject rankings are windows partitioned by subject with a
``row_number() <= n`` filter, which Spark runs as a group limit before and
after the shuffle. Global ranks avoid an unpartitioned window: they rank the
small histogram of count values, or number rows with a distributed sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.urls import (
    host_subject,
    host_teacher,
    last_segment,
    positional_subject,
    positional_teacher,
)
from loglens.operators.ranking import (
    dense_rank_by_histogram,
    global_position,
    rank_by_histogram,
    top_n_per_group,
)
from loglens.workspace import ensure_checkpoint_dir

TOP_N = 3
# Subjects (positional form) whose top teachers are reported by default.
DEFAULT_SUBJECTS = ["python.tutorhub", "java.tutorhub", "php.tutorhub"]


def _by_counts() -> list:
    """Counts descending, then teacher ascending."""
    return [F.desc("counts"), F.asc("teacher")]


def url_fields_host(visits: DataFrame, line: str = "line") -> DataFrame:
    """Each line with its host-form subject and teacher (NULL for invalid lines)."""
    return visits.select(
        F.col(line).alias("line"),
        host_subject(line).alias("subject"),
        host_teacher(line).alias("teacher"),
    )


def url_fields_positional(visits: DataFrame, line: str = "line") -> DataFrame:
    """Each line with its positional subject and teacher (NULL for short lines)."""
    return visits.select(
        F.col(line).alias("line"),
        positional_subject(line).alias("subject"),
        positional_teacher(line).alias("teacher"),
    )


def parsed_visits(visits: DataFrame, line: str = "line") -> DataFrame:
    """Valid visits in host form: subject, teacher."""
    return url_fields_host(visits, line).where(F.col("subject").isNotNull()).select("subject", "teacher")


def positional_visits(visits: DataFrame, line: str = "line") -> DataFrame:
    """Visits in positional form: subject, teacher; lines with fewer than 4 parts skipped."""
    return (
        url_fields_positional(visits, line)
        .where(F.col("subject").isNotNull())
        .select("subject", "teacher")
    )


def count_pairs(pairs: DataFrame) -> DataFrame:
    """Visits per (subject, teacher)."""
    return pairs.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("counts"))


def subject_teacher_counts(visits: DataFrame, view: str = "visits") -> DataFrame:
    """Visits per (subject, teacher), answered by SQL over a named view of the parsed lines."""
    parsed_visits(visits).createOrReplaceTempView(view)
    return visits.sparkSession.sql(
        f"SELECT subject, teacher, count(*) AS counts FROM {view} GROUP BY subject, teacher"
    )


def top_teachers_per_subject(
    visits: DataFrame, n: int = TOP_N, visits_view: str = "visits", counts_view: str = "visit_counts"
) -> DataFrame:
    """Each subject's top n teachers, with a gapless global rank over the kept rows."""
    spark = visits.sparkSession
    subject_teacher_counts(visits, visits_view).createOrReplaceTempView(counts_view)
    kept = spark.sql(
        f"""
        SELECT subject, teacher, counts, sub_rk FROM (
          SELECT subject, teacher, counts,
                 CAST(row_number() OVER (PARTITION BY subject ORDER BY counts DESC, teacher) AS INT) AS sub_rk
          FROM {counts_view}
        ) WHERE sub_rk <= {int(n)}
        """
    )
    ranked = dense_rank_by_histogram(kept, "counts", "g_rk")
    return ranked.select("subject", "teacher", "counts", "sub_rk", "g_rk").orderBy(
        "g_rk", "subject", "teacher"
    )


def top_teachers_global_rank_before_cut(visits: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top n per subject, each with its gapped rank among all pairs taken before the cut."""
    counts = count_pairs(parsed_visits(visits))
    kept = top_n_per_group(counts, ["subject"], _by_counts(), n, "sub_rk")
    ranked = rank_by_histogram(kept, "counts", "g_rk", among=counts)
    return ranked.select("subject", "teacher", "counts", F.col("sub_rk").cast("int"), "g_rk")


def top_teachers_global_row_number(visits: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top n per subject, numbered 1..k across the kept rows after the cut."""
    counts = count_pairs(parsed_visits(visits))
    kept = top_n_per_group(counts, ["subject"], _by_counts(), n, "sub_rk")
    numbered = global_position(
        kept, [F.desc("counts"), F.asc("subject"), F.asc("teacher")], "g_rk", "int"
    )
    return numbered.select("subject", "teacher", "counts", F.col("sub_rk").cast("int"), "g_rk")


def teacher_frequency_ranking(visits: DataFrame, line: str = "line") -> DataFrame:
    """All teachers (last path segment of every non-NULL line) by visits, numbered 1..N."""
    teachers = visits.where(F.col(line).isNotNull()).select(last_segment(line).alias("teacher"))
    counts = teachers.groupBy("teacher").agg(F.count(F.lit(1)).alias("counts"))
    ranked = global_position(counts, _by_counts(), "pos", "int")
    return ranked.select("teacher", "counts", "pos")


def top_teachers_per_subject_list(visits: DataFrame, n: int = TOP_N) -> DataFrame:
    """One row per subject (positional form) with its top n as an ordered list."""
    counts = count_pairs(positional_visits(visits))
    kept = top_n_per_group(counts, ["subject"], _by_counts(), n, "sub_rk")
    lists = kept.groupBy("subject").agg(
        F.sort_array(F.collect_list(F.struct("sub_rk", "teacher", "counts"))).alias("ranked")
    )
    top = F.transform("ranked", lambda e: F.struct(e["teacher"].alias("teacher"), e["counts"].alias("counts")))
    return lists.select("subject", top.alias("top"))


def top_teachers_for_subjects(
    visits: DataFrame, subjects: list[str] | None = None, n: int = TOP_N
) -> DataFrame:
    """Top n teachers of the listed subjects, all read from one checkpointed count table."""
    subjects = DEFAULT_SUBJECTS if subjects is None else subjects
    ensure_checkpoint_dir(visits.sparkSession)
    counts = count_pairs(positional_visits(visits)).checkpoint(eager=True)
    chosen = counts.where(F.col("subject").isin(list(subjects)))
    kept = top_n_per_group(chosen, ["subject"], _by_counts(), n, "sub_rk")
    return kept.select("subject", "teacher", "counts", F.col("sub_rk").cast("int"))


def top_teachers_partitioned(visits: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top n teachers of every subject as flat rows, each subject ranked over all its counts."""
    counts = count_pairs(positional_visits(visits))
    kept = top_n_per_group(counts, ["subject"], _by_counts(), n, "sub_rk")
    return kept.select("subject", "teacher", "counts", F.col("sub_rk").cast("int"))


def distinct_subjects(visits: DataFrame) -> DataFrame:
    """Distinct positional subjects."""
    return positional_visits(visits).select("subject").distinct()


# ---------------------------------------------------------------- reference SQL (DuckDB)

_HOST_SQL = r"""
host AS (
  SELECT line, regexp_matches(trim(line, ' '), '^https?://') AS is_url,
         regexp_extract(trim(line, ' '), '^https?://([^/?#]*)', 1) AS host
  FROM page_visits
),
fields_host AS (
  SELECT line,
         CASE WHEN is_url AND contains(host, '.') THEN split_part(host, '.', 1) END AS subject,
         CASE WHEN is_url AND contains(host, '.') THEN regexp_extract(line, '[^/]*$', 0) END AS teacher
  FROM host
),
pairs AS (SELECT subject, teacher FROM fields_host WHERE subject IS NOT NULL),
counts AS (SELECT subject, teacher, count(*) AS counts FROM pairs GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY subject ORDER BY counts DESC, teacher) AS INT) AS sub_rk
  FROM counts
),
parts AS (
  SELECT line, string_split(regexp_replace(line, '/+$', ''), '/') AS p FROM page_visits
),
fields_pos AS (
  SELECT line, CASE WHEN len(p) >= 4 THEN replace(p[3], '.cn', '') END AS subject,
         CASE WHEN len(p) >= 4 THEN p[4] END AS teacher
  FROM parts
),
pos_counts AS (
  SELECT subject, teacher, count(*) AS counts FROM fields_pos WHERE subject IS NOT NULL GROUP BY ALL
),
pos_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY subject ORDER BY counts DESC, teacher) AS INT) AS sub_rk
  FROM pos_counts
)
"""

URL_FIELDS_HOST_SQL = "WITH" + _HOST_SQL + "SELECT line, subject, teacher FROM fields_host"
URL_FIELDS_POSITIONAL_SQL = "WITH" + _HOST_SQL + "SELECT line, subject, teacher FROM fields_pos"
SUBJECT_TEACHER_COUNTS_SQL = "WITH" + _HOST_SQL + "SELECT * FROM counts"
DISTINCT_SUBJECTS_SQL = (
    "WITH" + _HOST_SQL + "SELECT DISTINCT subject FROM fields_pos WHERE subject IS NOT NULL"
)
TOP_TEACHERS_PER_SUBJECT_SQL = (
    "WITH"
    + _HOST_SQL
    + """SELECT subject, teacher, counts, sub_rk,
       CAST(dense_rank() OVER (ORDER BY counts DESC) AS INT) AS g_rk
FROM ranked WHERE sub_rk <= 3"""
)
TOP_TEACHERS_GLOBAL_RANK_BEFORE_CUT_SQL = (
    "WITH"
    + _HOST_SQL
    + """SELECT subject, teacher, counts, sub_rk, g_rk FROM (
  SELECT *, CAST(rank() OVER (ORDER BY counts DESC) AS INT) AS g_rk FROM ranked
) WHERE sub_rk <= 3"""
)
TOP_TEACHERS_GLOBAL_ROW_NUMBER_SQL = (
    "WITH"
    + _HOST_SQL
    + """SELECT subject, teacher, counts, sub_rk,
       CAST(row_number() OVER (ORDER BY counts DESC, subject, teacher) AS INT) AS g_rk
FROM ranked WHERE sub_rk <= 3"""
)
TEACHER_FREQUENCY_RANKING_SQL = """
WITH t AS (
  SELECT regexp_extract(regexp_replace(line, '/+$', ''), '[^/]*$', 0) AS teacher
  FROM page_visits WHERE line IS NOT NULL
), c AS (SELECT teacher, count(*) AS counts FROM t GROUP BY teacher)
SELECT teacher, counts, CAST(row_number() OVER (ORDER BY counts DESC, teacher) AS INT) AS pos FROM c
"""
TOP_TEACHERS_PER_SUBJECT_LIST_SQL = (
    "WITH"
    + _HOST_SQL
    + """SELECT subject,
       list({'teacher': teacher, 'counts': counts} ORDER BY sub_rk) AS top
FROM pos_ranked WHERE sub_rk <= 3 GROUP BY subject"""
)
TOP_TEACHERS_FOR_SUBJECTS_SQL = (
    "WITH"
    + _HOST_SQL
    + """SELECT subject, teacher, counts, sub_rk FROM pos_ranked
WHERE sub_rk <= 3 AND subject IN ('python.tutorhub', 'java.tutorhub', 'php.tutorhub')"""
)
TOP_TEACHERS_PARTITIONED_SQL = (
    "WITH" + _HOST_SQL + "SELECT subject, teacher, counts, sub_rk FROM pos_ranked WHERE sub_rk <= 3"
)
