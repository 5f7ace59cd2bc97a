"""Record jobs: delimited student lines, JSON documents and member tables.

Student lines are ``id,name,age,score`` without quoting. JSON documents are
objects ``{id, name, age, city, tags, profile: {score, vip}}`` or arrays of
them; they are parsed once into a VARIANT and each declared field is taken
only when its JSON type matches, so a quoted number never becomes a number.
Member rows come from a relational source and are joined to country labels
or written to and read back from files.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.fields import field, parse_double, parse_int, parse_long, split_fields, strict
from loglens.operators.ranking import global_position
from loglens.sources import files
from loglens.sources.files import read_accepted, write_accepted_and_rejected

# ---------------------------------------------------------------- students

# Declared record layout of a student line, field by field.
STUDENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)

_PARSERS = {
    T.LongType(): parse_long,
    T.IntegerType(): parse_int,
    T.DoubleType(): parse_double,
}


def student_fields(value: Column | str, schema: T.StructType = STUDENT_SCHEMA) -> list[Column]:
    """One typed column per declared field of a comma-separated line (NULL when unparsable)."""
    parts = split_fields(value, ",")
    cols = []
    for i, f in enumerate(schema.fields):
        raw = field(parts, i)
        parser = _PARSERS.get(f.dataType)
        cols.append((parser(raw) if parser else raw).alias(f.name))
    return cols


def parse_students(lines: DataFrame, strict_mode: bool = False, value: str = "value") -> DataFrame:
    """``value`` plus typed id, name, age, score; NULL per unparsable field.

    In strict mode the job fails on the first line that would give a NULL.
    """
    parsed = lines.select(F.col(value).alias("value"), *student_fields(value))
    if not strict_mode:
        return parsed
    ok = F.lit(True)
    for f in STUDENT_SCHEMA.fields:
        ok = ok & F.col(f.name).isNotNull()
    return parsed.select(
        "value",
        *[
            strict(F.col(f.name), ok, "malformed student line").alias(f.name)
            for f in STUDENT_SCHEMA.fields
        ],
    )


def valid_students(lines: DataFrame, value: str = "value") -> tuple[DataFrame, Observation]:
    """Students from lines with at least four fields whose numbers parse; malformed ones counted."""
    parts = split_fields(value, ",")
    parsed = lines.select(F.size(parts).alias("__n"), *student_fields(value))
    ok = (
        F.coalesce(F.col("__n") >= 4, F.lit(False))
        & F.col("id").isNotNull()
        & F.col("age").isNotNull()
        & F.col("score").isNotNull()
    )
    seen = Observation("student_lines")
    observed = parsed.withColumn("__ok", ok).observe(
        seen, F.count_if(~F.col("__ok")).alias("malformed")
    )
    return observed.where("__ok").select(*STUDENT_SCHEMA.fieldNames()), seen


def students_sorted(lines: DataFrame) -> DataFrame:
    """Valid students numbered by score descending, age, id, name."""
    students, _ = valid_students(lines)
    order = [F.desc("score"), F.asc("age"), F.asc("id"), F.asc("name")]
    return global_position(students, order, "pos").select("pos", "id", "name", "age", "score")


def students_sorted_custom(lines: DataFrame) -> DataFrame:
    """Valid students numbered by one composite key: age up, then score down (then id, name)."""
    students, _ = valid_students(lines)
    key = F.struct(F.col("age"), (-F.col("score")).alias("neg_score"), F.col("id"), F.col("name"))
    return global_position(students, [key], "pos").select("pos", "id", "name", "age", "score")


# ---------------------------------------------------------------- JSON documents

# Declared layout of one JSON record.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField(
            "profile",
            T.StructType([T.StructField("score", T.DoubleType()), T.StructField("vip", T.BooleanType())]),
        ),
    ]
)

# JSON value types (as VARIANT type names) accepted for each declared type.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _typed(doc: Column, path: str, dtype: T.DataType) -> Column:
    """Field ``path`` of a VARIANT when its JSON type fits ``dtype``, else NULL."""
    value = F.try_variant_get(doc, path, "variant")
    kind = F.schema_of_variant(value)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        ok = kind.isin(_INTEGER_TYPES)
    elif isinstance(dtype, T.StringType):
        ok = kind == "STRING"
    elif isinstance(dtype, T.BooleanType):
        ok = kind == "BOOLEAN"
    elif isinstance(dtype, T.DoubleType):
        ok = kind.isin(_INTEGER_TYPES + ["DOUBLE", "FLOAT"]) | kind.startswith("DECIMAL")
    elif isinstance(dtype, T.ArrayType):
        ok = kind.startswith("ARRAY")
    elif isinstance(dtype, T.StructType):
        ok = kind.startswith("OBJECT")
        fields = [_typed(value, f"$.{f.name}", f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(ok, F.struct(*fields))
    else:
        raise TypeError(f"unsupported declared type {dtype}")
    return F.when(ok, F.try_variant_get(value, "$", dtype.simpleString()))


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session with another setting, which expressions take over when they are built."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def json_documents(values: DataFrame, value: str = "value") -> DataFrame:
    """``value`` with ``doc``, its parse as VARIANT (NULL when not valid JSON).

    The parser ignores what follows a document. Parsed as the first of two array elements, a
    document with anything after it is invalid or makes the array longer. Where an object repeats
    a name, its last value counts.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), F.trim(F.col(value)), F.lit(",0]")))
    with _setting(values.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        values = values.select(F.col(value).alias("value"), framed.alias("__framed"))
    framed = F.col("__framed")
    alone = F.size(F.try_variant_get(framed, "$", "array<variant>")) == 2
    return values.select("value", F.when(alone, F.try_variant_get(framed, "$[0]", "variant")).alias("doc"))


def _objects(docs: DataFrame) -> DataFrame:
    """``value``, ``doc`` and one ``obj`` per object candidate: each element of an array
    document, the document itself otherwise (a NULL ``doc`` gives one NULL ``obj``)."""
    elements = F.try_variant_get("doc", "$", "array<variant>")
    candidates = F.when(elements.isNotNull(), elements).otherwise(F.array("doc"))
    return docs.select("value", "doc", F.explode(candidates).alias("obj"))


def _is_object(obj: str = "obj") -> Column:
    return F.coalesce(F.schema_of_variant(obj).startswith("OBJECT"), F.lit(False))


def _record_columns(schema: T.StructType) -> list[tuple[str, Column]]:
    return [(f.name, _typed(F.col("obj"), f"$.{f.name}", f.dataType)) for f in schema.fields]


def records_from_documents(docs: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """One row per JSON object: a document object, or each object element of an array."""
    objects = _objects(docs).where(_is_object())
    return objects.select(*[col.alias(name) for name, col in _record_columns(schema)])


def parse_json_records(values: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Typed records from JSON text rows; rows that are not valid JSON give none."""
    docs = json_documents(values).where(F.col("doc").isNotNull())
    return records_from_documents(docs, schema)


def rejected_json(values: DataFrame) -> DataFrame:
    """Rows that are NULL, empty or not valid JSON, as written."""
    return json_documents(values).where(F.col("doc").isNull()).select("value")


def json_records_to_parquet(
    values: DataFrame, output: str, schema: T.StructType = RECORD_SCHEMA, mode: str = "errorifexists"
) -> DataFrame:
    """Typed records to ``output/row_kind=accepted``, invalid rows as written to
    ``output/row_kind=rejected``, in one pass; returns the records read back."""
    objects = _objects(json_documents(values))
    rejected = F.col("doc").isNull()
    kept = objects.where(rejected | _is_object())
    rows = kept.select(
        *[F.when(~rejected, col).alias(name) for name, col in _record_columns(schema)],
        F.when(rejected, F.col("value")).alias("value"),
        (~rejected).alias("__ok"),
    )
    write_accepted_and_rejected(rows, "__ok", output, mode)
    return read_accepted(values.sparkSession, output, rows.select(*schema.fieldNames()))


_JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _fields_of(record: dict) -> set[tuple[str, str]]:
    """Every path of a record with the type of its value there."""
    found, waiting = set(), list(record.items())
    while waiting:
        path, value = waiting.pop()
        found.add((path, _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += ((f"{path}.{name}", inner) for name, inner in value.items())
        elif isinstance(value, list):
            waiting += ((f"{path}[]", inner) for inner in value)
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_constant=_not_json)
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column("value").to_pylist():
            try:
                document = decoder.decode(text or "")
            except (ValueError, RecursionError):
                continue
            for record in document if isinstance(document, list) else [document]:
                if isinstance(record, dict):
                    counts.update(_fields_of(record))
        rows = [{"path": path, "type": kind, "n": n} for (path, kind), n in counts.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("path", pa.string()), ("type", pa.string()), ("n", pa.int64())]))


def field_report(values: DataFrame) -> DataFrame:
    """Which fields JSON records hold: ``path, type, records``, the last counting records with such a value.

    Records are objects, alone or directly in an array. A nested field's path is ``outer.inner``, that
    of an array's elements ``array[]``. Where an object repeats a name, the last value counts. Rows
    that are no valid JSON, or nested beyond some thousand levels, are skipped; repeated rows count each time.
    """
    partial = values.select("value").mapInArrow(_count_fields, "path string, type string, n long")
    return partial.groupBy("path", "type").agg(F.sum("n").alias("records"))


# ---------------------------------------------------------------- members

# What a feed of records can change in the member table, with the id that finds the member.
MERGED_FIELDS = {"id": T.LongType(), "name": T.StringType(), "age": T.LongType()}

# Country codes and labels supplied inline by the labelling job.
INLINE_COUNTRY_LABELS = [("EN", "Endoria"), ("CN", "Cathelon"), ("FR", "Francine")]


def join_members_countries(
    members: DataFrame, countries: DataFrame, members_view: str = "members", countries_view: str = "countries"
) -> DataFrame:
    """Members whose country equals a code exactly, with its label, joined in SQL."""
    members.createOrReplaceTempView(members_view)
    countries.createOrReplaceTempView(countries_view)
    return members.sparkSession.sql(
        f"""
        SELECT m.id, m.name, m.country, c.label
        FROM {members_view} m JOIN {countries_view} c ON m.country = c.code
        """
    )


def join_members_countries_left(members: DataFrame, countries: DataFrame) -> DataFrame:
    """Every member with the label of its country code, NULL when none matches."""
    joined = members.join(countries, members["country"] == countries["code"], "left")
    return joined.select(members["id"], members["name"], members["country"], countries["label"])


def join_members_sort_merge(members: DataFrame, countries: DataFrame) -> DataFrame:
    """The inner join planned as a sort-merge join (no broadcast), keeping both key columns."""
    joined = members.join(countries.hint("merge"), members["country"] == countries["code"], "inner")
    return joined.select("id", "name", "country", "code", "label")


def merge_records_into_members(values: DataFrame, members: DataFrame, folder: str, quarantine: str) -> DataFrame:
    """The member table after a feed of JSON records: known ids updated, new ids added.

    A record is a JSON object with an integer ``id``; its ``name`` and ``age`` replace the
    member's unless NULL or of another type. Rows that are not JSON, anything without such an
    id, and all records of an id on whose name and age they disagree go to ``quarantine`` as
    ``reason, value``. The parsed feed is written to ``folder`` once. A NULL or repeated row
    of the feed changes nothing more, and merging the same feed again gives the same table.
    """
    spark = values.sparkSession
    fields = {name: _typed(F.col("obj"), f"$.{name}", kind) for name, kind in MERGED_FIELDS.items()}
    parsed = _objects(json_documents(values)).select(
        *[F.when(_is_object(), field).alias(name) for name, field in fields.items()],
        F.when(F.col("doc").isNull(), "not JSON").otherwise("no integer id").alias("reason"),
        "value",
    )
    usable = F.col("id").isNotNull()
    rows = parsed.select(*fields, *[F.when(~usable, F.col(c)).alias(c) for c in ("reason", "value")])
    rows.write.parquet(folder)
    feed = spark.read.schema(rows.schema).parquet(folder)

    records = feed.where(usable).select(*fields).distinct()
    by_id = records.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.first(F.struct("name", "age")).alias("new"))
    disputed = records.join(by_id.where("n > 1").select("id"), "id", "left_semi")
    disputed = disputed.select(F.lit("contradictory").alias("reason"), F.to_json(F.struct(*fields)).alias("value"))
    feed.where(~usable).select("reason", "value").unionByName(disputed).write.parquet(quarantine)

    old = members.select("id", F.struct("name", F.col("age").cast("bigint").alias("age"), "country").alias("old"))
    merged = old.join(by_id.where("n = 1"), "id", "full")
    return merged.select(
        "id", *[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in ("name", "age")], F.col("old.country").alias("country")
    )


def members_with_inline_labels(
    spark: SparkSession, members: DataFrame, labels: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Members joined to a literal (code, label) table built in the job."""
    rows = INLINE_COUNTRY_LABELS if labels is None else labels
    inline = spark.createDataFrame(rows, "code STRING, label STRING")
    joined = members.join(F.broadcast(inline), members["country"] == inline["code"], "inner")
    return joined.select("id", "name", "country", "label")


def members_csv_round_trip(members: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write id, name, country as headerless CSV and read them back as text columns."""
    files.write_csv(members.select("id", "name", "country"), path, mode)
    return files.read_csv_positional(members.sparkSession, path, ["id", "name", "country"])


def members_json_round_trip(members: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write members as JSON Lines and read them back with an inferred schema."""
    files.write_json(members, path, mode)
    return files.read_json_inferred(members.sparkSession, path)


def members_parquet_round_trip(members: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write members as Parquet and read them back with their stored types."""
    files.write_parquet(members, path, mode)
    return files.read_parquet(members.sparkSession, path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STUDENTS_SQL = r"""
parts AS (SELECT value, string_split(value, ',') AS p FROM student_lines),
typed AS (
  SELECT value, len(p) AS n,
         CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS id,
         p[2] AS name,
         CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN TRY_CAST(p[3] AS INT) END AS age,
         CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(p[4] AS DOUBLE) END AS score
  FROM parts
),
valid AS (SELECT id, name, age, score FROM typed WHERE n >= 4 AND id IS NOT NULL AND age IS NOT NULL AND score IS NOT NULL)
"""

PARSE_STUDENTS_SQL = "WITH" + _STUDENTS_SQL + "SELECT value, id, name, age, score FROM typed"
STUDENTS_SORTED_SQL = (
    "WITH"
    + _STUDENTS_SQL
    + """SELECT row_number() OVER (ORDER BY score DESC, age, id, name) AS pos, id, name, age, score FROM valid"""
)
STUDENTS_SORTED_CUSTOM_SQL = (
    "WITH"
    + _STUDENTS_SQL
    + """SELECT row_number() OVER (ORDER BY age, score DESC, id, name) AS pos, id, name, age, score FROM valid"""
)
JOIN_MEMBERS_COUNTRIES_SQL = """
SELECT m.id, m.name, m.country, c.label FROM member_rows m JOIN country_names c ON m.country = c.code
"""
JOIN_MEMBERS_COUNTRIES_LEFT_SQL = """
SELECT m.id, m.name, m.country, c.label FROM member_rows m LEFT JOIN country_names c ON m.country = c.code
"""
JOIN_MEMBERS_SORT_MERGE_SQL = """
SELECT m.id, m.name, m.country, c.code, c.label FROM member_rows m JOIN country_names c ON m.country = c.code
"""
MEMBERS_WITH_INLINE_LABELS_SQL = """
SELECT m.id, m.name, m.country, l.label FROM member_rows m
JOIN (VALUES ('EN', 'Endoria'), ('CN', 'Cathelon'), ('FR', 'Francine')) l(code, label) ON m.country = l.code
"""
MEMBERS_CSV_ROUND_TRIP_SQL = """
SELECT CAST(id AS VARCHAR) AS id, name, country FROM member_rows
"""
MEMBERS_JSON_ROUND_TRIP_SQL = """
SELECT CAST(age AS BIGINT) AS age, country, id, name FROM member_rows
"""
MEMBERS_PARQUET_ROUND_TRIP_SQL = "SELECT id, name, age, country FROM member_rows"

_JSON_SQL = r"""
docs AS (SELECT TRY_CAST(trim(value) AS JSON) AS doc FROM json_records WHERE json_valid(trim(value))),
objs AS (
  SELECT unnest(CASE WHEN json_type(doc) = 'ARRAY' THEN CAST(doc AS JSON[]) ELSE [doc] END) AS obj FROM docs
)
SELECT
  CASE WHEN json_type(obj, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(obj->>'$.id' AS BIGINT) END AS id,
  CASE WHEN json_type(obj, '$.name') = 'VARCHAR' THEN obj->>'$.name' END AS name,
  CASE WHEN json_type(obj, '$.age') IN ('BIGINT', 'UBIGINT') THEN CAST(obj->>'$.age' AS BIGINT) END AS age,
  CASE WHEN json_type(obj, '$.city') = 'VARCHAR' THEN obj->>'$.city' END AS city,
  CASE WHEN json_type(obj, '$.tags') = 'ARRAY' THEN CAST(obj->'$.tags' AS VARCHAR[]) END AS tags,
  CASE WHEN json_type(obj, '$.profile') = 'OBJECT' THEN {
    'score': CASE WHEN json_type(obj, '$.profile.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN CAST(obj->>'$.profile.score' AS DOUBLE) END,
    'vip': CASE WHEN json_type(obj, '$.profile.vip') = 'BOOLEAN' THEN CAST(obj->>'$.profile.vip' AS BOOLEAN) END
  } END AS profile
FROM objs WHERE json_type(obj) = 'OBJECT'
"""
PARSE_JSON_RECORDS_SQL = "WITH" + _JSON_SQL
JSON_RECORDS_TO_PARQUET_SQL = "WITH" + _JSON_SQL

# Texts are compared as JSON, so that a number is never taken for a text.
MERGE_JSON_RECORDS_INTO_MEMBERS_SQL = r"""
WITH docs AS (SELECT CAST(value AS JSON) AS doc FROM json_records WHERE json_valid(value)),
objects AS (
  SELECT doc AS obj FROM docs WHERE json_type(doc) = 'OBJECT'
  UNION ALL
  SELECT unnest(CAST(doc AS JSON[])) FROM docs WHERE json_type(doc) = 'ARRAY'
),
records AS (
  SELECT DISTINCT TRY_CAST(obj->>'$.id' AS BIGINT) AS id,
         CASE WHEN json_type(obj, '$.name') = 'VARCHAR' THEN obj->>'$.name' END AS name,
         CASE WHEN json_type(obj, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(obj->>'$.age' AS BIGINT) END AS age
  FROM objects WHERE json_type(obj) = 'OBJECT' AND json_type(obj, '$.id') IN ('BIGINT', 'UBIGINT')
),
feed AS (
  SELECT id, any_value(r.name) AS name, any_value(r.age) AS age FROM records r WHERE id IS NOT NULL
  GROUP BY id HAVING count(*) = 1
)
SELECT id, coalesce(f.name, m.name) AS name, coalesce(f.age, m.age) AS age, m.country
FROM member_rows m FULL JOIN feed f USING (id)
"""
