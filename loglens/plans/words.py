"""Word jobs over message-topic records.

A message is one record per (topic, partition, offset): exact copies of a
record are dropped first, then its value is decoded as UTF-8 and split into
single-space tokens (see :mod:`loglens.functions.text`). Word counts are a
``groupBy(word)`` with map-side partial counts, so a very frequent word costs
one row per partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.text import decode_utf8, duckdb_decode_utf8, split_tokens
from loglens.operators.lookup import dictionary_lookup
from loglens.operators.ranking import top_n_per_group
from loglens.sources.files import LINE_END, read_text, tuple_line, write_text
from loglens.sources.messages import RECORD_KEY, distinct_records, select_topics

TOP_K = 20
TOP_PER_TOPIC = 10


def _by_counts() -> list:
    """Counts descending, then word ascending."""
    return [F.desc("counts"), F.asc("word")]


def messages(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Distinct records of the chosen topics: topic, partition, offset, value as text."""
    chosen = distinct_records(select_topics(records, topics))
    return chosen.select("topic", "partition", "offset", decode_utf8("value").alias("value"))


def tokenize(records: DataFrame) -> DataFrame:
    """One row per token: topic, partition, offset, pos (0-based), token."""
    msgs = messages(records)
    return msgs.select(
        "topic", "partition", "offset", F.posexplode(split_tokens("value")).alias("pos", "token")
    ).select("topic", "partition", "offset", F.col("pos").cast("int"), "token")


def words(records: DataFrame) -> DataFrame:
    """One row per token occurrence, in a column ``word`` (with its ``topic``)."""
    msgs = messages(records)
    return msgs.select("topic", F.explode(split_tokens("value")).alias("word"))


def count_words(tokens: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Occurrences per word (and key)."""
    return tokens.groupBy(*(keys or []), "word").agg(F.count(F.lit(1)).alias("counts"))


def word_count(records: DataFrame) -> DataFrame:
    """Occurrences of every word, by counts descending."""
    return count_words(words(records)).orderBy(*_by_counts())


def distinct_word_count(records: DataFrame) -> DataFrame:
    """Exact number of distinct words."""
    return words(records).agg(F.count_distinct("word").alias("n_words"))


def approx_distinct_word_count(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (relative error ``rsd``)."""
    return words(records).agg(F.approx_count_distinct("word", rsd).alias("approx_words"))


def top_k_words(records: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent words, ties by word; numbered 1..k."""
    top = count_words(words(records)).orderBy(*_by_counts()).limit(k)
    pos = F.row_number().over(Window.orderBy(*_by_counts())).cast("int")
    return top.select(pos.alias("pos"), "word", "counts")


def top_words_per_topic(records: DataFrame, n: int = TOP_PER_TOPIC) -> DataFrame:
    """The n most frequent words of each topic, ranked within the topic."""
    counts = count_words(words(records), ["topic"])
    top = top_n_per_group(counts, ["topic"], _by_counts(), n, "rank")
    return top.select("topic", F.col("rank").cast("int"), "word", "counts")


def word_weights(records: DataFrame, weights: DataFrame, default: float = 0.0) -> DataFrame:
    """Word counts with the dictionary weight of each word; ``default`` when absent."""
    counts = count_words(words(records))
    return dictionary_lookup(counts, "word", weights, "term", "weight", "weight", default).select(
        "word", "counts", "weight"
    )


def word_count_text_output(records: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the counts as text lines ``(word,count)`` and return the folder read back.

    Words may hold line breaks, so lines end in a record separator and a line feed.
    """
    counts = count_words(words(records))
    write_text(counts, tuple_line("word", "counts"), path, mode, LINE_END)
    return read_text(records.sparkSession, path, LINE_END).withColumnRenamed("value", "line")


# First-level summaries of frequent pairs, so that no task merges those of all input tasks.
SUMMARY_GROUPS = 64


def frequent_word_pairs(records: DataFrame, folder: str, least_share: int = 10_000) -> DataFrame:
    """Pairs of adjacent words that make up at least one in ``least_share`` of all pairs, with exact counts.

    Words are the non-empty pieces between single spaces. Most pairs occur once, so they are not
    counted all: a summary of bounded size first names every pair that can reach the share, with an
    error of at most a seventh of it, and only those are counted. There are at most ``2 * least_share``
    of them, which are broadcast. The distinct messages are written to ``folder`` and read for both steps.
    """
    spark = records.sparkSession
    messages(records).select("value").write.parquet(folder)
    words = F.filter(F.split("value", " ", -1), lambda piece: piece != "")
    texts = spark.read.schema("value string").parquet(folder).select(words.alias("words")).where(F.size("words") > 1)
    # No word holds a space, so one joins a pair without mixing any up.
    follows = F.transform(F.expr("slice(words, 2, size(words) - 1)"), lambda word, i: F.concat_ws(" ", F.get("words", i), word))
    pairs = texts.select(F.explode(follows).alias("pair"))

    tracked = 10 * least_share
    groups = pairs.groupBy(F.pmod(F.spark_partition_id(), F.lit(SUMMARY_GROUPS)).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(pair, {tracked})").alias("summary"), F.count(F.lit(1)).alias("n")
    )
    # Grouped, so that there is no summary where there are no pairs.
    summary = groups.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"), F.sum("n").alias("n"))
    found = summary.select("n", F.explode(F.expr(f"approx_top_k_estimate(summary, {2 * least_share})")).alias("top"))
    candidates = found.select("n", F.col("top.item").alias("pair"))
    counted = pairs.join(F.broadcast(candidates), "pair").groupBy("pair", "n").agg(F.count(F.lit(1)).alias("counts"))
    word = lambda at: F.substring_index("pair", " ", at)
    return counted.where(F.col("counts") * least_share >= F.col("n")).select(
        word(1).alias("first_word"), word(-1).alias("second_word"), "counts"
    )


# A word in more than one message-word pair out of so many is frequent; there can be no more frequent words than this.
MOST_FREQUENT_WORDS = 10_000


def message_word_relevance(records: DataFrame, folder: str) -> DataFrame:
    """Every word of every message weighed by TF-IDF: ``occurrences * ln(messages / messages with the word)``.

    Words are the non-empty pieces between single spaces; messages without any take no part.
    The counted pairs are written to ``folder`` once and read for the totals and the result.
    The few frequent words, whose number is bounded, are broadcast to their many pairs; every
    other word has too few pairs to fill a task, so those are joined by a shuffle.
    """
    spark = records.sparkSession
    pieces = F.filter(F.split("value", " ", -1), lambda piece: piece != "")
    tokens = messages(records).select(*RECORD_KEY, F.posexplode(pieces).alias("pos", "word"))
    counted = tokens.groupBy(*RECORD_KEY, "word").agg(F.count(F.lit(1)).alias("occurrences"), F.min("pos").alias("pos"))
    counted.write.parquet(folder)
    pairs = spark.read.schema(counted.schema).parquet(folder)
    # Each message has exactly one word that stands first.
    totals = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("pos") == 0).alias("messages")).first()
    used = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_messages"))
    is_frequent = F.col("n_messages") * MOST_FREQUENT_WORDS > totals.pairs
    frequent = F.broadcast(used.where(is_frequent))
    joined = pairs.join(frequent, "word").unionByName(
        pairs.join(frequent.select("word"), "word", "left_anti").join(used.where(~is_frequent), "word")
    )
    relevance = F.col("occurrences") * F.ln(F.lit(totals.messages) / F.col("n_messages"))
    return joined.select(*RECORD_KEY, "word", "occurrences", "n_messages", relevance.alias("relevance"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MESSAGE_WORDS_CTE = f"""
msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
         {duckdb_decode_utf8('key')} AS key, {duckdb_decode_utf8('value')} AS value, "timestamp"
  FROM topic_messages
),
split AS (
  SELECT topic, "partition", "offset",
         CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM msgs WHERE value IS NOT NULL
),
tokens AS (
  SELECT topic, "partition", "offset", CAST(generate_subscripts(toks, 1) - 1 AS INT) AS pos,
         unnest(toks) AS token
  FROM split
),
counts AS (SELECT token AS word, count(*) AS counts FROM tokens GROUP BY token)
"""

TOKENIZE_SQL = "WITH" + MESSAGE_WORDS_CTE + 'SELECT topic, "partition", "offset", pos, token FROM tokens'
WORD_COUNT_SQL = "WITH" + MESSAGE_WORDS_CTE + "SELECT word, counts FROM counts"
DISTINCT_WORD_COUNT_SQL = "WITH" + MESSAGE_WORDS_CTE + "SELECT count(*) AS n_words FROM counts"
TOP_K_WORDS_SQL = (
    "WITH"
    + MESSAGE_WORDS_CTE
    + """SELECT CAST(row_number() OVER (ORDER BY counts DESC, word) AS INT) AS pos, word, counts
FROM counts ORDER BY counts DESC, word LIMIT 20"""
)
TOP_WORDS_PER_TOPIC_SQL = (
    "WITH"
    + MESSAGE_WORDS_CTE
    + """, tc AS (SELECT topic, token AS word, count(*) AS counts FROM tokens GROUP BY ALL)
SELECT topic, rank, word, counts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY counts DESC, word) AS INT) AS rank FROM tc
) WHERE rank <= 10"""
)
WORD_WEIGHTS_SQL = (
    "WITH"
    + MESSAGE_WORDS_CTE
    + """SELECT c.word, c.counts, CASE WHEN t.term IS NULL THEN 0.0 ELSE t.weight END AS weight
FROM counts c LEFT JOIN term_weights t ON c.word = t.term"""
)
WORD_COUNT_TEXT_OUTPUT_SQL = (
    "WITH" + MESSAGE_WORDS_CTE + "SELECT '(' || word || ',' || CAST(counts AS VARCHAR) || ')' AS line FROM counts"
)
MESSAGE_WORD_RELEVANCE_SQL = (
    "WITH"
    + MESSAGE_WORDS_CTE
    + """, w AS (
  SELECT topic, "partition", "offset", unnest(string_split(value, ' ')) AS word FROM msgs WHERE value IS NOT NULL
), p AS (SELECT topic, "partition", "offset", word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY ALL),
d AS (SELECT word, count(*) AS n_messages FROM p GROUP BY word),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT topic, "partition", "offset" FROM p))
SELECT topic, "partition", "offset", word, occurrences, n_messages, occurrences * ln(n / n_messages) AS relevance
FROM p JOIN d USING (word), n"""
)
FREQUENT_WORD_PAIRS_SQL = (
    "WITH"
    + MESSAGE_WORDS_CTE
    + """, pieces AS (SELECT list_filter(string_split(value, ' '), lambda w: w <> '') AS w FROM msgs WHERE value IS NOT NULL),
pairs AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM pieces WHERE len(w) > 1)
SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS counts FROM pairs GROUP BY p
HAVING count(*) * 10000 >= (SELECT count(*) FROM pairs)"""
)
