"""Preparation of a text corpus for training: five stages, each written before the next reads it.

``run(spark, folder)`` applies them to the ``documents`` table of a folder of Parquet tables.
Every stage but the last returns the columns of ``documents``; the last adds how often each
document is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontamination import benchmark_passages
from loglens.llm.language_id import UNKNOWN, identify_document_languages
from loglens.llm.line_dedup import without_repeated_lines
from loglens.llm.mixing import mix_to_quotas, quotas_by_rank, word_count
from loglens.llm.near_duplicates import near_duplicate_classes
from loglens.llm.storage import written
from loglens.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is not among ``ids (id)``."""
    gone = written(ids.distinct(), "dropped-ids").withColumnRenamed("id", "__id")
    return docs.join(gone, docs["doc_id"] == gone["__id"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language: without letters, or as good as random ones."""
    return _without(docs, identify_document_languages(docs).where(F.col("language") == UNKNOWN).select("id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of three lines that stand earlier in the corpus, and count characters anew."""
    cut = without_repeated_lines(docs)
    return cut.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id from each class of near-duplicates."""
    return _without(docs, near_duplicate_classes(docs).where("id <> class_id").select("id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    return _without(docs, benchmark_passages(docs, read_table(spark, folder, "benchmark")).select("id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the mix uses, with ``copies``, the number of times it does."""
    return mix_to_quotas(docs, F.array("source"), word_count("text"), quotas_by_rank).where("copies > 0")


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared corpus made from ``<folder>/documents.parquet``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
