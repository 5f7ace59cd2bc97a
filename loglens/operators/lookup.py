"""Enriching rows from a dictionary table, with a default on a miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dictionaries up to this many entries are broadcast; larger ones are shuffled.
MAX_BROADCAST_ENTRIES = 1_000_000


def dictionary_lookup(
    df: DataFrame,
    key: str,
    dictionary: DataFrame,
    dict_key: str,
    dict_value: str,
    output: str,
    default,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Left-join ``dictionary`` on ``key == dict_key`` and add ``output``.

    A row whose key is absent gets ``default`` (cast to the value type); a key
    that is present with a NULL value keeps NULL. Keys of the dictionary must
    be unique, so the row count never changes. The dictionary is broadcast only
    after its size has been counted and found under the cap.
    """
    entries = dictionary.select(
        F.col(dict_key).alias("__key"), F.col(dict_value).alias("__value"), F.lit(True).alias("__hit")
    )
    value_type = dictionary.schema[dict_value].dataType
    if entries.count() <= max_broadcast_entries:
        entries = F.broadcast(entries)
    joined = df.join(entries, F.col(key) == F.col("__key"), "left")
    value = F.when(F.col("__hit"), F.col("__value")).otherwise(F.lit(default).cast(value_type))
    return joined.withColumn(output, value).drop("__key", "__value", "__hit")
