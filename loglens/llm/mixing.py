"""Mixing of overlapping sources to target weights by min-cost flow.

Documents are grouped by the set of sources they belong to. Words flow from each group to the
quotas of its sources: the first use of a word is free and every further use costs more, so text
is repeated only where a quota cannot be filled otherwise, and evenly. The flow is solved over the
groups, whose number depends on the sources and not on the documents. A seeded order then picks
the documents that make up each group's share.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.storage import written
from loglens.sources.tables import read_table

MAX_REPEATS = 3
SEED = 20260301
# Documents are ordered by a hash of this many bits; its top bits cut each group into slices.
PLACE_BITS = 62
SLICE_BITS = 12


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than space, tab and line breaks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, most: float = MAX_REPEATS) -> dict:
    """Share the total of ``sizes`` by weight, no target above ``most`` times its size."""
    targets, total, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        weight = sum(weights[s] for s in open_)
        over = {s for s in open_ if total * weights[s] / weight > most * sizes[s]}
        if not over:
            targets |= {s: total * weights[s] / weight for s in open_}
            break
        targets |= {s: float(most * sizes[s]) for s in over}
        total -= sum(most * sizes[s] for s in over)
        open_ -= over
    return targets


def route(groups: dict[tuple, int], quotas: dict, repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words to take from each group so that the quotas fill at least cost.

    ``groups`` maps a tuple of sources to its words. The ``n``-th use of a group's words costs
    ``n - 1`` a word. Flow is pushed along cheapest paths until no quota can take more.
    """
    edges: list[list] = []  # to, capacity left, cost; the reverse edge stands at index ^ 1
    out: dict[object, list[int]] = defaultdict(list)

    def connect(a: object, b: object, capacity: int, cost: int) -> int:
        out[a].append(len(edges))
        edges.append([b, capacity, cost])
        out[b].append(len(edges))
        edges.append([a, 0, -cost])
        return len(edges) - 2

    uses = {}
    for group, words in groups.items():
        uses[group] = [connect("start", ("group", group), words, n) for n in range(repeats)]
        for source in group:
            connect(("group", group), ("quota", source), words * repeats, 0)
    for source, quota in quotas.items():
        connect(("quota", source), "end", int(round(quota)), 0)

    while True:
        cost, via, waiting = {"start": 0}, {}, deque(["start"])
        while waiting:
            node = waiting.popleft()
            for e in out[node]:
                to, capacity, price = edges[e]
                if capacity and cost[node] + price < cost.get(to, math.inf):
                    cost[to], via[to] = cost[node] + price, e
                    waiting.append(to)
        if "end" not in via:
            return {group: sum(edges[e ^ 1][1] for e in taken) for group, taken in uses.items()}
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount


def mix_to_quotas(
    docs: DataFrame,
    sources: Column,
    size: Column,
    quotas: dict | Callable[[dict], dict],
    id_column: str = "doc_id",
    seed: int = SEED,
) -> DataFrame:
    """``docs`` with ``copies`` (long): how often the mix uses each document, 0 to 3 times.

    ``sources`` is the array of sources a document belongs to and ``size`` its words. ``quotas``
    gives the words wanted from each source, or makes them from the words each source has. A
    group's share is met to within half of one document. The same input and seed give the same mix
    whatever the partitioning. Rows that share an id and source are used alike; documents without
    words, sources or quota are not used. An existing ``copies`` column is replaced.

    The sets of sources are collected: they number no more than the sources' overlaps.
    """
    spark = docs.sparkSession
    docs = docs.drop("copies")
    group = F.array_sort(F.array_distinct(sources))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 64 - PLACE_BITS)
    slice_ = F.shiftright("place", PLACE_BITS - SLICE_BITS)
    sized = written(docs.select(group.alias("sources"), place.alias("place"), size.alias("size")), "mix-sizes")
    slices = written(sized.groupBy("sources", slice_.alias("slice")).agg(F.sum("size").alias("words")), "mix-slices")
    totals = slices.where("size(sources) > 0").groupBy("sources").agg(F.sum("words").alias("words")).collect()
    groups = {tuple(r.sources): r.words or 0 for r in totals}
    if callable(quotas):
        words: dict = defaultdict(int)
        for names, n in groups.items():
            for name in names:
                words[name] += n
        quotas = quotas(words)
    taken = route({g: n for g, n in groups.items() if n}, quotas)
    shares = [(list(g), n // groups[g], n % groups[g]) for g, n in taken.items()]
    share = spark.createDataFrame(shares, f"sources {slices.schema['sources'].dataType.simpleString()}, whole long, part long")

    # The last, partial use of a group ends inside one slice of its order: look only there for the place.
    before = F.sum("words").over(Window.partitionBy("sources").orderBy("slice")) - F.col("words")
    ends = slices.withColumn("before", before).join(share, "sources").where("before <= part and part < before + words")
    so_far = F.sum("size").over(Window.partitionBy("sources", "slice").orderBy("place"))
    last = (
        sized.withColumn("slice", slice_)
        .join(ends.select("sources", "slice", "before", "part"), ["sources", "slice"])
        .where("size > 0")
        .withColumn("middle", F.col("before") + so_far - F.col("size") / 2)
        .where("middle <= part")
        .groupBy("sources")
        .agg(F.max("place").alias("last"))
    )
    slice_start = F.shiftleft("slice", PLACE_BITS - SLICE_BITS)
    cuts = written(
        ends.join(last, "sources", "left").select(
            F.col("sources").alias("__sources"), "whole", F.coalesce("last", slice_start - 1).alias("__last")
        ),
        "mix-cuts",
    )
    copies = F.when(size > 0, F.col("whole") + (place <= F.col("__last")).cast("long"))
    return docs.join(cuts, group == F.col("__sources"), "left").select(
        *(F.col(c) for c in docs.columns), F.coalesce(copies, F.lit(0)).cast("long").alias("copies")
    )


def quotas_by_rank(words: dict) -> dict:
    """Targets for all words: sources in code point order, the missing one last, weigh 1, 2, 3, 1, ..."""
    names = sorted(words, key=lambda s: (s is None, s or ""))
    return capped_targets(words, {s: i % 3 + 1 for i, s in enumerate(names)})


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it."""
    docs = written(
        read_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size")), "mix-documents"
    )
    words = {r.source: r.words for r in docs.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = quotas_by_rank(words)
    per_source = spark.createDataFrame(
        [(s, words[s], targets[s]) for s in words], "__source string, source_size long, target double"
    )
    mixed = mix_to_quotas(docs, F.array("source"), F.col("size"), targets)
    return mixed.join(per_source, F.col("source").eqNullSafe(F.col("__source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )
