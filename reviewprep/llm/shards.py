"""Cut a corpus into a fixed number of shards of near equal size, copies kept together.

Documents are ordered by the checksum of their text and gathered into atomic groups by its
leading bits, so equal texts always share a group. The smallest shard capacity for which a
greedy walk over the ordered groups needs no more than the wanted shards is found by binary
search. A group that sets this capacity by itself gets a shard of its own, and the groups on
either side of it are cut anew, so that they fill all other shards evenly. The driver sees the group sizes only: 65,536 at most, whatever the corpus holds.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_BITS = 16
NUMBERED_TOGETHER = 50_000


def cut_greedily(sizes: list[int], capacity: int) -> list[int]:
    """Where each shard begins if every one takes groups until the next would not fit."""
    starts, load = [0], 0
    for i, size in enumerate(sizes):
        if load + size > capacity and load:
            starts.append(i)
            load = 0
        load += size
    return starts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity for which ``cut_greedily`` needs ``shards`` shards at most."""
    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(cut_greedily(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_evenly(sizes: list[int], shards: int) -> list[int]:
    """Where each of ``shards`` shards begins so that the largest is as small as can be, and the
    others are not left empty for its sake. There are fewer only if there are fewer groups."""

    @cache
    def cut(first: int, end: int, shards: int) -> tuple[list[int], list[int]]:
        """The loads, largest first, and the starts for the groups from ``first`` to ``end``."""
        part = sizes[first:end]
        if not part:
            return [], []
        capacity = smallest_capacity(part, shards)
        starts = [first + i for i in cut_greedily(part, capacity)]
        loads = [sum(sizes[a:b]) for a, b in zip(starts, [*starts[1:], end])]
        best = sorted(loads, reverse=True), starts
        if capacity == max(part):
            large = first + part.index(capacity)
            for before in range(shards):
                after = shards - 1 - before
                if (before > 0) >= (large > first) and (after > 0) >= (large + 1 < end):
                    left, right = cut(first, large, before), cut(large + 1, end, after)
                    loads = sorted([*left[0], capacity, *right[0]], reverse=True)
                    best = min(best, (loads, [*left[1], large, *right[1]]))
        return best

    starts = cut(0, len(sizes), shards)[1]
    while len(starts) < min(shards, len(sizes)):  # few groups, so that the walk ended early
        spans = [(a, b) for a, b in zip(starts, [*starts[1:], len(sizes)]) if b - a > 1]
        a, b = max(spans, key=lambda span: sum(sizes[slice(*span)]))
        halves = cut_greedily(sizes[a:b], smallest_capacity(sizes[a:b], 2))
        starts = sorted([*starts, a + halves[1]])
    return starts


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, any others): doc_id, size (UTF-8 bytes
    of the text plus 1), text_crc32, shard and slot (from 0, gapless in a shard).

    A null text counts as no bytes, like an empty one. Equal texts always share a shard, so
    one text that holds more than its share of all bytes makes its shard larger. An empty
    table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("group", F.shiftright("text_crc32", 32 - GROUP_BITS).cast("int"))
    groups = sized.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("group").collect()
    sizes = [g["size"] for g in groups]
    starts = cut_evenly(sizes, shards)
    first_groups = [groups[i]["group"] for i in starts[1:]] if groups else []
    shard = sum((F.when(F.col("group") >= g, 1).otherwise(0) for g in first_groups), F.lit(0))
    # Rows are numbered in lots spread by hash, so that no shard is one task's work.
    lots = max(1, sum(g["n"] for g in groups) // (shards * NUMBERED_TOGETHER) + 1)
    placed = sized.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"),
                          F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(lots)).alias("lot"))
    counts = placed.groupBy("shard", "lot").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("lot")) - F.col("count")
    counts = counts.select(F.col("shard").alias("in_shard"), F.col("lot").alias("in_lot"), before.alias("before"))
    own = Window.partitionBy("shard", "lot").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(own) - 1)
        .join(counts, (F.col("shard") == F.col("in_shard")) & (F.col("lot") == F.col("in_lot")))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
    )
