"""Mix the sources of a corpus to target weights by capped water-filling.

Every source gets words in proportion to its weight, up to a most number of passes over it. What
a full source can't take goes to the others by their weights, until none is above its limit. A
source's documents are then repeated whole: all of them for each full pass, and for the rest of
the target those that come first in a seeded order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.llm.texts import text_key, written

# Words are runs of characters other than white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"

# The leading bits of a document's ticket name its lot, so a source has 4,096 lots. Only the
# documents of the one lot in which a source's target ends are put in order.
LOT_BITS = 12


def water_level(sources: DataFrame, budget: float) -> float:
    """How many words a unit of weight gets, so that the targets add up to ``budget``.

    ``sources`` has weight and most_words, the largest target. Each round counts the sources
    that are full at the level so far and shares what is left between the others. The driver
    sees three sums a round. If all are full, the level has no limit.
    """
    level, full_before = 0.0, -1
    while True:
        full = F.col("most_words") <= F.lit(level) * F.col("weight")
        at = sources.where("weight > 0").agg(
            F.count_if(full).alias("full"), F.sum(F.when(full, F.col("most_words")).otherwise(0)).alias("taken"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weight")).first()
        if at["full"] == full_before:
            return level
        if not at["weight"]:
            return math.inf
        level, full_before = (budget - at["taken"]) / at["weight"], at["full"]


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """One row a source: source, source_size, target, whole (full passes) and rest (words still
    wanted after them). ``sizes`` has source and size, a row a document."""
    weights = weights.select(F.col("source").alias("weighed"), F.col("weight").cast("double").alias("weight"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("weighed")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        (F.col("source_size") * most).alias("most_words"))
    sources = written(sources)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources, share * total)
    target = F.when(F.col("weight") > 0, F.least("most_words", F.lit(level) * F.col("weight"))).otherwise(0.0)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return sources.withColumn("target", target).withColumn("whole", passes.cast("int")).select(
        "source", "source_size", "target", "whole", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))


def last_tickets(tickets: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the place where each source's rest ends in the order of its tickets:
    documents of a lot below end_lot, and those with a ticket up to end_ticket, are taken once
    more. Both are null where no rest is wanted."""
    lots = tickets.groupBy("source", "lot").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("lot")) - F.col("size")
    ends = lots.withColumn("before", before).join(
        targets.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
    ends = written(ends.where("rest > 0 AND before <= rest AND rest < before + size").select("of", "lot", "before", "rest"))
    ends = ends.withColumnRenamed("lot", "end_lot")
    # Rows with one ticket are copies of one row and go together.
    near = tickets.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("lot") == F.col("end_lot"))).groupBy(
        "of", "before", "rest", "ticket").agg(F.sum("size").alias("size"))
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("ticket")) - F.col("size") / 2
    last = near.withColumn("middle", middle).where("middle <= rest").groupBy(F.col("of").alias("ended")).agg(
        F.max("ticket").alias("end_ticket"))
    return (
        targets.join(ends.select("of", "end_lot"), F.col("source").eqNullSafe(F.col("of")), "left")
        .join(last, F.col("source").eqNullSafe(F.col("ended")), "left").drop("of", "ended")
    )


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 4.0, seed: int = 0) -> DataFrame:
    """How often to repeat each row of ``docs`` (doc_id, source, text, any others).

    ``weights`` has one row a source: source and weight. The mix holds ``share`` times the
    corpus's words, and no source more than ``most`` times its own (so fewer words in all if
    every source is full). Returns doc_id, source, text, size (words), source_size, target (its
    source's words in the mix) and repeats. A source's repeated words differ from its target by
    half a document at most, and the same seed gives the same mix.

    A null source is a source like any other; one without a weight is left out (0 repeats). A
    null text has no words. Repeated rows are repeated alike. An empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(SPACED_WORD)), F.lit(0)).cast("long")
    ticket = F.xxhash64(F.lit(seed), "doc_id", text_key(F.col("text")))
    docs = docs.select("doc_id", "source", "text", size.alias("size"), ticket.alias("ticket"))
    docs = docs.withColumn("lot", F.shiftright("ticket", 64 - LOT_BITS))
    tickets = written(docs.select("source", "size", "ticket", "lot"))
    targets = written(source_targets(tickets, weights, share, most))
    plan = written(last_tickets(tickets, targets).withColumnRenamed("source", "planned"))
    # Written, so Spark knows its size: it is broadcast if small; else a large source is split.
    once_more = F.coalesce(F.col("lot") < F.col("end_lot"), F.lit(False)) | F.coalesce(F.col("ticket") <= F.col("end_ticket"), F.lit(False))
    return docs.join(plan, F.col("source").eqNullSafe(F.col("planned"))).select(
        "doc_id", "source", "text", "size", "source_size", "target", (F.col("whole") + once_more.cast("int")).alias("repeats"))
