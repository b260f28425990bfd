"""Connected components and candidate pairs for near-duplicate detection, as DataFrame jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.llm.texts import written


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (a, b): id and component, its smallest node.

    Every round, each node points to its first neighbour, pointers are followed one step
    further, and the links are drawn anew between what the nodes point to. "First" goes by
    number in every other round, which folds up a hub with its copies at once, and by a new
    hash in the others, which shortens chains. Rounds are written to the shared working folder,
    so a lost executor costs one round at most.
    """
    links = links.where("a != b").select("a", "b").distinct().transform(written)
    found, turn = None, 0
    while not links.isEmpty():
        place = lambda node: F.xxhash64(node, F.lit(turn)) if turn % 2 else F.col(node)
        both = links.union(links.select("b", "a"))
        steps = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", place("b")).alias("first"))
        steps = steps.select("node", F.when(place("first") < place("node"), F.col("first")).otherwise(F.col("node")).alias("next"))
        steps = steps.transform(written)
        further = steps.select(F.col("node").alias("next"), F.col("next").alias("root"))
        steps = steps.join(further, "next").select("node", "root").transform(written)
        if found is None:
            found = steps.select(F.col("node").alias("id"), F.col("root").alias("component"))
        else:
            found = found.join(steps, F.col("component") == F.col("node"), "left").select(
                "id", F.coalesce("root", "component").alias("component"))
        found = found.transform(written)
        for end in ("a", "b"):
            links = links.join(steps, F.col(end) == F.col("node")).drop(end, "node").withColumnRenamed("root", end)
        links = links.where("a != b").select("a", "b").distinct().transform(written)
        turn += 1
    if found is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = found.groupBy("component").agg(F.min("id").alias("smallest")).transform(written)
    return found.join(smallest, "component").select("id", F.col("smallest").alias("component")).transform(written)


def shared_buckets(rows: DataFrame) -> DataFrame:
    """The rows of ``rows`` (bucket, id, any others) whose bucket holds two ids or more, with
    ``hub``, the smallest id there."""
    hubs = rows.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
    # Written out first: Spark can then split a large bucket in the join.
    hubs = hubs.where("hub < last").select("bucket", "hub").transform(written)
    return rows.join(hubs, "bucket").transform(written)


def pairs_with_hubs(members: DataFrame) -> DataFrame:
    """Each id of ``shared_buckets`` with the hubs of its buckets: a (the hub) and b. A bucket
    of n ids gives n - 1 pairs."""
    return members.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()


def open_buckets(members: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``shared_buckets`` whose bucket holds more than one component of ``found``
    (id, component) yet: bucket, id, component and main, the bucket's largest component. A
    group of copies that is already one component leaves none."""
    placed = members.join(found, "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component")).transform(written)
    main = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("n"))
    main = main.where("n > 1").select("bucket", F.col("top.component").alias("main")).transform(written)
    return placed.join(main, "bucket").transform(written)


def pairs_left(open_rows: DataFrame) -> DataFrame:
    """The pairs that share an open bucket but no component: one side at least is outside the
    bucket's largest component."""
    apart = open_rows.where("component != main").select(
        "bucket", F.col("id").alias("other"), F.col("component").alias("other_component"))
    new = (F.col("component") != F.col("other_component")) & (
        (F.col("component") == F.col("main")) | (F.col("id") < F.col("other")))
    return open_rows.join(apart, "bucket").where(new).select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def link_groups(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                settle: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Components of the confirmed links among the ids that share a bucket.

    First ``verify`` (pairs to linked pairs) judges each id with its hubs. Then ``settle``
    finds the links between the components left in ``open_buckets``; without it, ``verify``
    judges all their pairs.
    """
    links = verify(pairs_with_hubs(members)).select("a", "b").transform(written)
    open_rows = open_buckets(members, connected_components(links))
    more = settle(open_rows) if settle else verify(pairs_left(open_rows))
    return connected_components(links.union(more.select("a", "b")))
