"""A Merkle manifest of a dataset: one hash for all rows, a proof for each, and what a changed
row would do to it.

The rows of a source are the leaves of its tree, in the order of their ids. ``RUN`` neighbouring
nodes make one node above them until one is left, and the sources' last nodes are joined alike
into the root. Trees are held in aligned blocks of neighbouring nodes, which Spark spreads over the
cluster. A changed leaf gives a new version of its tree that shares every untouched node: only the
nodes above the leaf are made anew, first within its block, then along the path above the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.llm.texts import written

RUN = 16
BLOCK_LEVELS = 3
BLOCK = RUN**BLOCK_LEVELS

SIDES = "array<struct<left: string, right: string>>"
ARROW_SIDES = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*fields: Column) -> Column:
    """The hash of a row's fields. Each counts as '-' if it is null, else as its number of UTF-8
    bytes, ':' and itself, so that no two rows are written alike."""
    texts = [field.cast("string") for field in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def node(parts: str) -> str:
    """The hash of a node from the hashes below it, written one after the other."""
    return sha256(parts.encode()).hexdigest()


def height(size: int) -> int:
    """How many levels stand above ``size`` nodes until one is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // RUN), levels + 1
    return levels


def grow(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of a block, lowest first, in a tree that has ``size`` nodes on the lowest."""
    levels = [nodes]
    for _ in range(min(BLOCK_LEVELS, height(size))):
        below = levels[-1]
        levels.append([node("".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
    return levels


def path(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands left and right of a leaf and of each node above it, within its block."""
    sides = []
    for level in levels[:-1]:
        first = place - place % RUN
        sides.append(("".join(level[first:place]), "".join(level[place + 1 : first + RUN])))
        place //= RUN
    return sides


def copy_path(leaf: str, sides: list[tuple[str, str]]) -> list[str]:
    """The new nodes of the version in which ``leaf`` stands at the foot of a path."""
    copied = [leaf]
    for left, right in sides:
        copied.append(node(left + copied[-1] + right))
    return copied


def _side_lists(paths: list[list[tuple[str, str]]]) -> pa.Array:
    flat = [side for sides in paths for side in sides]
    ends = [0]
    for sides in paths:
        ends.append(ends[-1] + len(sides))
    left, right = (pa.array([side[i] for side in flat], pa.string()) for i in (0, 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([left, right], ["left", "right"]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Array]]:
    """Each block's own columns and its nodes."""
    for batch in batches:
        plain = [name for name in batch.schema.names if name != "nodes"]
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in plain}, batch.column("nodes")[i].values


def in_blocks(nodes: DataFrame, *fields: str) -> DataFrame:
    """Nodes (tree, size, place, ``fields``) as one row for each ``BLOCK`` neighbours."""
    return written(
        nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", *fields))).alias("nodes"))
    )


def block_tops(blocks: DataFrame) -> DataFrame:
    """The node above each block, as nodes of the tree that these form."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b["tree"], -(-b["size"] // BLOCK), b["block"], grow(nodes.field("digest").to_pylist(), b["size"])[-1][0])
                for b, nodes in _blocks(batches)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["tree", "size", "place", "digest"])

    return written(blocks.mapInArrow(climb, "tree long, size long, place long, digest string"))


def paths_above(nodes: DataFrame) -> DataFrame:
    """What stands beside each node (tree, size, place, digest) and beside those above it, up to
    the root: tree, place and above. Each call takes three levels of every tree at once; when
    every tree has come to one node, those nodes form the last tree."""
    at = nodes.agg(F.max("size").alias("size"), F.countDistinct("tree").alias("trees")).first()
    if (at["size"] or 1) == 1:
        if at["trees"] <= 1:
            return nodes.select("tree", "place", F.array().cast(SIDES).alias("above"))
        tops = nodes.select(F.lit(0).cast("long").alias("tree"), F.lit(at["trees"]).cast("long").alias("size"),
                            F.col("tree").alias("place"), "digest")
        return paths_above(tops).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "above")
    blocks = in_blocks(nodes, "digest")

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, rows in _blocks(batches):
            levels = grow(rows.field("digest").to_pylist(), b["size"])
            above = [(side["left"], side["right"]) for side in b["above"]]
            paths = [path(levels, i) + above for i in range(len(rows))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b["tree"]] * len(rows), pa.int64()), rows.field("place"), _side_lists(paths)], ["tree", "place", "above"])

    return written(beside_above(blocks).mapInArrow(descend, f"tree long, place long, above {SIDES}"))


def beside_above(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the path above each block."""
    above = paths_above(block_tops(blocks)).select(F.col("tree").alias("of_tree"), F.col("place").alias("of_block"), "above")
    return blocks.join(above, (F.col("tree") == F.col("of_tree")) & (F.col("block") == F.col("of_block"))).drop("of_tree", "of_block")


def number_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` with tree (the source's place among the sources, null first), size (the
    source's leaves) and place (from 0, in the order of doc_id).

    Rows are sorted over the cluster by ranges. Only the counts of each source in each range
    are put in one order, and one row a source.
    """
    ranged = leaves.repartitionByRange("source", "doc_id", "leaf").sortWithinPartitions("source", "doc_id", "leaf")
    at = F.monotonically_increasing_id()  # grows along the ranges, without gaps in each
    ranged = written(ranged.withColumn("at", at).withColumn("lot", F.shiftright("at", 33)))
    lots = ranged.groupBy("source", "lot").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    own = Window.partitionBy("source")
    lots = lots.select("source", "lot", (F.col("first") - F.sum("n").over(own.orderBy("lot")) + F.col("n")).alias("shift"),
                       F.sum("n").over(own).alias("size"))
    trees = lots.select("source").distinct().select(
        F.col("source").alias("named"), (F.row_number().over(Window.orderBy("source")) - 1).cast("long").alias("tree"))
    lots = written(lots.join(trees, F.col("source").eqNullSafe(F.col("named"))).select(
        F.col("source").alias("in_source"), F.col("lot").alias("in_lot"), "shift", "size", "tree"))
    place = (F.col("at") - F.col("shift")).alias("place")
    same = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("lot") == F.col("in_lot"))
    return ranged.join(lots, same).select("tree", "size", place, "source", "doc_id", "leaf", "found")


def build_manifest(docs: DataFrame, leaf: Column, found: Column) -> DataFrame:
    """The manifest of ``docs`` (doc_id, source, any others), and whether what was found fits it.

    ``leaf`` is the hash of a row as recorded, ``found`` that of the row as it is now, or null if
    nothing changed. Returns for each row: doc_id, source, leaf, subroot (its source's hash), root,
    proof (what stands left and right of the leaf and of every node above it), folded_root (the
    root if this row alone is as found) and verified (that is the root).

    Equal ids stand in the order of their hashes, and a null id comes first. A null source is a
    source like any other. An empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType
    leaves = written(docs.select("source", "doc_id", leaf.alias("leaf"), found.alias("found")))
    blocks = in_blocks(number_leaves(leaves).withColumn("digest", F.col("leaf")), "source", "doc_id", "digest", "found")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, rows in _blocks(batches):
            leaves, found = rows.field("digest").to_pylist(), rows.field("found").to_pylist()
            levels = grow(leaves, b["size"])
            above = [(side["left"], side["right"]) for side in b["above"]]
            upper = copy_path(levels[-1][0], above)
            subroot, root = upper[height(b["size"]) - len(levels) + 1], upper[-1]
            paths = [path(levels, i) + above for i in range(len(rows))]
            folded = [root if now in (None, leaf) else copy_path(now, sides)[-1] for leaf, now, sides in zip(leaves, found, paths)]
            columns = {"doc_id": rows.field("doc_id"), "source": rows.field("source"), "leaf": rows.field("digest"),
                       "subroot": pa.array([subroot] * len(rows)), "root": pa.array([root] * len(rows)),
                       "proof": _side_lists(paths), "folded_root": pa.array(folded, pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = f"doc_id {id_type.simpleString()}, source string, leaf string, subroot string, root string, proof {SIDES}, folded_root string"
    return beside_above(blocks).mapInArrow(verify, schema).withColumn("verified", F.col("folded_root") == F.col("root"))
