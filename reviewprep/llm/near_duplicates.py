"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Each document's set of word shingles is hashed once to a signature. Documents with equal sets
are one from then on. Documents that agree on a band of the signature are candidates. Their
signatures are compared in batches, and a pair is dropped as soon as the posterior probability
that it is similar enough falls below the chosen miss probability. The full shingle sets of
the survivors decide. Only hubs of each candidate group are compared at first; documents that
this leaves apart are then checked against their whole group, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.llm.components import link_groups, shared_buckets
from reviewprep.llm.shingles import band_keys, fewest_matches, shingle_set, signature
from reviewprep.llm.texts import written

# 45 bands of 6: of the pairs with a similarity of 0.8, one in 900,000 agrees on no band.
BANDS, BAND_ROWS = 45, 6
BATCH = 45
MISS = 1e-6
BLOCK_SHINGLES = 2_000_000
SHINGLE_WORDS = 5
PERCENT = 80
# Cuts a text into its set of shingles of so many words or characters.
Cut = Callable[[str, int], np.ndarray]


def document_shingles(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, and for texts with words: same_1 and same_2 (together a fingerprint
    of the set), values (the signature, 16 bits each) and bands."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), words)
                if not len(found):
                    rows.append((0, None, None, None, None))
                    continue
                low = signature(found, BANDS * BAND_ROWS)
                same = found.sum(), (found * (found >> np.uint64(7) | np.uint64(1))).sum()
                rows.append((len(found), *(int(x.astype(np.int64)) for x in same),
                             low.astype("<u2").tobytes(), band_keys(low, BAND_ROWS)))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             ["doc_id", "n_shingles", "same_1", "same_2", "values", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, n_shingles long, same_1 long, same_2 long, values binary, bands array<long>")


def prune_pairs(pairs: DataFrame, percent: int, miss: float = MISS) -> DataFrame:
    """The rows of ``pairs`` (a, b, values_a, values_b) that may be similar enough: signatures
    are compared ``BATCH`` values at a time, and a pair that has fallen behind is dropped."""
    size = BANDS * BAND_ROWS
    bars = [(n, fewest_matches(n, percent / 100, miss)) for n in range(BATCH, size + 1, BATCH)]

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, size)
                     for c in ("values_a", "values_b")]
            left, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for n, bar in bars:
                now = slice(n - BATCH, n)
                matches[left] += (sides[0][left, now] == sides[1][left, now]).sum(1)
                left = left[matches[left] >= bar]
            yield batch.select(["a", "b"]).take(pa.array(left))

    return pairs.select("a", "b", "values_a", "values_b").mapInArrow(prune, "a long, b long")


def verify_pairs(pairs: DataFrame, size: int, percent: int, cut: Cut = shingle_set) -> DataFrame:
    """The rows of ``pairs`` (a, b, text_a, text_b) whose full shingle sets share ``percent``
    of their union at least."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, last, ours = [], None, None
            for i in range(batch.num_rows):
                a, b = batch.column("a")[i].as_py(), batch.column("b")[i].as_py()
                if a != last:
                    last, ours = a, cut(batch.column("text_a")[i].as_py(), size)
                theirs = cut(batch.column("text_b")[i].as_py(), size)
                shared = len(np.intersect1d(ours, theirs, assume_unique=True))
                if 100 * shared >= percent * (len(ours) + len(theirs) - shared):
                    links.append((a, b))
            columns = [pa.array(x, pa.int64()) for x in zip(*links)] or [pa.array([], pa.int64())] * 2
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def link_block(rows: pd.DataFrame, size: int, percent: int, cut: Cut = shingle_set) -> pd.DataFrame:
    """Links between the rows with ``apart`` and the others, by an index of the others' shingles.
    Components that links join, directly or by others, get as few links as hold them together, so
    a crowd of similar texts gives no more links than texts. A few long texts may leave a block
    without others."""
    if rows["apart"].all():
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    sets = [cut(text, size) for text in rows["text"]]
    ids, components = rows["id"].to_numpy(), rows["component"].to_numpy()
    others = np.flatnonzero(~rows["apart"].to_numpy())
    sizes = np.array([len(sets[i]) for i in others])
    shingles, owners = np.concatenate([sets[i] for i in others]), np.repeat(np.arange(len(others)), sizes)
    order = np.argsort(shingles)
    shingles, owners, links = shingles[order], owners[order], []
    joined = {component: component for component in components.tolist()}

    def top(component: int) -> int:
        while joined[component] != component:
            joined[component] = component = joined[joined[component]]
        return component

    for i in np.flatnonzero(rows["apart"].to_numpy()):
        first, end = (np.searchsorted(shingles, sets[i], side) for side in ("left", "right"))
        runs = end - first
        places = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        shared = np.bincount(owners[places], minlength=len(others))
        linked = (100 * shared >= percent * (len(sets[i]) + sizes - shared)) & (components[others] != components[i])
        for j in others[linked]:
            a, b = top(int(components[i])), top(int(components[j]))
            if a != b:
                joined[a] = b
                links.append((ids[i], ids[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def settle_blocks(open_rows: DataFrame, texts: DataFrame, size: int, percent: int, cut: Cut = shingle_set) -> DataFrame:
    """Every link between the components of an open bucket. ``texts`` has id, n_shingles and
    text. A bucket is dealt into blocks of bounded size: some of its rows outside the largest
    component beside some of all its rows. Pairs are never rows."""
    rows = open_rows.join(texts.select("id", "n_shingles"), "id")
    outside = F.col("component") != F.col("main")
    blocks = lambda shingles: (F.sum(shingles) / BLOCK_SHINGLES + 1).cast("int")
    lots = rows.groupBy("bucket").agg(
        blocks(F.col("n_shingles")).alias("lots"), blocks(F.when(outside, F.col("n_shingles")).otherwise(0)).alias("apart_lots"))
    rows = rows.join(lots.transform(written), "bucket")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = rows.select("bucket", "id", "component", own("lots").alias("lot"), every("apart_lots").alias("apart_lot"), F.lit(False).alias("apart"))
    sides = sides.union(rows.where(outside).select(
        "bucket", "id", "component", every("lots"), own("apart_lots"), F.lit(True)))
    return sides.join(texts.select("id", "text"), "id").groupBy("bucket", "lot", "apart_lot").applyInPandas(
        lambda block: link_block(block, size, percent, cut), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, any others): doc_id, n_shingles (size of
    its set of ``words``-word shingles), component_id (the smallest doc_id that a chain of
    links reaches) and kept (it is that one). Two documents are linked if their sets share
    ``percent`` of their union at least.

    A text with fewer words is one shingle. A null or blank text has none and is linked with
    nothing. doc_id is taken to be unique; rows that share one count as one document, and a
    row without one is kept for itself. An empty table gives an empty result.
    """
    measured = document_shingles(docs, words).transform(written)
    known = measured.where("doc_id IS NOT NULL AND n_shingles > 0")
    same = ["n_shingles", "same_1", "same_2"]
    first = known.groupBy(*same).agg(F.min("doc_id").alias("first")).transform(written)
    one_each = known.join(first.select(F.col("first").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"]).transform(written)
    members = shared_buckets(one_each.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id")))
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def beside(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("b", "a"):
            pairs = pairs.join(table.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    def verify(pairs: DataFrame) -> DataFrame:
        likely = prune_pairs(beside(pairs, one_each, "values"), percent).transform(written)
        return verify_pairs(beside(likely, texts, "text"), words, percent)

    def settle(open_rows: DataFrame) -> DataFrame:
        few = texts.join(open_rows.select(F.col("id").alias("doc_id")).distinct(), "doc_id").join(
            one_each.select("doc_id", "n_shingles"), "doc_id").withColumnRenamed("doc_id", "id").transform(written)
        return settle_blocks(open_rows, few, words, percent)

    groups = link_groups(members, verify, settle)
    return (
        measured.select("doc_id", *same).join(first, same, "left")
        .join(groups.select(F.col("id").alias("first"), "component"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
