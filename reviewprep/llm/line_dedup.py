"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

A line's MinHash signature is made of all its runs of eight characters. Lines that agree on a
band of the signature are candidates, and the Jaccard similarity of all their runs decides. One
line of each connected group stays: the first of the document with the smallest id.

Signatures and similarities are computed in NumPy, a batch of lines at a time. As DataFrame
expressions they took longer, and each pair of a crowd of half-similar lines became a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.llm.components import link_groups
from reviewprep.llm.near_duplicates import settle_blocks, verify_pairs
from reviewprep.llm.shingles import band_keys, character_runs, character_set, signatures
from reviewprep.llm.texts import small_side, text_key, written

SHINGLE = 8
PERCENT = 80
# 10 bands of 5: of the pairs with a similarity of 0.8, 98.1 % agree on a band; with 0.9, all but 1 in 7,000.
BANDS, BAND_ROWS = 10, 5
# Lines are signed about this many characters at a time, which fit the processor's cache.
SIGNED_CHARACTERS = 100_000
# Small buckets are compared together, about this many lines at a time.
TRAY_LINES = 4_000


def lines_of(docs: DataFrame) -> DataFrame:
    """Every line of ``docs`` (doc_id, text) that is not blank: doc_id, text_key, at, line (its
    text without space around) and line_id, a 64-bit hash of that."""
    lines = docs.where("doc_id IS NOT NULL").select(
        "doc_id", text_key(F.col("text")).alias("text_key"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.withColumn("line", F.trim("line")).where("line != ''")
    return lines.withColumn("line_id", F.xxhash64("line"))


def sign_lines(lines: DataFrame) -> DataFrame:
    """line_id and bands (a key for each band of its signature) of each row of ``lines``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pa.compute.utf8_length(batch.column("line")).to_numpy()) // SIGNED_CHARACTERS
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), batch.num_rows]
            for first, end in zip(cuts, cuts[1:]):
                part = batch.slice(first, end - first)
                if part.num_rows:
                    low = signatures(*character_runs(part.column("line").to_pylist(), SHINGLE), BANDS * BAND_ROWS)
                    bands = pa.ListArray.from_arrays(np.arange(0, part.num_rows * BANDS + 1, BANDS, np.int32), band_keys(low, BAND_ROWS).ravel())
                    yield pa.RecordBatch.from_arrays([part.column("line_id"), bands], ["line_id", "bands"])

    return lines.select("line_id", "line").mapInArrow(sign, "line_id long, bands array<long>")


def line_buckets(signed: DataFrame) -> DataFrame:
    """bucket and id of the lines of ``signed`` that share a band with a different line, and hub,
    the smallest id there. A line may come many times; it is one member."""
    rows = signed.select("line_id", F.explode("bands").alias("bucket"))
    hubs = rows.groupBy("bucket").agg(F.min("line_id").alias("hub"), F.max("line_id").alias("last"))
    hubs = hubs.where("hub < last").select("bucket", "hub").transform(written)
    return rows.join(small_side(hubs), "bucket").select("bucket", F.col("line_id").alias("id"), "hub").distinct().transform(written)


def trays(open_rows: DataFrame) -> DataFrame:
    """``open_rows`` (bucket, id, component, main) with many buckets put together as one. A line
    that is outside the main component of any of them stays outside."""
    number = open_rows.count() // TRAY_LINES + 1
    other = F.max(F.when(F.col("main") != F.col("component"), F.col("main")))
    return open_rows.groupBy(F.pmod(F.xxhash64("bucket"), F.lit(number)).alias("bucket"), "id", "component").agg(
        F.coalesce(other, "component").alias("main")).transform(written)


def similar_lines(docs: DataFrame) -> DataFrame:
    """Groups of lines of ``docs`` that differ but are similar: id (a line_id) and component."""
    members = line_buckets(sign_lines(lines_of(docs)).transform(written))
    wanted = members.select(F.col("id").alias("line_id")).distinct().transform(written)
    texts = lines_of(docs).select("line_id", "line").join(small_side(wanted), "line_id").dropDuplicates(["line_id"]).select(
        F.col("line_id").alias("id"), F.col("line").alias("text"), F.length("line").cast("long").alias("n_shingles")).transform(written)

    def verify(pairs: DataFrame) -> DataFrame:
        for side in ("b", "a"):
            pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
        return verify_pairs(pairs, SHINGLE, PERCENT, character_set)

    return link_groups(members, verify, lambda rows: settle_blocks(trays(rows), texts, SHINGLE, PERCENT, character_set))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` to be dropped: doc_id, text_key and dropped, their places."""
    lines = lines_of(docs).drop("line").transform(written)
    distinct = lines.groupBy("line_id").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).transform(written)
    groups = distinct.join(similar_lines(docs), F.col("line_id") == F.col("id"), "left").where("n > 1 OR component IS NOT NULL").select(
        "line_id", "first_doc", F.coalesce("component", "line_id").alias("component")).transform(written)
    keepers = groups.groupBy("component").agg(F.min("first_doc").alias("keeper")).transform(written)
    groups = groups.join(keepers, "component").select("line_id", "component", "keeper").transform(written)
    repeated = lines.join(groups, "line_id")
    first = repeated.where("doc_id = keeper").groupBy("component").agg(F.min("at").alias("kept_at")).transform(written)
    kept = (F.col("doc_id") == F.col("keeper")) & (F.col("at") == F.col("kept_at"))
    return repeated.join(first, "component").where(~kept).groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("dropped"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, any others) with every line group's repeats taken out of
    ``text``. All rows and columns stay; a text whose lines all repeat becomes empty.

    Blank lines stay. A null text stays null, and a row without doc_id stays as it is. doc_id
    is taken to be unique: rows that repeat in full keep the same lines.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    dropped = repeated_lines(docs.select("doc_id", "text")).select(
        F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"), "dropped")
    own = (F.col("row.doc_id") == F.col("of_doc")) & (text_key(F.col("row.text")) == F.col("of_text"))
    lines = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    joined = rows.join(dropped, own, "left").select("row", "dropped", lines.alias("lines"), F.when(F.col("dropped").isNotNull(), kept).alias("kept"))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
