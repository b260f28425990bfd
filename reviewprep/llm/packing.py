"""Pack tokenized documents into training sequences of fixed length, with little padding.

Only piece lengths matter for packing, and there are no more of them than a sequence has
tokens. So the driver plans with the histogram of lengths: it enumerates patterns of up to
three lengths that fill a sequence, fits how often each is used by non-negative least squares,
rounds down, and packs what is left largest first. The plan is a small table; each piece finds
its sequence by its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.llm.tokens import TextEncoder
from reviewprep.session import checkpoint_root

CAPACITY = 1024
END_ID = 2
NUMBERED_TOGETHER = 50_000
FIT_STEPS = 400
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of each row of ``docs`` (doc_id, text, any others), cut to ``capacity``
    tokens: doc_id, piece, start, length and ids_crc32. Each document ends with ``end_id``;
    one that is too long is cut so that only its first piece may be short. A null or empty
    text is the end token alone."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(encoder.encode(text.as_py()), np.array(end_id, "<u4"))
                bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc_id.as_py(), i, a, b - a, zlib.crc32(ids[a:b]))
                         for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Every way to fill ``capacity`` with two or three of ``lengths``, as rows a >= b >= c;
    c is 0 in a pair."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    there[0] = True
    a, b = (x.ravel() for x in np.meshgrid(lengths, lengths, indexing="ij"))
    c = capacity - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[fits], b[fits], c[fits]
    return np.stack([a, b, c], 1)[there[c]]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to use each pattern so that the lengths used come closest to ``counts`` in
    the sense of least squares, with no number below 0. Multiplicative steps keep the sign."""
    size = len(counts)
    used = lambda x: sum(np.bincount(patterns[:, j], x, size) for j in range(3)) * (np.arange(size) > 0)
    seen = lambda y: y[patterns].sum(1)
    wanted = counts * (np.arange(size) > 0.0)
    repeats = np.full(len(patterns), wanted.sum() / max(1, 3 * len(patterns)))
    aim = seen(wanted)
    for _ in range(steps):
        repeats *= aim / np.maximum(seen(used(repeats)), 1e-12)
    return repeats


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths and how many sequences follow each; together they use every
    piece of ``histogram`` (length to count) once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = full_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            pattern = tuple(int(x) for x in patterns[i] if x)
            n = min(int(repeats[i]), *(int(left[x]) // pattern.count(x) for x in pattern))
            if n:
                plan.append((pattern, n))
                left[list(set(pattern))] -= [n * pattern.count(x) for x in set(pattern)]
    while left.any():  # the largest piece left, then always the largest that still fits
        pattern, room, here = [], capacity, left.copy()
        while len(fitting := np.flatnonzero(here[: room + 1])):
            length = int(fitting[-1])
            times = min(room // length, int(here[length]))
            pattern += [length] * times
            room -= length * times
            here[length] -= times
        n = min(int(left[x]) // pattern.count(x) for x in set(pattern))
        plan.append((tuple(pattern), n))
        for x in set(pattern):
            left[x] -= n * pattern.count(x)
    return plan


def slots_of(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """The plan by length: pieces number ``first`` to ``last`` of a length go to the sequences
    from ``sequence`` on, one each, at ``offset``."""
    slots, used, sequence = [], {}, 0
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            first = used.get(length, 0)
            slots.append((length, first, first + n - 1, sequence, offset))
            used[length] = first + n
            offset += length
        sequence += n
    return slots


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of ``cut_documents``, each with its sequence_id and offset there. No
    sequence holds more than ``capacity`` tokens, and its pieces leave no gap. An empty table
    gives an empty result."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    pieces = cut_documents(docs, tokenizer_path, capacity, end_id).checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    slots = slots_of(plan_sequences(histogram, capacity))
    slots = spark.createDataFrame(slots, "of_length long, first long, last long, sequence long, offset long")
    # Pieces of one length are numbered in lots spread by hash, so that no length is one task's work.
    lots = sum(histogram.values()) // NUMBERED_TOGETHER + 1
    pieces = pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots)))
    counts = pieces.groupBy("length", "lot").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("lot")) - F.col("count")
    counts = counts.select(F.col("length").alias("in_length"), F.col("lot").alias("in_lot"), before.alias("before"))
    own = Window.partitionBy("length", "lot").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (
        pieces.withColumn("place", F.row_number().over(own) - 1)
        .join(counts, (F.col("length") == F.col("in_length")) & (F.col("lot") == F.col("in_lot")))
        .withColumn("number", F.col("before") + F.col("place"))
    )
    planned = (F.col("length") == F.col("of_length")) & F.col("number").between(F.col("first"), F.col("last"))
    return numbered.join(F.broadcast(slots), planned).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset",
    )
