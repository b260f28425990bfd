"""Exact top-k search by inner product, with vectors grouped by length.

Candidates are grouped by their length (norm), longest first, and packed into blocks; queries
are packed too. A first pass over one block of the longest vectors gives each query a score to
beat. In the second pass that score, divided by the lengths of the query and of the block's
longest vector, is the cosine that a better candidate must reach at least. If none can, the
block is skipped for the query. If the cosine is low, candidates are only pruned by length; if
it is high, also by the query's largest coordinate. The products of what is left are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.llm.texts import small_side
from reviewprep.session import checkpoint_root

BLOCK = 2048
COORDINATES_FROM = 0.5
FOUND = "query_id long, vec_id long, score long"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` (vec_id, vector) whose vector is there, is not empty and holds
    finite numbers only, with ``n_dims`` and ``length``."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vector").isNotNull() & ~bad & (F.size("vector") > 0)).select(
        "vec_id", "vector", F.size("vector").alias("n_dims"),
        F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).alias("length"),
    )


def blocks_of(vectors: DataFrame, prefix: str, block: int = BLOCK) -> DataFrame:
    """``usable`` vectors packed: n_dims, bucket (by length, each 10 % longer than the last),
    lot, longest, and lists of ids and vectors. Lots split a bucket, so that none outgrows a
    task however many vectors have one length."""
    bucket = F.floor(F.log(F.greatest("length", F.lit(1e-9))) / F.log(F.lit(1.1))).cast("int")
    placed = vectors.withColumn("bucket", bucket)
    sizes = placed.groupBy("n_dims", "bucket").agg((F.count("*") / block + 1).cast("int").alias("lots"))
    placed = placed.join(F.broadcast(sizes), ["n_dims", "bucket"])  # as many rows as there are lengths
    lot = F.pmod(F.xxhash64("vec_id", "vector"), F.col("lots"))
    packed = placed.groupBy("n_dims", "bucket", lot.alias("lot")).agg(
        F.max("length").alias("longest"), F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
    return packed.select("n_dims", *[F.col(c).alias(f"{prefix}_{c}") for c in ("bucket", "lot", "longest", "rows")])


def _unpack(rows: pa.ListScalar, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = rows.values.field("vec_id"), rows.values.field("vector")
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return ids.to_numpy(zero_copy_only=False), flat.reshape(-1, n_dims)


def search_block(query: np.ndarray, query_id: int, ids: np.ndarray, block: np.ndarray, lengths: np.ndarray,
                 to_beat: float, k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best candidates of a block for one query, among those that can reach
    ``to_beat``; equal scores go to the smaller id."""
    norm, longest = float(np.sqrt(query @ query)), float(lengths.max())
    left = ids != query_id
    if to_beat > 0:
        if norm * longest * (1 + 1e-9) < to_beat:
            return []
        left &= norm * lengths * (1 + 1e-9) >= to_beat
        cosine = to_beat / (norm * longest)
        if cosine >= COORDINATES_FROM:
            # Two unit vectors that differ by the angle of the cosine at most differ by that
            # angle at most on any axis too.
            axis = int(np.abs(query).argmax())
            angle = np.arccos(min(1.0, cosine)) + 1e-6
            own = np.arccos(np.clip(query[axis] / norm, -1, 1))
            theirs = np.arccos(np.clip(block[:, axis] / np.maximum(lengths, 1e-300), -1, 1))
            left &= np.abs(theirs - own) <= angle
    places = np.flatnonzero(left)
    scores = block[places] @ query
    if len(places) > 4 * k:
        best = scores >= np.partition(scores, -k)[-k]
        places, scores = places[best], scores[best]
    order = np.lexsort((ids[places], -scores))[:k]
    return [(query_id, int(ids[places[i]]), int(scores[i])) for i in order]


def _search(pairs: DataFrame, k: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                n_dims = batch.column("n_dims")[i].as_py()
                ids, block = _unpack(batch.column("c_rows")[i], n_dims)
                query_ids, queries = _unpack(batch.column("q_rows")[i], n_dims)
                to_beat = dict(batch.column("to_beat")[i].as_py() or [])
                lengths = np.sqrt((block * block).sum(1))
                for query_id, query in zip(query_ids.tolist(), queries):
                    found += search_block(query, query_id, ids, block, lengths, to_beat.get(query_id, 0.0), k)
            columns = [pa.array(x, pa.int64()) for x in zip(*found)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return pairs.select("n_dims", "c_rows", "q_rows", "to_beat").mapInArrow(search, FOUND)


def _pairs(ours: DataFrame, them: DataFrame, heads: DataFrame) -> DataFrame:
    """Each block of queries beside each block of candidates named in ``heads``."""
    return ours.join(small_side(heads), "n_dims").join(them, ["n_dims", "c_bucket", "c_lot"])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``candidates`` with the highest inner
    product: query_id, rank (from 1), vec_id and score. Both have vec_id and vector (doubles
    that hold whole numbers; products are exact below 2**53).

    A candidate with the query's own id is left out; equal scores go to the smaller id; fewer
    candidates give fewer rows. Vectors that are null or empty, or hold nulls or numbers that
    are not finite, take no part, and only vectors of the same dimension are compared.
    """
    checkpoint_root(candidates.sparkSession)
    them = blocks_of(usable(candidates), "c", block).checkpoint()
    ours = blocks_of(usable(queries), "q", block).checkpoint()
    heads = them.select("n_dims", "c_bucket", "c_lot")
    first = heads.groupBy("n_dims").agg(F.max(F.struct("c_bucket", "c_lot")).alias("top")).select("n_dims", "top.*")
    start = _best(_search(_pairs(ours, them, first).withColumn("to_beat", F.lit(None).cast("map<long,double>")), k), k)
    start = start.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("to_beat"))
    members = ours.select("n_dims", "q_bucket", "q_lot", F.explode("q_rows.vec_id").alias("query_id"))
    bars = members.join(start, "query_id").groupBy("n_dims", "q_bucket", "q_lot").agg(
        F.map_from_entries(F.collect_set(F.struct("query_id", "to_beat"))).alias("to_beat"))
    ours = ours.join(bars, ["n_dims", "q_bucket", "q_lot"], "left")
    return _best(_search(_pairs(ours, them, heads), k), k).select("query_id", "rank", "vec_id", "score")
