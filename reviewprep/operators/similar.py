"""The most similar texts by their embeddings, found with an index of cells.

Cells are the surroundings of centres that k-means finds in a sample of the vectors. Every vector is
indexed in its nearest cell and looks for its neighbours in several near ones. Large cells are dealt
into blocks, so no task holds a whole cell, and each block gives its best matches only.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.session import new_work_dir, ship_package

# The index is fitted on this many vectors at most. All are indexed and searched.
SAMPLE_ROWS = 50_000
MOST_CENTRES = 4_096
SEARCHED_CELLS = 12
BLOCK_ROWS = 2_000


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit vectors in the middle of ``cells`` groups of similar vectors. Seeded by the order of
    the rows."""
    centres = sample[np.linspace(0, len(sample) - 1, cells).astype(int)].copy()
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def sample_vectors(rows: DataFrame, count: int, most: int = SAMPLE_ROWS) -> np.ndarray:
    """The vectors of about ``most`` of the ``count`` rows, or of all if they are fewer. Rows are chosen and
    ordered by the hashes of their texts, each where it lies, so that no others reach the driver."""
    rows = rows.select(F.xxhash64("text").alias("hash"), "vector")
    if count > most:
        rows = rows.where(F.pmod("hash", F.lit(1 << 30)) < (most << 30) // count)
    chosen = rows.toArrow()
    vectors = chosen["vector"].combine_chunks().flatten().to_numpy().reshape(chosen.num_rows, -1)
    return vectors[np.argsort(chosen["hash"].to_numpy(), kind="stable")].astype(np.float32)


def best_in_block(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` best matches of each seeking row among the indexed rows of a block."""
    seeking, indexed = rows[rows["seeks"]], rows[~rows["seeks"]]
    if not len(seeking) or not len(indexed):
        return pd.DataFrame({"id": [], "match": [], "similarity": []}).astype({"id": "int64", "match": "int64", "similarity": "float64"})
    ids, others = seeking["id"].to_numpy(), indexed["id"].to_numpy()
    scores = np.stack(seeking["vector"]).astype(np.float64) @ np.stack(indexed["vector"]).astype(np.float64).T
    scores[ids[:, None] == others] = -np.inf
    kept = min(most, len(others))
    best = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
    found = pd.DataFrame({"id": np.repeat(ids, kept), "match": others[best].ravel(), "similarity": np.take_along_axis(scores, best, 1).ravel()})
    return found[np.isfinite(found["similarity"])]


def similar_texts(texts: DataFrame, text: str, vector: str, most: int = 10, searched: int = SEARCHED_CELLS) -> DataFrame:
    """For each row of ``texts`` (distinct ``text`` with its unit ``vector``) the ``most`` similar other
    texts: ``text``, similarity_rank (from 1), similar_text and similarity (the cosine).

    Similarities are exact; a neighbour is missed only if it lies in none of the searched cells.
    A text searches further cells until they hold enough others, so it always gets its rows.
    """
    spark = texts.sparkSession
    ship_package(spark)
    path = new_work_dir(spark, "similar")
    # Texts are named by numbers, so that only those travel with the vectors.
    texts.select(F.monotonically_increasing_id().alias("id"), F.col(text).alias("text"), F.col(vector).alias("vector")).write.parquet(f"{path}/texts")
    rows = spark.read.parquet(f"{path}/texts")
    count = rows.count()
    if not count:
        return rows.select(F.col("text").alias(text), F.lit(1).alias("similarity_rank"), F.col("text").alias("similar_text"), F.lit(1.0).alias("similarity"))
    cells = max(1, min(MOST_CENTRES, math.isqrt(count)))
    centres = fit_centres(sample_vectors(rows, count), cells)

    @F.pandas_udf("int")
    def own_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series((np.stack(vectors) @ centres.T).argmax(1).astype(np.int32))

    rows.select("id", "vector", own_cell("vector").alias("cell")).write.parquet(f"{path}/indexed")
    indexed = spark.read.parquet(f"{path}/indexed")
    sizes = np.zeros(cells, np.int64)
    for row in indexed.groupBy("cell").count().collect():  # a row a cell
        sizes[row["cell"]] = row["count"]

    @F.pandas_udf("array<int>")
    def near_cells(vectors: pd.Series) -> pd.Series:
        order = np.argsort(-(np.stack(vectors) @ centres.T), axis=1, kind="stable")
        enough = (sizes[order].cumsum(1) <= most).sum(1) + 1
        return pd.Series([row[: max(searched, n)].astype(np.int32) for row, n in zip(order, enough)])

    # Each block of a cell's texts meets each lot of the texts that seek there.
    plan = [(i, int(-(-n // BLOCK_ROWS)), int(-(-n * searched // (4 * BLOCK_ROWS)))) for i, n in enumerate(sizes) if n]
    plan = F.broadcast(spark.createDataFrame(plan, "cell int, blocks int, lots int"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    seeking = indexed.select("id", "vector", F.explode(near_cells("vector")).alias("cell")).join(plan, "cell")
    seeking = seeking.select("id", "vector", "cell", every("blocks").alias("block"), own("lots").alias("lot"), F.lit(True).alias("seeks"))
    found = indexed.join(plan, "cell").select("id", "vector", "cell", own("blocks").alias("block"), every("lots").alias("lot"), F.lit(False).alias("seeks"))
    matches = seeking.union(found).groupBy("cell", "block", "lot").applyInPandas(
        lambda block: best_in_block(block, most), "id long, match long, similarity double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "match"))
    ranked = matches.withColumn("similarity_rank", rank).where(F.col("similarity_rank") <= most)
    named = lambda of, name: rows.select(F.col("id").alias(of), F.col("text").alias(name))
    return ranked.join(named("id", text), "id").join(named("match", "similar_text"), "match").select(
        text, "similarity_rank", "similar_text", "similarity")
