"""One row per key: winner selection, rejects and serving-rule checks.

Winners are chosen with an aggregate, ``min(struct(rank columns...))`` per key, rather than a
window: partial aggregation collapses a hot key on the map side, so a key holding a third of
all rows never lands whole in one task. Struct ordering compares fields left to right with
nulls first, strings by code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.schemas import (
    ASIN_MAX_CHARS,
    EMBEDDING_DIM,
    ENCODED_COLUMNS,
    REVIEW_KEY,
    REVIEW_MAX_CHARS,
    REVIEW_RANK_COLUMNS,
)

_W = "_winner"


def pick_winners(df: DataFrame, key: list[str], rank: list[str]) -> DataFrame:
    """One row per key: the row smallest by ``rank`` (nulls first). Columns not in ``rank``
    or ``key`` are dropped, so ``rank`` should end with every column to keep."""
    fields = list(dict.fromkeys([*rank, *key]))
    return (
        df.groupBy(*key)
        .agg(F.min(F.struct(*fields)).alias(_W))
        .select(*[F.col(f"{_W}.{c}").alias(c) for c in fields])
    )


def review_winners(encoded: DataFrame) -> DataFrame:
    """Per (user_id, asin) with a non-null user_id, the encoded row ranked first: smallest
    part_no, then year, month, rating, helpful_vote, verified_purchase, text, then the rest."""
    rows = encoded.where(F.col("user_id").isNotNull())
    return pick_winners(rows, REVIEW_KEY, REVIEW_RANK_COLUMNS).select(*ENCODED_COLUMNS)


def part_candidates(encoded: DataFrame) -> DataFrame:
    """What each part offers for a (user_id, asin): its encoded row ranked first, and ``offered``,
    the number of its rows with that key. A null user_id is a key here, so that its rows count."""
    key = ["part_no", *REVIEW_KEY]
    return encoded.groupBy(*key).agg(
        F.min(F.struct(*REVIEW_RANK_COLUMNS)).alias(_W), F.count(F.lit(1)).alias("offered")
    ).select(*[F.col(c) if c in key else F.col(f"{_W}.{c}").alias(c) for c in ENCODED_COLUMNS], "offered")


def part_product_candidates(product_text: DataFrame) -> DataFrame:
    """What each part offers for an asin: its smallest product text, and ``offered``, the number of
    its distinct texts."""
    return product_text.groupBy("part_no", "asin").agg(
        F.min("product_information").alias("product_information"), F.count(F.lit(1)).alias("offered"))


def rejects_within_parts(candidates: DataFrame, reason: Column) -> DataFrame:
    """Per part and key, how many offered rows are rejected whatever other parts hold: all of them
    if the key breaks a rule (``reason``), else all but the candidate."""
    user = F.col("user_id") if "user_id" in candidates.columns else F.lit(None).cast("string")
    rejected = F.col("offered") - F.when(reason.isNull(), 1).otherwise(0)
    return candidates.select(
        "part_no", user.alias("user_id"), "asin", F.coalesce(reason, F.lit("duplicate key")).alias("reason"),
        rejected.alias("rejected_rows"),
    ).where("rejected_rows > 0")


def product_winners(product_text: DataFrame) -> DataFrame:
    """Per asin, the (part_no, product_information) row with the smallest part_no, then the
    smallest text."""
    return pick_winners(product_text, ["asin"], ["part_no", "product_information"]).select(
        "asin", "part_no", "product_information"
    )


def key_rejects(encoded: DataFrame) -> DataFrame:
    """Encoded rows that lose the one-row-per-key rule, with a reason.

    Null user_id gives 'null key'. Every other row except one copy of its key's winner gives
    'duplicate key'. Winners plus rejects equal the input with multiplicity.

    Each winner takes one copy off the rows equal to it. Rows are dealt by all their columns for
    that, so the many rows of a hot key never meet in one task.
    """
    cols = ENCODED_COLUMNS
    null_keys = encoded.where(F.col("user_id").isNull()).withColumn("reason", F.lit("null key"))
    offered = encoded.where(F.col("user_id").isNotNull()).select(*cols, F.lit(1).alias("_n"))
    served = review_winners(encoded).select(*cols, F.lit(-1).alias("_n"))
    dupes = (
        offered.unionByName(served)
        .groupBy(*cols)
        .agg(F.sum("_n").alias("_copies"))
        .where(F.col("_copies") > 0)
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
        .select(*cols)
        .withColumn("reason", F.lit("duplicate key"))
    )
    return null_keys.select(*cols, "reason").unionByName(dupes)


def product_key_rejects(product_text: DataFrame) -> DataFrame:
    """Distinct (part_no, asin, product_information) rows that lose the one-text-per-asin
    rule, with reason 'duplicate key'."""
    winners = product_winners(product_text).select("asin", F.struct("part_no", "product_information").alias(_W))
    return (
        product_text.join(winners, "asin")
        .where(~F.struct("part_no", "product_information").eqNullSafe(F.col(_W)))
        .select("part_no", "asin", "product_information", F.lit("duplicate key").alias("reason"))
    )


def constraint_reason(reviewer: Column | None, asin: Column, vector: Column | None = None) -> Column:
    """The first serving rule a row breaks, or null: 'null key', 'reviewerid too long' (over
    30 characters), 'asin too long' (over 15), 'bad vector size' (not 384 elements)."""
    null_key = asin.isNull() if reviewer is None else (reviewer.isNull() | asin.isNull())
    reason = F.when(null_key, F.lit("null key"))
    if reviewer is not None:
        reason = reason.when(F.char_length(reviewer) > REVIEW_MAX_CHARS, F.lit("reviewerid too long"))
    reason = reason.when(F.char_length(asin) > ASIN_MAX_CHARS, F.lit("asin too long"))
    if vector is not None:
        reason = reason.when(F.coalesce(F.size(vector), F.lit(-1)) != EMBEDDING_DIM, F.lit("bad vector size"))
    return reason


def check_constraints(df: DataFrame, reviewer: str | None, asin: str, vector: str | None = None) -> DataFrame:
    """Input rows plus a ``reason`` column (null when the row passes)."""
    return df.withColumn(
        "reason",
        constraint_reason(F.col(reviewer) if reviewer else None, F.col(asin), F.col(vector) if vector else None),
    )
