"""Merge step: reviews of part files joined to product metadata on the parent product code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.schemas import ITEM_KEPT, ITEM_MERGED, MERGED_COLUMNS, REVIEW_MERGED
from reviewprep.sources.tables import review_part_rows


def prune_items(items: DataFrame) -> DataFrame:
    """Product metadata without images, videos and details (never used by the jobs)."""
    return items.select(*ITEM_KEPT)


def prune_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows without their own title and images; the product title is kept instead."""
    keep = [c for c in reviews.columns if c not in ("title", "images")]
    return reviews.select(*keep)


def join_reviews_items(part_reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Inner equi-join on parent_asin: null or unmatched keys give no row, a review matching k
    product rows gives k rows. Only the columns the later steps use cross the shuffle.

    No broadcast is forced: product metadata grows with the catalog, so adaptive execution
    decides from measured sizes, and splits a hot parent product with its skew-join handling.
    """
    left = part_reviews.select("part_no", "parent_asin", *REVIEW_MERGED)
    right = prune_items(items).select("parent_asin", *ITEM_MERGED)
    return left.join(right, "parent_asin", "inner").select(*MERGED_COLUMNS)


def merge_reviews_items(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Merged rows of every part file: stray files are skipped, values are unchanged."""
    return join_reviews_items(review_part_rows(reviews), items)


def part_files(reviews: DataFrame) -> DataFrame:
    """One row per part file: file_name, part_no, file_modified_at and its review row count."""
    return (
        review_part_rows(reviews)
        .groupBy("file_name", "part_no")
        .agg(F.max("file_modified_at").alias("file_modified_at"), F.count(F.lit(1)).alias("review_rows"))
        .select("file_name", "part_no", "file_modified_at", "review_rows")
    )


def count_per_part(parts: DataFrame, merged: DataFrame) -> DataFrame:
    """Merged row count of each listed part; a part with no merged rows gives 0."""
    counts = merged.groupBy("part_no").agg(F.count(F.lit(1)).alias("merged_rows"))
    return (
        parts.select("part_no")
        .distinct()
        .join(counts, "part_no", "left")
        .select("part_no", F.coalesce("merged_rows", F.lit(0)).cast("long").alias("merged_rows"))
    )
