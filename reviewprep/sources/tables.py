"""Read the review tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.schemas import ITEM_SCHEMA, PART_FILE_REGEX, REVIEW_SCHEMA
from reviewprep.session import ship_package


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan has fewer partitions than the
    cluster's default parallelism (a few small files), so per-row work before the first
    shuffle does not run on a handful of cores. A large scan already has enough splits and is
    left alone, so no extra shuffle is added at scale. Filters and column pruning still reach
    the scan below the repartition."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame, spread over the cluster if it is small."""
    ship_package(spark)
    return spread(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def part_no_of(file_name_col) -> F.Column:
    """Part number of a part-file name, or null for any other name."""
    c = F.col(file_name_col) if isinstance(file_name_col, str) else file_name_col
    return F.when(c.rlike(PART_FILE_REGEX), F.regexp_extract(c, PART_FILE_REGEX, 1).cast("int"))


def review_part_rows(reviews: DataFrame) -> DataFrame:
    """Review rows that came from part files, with their part_no; stray files are dropped."""
    return reviews.where(F.col("file_name").rlike(PART_FILE_REGEX)).withColumn(
        "part_no", F.regexp_extract("file_name", PART_FILE_REGEX, 1).cast("int")
    )


def read_reviews_table(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows of part files: part_no plus every review field, typed by the review schema.

    No column is inferred or dropped, so an all-null column stays.
    """
    rows = review_part_rows(read_table(spark, folder, "reviews"))
    return rows.select(
        "part_no", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields]
    ).select(
        "part_no", "user_id", "asin", "parent_asin", "rating", "title", "text", "images",
        "timestamp", "verified_purchase", "helpful_vote",
    )


def read_items_table(spark: SparkSession, folder: str) -> DataFrame:
    """Product metadata with the fixed 14-field nested schema, values unchanged."""
    items = read_table(spark, folder, "product_meta")
    return items.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in ITEM_SCHEMA.fields])
