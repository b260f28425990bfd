"""Monthly figures of the served review features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.operators.encode import category_value
from reviewprep.schemas import CATEGORY_SUFFIXES


def category_trends(features: DataFrame) -> DataFrame:
    """Per product category, year and month: reviews, verified purchases, the mean rating, and how
    the number of reviews changed since the calendar month before. Products outside the served
    categories are 'other'."""
    named = [F.when(F.col(f"main_category_{s}") == 1.0, category_value(s)) for s in CATEGORY_SUFFIXES]
    months = features.groupBy(F.coalesce(*named, F.lit("other")).alias("category"), "year", "month").agg(
        F.count("*").alias("reviews"),
        F.count_if(F.col("verified_purchase") == 1).alias("verified_purchases"),
        F.avg("rating").alias("mean_rating"),
    )
    number = F.col("year") * 12 + F.col("month")
    earlier = Window.partitionBy("category").orderBy("year", "month")  # a row a month
    before = F.when(F.lag(number).over(earlier) == number - 1, F.lag("reviews").over(earlier)).otherwise(0)
    return months.withColumn("reviews_change", F.col("reviews") - before)
