"""What was known of a reviewer and a product before each review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one id are counted day by day first, so that no task sorts all rows of a popular product.
DAY_MS = 86_400_000


def add_history(reviews: DataFrame, key: str, name: str) -> DataFrame:
    """``reviews`` with ``{name}_reviews`` and ``{name}_mean_rating``: the number and the mean rating
    of the rows with the same ``key`` and a smaller timestamp. A null key has no earlier rows."""
    rows = reviews.withColumn("day", F.expr(f"timestamp div {DAY_MS}"))
    days = rows.where(F.col(key).isNotNull()).groupBy(key, "day").agg(
        F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total"))
    past = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "day", *[F.sum(c).over(past).alias(f"past_{c}") for c in ("n", "rated", "total")])
    today = Window.partitionBy(key, "day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    known = F.col(key).isNotNull()
    rows = rows.select("*", F.count(F.when(known, 1)).over(today).alias("n"), F.count(F.when(known, F.col("rating"))).over(today).alias("rated"),
                       F.sum(F.when(known, F.col("rating"))).over(today).alias("total"))
    n, rated, total = (F.coalesce(c, F.lit(0)) + F.coalesce(f"past_{c}", F.lit(0)) for c in ("n", "rated", "total"))
    return rows.join(days, [key, "day"], "left").select(
        *reviews.columns, n.alias(f"{name}_reviews"), F.when(rated > 0, total / rated).alias(f"{name}_mean_rating"))


def history_features(reviews: DataFrame) -> DataFrame:
    """Each review that has a time, with the history of its user and of its product."""
    known = reviews.where("timestamp IS NOT NULL").select("user_id", "asin", "parent_asin", "timestamp", "rating")
    return add_history(add_history(known, "user_id", "user"), "parent_asin", "product")
