"""Predict ratings from the served review features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.schemas import INDICATOR_COLUMNS

NUMBERS = ["average_rating", "helpful_vote", "std_price", "std_rating_number", "verified_purchase", "month"]
NAMES = ["store", "parent_asin"]

# Names are hashed into this many features, so values that were never seen in training have a
# place too, and the model keeps its size however many stores and products there are.
HASHED_FEATURES = 1 << 12

# The penalty halves the weight of a name that this share of the training rows has. Rarer names
# count for less, so that a few chance ratings do not mislead.
PENALTY = 0.01


def prepared_features(features: DataFrame) -> DataFrame:
    """The model's inputs without gaps: a missing number is 0 and is marked, votes are on a log
    scale, and far outliers count as ten deviations."""
    known = {c: F.when(F.isnan(F.col(c).cast("double")), None).otherwise(F.col(c).cast("double")) for c in NUMBERS}
    known["helpful_vote"] = F.log1p(F.greatest(known["helpful_vote"], F.lit(0.0)))
    bounded = {c: F.coalesce(F.greatest(F.least(x, F.lit(12.0)), F.lit(-10.0)), F.lit(0.0)) for c, x in known.items()}
    return features.withColumns(
        {f"in_{c}": x for c, x in bounded.items()} | {f"no_{c}": x.isNull().cast("double") for c, x in known.items()}
        | {c: F.coalesce(c, F.lit(0.0)) for c in INDICATOR_COLUMNS} | {f"of_{c}": F.coalesce(c, F.lit("")) for c in NAMES})


def predict_ratings(features: DataFrame, first_year: int = 2021) -> DataFrame:
    """Learn ratings from the reviews before ``first_year`` and predict those of the others:
    user_id, asin, rating as it is and prediction (1 to 5).

    A ridge regression on numbers, categories and hashed names. Ratings of the predicted rows are
    never read. Without any rated earlier review, every prediction is the middle of the scale.
    """
    rows = prepared_features(features)
    known = rows.where((F.col("year") < first_year) & F.col("rating").isNotNull() & ~F.isnan("rating"))
    later = rows.where(F.col("year") >= first_year)
    if known.isEmpty():
        return later.select("user_id", "asin", "rating", F.lit(3.0).alias("prediction"))
    numbers = [f"{kind}_{c}" for kind in ("in", "no") for c in NUMBERS]
    model = Pipeline(stages=[
        FeatureHasher(inputCols=[f"of_{c}" for c in NAMES], outputCol="names", numFeatures=HASHED_FEATURES),
        VectorAssembler(inputCols=[*numbers, *INDICATOR_COLUMNS, "names"], outputCol="inputs"),
        LinearRegression(featuresCol="inputs", labelCol="rating", predictionCol="raw", regParam=PENALTY,
                         standardization=False, solver="l-bfgs", maxIter=50),
    ]).fit(known)
    bounded = F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.col("raw")))
    return model.transform(later).select("user_id", "asin", "rating", bounded.alias("prediction"))
