"""Split encoded rows into the product text, review text and feature datasets of each part."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewprep.schemas import FEATURE_COLUMNS


def distinct_review_text(encoded: DataFrame, *also: str) -> DataFrame:
    """Distinct (part_no, user_id, asin, text), and the columns ``also``."""
    return encoded.select("part_no", "user_id", "asin", "text", *also).distinct()


def distinct_product_text(encoded: DataFrame, *also: str) -> DataFrame:
    """Distinct (part_no, asin, product_information), and the columns ``also``."""
    return encoded.select("part_no", "asin", "product_information", *also).distinct()


def distinct_features(encoded: DataFrame, *also: str) -> DataFrame:
    """Distinct encoded rows of each part without the two text columns, and the columns ``also``."""
    return encoded.select(*FEATURE_COLUMNS, *also).distinct()


def count_null_cells(features: DataFrame, by: str = "part_no") -> DataFrame:
    """Per ``by`` group, the number of null or NaN cells over all other columns."""
    cells = []
    for field in features.schema.fields:
        if field.name == by:
            continue
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        cells.append(missing.cast("long"))
    per_row = reduce(lambda a, b: a + b, cells) if cells else F.lit(0).cast("long")
    return features.groupBy(by).agg(F.sum(per_row).cast("long").alias("null_cells"))
