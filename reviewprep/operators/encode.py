"""Feature encoding: z-scores of price and rating count, category indicators, purchase flag.

Statistics are small aggregates (one row per part, or one row overall) joined back to the
rows; a one-row aggregate is broadcast, a per-part table is left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.numbers import encode_flag, parse_price
from reviewprep.schemas import CATEGORY_SUFFIXES, ENCODED_COLUMNS, FEATURE_COLUMNS, INDICATOR_COLUMNS

# Fitted statistics are broadcast only up to this many rows (one row per part, about 120
# bytes each, so about 24 MB); beyond it the rows are joined to them by a shuffle.
MAX_BROADCAST_STAT_ROWS = 200_000

_GLOBAL = "_all_rows"


def _stat_columns(x: Column, prefix: str) -> list[Column]:
    return [
        F.avg(x).alias(f"{prefix}_mean"),
        F.stddev_pop(x).alias(f"{prefix}_std"),
        F.min(x).alias(f"_{prefix}_min"),
        F.max(x).alias(f"_{prefix}_max"),
    ]


def fit_scaler(cleaned: DataFrame, by: str | None = "part_no") -> DataFrame:
    """Mean and population standard deviation of the parsed price and of rating_number, per
    ``by`` group (or over all rows when ``by`` is None). Nulls are ignored; repeats count.

    Also carries the row count and private min/max columns used to detect constant columns.
    """
    price = parse_price("price")
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        *_stat_columns(price, "price"),
        *_stat_columns(F.col("rating_number").cast("double"), "rating_number"),
    ]
    if by is None:
        return cleaned.agg(*aggs)
    return cleaned.groupBy(by).agg(*aggs)


def fit_scaler_bounded(cleaned: DataFrame, by: str | None = "part_no", max_groups: int | None = None) -> DataFrame:
    """``fit_scaler``, returned with a broadcast hint when it has at most
    ``MAX_BROADCAST_STAT_ROWS`` rows, so the rows keep their partitioning and are not shuffled
    by part just to meet a few statistics. The row count is known without a job when the
    caller knows how many groups there can be (``max_groups``, such as the parts of one
    batch); otherwise the statistics are materialized and counted."""
    if by is None or (max_groups is not None and max_groups <= MAX_BROADCAST_STAT_ROWS):
        return F.broadcast(fit_scaler(cleaned, by))
    stats = fit_scaler(cleaned, by).persist()
    if stats.count() <= MAX_BROADCAST_STAT_ROWS:
        return F.broadcast(stats)
    return stats


def scaler_table(stats: DataFrame, by: str | None = "part_no") -> DataFrame:
    """The public columns of a fitted scaler."""
    cols = ["rows", "price_mean", "price_std", "rating_number_mean", "rating_number_std"]
    return stats.select(*([by] if by else []), *cols)


def z_score(x: Column, mean: Column, std: Column, lo: Column | None = None, hi: Column | None = None) -> Column:
    """(x - mean) / std; a constant column (std 0, or min == max) gives 0; null x gives null."""
    constant = (std == 0) if lo is None else ((std == 0) | (lo == hi))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(constant, F.lit(0.0)).otherwise((x - mean) / std)


def _join_stats(df: DataFrame, stats: DataFrame, by: str | None) -> DataFrame:
    if by is None:
        # A one-row table: broadcasting it is bounded by construction.
        return df.withColumn(_GLOBAL, F.lit(0)).join(F.broadcast(stats.withColumn(_GLOBAL, F.lit(0))), _GLOBAL).drop(_GLOBAL)
    return df.join(stats, by, "left")


def standardize(df: DataFrame, stats: DataFrame, by: str | None = "part_no") -> DataFrame:
    """Add std_price and std_rating_number using fitted statistics (see ``fit_scaler``)."""
    joined = _join_stats(df, stats, by)
    return joined.withColumns(
        {
            "std_price": z_score(parse_price("price"), F.col("price_mean"), F.col("price_std"), F.col("_price_min"), F.col("_price_max")),
            "std_rating_number": z_score(
                F.col("rating_number").cast("double"),
                F.col("rating_number_mean"),
                F.col("rating_number_std"),
                F.col("_rating_number_min"),
                F.col("_rating_number_max"),
            ),
        }
    ).drop(*[c for c in stats.columns if c != by])


def saved_statistics(scaler_stats: DataFrame) -> DataFrame:
    """One-row table of saved price and rating_number statistics (other features ignored)."""
    pivoted = scaler_stats.where(F.col("feature").isin("price", "rating_number")).agg(
        *[
            F.max(F.when(F.col("feature") == f, F.col(stat))).alias(f"{f}_{name}")
            for f in ("price", "rating_number")
            for stat, name in (("mean", "mean"), ("std", "std"))
        ]
    )
    return pivoted


def standardize_saved(df: DataFrame, scaler_stats: DataFrame) -> DataFrame:
    """Add std_price and std_rating_number from previously saved statistics."""
    stats = saved_statistics(scaler_stats)
    joined = _join_stats(df, stats, None)
    return joined.withColumns(
        {
            "std_price": z_score(parse_price("price"), F.col("price_mean"), F.col("price_std")),
            "std_rating_number": z_score(
                F.col("rating_number").cast("double"), F.col("rating_number_mean"), F.col("rating_number_std")
            ),
        }
    ).drop(*stats.columns)


def category_value(suffix: str) -> str:
    """The cleaned category a serving indicator stands for ('_' read as a space)."""
    return suffix.replace("_", " ")


def one_hot(category: Column | str) -> list[Column]:
    """The 17 fixed indicator columns (0.0/1.0) of a cleaned category; unknown values give
    all zeros."""
    c = F.col(category) if isinstance(category, str) else category
    return [
        c.eqNullSafe(F.lit(category_value(s))).cast("double").alias(name)
        for s, name in zip(CATEGORY_SUFFIXES, INDICATOR_COLUMNS)
    ]


def encode_features(cleaned: DataFrame, stats: DataFrame | None = None, by: str | None = "part_no") -> DataFrame:
    """Encoded rows: z-scores (per part by default), 17 indicators and the purchase flag.

    ``stats`` may be given (global or saved statistics, one row); by default they are fitted
    per ``by`` group, so each part is standardized with its own statistics.
    """
    if stats is None:
        stats = fit_scaler_bounded(cleaned, by)
    scored = standardize(cleaned, stats, by)
    return scored.select(
        *[c for c in ENCODED_COLUMNS if c not in INDICATOR_COLUMNS and c != "verified_purchase"],
        *one_hot("main_category"),
        encode_flag("verified_purchase").alias("verified_purchase"),
    )


def assemble_features(encoded: DataFrame) -> DataFrame:
    """Feature rows in serving column order (after part_no); helpful_vote as int; no text."""
    return encoded.select(
        *[F.col(c).cast("int").alias(c) if c == "helpful_vote" else F.col(c) for c in FEATURE_COLUMNS]
    )


def fit_vocabulary(cleaned: DataFrame) -> DataFrame:
    """Distinct cleaned categories seen in each part."""
    return cleaned.select("part_no", "main_category").distinct()


def fitted_column_name(value: str) -> str:
    return "main_category_" + value.replace(" ", "_")


def one_hot_fitted(cleaned: DataFrame) -> DataFrame:
    """Encode with a vocabulary fitted per part: one indicator per category value seen in any
    part, 1.0/0.0 in parts that saw the value and null in parts that did not.

    Only the distinct category names are gathered (to name the columns), never data rows; the
    per-part vocabularies travel as small arrays joined on part_no.
    """
    vocab = fit_vocabulary(cleaned)
    values = [r[0] for r in vocab.select("main_category").distinct().orderBy("main_category").collect()]
    seen = vocab.groupBy("part_no").agg(F.collect_set("main_category").alias("_seen"))
    joined = cleaned.join(seen, "part_no", "left")
    indicators = [
        F.when(F.array_contains("_seen", v), F.col("main_category").eqNullSafe(F.lit(v)).cast("double")).alias(fitted_column_name(v))
        for v in values
        if v is not None
    ]
    return joined.select(*[c for c in cleaned.columns], *indicators)


def encode_features_fitted(cleaned: DataFrame) -> DataFrame:
    """Per-part statistics, per-part fitted indicators and the purchase flag."""
    stats = fit_scaler_bounded(cleaned, "part_no")
    fitted = one_hot_fitted(standardize(cleaned, stats, "part_no"))
    indicator_cols = [c for c in fitted.columns if c.startswith("main_category_")]
    base = [c for c in ENCODED_COLUMNS if c not in INDICATOR_COLUMNS and c != "verified_purchase"]
    return fitted.select(*base, *indicator_cols, encode_flag("verified_purchase").alias("verified_purchase"))


def conform_features(features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fit feature rows of any indicator layout to the 29 serving columns by name: a missing
    indicator is 0.0, an indicator outside the fixed 17 is dropped, types are cast. Columns
    named in ``keep`` (such as part_no) are carried in front."""
    from reviewprep.schemas import SERVING_FEATURE_SCHEMA

    present = set(features.columns)
    cols = []
    for field in SERVING_FEATURE_SCHEMA.fields:
        if field.name in INDICATOR_COLUMNS:
            src = F.coalesce(F.col(field.name), F.lit(0.0)) if field.name in present else F.lit(0.0)
        else:
            src = F.col(field.name)
        cols.append(src.cast(field.dataType).alias(field.name))
    return features.select(*keep, *cols)
