"""Prepare and clean merged rows: completeness filters, calendar fields, defaults, text cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.numbers import parse_price
from reviewprep.functions.text import first_description, normalize_text
from reviewprep.functions.time import utc_month, utc_year
from reviewprep.schemas import (
    CLEANED_COLUMNS,
    CLEANED_TEXT_COLUMNS,
    PREPARED_COLUMNS,
    TEXT_DEFAULTS,
)


def require_timestamp(merged: DataFrame) -> DataFrame:
    """Rows with a review time; zero, negative and seconds-sized values are kept."""
    return merged.where(F.col("timestamp").isNotNull())


def require_asin_price(merged: DataFrame) -> DataFrame:
    """Rows with an asin and a price that parses as a plain number; the price text is kept."""
    return merged.where(F.col("asin").isNotNull() & parse_price("price").isNotNull())


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill only nulls of title, store, main_category and text with fixed defaults."""
    return df.fillna(TEXT_DEFAULTS)


def prepare_reviews(merged: DataFrame, title_fallback: bool = False) -> DataFrame:
    """Complete merged rows with year, month, first description and defaults.

    With ``title_fallback`` a missing title takes the first description instead of the
    'No title' default, so product information falls back to the description.
    """
    kept = require_asin_price(require_timestamp(merged))
    derived = kept.withColumns(
        {
            "year": utc_year("timestamp"),
            "month": utc_month("timestamp"),
            "description": first_description("description"),
        }
    )
    if title_fallback:
        derived = derived.withColumn("title", F.coalesce("title", "description"))
    return fill_defaults(derived).select(*PREPARED_COLUMNS)


def clean_text_columns(prepared: DataFrame) -> DataFrame:
    """Replace text, description, title, store and main_category by their normalized form."""
    return prepared.withColumns({c: normalize_text(c) for c in CLEANED_TEXT_COLUMNS})


def clean_reviews(prepared: DataFrame) -> DataFrame:
    """Cleaned rows with product_information (the cleaned title); title and description go."""
    cleaned = clean_text_columns(prepared).withColumn("product_information", F.col("title"))
    return cleaned.select(*CLEANED_COLUMNS)


def product_information(items: DataFrame, fallback: bool = False) -> DataFrame:
    """Per product row: the cleaned title, or 'no title' when it is missing; with ``fallback``
    the cleaned first description stands in for a missing title."""
    title = F.col("title")
    if fallback:
        text = F.coalesce(title, first_description("description"))
    else:
        text = F.coalesce(title, F.lit(TEXT_DEFAULTS["title"]))
    return items.select("parent_asin", normalize_text(text).alias("product_information"))
