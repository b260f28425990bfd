"""Column -> Column helpers. All run inside the JVM except the JSON line helpers, which use
Python's JSON scanner, and the placeholder vector: these are Arrow-batched pandas UDFs."""

from reviewprep.functions.numbers import encode_flag, parse_price
from reviewprep.functions.text import (
    first_description,
    normalize_category,
    normalize_text,
    strip_white_space,
)
from reviewprep.functions.time import epoch_ms_to_timestamp, utc_month, utc_year
from reviewprep.functions.vectors import placeholder_vector, vector_literal

__all__ = [
    "encode_flag",
    "epoch_ms_to_timestamp",
    "first_description",
    "normalize_category",
    "normalize_text",
    "parse_price",
    "placeholder_vector",
    "strip_white_space",
    "utc_month",
    "utc_year",
    "vector_literal",
]
