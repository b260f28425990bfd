"""Numeric parsing and flag encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewprep.functions.text import _col, strip_white_space

# A plain numeral: optional sign, then digits with an optional fraction, or a bare fraction.
PLAIN_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"


def parse_price(c: Column | str) -> Column:
    """Price text to double. Only a plain numeral (after trimming white space) parses;
    currency signs, words, ranges, thousands separators, NaN, Infinity, exponents and empty
    text give null."""
    trimmed = strip_white_space(c)
    return F.when(trimmed.rlike(PLAIN_NUMERAL), trimmed.try_cast("double"))


def encode_flag(c: Column | str) -> Column:
    """1 when the value prints as 'true' in any letter case, else 0 (null included)."""
    return F.when(F.lower(_col(c).cast("string")) == "true", F.lit(1)).otherwise(F.lit(0))
