"""Review times: epoch milliseconds to whole-second timestamps and UTC calendar fields.

Milliseconds become seconds by division truncated toward zero (so -500 ms is second 0). The
calendar fields come from the UTC day number, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewprep.functions.text import _col

SECONDS_PER_DAY = 86400


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds of an epoch-millisecond value, truncated toward zero."""
    return F.call_function("div", _col(c).cast("long"), F.lit(1000))


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated to whole seconds."""
    return F.timestamp_seconds(epoch_seconds(c))


def _utc_date(c: Column | str) -> Column:
    days = F.floor(epoch_seconds(c) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_year(c: Column | str) -> Column:
    """UTC calendar year of an epoch-millisecond review time."""
    return F.year(_utc_date(c))


def utc_month(c: Column | str) -> Column:
    """UTC calendar month (1 to 12) of an epoch-millisecond review time."""
    return F.month(_utc_date(c))
