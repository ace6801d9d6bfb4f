"""Numeric casts used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_to_bigint(col: Column | str) -> Column:
    """A decimal amount as a whole number, halves rounded away from zero (2.50 -> 3, -2.50 -> -3).

    A plain cast would truncate; ``round`` on a decimal rounds half up, i.e.
    away from zero.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 0).cast("long")


def digits_to_bigint(col: Column | str) -> Column:
    """Text that is an optional '+' followed by ASCII digits, as a bigint; anything else NULL.

    Phones such as '+919876543210' keep their digits, '98765 43210' is not a
    number, and values beyond the bigint range become NULL instead of failing.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, r"^\+", "")
    return F.when(c.rlike(r"^\+?[0-9]+\z"), digits.try_cast("long"))
