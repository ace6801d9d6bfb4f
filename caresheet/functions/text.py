"""Text predicates and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Leading or trailing white space in the Unicode sense (tabs, newlines, no-break spaces, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def real_patient_name(col: Column | str, marker: str = "test") -> Column:
    """TRUE for a non-NULL name that, lower-cased, neither starts nor ends with ``marker``.

    Test bookings are named like 'Test Ravi' or 'Ravi TEST'; 'Contest Ravi' is
    kept, and a NULL name is never a real patient.
    """
    low = F.lower(_c(col))
    return _c(col).isNotNull() & ~low.startswith(marker) & ~low.endswith(marker)


def non_blank(col: Column | str) -> Column:
    """Non-NULL and not the empty string; white space counts as a value."""
    c = _c(col)
    return c.isNotNull() & (c != F.lit(""))


def folded(col: Column | str) -> Column:
    """Lower case, with NULL read as ''."""
    return F.lower(F.coalesce(_c(col), F.lit("")))


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def sheet_key(col: Column | str) -> Column:
    """A spreadsheet id as a lookup key: stripped text, NULL read as ''."""
    return strip_unicode(F.coalesce(_c(col), F.lit("")))


def ten_digit_phone(col: Column | str) -> Column:
    """A phone number reduced to ten digits, or NULL when it cannot be.

    Every character that is not an ASCII digit is dropped; a 12-digit result
    starting '91' loses the country code and an 11-digit result starting '0'
    loses the trunk zero. The result must be ten digits starting 6, 7, 8 or 9.
    """
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    local = (F.when((F.length(digits) == 12) & digits.startswith("91"), F.substring(digits, 3, 10))
             .when((F.length(digits) == 11) & digits.startswith("0"), F.substring(digits, 2, 10))
             .otherwise(digits))
    return F.when(local.rlike(r"^[6-9][0-9]{9}$"), local)


def trimmed_int(col: Column | str) -> Column:
    """Stripped text read as an integer; NULL when it is not one."""
    s = strip_unicode(_c(col))
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("int"))
