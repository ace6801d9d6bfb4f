"""Spreadsheet cell formatting.

The published reports are read by people in a spreadsheet. These expressions
turn typed report columns into the cells the clinic expects, as plain column
expressions evaluated inside Spark's generated code (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, FloatType,
                               IntegralType, StructType, TimestampNTZType, TimestampType)

from caresheet.functions.text import strip_unicode

#: Whole-cell texts that a spreadsheet export treats as missing values.
MISSING_TEXT = ("nan", "None", "NaT", "inf", "-inf")

#: The smaller set blanked in the all-text export; there 'inf' and '-inf' stay.
MISSING_TEXT_PLAIN = ("nan", "None", "NaT")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_first(col: Column | str) -> Column:
    """A date as 'DD-MM-YYYY' text; '' when NULL."""
    return F.coalesce(F.date_format(_c(col), "dd-MM-yyyy"), F.lit(""))


def protected_digits(col: Column | str) -> Column:
    """An integer as text prefixed with an apostrophe, so a spreadsheet keeps it as text; '' when NULL."""
    c = _c(col)
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.lit("'"), c.cast("string")))


def protected_text(col: Column | str) -> Column:
    """Text prefixed with an apostrophe, so a spreadsheet keeps digits as text; '' when missing."""
    c = _c(col)
    return F.when(c.isNull() | c.isin("", "nan", "None"), F.lit("")).otherwise(F.concat(F.lit("'"), c))


def text_number(col: Column | str) -> Column:
    """The whole number that text holds between white space, of up to 18 digits; NULL when it is none."""
    digits = strip_unicode(col)
    return F.when(digits.rlike(r"^[0-9]{1,18}\z"), digits.try_cast("long"))


def blank_missing(col: Column | str, missing: tuple[str, ...] = MISSING_TEXT) -> Column:
    """Text with NULL and the whole-cell missing markers turned into ''; other text unchanged."""
    c = _c(col).cast("string")
    return F.when(c.isNull() | c.isin(*missing), F.lit("")).otherwise(c)


def flag_digit(col: Column | str) -> Column:
    """TRUE -> 1, FALSE -> 0, NULL stays NULL."""
    return _c(col).cast("int")


def finite_or_null(col: Column | str) -> Column:
    """A floating value with NaN and both infinities replaced by NULL."""
    c = _c(col)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def as_text_cell(col: Column | str, dtype) -> Column:
    """Any typed value as text: ISO dates, plain integer digits, '' for NULL and missing markers."""
    c = _c(col)
    if isinstance(dtype, (FloatType, DoubleType)):
        c = finite_or_null(c)
    return blank_missing(c.cast("string"), MISSING_TEXT_PLAIN)


def typed_cell(col: Column | str, dtype) -> Column:
    """A value as a typed spreadsheet cell.

    Integers stay integers, booleans become 1 and 0, floats lose NaN and
    infinities, dates and everything else become text with missing values
    blanked. NULL numbers stay NULL and are written as empty cells.
    """
    c = _c(col)
    if isinstance(dtype, BooleanType):
        return flag_digit(c)
    if isinstance(dtype, IntegralType):
        return c
    if isinstance(dtype, (FloatType, DoubleType)):
        return finite_or_null(c)
    if isinstance(dtype, DecimalType):
        return c
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return blank_missing(c.cast("string"))
    return blank_missing(c)


def all_text(schema: StructType) -> list[Column]:
    """One text cell per column of ``schema``, in order."""
    return [as_text_cell(f.name, f.dataType).alias(f.name) for f in schema.fields]
