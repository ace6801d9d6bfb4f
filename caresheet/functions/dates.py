"""Report-window arithmetic.

Report dates are driver-side literals, so every window bound below is a
constant by the time Catalyst sees it and the filters reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(as_of: dt.date, months_back: int) -> dt.date:
    """First day of the month ``months_back`` months before the month of ``as_of``."""
    index = as_of.year * 12 + (as_of.month - 1) - months_back
    return dt.date(index // 12, index % 12 + 1, 1)


def day_window(col: Column | str, as_of: dt.date, months_back: int) -> Column:
    """``start(months_back) <= col <= as_of`` for a date column: whole months plus month to date."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(month_start(as_of, months_back)), F.lit(as_of))


def timestamp_day_window(col: Column | str, as_of: dt.date, months_back: int) -> Column:
    """The same window for a timestamp column, compared on the day part.

    Written as a half-open timestamp range so that Parquet row groups outside
    the window are skipped by their min/max statistics.
    """
    c = F.col(col) if isinstance(col, str) else col
    start = F.lit(month_start(as_of, months_back)).cast("timestamp_ntz")
    end = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
    return (c >= start) & (c < end)


def month_of(col: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def day_of(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date")


def text_day(col: Column | str) -> Column:
    """Day that text holds, as 'YYYY-MM-DD' (optionally followed by a time) or 'DD-MM-YYYY'; NULL for other text."""
    c = F.col(col) if isinstance(col, str) else col
    iso = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?\z")
    day_first = c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z")
    return (F.when(iso, F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
            .when(day_first, F.try_to_date(c, "dd-MM-yyyy")))
