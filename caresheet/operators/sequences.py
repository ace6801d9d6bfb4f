"""Per-key event sequences computed from one row per key and day.

Ordering a patient's plans by day is the heart of the plan report. A window
over all of a patient's rows would put every row of a very active key into
one task; these operators first reduce rows to one per (key, day), which is
bounded by the calendar whatever share of the table one key holds, run the
ordered windows over those day rows, and join the result back. Rows of the
same key and day are ordered among themselves by a window over (key, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_rows(df: DataFrame, key: str, day: str, tiebreak: str, value: str) -> DataFrame:
    """Add ``prev_<day>``, ``prev_<value>`` (the row just before in (day, tiebreak) order) and ``<day>_rank``.

    ``<day>_rank`` is the number of rows of the key on or before the row's day
    (rows of the same day share it). The first row of a day takes the last row
    of the previous day; later rows of the day take the row before them.
    Rows with a NULL day are dropped.
    """
    dated = df.where(F.col(day).isNotNull())
    within = Window.partitionBy(key, day).orderBy(tiebreak)
    rows = (dated.withColumn("_prev_same_day", F.lag(value).over(within))
            .withColumn("_first_of_day", F.row_number().over(within) == 1))
    # The day rows come from the rows already partitioned by (key, day), so they need no shuffle of their own.
    days = (rows.groupBy(key, day)
            .agg(F.count(F.lit(1)).alias("_day_rows"), F.max_by(F.col(value), F.col(tiebreak)).alias("_day_last")))
    by_day = Window.partitionBy(key).orderBy(day)
    days = (days.withColumn(f"{day}_rank", F.sum("_day_rows").over(by_day))
            .withColumn("_prev_day", F.lag(day).over(by_day))
            .withColumn("_prev_day_last", F.lag("_day_last").over(by_day))
            .select(key, day, f"{day}_rank", "_prev_day", "_prev_day_last"))
    first = F.col("_first_of_day")
    return (rows.join(days, [key, day])
            .withColumn(f"prev_{day}", F.when(first, F.col("_prev_day")).otherwise(F.col(day)))
            .withColumn(f"prev_{value}", F.when(first, F.col("_prev_day_last")).otherwise(F.col("_prev_same_day")))
            .drop("_prev_same_day", "_first_of_day", "_prev_day", "_prev_day_last"))


def next_later_day(df: DataFrame, key: str, day: str, name: str) -> DataFrame:
    """Add ``name``: the key's earliest ``day`` strictly after the row's own (NULL when none or NULL day)."""
    days = df.where(F.col(day).isNotNull()).select(key, day).distinct()
    days = days.withColumn(name, F.lead(day).over(Window.partitionBy(key).orderBy(day)))
    return df.join(days, [key, day], "left")


def earlier_days(df: DataFrame, key: str, day: str, aggs: dict[str, tuple]) -> DataFrame:
    """Add running aggregates over the key's rows on strictly earlier days.

    ``aggs`` maps an output name to ``(day_level_aggregate, running_function)``,
    e.g. ``{"prior_plans": (F.count(F.lit(1)), F.sum)}``: the first is
    computed per (key, day), the second accumulates it over earlier days.
    """
    days = df.where(F.col(day).isNotNull()).groupBy(key, day).agg(
        *[agg.alias(f"_d_{name}") for name, (agg, _) in aggs.items()])
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    for name, (_, running) in aggs.items():
        days = days.withColumn(name, running(f"_d_{name}").over(before))
    days = days.select(key, day, *aggs)
    return df.join(days, [key, day], "left")
