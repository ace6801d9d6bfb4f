"""``DataFrame -> DataFrame`` building blocks shared by the reports.

Each operator is written so that Spark can reduce data before it shuffles:
lookups are aggregated to one row per key on the map side, "keep one row per
group" becomes a partial top-1 before the exchange, and exclusions are anti
joins rather than outer joins filtered on NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exclude_matching(df: DataFrame, other: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``df`` whose ``left_key`` equals no non-NULL ``right_key`` of ``other``.

    The key set is reduced to distinct values first, so repeated exclusion
    records never multiply work, and the anti join keeps ``df`` rows whole.
    """
    keys = (other.select(F.col(right_key).alias("_excluded_key"))
            .where(F.col("_excluded_key").isNotNull()).distinct())
    return df.join(keys, df[left_key] == keys["_excluded_key"], "left_anti")


def keep_one_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` group: the first under ``order`` (NULL keys form one group).

    Planned as a window top-1, which Spark runs as a partial group limit before
    the shuffle, so a hot group is cut down on every map task first.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank_in_group", F.row_number().over(w))
            .where(F.col("_rank_in_group") == 1).drop("_rank_in_group"))


def key_flag(df: DataFrame, key: str, flag: str, condition: Column | None = None) -> DataFrame:
    """Distinct ``key`` values (optionally of rows meeting ``condition``) with ``flag`` = TRUE."""
    rows = df if condition is None else df.where(condition)
    return rows.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def count_per_key(df: DataFrame, key: str, out_key: str, name: str,
                  condition: Column | None = None) -> DataFrame:
    """Number of rows per non-NULL ``key`` (optionally only rows meeting ``condition``)."""
    rows = df if condition is None else df.where(condition)
    return (rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(out_key))
            .agg(F.count(F.lit(1)).alias(name)))


def join_counted_facts(df: DataFrame, facts: DataFrame, key: str, rows: str, busiest: int = 1000) -> DataFrame:
    """Inner join of ``df`` with one row of ``facts`` per ``key``, where a key may hold a large share of ``df``.

    ``rows`` names the column of ``facts`` with the number of rows that the key has in ``df``. The
    facts of the ``busiest`` keys, never more, are broadcast, so their rows stay where they are; all other rows
    take an ordinary join.
    """
    busy = F.broadcast(facts.orderBy(F.desc(rows), key).limit(busiest))
    return df.join(busy, key).unionByName(df.join(busy.select(key), key, "left_anti").join(facts, key))


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Each row repeated ``times`` times (at least once when ``times`` is NULL or below 1).

    Used to reproduce the fan-out of a one-to-many join after joining only a
    per-key count, so the repeated rows are made where they are needed instead
    of being shuffled.
    """
    n = F.greatest(F.coalesce(times, F.lit(0)), F.lit(1))
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), n))).drop("_copy")
