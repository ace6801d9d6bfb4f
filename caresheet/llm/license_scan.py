"""Find licence notices in texts by MinHash over overlapping windows, with DataFrame functions only.

For every template length, a text is cut into windows a quarter longer that overlap so
far that each notice lies whole in one. A window and its notice then share three quarters
of their shingles, and the lowest values under five orders of the shingles all differ in
1 of 1,000 cases only. Windows that agree with a template are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.llm.storage import table

SHINGLE_WORDS = 5
WORD = r"[^\x20\x09-\x0D]+"
BANDS = 5
#: Notices to look for: name and wording.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
)


def _next(name: str, at: Column, count: int) -> list[Column]:
    """``count`` elements of an array from place ``at`` (from 1) on. (``slice`` would copy the whole array first.)"""
    return [F.get(name, at + (step - 1)) for step in range(count)]


def with_shingle_codes(rows: DataFrame, *kept: str) -> DataFrame:
    """Columns ``kept`` and ``codes``: all five-word runs of a text in order, in lower case. Shorter texts are left out."""
    # Each explode of one array keeps Spark from computing that array again for every element that is read below.
    words = rows.select(*kept, F.explode(F.array(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("words"))
    codes = F.transform(F.sequence(F.lit(1), F.size("words") - (SHINGLE_WORDS - 1)),
                        lambda at: F.xxhash64(*_next("words", at, SHINGLE_WORDS)))
    return words.where(F.size("words") >= SHINGLE_WORDS).select(*kept, F.explode(F.array(codes)).alias("codes"))


def _corner(band: int) -> int:
    """A band orders codes by their distance from this corner of the number range."""
    return (band * 0x9E3779B97F4A7C15) % (1 << 64) - (1 << 63)


def _windows(rows: list, length: int, kind: int) -> Column:
    """Windows (``kind``, ``at``, ``held``) of ``codes`` that agree with one of the templates of ``length`` in a band."""
    window = -(-5 * length // 4) if length > 1 else 1

    def agrees(at: Column) -> Column:
        # With one shingle to a window, every order gives the same answer.
        tests = []
        for corner in map(_corner, range(BANDS if window > 1 else 1)):
            codes = [code.bitwiseXOR(F.lit(corner)) for code in _next("codes", at, window)]
            tests.append((F.least(*codes) if window > 1 else codes[0]).isin(
                [min(code ^ corner for code in row["codes"]) for row in rows]))
        return reduce(or_, tests)

    starts = F.filter(F.sequence(F.lit(1), F.size("codes"), F.lit(window - length + 1)), agrees)
    return F.transform(starts, lambda at: F.struct(F.lit(kind).alias("kind"), at.alias("at"), F.array(*_next("codes", at, window)).alias("held")))


def scan_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least_share: float = 0.8) -> DataFrame:
    """``doc_id``, ``notice``, ``places``, ``first_word`` and ``share`` for each notice found in a document.

    A notice is found where a window holds at least ``least_share`` of its five-word
    shingles; ``share`` is the highest share, ``first_word`` about where the first such
    window begins, and ``places`` their number. Notices of fewer than five words and NULL or short texts match
    nothing; an empty table gives an empty result. Rows that repeat a ``doc_id`` count as
    one document. ``notices`` is a list in memory, so it is small enough to be part of the plan.
    """
    spark = docs.sparkSession
    templates = with_shingle_codes(spark.createDataFrame(list(notices), "notice string, text string"), "notice")
    templates = templates.withColumn("codes", F.array_distinct("codes"))
    lengths: dict[int, list] = {}
    for row in templates.collect():
        lengths.setdefault(len(row["codes"]), []).append(row)

    found = [_windows(rows, length, i) for i, (length, rows) in enumerate(sorted(lengths.items()))]
    if not found:
        kind = docs.schema["doc_id"].dataType.simpleString()
        return spark.createDataFrame([], f"doc_id {kind}, notice string, places long, first_word int, share double")
    shares = F.lit(None)
    for i, (length, rows) in enumerate(sorted(lengths.items())):
        shares = F.when(F.col("kind") == i, F.array(*[F.struct(
            F.lit(row["notice"]).alias("notice"),
            (F.size(F.array_intersect("held", F.array(*map(F.lit, row["codes"])))) / length).alias("share"))
            for row in rows])).otherwise(shares)
    scanned = with_shingle_codes(docs, "doc_id")
    windows = F.concat(*found)
    return (scanned.select("doc_id", F.explode(F.array(windows)).alias("windows"))
            .select("doc_id", F.inline("windows")).select("doc_id", "at", F.inline(shares))
            .where(F.col("share") >= least_share).groupBy("doc_id", "notice")
            .agg(F.count("*").alias("places"), (F.min("at") - 1).alias("first_word"), F.max("share").alias("share")))


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice that a document contains."""
    return scan_notices(table(spark, sf_dir, "documents"))
