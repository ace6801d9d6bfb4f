"""Mix sources of text to target weights by Sainte-Laguë apportionment, with DataFrame functions only.

Documents fall into shards of similar size. Within a shard, blocks of equally many
words go to the sources with the highest quotients ``target / (2 * blocks + 1)``,
which gives each source a whole number of blocks as near to its target as can be.
The documents of a source are laid end to end in a seeded order, and its quota is
read from there, starting at a seeded place and going round as often as needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresheet.llm.storage import table

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
MOST_REPEATS = 3


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weight: Column) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for one row per source with its ``source_size``.

    The sum of all sizes is shared by ``weight``. A target stops at ``MOST_REPEATS``
    times its source's size, and what is above goes to the other sources by weight.
    ``weight`` may use ``rank``, a source's place by code point (from 0, NULL last).
    The windows below see one row per source, never documents.
    """
    everything = Window.partitionBy()
    ranked = (sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", weight.cast("double")).withColumn("most", F.lit(MOST_REPEATS) * F.col("source_size")))
    # In order of size per weight, sources stop at their limit until one has room at the level reached.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / rest
    return (ranked.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("most") > F.col("level") * F.col("weight"),
                                              F.struct(F.col("most") / F.col("weight"), "rank", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
                    .cast("double").alias("target")))


def block_quotas(parts: DataFrame, block_words: int) -> DataFrame:
    """Sainte-Laguë within each ``shard``: ``parts`` with the number of ``blocks`` for each source's ``share``.

    The divisor that fills a shard's seats differs from the average by at most half a
    seat per source. So all but a few seats of each source are certain, and only those
    few compete by their quotients.
    """
    shard = Window.partitionBy("shard")
    seats = F.round(F.sum("share").over(shard) / block_words)
    average = F.col("share") / F.greatest(F.sum("share").over(shard), F.lit(1e-9))
    half = F.count("*").over(shard) / 2
    contested = (parts.withColumn("certain", F.greatest(F.floor(average * (seats - half) - 0.5), F.lit(0)))
                 .withColumn("possible", F.ceil(average * (seats + half) + 1.5)).withColumn("seats", seats)
                 .withColumn("open", F.col("seats") - F.sum("certain").over(shard))
                 .withColumn("seat", F.explode(F.sequence("certain", "possible"))))
    turn = F.row_number().over(shard.orderBy((F.col("share") / (2 * F.col("seat") + 1)).desc(),
                                             F.col("source").asc_nulls_last(), "seat"))
    return (contested.withColumn("won", (turn <= F.col("open")).cast("long")).groupBy(*parts.columns, "certain")
            .agg(F.sum("won").alias("won")).withColumn("blocks", F.col("certain") + F.col("won")).drop("certain", "won"))


def mix_sources(docs: DataFrame, weight: Column, seed: int = 1, block_words: int = 16,
                shard_words: int = 1 << 18) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``taken`` counts the words that the mix takes from a document, repeats included;
    it is at most ``MOST_REPEATS`` times its size. Texts that are NULL or without words
    have size 0 and give nothing. Documents without a source form a source of their own.
    The same rows and ``seed`` give the same mix. Columns of ``docs`` that have the name
    of a new column are replaced; an empty table gives an empty result.
    """
    sized = docs.withColumn("size", word_count("text"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    shards = -(-total // shard_words) or 1
    sized = sized.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)))
    parts = sized.groupBy("shard", "source").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weight)
    parts = (parts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("share", F.col("target") * F.col("part_size") / F.greatest("source_size", F.lit(1))))
    quotas = block_quotas(parts, block_words).select(
        F.col("shard").alias("in_shard"), F.col("source").alias("of"), "source_size", "target", "part_size",
        F.least(F.col("blocks") * block_words, MOST_REPEATS * F.col("part_size")).alias("quota"))

    order = Window.partitionBy("shard", "source").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    rows = order.rowsBetween(Window.unboundedPreceding, 0)
    part = F.greatest("part_size", F.lit(1))
    # Whole rounds through the source's words, then a last one that stops part of the way.
    rest = F.col("quota") % part
    first = F.pmod(F.xxhash64("shard", "source", F.lit(seed + 2)), part)
    end, begin = F.col("end"), F.col("end") - F.col("size")
    taken = (F.floor(F.col("quota") / part) * F.col("size")
             + F.greatest(F.least(end, first + rest) - F.greatest(begin, first), F.lit(0))
             + F.greatest(F.least(end, first + rest - part) - begin, F.lit(0)))
    mixed = (sized.drop("source_size", "target", "taken", "end").withColumn("end", F.sum("size").over(rows))
             .join(quotas, (F.col("shard") == F.col("in_shard")) & F.col("source").eqNullSafe(F.col("of")))
             .withColumn("taken", taken.cast("long")))
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    return mixed.select(*kept, "size", "source_size", "target", "taken")


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The training texts of a mix: each document as often as it is taken, the last time up to where its words stop."""
    whole = F.floor(F.col("taken") / F.greatest("size", F.lit(1)))
    rest = (F.col("taken") - whole * F.col("size")).cast("int")
    words = F.array_join(F.slice(F.split(F.ltrim(F.regexp_replace("text", WHITE_SPACE, " ")), " "), 1, rest), " ")
    copies = F.filter(F.concat(F.array_repeat(F.lit(True), whole.cast("int")), F.array(F.lit(False))),
                      lambda is_whole: is_whole | (rest > 0))
    return (mixed.where("taken > 0").withColumn("is_whole", F.explode(copies))
            .withColumn("text", F.when(F.col("is_whole"), F.col("text")).otherwise(words)).drop("is_whole"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return (mix_sources(docs, F.col("rank") % 3 + 1)
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
