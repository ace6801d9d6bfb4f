"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs to it.

Whoever holds the root digest can check any single row with about one digest per
doubling of the table, without the other rows. Rows form one tree per group (for
example per language), so that a group can be checked or replaced by itself; the
groups' digests form the tree on top.

Trees are worked on in blocks of at most 4,096 neighbouring digests.
A first pass reduces each block to its top digest, and again the blocks of these,
until one digest is left. On the way back, the digests of each block meet the
proof of its top in a cogroup, where their own proofs are completed and folded.
No task sees more than one block and no text is shuffled, only digests.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caresheet.llm.storage import landed

#: Levels of a tree that one task reduces at a time: 4,096 digests.
BLOCK_LEVELS = 12

_NODE = "tree long, place long, size long, key string, leaf string, received string"
_PROVEN = ("tree long, place long, key string, leaf string, subroot string, root string, proof string, sides string, "
           "folded string")


def row_digest(values: list[Column | str]) -> Column:
    """SHA-256 of a row's values: the length in bytes, a colon and the value of each, or a dash for NULL."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def fold(digest: str, proof: str, sides: str) -> str:
    """The root that a digest leads to: joined level by level with the proof's digests, left or right of it."""
    at = 0
    for side in sides:
        if side == "-":
            digest = _digest(digest)
            continue
        other = proof[at:at + 64]
        at += 64
        digest = _digest(other + digest if side == "L" else digest + other)
    return digest


def _floors(digests: list[str], size: int, levels: int) -> list[list[str]]:
    """A block's digests, level by level up to its top, in a tree of ``size`` digests."""
    floors = [digests]
    for _ in range(min(levels, (size - 1).bit_length())):
        below = floors[-1]
        floors.append([_digest("".join(below[at:at + 2])) for at in range(0, len(below), 2)])
    return floors


def _block_top(nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    tree, place, size = (int(nodes[name].iloc[0]) for name in ("tree", "place", "size"))
    top = _floors(nodes["leaf"].tolist(), size, levels)[-1][0]
    return pd.DataFrame({"tree": [tree], "place": [place >> levels], "size": [-(-size >> levels)],
                         "key": [""], "leaf": [top], "received": [top]})


def _finish_block(nodes: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Proofs of a block's digests up to the root, given the proof of the block's top."""
    nodes = nodes.sort_values("place")
    top = outer.iloc[0]
    floors = _floors(nodes["leaf"].tolist(), int(nodes["size"].iloc[0]), levels)
    proofs, sides = [], []
    for at in range(len(nodes)):
        others, turns = [], []
        for floor in floors[:-1]:
            if at ^ 1 < len(floor):
                others.append(floor[at ^ 1])
                turns.append("L" if at & 1 else "R")
            else:
                turns.append("-")
            at >>= 1
        proofs.append("".join(others) + top["proof"])
        sides.append("".join(turns) + top["sides"])
    return pd.DataFrame({
        "tree": nodes["tree"], "place": nodes["place"], "key": nodes["key"], "leaf": nodes["leaf"],
        "subroot": top["subroot"], "root": top["root"], "proof": proofs, "sides": sides,
        "folded": [fold(*row) for row in zip(nodes["received"], proofs, sides)]})


def _placed(rows: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """Rows with their ``place`` in the order of their group, from 0, and the group's ``size``.

    Rows are dealt and sorted by range, so a large group spreads over many tasks;
    each task's number of rows then moves the places of the tasks after it.
    """
    ranked = landed(rows.repartitionByRange(*within, *order).sortWithinPartitions(*within, *order)
                    .withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", 33).alias("part")
    runs = ranked.groupBy(*within, part).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    # One row per group and task that holds some of it.
    group = Window.partitionBy(*within)
    before = F.sum("rows").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(*within, "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("rows").over(group).alias("size"))
    return (ranked.withColumn("part", part).join(runs, [*within, "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The given digests, the tops of their blocks, the tops of the blocks of these, up to one digest per tree."""
    tiers = [nodes]
    while len(tiers) == 1 or (tiers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        tiers.append(landed(tiers[-1].groupBy("tree", F.shiftright("place", levels).alias("block"))
                            .applyInPandas(lambda block: _block_top(block, levels), _NODE), "tops"))
    return tiers


def _proven(tiers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Proofs of the lowest tier's digests, given the proofs of the highest tier's."""
    for nodes in reversed(tiers[:-1]):
        blocks = nodes.groupBy("tree", F.shiftright("place", levels).alias("block"))
        tops = blocks.cogroup(tops.groupBy("tree", "place")).applyInPandas(
            lambda block, outer: _finish_block(block, outer, levels), _PROVEN)
    return tops


def manifest(rows: DataFrame, fields: list[str], order: str, group: str, received: dict[str, str] | None = None,
             block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Leaf digest, group digest, root digest and proof of every row, and the root to which a received copy leads.

    ``fields`` are hashed in this order. Within each value of ``group`` rows stand
    by ``order``, NULL first; groups stand by value, NULL first. ``received`` names,
    for some fields, the column that holds the value as a copy of the data has it:
    where ``folded`` differs from ``root``, the copy's row was changed. A task works
    on up to ``2**block_levels`` digests, which changes no result.

    Returns ``key`` (the row's ``order`` value), ``leaf``, ``subroot``, ``root``,
    ``proof`` (the digests to join, 64 characters each, from the leaf up), ``sides``
    (per level L or R, where that digest stands, or - for none) and ``folded``. Every
    row is returned, repeated ones included; rows with equal ``order`` stand by their
    digest. Texts of any length count whole, an empty text differs from NULL, an
    empty table gives no rows, and columns that are not named here are not read.
    """
    copies = received or {}
    unchanged = F.lit(True)
    for field, column in copies.items():
        unchanged &= F.col(field).eqNullSafe(F.col(column))
    leaf = row_digest(fields)
    leaves = landed(rows.select(
        F.col(group).alias("group"), F.col(order).alias("order"), leaf.alias("leaf"),
        F.when(unchanged, leaf).otherwise(row_digest([copies.get(field, field) for field in fields])).alias("received"),
    ), "leaves")
    trees = _placed(leaves.select("group").distinct(), [], ["group"])
    numbers = trees.select(F.col("group").alias("named"), F.col("place").alias("tree"))
    nodes = _placed(leaves.join(numbers, F.col("group").eqNullSafe(F.col("named"))).drop("group", "named"),
                    ["tree"], ["order", "leaf"]).withColumn("key", F.col("order").cast("string"))
    tiers = _tiers(nodes, block_levels)

    subroots = tiers[-1].withColumn("place", F.col("tree")).withColumn("tree", F.lit(0).cast("long"))
    crown = _tiers(subroots.withColumn("size", F.lit(trees.count())), block_levels)
    root = crown[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("leaf").alias("root"),
                            F.lit("").alias("proof"), F.lit("").alias("sides"))
    tops = _proven(crown, root, block_levels).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"),
                                                     F.col("leaf").alias("subroot"), "root", "proof", "sides")
    return _proven(tiers, tops, block_levels).select(F.col("key").cast(rows.schema[order].dataType).alias("key"),
                                                     "leaf", "subroot", "root", "proof", "sides", "folded")
