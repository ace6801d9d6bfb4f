"""Link documents whose sets of word shingles are nearly equal, by a join of parity sketches.

Every shingle flips one bit of a document's sketch, so two sketches differ in at most
as many bits as the sets differ in shingles. Similar sets of one size band differ in at
most D shingles. Cut into more than D blocks, their sketches therefore agree in a whole
block, and documents are joined on equal blocks. Most of these share no more than a phrase:
their whole sketches differ in more bits than similar sets can, which rules them out before
any text is sent. The exact similarity of the texts decides on the others.

Groups are never expanded into all pairs. Documents with equal sets form one class. In
each group with an equal block, classes are compared with one pivot, the one that shares
most blocks. Those that links have not connected after that are compared by whole
sketches, in cells of bounded size, and only near pairs leave a cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresheet.llm.components import component_labels
from caresheet.llm.storage import landed, table
from caresheet.llm.words import LOWER_CASE, mixed, runs, shingles, slices

#: Ratio between the largest and the smallest set of a size band.
BAND = 1.4
SKETCH_BITS = 2048
#: Bits of the outline, a sketch of a sketch that is sent first. It tells most sets of common length apart.
OUTLINE_BITS = 512
#: Outlines do not tell sets of more shingles than this apart, so their whole sketches are sent.
OUTLINED = 768
#: Classes of one group that are compared in one task; larger groups are cut into several cells.
CELL = 1024
#: Blocks for each shingle that similar sets can differ in. Only the fullest are joined on: one with a single shingle is
#: equal wherever two texts share a phrase.
MORE_BLOCKS = 1.3
#: Blocks beyond these: a block without any shingle is not joined on, so a few are spare.
SPARE_BLOCKS = 3


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts: the distinct shingle codes, sorted by text and code, and each text's bounds.

    A text of fewer than ``size`` words has one shingle, its whole sequence of words.
    """
    for part in slices(texts):
        words = runs(part, case=LOWER_CASE)
        codes, at = shingles(words, size)
        of = words.text_of()[at]
        counts = np.diff(words.bounds)
        for length in range(1, size):
            short = np.flatnonzero(counts == length)
            whole = np.full(len(short), length, np.uint64)
            for step in range(length):
                whole = mixed(whole + words.codes[words.bounds[short] + step])
            codes, of = np.concatenate([codes, whole]), np.concatenate([of, short])
        order = np.lexsort((codes, of))
        codes, of = codes[order], of[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (of[1:] != of[:-1])
        yield codes[new], np.searchsorted(of[new], np.arange(part.last - part.first + 1))


def set_codes(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit code for each whole set; different sets share one with a probability of about 2**-64."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mixed(codes + np.uint64(3)), out=total[1:])
    return mixed(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _sketch_blocks(codes: np.ndarray, of: np.ndarray, bands: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of the fullest sketch blocks of each set in its size band, and the text that each is from.

    A set that can differ from linked ones in D shingles gives D + 1 blocks, of which one at least
    is equal in both. All sets rank blocks by the same rule, so the set with the lower limit gives that block too.
    """
    most, counts = np.ceil(BAND ** (bands + 1)), np.bincount(of, minlength=len(bands))
    share = (1 - similarity) / (1 + similarity)
    blocks = (np.floor(2 * most * share * MORE_BLOCKS) + 1 + SPARE_BLOCKS).astype(np.uint64)[of]
    given = np.floor((counts + np.minimum(most, counts / similarity)) * share + 1e-6) + 1
    # Codes are sorted, so those of a block lie side by side.
    block = ((codes >> np.uint64(32)) * blocks) >> np.uint64(32)
    new = np.ones(len(codes), bool)
    new[1:] = (block[1:] != block[:-1]) | (of[1:] != of[:-1])
    starts = np.flatnonzero(new)
    keys, owners = mixed(block[starts] * np.uint64(1 << 10) + bands[of[starts]].astype(np.uint64)), of[starts]
    for shift in (0, 6):  # two sketches of different bits make chance agreement rare
        bits = np.uint64(1) << ((codes >> np.uint64(shift)) & np.uint64(63))
        keys = mixed(keys ^ np.bitwise_xor.reduceat(bits, starts)) if len(starts) else keys
    order = np.lexsort((keys, -np.diff(starts, append=len(codes)), owners))
    keys, owners = keys[order], owners[order]
    kept = np.arange(len(owners)) - np.searchsorted(owners, owners) < given[owners]
    return keys[kept].view(np.int64), owners[kept]


def _sketches(codes: np.ndarray, of: np.ndarray, texts: int, size: int) -> pa.Array:
    """Parity sketch of ``size`` bits of each set, with one bit flipped for each shingle."""
    bits = np.bincount(of * size + (codes >> np.uint64(12) & np.uint64(size - 1)).astype(np.int64), minlength=texts * size) & 1
    packed = np.packbits(bits.astype(np.uint8)).tobytes()
    return pa.Array.from_buffers(pa.binary(size // 8), texts, [None, pa.py_buffer(packed)]).cast(pa.binary())


def most_different(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles by which two sets of these sizes can differ and still be linked."""
    return (left + right) * (100 - percent) // (100 + percent)


def may_be_linked(sizes: tuple[np.ndarray, np.ndarray], sketches: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """False where sizes or sketches (a row each) differ by more than linked sets can."""
    distance = np.bitwise_count(sketches[0] ^ sketches[1]).sum(axis=1, dtype=np.int64)
    return np.maximum(distance, np.abs(sizes[0] - sizes[1])) <= most_different(*sizes, percent)


def _lists(values: list[np.ndarray], of: list[np.ndarray], texts: int) -> pa.Array:
    values, of = np.concatenate([np.zeros(0, np.int64), *values]), np.concatenate([np.zeros(0, np.int64), *of])
    order = np.argsort(of, kind="stable")
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of[order], np.arange(texts + 1)), pa.int32()),
                                    pa.array(values[order]))


def sketch_documents(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_code``, ``outline``, ``sketch`` and the block ``keys`` to join each document on."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for codes, bounds in shingle_sets(batch.column(1), size):
                counts = np.diff(bounds)
                of = np.repeat(np.arange(len(counts)), counts)
                bands = np.floor(np.log(np.maximum(counts, 1)) / np.log(BAND)).astype(np.int64)
                keys, owners = _sketch_blocks(codes, of, bands, similarity)
                # A partner may be larger by 1 / similarity and lie in the next band.
                reaches = np.floor(counts / similarity) + 1 >= BAND ** (bands + 1)
                upper = reaches[of]
                more, more_owners = _sketch_blocks(codes[upper], of[upper], bands + 1, similarity)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts), pa.array(set_codes(codes, bounds)),
                     *(_sketches(codes, of, len(counts), bits) for bits in (OUTLINE_BITS, SKETCH_BITS)),
                     _lists([keys, more], [owners, more_owners], len(counts))],
                    ["doc_id", "n_shingles", "set_code", "outline", "sketch", "keys"])
                first += len(counts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketched, f"doc_id {kind}, n_shingles long, set_code long, outline binary, sketch binary, keys array<bigint>")


def _shared_shingles(left: pa.Array, right: pa.Array, size: int) -> np.ndarray:
    """Set sizes and codes of both texts of each row, and the size of their intersection."""
    sides = []
    for texts in (left, right):
        codes, counts, names = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for found, bounds in shingle_sets(texts, size):
            codes.append(found)
            counts.append(np.diff(bounds))
            names.append(set_codes(found, bounds))
        sides.append([np.concatenate(x) for x in (codes, counts, names)])
    of = np.concatenate([np.repeat(np.arange(len(left)), counts) for _, counts, _ in sides])
    codes = np.concatenate([codes for codes, _, _ in sides])
    order = np.lexsort((codes, of))
    codes, of = codes[order], of[order]
    both = of[1:][(codes[1:] == codes[:-1]) & (of[1:] == of[:-1])]
    return np.stack([sides[0][1], sides[1][1], np.bincount(both, minlength=len(left)), sides[0][2], sides[1][2]])


def _sketch_rows(sketches: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(len(sketches), size // 64)


def near_pairs(pairs: DataFrame, classes: DataFrame, sketch: str, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``: set codes) without those that a ``sketch`` column of their ``classes`` shows to be apart."""
    bits = OUTLINE_BITS if sketch == "outline" else SKETCH_BITS

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sizes = batch.column(2).to_numpy(), batch.column(3).to_numpy()
                near = may_be_linked(sizes, (_sketch_rows(batch.column(4), bits), _sketch_rows(batch.column(5), bits)), percent)
                yield batch.select([0, 1]).filter(pa.array(near))

    left, right = (classes.select(F.col("set_code").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                                  F.col(sketch).alias(f"sketch_{side}")) for side in ("a", "b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b")
            .mapInArrow(compared, "a long, b long"))


def verified_links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``: set codes) whose texts have at least ``percent`` % of their shingles in common."""
    members = pairs.select(F.col("a").alias("set_code")).union(pairs.select("b")).distinct()
    # Stored first, so that Spark knows how few they are and sends them to the texts instead of shuffling all texts.
    members = landed(members.join(classes, "set_code").select("set_code", "doc_id"), "link-members")
    # The text of one document stands for each class; with repeated ids, the codes below tell which row it is.
    texts = landed(docs.select("doc_id", "text").join(members, "doc_id").select("set_code", "text"), "link-texts")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            mine, its, shared, code_a, code_b = _shared_shingles(batch.column(2), batch.column(3), size)
            linked = (100 * shared >= percent * (mine + its - shared)) & (a == code_a) & (b == code_b)
            yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(b[linked])], ["a", "b"])

    left = texts.select(F.col("set_code").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("set_code").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(verified, "a long, b long"))


def near_in_cells(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of a group's ``members`` with different labels whose sketches are near enough to be linked.

    ``members`` has ``key``, ``set_code``, ``label``, ``n_shingles`` and ``sketch``, which is an
    outline for sets of up to ``OUTLINED`` shingles. A group of
    n cells of members becomes n * (n + 1) / 2 tasks' worth of cell pairs.
    """
    cells = members.groupBy("key").agg(F.ceil(F.count("*") / CELL).alias("cells"))
    mine = F.pmod(F.xxhash64("set_code"), F.col("cells"))
    placed = (members.join(cells, "key").withColumn("mine", mine)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)))
              .withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other")))

    def compared(rows: pa.Table) -> pa.RecordBatch:
        cell, codes, labels, sizes = (rows[name].to_numpy() for name in ("cell", "set_code", "label", "n_shingles"))
        large = sizes > OUTLINED
        sketches, place = _sketch_rows(rows["sketch"].filter(pa.array(large)), SKETCH_BITS), np.cumsum(large) - 1
        outlines = np.zeros((len(cell), OUTLINE_BITS // 64), np.uint64)
        outlines[~large] = _sketch_rows(rows["sketch"].filter(pa.array(~large)), OUTLINE_BITS)
        # A sketch folded to the length of an outline is the outline.
        outlines[large] = np.bitwise_xor.reduce(
            sketches.reshape(len(sketches), SKETCH_BITS // OUTLINE_BITS, outlines.shape[1]), axis=1)
        pairs, at, step = [np.zeros((0, 2), np.int64)], np.arange(len(codes)), 1
        # All cells at once: each row against the next one of its cell, then the one after that, and so on.
        while len(at := at[at < len(codes) - step]) and len(at := at[cell[at] == cell[at + step]]):
            apart = at[labels[at] != labels[at + step]]
            near = apart[may_be_linked((sizes[apart], sizes[apart + step]), (outlines[apart], outlines[apart + step]), percent)]
            both = large[near] & large[near + step]
            left, right = near[both], near[both] + step
            both[both] = ~may_be_linked((sizes[left], sizes[right]), (sketches[place[left]], sketches[place[right]]), percent)
            near = near[~both]
            pairs.append(np.sort(np.stack([codes[near], codes[near + step]], axis=1), axis=1))
            step += 1
        found = np.unique(np.concatenate(pairs), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.concat_tables([*([rest] if rest else []), pa.Table.from_batches([batch])]).combine_chunks()
            # The last cell may go on in the next batch.
            whole = int(np.searchsorted(cell := rows["cell"].to_numpy(), cell[-1])) if len(rows) else 0
            rest = rows.slice(whole)
            if whole:
                yield compared(rows.slice(0, whole))
        if rest:
            yield compared(rest)

    return (placed.select(F.xxhash64("key", "low", "high").alias("cell"), "set_code", "label", "n_shingles", "sketch")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(searched, "a long, b long").distinct())


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked if their sets of ``size``-word shingles (A-Z in any case)
    share at least ``percent`` % of their union. ``component_id`` is the smallest
    ``doc_id`` that links lead to, a document's own included. NULL texts and those without words have
    an empty set and are linked with nothing. Rows with a repeated ``doc_id`` are judged by
    their own text. An empty table gives an empty result.
    """
    # Sketching twice takes less than keeping all block keys.
    sketching = sketch_documents(docs, size, percent / 100)
    sketched = landed(sketching.drop("keys"), "sketches")
    filled = sketched.where("n_shingles > 0")
    classes = landed(filled.groupBy("set_code").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(name).alias(name) for name in ("n_shingles", "outline", "sketch"))), "classes")
    # One window instead of a join with the shared keys, so that the blocks are shuffled once.
    blocks, group = sketching.select("set_code", F.explode("keys").alias("key")), Window.partitionBy("key")
    members = landed(blocks.select("key", "set_code", F.min("set_code").over(group).alias("low"), F.max("set_code").over(group).alias(
        "high")).where("low < high").select("key", "set_code").distinct(), "block-members")
    sharing = members.join(members.groupBy("key").count(), "key").groupBy("set_code").agg(F.sum("count").alias("sharing"))
    ranked = landed(members.join(sharing, "set_code"), "block-members")
    pivots = ranked.groupBy("key").agg(F.max(F.struct("sharing", "set_code")).alias("pivot"), F.count("*").alias("size"))
    members = landed(ranked.join(pivots, "key").select("key", "set_code", "pivot.set_code", "size")
                     .toDF("key", "set_code", "pivot", "size"), "block-members")
    stars = landed(members.where("set_code != pivot").select(
        F.least("set_code", "pivot").alias("a"), F.greatest("set_code", "pivot").alias("b")).distinct(), "pairs")

    def near(pairs: DataFrame) -> DataFrame:
        return landed(near_pairs(near_pairs(pairs, classes, "outline", percent), classes, "sketch", percent), "near-pairs")

    links = landed(verified_links(near(stars), classes, docs, size, percent), "similar")
    labels = component_labels(links)

    # What a pivot did not connect may still be linked with another member of its group.
    placed = members.where("size > 2").join(labels.withColumnRenamed("node", "set_code"), "set_code", "left").select(
        "key", "set_code", F.coalesce("label", "set_code").alias("label"))
    split = placed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    outlines = classes.select("set_code", "n_shingles", F.when(F.col("n_shingles") > OUTLINED, F.col("sketch")).otherwise(
        F.col("outline")).alias("sketch"))
    apart = placed.join(split.select("key"), "key").join(outlines, "set_code")
    rest = near(near_in_cells(apart, percent).join(stars, ["a", "b"], "left_anti"))
    if rest.take(1):
        links = links.unionByName(verified_links(rest, classes, docs, size, percent))
        labels = component_labels(links)

    rooted = classes.select("set_code", "doc_id").join(labels.withColumnRenamed("node", "set_code"), "set_code", "left").select(
        "set_code", "doc_id", F.coalesce("label", "set_code").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (sketched.select("doc_id", "n_shingles", "set_code")
            .join(rooted.join(smallest, "root").select("set_code", "component_id"), "set_code", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to, at 90 % of three-word shingles."""
    return link_documents(table(spark, sf_dir, "documents"), size=3, percent=90)
