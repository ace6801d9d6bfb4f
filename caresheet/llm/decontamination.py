"""Find benchmark items inside longer texts by SimHash windows and exact similarity.

Every window of a text that is as long as an item and shares a five-word shingle with
it gets a 128-bit SimHash. (Other windows have similarity 0 with every item.) An index
over blocks of the fingerprints finds all items within the radius: of eight blocks, one
must differ in at most an eighth of the radius. The weighted shingle similarity, in
which repeated shingles count as often as they occur, then decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.llm.storage import table, with_text_columns
from caresheet.llm.words import LOWER_CASE, mixed, runs, shingles, slices

SHINGLE_WORDS = 5
BLOCKS, BLOCK_BITS = 8, 16
#: At a similarity of 0.8, the distance is 19 bits on average, and above this in 1 of 600 cases.
RADIUS = 31
_FILTER_BITS = 22


def fingerprints(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """SimHash of each range of shingle codes, as rows of eight 16-bit blocks."""
    if not len(starts):
        return np.zeros((0, BLOCKS), np.uint16)
    first = np.cumsum(lengths) - lengths
    taken = codes[np.arange(lengths.sum()) + np.repeat(starts - first, lengths)]
    both = np.stack([taken, mixed(taken + np.uint64(1))], axis=1)
    bits = np.unpackbits(both.view(np.uint8), axis=1)
    ones = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > lengths[:, None], axis=1).view(np.uint16)


class Items:
    """An index of benchmark items: their shingles, and their fingerprints by block."""

    def __init__(self, ids: list, texts: pa.Array):
        codes, self.ids = [], []
        for part in slices(texts):
            words = runs(part, case=LOWER_CASE)
            found, at = shingles(words, SHINGLE_WORDS)
            bounds = np.searchsorted(at, words.bounds)
            for row in np.flatnonzero(np.diff(bounds)):
                codes.append(found[bounds[row]:bounds[row + 1]])
                self.ids.append(ids[part.first + row])
        self.counts = [Counter(item.tolist()) for item in codes]
        self.lengths = np.array([len(item) for item in codes], np.int64)
        together = np.concatenate([np.zeros(0, np.uint64), *codes])
        firsts = np.cumsum(self.lengths) - self.lengths
        order = np.argsort(together, kind="stable")
        self.codes = together[order]
        self.of = np.repeat(np.arange(len(codes)), self.lengths)[order]
        self.offsets = (np.arange(len(together)) - np.repeat(firsts, self.lengths))[order]
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[self.codes >> np.uint64(64 - _FILTER_BITS)] = True
        self.prints = fingerprints(together, firsts, self.lengths)
        values = np.arange(1 << BLOCK_BITS, dtype=np.uint16)
        near = values[np.bitwise_count(values) <= RADIUS // BLOCKS]
        self.blocks = []
        for block in range(BLOCKS):
            keys = (self.prints[:, block, None] ^ near).ravel()
            order = np.argsort(keys, kind="stable")
            self.blocks.append((np.searchsorted(keys[order], np.arange((1 << BLOCK_BITS) + 1)), order // len(near)))

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (row of ``prints``, item) whose fingerprints differ in at most ``RADIUS`` bits."""
        pairs = [np.zeros(0, np.int64)]
        for block, (bounds, items) in enumerate(self.blocks):
            values = prints[:, block].astype(np.int64)
            counts = bounds[values + 1] - bounds[values]
            rows = np.repeat(np.arange(len(prints)), counts)
            at = np.arange(len(rows)) + np.repeat(bounds[values] - np.cumsum(counts) + counts, counts)
            pairs.append(rows * len(self.ids) + items[at])
        rows, items = np.divmod(np.unique(np.concatenate(pairs)), max(len(self.ids), 1))
        near = np.bitwise_count(prints[rows] ^ self.prints[items]).sum(axis=1) <= RADIUS
        return rows[near], items[near]

    def windows(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the item-sized windows that share a shingle with that item, lying between ``low`` and ``high``."""
        hits = np.flatnonzero(self.known[codes >> np.uint64(64 - _FILTER_BITS)])
        first, last = (np.searchsorted(self.codes, codes[hits], side) for side in ("left", "right"))
        counts = last - first
        hits = np.repeat(hits, counts)
        at = np.arange(len(hits)) + np.repeat(first - np.cumsum(counts) + counts, counts)
        starts = np.maximum(hits - self.offsets[at], low[hits])
        ends = np.minimum(hits - self.offsets[at] + self.lengths[self.of[at]], high[hits])
        found = np.unique(np.stack([starts, ends - starts], axis=1), axis=0)
        return found[:, 0], found[:, 1]

    def search(self, texts: pa.Array, least_similarity: float) -> list[tuple[int, int, int, float]]:
        """(row, item, first word, similarity) of the best window for each text and item that is similar enough."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for part in slices(texts) if self.ids else ():
            words = runs(part, case=LOWER_CASE)
            codes, at = shingles(words, SHINGLE_WORDS)
            of = words.text_of()[at]
            bounds = np.searchsorted(of, np.arange(len(words.bounds)))
            starts, lengths = self.windows(codes, bounds[of], bounds[of + 1])
            for window, item in zip(*self.within_radius(fingerprints(codes, starts, lengths)), strict=True):
                start, row = starts[window], of[starts[window]]
                mine, its = Counter(codes[start:start + lengths[window]].tolist()), self.counts[item]
                shared = (mine & its).total()
                similarity = shared / (mine.total() + its.total() - shared)
                if similarity >= least_similarity:
                    found = (similarity, -int(at[start] - words.bounds[row]))
                    key = (part.first + int(row), int(item))
                    best[key] = max(best.get(key, found), found)
        return [(row, item, -place, similarity) for (row, item), (similarity, place) in sorted(best.items())]


def _item_blocks(benchmark: DataFrame, size: int) -> Iterator[Items]:
    """The benchmark in blocks of ``size`` items, so that any number of items can be searched for."""
    ids, texts = [], []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        if len(ids) == size:
            yield Items(ids, pa.array(texts, pa.string()))
            ids, texts = [], []
    if ids:
        yield Items(ids, pa.array(texts, pa.string()))


def find_items(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8, block_items: int = 2000) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` and ``similarity`` for every benchmark item found in a document.

    Case is ignored for A-Z. Texts and items that are NULL or shorter than five words
    match nothing; repeated documents are reported once each. Without documents or items the
    result is empty. Every block of ``block_items`` items is one pass over the texts.
    """
    spark = docs.sparkSession
    ids = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {ids[0]}, item_id {ids[1]}, first_word long, similarity double"
    found = spark.createDataFrame([], schema)
    for items in _item_blocks(benchmark, block_items):
        shared = spark.sparkContext.broadcast(items)

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = shared.value.search(batch.column(1), least_similarity)
                if rows:
                    at, item, place, similarity = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array([shared.value.ids[i] for i in item]),
                         pa.array(place), pa.array(similarity)], ["doc_id", "item_id", "first_word", "similarity"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(searched, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8,
                      block_items: int = 2000) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item is found (see :func:`find_items`)."""
    for items in _item_blocks(benchmark, block_items):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def counted(texts: pa.Array, shared=shared) -> list[np.ndarray]:
            rows = [row for row, *_ in shared.value.search(texts, least_similarity)]
            return [np.bincount(np.array(rows, np.int64), minlength=len(texts))]

        docs = with_text_columns(docs, "_items_found long", counted).where("_items_found = 0").drop("_items_found")
    return docs


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, exactly or nearly."""
    return find_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
