"""Quality of whole texts by logistic regression on hashed word n-grams.

A text's features are its words, its word pairs, and both again with every word
reduced to its shape (``Aa``, ``a,``, ``A!``), so that habits of spelling and
punctuation count in words never seen before. Weights are learned with
follow-the-regularised-leader updates, which keep rare features at zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.llm.storage import table, with_text_columns
from caresheet.llm.words import Runs, mixed, runs, shapes, shingles, slices, sums_by_text

FEATURE_BITS = 18
#: Scale of a text's average weight: features are shares of the text, which are small numbers.
SCALE = 20.0
_SAME_AGAIN = np.uint64(0x5851F42D4C957F2D)


def _features(words: Runs, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words and word pairs, and the text that each is from."""
    pairs, at = shingles(words, 2)
    # A word said twice in a row is the same habit whatever the word.
    pairs[words.codes[at] == words.codes[at + 1]] = _SAME_AGAIN
    of = words.text_of()
    codes = np.concatenate([words.codes, pairs]) + np.uint64(kind)
    return (mixed(codes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate([of, of[at]])


def text_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of the texts: number of texts, features, and the text that each is from, in order."""
    for part in slices(column):
        found = [_features(runs(part), 1), _features(runs(shapes(part)), 2)]
        features, of = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(of, kind="stable")
        yield part.last - part.first, features[order], of[order]


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train_weights(examples: list[tuple[np.ndarray, float]], passes: int = 5, rate: float = 0.3,
                  l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after follow-the-regularised-leader passes over (features, label) examples; the last is the bias."""
    size = (1 << FEATURE_BITS) + 1
    z, squares = np.zeros(size), np.zeros(size)

    def weights(at):
        leading = z[at]
        shrunk = np.maximum(np.abs(leading) - l1, 0)
        return -np.sign(leading) * shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    prepared = []
    for features, label in examples:
        at, counts = np.unique(features, return_counts=True)
        prepared.append((np.append(at, size - 1), np.append(SCALE * counts / max(len(features), 1), 1.0), label))
    for _ in range(passes):
        for at, values, label in prepared:
            now = weights(at)
            gradient = (_logistic(now @ values) - label) * values
            grown = squares[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    return weights(np.arange(size))


def train_classifier(labelled: DataFrame, most_texts: int = 20_000, shards: int = 8) -> np.ndarray:
    """Fit the weights on ``labelled`` rows of ``text`` and ``label`` (1 good, 0 bad).

    Of more than about ``most_texts`` rows, a sample of that size is used, chosen by
    a hash of the text. Each of ``shards`` parts of it trains weights of its own, and
    their average is returned, so neither the driver nor a task ever holds more than
    its share of the texts. Rows without a label are left out. Without any labelled
    row all weights are zero, and every text scores 0.5.
    """
    labelled = labelled.where("label is not null").select("text", F.col("label").cast("double").alias("label"))
    share = most_texts / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 20)) < int(share * (1 << 20)))

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            labels, first = batch.column(1).to_numpy(zero_copy_only=False), 0
            for texts, features, of in text_features(batch.column(0)):
                bounds = np.searchsorted(of, np.arange(texts + 1))
                examples += [(features[a:b].astype(np.int32), label) for a, b, label in
                             zip(bounds, bounds[1:], labels[first:first + texts], strict=False)]
                first += texts
        if examples:
            weights = train_weights(examples).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([len(examples)])],
                                             ["weights", "texts"])

    key = F.xxhash64("text", F.lit(11))
    parts = (labelled.repartition(shards, F.pmod(key, F.lit(shards))).sortWithinPartitions(key, "label")
             .mapInArrow(trained, "weights binary, texts long").collect())
    if not parts:
        return np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    parts = sorted(parts, key=lambda row: (row["texts"], bytes(row["weights"])))
    return np.average([np.frombuffer(row["weights"], np.float32) for row in parts], axis=0,
                      weights=[row["texts"] for row in parts]).astype(np.float32)


def score_texts(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """``docs`` with the probability (column ``name``) that each whole text is good.

    A NULL text counts as empty; an empty text gets the probability of a text about
    which only the bias is known. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(texts: pa.Array) -> list[np.ndarray]:
        out = [np.zeros(0)]
        for count, features, of in text_features(texts):
            bounds = np.searchsorted(of, np.arange(count + 1))
            total = sums_by_text(shared.value[features].astype(np.float64), bounds)
            out.append(_logistic(SCALE * total / np.maximum(np.diff(bounds), 1) + shared.value[-1]))
        return [np.concatenate(out)]

    return with_text_columns(docs, f"{name} double", scored)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the fifth that the classifier never learns from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``label`` of the documents that ``labels`` marks, without the held-out fifth."""
    marks = labels.where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    return docs.select("doc_id", "text").join(marks, "doc_id").select("text", "label")


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    weights = train_classifier(labelled_texts(docs, table(spark, sf_dir, "labels")))
    return (score_texts(docs, weights)
            .select("doc_id", held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
