"""Whitening of embeddings: uncorrelated directions of equal spread, found from the covariance of all vectors.

Means and covariance are sums over all vectors, added up by Spark from one partial
sum per task. Only they reach the driver: as many numbers as a vector is long,
squared. There the covariance is taken apart (see ``spectral``), and the
directions go to all tasks, where each vector is whitened by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.llm.spectral import eigenvectors
from caresheet.llm.storage import table
from caresheet.llm.vectors import finite_vectors

#: Vectors worked on at a time.
SLICE = 4096
#: Entries of this size or more lie outside the grid.
LARGEST = 2.0 ** 24
#: Directions that spread less than this share of the widest one are noise of rounding.
FLAT = 1e-12


class Grid(NamedTuple):
    """Whole numbers that stand for entries: ``floor(scale * entry) + offset``, so that sums of them are exact."""

    scale: float = 1024.0
    offset: int = 100_000

    def points(self, vectors: np.ndarray) -> np.ndarray:
        return np.floor(self.scale * vectors).astype(np.int64) + self.offset


class Directions(NamedTuple):
    """What whitening needs to know of all vectors: their number, sums per entry, and the directions kept."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    shares: np.ndarray

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Differences from the mean, rounded once: the division comes last."""
        return (self.count * points - self.sums) / self.count

    def whitened(self, points: np.ndarray) -> np.ndarray:
        flat = self.variances <= FLAT * self.variances.max(initial=0)
        spread = np.sqrt(np.where(flat, np.nan, self.variances))
        return self.centred(points) @ self.vectors / spread


def _total(rows: DataFrame, grid: Grid, length: int | None, measure: Callable[[np.ndarray], np.ndarray],
           kind: str) -> DataFrame:
    """Sums over all vectors of ``measure`` (some values per slice of vectors): ``length``, ``cell``, ``total``."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, (_, vectors) in finite_vectors(batch.column(0), LARGEST).items():
                if length in (None, size):
                    for at in range(0, len(vectors), SLICE):
                        sums[size] = sums.get(size, 0) + measure(grid.points(vectors[at:at + SLICE]))
        for size, values in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(values), size, np.int32)), pa.array(np.arange(len(values), dtype=np.int32)),
                 pa.array(values)], ["length", "cell", "total"])

    return (rows.mapInArrow(partial, f"length int, cell int, total {kind}")
            .groupBy("length", "cell").agg(F.sum("total").alias("total")))


def _covariance(rows: DataFrame, grid: Grid, length: int, count: int, centred: Callable[[np.ndarray], np.ndarray],
                size: int) -> np.ndarray:
    def products(points: np.ndarray) -> np.ndarray:
        values = centred(points)
        return (values.T @ values).ravel()

    cells = _total(rows, grid, length, products, "double").collect()
    matrix = np.zeros(size * size)
    for cell in cells:
        matrix[cell["cell"]] = cell["total"]
    return matrix.reshape(size, size) / count


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8,
           grid: Grid = Grid()) -> DataFrame:
    """Every vector's whitened value in each of the ``components`` directions in which vectors spread most.

    Vectors that are NULL or empty or hold entries that are NULL, NaN, infinite or
    outside the grid (2**24 or more) take no part and give no rows; nor do those of another length than most vectors have (the
    greater length at a tie), which another model made. Repeated vectors each count.

    Returns ``key``, ``component`` (from 1), ``n`` (vectors taking part), ``deviation``
    (sum over all entries of (n * entry - sum of that entry)**2 on the grid, exact),
    ``whitened``, ``explained`` (the direction's share of the whole variance) and
    ``identity_error`` (greatest difference between the covariance of the whitened
    values, as measured, and the identity). Where vectors don't differ in a direction,
    ``whitened`` is NULL; where they don't differ at all, the two last columns are, too.
    An empty table gives no rows. Other columns are not read.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(vector).cast("array<double>").alias("vector"), F.col(key).alias("key"))
    only = rows.select("vector")
    # The first cell counts vectors, the others add up their entries.
    sums = _total(only, grid, None, lambda points: np.concatenate([[len(points)], points.sum(axis=0)]), "long")
    usual = (sums.groupBy("length").agg(F.max(F.when(F.col("cell") == 0, F.col("total"))).alias("count"),
                                        F.sort_array(F.collect_list(F.struct("cell", "total"))).alias("cells"))
             .orderBy(F.desc("count"), F.desc("length")).first())
    schema = (f"key {rows.schema['key'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    if usual is None:
        return spark.createDataFrame([], schema)
    length, count = usual["length"], usual["count"]
    mean = Directions(count, np.array([cell["total"] for cell in usual["cells"][1:]]), *[np.zeros(0)] * 3)
    covariance = _covariance(only, grid, length, count, mean.centred, length)
    variances, vectors = eigenvectors(covariance)
    kept = min(components, length)
    whole = np.trace(covariance)
    fit = mean._replace(variances=variances[:kept], vectors=vectors[:, :kept],
                        shares=variances[:kept] / whole if whole > 0 else np.full(kept, np.nan))
    spreading = np.flatnonzero(fit.variances > FLAT * fit.variances.max())
    error = np.nan
    if len(spreading):
        measured = _covariance(only, grid, length, count, lambda points: fit.whitened(points)[:, spreading], len(spreading))
        error = float(np.abs(measured - np.eye(len(spreading))).max())
    shared = spark.sparkContext.broadcast(fit)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        for batch in batches:
            at, vectors = finite_vectors(batch.column(0), LARGEST).get(
                length, (np.zeros(0, int), np.zeros((0, length))))
            for first in range(0, len(at), SLICE):
                points = grid.points(vectors[first:first + SLICE])
                values = fit.whitened(points)
                each = np.repeat(np.arange(len(points)), kept)
                deviations = pa.array(_squares(fit.count * points - fit.sums), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(at[first:first + SLICE][each])),
                     pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(points))),
                     pa.array(np.full(len(each), fit.count)), deviations.take(pa.array(each)),
                     pa.array(values.ravel(), from_pandas=True),
                     pa.array(np.tile(fit.shares, len(points)), from_pandas=True),
                     pa.array(np.full(len(each), error), from_pandas=True)],
                    ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(whitened, schema)


def _squares(values: np.ndarray) -> list[int]:
    """Exact sums of squares per row, of any size."""
    if values.size and float(np.abs(values).max()) ** 2 * values.shape[1] >= 2 ** 62:
        values = values.astype(object)
    return (values * values).sum(axis=1).tolist()


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight widest directions of all embeddings, and every vector whitened in them."""
    # A sum of squares beyond 64 bits reads as NULL; the operator itself returns it whole.
    return whiten(table(spark, source_dir, "embeddings")).select(
        F.col("key").alias("vec_id"), "component", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        "whitened", "explained", "identity_error")
