"""Nearest neighbours among embeddings, found in graphs of near vectors.

Vectors are dealt by chance to shards that fit into a task's memory. Each shard
builds a graph (see ``neighbour_graph``), and every query searches every shard;
its nearest neighbours overall are among the nearest of each shard. Equal vectors
are indexed once, together with the few smallest of their ids, since no more can
be among a query's nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresheet.llm.neighbour_graph import NeighbourGraph
from caresheet.llm.storage import table
from caresheet.llm.vectors import finite_vectors

#: Vectors of one shard take up to this many bytes.
SHARD_BYTES = 128 << 20
#: Least width of a search, and its growth with the square root of a shard's vectors.
LEAST_BEAM = 160
BEAM_GROWTH = 1.6
#: Found rows that are measured exactly, beyond those returned.
SPARE = 10


def shard_count(vectors: int, length: int) -> int:
    """More shards build faster, fewer are searched faster: their number grows with the root of the table."""
    return max(1, ceil(sqrt(vectors) / 50), ceil(4 * vectors * length / SHARD_BYTES))


class Shard:
    """The vectors of one shard, equal ones once, with the ids that have them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.vectors, vector_of = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, vector_of.ravel()))
        self.ids = ids[order]
        self.bounds = np.searchsorted(vector_of.ravel()[order], np.arange(len(self.vectors) + 1))
        self.graph = NeighbourGraph(self.vectors)
        self.beam = max(LEAST_BEAM, ceil(BEAM_GROWTH * sqrt(len(self.vectors))))

    def nearest(self, ids: np.ndarray, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, found id and distance of each query's ``count`` nearest ids but its own."""
        found = self.graph.nearest(queries, count + 1 + SPARE, self.beam)
        query, place = np.nonzero(found >= 0)
        vector = found[query, place]
        copies = np.diff(self.bounds)[vector]
        member = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        distance = np.sqrt(((queries[query] - self.vectors[vector]) ** 2).sum(axis=1))
        query, distance = np.repeat(query, copies), np.repeat(distance, copies)
        near = self.ids[np.repeat(self.bounds[vector], copies) + member]
        other = near != ids[query]
        query, near, distance = query[other], near[other], distance[other]
        order = np.lexsort((near, distance, query))
        query, near, distance = query[order], near[order], distance[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < count
        return ids[query[best]], near[best], distance[best]


def _searched(batches: Iterator[pa.RecordBatch], length: int, count: int) -> Iterator[pa.RecordBatch]:
    """Searches of a task's shards, one after the other: a shard's vectors come first, then the queries."""
    number, ids, vectors, shard = None, [], [], None
    for batch in batches:
        shards, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        keys = batch.column("id").to_numpy()
        rows, matrix = finite_vectors(batch.column("vector")).get(length, (np.zeros(0, int), np.zeros((0, length))))
        nonzero = matrix.any(axis=1)
        rows, matrix = rows[nonzero], matrix[nonzero]
        parts = np.flatnonzero(np.r_[True, (shards[rows][1:] != shards[rows][:-1]) | (asks[rows][1:] != asks[rows][:-1])])
        for first, last in zip(parts, [*parts[1:], len(rows)]):
            if first == last:
                continue
            at = rows[first]
            if shards[at] != number:
                number, ids, vectors, shard = shards[at], [], [], None
            if not asks[at]:
                ids.append(keys[rows[first:last]])
                vectors.append(matrix[first:last])
                continue
            if shard is None and ids:
                shard = Shard(np.concatenate(ids), np.concatenate(vectors))
                ids, vectors = [], []
            if shard is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in shard.nearest(keys[rows[first:last]], matrix[first:last], count)],
                    ["query_id", "id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` vectors nearest to each query by Euclidean distance, but for the one with the query's own id.

    Both tables have the columns ``id`` (long) and ``vector`` (array of float or
    double). The search is approximate; distances are exact. Vectors that are NULL,
    empty or zero, hold NULL, NaN or infinite entries, or have another length than
    most take no part, as queries or as neighbours, and so do rows without an id.
    Ties go to the smaller id. A repeated id stands for each of its vectors as a
    neighbour; as a query it should be unique. With fewer than ``count`` others, all
    are returned; an empty table gives no rows. Other columns are not read.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score`` (the distance).
    """
    vectors, queries = (rows.select("id", "vector").where("id IS NOT NULL AND size(vector) > 0")
                        for rows in (vectors, queries))
    usual = vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows")).orderBy(
        F.desc("rows"), F.desc("length")).first()
    length, shards = (usual["length"], shard_count(usual["rows"], usual["length"])) if usual else (0, 1)

    # Of equal vectors, tasks pass on only the smallest ids.
    code = F.xxhash64("vector")
    copies = Window.partitionBy("code", "vector").orderBy("id")
    indexed = (vectors.withColumn("code", code).withColumn("copy", F.row_number().over(copies))
               .where(F.col("copy") <= count + 1)
               .select(F.pmod("code", F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector"))
    asking = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"),
                            "id", "vector")
    found = (indexed.unionByName(asking).repartitionById(shards, "shard").sortWithinPartitions("shard", "asks")
             .mapInArrow(lambda batches: _searched(batches, length, count), "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id")).alias("rank")
    return found.select("query_id", rank, "id", "score").where(F.col("rank") <= count)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = table(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")
