"""Tables written one micro-batch at a time, exactly once.

A streaming job may replay a micro-batch after a failure. Each batch is
written into its own attempt folder and becomes visible only when its commit
marker is written, and a batch that already has a marker is skipped on
replay. Readers see the committed attempts only.

Two layouts are offered: an append log (every committed batch adds rows) and
a keyed table (each committed batch adds the rows whose key changed, with a
periodic compacted full version; readers keep the latest row per key).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class _Fs:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.root = root.rstrip("/")
        self.fs = self._path_cls(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def p(self, rel: str):
        return self._path_cls(f"{self.root}/{rel}")

    def exists(self, rel: str) -> bool:
        return self.fs.exists(self.p(rel))

    def list(self, rel: str) -> list[str]:
        if not self.exists(rel):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.p(rel))]

    def touch(self, rel: str) -> None:
        self.fs.create(self.p(rel), True).close()


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


class BatchTable:
    """A folder of committed micro-batches: ``attempts/<batch>-<uuid>`` plus ``_commits/<batch>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self) -> _Fs:
        return _Fs(self.spark, self.path)

    def committed(self) -> list[tuple[int, str]]:
        """(batch id, attempt folder) of every committed batch, in batch order.

        The commit marker's file name is ``<batch>.<attempt>``, so one listing
        gives both.
        """
        out = {}
        for name in self._fs().list("_commits"):
            batch, _, attempt = name.partition(".")
            if batch.isdigit() and attempt:
                out.setdefault(int(batch), attempt)
        return sorted(out.items())

    def is_committed(self, batch_id: int) -> bool:
        return any(b == batch_id for b, _ in self.committed())

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is already committed."""
        if self.is_committed(batch_id):
            return False
        attempt = f"{_batch_name(batch_id)}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.path}/attempts/{attempt}")
        self._fs().touch(f"_commits/{_batch_name(batch_id)}.{attempt}")
        return True

    def attempt_paths(self) -> list[str]:
        return [f"{self.path}/attempts/{attempt}" for _, attempt in self.committed()]


class AppendLog(BatchTable):
    """Append-only table: the union of all committed batches."""

    def read(self, schema) -> DataFrame:
        paths = self.attempt_paths()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class KeyedTable(BatchTable):
    """A table keyed by ``keys``, kept as a log of changed rows with periodic compaction.

    Each committed batch is either a *delta* (the rows whose key changed in
    that micro-batch) or a *full* version of the table. Writing a micro-batch
    costs its own size, not the table's; every ``compact_every`` batches the
    latest rows per key are written as a full version, so a reader combines
    one full version with at most ``compact_every - 1`` deltas and keeps, per
    key, the row of the latest batch. Keys compare NULL-safely.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], compact_every: int = 20):
        super().__init__(spark, path)
        self.keys = keys
        self.compact_every = compact_every

    def _parts(self) -> list[tuple[int, str, bool]]:
        """(batch, attempt path, is_full) of the committed batches a reader needs."""
        parts = [(b, f"{self.path}/attempts/{a}", "-full-" in a) for b, a in self.committed()]
        fulls = [i for i, (_, _, full) in enumerate(parts) if full]
        return parts[fulls[-1]:] if fulls else parts

    def read(self, schema) -> DataFrame:
        parts = self._parts()
        if not parts:
            return self.spark.createDataFrame([], schema)
        if len(parts) == 1 and parts[0][2]:
            return self.spark.read.schema(schema).parquet(parts[0][1])
        frames = [self.spark.read.schema(schema).parquet(path).withColumn("_batch", F.lit(batch))
                  for batch, path, _ in parts]
        stacked = frames[0]
        for frame in frames[1:]:
            stacked = stacked.unionByName(frame)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = stacked.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*schema.fieldNames())

    def merge(self, changes: DataFrame, batch_id: int) -> bool:
        """Commit the rows whose key changed in batch ``batch_id`` (skipped if already committed)."""
        if self.is_committed(batch_id):
            return False
        deltas = [p for p in self._parts() if not p[2]]
        if len(deltas) + 1 < self.compact_every:
            return self._write(changes, batch_id, "delta")
        previous = self.read(changes.schema)
        cond = [previous[k].eqNullSafe(changes[k]) for k in self.keys]
        kept = previous.join(changes.select(*self.keys), cond, "left_anti")
        return self._write(kept.unionByName(changes), batch_id, "full")

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> bool:
        attempt = f"{_batch_name(batch_id)}-{kind}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.path}/attempts/{attempt}")
        self._fs().touch(f"_commits/{_batch_name(batch_id)}.{attempt}")
        return True


def file_order_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of its files in arrival order.

    ``path`` is a folder of Parquet parts or a single Parquet file; a single
    file is streamed from its folder with a file-name filter.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def no_rows(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))
