"""Published report targets that are replaced whole, and atomically.

A target is a folder of versions. Publishing writes a complete new version
next to the old ones and only then marks it published, so readers always see
either the previous output or the new one, never a half-written or cleared
target. A failed write removes only the version folder it created itself.

Versions are named by UTC time, so the newest published one is the current
output. Old versions are left in place; how long to keep them is a storage
retention decision, not the job's.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LOG = logging.getLogger(__name__)

#: Marker written into a version folder once that version is the published output.
PUBLISHED_MARKER = "_PUBLISHED"

#: CSV settings for spreadsheet targets: a header row, empty cells for NULL and '',
#: RFC 4180 quoting, no trimming of leading or trailing spaces in text, and quoted
#: line breaks inside a cell read back as part of the cell.
SHEET_CSV_OPTIONS = {
    "multiLine": "true",
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


class _Fs:
    """Hadoop file-system calls through the session, so any cluster storage works."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.root = self._jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.root.getFileSystem(self._conf)

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def exists(self, p) -> bool:
        return self.fs.exists(p)

    def children(self) -> list[str]:
        if not self.fs.exists(self.root):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.root) if s.isDirectory()]

    def touch(self, p) -> None:
        self.fs.create(p, True).close()

    def remove_own(self, p) -> None:
        self.fs.delete(p, True)


@dataclass
class PublishResult:
    rows: int
    version: str | None
    published: bool


class PublishedTarget:
    """A report target: a folder of time-named versions, the newest published one current."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "csv", options: dict | None = None):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self.options = dict(SHEET_CSV_OPTIONS if options is None and fmt == "csv" else options or {})

    def _fs(self) -> _Fs:
        return _Fs(self.spark, self.path)

    def published_versions(self) -> list[str]:
        fs = self._fs()
        names = sorted(n for n in fs.children() if n.startswith("v="))
        return [n for n in names if fs.exists(fs.path(n, PUBLISHED_MARKER))]

    def current(self) -> str | None:
        versions = self.published_versions()
        return f"{self.path.rstrip('/')}/{versions[-1]}" if versions else None

    def read(self, schema=None) -> DataFrame | None:
        location = self.current()
        if location is None:
            return None
        reader = self.spark.read.options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.format(self.fmt).load(location)

    def publish(self, df: DataFrame, keep_previous_when_empty: bool = False) -> PublishResult:
        """Write ``df`` as a new version and publish it.

        The rows are counted from the written version (Parquet footers, or the
        report's own CSV lines), not by running ``df`` a second time. With
        ``keep_previous_when_empty`` an empty result is not published and the
        previous output stays current; otherwise an empty result publishes a
        header-only version.
        """
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"v={stamp}-{uuid.uuid4().hex[:8]}"
        fs = self._fs()
        target = fs.path(version)
        location = f"{self.path.rstrip('/')}/{version}"
        try:
            df.write.format(self.fmt).options(**self.options).mode("errorifexists").save(location)
            rows = self.spark.read.options(**self.options).schema(df.schema).format(self.fmt).load(location).count()
        except Exception:
            if fs.exists(target):
                fs.remove_own(target)
            raise
        if rows == 0 and keep_previous_when_empty:
            fs.remove_own(target)
            return PublishResult(rows=0, version=None, published=False)
        fs.touch(fs.path(version, PUBLISHED_MARKER))
        return PublishResult(rows=rows, version=version, published=True)


def publish_sheet(cells: DataFrame, target: str | None, keep_previous_when_empty: bool = False) -> None:
    """Replace the sheet at ``target`` by ``cells`` and log how many rows it has; nothing happens without a target."""
    if target:
        result = PublishedTarget(cells.sparkSession, target).publish(cells, keep_previous_when_empty)
        LOG.info("%s: %d rows", target, result.rows)
