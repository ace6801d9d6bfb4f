"""Write captured pages as WARC archives, read them back, and order their captures in an index.

Spark's text writer makes the archives, so they can go to any store that Spark writes
to. Each archive is one compressed file, a run of captures in order of URL key and time. The index merges the
runs with a loser tree, range by range, into capture histories ordered across all ranges.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.llm.storage import table
from caresheet.session import new_work_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads from this size on are stored once; the same payload again becomes a revisit.
LEAST_REVISIT_BYTES = 1000
PREFIX = "urn:page:"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the top level down, then the rest, as in ``org,example)/path``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    rest = F.regexp_replace(url, r"(?s)^.*?://[^/?#]*", "")
    key = F.concat(F.concat_ws(",", F.reverse(F.split(F.lower(host), r"\."))), F.lit(")"), rest)
    # Line ends would break the record's header.
    return F.regexp_replace(F.coalesce(key, F.lit("")), r"[\x00-\x1F\x7F]", "")


def warc_records(captures: DataFrame) -> DataFrame:
    """``key``, ``captured_at`` and the whole ``record`` of each capture (``page_id``, ``url``, ``html``, ``captured_at``).

    A payload that occurs several times is stored with the largest ``page_id`` and
    referred to by the others. Only digests and ids are grouped, never payloads.
    """
    full = (captures.withColumn("payload", F.coalesce("html", F.lit("")))
            .withColumn("bytes", F.octet_length("payload")).withColumn("digest", F.sha1(F.encode("payload", "UTF-8")))
            .withColumn("large", F.col("bytes") >= LEAST_REVISIT_BYTES))
    stored = full.where("large").groupBy(F.col("digest").alias("of")).agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    full = full.join(stored.where("n > 1").drop("n"), F.col("large") & (F.col("digest") == F.col("of")), "left")
    revisit = F.coalesce(F.col("stored") != F.col("page_id"), F.col("stored").isNotNull())

    def urn(page: str) -> Column:
        return F.concat(F.lit(f"<{PREFIX}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    response = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                        F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, response).otherwise(F.concat(response, "payload"))
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x1F\x7F]", "")
    headers = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
               F.concat(F.lit("WARC-Record-ID: "), urn("page_id")), F.concat(F.lit("WARC-Target-URI: "), target),
               F.concat(F.lit("WARC-Date: "), F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
               F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
               F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("stored"))),
               F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
               F.lit("Content-Type: application/http; msgtype=response"),
               F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    record = F.concat(F.concat_ws("\r\n", *headers), F.lit("\r\n\r\n"), block, F.lit("\r\n"))
    return full.select(url_key(F.col("url")).alias("key"), "captured_at", record.alias("record"))


def write_archives(captures: DataFrame, path: str, archive_records: int = 1000) -> None:
    """Write all captures to gzip archives of at most ``archive_records`` records, each in order of URL key and time."""
    (warc_records(captures).sortWithinPartitions("key", "captured_at").select("record").write
     .option("lineSep", "\r\n").option("maxRecordsPerFile", archive_records).text(path, compression="gzip"))


def _parse(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split("\r\n")
        if lines[0] != "WARC/1.1":
            raise ValueError(f"no record begins at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        stop = end + 4 + int(headers["Content-Length"])
        if archive[stop:stop + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} does not end where it should")
        yield at, stop + 4 - at, headers, archive[end + 4:stop]
        at = stop + 4


def read_archives(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """One index row per record of the archives in ``path``; a stored payload must match its digest.

    ``record_offset`` and ``record_length`` count bytes of the uncompressed archive.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "key_url", "captured_at", "archive",
             "record_offset", "record_length"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = []
                for at, length, headers, block in _parse(gzip.decompress(content.as_py())):
                    http, payload = block.split(b"\r\n\r\n", 1)
                    size, digest = int(http.rsplit(b": ", 1)[1]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Type"] == "response" and (
                            len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"{name}: the payload at byte {at} does not match its digest")
                    ids = [headers.get(key, "").removeprefix(f"<{PREFIX}").removesuffix(">") or None
                           for key in ("WARC-Record-ID", "WARC-Refers-To")]
                    rows.append((ids[0], size, digest, headers["WARC-Type"], ids[1], headers["WARC-Target-URI"],
                                 headers["WARC-Date"], name, at, length))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if i in (1, 8, 9) else pa.string())
                                                      for i, x in enumerate(zip(*rows, strict=True))], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return (files.mapInArrow(read, ", ".join(f"{n} {'long' if i in (1, 8, 9) else 'string'}" for i, n in enumerate(names)))
            .withColumn("url_key", url_key(F.col("key_url"))).drop("key_url")
            .withColumn("page_id", F.col("page_id").cast(id_type)).withColumn("refers_to", F.col("refers_to").cast(id_type)))


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, so one path is replayed per row."""
    width = max(len(runs), 1)
    readers = [iter(run) for run in runs]
    # (False, row, run) sorts before (True, (), run), the sign that a run has ended.
    heads = [(row is None, row or (), i) for i, reader in enumerate(readers) for row in [next(reader, None)]]
    winners, losers = [None] * width + heads, [None] * width
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = sorted((winners[2 * node], winners[2 * node + 1]))
    winner = winners[1] if heads else (True, (), 0)
    while not winner[0]:
        yield winner[1]
        row, run = next(readers[winner[2]], None), winner[2]
        winner, node = (row is None, row or (), run), (run + width) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_index(entries: DataFrame, ranges: int | None = None) -> DataFrame:
    """``entries`` of all archives in global order of ``url_key`` and ``captured_at``.

    Spark cuts the order into ranges of similar size (a URL captured very often spans
    several), and in each range the runs of the archives are merged. Partition i of the
    result comes before partition i + 1.
    """
    order = ["url_key", "captured_at", "archive", "record_offset"]
    names = entries.columns
    keys = [names.index(name) for name in order]

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(list(batches), schema=None) if (batches := list(batches)) else None
        if whole is None:
            return
        runs: dict[str, list[tuple]] = {}
        for at, key in enumerate(zip(*(whole.column(i).to_pylist() for i in keys), strict=True)):
            runs.setdefault(key[2], []).append((*key, at))
        yield from whole.take(pa.array([row[-1] for row in merge_runs(list(runs.values()))])).combine_chunks().to_batches()

    ranged = entries.repartitionByRange(ranges, *order) if ranges else entries.repartitionByRange(*order)
    return ranged.sortWithinPartitions("archive", "record_offset").mapInArrow(merged, entries.schema)


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``, ``captured_at``) to archives in ``path`` and return their merged index.

    A NULL ``html`` is an empty payload, and a NULL ``url`` an empty one. Rows that repeat the largest
    ``page_id`` of a payload are all stored. A page without ``page_id`` refers to the stored
    page like others. An empty table gives an empty index.
    """
    write_archives(pages, path)
    return merge_index(read_archives(pages.sparkSession, path, pages.schema["page_id"].dataType.simpleString()))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The capture index of all pages after a round trip through archives.

    The pages have no capture time, so their ids, in crawl order, stand for seconds.
    """
    pages = table(spark, sf_dir, "pages").select("page_id", "url", "html").withColumn(
        "captured_at", F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    return archive_pages(pages, new_work_dir(spark, "archives"))
