"""Streaming jobs: a feed consumed in several runs, with stops in between, equals one batch."""

import os

import pyarrow.parquet as pq

from caresheet.plans.leads import lead_response_unnest
from caresheet.sources.batches import AppendLog, KeyedTable
from caresheet.sources.tables import ClinicTables
from caresheet.streaming import feeds
from tests.oracle import spark_rows


def _run_in_two_stops(spark, start, feed, parts_dir, source, out, ckpt, parts=4):
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    os.makedirs(parts_dir)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(parts_dir, f"part-{i:03d}.parquet"))
        if i in (1, parts - 1):
            start(spark, feed, out, ckpt, max_files_per_trigger=1).awaitTermination()


def test_daily_load_resumes_without_loss(spark, sf01, scratch):
    feed = os.path.join(scratch, "feed")
    _run_in_two_stops(spark, feeds.stream_daily_load, feed, feed, os.path.join(sf01, "patient_appointment.parquet"),
                      os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    got = KeyedTable(spark, os.path.join(scratch, "out"), ["day", "hosp_name"]).read(feeds.DAILY_LOAD_SCHEMA)
    assert spark_rows(got) == spark_rows(feeds.daily_load(ClinicTables(spark, sf01).appointments))


def test_attendance_resumes_and_late_rows_do_not_lower_last_session(spark, sf01, scratch):
    feed = os.path.join(scratch, "feed")
    _run_in_two_stops(spark, feeds.stream_attendance, feed, feed, os.path.join(sf01, "patient_session.parquet"),
                      os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    got = KeyedTable(spark, os.path.join(scratch, "out"), ["patient_id"]).read(feeds.ATTENDANCE_SCHEMA)
    assert spark_rows(got) == spark_rows(feeds.attendance(ClinicTables(spark, sf01).sessions))


def test_lead_landing_is_exactly_once(spark, sf01, scratch):
    feed = os.path.join(scratch, "feed")
    landed, bad, ckpt = (os.path.join(scratch, n) for n in ("landed", "bad", "ckpt"))

    def start(spark, feed, out, ckpt_dir, max_files_per_trigger):
        return feeds.stream_lead_landing(spark, feed, landed, bad, ckpt_dir, max_files_per_trigger)
    _run_in_two_stops(spark, start, feed, feed, os.path.join(sf01, "lead_responses.parquet"), landed, ckpt)
    got = AppendLog(spark, landed).read(feeds.LANDED_LEADS_SCHEMA)
    assert spark_rows(got) == spark_rows(lead_response_unnest(spark, sf01))


def test_replayed_batch_is_skipped(spark, scratch):
    log = AppendLog(spark, os.path.join(scratch, "log"))
    df = spark.createDataFrame([(1,)], "n int")
    assert log.write(df, 0) and not log.write(df, 0)
    assert log.read("n int").count() == 1


def test_keyed_table_compacts_and_keeps_latest_rows(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "keyed"), ["k"], compact_every=3)
    schema = "k string, v int"
    for batch, rows in enumerate([[("a", 1), (None, 1)], [("a", 2)], [("b", 1)], [(None, 5)], [("c", 1)]]):
        assert table.merge(spark.createDataFrame(rows, schema), batch)
    assert not table.merge(spark.createDataFrame([("a", 9)], schema), 4)
    got = sorted(((r.k or ""), r.v) for r in table.read(spark.createDataFrame([], schema).schema).collect())
    assert got == [("", 5), ("a", 2), ("b", 1), ("c", 1)]
    kinds = [attempt.split("-")[1] for _, attempt in table.committed()]
    assert kinds == ["delta", "delta", "full", "delta", "delta"]
