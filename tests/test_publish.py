"""Published targets replace their output whole and never leave it half written."""

import os

import pytest
from pyspark.sql import functions as F

from caresheet.plans import  leads, refresh, visit_report
from caresheet.sources.published import PublishedTarget


def test_publish_replaces_and_empty_writes_header(spark, scratch):
    target = PublishedTarget(spark, os.path.join(scratch, "sheet"))
    first = target.publish(spark.createDataFrame([(1, " a "), (2, "=1+1")], "n bigint, s string"))
    assert first.rows == 2
    back = target.read("n bigint, s string")
    assert sorted(tuple(r) for r in back.collect()) == [(1, " a "), (2, "=1+1")]
    empty = target.publish(spark.createDataFrame([], "n bigint, s string"))
    assert empty.published and empty.rows == 0
    files = [f for f in os.listdir(target.current()) if f.endswith(".csv")]
    assert any(open(os.path.join(target.current(), f)).read() == "n,s\n" for f in files)


def test_empty_result_can_keep_previous_output(spark, scratch):
    target = PublishedTarget(spark, os.path.join(scratch, "visits"))
    target.publish(spark.createDataFrame([(1,)], "n bigint"))
    kept = target.current()
    result = target.publish(spark.createDataFrame([], "n bigint"), keep_previous_when_empty=True)
    assert not result.published and target.current() == kept


def test_failed_write_leaves_previous_output(spark, scratch):
    target = PublishedTarget(spark, os.path.join(scratch, "plans"))
    target.publish(spark.createDataFrame([(1,)], "n bigint"))
    kept = target.current()
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
                                   .alias("n"))
    with pytest.raises(Exception):
        target.publish(broken)
    assert target.current() == kept
    assert [r.n for r in target.read("n bigint").collect()] == [1]


def test_refresh_publishes_four_reports(spark, sf001, scratch):
    out = {r.report: r.rows for r in refresh.clinic_reports_refresh(spark, sf001, scratch, as_of="2025-06-15")
           .collect()}
    assert set(out) == {"plans", "visits", "feedback", "sessions"} and out["plans"] > 0
    for name in out:
        assert PublishedTarget(spark, os.path.join(scratch, name)).current() is not None


def test_backfill_counts_each_month(spark, sf001, scratch):
    out = refresh.report_backfill(spark, sf001, "2025-01-01", "2025-02-01", scratch).collect()
    assert sorted({(str(r.as_of), r.report) for r in out}) == sorted(
        (d, n) for d in ("2025-01-31", "2025-02-28") for n in refresh.REPORT_NAMES)


def test_snapshot_counts_match_sources(spark, sf001, scratch):
    import pyarrow.parquet as pq
    out = {r.table_name: r.rows for r in refresh.clinic_source_snapshot(spark, sf001, scratch).collect()}
    for name, rows in out.items():
        assert rows == pq.read_metadata(os.path.join(sf001, f"{name}.parquet")).num_rows


def test_cells_with_line_breaks_count_once(spark, scratch):
    # A comment with line breaks, made up for the test.
    target = PublishedTarget(spark, os.path.join(scratch, "leads"))
    result = target.publish(spark.createDataFrame([("a\nb\nc", 1), ("d", 2)], "comments string, n bigint"))
    assert result.rows == 2
    assert sorted(r.comments for r in target.read("comments string, n bigint").collect()) == ["a\nb\nc", "d"]
