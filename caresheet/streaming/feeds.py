"""Structured Streaming jobs over the clinic feeds.

Each job reads a table as a stream of its files in arrival order, keeps its
running state in Spark's state store (RocksDB, so state larger than memory
spills to local disk and is checkpointed with the query), and writes changed
keys with ``foreachBatch`` into a table that commits each micro-batch once;
a micro-batch writes only its changed keys, with periodic compaction.
Progress and state live in the query's checkpoint folder, so a stopped job
resumes where it stopped without losing or double counting rows, if it is
given the same ``state_dir`` again.

Aggregations carry no watermark on purpose: late rows (entered weeks or
months after their day) must update their own day, never be dropped. The
daily states are small (days x hospitals); per-patient state grows with the
number of patients, which RocksDB holds on disk.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, MapType, StringType,
                               StructField, StructType)

from caresheet.functions.dates import day_of
from caresheet.functions.text import non_blank
from caresheet.plans.leads import unnest_responses, unparseable_responses
from caresheet.session import work_root
from caresheet.sources.batches import AppendLog, KeyedTable, file_order_stream
from caresheet.sources.tables import SCHEMAS, resolve_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def _use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("RocksDBStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _job_dir(spark: SparkSession, name: str, state_dir: str | None) -> str:
    """Folder of a job's progress and result: the given one, which a later run resumes, or else a new one."""
    return state_dir or os.path.join(work_root(spark), "caresheet", "streams", f"{name}-{uuid.uuid4().hex[:12]}")


def run_keyed_aggregation(spark: SparkSession, stream: DataFrame, keys: list[str], output: str,
                          checkpoint: str, query_name: str, available_now: bool = True):
    """Run an update-mode aggregation, merging each micro-batch's changed keys into ``output``."""
    table = KeyedTable(spark, output, keys)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .queryName(f"{query_name}_{uuid.uuid4().hex[:6]}").foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --------------------------------------------------------------------------- daily appointment load

DAILY_LOAD_SCHEMA = StructType([
    StructField("day", DateType()), StructField("hosp_name", StringType()),
    StructField("appointments", LongType()), StructField("slotted", LongType()),
    StructField("status_1_or_5", LongType())])


def daily_load(appointments: DataFrame) -> DataFrame:
    rows = appointments.where(F.col("appointment_date").isNotNull())
    return (rows.groupBy(day_of("appointment_date").alias("day"), "hosp_name")
            .agg(F.count(F.lit(1)).alias("appointments"),
                 _count_if(non_blank("appointment_time_slot")).alias("slotted"),
                 _count_if(F.col("appointment_status").isin(1, 5)).alias("status_1_or_5")))


def stream_daily_load(spark: SparkSession, feed: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None):
    _use_rocksdb(spark)
    stream = file_order_stream(spark, feed, SCHEMAS["patient_appointment"], max_files_per_trigger)
    return run_keyed_aggregation(spark, daily_load(stream), ["day", "hosp_name"], output, checkpoint,
                                 "appointment_daily_load")


def appointment_stream_daily_load(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily appointment load per hospital, maintained from the appointment feed."""
    base = _job_dir(spark, "appointment_daily_load", state_dir)
    q = stream_daily_load(spark, resolve_table(spark, source_dir, "patient_appointment"), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return KeyedTable(spark, f"{base}/table", ["day", "hosp_name"]).read(DAILY_LOAD_SCHEMA)


# --------------------------------------------------------------------------- daily feedback

FEEDBACK_DAILY_SCHEMA = StructType([
    StructField("feedback_date", DateType()), StructField("hosp_name", StringType()),
    StructField("rows", LongType()), StructField("absent", LongType()), StructField("unknown", LongType())])


def feedback_daily(feedback: DataFrame) -> DataFrame:
    return (feedback.groupBy("feedback_date", "hosp_name")
            .agg(F.count(F.lit(1)).alias("rows"), _count_if(F.col("is_absent") == F.lit(True)).alias("absent"),
                 _count_if(F.col("is_absent").isNull()).alias("unknown")))


def stream_feedback_daily(spark: SparkSession, feed: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    _use_rocksdb(spark)
    stream = file_order_stream(spark, feed, SCHEMAS["patient_feedback"], max_files_per_trigger)
    return run_keyed_aggregation(spark, feedback_daily(stream), ["feedback_date", "hosp_name"], output,
                                 checkpoint, "feedback_daily")


def feedback_stream_daily(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily feedback counts per hospital, maintained from the feedback feed."""
    base = _job_dir(spark, "feedback_daily", state_dir)
    q = stream_feedback_daily(spark, resolve_table(spark, source_dir, "patient_feedback"), f"{base}/table",
                              f"{base}/checkpoint")
    q.awaitTermination()
    return KeyedTable(spark, f"{base}/table", ["feedback_date", "hosp_name"]).read(FEEDBACK_DAILY_SCHEMA)


# --------------------------------------------------------------------------- per-patient attendance

ATTENDANCE_SCHEMA = StructType([
    StructField("patient_id", LongType()), StructField("sessions", LongType()), StructField("absent", LongType()),
    StructField("attended", LongType()), StructField("last_session", DateType()),
    StructField("last_absent", BooleanType())])


def attendance(sessions: DataFrame) -> DataFrame:
    """Running attendance per patient.

    The latest session's absence is kept as ``max(struct(date, rank))`` with
    rank TRUE > FALSE > NULL, an aggregate whose state is one struct per
    patient, so late rows with older dates never lower it.
    """
    rank = F.when(F.col("is_absent") == F.lit(True), 2).when(F.col("is_absent") == F.lit(False), 1).otherwise(0)
    agg = (sessions.groupBy("patient_id")
           .agg(F.count(F.lit(1)).alias("sessions"), _count_if(F.col("is_absent") == F.lit(True)).alias("absent"),
                _count_if(F.col("is_absent") == F.lit(False)).alias("attended"),
                F.max(F.struct(F.col("session_date"), rank.alias("rank"))).alias("_last")))
    return agg.select("patient_id", "sessions", "absent", "attended", F.col("_last.session_date").alias("last_session"),
                      F.when(F.col("_last.rank") == 2, True).when(F.col("_last.rank") == 1, False)
                      .cast("boolean").alias("last_absent"))


def stream_attendance(spark: SparkSession, feed: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None):
    _use_rocksdb(spark)
    stream = file_order_stream(spark, feed, SCHEMAS["patient_session"], max_files_per_trigger)
    return run_keyed_aggregation(spark, attendance(stream), ["patient_id"], output, checkpoint, "session_attendance")


def session_stream_attendance(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-patient running attendance, maintained from the session feed."""
    base = _job_dir(spark, "session_attendance", state_dir)
    q = stream_attendance(spark, resolve_table(spark, source_dir, "patient_session"), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return KeyedTable(spark, f"{base}/table", ["patient_id"]).read(ATTENDANCE_SCHEMA)


# --------------------------------------------------------------------------- late appointment entries

LATE_ENTRY_SCHEMA = StructType([
    StructField("entry_day", DateType()), StructField("hosp_name", StringType()),
    StructField("late", LongType()), StructField("max_delay_days", IntegerType())])

#: An appointment entered more than this many seconds after it happened is a late entry.
LATE_AFTER_SECONDS = 24 * 3600


def late_entries(appointments: DataFrame) -> DataFrame:
    delay = F.timestamp_diff("SECOND", F.col("appointment_date"), F.col("date_created"))
    late = appointments.where(F.col("appointment_date").isNotNull() & (F.col("date_created") > F.col("appointment_date") + F.make_dt_interval(secs=F.lit(LATE_AFTER_SECONDS))))
    return (late.groupBy(day_of("date_created").alias("entry_day"), "hosp_name")
            .agg(F.count(F.lit(1)).alias("late"),
                 F.max(F.floor(delay / 86400)).cast("int").alias("max_delay_days")))


def stream_late_entries(spark: SparkSession, feed: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    _use_rocksdb(spark)
    stream = file_order_stream(spark, feed, SCHEMAS["patient_appointment"], max_files_per_trigger)
    return run_keyed_aggregation(spark, late_entries(stream), ["entry_day", "hosp_name"], output, checkpoint,
                                 "late_entries")


def appointment_late_entry_monitor(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Appointments entered more than a day after they happened, by entry day and hospital."""
    base = _job_dir(spark, "late_entries", state_dir)
    q = stream_late_entries(spark, resolve_table(spark, source_dir, "patient_appointment"), f"{base}/table",
                            f"{base}/checkpoint")
    q.awaitTermination()
    return KeyedTable(spark, f"{base}/table", ["entry_day", "hosp_name"]).read(LATE_ENTRY_SCHEMA)


# --------------------------------------------------------------------------- lead-API landing

LANDED_LEADS_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("stage_id", IntegerType()),
    StructField("page_offset", LongType()), StructField("position", IntegerType()),
    StructField("fields", MapType(StringType(), StringType()))])


def stream_lead_landing(spark: SparkSession, feed: str, landed: str, quarantine: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    """Unnest arriving lead-API responses into a landed table; unparseable 200s go to quarantine."""
    records_log, bad_log = AppendLog(spark, landed), AppendLog(spark, quarantine)
    stream = file_order_stream(spark, feed, SCHEMAS["lead_responses"], max_files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            records = unnest_responses(batch)
            bad_log.write(unparseable_responses(batch), batch_id)
            records_log.write(records, batch_id)
        finally:
            batch.unpersist()

    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .queryName(f"lead_landing_{uuid.uuid4().hex[:6]}").foreachBatch(land)
            .trigger(availableNow=True).start())


def lead_response_stream_landing(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Lead records landed from the response feed, each exactly once."""
    base = _job_dir(spark, "lead_landing", state_dir)
    q = stream_lead_landing(spark, resolve_table(spark, source_dir, "lead_responses"), f"{base}/landed",
                            f"{base}/quarantine", f"{base}/checkpoint")
    q.awaitTermination()
    return AppendLog(spark, f"{base}/landed").read(LANDED_LEADS_SCHEMA)


# --------------------------------------------------------------------------- reference SQL
# Once a feed is consumed, each streaming result equals one batch aggregation.

_SQL = {
    "appointment_stream_daily_load": """
SELECT CAST(appointment_date AS DATE) AS day, hosp_name, count(*) AS appointments,
       count(*) FILTER (WHERE appointment_time_slot IS NOT NULL AND appointment_time_slot <> '') AS slotted,
       count(*) FILTER (WHERE appointment_status IN (1, 5)) AS status_1_or_5
FROM patient_appointment WHERE appointment_date IS NOT NULL GROUP BY ALL""",
    "feedback_stream_daily": """
SELECT feedback_date, hosp_name, count(*) AS rows, count(*) FILTER (WHERE is_absent) AS absent,
       count(*) FILTER (WHERE is_absent IS NULL) AS unknown
FROM patient_feedback GROUP BY ALL""",
    "session_stream_attendance": """
WITH last AS (
  SELECT patient_id, max(session_date) AS last_session FROM patient_session GROUP BY patient_id
)
SELECT s.patient_id, count(*) AS sessions, count(*) FILTER (WHERE s.is_absent) AS absent,
       count(*) FILTER (WHERE NOT s.is_absent) AS attended, l.last_session,
       CASE WHEN bool_or(s.is_absent) FILTER (WHERE s.session_date = l.last_session) THEN TRUE
            WHEN count(*) FILTER (WHERE s.session_date = l.last_session AND NOT s.is_absent) > 0 THEN FALSE
       END AS last_absent
FROM patient_session s JOIN last l ON l.patient_id = s.patient_id
GROUP BY s.patient_id, l.last_session""",
    "appointment_late_entry_monitor": """
SELECT CAST(date_created AS DATE) AS entry_day, hosp_name, count(*) AS late,
       CAST(max(floor(epoch(date_created - appointment_date) / 86400)) AS INTEGER) AS max_delay_days
FROM patient_appointment
WHERE appointment_date IS NOT NULL AND epoch(date_created - appointment_date) > 86400
GROUP BY ALL""",
}

APPOINTMENT_STREAM_DAILY_LOAD_SQL = _SQL["appointment_stream_daily_load"]
FEEDBACK_STREAM_DAILY_SQL = _SQL["feedback_stream_daily"]
SESSION_STREAM_ATTENDANCE_SQL = _SQL["session_stream_attendance"]
APPOINTMENT_LATE_ENTRY_MONITOR_SQL = _SQL["appointment_late_entry_monitor"]
