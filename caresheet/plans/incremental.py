"""Tables maintained by merging changes instead of rebuilding.

Next to each maintained table, fingerprints of its inputs are stored
(order-independent digests of row hashes per key). A run fingerprints the
current inputs, compares them with the stored ones, and recomputes and replaces
only the keys behind a difference; keys that disappeared are deleted. When nothing changed, no new version is written, so
a rerun over unchanged input changes nothing.

Versions are committed like micro-batches (see :mod:`caresheet.sources.batches`):
a failed run leaves the previous version current. A version holds only the
keys it changes, so a run writes in proportion to what changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.functions.dates import day_of, day_window, timestamp_day_window
from caresheet.functions.text import non_blank
from caresheet.plans.lookups import first_visit_day, prescription_flag
from caresheet.plans.plan_report import PLAN_HISTORY_MONTHS, plan_history
from caresheet.plans.visit_report import (VISIT_MONTHS, VISIT_REPORT_COLUMNS, finish_visits, visit_candidates,
                                          visit_rows)
from caresheet.session import new_work_dir, work_root
from caresheet.sources.batches import BatchTable
from caresheet.sources.published import PublishedTarget
from caresheet.sources.tables import ClinicTables

FINGERPRINT = "_fingerprint"


def fingerprint(cols: list[str]) -> Column:
    """Order-independent digest of a group's rows: their number, and the XOR and a sum of 64-bit row hashes.

    Every column enters with its NULL flag, so a value that moves to a NULL column
    is noticed. The sum notices repeated rows, which cancel out in the XOR.
    """
    row = F.xxhash64(*[part for c in cols for part in (F.col(c).isNull(), F.col(c))])
    return F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("x"), F.sum(F.shiftright(row, 32)).alias("s"))


def _changed_keys(new_prints: DataFrame, old_prints: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose fingerprint differs, or that exist on one side only (NULL keys included)."""
    cond = [new_prints[k].eqNullSafe(old_prints[k]) for k in keys]
    joined = new_prints.alias("n").join(old_prints.alias("o"), cond, "full")
    differs = ~F.col(f"n.{FINGERPRINT}").eqNullSafe(F.col(f"o.{FINGERPRINT}"))
    return joined.where(differs).select(*[F.coalesce(F.col(f"n.{k}"), F.col(f"o.{k}")).alias(k) for k in keys])


class MaintainedTable:
    """A keyed table maintained by versions that hold only the keys they change.

    The first version is full. Each later version is a delta: the recomputed
    rows of its changed keys (``rows/``) and the list of those keys
    (``keys/``), so a key that disappeared is a key listed without rows. A
    reader takes every key's rows from the latest version that touched it.
    Every ``compact_every`` versions the current table is written as a new
    full version, so a reader combines one full version with a bounded number
    of deltas.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], compact_every: int = 10):
        self.spark = spark
        self.log = BatchTable(spark, path)
        self.keys = keys
        self.compact_every = compact_every

    def _parts(self) -> list[tuple[int, str, bool]]:
        parts = [(b, f"{self.log.path}/attempts/{a}", "-full-" in a) for b, a in self.log.committed()]
        fulls = [i for i, (_, _, full) in enumerate(parts) if full]
        return parts[fulls[-1]:] if fulls else []

    def current(self) -> DataFrame | None:
        parts = self._parts()
        if not parts:
            return None
        if len(parts) == 1:
            return self.spark.read.parquet(f"{parts[0][1]}/rows")
        rows, touched = None, None
        for batch, path, full in parts:
            r = self.spark.read.parquet(f"{path}/rows").withColumn("_version", F.lit(batch))
            k = (r.select(*self.keys) if full else self.spark.read.parquet(f"{path}/keys")).withColumn(
                "_version", F.lit(batch))
            rows = r if rows is None else rows.unionByName(r)
            touched = k if touched is None else touched.unionByName(k)
        latest = touched.groupBy(*self.keys).agg(F.max("_version").alias("_latest"))
        latest = latest.select(*[F.col(k).alias(f"_l_{k}") for k in self.keys], "_latest")
        cond = [F.col(k).eqNullSafe(F.col(f"_l_{k}")) for k in self.keys] + [F.col("_version") == F.col("_latest")]
        return rows.join(latest, cond).drop("_version", "_latest", *[f"_l_{k}" for k in self.keys])

    def _write(self, version: int, kind: str, rows: DataFrame, keys: DataFrame | None = None) -> None:
        attempt = f"{version:012d}-{kind}-{uuid.uuid4().hex[:12]}"
        base = f"{self.log.path}/attempts/{attempt}"
        rows.write.mode("errorifexists").parquet(f"{base}/rows")
        if keys is not None:
            keys.write.mode("errorifexists").parquet(f"{base}/keys")
        self.log._fs().touch(f"_commits/{version:012d}.{attempt}")

    def apply(self, prints: DataFrame, recompute) -> DataFrame:
        """Replace the rows of keys whose fingerprint changed; returns the table after the run.

        ``prints`` holds (keys..., _fingerprint) for the current input;
        ``recompute(changed_keys)`` returns the new rows (with fingerprints) of
        those keys, or of all keys when ``changed_keys`` is None.
        """
        current = self.current()
        if current is None:
            return self.replace(None, recompute)
        old_prints = current.select(*self.keys, FINGERPRINT).dropDuplicates(self.keys)
        return self.replace(_changed_keys(prints, old_prints, self.keys), recompute)

    def replace(self, changed: DataFrame | None, recompute) -> DataFrame:
        """Replace the rows of the ``changed`` keys, or of all when it is None, by ``recompute(changed)``.

        Returns the table after the run. Without changed keys no version is written.
        """
        versions = self.log.committed()
        version = versions[-1][0] + 1 if versions else 0
        if changed is None:
            self._write(version, "full", recompute(None))
            return self.current()
        current = self.current()
        changed = changed.persist()
        try:
            if changed.isEmpty():
                return current
            deltas = len(self._parts()) - 1
            if deltas + 1 < self.compact_every:
                self._write(version, "delta", recompute(changed), changed)
            else:
                cond = [current[k].eqNullSafe(changed[k]) for k in self.keys]
                kept = current.join(changed, cond, "left_anti")
                self._write(version, "full", kept.unionByName(recompute(changed)))
        finally:
            changed.unpersist()
        return self.current()


def _semi(df: DataFrame, keys_df: DataFrame | None, keys: list[str]) -> DataFrame:
    if keys_df is None:
        return df
    return df.join(keys_df, [df[k].eqNullSafe(keys_df[k]) for k in keys], "left_semi")


# --------------------------------------------------------------------------- plan status table

PLAN_STATUS_COLUMNS = ("_id", "patient_id", "enrollment_date", "due_date", "prev_enrollment", "prev_due",
                       "months_with_us", "plan_status")


def merge_plan_status(spark: SparkSession, t: ClinicTables, table_path: str, as_of) -> DataFrame:
    """Bring the plan-status table in line with the plan sequence for ``as_of``, patient by patient."""
    windowed = t.plans.where(day_window("enrollment_date", as_of, PLAN_HISTORY_MONTHS))
    prints = windowed.groupBy("patient_id").agg(
        fingerprint(["_id", "enrollment_date", "due_date"]).alias(FINGERPRINT))

    def recompute(changed: DataFrame | None) -> DataFrame:
        plans = _semi(t.plans, changed, ["patient_id"])
        seq = plan_history(plans, as_of).select(*PLAN_STATUS_COLUMNS)
        return seq.join(_semi(prints, changed, ["patient_id"]), "patient_id").select(*PLAN_STATUS_COLUMNS,
                                                                                     FINGERPRINT)

    table = MaintainedTable(spark, table_path, ["patient_id"])
    return table.apply(prints, recompute).select(*PLAN_STATUS_COLUMNS)


def plan_status_table_merge(spark: SparkSession, source_dir: str, table_path: str | None = None,
                            as_of=None) -> DataFrame:
    """Keep the plan-status table current by merging only the patients whose plans changed."""
    t = ClinicTables(spark, source_dir)
    path = table_path or new_work_dir(spark, "plan_status")
    return merge_plan_status(spark, t, path, t.report_date(as_of))


# --------------------------------------------------------------------------- incremental visit report

VISIT_KEYS = ["mobile_number", "opd_date"]


#: What the visit report takes from each source, by the patient, day or appointment it belongs to.
INPUT_KEYS = ["source", "patient_id", "opd_date", "appointment_id"]


def visit_inputs(t: ClinicTables, as_of) -> DataFrame:
    """Fingerprints of all that the visit report depends on: one pass over each source, without joining them."""
    slotted = t.appointments.where(non_blank("appointment_time_slot"))
    windowed = slotted.where(timestamp_day_window("appointment_date", as_of, VISIT_MONTHS)).withColumn(
        "opd_date", day_of("appointment_date"))
    registered = [c for c in t.registration.columns if c != "patient_id"]
    parts = [
        windowed.groupBy("patient_id", "opd_date").agg(fingerprint([
            "_id", "appointment_date", "appointment_time_slot", "appointment_status", "hosp_name", "assigned_to",
            "assigned_to_role_name"]).alias(FINGERPRINT)),
        t.registration.groupBy("patient_id").agg(fingerprint(registered).alias(FINGERPRINT)),
        first_visit_day(t.appointments).groupBy("patient_id").agg(fingerprint(["first_visit_day"]).alias(FINGERPRINT)),
        prescription_flag(t.prescriptions).groupBy("patient_id").agg(fingerprint(["suggest_rpp"]).alias(FINGERPRINT)),
        t.csr_terms.where("appointmentobjectid IS NOT NULL").select(F.col("appointmentobjectid").alias("appointment_id"))
        .distinct().groupBy("appointment_id").agg(fingerprint(["appointment_id"]).alias(FINGERPRINT)),
    ]
    sources = ["visits", "registration", "first visit", "prescription", "csr"]
    empty = t.spark.createDataFrame([], "source string, patient_id long, opd_date date, appointment_id string")
    inputs = None
    for source, part in zip(sources, parts, strict=True):
        part = empty.unionByName(part.withColumn("source", F.lit(source)), allowMissingColumns=True)
        inputs = part if inputs is None else inputs.unionByName(part)
    return inputs


def changed_inputs(inputs: DataFrame, earlier: DataFrame) -> DataFrame:
    """Keys of inputs that are new, gone or different."""
    return (inputs.unionByName(earlier).groupBy(*INPUT_KEYS)
            .agg(F.count("*").alias("n"), F.min(FINGERPRINT).alias("a"), F.max(FINGERPRINT).alias("b"))
            .where("n <> 2 OR a <> b").select(*INPUT_KEYS))


def touched_visits(t: ClinicTables, as_of, table: DataFrame, changed: DataFrame) -> DataFrame:
    """Phone-days of the visit report that ``changed`` inputs may alter.

    These are the days that ``table`` reports for a changed patient, and those for
    which the patient now has a visit that could be reported.
    """
    sponsored = changed.where("source = 'csr'").select(F.col("appointment_id").alias("_id"))
    days = (t.appointments.join(sponsored, "_id", "left_semi").select("patient_id", day_of("appointment_date").alias("opd_date"))
            .union(changed.where("source = 'visits'").select("patient_id", "opd_date")).distinct())
    whole = changed.where("source NOT IN ('csr', 'visits')").select("patient_id").distinct()

    def of_changed(rows: DataFrame) -> DataFrame:
        return rows.join(days, ["patient_id", "opd_date"], "left_semi").unionByName(rows.join(whole, "patient_id", "left_semi"))

    patients = days.select("patient_id").union(whole).distinct()
    dated = t.appointments.withColumn("opd_date", day_of("appointment_date"))
    now = visit_candidates(of_changed(dated).dropDuplicates(["_id"]).drop("opd_date"),
                           t.registration.join(patients, "patient_id", "left_semi"), t.csr_terms, t.prescriptions, as_of)
    return of_changed(table).select(*VISIT_KEYS).union(now.select(*VISIT_KEYS)).distinct()


def visits_of(t: ClinicTables, as_of, keys: DataFrame | None) -> DataFrame:
    """Rows of the visit report for some phone-days, computed from the patients with these phones alone; all for None."""
    if keys is None:
        return visit_rows(t.appointments, t.registration, t.csr_terms, t.prescriptions, as_of)
    registration = _semi(t.registration, keys.select("mobile_number").distinct(), ["mobile_number"])
    theirs = t.appointments.join(registration.select("patient_id"), "patient_id", "left_semi")
    on_days = (theirs.withColumn("opd_date", day_of("appointment_date"))
               .join(keys.select("opd_date").distinct(), "opd_date", "left_semi").drop("opd_date"))
    candidates = visit_candidates(on_days, registration, t.csr_terms, t.prescriptions, as_of, first_visit_day(theirs))
    return finish_visits(_semi(candidates, keys, VISIT_KEYS))


def merge_visit_report(spark: SparkSession, t: ClinicTables, table_path: str, as_of) -> DataFrame:
    """Bring the published visit report in line with the current tables, phone-day by phone-day.

    A run fingerprints its sources and compares them with those of the run before.
    Only patients behind a difference, and those who share a touched phone, are
    joined again. Days that left the window are differences, too. The fingerprints are
    kept after the table, so a run that stops in between is made up for by the next one.
    """
    work_root(spark)
    table = MaintainedTable(spark, table_path, VISIT_KEYS)
    kept = PublishedTarget(spark, f"{table_path.rstrip('/')}-inputs", fmt="parquet")
    current, earlier = table.current(), kept.read()
    inputs = visit_inputs(t, as_of).checkpoint()
    if current is None or earlier is None:
        rows = table.replace(None, lambda keys: visits_of(t, as_of, keys))
    else:
        changed = changed_inputs(inputs, earlier).checkpoint()
        if changed.isEmpty():
            return current.select(*VISIT_REPORT_COLUMNS)
        rows = table.replace(touched_visits(t, as_of, current, changed), lambda keys: visits_of(t, as_of, keys))
    kept.publish(inputs)
    return rows.select(*VISIT_REPORT_COLUMNS)


def visit_report_incremental(spark: SparkSession, source_dir: str, table_path: str | None = None,
                             as_of=None) -> DataFrame:
    """Maintain the visit report by replacing only the phone-days whose inputs changed."""
    t = ClinicTables(spark, source_dir)
    path = table_path or new_work_dir(spark, "visit_report")
    return merge_visit_report(spark, t, path, t.report_date(as_of))
