"""Propensity scores: will a patient renew a plan falling due, will they miss their next session.

Features are built with DataFrame joins and windows, strictly from facts dated
before the moment being predicted; the models are Spark MLlib logistic
regressions, trained and applied on executors. Each job can also report its
held-out quality (ROC AUC, and log loss against the base rate) so a schedule
can refuse to publish a degraded model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresheet.functions.dates import day_of
from caresheet.functions.labels import GRACE_DAYS
from caresheet.functions.text import non_blank
from caresheet.operators.sequences import earlier_days, next_later_day, previous_rows
from caresheet.session import work_root
from caresheet.sources.tables import ClinicTables

#: Plans due within this many days after the report date are scored.
SCORING_HORIZON_DAYS = 60

_EPOCH = dt.date(1970, 1, 1)


def _epoch_day(col: Column | str) -> Column:
    return F.datediff(F.col(col) if isinstance(col, str) else col, F.lit(_EPOCH))


def fit_logistic(train: DataFrame, features: list[str]):
    assembler = VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model]).fit(train)


def probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


#: Score bins for ROC AUC; ties inside a bin count as half, so the error is below 1 / AUC_BINS.
AUC_BINS = 100_000


def auc(scored: DataFrame, label: str = "label", score: str = "score") -> float:
    """Area under the ROC curve of ``score`` for a 0/1 ``label``.

    Positives and negatives are counted per score bin in one aggregation (at
    most ``AUC_BINS`` rows reach the driver), then the Mann-Whitney sum runs
    over the ordered bins.
    """
    binned = (scored.select(F.floor(F.col(score) * AUC_BINS).alias("bin"), F.col(label).alias("y"))
              .groupBy("bin").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg")).collect())
    total_pos = sum(r["pos"] for r in binned)
    total_neg = sum(r["neg"] for r in binned)
    if not total_pos or not total_neg:
        return float("nan")
    below, wins = 0, 0.0
    for r in sorted(binned, key=lambda r: r["bin"]):
        wins += r["pos"] * (below + 0.5 * r["neg"])
        below += r["neg"]
    return wins / (total_pos * total_neg)


def log_loss(scored: DataFrame, label: str = "label", score: str = "score") -> float:
    p = F.least(F.greatest(F.col(score), F.lit(1e-9)), F.lit(1 - 1e-9))
    y = F.col(label)
    row = scored.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("ll")).first()
    return float(row["ll"])


# --------------------------------------------------------------------------- plan renewal

PLAN_FEATURES = ["plan_days", "amount", "prior_plans", "prior_renewed_share", "prev_gap_days", "first_plan",
                 "sessions", "has_sessions", "absent_share", "absent_share_sq", "feedback", "visits",
                 "days_since_session"]


def renewal_labels(plans: DataFrame) -> DataFrame:
    """Each plan with a due date, with label 1 when the patient starts a later plan (any plan) by due date + 45 days."""
    with_next = next_later_day(plans, "patient_id", "enrollment_date", "next_enrolment")
    dated = with_next.where(F.col("due_date").isNotNull())
    return dated.withColumn(
        "label", F.coalesce((F.col("next_enrolment") <= F.date_add("due_date", GRACE_DAYS)).cast("int"), F.lit(0)))


def _per_plan_activity(plans: DataFrame, events: DataFrame, date_col: str, aggs: list[Column],
                       cutoff: dt.date) -> DataFrame:
    """Aggregate a patient's events inside each plan's [enrolment, min(due, cutoff)] period.

    Events are first reduced to one row per patient and day, then joined to
    each plan month by (patient, month), so the work per plan is bounded by
    its months, not by all pairs of the patient's plans and events.
    """
    end = F.least(F.col("due_date"), F.lit(cutoff))
    months = (plans.where(F.col("enrollment_date") <= end)
              .select("_id", "patient_id", "enrollment_date", end.alias("end"),
                      F.explode(F.sequence(F.trunc("enrollment_date", "month"), F.trunc(end, "month"),
                                           F.expr("INTERVAL 1 MONTH"))).alias("month")))
    daily = events.withColumn("day", day_of(date_col)).withColumn("month", F.trunc("day", "month"))
    joined = months.join(daily, ["patient_id", "month"]).where(
        (F.col("day") >= F.col("enrollment_date")) & (F.col("day") <= F.col("end")))
    return joined.groupBy("_id").agg(*aggs)


def plan_features(t: ClinicTables, plans: DataFrame, cutoff: dt.date) -> DataFrame:
    """Features of ``plans`` (a subset of the plan table) from facts dated on or before min(due date, cutoff).

    Plan history (earlier plans, the previous due date) comes from the whole
    plan table, so a plan's features do not depend on which plans are scored.
    """
    # A plan enrolled on an earlier day has its outcome settled by this plan's enrolment, so its label
    # is a known fact here; plans of the same day are left out, their outcome is still open.
    labelled = earlier_days(renewal_labels(t.plans), "patient_id", "enrollment_date", {
        "prior_plans": (F.count(F.lit(1)), F.sum), "prior_renewed": (F.sum("label"), F.sum)})
    history = (previous_rows(labelled, "patient_id", "enrollment_date", "_id", "due_date")
               .withColumn("prior_plans", F.coalesce("prior_plans", F.lit(0)))
               .withColumn("prior_renewed_share",
                           (F.coalesce(F.col("prior_renewed"), F.lit(0)) + 1) / (F.col("prior_plans") + 2))
            .withColumn("prev_due", F.col("prev_due_date"))
            .withColumn("prev_gap_days", F.coalesce(F.datediff("enrollment_date", "prev_due"), F.lit(0)))
            .withColumn("first_plan", F.col("prev_due").isNull().cast("int"))
            .withColumn("plan_days", F.coalesce(F.datediff("due_date", "enrollment_date"), F.lit(0)))
            .withColumn("amount", F.col("amount").cast("double")))
    base = history.join(plans.select("_id"), "_id", "left_semi")
    sessions = t.sessions.groupBy("patient_id", "session_date").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_absent") == F.lit(True), 1)).alias("a"))
    s = _per_plan_activity(base, sessions, "session_date",
                           [F.sum("n").alias("sessions"), F.sum("a").alias("absent"),
                            F.max("day").alias("last_session")], cutoff)
    feedback = t.feedback.groupBy("patient_id", "feedback_date").agg(F.count(F.lit(1)).alias("n"))
    f = _per_plan_activity(base, feedback, "feedback_date", [F.sum("n").alias("feedback")], cutoff)
    visits = (t.appointments.where(non_blank("appointment_time_slot") & F.col("appointment_date").isNotNull())
              .groupBy("patient_id", day_of("appointment_date").alias("visit_day"))
              .agg(F.count(F.lit(1)).alias("n")))
    v = _per_plan_activity(base, visits, "visit_day", [F.sum("n").alias("visits")], cutoff)
    joined = base.join(s, "_id", "left").join(f, "_id", "left").join(v, "_id", "left")
    end = F.least(F.col("due_date"), F.lit(cutoff))
    return joined.select(
        "_id", "patient_id", "due_date", "plan_days", F.coalesce("amount", F.lit(0.0)).alias("amount"),
        "prior_plans", "prior_renewed_share", "prev_gap_days", "first_plan",
        F.coalesce("sessions", F.lit(0)).cast("double").alias("sessions"),
        (F.coalesce("sessions", F.lit(0)) > 0).cast("double").alias("has_sessions"),
        (F.coalesce("absent", F.lit(0)) / F.greatest(F.coalesce("sessions", F.lit(0)), F.lit(1))).alias("absent_share"),
        F.pow(F.coalesce("absent", F.lit(0)) / F.greatest(F.coalesce("sessions", F.lit(0)), F.lit(1)), 2)
        .alias("absent_share_sq"),
        F.coalesce("feedback", F.lit(0)).cast("double").alias("feedback"),
        F.coalesce("visits", F.lit(0)).cast("double").alias("visits"),
        F.coalesce(F.datediff(end, "last_session"), F.col("plan_days")).cast("double").alias("days_since_session"))


def _known_renewals(labelled: DataFrame, cutoff: dt.date) -> DataFrame:
    """Plans of which it was known at ``cutoff`` whether they were renewed."""
    # A plan without an enrolment date is scored, but says nothing about what follows an enrolment.
    return labelled.where(F.col("enrollment_date").isNotNull() & (F.date_add("due_date", GRACE_DAYS) < F.lit(cutoff)))


def _renewal_model(features: DataFrame, known: DataFrame):
    return fit_logistic(features.join(known.select("_id", "label"), "_id"), PLAN_FEATURES)


def score_renewals(t: ClinicTables, as_of: dt.date) -> DataFrame:
    labelled = renewal_labels(t.plans)
    known = _known_renewals(labelled, as_of)
    due_soon = labelled.where(F.col("due_date").between(F.lit(as_of),
                                                        F.lit(as_of + dt.timedelta(days=SCORING_HORIZON_DAYS))))
    work_root(t.spark)
    # Scaling, fitting and scoring all read the features, so they are kept.
    features = plan_features(t, known.unionByName(due_soon), as_of).checkpoint()
    model = _renewal_model(features, known)
    scored = model.transform(features.join(due_soon.select("_id"), "_id", "left_semi"))
    return scored.select("_id", "patient_id", probability(scored).alias("renewal_probability"))


def renewal_quality(spark: SparkSession, source_dir: str, as_of=None) -> float:
    """AUC of a model trained with cutoff as_of - 180 on plans due in [as_of - 180, as_of - 90)."""
    t = ClinicTables(spark, source_dir)
    day = t.report_date(as_of)
    cutoff = day - dt.timedelta(days=180)
    labelled = renewal_labels(t.plans)
    known = _known_renewals(labelled, cutoff)
    model = _renewal_model(plan_features(t, known, cutoff), known)
    held_out = labelled.where(F.col("due_date").between(F.lit(cutoff), F.lit(day - dt.timedelta(days=91))))
    scored = model.transform(plan_features(t, held_out, day).drop("label")).join(
        held_out.select("_id", "label"), "_id")
    return auc(scored.withColumn("score", probability(scored)))


def plan_renewal_propensity(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Probability that each plan falling due in the next 60 days is renewed within the grace period."""
    t = ClinicTables(spark, source_dir)
    return score_renewals(t, t.report_date(as_of))


# --------------------------------------------------------------------------- session absence

SESSION_FEATURES = ["prior_sessions", "prior_absent_share", "recent_sessions", "recent_absent_share",
                    "days_since_prev", "last_absent"]


def session_history_features(sessions: DataFrame) -> DataFrame:
    """Per patient and session day, features from the patient's sessions on earlier days only.

    Sessions are first counted per patient and day; running windows over
    earlier days then give the history as it stood before that day.
    """
    daily = (sessions.groupBy("patient_id", "session_date")
             .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_absent").isNotNull(), 1)).alias("k"),
                  F.count(F.when(F.col("is_absent") == F.lit(True), 1)).alias("a")))
    key = _epoch_day("session_date")
    before = Window.partitionBy("patient_id").orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
    recent = Window.partitionBy("patient_id").orderBy(key).rangeBetween(-30, -1)
    last_before = Window.partitionBy("patient_id").orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
    feats = (daily
             .withColumn("prior_sessions", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("double"))
             .withColumn("prior_known", F.coalesce(F.sum("k").over(before), F.lit(0)))
             .withColumn("prior_absent", F.coalesce(F.sum("a").over(before), F.lit(0)))
             .withColumn("recent_sessions", F.coalesce(F.sum("n").over(recent), F.lit(0)).cast("double"))
             .withColumn("recent_known", F.coalesce(F.sum("k").over(recent), F.lit(0)))
             .withColumn("recent_absent", F.coalesce(F.sum("a").over(recent), F.lit(0)))
             .withColumn("prev_day", F.max("session_date").over(last_before))
             .withColumn("prev_day_absent", F.last(F.when(F.col("k") > 0, (F.col("a") > 0).cast("int")), True)
                         .over(last_before)))
    return feats.select(
        "patient_id", "session_date",
        "prior_sessions",
        ((F.col("prior_absent") + 1) / (F.col("prior_known") + 2)).alias("prior_absent_share"),
        "recent_sessions",
        ((F.col("recent_absent") + 1) / (F.col("recent_known") + 2)).alias("recent_absent_share"),
        F.coalesce(F.datediff("session_date", "prev_day"), F.lit(365)).cast("double").alias("days_since_prev"),
        F.coalesce("prev_day_absent", F.lit(0)).cast("double").alias("last_absent"))


def _scoring_rows(sessions: DataFrame, as_of: dt.date) -> DataFrame:
    """One pseudo-session per patient on ``as_of``, so the same windows give features as of that day."""
    patients = sessions.where(F.col("session_date") < F.lit(as_of)).select("patient_id").distinct()
    return patients.select("patient_id", F.lit(as_of).alias("session_date"),
                           F.lit(None).cast("boolean").alias("is_absent"))


def _absence_model(sessions: DataFrame, before: dt.date):
    history = sessions.where(F.col("session_date") < F.lit(before))
    feats = session_history_features(history)
    examples = (history.where(F.col("is_absent").isNotNull())
                .select("patient_id", "session_date", F.col("is_absent").cast("int").alias("label"))
                .join(feats, ["patient_id", "session_date"]))
    return fit_logistic(examples, SESSION_FEATURES), examples


def score_absence(sessions: DataFrame, as_of: dt.date) -> DataFrame:
    model, _ = _absence_model(sessions, as_of - dt.timedelta(days=30))
    known = sessions.where(F.col("session_date") < F.lit(as_of)).select("patient_id", "session_date", "is_absent")
    rows = known.unionByName(_scoring_rows(sessions, as_of))
    feats = session_history_features(rows).where(F.col("session_date") == F.lit(as_of))
    scored = model.transform(feats)
    return scored.select("patient_id", probability(scored).alias("absence_probability"))


def absence_quality(spark: SparkSession, source_dir: str, as_of=None) -> tuple[float, float, float]:
    """(AUC, log loss, base-rate log loss) over sessions in [as_of - 30, as_of), scored per patient."""
    t = ClinicTables(spark, source_dir)
    day = t.report_date(as_of)
    scores = score_absence(t.sessions, day)
    _, examples = _absence_model(t.sessions, day - dt.timedelta(days=30))
    base = examples.agg(F.avg("label").alias("p")).first()["p"]
    held = (t.sessions.where(F.col("session_date").between(F.lit(day - dt.timedelta(days=30)),
                                                           F.lit(day - dt.timedelta(days=1)))
                             & F.col("is_absent").isNotNull())
            .select("patient_id", F.col("is_absent").cast("int").alias("label"))
            .join(scores, "patient_id").withColumn("score", F.col("absence_probability")))
    return auc(held), log_loss(held), log_loss(held.withColumn("score", F.lit(float(base))))


def session_absence_propensity(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per patient, the probability of missing a session on the report date."""
    t = ClinicTables(spark, source_dir)
    return score_absence(t.sessions, t.report_date(as_of))
