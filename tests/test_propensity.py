"""Propensity scores reach their held-out quality and cover exactly the rows they should."""

import datetime as dt

from pyspark.sql import functions as F

from caresheet.plans import propensity
from caresheet.sources.tables import ClinicTables


def test_renewal_model_quality(spark, sf01):
    assert propensity.renewal_quality(spark, sf01) >= 0.60


def test_renewal_scores_cover_plans_due_soon(spark, sf01):
    t = ClinicTables(spark, sf01)
    day = t.snapshot_date
    due = t.plans.where(F.col("enrollment_date").isNotNull() & F.col("due_date").between(
        F.lit(day), F.lit(day + dt.timedelta(days=60)))).select("_id")
    scored = propensity.plan_renewal_propensity(spark, sf01)
    assert sorted(r._id for r in scored.collect()) == sorted(r._id for r in due.collect())
    bounds = scored.agg(F.min("renewal_probability"), F.max("renewal_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_renewal_features_are_computed_once(spark, sf001, monkeypatch):
    compute, plans = propensity.plan_features, []

    def kept(*args):
        plans.append(compute(*args))
        return plans[-1]

    monkeypatch.setattr(propensity, "plan_features", kept)
    scored = propensity.plan_renewal_propensity(spark, sf001)
    assert len(plans) == 1
    # Scores come from the stored features: no clinic table but the plans is read again.
    assert not any("session" in path or "appointment" in path for path in scored.inputFiles())


def test_absence_model_quality(spark, sf01):
    auc, loss, base = propensity.absence_quality(spark, sf01)
    assert auc >= 0.60 and loss < base


def test_absence_scores_one_row_per_patient_seen(spark, sf01):
    t = ClinicTables(spark, sf01)
    seen = t.sessions.where(F.col("session_date") < F.lit(t.snapshot_date)).select("patient_id").distinct().count()
    scored = propensity.session_absence_propensity(spark, sf01)
    assert scored.count() == seen == scored.select("patient_id").distinct().count()
