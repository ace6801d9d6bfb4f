"""The plan forecast, backtested on months the forecast did not see."""

import datetime as dt
import os

from pyspark.sql import functions as F

from caresheet.plans import forecast
from caresheet.sources.tables import ClinicTables

MEASURES = ("new_plans", "renewals", "lapses")


def test_backtest_error(spark, data_root):
    t = ClinicTables(spark, os.path.join(data_root, "sf0.1"))
    snap = t.snapshot_date
    as_of = dt.date(snap.year, snap.month, 15) - dt.timedelta(days=240)
    predicted = forecast.plan_forecast(t.plans.where(F.col("enrollment_date") <= F.lit(as_of)), as_of)
    months = sorted({r.month for r in predicted.select("month").distinct().collect()})
    assert len(months) == forecast.HORIZON_MONTHS and months[0] > as_of
    actual = forecast.actual_outcomes(t.plans, months)
    p = predicted.select("month", "hosp_id", *[F.col(m).alias(f"p_{m}") for m in MEASURES])
    a = actual.select("month", "hosp_id", *[F.col(m).cast("double").alias(f"a_{m}") for m in MEASURES])
    joined = p.join(a, ["month", "hosp_id"], "full").na.fill(0.0)
    for m in MEASURES:
        row = joined.agg(F.sum(F.abs(F.col(f"p_{m}") - F.col(f"a_{m}"))).alias("err"),
                         F.sum(f"a_{m}").alias("total"), F.sum(f"p_{m}").alias("predicted")).first()
        assert row.err / row.total < 0.3, m
        assert abs(row.predicted - row.total) / row.total < 0.15, m


def test_forecast_is_non_negative_grid(spark, sf01):
    out = forecast.monthly_plan_forecast(spark, sf01).collect()
    hospitals = {r.hosp_id for r in ClinicTables(spark, sf01).plans.select("hosp_id").distinct().collect()}
    assert len(out) == len(hospitals) * forecast.HORIZON_MONTHS
    assert all(min(r.new_plans, r.renewals, r.lapses) >= 0 for r in out)
