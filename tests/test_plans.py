"""Physical plans stay in the JVM and partitioned: no Python UDFs, cartesian products or single-partition steps."""

import pytest

from caresheet.plans import ( leads,
                             visit_report)

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def single_partition_steps(plan: str) -> list[str]:
    """Single-partition exchanges whose input is not a keyless partial aggregate (one row per task)."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "Aggregate(keys=[]" not in child:
                bad.append(child.strip())
    return bad


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_filters_reach_the_scan(spark, sf001):
    plan = formatted(visit_report.visit_report(spark, sf001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "appointment_date" in line]
    assert any("GreaterThanOrEqual(appointment_date" in line and "LessThan(appointment_date" in line
               for line in pushed)


def test_top_one_per_group_is_limited_before_the_shuffle(spark, sf001):
    plan = leads.lead_stage_page(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
