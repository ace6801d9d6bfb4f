"""Spreadsheet-ready forms of the four reports, published whole where a target is given.

An empty result publishes its header alone, except for visits, whose previous
output then stays. A failed run leaves the previous output as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caresheet.operators.sheets import feedback_cells, plan_cells, session_cells, visit_cells
from caresheet.plans.event_reports import feedback_report, session_report
from caresheet.plans.plan_report import plan_lifecycle_report
from caresheet.plans.visit_report import visit_report
from caresheet.sources.published import publish_sheet


def _exported(cells: DataFrame, target: str | None, keep_previous_when_empty: bool = False) -> DataFrame:
    publish_sheet(cells, target, keep_previous_when_empty)
    return cells


def plan_report_export(spark: SparkSession, source_dir: str, as_of=None, target: str | None = None) -> DataFrame:
    return _exported(plan_cells(plan_lifecycle_report(spark, source_dir, as_of)), target)


def visit_report_export(spark: SparkSession, source_dir: str, as_of=None, target: str | None = None) -> DataFrame:
    return _exported(visit_cells(visit_report(spark, source_dir, as_of)), target, keep_previous_when_empty=True)


def feedback_report_export(spark: SparkSession, source_dir: str, as_of=None, target: str | None = None) -> DataFrame:
    return _exported(feedback_cells(feedback_report(spark, source_dir, as_of)), target)


def session_report_export(spark: SparkSession, source_dir: str, as_of=None, target: str | None = None) -> DataFrame:
    return _exported(session_cells(session_report(spark, source_dir, as_of)), target)


# --------------------------------------------------------------------------- reference SQL

def _text_sql(col: str, missing=("nan", "None", "NaT", "inf", "-inf")) -> str:
    values = ", ".join(f"'{m}'" for m in missing)
    return f"CASE WHEN {col} IS NULL OR CAST({col} AS VARCHAR) IN ({values}) THEN '' ELSE CAST({col} AS VARCHAR) END"


def _day_first_sql(col: str) -> str:
    return f"coalesce(strftime({col}, '%d-%m-%Y'), '')"


def _digits_sql(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN '' ELSE '''' || CAST({col} AS VARCHAR) END"


def _export_sql(report_sql: str, columns: list[tuple[str, str]]) -> str:
    exprs = []
    for name, kind in columns:
        if kind == "int":
            exprs.append(name)
        elif kind == "flag":
            exprs.append(f"CAST({name} AS INTEGER) AS {name}")
        elif kind == "day_first":
            exprs.append(f"{_day_first_sql(name)} AS {name}")
        elif kind == "digits":
            exprs.append(f"{_digits_sql(name)} AS {name}")
        elif kind == "plain":
            exprs.append(f"{_text_sql(name, ('nan', 'None', 'NaT'))} AS {name}")
        else:
            exprs.append(f"{_text_sql(name)} AS {name}")
    return f"SELECT {', '.join(exprs)} FROM ({report_sql})"


def _reference_sql():
    from caresheet.plans.visit_report import VISIT_REPORT_COLUMNS
    plan = [("patient_id", "int"), ("hosp_id", "int"), ("assigned_to", "int"), ("gender_name", "text"),
            ("hosp_name", "text"), ("mobile_number", "digits"), ("patient_name", "text"),
            ("lead_source", "text"), ("marketing_person_name", "text"), ("psychologist_name", "text"),
            ("psychiatrist_name", "text"), ("counsellor_name", "text"), ("counsellor_user_id", "int"),
            ("enrollment_date", "day_first"), ("due_date", "day_first"), ("package_name", "text"),
            ("plan_status", "text"), ("direct_after_opd", "text"), ("patient_ref_id", "digits"),
            ("months_with_us", "int"), ("diagnosis_name", "text"), ("assessment_name", "text"),
            ("amount", "int")]
    feedback = [("patient_id", "int"), ("hosp_name", "text"), ("feedback_date", "day_first"),
                ("lead_source", "text"), ("is_absent", "flag"), ("updated_by_user_id", "int"),
                ("category_type", "text")]
    session = [("created_by_user_id", "int"), ("session_date", "day_first"), ("lead_source", "text"),
               ("is_absent", "flag"), ("category_type", "text")]
    visit = [(c, "plain") for c in VISIT_REPORT_COLUMNS]
    return (_export_sql("FROM plan_lifecycle_report", plan), _export_sql("FROM visit_report", visit),
            _export_sql("FROM feedback_report", feedback), _export_sql("FROM session_report", session))


(PLAN_REPORT_EXPORT_SQL, VISIT_REPORT_EXPORT_SQL,
 FEEDBACK_REPORT_EXPORT_SQL, SESSION_REPORT_EXPORT_SQL) = _reference_sql()
