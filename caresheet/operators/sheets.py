"""Export profiles: how each report's columns become spreadsheet cells.

A profile says which dates become day-first text, which ids must stay text in a
spreadsheet (so a phone is not shown as 9.0E+09), and how the remaining cells are
typed. It is a single projection, so exporting adds no pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caresheet.functions.cells import all_text, day_first, protected_digits, protected_text, text_number, typed_cell
from caresheet.functions.dates import text_day


def sheet_cells(df: DataFrame, day_first_columns=(), text_id_columns=(), number_columns=()) -> DataFrame:
    """Typed spreadsheet cells for every column of ``df``, in order.

    Text in a date column is read as a date, blank if it is none, and text in a
    number column as a number, empty if it is none.
    """
    cols = []
    for field in df.schema.fields:
        is_text = isinstance(field.dataType, StringType)
        if field.name in day_first_columns:
            cols.append(day_first(text_day(field.name) if is_text else field.name).alias(field.name))
        elif field.name in text_id_columns:
            cols.append((protected_text if is_text else protected_digits)(field.name).alias(field.name))
        elif field.name in number_columns and is_text:
            cols.append(text_number(field.name).alias(field.name))
        else:
            cols.append(typed_cell(field.name, field.dataType).alias(field.name))
    return df.select(*cols)


def plan_cells(report: DataFrame) -> DataFrame:
    """Plan report cells: day-first dates, phone and reference ids kept as text, numbers typed."""
    return sheet_cells(report, day_first_columns=("enrollment_date", "due_date"),
                       text_id_columns=("mobile_number", "patient_ref_id"))


def feedback_cells(report: DataFrame) -> DataFrame:
    """Feedback report cells: day-first date, absence as 1/0, numbers typed."""
    return sheet_cells(report, day_first_columns=("feedback_date",))


def session_cells(report: DataFrame) -> DataFrame:
    """Session report cells: day-first date, absence as 1/0, numbers typed."""
    return sheet_cells(report, day_first_columns=("session_date",))


def visit_cells(report: DataFrame) -> DataFrame:
    """Visit report cells: every value text, ISO dates, missing values blank."""
    return report.select(*all_text(report.schema))


def lead_cells(leads: DataFrame) -> DataFrame:
    """Lead sheet cells: day-first dates read from text, ids and phones kept as text, the stage as a number."""
    return sheet_cells(leads.withColumn("lead_id", F.concat(F.lit("'"), "lead_id")),
                       day_first_columns=("lead_created_at", "nextcallback_at", "last_updated"),
                       text_id_columns=("lead_phone",), number_columns=("lead_stage",))
