"""Labels the reports attach to rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Days after a plan's due date within which a new plan still counts as a (late) renewal.
GRACE_DAYS = 45

#: Plan lifecycle statuses.
NEW_PLAN, RENEWAL, LATE_RENEWAL, REVIVAL, INACTIVE = (
    "NEW PLAN", "RENEWAL", "LATE RENEWAL", "REVIVAL", "INACTIVE")

#: Visit kinds.
NEW_OPD, OLD_OPD = "NEW OPD", "OLD OPD"

#: Row categories of the feedback and session reports.
REGULAR, CSR = "Regular", "CSR"


def yes_no(flag: Column) -> Column:
    """TRUE -> 'Yes', FALSE -> 'No', NULL stays NULL."""
    return F.when(flag, F.lit("Yes")).when(~flag, F.lit("No"))


def visit_kind(has_earlier_visit: Column) -> Column:
    return F.when(has_earlier_visit, F.lit(OLD_OPD)).otherwise(F.lit(NEW_OPD))


def plan_status(start: Column, prev_start: Column, prev_due: Column,
                grace_days: int = GRACE_DAYS) -> Column:
    """Lifecycle status of a plan from its predecessor; the first matching rule wins.

    No predecessor: NEW PLAN. Started on or before the predecessor's due date:
    RENEWAL. Within the grace period after it: LATE RENEWAL. Otherwise (also
    when the predecessor has no due date): REVIVAL.
    """
    return (F.when(prev_start.isNull(), F.lit(NEW_PLAN))
            .when(start <= prev_due, F.lit(RENEWAL))
            .when(start <= F.date_add(prev_due, grace_days), F.lit(LATE_RENEWAL))
            .otherwise(F.lit(REVIVAL)))


def acquisition(prev_start: Column, has_visit: Column) -> Column:
    """On a first plan, 'After OPD' when the patient ever had a slotted visit, else 'Direct Plan'.

    ``has_visit`` is TRUE or NULL. Later plans get NULL.
    """
    first = prev_start.isNull()
    return (F.when(first & has_visit.isNull(), F.lit("Direct Plan"))
            .when(first & has_visit, F.lit("After OPD")))


def category(registered: Column, nvf_facility: Column, has_csr_record: Column) -> Column:
    """'Regular' for a registered, non-NVF patient row without a sponsored-care record; else 'CSR'."""
    regular = registered & (nvf_facility == F.lit(False)) & ~has_csr_record
    return F.when(regular, F.lit(REGULAR)).otherwise(F.lit(CSR))
