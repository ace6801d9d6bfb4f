"""Properties over generated plan tables: Spark's sequences equal a plain sequential walk."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caresheet.plans.patients import episodes
from caresheet.sources.tables import SCHEMAS

AS_OF = dt.date(2024, 6, 15)
START = dt.date(2022, 6, 1)
BASE = dt.date(2022, 3, 1)

# Plans made up for the test: (patient, start offset in days, length in days or None for no due date).
PLANS = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 900), st.one_of(st.none(), st.integers(-5, 120))),
                 min_size=1, max_size=30)


def _frame(spark, plans):
    rows = []
    for i, (patient, start, length) in enumerate(plans):
        enrol = BASE + dt.timedelta(days=start)
        due = None if length is None else enrol + dt.timedelta(days=length)
        rows.append((f"p{i:03d}", patient, enrol, due, None, 1, "H1", 1, 1, 1, "Basic", Decimal("1.00")))
    return spark.createDataFrame(rows, SCHEMAS["patient_rpp_registration"]), rows


def _walk_history(rows):
    out = {}
    windowed = [r for r in rows if START <= r[2] <= AS_OF]
    for patient in {r[1] for r in windowed}:
        mine = sorted((r for r in windowed if r[1] == patient), key=lambda r: (r[2], r[0]))
        for i, r in enumerate(mine):
            prev = mine[i - 1] if i else None
            count = sum(1 for x in mine if x[2] <= r[2])
            if prev is None:
                status = "NEW PLAN"
            elif prev[3] is not None and r[2] <= prev[3]:
                status = "RENEWAL"
            elif prev[3] is not None and r[2] <= prev[3] + dt.timedelta(days=45):
                status = "LATE RENEWAL"
            else:
                status = "REVIVAL"
            out[r[0]] = (prev[2] if prev else None, prev[3] if prev else None, count, status)
    return out


def _walk_episodes(rows):
    out = []
    valid = [r for r in rows if r[3] is not None and r[3] >= r[2]]
    for patient in {r[1] for r in valid}:
        mine = sorted((r for r in valid if r[1] == patient), key=lambda r: (r[2], r[0]))
        current = None
        number = 0
        for r in mine:
            if current is None or r[2] > current["end"] + dt.timedelta(days=45):
                if current:
                    out.append(current)
                number += 1
                current = {"patient": patient, "no": number, "start": r[2], "end": r[3], "plans": 0}
            current["end"] = max(current["end"], r[3])
            current["plans"] += 1
        out.append(current)
    return sorted((e["patient"], e["no"], e["start"], e["end"], e["plans"]) for e in out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(PLANS)
def test_care_episodes_equal_sequential_walk(spark, plans):
    df, rows = _frame(spark, plans)
    got = sorted(tuple(r) for r in episodes(df.repartition(4)).collect())
    assert got == _walk_episodes(rows)
