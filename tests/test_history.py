"""Month-end features on hand-worked rows, all made up for the test."""

import datetime as dt

from caresheet.plans.history import month_features
from caresheet.sources.tables import ClinicTables
from tests.builder import d, ts, write_tables


def test_late_entries_never_change_earlier_months(spark, scratch):
    def visit(day, entered, slot="10:00", patient=1):
        return {"_id": day + entered, "patient_id": patient, "appointment_date": ts(f"{day} 10:00:00"), "appointment_time_slot": slot,
                "date_created": ts(f"{entered} 09:00:00")}

    def session(day, entered, absent):
        return {"patient_id": 1, "session_date": d(day), "is_absent": absent, "date_created": ts(f"{entered} 09:00:00")}

    folder = write_tables(spark, f"{scratch}/tables", {
        "patient_registration": [{"patient_id": 1}, {"patient_id": 2}],
        "patient_appointment": [
            visit("2024-01-01", "2024-03-05"),   # entered two months late, when it is still within 90 days
            visit("2024-01-02", "2023-12-20"), visit("2024-05-10", "2024-02-01"), visit("2024-02-01", "2024-02-01", slot=""),
            visit("2024-02-01", "2024-02-01", patient=3)],
        "patient_session": [session("2024-02-10", "2024-02-10", True), session("2024-02-11", "2024-04-01", None)],
        "patient_rpp_registration": [
            {"_id": "a", "patient_id": 1, "enrollment_date": d("2023-01-01"), "due_date": d("2024-02-10")},
            {"_id": "b", "patient_id": 1, "enrollment_date": d("2024-03-31"), "due_date": None}]})
    rows = month_features(ClinicTables(spark, folder), dt.date(2024, 1, 1), dt.date(2024, 4, 1)).collect()
    got = {(row["patient_id"], row["month_end"].month): tuple(row)[2:] for row in rows}
    assert len(rows) == 8 and got == {
        (1, 1): (1, 10, 1, 1, 29, 0, 0), (1, 2): (1, -19, 1, 1, 58, 1, 1),
        (1, 3): (2, -50, 2, 1, 89, 1, 1), (1, 4): (2, -80, 2, 0, 119, 2, 1),
        **{(2, month): (0, None, 0, 0, None, 0, 0) for month in range(1, 5)}}
