"""Hand-worked cases for the plan, visit, feedback and session reports.

All patients, phones and dates below are made up for the test. The report
date is 2024-06-15, so the 12-month window starts on 2023-06-01 and the
24-month window on 2022-06-01.
"""

import datetime as dt
from decimal import Decimal

import pytest

from caresheet.plans.event_reports import feedback_rows, session_rows
from caresheet.plans.visit_report import visit_rows
from caresheet.sources.tables import ClinicTables
from tests.builder import d, ts, write_tables

AS_OF = dt.date(2024, 6, 15)


def patient(pid, name="Asha Rao", phone=None, lead="Website", nvf=False, revoked=False):
    return {"patient_id": pid, "patient_name": name, "gender_name": "Female",
            "mobile_number": phone if phone is not None else f"98{pid:08d}", "lead_source": lead,
            "marketing_person_name": "M1", "amount": Decimal("500.50"), "is_nvf_facility": nvf,
            "is_nvf_support_revoked": revoked}


def plan(pid, pid_seq, start, due, remark=None, amount="1000.50"):
    return {"_id": f"p{pid:04d}{pid_seq}", "patient_id": pid, "enrollment_date": d(start),
            "due_date": d(due) if due else None, "remark": remark, "hosp_id": 1, "hosp_name": "H1",
            "assigned_to": 7, "counsellor_user_id": 8, "patient_ref_id": 100000 + pid, "package_name": "Basic",
            "amount": Decimal(amount)}


def appt(aid, pid, when, slot="10:00", status=1, rpp=None):
    return {"_id": aid, "patient_id": pid, "patient_rpp_id": rpp, "appointment_date": ts(when),
            "appointment_time_slot": slot, "appointment_status": status, "hosp_name": "H1", "assigned_to": 5,
            "assigned_to_role_name": "Psychologist", "date_created": ts(when)}


def statuses(rows):
    return [(r.plan_status, r.months_with_us) for r in rows]


@pytest.fixture(scope="module")
def visit_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("visits"))
    regs = [patient(i) for i in range(21, 25)]
    regs += [patient(25, phone="9811111111"), patient(26, phone="9811111111"),
             patient(27, phone=""), patient(28), patient(29, nvf=None)]
    regs[-2]["mobile_number"] = "9822222222"
    appts = [
        appt("v1", 21, "2024-01-10 09:00:00"), appt("v2", 21, "2024-01-10 15:00:00"),
        appt("v3", 22, "2020-01-01 10:00:00", status=2), appt("v4", 22, "2024-01-10 10:00:00"),
        appt("v5", 23, "2024-01-09 10:00:00", slot=""), appt("v6", 23, "2024-01-10 10:00:00"),
        appt("v7", 24, "2023-05-31 10:00:00"), appt("v8", 24, "2023-06-01 10:00:00"),
        appt("v9", 24, "2024-06-15 23:00:00"), appt("v10", 24, "2024-06-16 10:00:00"),
        appt("v11", 25, "2024-02-01 09:00:00"), appt("v12", 26, "2024-02-01 11:00:00"),
        appt("v13", 28, "2024-03-01 10:00:00"), appt("v14", 29, "2024-03-01 10:00:00"),
    ]
    rx = [{"patient_id": 28, "suggest_rpp": True}, {"patient_id": 28, "suggest_rpp": False}]
    write_tables(spark, folder, {"patient_registration": regs, "patient_appointment": appts,
                                 "patient_prescription": rx})
    t = ClinicTables(spark, folder)
    rows = visit_rows(t.appointments, t.registration, t.csr_terms, t.prescriptions, AS_OF).collect()
    out = {}
    for r in rows:
        out.setdefault(r.patient_id, []).append(r)
    return out


def test_latest_visit_of_the_day(visit_tables):
    [row] = visit_tables[21]
    assert row.opd_status == "NEW OPD" and row.opd_date == d("2024-01-10")


def test_earlier_visit_of_any_status_makes_repeat(visit_tables):
    assert [r.opd_status for r in visit_tables[22]] == ["OLD OPD"]


def test_unslotted_visit_is_not_a_prior_visit(visit_tables):
    assert [r.opd_status for r in visit_tables[23]] == ["NEW OPD"]


def test_window_bounds(visit_tables):
    rows = sorted(visit_tables[24], key=lambda r: r.opd_date)
    assert [(r.opd_date, r.opd_status) for r in rows] == [(d("2023-06-01"), "OLD OPD"), (d("2024-06-15"), "OLD OPD")]


def test_shared_phone_keeps_later_visit(visit_tables):
    assert 25 not in visit_tables and len(visit_tables[26]) == 1


def test_conflicting_prescriptions_and_nvf(visit_tables):
    assert [r.is_suggest_rpp for r in visit_tables[28]] == ["Yes"]
    assert visit_tables[28][0].amount == 501
    assert 29 not in visit_tables


@pytest.fixture(scope="module")
def event_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("events"))
    regs = [patient(31, name="test"), patient(32), patient(33, nvf=True), patient(34, nvf=None)]
    csr = [{"patientid": 32}, {"patientid": 32}]
    fb = [{"patient_id": p, "hosp_name": "H1", "feedback_date": d("2024-01-01"), "is_absent": False,
           "updated_by_user_id": 4101, "date_created": ts("2024-01-01 10:00:00")} for p in (31, 32, 33, 34, 35)]
    ss = [{"patient_id": p, "session_date": d("2024-01-01"), "is_absent": None, "created_by_user_id": 4102,
           "date_created": ts("2024-01-01 10:00:00")} for p in (31, 32, 35)]
    write_tables(spark, folder, {"patient_registration": regs, "patient_csr_terms": csr, "patient_feedback": fb,
                                 "patient_session": ss})
    return ClinicTables(spark, folder)


def test_feedback_categories(event_tables):
    t = event_tables
    rows = feedback_rows(t.feedback, t.registration, t.csr_terms, AS_OF).collect()
    got = sorted((r.patient_id, r.category_type, r.lead_source) for r in rows)
    assert got == [(31, "Regular", "Website"), (32, "CSR", "Website"), (32, "CSR", "Website"),
                   (33, "CSR", "Website"), (34, "CSR", "Website"), (35, "CSR", None)]


def test_session_categories(event_tables):
    t = event_tables
    rows = session_rows(t.sessions, t.registration, t.csr_terms, AS_OF).collect()
    assert sorted(r.category_type for r in rows) == ["CSR", "CSR", "CSR", "Regular"]
    assert rows[0].__fields__ == ["created_by_user_id", "session_date", "lead_source", "is_absent", "category_type"]
