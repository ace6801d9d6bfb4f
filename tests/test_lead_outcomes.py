"""What became of leads, against a plain walk over all pairs of leads and patients."""

import collections
import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caresheet.plans import lead_outcomes
from tests.builder import d, ts, write_tables


def _phone(text):
    digits = re.sub("[^0-9]", "", text or "")
    digits = digits[2:] if len(digits) == 12 and digits.startswith("91") else digits
    digits = digits[1:] if len(digits) == 11 and digits.startswith("0") else digits
    return digits if re.fullmatch("[6-9][0-9]{9}", digits) else None


def _leads(folder):
    latest = {}
    for page in pq.read_table(os.path.join(folder, "lead_sweep_pages.parquet")).to_pylist():
        try:
            records = json.loads(page["body"])["lead_data"] if page["status_code"] == 200 else []
        except (TypeError, KeyError, ValueError):
            continue
        for position, record in enumerate(records or []):
            lead_id = record.get("lead_id") if record.get("lead_id") is not None else record.get("id")
            key = str(lead_id if lead_id is not None else "").strip()
            seen = (page["fetched_at"], page["request_id"], position)
            if key and seen > latest.get(key, (seen[:0],))[0]:
                source = record.get("lead_source") if record.get("lead_source") is not None else record.get("source")
                phone = record.get("lead_phone") if record.get("lead_phone") is not None else record.get("mobile")
                try:
                    day = dt.date.fromisoformat((record.get("created_at") or "")[:10])
                except ValueError:
                    day = None
                latest[key] = seen, source, day, _phone(phone)
    return {key: value[1:] for key, value in latest.items()}


def _conversions(folder):
    read = {name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
            for name in ("patient_registration", "patient_appointment", "patient_rpp_registration")}
    patients = collections.defaultdict(set)
    for row in read["patient_registration"]:
        patients[_phone(row["mobile_number"])].add(row["patient_id"])
    visits, plans = collections.defaultdict(list), collections.defaultdict(list)
    for row in read["patient_appointment"]:
        if row["appointment_time_slot"] and row["appointment_date"]:
            visits[row["patient_id"]].append(row["appointment_date"].date())
    for row in read["patient_rpp_registration"]:
        if row["enrollment_date"]:
            plans[row["patient_id"]].append(row["enrollment_date"])
    counts = collections.defaultdict(lambda: [0, 0, 0, 0])
    for source, day, phone in _leads(folder).values():
        same = patients[phone] if phone else set()
        count = counts[source, day and day.replace(day=1)]
        count[0] += 1
        count[1] += bool(same)
        count[2] += bool(day) and any(visit >= day for patient in same for visit in visits[patient])
        count[3] += bool(day) and any(start >= day for patient in same for start in plans[patient])
    return {key: tuple(count) for key, count in counts.items()}


def _result(spark, folder):
    rows = lead_outcomes.lead_conversion_by_source(spark, folder).collect()
    return {(r["lead_source"], r["month"]): (r["leads"], r["registered"], r["visited"], r["enrolled"]) for r in rows}


def test_conversions_equal_all_pairs(spark, sf01, data_root):
    for folder in (sf01, os.path.join(data_root, "odd")):
        assert _result(spark, folder) == _conversions(folder)


def test_a_shared_phone_counts_a_lead_once(spark, scratch):
    # Made up for the test: the front desk's number stands for three patients and two leads.
    desk = "9811111111"
    leads = [{"lead_id": 1, "lead_phone": "+91 98111 11111", "created_at": "2025-01-10 09:00:00", "lead_source": "Web"},
             {"id": 2, "mobile": desk, "created_at": "2025-01-20", "source": "Web"},
             {"id": 3, "mobile": desk, "created_at": "soon", "source": "Web"},
             {"id": 4, "mobile": "123", "created_at": "2025-02-30"}]
    write_tables(spark, scratch, {
        "patient_registration": [{"patient_id": i, "mobile_number": desk} for i in (1, 2, 3)],
        "patient_appointment": [
            {"_id": str(i), "patient_id": i, "appointment_time_slot": slot, "appointment_date": ts(day), "date_created": ts(day)}
            for i, slot, day in [(1, "10:00", "2025-01-10"), (2, "10:00", "2025-01-15"), (3, "", "2025-03-01")]],
        "patient_rpp_registration": [{"_id": "a", "patient_id": 3, "enrollment_date": d("2025-01-20")}],
        "lead_sweep_pages": [{"request_id": 1, "sweep_id": 1, "fetched_at": ts("2025-04-01"), "stage_id": 1, "page_offset": 0,
                              "page_limit": 9, "status_code": 200, "body": json.dumps({"lead_data": leads})}]})
    assert _result(spark, scratch) == {("Web", d("2025-01-01")): (2, 2, 1, 2), ("Web", None): (1, 1, 0, 0),
                                       (None, None): (1, 0, 0, 0)}


def test_scores_tell_who_comes(spark, sf01):
    assert lead_outcomes.lead_visit_quality(spark, sf01) >= 0.65
    scored = lead_outcomes.lead_visit_propensity(spark, sf01)
    bounds = scored.agg(F.min("visit_probability"), F.max("visit_probability"), F.count("*"), F.countDistinct("lead_id")).first()
    assert 0 <= bounds[0] < bounds[1] <= 1 and bounds[2] == bounds[3] > 0


def test_history_uses_earlier_facts_only(spark, scratch):
    write_tables(spark, scratch, {
        "patient_registration": [{"patient_id": 1, "mobile_number": "9811111111"}],
        "patient_appointment": [
            {"_id": str(i), "patient_id": 1, "appointment_time_slot": "10:00", "appointment_date": ts(day), "date_created": ts(entry)}
            for i, (day, entry) in enumerate([("2025-01-05", "2025-01-01"), ("2025-01-10", "2025-01-10"), ("2025-03-01", "2025-01-09")])]})
    leads = spark.createDataFrame(
        [("a", "Web", d("2025-01-10"), "9811111111"), ("b", None, d("2025-01-01"), "9811111111"),
         ("c", "Web", d("2025-03-02"), "9811111111"), ("d", "Web", d("2025-01-10"), None)],
        "lead_id string, lead_source string, day date, phone string")
    rows = lead_outcomes.lead_history(lead_outcomes.ClinicTables(spark, scratch), leads).collect()
    got = {r["lead_id"]: (r["next_visit"], round(2.718281828 ** r["earlier_visits"]) - 1, r["booked"], r["label"]) for r in rows}
    assert got == {"a": (d("2025-01-10"), 1, 1.0, 1), "b": (d("2025-01-05"), 0, 0.0, 1), "c": (None, 3, 0.0, 0),
                   "d": (None, 0, 0.0, 0)}


def test_call_list_has_each_due_phone_once(spark, scratch):
    # Leads made up for the test: rows 2 and 4 share a phone, 5 is due later, 6 has been here, 7 has no valid phone.
    rows = [(2, "a", "9811111111", "2025-01-05"), (3, "b", "9822222222", "not set"), (4, "c", "+91 9811111111", "03-01-2025"),
            (5, "d", "9833333333", "2025-02-01"), (6, "e", "9844444444", "2025-01-01"), (7, "f", "12", "2025-01-01")]
    write_tables(spark, scratch, {
        "leads": [{"row_no": n, "lead_id": i, "lead_name": i.upper(), "lead_phone": phone, "nextcallback_at": day, "comments": None}
                  for n, i, phone, day in rows],
        "patient_registration": [{"patient_id": 1, "mobile_number": "09844444444"}, {"patient_id": 2, "mobile_number": "9811111111"}],
        "patient_appointment": [
            {"_id": str(i), "patient_id": i, "appointment_time_slot": "10:00", "appointment_date": ts(day), "date_created": ts(day)}
            for i, day in [(1, "2025-01-10"), (2, "2025-01-11")]]})
    got = [tuple(r) for r in lead_outcomes.lead_call_list(spark, scratch, "2025-01-10").collect()]
    assert got == [("9811111111", d("2025-01-03"), 2, "c", "C", None)]
