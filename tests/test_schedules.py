"""Staff schedules: slots worked out by hand, and a minute-by-minute count over a whole table."""

import collections
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caresheet.plans.schedules import slot_minutes, staff_daily_schedule


def test_slots_are_read_in_both_clocks(spark):
    # Slots made up for the test.
    slots = {"10:00 AM - 10:30 AM": (600, 630), "9:05-23:59": (545, 1439), "12:00 am-12:15 PM": (0, 735),
             "10:00 AM - 11:00": (None, None), "13:00 PM - 2:00 PM": (None, 840), "24:00-25:00": (None, None),
             "10:60-11:00": (None, None), "Walk-in": (None, None), "": (None, None), None: (None, None)}
    rows = spark.createDataFrame([(s,) for s in slots], "slot string").select("slot", *slot_minutes(F.col("slot")))
    assert {r[0]: (r[1], r[2]) for r in rows.collect()} == slots


def _minutes(slot):
    found = re.fullmatch(r"(\d{1,2}):(\d\d)([AP]M)?-(\d{1,2}):(\d\d)([AP]M)?", (slot or "").replace(" ", "").upper())
    if not found or bool(found[3]) != bool(found[6]):
        return None
    times = []
    for hour, minute, half in (found.groups()[:3], found.groups()[3:]):
        hour, minute = int(hour), int(minute)
        if minute > 59 or (not 1 <= hour <= 12 if half else hour > 23):
            return None
        times.append((hour % 12 + 12 * (half == "PM") if half else hour) * 60 + minute)
    return times if times[1] > times[0] else None


def test_schedule_equals_a_count_of_every_minute(spark, sf001):
    held, rows = collections.defaultdict(collections.Counter), collections.Counter()
    for r in pq.read_table(os.path.join(sf001, "patient_appointment.parquet")).to_pylist():
        slot = _minutes(r["appointment_time_slot"])
        if r["appointment_status"] in (1, 5) and r["assigned_to"] is not None and r["appointment_date"] and slot:
            key = (r["assigned_to"], r["appointment_date"].date())
            held[key].update(range(*slot))
            rows[key] += 1

    def clock(minute):
        return f"{minute // 60:02d}:{minute % 60:02d}"

    want = {(*key, rows[key], clock(min(m)), clock(max(m) + 1), len(m), sum(n > 1 for n in m.values()))
            for key, m in held.items()}
    got = [tuple(r) for r in staff_daily_schedule(spark, sf001).collect()]
    assert len(got) == len(want) and set(got) == want and want
