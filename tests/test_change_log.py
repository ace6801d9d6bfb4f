"""Merging the registration change log."""

import os

from caresheet.plans.refresh import registration_change_merge
from tests.builder import write_tables


def test_last_change_of_each_patient_counts(spark, scratch):
    # Patients and changes made up for the test; the log's rows are out of order.
    old = [{"patient_id": i, "patient_name": f"old {i}", "mobile_number": "1"} for i in (1, 2, 3, 4)]
    log = [(9, "update", 1, "last"), (5, "delete", 1, None), (6, "insert", 5, "new"), (7, "delete", 2, None),
           (3, "update", 2, "early"), (8, "update", 3, None), (2, "delete", 6, None), (10, "DELETE", 4, "kept")]
    changes = [{"change_no": n, "op": op, "patient_id": i, "patient_name": name} for n, op, i, name in log]
    write_tables(spark, scratch, {"patient_registration": old, "registration_changes": changes})
    root = os.path.join(scratch, "landed")

    def merged():
        return sorted((r.patient_id, r.patient_name, r.mobile_number)
                      for r in registration_change_merge(spark, scratch, root).collect())

    want = [(1, "last", None), (3, None, None), (4, "kept", None), (5, "new", None)]
    assert merged() == want and merged() == want
