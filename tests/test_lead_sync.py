"""Lead sheet sync: update known ids in place, append new ones after the last row, prune removed ones."""

import datetime as dt
import json

import pytest

from caresheet.plans import lead_sync
from caresheet.sources.published import PublishedTarget
from tests.builder import ts, write_tables

# Sheet rows and API responses below are made up for the test.
SHEET = [
    {"row_no": 2, "lead_id": "11", "lead_name": "Old Name", "lead_stage": "3", "treatment": "Therapy"},
    {"row_no": 3, "lead_id": " 12 ", "lead_name": "Keep Me", "lead_stage": "1"},
    {"row_no": 4, "lead_id": "11", "lead_name": "Older Update", "lead_stage": "4", "treatment": "Therapy"},
    {"row_no": 5, "lead_id": "", "lead_name": "No Id"},
]
RESPONSES = [
    {"request_id": 1, "fetched_at": None, "stage_id": 5, "page_offset": 0, "page_limit": 10, "status_code": 200,
     "body": '{"lead_data":[{"lead_id": 11, "lead_name": "New Name", "stage_id": 5, "lead_email": null}]}'},
    {"request_id": 2, "fetched_at": None, "stage_id": 6, "page_offset": 0, "page_limit": 10, "status_code": 200,
     "body": '{"lead_data":[{"id": "31", "name": "Fresh", "mobile": "+919800000031", "stage": {"id": 6},'
             ' "remarks": ["called", "busy"]}, {"lead_id": 30, "lead_name": "Also Fresh", "stage_id": "6"}]}'},
    {"request_id": 3, "fetched_at": None, "stage_id": 6, "page_offset": 0, "page_limit": 10, "status_code": 500,
     "body": '{"lead_data":[{"lead_id": 12}]}'},
]


def _folder(spark, scratch):
    for i, r in enumerate(RESPONSES):
        r["fetched_at"] = dt.datetime(2025, 1, 1 + i)
    return write_tables(spark, scratch, {"leads": SHEET, "lead_responses": RESPONSES})


def test_upsert_updates_last_row_and_appends(spark, scratch):
    folder = _folder(spark, scratch)
    rows = {r.row_no: r for r in lead_sync.lead_sheet_upsert(spark, folder).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 7]
    assert rows[2].lead_name == "Old Name"
    assert (rows[4].lead_name, rows[4].lead_stage, rows[4].treatment) == ("New Name", "5", "Therapy")
    assert rows[3].lead_name == "Keep Me" and rows[5].lead_name == "No Id"
    assert (rows[6].lead_id, rows[6].lead_phone, rows[6].lead_stage, rows[6].comments) == (
        "31", "+919800000031", "6", "called | busy")
    assert (rows[7].lead_id, rows[7].lead_name) == ("30", "Also Fresh")


def _page(sweep, stage, offset, ids, status=200):
    leads = ",".join(f'{{"lead_id": {i}}}' for i in ids)
    return {"request_id": sweep * 100 + stage * 10 + offset, "sweep_id": sweep, "fetched_at": dt.datetime(2025, 2, sweep),
            "stage_id": stage, "page_offset": offset, "page_limit": 1, "status_code": status,
            "body": f'{{"lead_data": [{leads}]}}'}


@pytest.mark.parametrize(("second", "kept"), [
    ([_page(2, 1, 0, [12]), _page(2, 1, 1, []), _page(2, 2, 0, [])], [3, 5]),          # complete: lead 11 is gone
    ([_page(2, 1, 0, [12]), _page(2, 1, 1, [], 500), _page(2, 2, 0, [])], [2, 3, 4, 5]),  # a page failed
    ([_page(2, 1, 0, [12]), _page(2, 1, 1, [])], [2, 3, 4, 5]),                          # a stage was not asked for
])
def test_prune_trusts_complete_sweeps_only(spark, scratch, second, kept):
    first = [_page(1, 1, 0, [11]), _page(1, 1, 1, [12]), _page(1, 1, 2, []), _page(1, 2, 0, [])]
    folder = write_tables(spark, scratch, {"leads": SHEET, "lead_sweep_pages": first + second})
    assert sorted(r.row_no for r in lead_sync.lead_sheet_prune_removed(spark, folder, stages=(1, 2)).collect()) == kept


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr("CAST(id * 7919 % 1000 AS BIGINT) AS k")
    got = sorted((r.k, r.row_no) for r in lead_sync.number_rows(spark, df, ["k"], 10).collect())
    assert got == [(k, k + 10) for k in range(1000)]


def test_stage_moves_compare_complete_sweeps(spark, scratch):
    # Sweeps made up for the test: the second stops early, so the third is compared with the first.
    def page(request, sweep, stage, ids, status=200):
        body = json.dumps({"lead_data": [{"lead_id": i} for i in ids]})
        return {"request_id": request, "sweep_id": sweep, "fetched_at": ts("2025-01-01") + dt.timedelta(hours=request),
                "stage_id": stage, "page_offset": 0, "page_limit": 5, "status_code": status, "body": body}

    pages = [page(1, 1, 1, ["a", "b", " "]), page(2, 1, 2, ["c"]), page(3, 2, 1, ["a"]), page(4, 2, 2, [], status=500),
             page(5, 3, 1, ["a", "d"]), page(6, 3, 2, ["b", "d"])]
    write_tables(spark, scratch, {"lead_sweep_pages": pages})
    got = {tuple(r) for r in lead_sync.lead_stage_moves(spark, scratch, stages=(1, 2)).collect()}
    assert got == {(3, 1, 1, 1), (3, 1, 2, 1), (3, 2, None, 1), (3, None, 2, 1)}


def _record_page(sweep, stage, records, offset=0):
    return {**_page(sweep, stage, offset, []), "page_limit": 5, "body": json.dumps({"lead_data": records})}


def test_refresh_updates_appends_and_deletes_in_one_run(spark, scratch):
    # Leads made up for the test: 11 is gone from the second sweep, 12 has moved, 40 and 41 are new, 42 came and went.
    pages = [_record_page(1, 1, [{"lead_id": 11}, {"id": "12 ", "name": "First"}, {"lead_id": 42}]), _record_page(1, 2, []),
             _record_page(2, 1, [{"lead_id": 41}]), _record_page(2, 2, [{"lead_id": 12, "lead_name": "Moved", "stage_id": 2},
                                                                        {"lead_id": None, "id": "40", "source": "Website"}])]
    folder = write_tables(spark, f"{scratch}/landed", {"leads": SHEET, "lead_sweep_pages": pages})
    want = {3: (" 12 ", "Moved", "2"), 5: ("", "No Id", None), 6: ("41", None, None), 7: ("40", None, None)}

    def refreshed(target=None):
        rows = lead_sync.lead_sheet_refresh(spark, folder, target, stages=(1, 2)).orderBy("row_no").collect()
        return rows, {r.row_no: (r.lead_id, r.lead_name, r.lead_stage) for r in rows}

    assert refreshed()[1] == want
    first, rows = refreshed(f"{scratch}/sheet")
    assert rows == want
    assert refreshed(f"{scratch}/sheet")[0] == first


def test_refresh_of_an_empty_sheet_writes_header_and_leads(spark, scratch):
    pages = [_record_page(1, 1, [{"lead_id": 7, "lead_name": "Made Up"}]), _record_page(1, 2, [])]
    folder = write_tables(spark, scratch, {"lead_sweep_pages": pages})
    rows = lead_sync.lead_sheet_refresh(spark, folder, stages=(1, 2)).collect()
    assert [(r.row_no, r.lead_id, r.lead_name) for r in rows] == [(2, "7", "Made Up")]


def test_refresh_fails_on_another_header_and_keeps_the_sheet(spark, scratch):
    folder = write_tables(spark, f"{scratch}/landed", {"lead_sweep_pages": []})
    target = PublishedTarget(spark, f"{scratch}/sheet", fmt="parquet")
    target.publish(spark.createDataFrame([(2, "1")], "row_no long, other string"))
    with pytest.raises(ValueError, match="header"):
        lead_sync.lead_sheet_refresh(spark, folder, f"{scratch}/sheet")
    assert len(target.published_versions()) == 1
