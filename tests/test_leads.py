"""Lead sheet and lead-API jobs, checked against plain Python over the same rows."""

import collections
import json
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caresheet.functions import lead_json
from caresheet.plans import identity, leads
from tests.builder import write_tables


def test_index_keeps_last_row_and_counts_records(spark, scratch):
    # Sheet rows made up for the test: ids 'a', ' b ', blank, 'a' in rows 2 to 5.
    rows = [{"row_no": 2, "lead_id": "a"}, {"row_no": 3, "lead_id": " b "}, {"row_no": 4, "lead_id": "  "},
            {"row_no": 5, "lead_id": "a"}]
    write_tables(spark, scratch, {"leads": rows})
    index, records = leads.index_leads(spark.read.parquet(os.path.join(scratch, "leads.parquet")))
    assert sorted(tuple(r) for r in index.collect()) == [("a", 5), ("b", 3)]
    assert records.first()["records"] == 4


def test_header_check_fails_on_other_columns(spark):
    with pytest.raises(ValueError):
        leads.check_sheet_header(["row_no", "lead_id", "name"])


def test_sheet_init_creates_header_once(spark, scratch):
    target = os.path.join(scratch, "sheet")
    first = [tuple(r) for r in leads.lead_sheet_init(spark, "", target).collect()]
    assert [c for _, c in first] == list(leads.LEAD_SHEET_COLUMNS)
    # A sheet with its own header and rows is never rewritten.
    other = os.path.join(scratch, "other")
    spark.createDataFrame([("1", "x")], "lead_id string, note string").write.option("header", True).csv(other)
    before = sorted(os.listdir(other))
    header = [c for _, c in (tuple(r) for r in leads.lead_sheet_init(spark, "", other).collect())]
    assert header == ["lead_id", "note"] and sorted(os.listdir(other)) == before


def test_key_discovery_takes_lowest_stage_with_a_lead(spark, scratch):
    # Responses made up for the test.
    rows = [
        {"request_id": 1, "stage_id": 1, "page_offset": 0, "status_code": 500, "body": '{"lead_data":[{"x":1}]}'},
        {"request_id": 2, "stage_id": 2, "page_offset": 0, "status_code": 200, "body": '{"lead_data":[]}'},
        {"request_id": 3, "stage_id": 3, "page_offset": 0, "status_code": 200, "body": "{}"},
        {"request_id": 4, "stage_id": 4, "page_offset": 0, "status_code": 200,
         "body": '{"lead_data":[{"z":1,"a":null}]}'},
        {"request_id": 5, "stage_id": 5, "page_offset": 0, "status_code": 200, "body": '{"lead_data":[{"q":1}]}'},
        {"request_id": 6, "stage_id": 4, "page_offset": 10, "status_code": 200, "body": '{"lead_data":[{"y":1}]}'},
        {"request_id": 7, "stage_id": 2, "page_offset": 0, "status_code": 200, "body": '{"lead_data":[{"trunc'},
    ]
    write_tables(spark, scratch, {"lead_responses": rows})
    got = [tuple(r) for r in leads.lead_key_discovery(spark, scratch).collect()]
    assert got == [(1, "z"), (2, "a")]
    bad = leads.unparseable_responses(spark.read.parquet(os.path.join(scratch, "lead_responses.parquet")))
    assert [r.request_id for r in bad.collect()] == [7]


def test_key_discovery_fails_without_leads(spark, scratch):
    rows = [{"request_id": 1, "stage_id": 1, "page_offset": 0, "status_code": 200, "body": '{"lead_data":[]}'}]
    write_tables(spark, scratch, {"lead_responses": rows})
    with pytest.raises(LookupError):
        leads.lead_key_discovery(spark, scratch)


def _python_unnest(path):
    def cell(v):
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    out = collections.Counter()
    for r in pq.read_table(path).to_pylist():
        if r["status_code"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        data = doc.get("lead_data") if isinstance(doc, dict) else None
        if not isinstance(data, list):
            continue
        for pos, el in enumerate(data):
            fields = tuple(sorted((k, cell(v)) for k, v in el.items())) if isinstance(el, dict) else ()
            out[(r["request_id"], pos, fields)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unnest_matches_python_json(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    got = collections.Counter((r.request_id, r.position, tuple(sorted(r.fields.items())))
                              for r in leads.lead_response_unnest(spark, src).collect())
    assert got == _python_unnest(os.path.join(src, "lead_responses.parquet"))


def test_records_keep_types_and_number_text(spark, scratch):
    # Bodies made up for the test.
    bodies = [
        '{"lead_data": [{"a": 1.50, "b": 1E3, "c": {"x" : 1.50, "y": [1, "\\u00e9\\n"]}, "d": true, "e": null, "a": -0}]}',
        '{"lead_data": ["{\\"a\\": 1}", 5, null, [1], {}]}',
        '{"lead_data": [{"a": 1}]} trailing',
        '{"lead_data": [{"a": 1}]}{"lead_data": []}',
        '{"lead_data": [{"a": NaN}]}',
        '{"lead_data": [{"a": "\\ud83d"}], "count": 12345678901234567890123.10}',
        '{"lead_data": {"a": 1}}', "[1]", "", None]
    write_tables(spark, scratch, {"lead_responses": [
        {"request_id": i, "stage_id": 1, "page_offset": 0, "status_code": 200, "body": body} for i, body in enumerate(bodies)]})
    got = {(r.request_id, r.position): r.fields for r in leads.lead_response_unnest(spark, scratch).collect()}
    assert got == {(0, 0): {"a": "-0", "b": "1E3", "c": '{"x":1.50,"y":[1,"é\\n"]}', "d": "true", "e": None},
                   **{(1, i): {} for i in range(5)}, (5, 0): {"a": "?"}}
    responses = spark.read.parquet(os.path.join(scratch, "lead_responses.parquet"))
    assert sorted(r.request_id for r in leads.unparseable_responses(responses).collect()) == [2, 3, 4, 8, 9]
    keys = {r.key_name: (r.records, r.null_records, r.first_position) for r in leads.lead_key_inventory(spark, scratch).collect()}
    assert keys == {"a": (2, 0, 1), "b": (1, 0, 2), "c": (1, 0, 3), "d": (1, 0, 4), "e": (1, 1, 5)}


def test_key_inventory_matches_python(spark, sf01):
    inv = {}
    for r in pq.read_table(os.path.join(sf01, "lead_responses.parquet")).to_pylist():
        try:
            doc = json.loads(r["body"]) if r["status_code"] == 200 and r["body"] else None
        except ValueError:
            doc = None
        data = doc.get("lead_data") if isinstance(doc, dict) else None
        for el in data if isinstance(data, list) else []:
            for i, (k, v) in enumerate(el.items() if isinstance(el, dict) else []):
                e = inv.setdefault(k, [0, 0, 10 ** 9, set()])
                e[0] += 1
                e[1] += v is None
                e[2] = min(e[2], i + 1)
                e[3].add(r["stage_id"])
    want = {k: (v[0], v[1], v[2], len(v[3])) for k, v in inv.items()}
    got = {r.key_name: (r.records, r.null_records, r.first_position, r.stages)
           for r in leads.lead_key_inventory(spark, sf01).collect()}
    assert got == want


def _phone(s):
    if s is None:
        return None
    digits = re.sub(r"[^0-9]", "", s)
    if len(digits) == 12 and digits.startswith("91"):
        digits = digits[2:]
    elif len(digits) == 11 and digits.startswith("0"):
        digits = digits[1:]
    return digits if re.fullmatch(r"[6-9][0-9]{9}", digits) else None


def test_identity_clusters_follow_chains(spark, scratch):
    # Leads made up for the test: 2-3 share a phone, 3-4 an e-mail, 4-6 a phone; 5 stands alone;
    # lead 'x' is updated in row 9, which drops its link to 2.
    rows = [
        {"row_no": 2, "lead_id": "a", "lead_phone": "9811111111", "lead_email": None},
        {"row_no": 3, "lead_id": "b", "lead_phone": "+91 98111 11111", "lead_email": "B@Mail.example "},
        {"row_no": 4, "lead_id": "c", "lead_phone": "9822222222", "lead_email": " b@mail.example"},
        {"row_no": 5, "lead_id": "d", "lead_phone": "9833333333", "lead_email": ""},
        {"row_no": 6, "lead_id": "e", "lead_phone": "09822222222", "lead_email": None},
        {"row_no": 7, "lead_id": "x", "lead_phone": "9811111111", "lead_email": None},
        {"row_no": 9, "lead_id": "x", "lead_phone": "9844444444", "lead_email": None},
    ]
    write_tables(spark, scratch, {"leads": rows})
    got = {r.lead_id: (r.cluster_id, r.cluster_size) for r in identity.lead_identity_clusters(spark, scratch).collect()}
    assert got == {"a": (2, 4), "b": (2, 4), "c": (2, 4), "e": (2, 4), "d": (5, 1), "x": (9, 1)}


def test_identity_clusters_match_union_find(spark, sf01):
    latest = {}
    for r in pq.read_table(os.path.join(sf01, "leads.parquet")).to_pylist():
        k = (r["lead_id"] or "").strip()
        if k and (k not in latest or r["row_no"] > latest[k]["row_no"]):
            latest[k] = r
    parent = {k: k for k in latest}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    groups = collections.defaultdict(list)
    for k, r in latest.items():
        if _phone(r["lead_phone"]):
            groups[("p", _phone(r["lead_phone"]))].append(k)
        if (r["lead_email"] or "").strip():
            groups[("e", r["lead_email"].strip().lower())].append(k)
    for members in groups.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comps = collections.defaultdict(list)
    for k in latest:
        comps[find(k)].append(k)
    want = {m: (min(latest[x]["row_no"] for x in ms), len(ms)) for ms in comps.values() for m in ms}
    got = {r.lead_id: (r.cluster_id, r.cluster_size) for r in identity.lead_identity_clusters(spark, sf01).collect()}
    assert got == want


def test_read_lead_sheet_checks_header_and_keeps_text(spark, scratch):
    from caresheet.sources.published import PublishedTarget
    # A published sheet made up for the test: one id with leading zeros, one comment over two lines.
    cols = ["row_no"] + list(leads.LEAD_SHEET_COLUMNS)
    rows = [tuple(["2", "007", "A", None, None, None, "1", None, None, None, "line one\nline two", None]),
            tuple(["3", "8", "B", None, None, None, "2", None, None, None, None, None])]
    target = PublishedTarget(spark, os.path.join(scratch, "sheet"))
    target.publish(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)))
    sheet = leads.read_lead_sheet(spark, target.current())
    got = sorted((r.row_no, r.lead_id, r.comments) for r in sheet.collect())
    assert got == [(2, "007", "line one\nline two"), (3, "8", None)]
    bad = os.path.join(scratch, "bad")
    spark.createDataFrame([("1", "x")], "lead_id string, name string").write.option("header", True).csv(bad)
    with pytest.raises(ValueError):
        leads.read_lead_sheet(spark, bad)


def test_sheet_init_on_an_empty_folder_adds_only_a_header(spark, scratch):
    target = os.path.join(scratch, "empty_sheet")
    os.makedirs(target)
    existing = os.path.join(target, "part-empty.csv")
    open(existing, "w").close()
    header = [c for _, c in (tuple(r) for r in leads.lead_sheet_init(spark, "", target).collect())]
    assert header == list(leads.LEAD_SHEET_COLUMNS) and os.path.exists(existing)


def test_index_fails_on_a_sheet_with_another_header(spark, scratch):
    # A sheet made up for the test.
    spark.createDataFrame([(2, "a")], "row_no long, lead_number string").write.parquet(os.path.join(scratch, "leads.parquet"))
    with pytest.raises(ValueError):
        leads.lead_sheet_index(spark, scratch)


def test_sheet_that_cannot_be_read_stays_untouched(spark, scratch):
    target = os.path.join(scratch, "leads.parquet")
    os.makedirs(target)
    with open(os.path.join(target, "part-0.parquet"), "w") as part:
        part.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        leads.ensure_sheet_header(spark, target, fmt="parquet")
    assert os.listdir(target) == ["part-0.parquet"]


def test_creation_day_needs_a_date_or_a_time_after_it(spark):
    days = {"2023-01-02": "2023-01-02", "2023-01-02 10:20:30": "2023-01-02", "02-01-2023": "2023-01-02",
            "2023-01-02 not set": None, "2023-01-02\n": None, "not set": None, None: None}
    rows = spark.createDataFrame([(d,) for d in days], "d string").select("d", leads.created_day("d").cast("string"))
    assert {r[0]: r[1] for r in rows.collect()} == days


def test_parsed_bodies_are_handed_on_a_few_at_a_time():
    # Bodies made up for the test.
    bodies = pa.array([json.dumps({"lead_data": [{"id": i}]}) for i in range(200)])
    found = list(lead_json.parsed_batches(iter([bodies, bodies[:0], bodies[:3]])))
    assert max(map(len, found)) <= lead_json.BODIES_AT_ONCE
    assert [dict(row["leads"][0])["id"] for part in found for row in part.to_pylist()] == [str(i) for i in [*range(200), 0, 1, 2]]


def test_bodies_are_parsed_once_and_stay_in_order(spark):
    # Responses made up for the test, more than are parsed at a time.
    rows = [(i, 200, json.dumps({"lead_data": [{"id": i}]}) if i % 7 else "not JSON") for i in range(200)]
    responses = spark.createDataFrame(rows, "request_id long, status_code int, body string").coalesce(1)
    records = leads.unnest_responses(responses, "request_id")
    assert [(r["request_id"], r["fields"]) for r in records.collect()] == [(i, {"id": str(i)}) for i in range(200) if i % 7]
    good = leads.parse_responses(responses).where("parsed.leads IS NOT NULL")
    for rows in (records, good):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
