"""Column building blocks: casts, text rules, spreadsheet cells."""

import datetime as dt
from decimal import Decimal


from caresheet.functions.casts import digits_to_bigint, money_to_bigint
from caresheet.functions.cells import as_text_cell, day_first, protected_digits, typed_cell
from caresheet.functions.dates import month_start
from caresheet.functions.text import real_patient_name, sheet_key, ten_digit_phone
from caresheet.operators import sheets


def test_month_start():
    assert month_start(dt.date(2024, 6, 15), 12) == dt.date(2023, 6, 1)
    assert month_start(dt.date(2024, 6, 15), 24) == dt.date(2022, 6, 1)
    assert month_start(dt.date(2024, 1, 31), 1) == dt.date(2023, 12, 1)


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.50"),), (Decimal("-2.50"),), (Decimal("2.49"),), (None,)],
                               "a decimal(12,2)")
    assert [r[0] for r in df.select(money_to_bigint("a")).collect()] == [3, -3, 2, None]


def test_digits_to_bigint(spark):
    df = spark.createDataFrame([("0981",), ("+919876543210",), ("98765 43210",), ("",), (None,),
                                ("99999999999999999999",)], "s string")
    assert [r[0] for r in df.select(digits_to_bigint("s")).collect()] == [981, 919876543210, None, None, None, None]


def test_real_patient_name(spark):
    # Names made up for the test.
    names = ["Test Ravi", "Ravi TEST", "Contest", "Contest Ravi", "Testa", "Ravi", None, "attest x"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(real_patient_name("n")).collect()] == [
        False, False, False, True, False, True, False, True]


def test_ten_digit_phone(spark):
    # Phone numbers made up for the test.
    raw = ["9876543210", "+91 98765 43210", "09876543210", "98765-43210", "5876543210", "919876543210", None, "123"]
    df = spark.createDataFrame([(p,) for p in raw], "p string")
    assert [r[0] for r in df.select(ten_digit_phone("p")).collect()] == [
        "9876543210", "9876543210", "9876543210", "9876543210", None, "9876543210", None, None]


def test_sheet_key_strips_unicode_space(spark):
    # Ids with tabs, newlines and a no-break space, made up for the test.
    df = spark.createDataFrame([(" a ",), ("\tb\n",), (" c ",), (None,), ("  ",), ("007",)], "s string")
    assert [r[0] for r in df.select(sheet_key("s")).collect()] == ["a", "b", "c", "", "", "007"]


def test_export_cells(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 5), 9000000001, "None", True), (None, None, "inf", False), (None, None, "none", None)],
        "d date, n bigint, s string, b boolean")
    rows = df.select(day_first("d"), protected_digits("n"), typed_cell("s", df.schema["s"].dataType),
                     typed_cell("b", df.schema["b"].dataType)).collect()
    assert [tuple(r) for r in rows] == [("05-03-2024", "'9000000001", "", 1), ("", "", "", 0), ("", "", "none", None)]


def test_all_text_cells_keep_inf(spark):
    df = spark.createDataFrame([("None", "inf", dt.date(2024, 3, 5), 12)], "a string, b string, c date, d bigint")
    row = df.select(*[as_text_cell(f.name, f.dataType) for f in df.schema.fields]).first()
    assert tuple(row) == ("", "inf", "2024-03-05", "12")


def test_double_cells_drop_nan_and_infinity(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.5,)], "x double")
    assert [r[0] for r in df.select(typed_cell("x", df.schema["x"].dataType)).collect()] == [None, None, 1.5]


def test_repeat_summary_is_exact_with_nulls_and_swapped_values(spark):
    from caresheet.plans.quality import repeat_summary
    # Rows made up for the test: repeats, NULLs in either column, and values swapped between columns.
    rows = [("a", "b"), ("a", "b"), ("b", "a"), (None, "x"), ("x", None), (None, "x"), (None, None), (None, None),
            ("c", "d")]
    df = spark.createDataFrame(rows, "p string, q string")
    got = repeat_summary(df).first()
    assert (got.rows, got.distinct_rows, got.repeated_groups) == (9, 6, 3)


def test_previous_rows_orders_within_and_across_days(spark):
    import datetime as dt
    from caresheet.operators.sequences import previous_rows
    d = dt.date
    # Plans made up for the test: two on one day, then one on a later day; a second patient has one plan.
    rows = [(1, "b", d(2024, 1, 1), d(2024, 2, 1)), (1, "a", d(2024, 1, 1), None), (1, "c", d(2024, 3, 1), None),
            (2, "z", d(2024, 1, 5), d(2024, 2, 5))]
    df = spark.createDataFrame(rows, "patient_id bigint, _id string, enrollment_date date, due_date date")
    out = {r._id: (r.prev_enrollment_date, r.prev_due_date, r.enrollment_date_rank)
           for r in previous_rows(df, "patient_id", "enrollment_date", "_id", "due_date").collect()}
    assert out == {"a": (None, None, 2), "b": (d(2024, 1, 1), None, 2), "c": (d(2024, 1, 1), d(2024, 2, 1), 3),
                   "z": (None, None, 1)}


def test_sheet_cells_read_dates_and_numbers_from_text(spark):
    rows = [("2025-01-31 10:00:00", " 12\t", "0981"), ("31-01-2025", "1.5", "nan"), ("2025-02-30", "x", ""), (None, None, None)]
    table = spark.createDataFrame(rows, "day string, n string, phone string")
    got = sheets.sheet_cells(table, day_first_columns=["day"], text_id_columns=["phone"], number_columns=["n"]).collect()
    assert [tuple(r) for r in got] == [("31-01-2025", 12, "'0981"), ("31-01-2025", None, ""), ("", None, ""), ("", None, "")]
