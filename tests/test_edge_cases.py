"""One case per documented decision: duplicates, exemptions, flat mode, unmapped lines, rounding,
conflicting policy, window bounds, unreadable values, label spellings and sheet names. All rows are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from levyline.functions import numbers, text
from levyline.functions.taxability import classify_label
from levyline.operators import quality, sheets
from levyline.plans import facts, reports
from levyline.sources.tables import TableFolder
from tests.builders import WORKBOOK_COLUMNS, golden_tables, write_tables

F1 = "Order details_edge.csv"


def tables_with(spark, tmp_path, **changes):
    t = golden_tables()
    for name, rows in changes.items():
        t[name] = (t[name][0], rows)
    return write_tables(spark, str(tmp_path), t)


def fact_rows(spark, folder):
    return {r.row_no: r for r in facts.component_fact(spark, folder).collect()}


def test_identical_sales_on_two_rows_both_count_and_a_copied_row_counts_once(spark, tmp_path):
    line = ("2025-10-01", "1002", "SKU-SKITTLES", "Skittles", "1", "1.00", "PAID")
    orders = [(F1, 1, *line), (F1, 2, *line), (F1, 2, *line)]
    folder = tables_with(spark, tmp_path, order_details=orders)
    assert len(fact_rows(spark, folder)) == 2
    s = reports.jurisdiction_summary(spark, folder).collect()[0]
    assert (s.lines, s.gross_sales, s.tax_due) == (2, Decimal("2.00"), Decimal("0.16"))


def test_unknown_device_and_date_outside_rates_are_kept_and_flagged(spark, tmp_path):
    orders = [
        (F1, 1, "2025-10-01", "9999", "SKU-SKITTLES", "x", "1", "1.00", "PAID"),
        (F1, 2, "2026-02-01", "1002", "SKU-SKITTLES", "x", "1", "1.00", "PAID"),
    ]
    rows = fact_rows(spark, tables_with(spark, tmp_path, order_details=orders))
    assert rows[1].no_jurisdiction and rows[1].tax_total == Decimal("0.00")
    assert rows[2].no_rate and not rows[2].no_jurisdiction and rows[2].tax_total == Decimal("0.00")


def test_window_bounds_inclusive_open_device_end_and_blank_rate_end(spark, tmp_path):
    rates = [
        ("80124", "State", Decimal("0.029"), dt.date(2025, 10, 1), dt.date(2025, 10, 31)),
        ("80124", "Local", Decimal("0.046"), dt.date(2025, 10, 1), None),
    ]
    machine = [("1002", "80124", "80124", None, dt.date(2025, 10, 1), None)]
    orders = [
        (F1, 1, "2025-10-01", "1002", "SKU-SKITTLES", "x", "1", "1.00", "PAID"),
        (F1, 2, "2025-10-31", "1002", "SKU-SKITTLES", "x", "1", "1.00", "PAID"),
        (F1, 3, "2025-09-30", "1002", "SKU-SKITTLES", "x", "1", "1.00", "PAID"),
    ]
    rows = fact_rows(spark, tables_with(spark, tmp_path, order_details=orders, jurisdiction_rates=rates, machine_map=machine))
    assert rows[1].tax_state == Decimal("0.03") and rows[1].tax_local == Decimal("0.00")
    assert rows[2].tax_state == Decimal("0.03")
    assert rows[3].no_jurisdiction


def test_unreadable_amount_and_date(spark, tmp_path):
    orders = [
        (F1, 1, "junk", "1002", "SKU-SKITTLES", "x", "1", "$1.50", "PAID"),
        (F1, 2, "10/02/2025", "1002", "SKU-SKITTLES", "x", "1", " 1.00 ", " successful charge "),
        (F1, 3, "2025-02-30", "1002", "SKU-SKITTLES", "x", "1", "1,234.00", "DECLINED"),
    ]
    folder = tables_with(spark, tmp_path, order_details=orders)
    lines = {r.row_no: r for r in facts.conform_order_lines(spark, folder).collect()}
    assert lines[1].amount == Decimal("0.00") and lines[1].bad_amount and lines[1].bad_date and lines[1].txn_date is None
    assert lines[2].txn_date == dt.date(2025, 10, 2) and lines[2].status_ok and lines[2].amount == Decimal("1.00")
    assert lines[3].bad_date and lines[3].bad_amount and not lines[3].status_ok
    reasons = {(r.row_no, r.reason) for r in quality.mapping_exceptions(facts.order_tax_lines(TableFolder(spark, folder))).collect()}
    assert {(1, "bad_date"), (1, "bad_amount"), (1, "no_jurisdiction")} <= reasons


def test_conflicting_policy_rows_leave_the_sku_unmapped(spark, tmp_path):
    tax_class = golden_tables()["sku_tax_class"][1] + [
        ("SKU-SKITTLES", "Candy", "Exempt", None, None, None),
        (None, "Candy", "Exempt", None, None, None),
    ]
    orders = [
        (F1, 1, "2025-10-01", "1002", "SKU-SKITTLES", "x", "1", "1.00", "PAID"),
        (F1, 2, "2025-10-01", "1002", None, "x", "1", "1.00", "PAID"),
    ]
    rows = fact_rows(spark, tables_with(spark, tmp_path, order_details=orders, sku_tax_class=tax_class))
    assert rows[1]["class"] is None and rows[1].no_class and rows[1].taxability == "Taxable"
    assert rows[2]["class"] is None and rows[2].no_class


def test_flat_mode_never_goes_negative(spark, tmp_path):
    rates = [
        ("80124", "State", Decimal("0.010"), *golden_tables()["jurisdiction_rates"][1][0][3:]),
        ("80124", "Local", Decimal("0.010"), *golden_tables()["jurisdiction_rates"][1][0][3:]),
    ]
    orders = [(F1, 1, "2025-10-01", "1002", "SKU-TWIX", "x", "1", "5.00", "PAID")]
    folder = tables_with(spark, tmp_path, order_details=orders, jurisdiction_rates=rates)
    row = facts.flat_fact(spark, folder).collect()[0]
    assert row.effective_rate == Decimal("0.000000") and row.line_tax == Decimal("0.00")


def test_half_even_rounding(spark):
    df = spark.createDataFrame([("0.125",), ("0.135",), ("-0.125",), ("0.01496",)], "v string")
    got = [r.m for r in df.select(numbers.money(F.col("v").cast("decimal(18,5)")).alias("m")).collect()]
    assert got == [Decimal("0.12"), Decimal("0.14"), Decimal("-0.12"), Decimal("0.01")]


def test_label_spellings(spark):
    labels = ["LOCAL-ONLY", " local only", "Non-Exempt", None, "TAXABLE", "exempt"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r.t for r in df.select(classify_label("label").alias("t")).collect()]
    assert got == ["Local Only", "Local Only", "Exempt", "Taxable", "Taxable", "Exempt"]
    cased = [r.p for r in df.select(text.proper_case("label").alias("p")).collect()]
    assert cased[:3] == ["Local-Only", " Local Only", "Non-Exempt"]


def test_sheet_names_resolve_by_case_and_pattern(spark):
    rows = [
        ("a.xlsx", "Readme", 0, 0, ["x"]),
        ("a.xlsx", " tax class ", 1, 0, ["Class"]),
        ("a.xlsx", "Tax_Class", 2, 0, ["Class"]),
        ("b.xlsx", "Sheet1", 0, 0, ["x"]),
        ("b.xlsx", "ORDER DETAILS_Oct", 1, 0, ["Txn_Date"]),
        ("b.xlsx", "Order details_Nov", 2, 0, ["Txn_Date"]),
    ]
    got = {(r.file_name, r.logical_table): (r.sheet_no, r.match_tier)
           for r in sheets.sheet_resolve(spark.createDataFrame(rows, WORKBOOK_COLUMNS)).collect()}
    assert got == {("a.xlsx", "tax_class"): (2, 1), ("b.xlsx", "orders"): (1, 3)}


def test_padded_class_with_blank_category_twice(spark):
    header = ["Class", "Category", "Assumed_Taxability", "Rule_Code"]
    rows = [
        ("p.xlsx", "tax class", 0, 0, header),
        ("p.xlsx", "tax class", 0, 1, [" candy ", "", "Taxable", "NOFLOUR"]),
        ("p.xlsx", "tax class", 0, 2, [" candy ", None, "Local Only", "FLOUR"]),
        ("p.xlsx", "tax class", 0, 3, [None, None, "Exempt", None]),
    ]
    tmap = sheets.taxability_map(spark.createDataFrame(rows, WORKBOOK_COLUMNS))
    keys = [r.class_category for r in tmap.collect()]
    assert keys == [None, "CANDY", "CANDY"]
    findings = quality.taxability_map_dq(tmap).collect()
    assert [(f.finding, f.class_category, f.value) for f in findings if f.finding == "conflicting_key"] == [
        ("conflicting_key", "CANDY", "2")
    ]
    assert sum(f.finding == "null_key" for f in findings) == 1


def test_policy_sheet_without_class_columns_fails(spark):
    import pytest

    rows = [("p.xlsx", "Tax Class", 0, 0, ["Name", "Assumed Taxability"]), ("p.xlsx", "Tax Class", 0, 1, ["x", "Taxable"])]
    with pytest.raises(Exception, match="Class/Category"):
        sheets.taxability_map(spark.createDataFrame(rows, WORKBOOK_COLUMNS)).collect()


def test_rate_conflict_gives_no_rates_and_audit_reports_it(spark, tmp_path):
    rates = golden_tables()["jurisdiction_rates"][1] + [
        ("80124", " city ", Decimal("0.010"), dt.date(2025, 6, 1), dt.date(2025, 12, 31)),
        ("80124", "City", Decimal("0.020"), dt.date(2025, 9, 1), dt.date(2026, 3, 31)),
    ]
    orders = [(F1, 1, "2025-10-01", "1002", "SKU-SKITTLES", "x", "1", "1.00", "PAID"),
              (F1, 2, "2025-07-01", "1002", "SKU-SKITTLES", "x", "1", "1.00", "PAID")]
    folder = tables_with(spark, tmp_path, order_details=orders, jurisdiction_rates=rates)
    rows = fact_rows(spark, folder)
    assert rows[1].no_rate and rows[1].tax_total == Decimal("0.00")
    assert rows[2].tax_total == Decimal("0.08")
    audit = {(r.component, r.finding, r.from_date, r.to_date)
             for r in quality.rate_window_audit(spark.read.parquet(f"{folder}/jurisdiction_rates.parquet")).collect()}
    assert ("CITY", "overlap", dt.date(2025, 9, 1), dt.date(2025, 12, 31)) in audit


def test_device_moves_resolve_by_date_and_overlaps_give_null(spark, tmp_path):
    machine = [
        ("1002", "80124", "80124", None, None, dt.date(2025, 10, 1)),
        ("1002", "80104", "80104", None, dt.date(2025, 10, 1), None),
        ("1002 ", "80104", "80104", None, dt.date(2025, 10, 2), None),
    ]
    orders = [(F1, i, d, "1002", "SKU-SKITTLES", "x", "1", "1.00", "PAID")
              for i, d in [(1, "2025-09-30"), (2, "2025-10-01"), (3, "2025-10-05")]]
    rows = fact_rows(spark, tables_with(spark, tmp_path, order_details=orders, machine_map=machine))
    assert rows[1].jurisdiction_code == "80124"
    assert rows[2].jurisdiction_code is None
    assert rows[3].jurisdiction_code == "80104"


def test_schema_columns_are_the_published_ones(spark, tmp_path):
    folder = tables_with(spark, tmp_path)
    df = facts.component_fact(spark, folder)
    assert df.schema["amount"].dataType.simpleString() == "decimal(18,2)"
    assert df.columns[:3] == ["source_file", "row_no", "txn_date"]
    assert set(t for _, t in df.dtypes if _.startswith("tax_")) == {"decimal(18,2)"}
