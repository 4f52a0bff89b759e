"""Corrections and what-ifs around a return: ZIP fallback, policy versions, re-deliveries, GTINs and the package.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from levyline.operators import quality
from levyline.plans import facts, package, reports, vendor
from tests.builders import DEVICE_EXPORT_COLUMNS, MACHINE_COLUMNS, RULE_COLUMNS, WORKBOOK_COLUMNS
from tests.builders import golden_tables, write_tables
from tests.oracle import spark_rows

D = dt.date


def test_a_line_takes_its_zips_only_jurisdiction(spark, tmp_path):
    tables = golden_tables()
    tables["machine_map"] = (MACHINE_COLUMNS, [
        ("1001", None, "80104", None, D(2025, 10, 2), None), ("1001", None, "80104", None, D(2025, 10, 2), None), ("9", "80104", "80104", None, None, None),
        ("1002", None, "80000", None, None, None), ("8", "80104", "80000", None, None, None), ("7", "80124", "80000", None, None, None),
        ("1003", "80124", "80124", None, None, None),
    ])
    folder = write_tables(spark, str(tmp_path), tables)
    found = {r.row_no: (r.jurisdiction_code, r.jurisdiction_source, str(r.tax_total)) for r in facts.zip_fallback_fact(spark, folder).collect()}
    # The first line was sold before the placement began; the second one's ZIP has two jurisdictions.
    assert found == {1: (None, None, "0.00"), 2: (None, None, "0.00"), 3: ("80104", "zip", "0.00"), 4: ("80124", "placement", "0.19")}


def test_without_the_zip_fallback_the_fact_is_unchanged(spark, odd):
    columns = ["source_file", "row_no", "txn_date", "filing_period", "device_id", "amount", "taxability", "jurisdiction_code", "no_rate", "tax_total"]
    plain = spark_rows(facts.component_fact(spark, odd).select(*columns))
    assert spark_rows(facts.zip_fallback_fact(spark, odd, False).select(*columns)) == plain
    filled = facts.zip_fallback_fact(spark, odd).withColumn("zip", F.coalesce(F.col("jurisdiction_source") == "zip", F.lit(False)))
    assert filled.count() == sum(plain.values()) and filled.where("zip").count() > 0


def policy_rows(version, rows):
    header = ["Class/Category", "Assumed Taxability", "Rule Code", "Class Notes", "Tax Class Version"]
    return [(f"Tax_Class_{version}.xlsx", "Tax Class", 0, i, r) for i, r in enumerate([header, *([*r, None, version] for r in rows)])]


def test_the_policy_map_decides_what_nothing_else_does(spark, tmp_path):
    tables = golden_tables()
    line = lambda i, sku, label, text: ("f.csv", i, "1001", None, None, None, "2025-10-01", sku, None, text, label, None, None, "10.00", None, None)
    tables["device_exports"] = (DEVICE_EXPORT_COLUMNS, [
        line(1, "SKU-TWIX", "WATER", "x"), line(2, "NEW", " water ", "x"), line(3, "NEW", "gum", "x"), line(4, "NEW", "water", "a soda"), line(5, "NEW", None, "x"),
    ])
    tables["product_rules"] = (RULE_COLUMNS, [(1, None, "soda", "Taxable", "SODA")])
    rows = [["WATER/BEVERAGE", "Exempt", "W1"], ["GUM/CANDY", "Exempt", "G1"], ["GUM/OTHER", "Taxable", "G2"], ["CHOCOLATE", "Taxable", "C1"]]
    tables["workbook_rows"] = (WORKBOOK_COLUMNS, policy_rows("v4", rows))
    folder = write_tables(spark, str(tmp_path), tables)
    found = {r.row_no: (r.class_category, r.taxability_final, r.decision_path, r.rule_code) for r in vendor.policy_audit_fact(spark, folder).collect()}
    assert found == {
        1: ("CHOCOLATE", "Local Only", "sku_class", "C1"), 2: ("WATER/BEVERAGE", "Exempt", "policy_map", "W1"), 3: (None, "Taxable", "default", None),
        4: ("WATER/BEVERAGE", "Taxable", "product_rule", "SODA"), 5: (None, "Taxable", "default", None),
    }


def test_swapping_policy_versions_negates_the_difference(spark, odd):
    by_key = lambda old, new: {(r.jurisdiction_code, r["class"]): r.delta for r in reports.policy_version_impact(spark, odd, old, new).collect()}
    forward = by_key("v3", "v4")
    assert any(forward.values()) and by_key("v4", "v3") == {k: -v for k, v in forward.items()}
    assert not any(by_key("v3", "v3").values())


def test_tax_of_redelivered_files_is_taken_out(spark, tmp_path):
    tables = golden_tables()
    columns, rows = tables["order_details"]
    again = [("Order details_golden (1).csv", *r[1:]) for r in rows]
    other = [("Order details_other.csv", *r[1:]) for r in rows[:3]]
    tables["order_details"] = (columns, rows + again + other)
    found = {r.jurisdiction_code: tuple(r)[2:] for r in reports.redelivery_correction(spark, write_tables(spark, str(tmp_path), tables)).collect()}
    money = lambda *values: [Decimal(v) for v in values]
    due, surplus, corrected = money("0.64", "0.28", "0.36")
    assert found["80104"] == (8, due, 3, surplus, corrected)
    assert found["80124"] == (3, *money("0.24"), 1, *money("0.08", "0.16"))


def test_gtins(spark):
    good, other = "00012345678905", "00000000000017"
    catalog = spark.createDataFrame([("a", good), ("b", good), ("b", other), ("c", "123"), ("d", "00012345678906"), (None, good)], "sku string, gtin string")
    sold = spark.createDataFrame([("a", good), ("a", good), ("a", other), ("z", good), ("z", None)], "sku string, gtin string")
    found = {(r.finding, r.sku, r.gtin): r.lines for r in quality.gtin_audit(catalog, sold).collect()}
    assert found == {
        ("shared_gtin", "a", good): 2, ("shared_gtin", "b", good): 0, ("bad_gtin", "c", "123"): 0, ("bad_gtin", "d", "00012345678906"): 0,
        ("not_in_catalog", "a", other): 1, ("not_in_catalog", "z", good): 1,
    }


def test_the_package_is_replaced_as_a_whole(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    first = {(r.filing_period, r.output): (r.rows, r.tax) for r in package.filing_package_csv(spark, odd, out).collect()}
    assert not {"description", "txn_status", "rounding_adj"} & set(spark.read.parquet(f"{out}/lines").columns)
    assert first[None, "return_lines"] == (0, Decimal("0.00")) and first[None, "exceptions"][0] > 0
    tables = golden_tables()
    tables["order_details"][1][0] = ("Order details_golden.csv", 1, "junk", "1001", '0"1,\n2', "Twix", "1", "1.50", "PAID")
    folder = write_tables(spark, str(tmp_path / "tables"), tables)
    again = {(r.filing_period, r.output): (r.rows, r.tax) for r in package.filing_package_csv(spark, folder, out, "Annual").collect()}
    assert again == {
        ("2025", "return_lines"): (4, Decimal("0.28")), ("2025", "summary"): (2, Decimal("0.28")), ("2025", "exceptions"): (0, None),
        (None, "return_lines"): (0, Decimal("0.00")), (None, "summary"): (1, Decimal("0.00")), (None, "exceptions"): (3, None),
    }
    periods = {r[0] for r in spark.read.option("header", "true").csv(f"{out}/summary").select("filing_period").collect()}
    assert periods == {2025, None}


def test_the_parity_gate_passes_only_without_differences(spark):
    rows = spark.createDataFrame([(True,), (False,)], "within boolean")
    assert [tuple(quality.parity_gate(df).first()) for df in (rows, rows.where("within"))] == [(2, 1, False), (1, 0, True)]
