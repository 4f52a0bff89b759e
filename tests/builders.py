"""Small input tables built by the tests, written as a table folder the jobs can read.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

ORDER_COLUMNS = "source_file string, row_no bigint, txn_date string, device_number string, sku string, product_desc string, qty string, net_sales string, txn_status string"
TAX_CLASS_COLUMNS = "sku string, class string, assumed_taxability string, notes string, policy_source string, last_updated date"
MACHINE_COLUMNS = "device_id string, jurisdiction_code string, zip string, jurisdiction_name string, effective_from date, effective_to date"
RATE_COLUMNS = "jurisdiction_code string, component string, rate decimal(9,6), rate_effective_from date, rate_effective_to date"
CATALOG_COLUMNS = "sku string, gtin string, description string, unit_cost decimal(18,4), catalog_name string, updated_on date"
RULE_COLUMNS = "priority int, class string, keyword string, taxability string, rule_code string"
EXEMPTION_COLUMNS = "jurisdiction_code string, class string, component string"
DEVICE_EXPORT_COLUMNS = (
    "source_file string, row_no bigint, device_id string, device_name string, location_name string, timestamp string, "
    "order_date string, sku string, gtin string, description string, class_label_raw string, qty string, "
    "unit_price string, extended_price string, discount string, tax_collected string"
)
WORKBOOK_COLUMNS = "file_name string, sheet_name string, sheet_no int, row_no int, cells array<string>"
LANDED_COLUMNS = "file_id bigint, file_path string, file_name string, size_bytes bigint, modified_at timestamp"

D = dt.date
Y25 = (D(2025, 1, 1), D(2025, 12, 31))


def golden_tables() -> dict[str, tuple[str, list]]:
    """The four-line sample: two jurisdictions, three devices, four SKUs."""
    f = "Order details_golden.csv"
    orders = [
        (f, 1, "2025-10-01", "1001", "SKU-TWIX", "Twix", "1", "1.50", "PAID"),
        (f, 2, "2025-10-01", "1002", "SKU-SKITTLES", "Skittles", "1", "1.00", "PAID"),
        (f, 3, "2025-10-02", "1001", "SKU-WATER", "Water", "1", "1.00", "PAID"),
        (f, 4, "2025-10-02", "1003", "SKU-COFFEE", "Hot Coffee", "1", "2.50", "PAID"),
    ]
    tax_class = [
        ("SKU-TWIX", "Chocolate", "Local Only", None, None, None),
        ("SKU-SKITTLES", "Candy", "Taxable", None, None, None),
        ("SKU-WATER", "Beverage", "Exempt", None, None, None),
        ("SKU-COFFEE", "Beverage", "Taxable", None, None, None),
    ]
    machine = [
        ("1001", "80104", "80104", None, None, None),
        ("1002", "80124", "80124", None, None, None),
        ("1003", "80104", "80104", None, None, None),
    ]
    rates = [
        ("80104", "State", Decimal("0.029"), *Y25),
        ("80104", "Local", Decimal("0.052"), *Y25),
        ("80124", "State", Decimal("0.029"), *Y25),
        ("80124", "Local", Decimal("0.046"), *Y25),
    ]
    return {
        "order_details": (ORDER_COLUMNS, orders),
        "sku_tax_class": (TAX_CLASS_COLUMNS, tax_class),
        "machine_map": (MACHINE_COLUMNS, machine),
        "jurisdiction_rates": (RATE_COLUMNS, rates),
        "product_catalog": (CATALOG_COLUMNS, []),
        "product_rules": (RULE_COLUMNS, []),
        "local_exemptions": (EXEMPTION_COLUMNS, []),
        "device_exports": (DEVICE_EXPORT_COLUMNS, []),
        "workbook_rows": (WORKBOOK_COLUMNS, []),
        "landed_files": (LANDED_COLUMNS, []),
    }


def write_tables(spark, folder: str, tables: dict[str, tuple[str, list]]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
