"""Reading by suffix, local sale dates across zones, and parity against a filed return."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from levyline.functions import dates
from levyline.operators import quality
from levyline.sources.tables import read_any
from tests.xlsx_writer import write_xlsx


def test_read_any_by_suffix(spark, scratch_dir, sf001):
    path = os.path.join(scratch_dir, "Order details_x.csv")
    with open(path, "w") as f:
        f.write("Txn_Date,SKU\n2025-10-01,S1\n")
    assert [tuple(r) for r in read_any(spark, path).collect()] == [("2025-10-01", "S1")]
    book = os.path.join(scratch_dir, "Rates.xlsx")
    write_xlsx(book, [("Jurisdiction_Rates", [["Jurisdiction_Code"], ["01158"]])])
    assert read_any(spark, book).count() == 2
    assert read_any(spark, f"{sf001}/machine_map.parquet").count() > 0
    with pytest.raises(Exception):
        read_any(spark, os.path.join(scratch_dir, "missing.csv")).collect()


def test_local_sale_date_moves_across_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 3, 30),)], "ts timestamp_ntz")
    row = df.select(
        dates.local_sale_date(F.col("ts"), "UTC", "America/Denver").alias("denver"),
        dates.local_sale_date(F.col("ts"), None, "America/Denver").alias("as_is"),
    ).first()
    assert row.denver == dt.date(2024, 12, 31) and row.as_is == dt.date(2025, 1, 1)


def test_parity_against_filed_totals(spark):
    # Made-up computed and filed totals: one within two cents, one off, one filed only.
    computed = spark.createDataFrame(
        [("2025_Q4", "80104", Decimal("0.28")), ("2025_Q4", "80124", Decimal("0.08"))],
        "filing_period string, jurisdiction_code string, tax_due decimal(18,2)",
    )
    filed = spark.createDataFrame(
        [("2025_Q4", "80104", Decimal("0.30")), ("2025_Q4", "80124", Decimal("0.11")), ("2025_Q3", "80104", Decimal("1.00"))],
        "filing_period string, jurisdiction_code string, tax_filed decimal(18,2)",
    )
    got = {(r.filing_period, r.jurisdiction_code): (r.delta, r.within)
           for r in quality.parity_against_filed(computed, filed, Decimal("0.02")).collect()}
    assert got == {
        ("2025_Q4", "80104"): (Decimal("-0.02"), True),
        ("2025_Q4", "80124"): (Decimal("-0.03"), False),
        ("2025_Q3", "80104"): (Decimal("-1.00"), False),
    }
