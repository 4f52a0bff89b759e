"""Rate components of any name reach every report, and lines landed again are counted once."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from levyline.operators import quality, reports
from levyline.plans import facts, files
from levyline.sources.tables import TableFolder
from tests.builders import Y25, golden_tables, write_tables


@pytest.fixture()
def stadium_dir(spark, scratch_dir):
    tables = golden_tables()
    columns, rates = tables["jurisdiction_rates"]
    tables["jurisdiction_rates"] = (columns, [*rates, ("80124", "Stadium", Decimal("0.010"), *Y25)])
    return write_tables(spark, scratch_dir, tables)


def test_a_component_of_any_name_is_in_every_report(spark, stadium_dir):
    fact = facts.order_tax_lines(TableFolder(spark, stadium_dir))
    lines = {r["component"]: r["tax"] for r in reports.filing_lines(fact).where("jurisdiction_code = '80124'").collect()}
    assert lines == {"State": Decimal("0.03"), "Local": Decimal("0.05"), "Stadium": Decimal("0.01")}
    long = reports.join_effective_rates(fact)
    assert long.where("component = 'Stadium'").count() == 1
    row = reports.pivot_components(long).where("row_no = 2").first()
    assert row["other_taxes"] == {"Stadium": Decimal("0.0100")}
    assert row["tax_total"] == fact.where("row_no = 2").first()["tax_total"]


def test_an_archived_period_without_lines_is_emptied(spark, scratch_dir):
    tables = TableFolder(spark, write_tables(spark, scratch_dir, golden_tables()))
    archive = os.path.join(scratch_dir, "archive")
    files.archive_period(tables, "2025_Q4", "v1", archive).collect()
    assert files.read_archive(spark, archive, "component_fact", "2025_Q4", "v1").count() == 4
    nothing = tables.with_table("order_details", tables.order_details().where("false"))
    files.archive_period(nothing, "2025_Q4", "v1", archive).collect()
    assert files.read_archive(spark, archive, "component_fact", "2025_Q4", "v1").count() == 0


def test_a_reversed_placement_overlaps_nothing(spark):
    rows = [("1", "A", None, None, "2025-05-01", "2025-01-01"), ("1", "B", None, None, "2025-01-01", "2025-12-31")]
    columns = "device_id string, jurisdiction_code string, zip string, jurisdiction_name string, valid_from string, valid_to string"
    schedule = spark.createDataFrame(rows, columns).withColumns({c: F.to_date(c) for c in ("valid_from", "valid_to")})
    assert quality.device_map_audit(schedule).count() == 0
