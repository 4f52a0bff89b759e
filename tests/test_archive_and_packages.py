"""Period archive round trip, restatement after a rate change, and the filing-package reports."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from levyline.operators import quality
from levyline.plans import facts, files, reports
from levyline.sources.tables import TableFolder
from tests.oracle import spark_rows


def test_archive_round_trip_and_partition_overwrite(spark, sf01, scratch_dir):
    archive = os.path.join(scratch_dir, "archive")
    tables = TableFolder(spark, sf01)
    out = {r.table_name: r for r in files.archive_period(tables, "2025_Q3", "v1", archive).collect()}
    fact = facts.component_fact(spark, sf01).filter(F.col("filing_period") == "2025_Q3")
    assert out["component_fact"].rows == fact.count()
    assert out["component_fact"].tax_sum == fact.agg(F.sum("tax_total")).first()[0]
    assert out["jurisdiction_rates"].rows == tables.jurisdiction_rates().count() and out["machine_map"].tax_sum is None
    back = files.read_archive(spark, archive, "component_fact", "2025_Q3", "v1").drop("version")
    assert spark_rows(back.select(*fact.columns)) == spark_rows(fact)
    files.archive_period(tables, "2025_Q4", "v1", archive).collect()
    files.archive_period(tables, "2025_Q3", "v1", archive).collect()
    again = files.read_archive(spark, archive, "component_fact", "2025_Q3", "v1")
    assert again.count() == fact.count()
    assert files.read_archive(spark, archive, "component_fact", "2025_Q4", "v1").count() > 0


def test_rerun_reports_a_rate_change(spark, sf01, scratch_dir):
    archive = os.path.join(scratch_dir, "archive")
    tables = TableFolder(spark, sf01)
    # Archive the quarter as if City rates had not been loaded yet.
    before = tables.with_table(
        "jurisdiction_rates", tables.jurisdiction_rates().filter(F.lower(F.trim("component")) != "city")
    )
    files.archive_period(before, "2025_Q3", "v1", archive).collect()
    rows = files.rerun_period(tables, "2025_Q3", archive, "v1").collect()
    assert any(r.changed for r in rows)
    for r in rows:
        assert r.delta == (r.new_tax_due or Decimal("0")) - (r.old_tax_due or Decimal("0"))
    now = {r.jurisdiction_code: r.tax_due for r in
           files.read_archive(spark, archive, "jurisdiction_period_summary", "2025_Q3", "v1").collect()}
    assert now == {r.jurisdiction_code: r.new_tax_due for r in rows if r.new_tax_due is not None}


def test_unmapped_trend_adds_up(spark, sf01):
    rows = files.unmapped_trend(spark, sf01).collect()
    fact = facts.order_tax_lines(TableFolder(spark, sf01))
    assert sum(r.lines for r in rows) == fact.count()
    assert sum(r.unmapped_lines for r in rows) == fact.filter(~quality.mapped(fact)).count()
    last = max(rows, key=lambda r: (r.load_date is not None, r.load_date))
    assert abs(last.cumulative_share - sum(r.unmapped_lines for r in rows) / sum(r.lines for r in rows)) < 1e-9


def test_quarterly_return_totals_match_the_summary(spark, sf01):
    package = {r.filing_period: r for r in files.quarterly_return(spark, sf01).collect()}
    per_period = {}
    for r in reports.jurisdiction_period_summary(spark, sf01).collect():
        per_period[r.filing_period] = per_period.get(r.filing_period, Decimal("0")) + r.tax_due
    assert {k: v.tax_due for k, v in package.items()} == per_period
    assert all(v.signoff_status in ("ready", "hold") for v in package.values())
    assert all(v.signoff_status == "hold" for v in package.values() if not v.coverage_passed)


def test_a_run_that_dies_half_way_leaves_the_archive_readable(spark, sf001, scratch_dir, monkeypatch):
    archive, tables = os.path.join(scratch_dir, "archive"), TableFolder(spark, sf001)
    files.archive_period(tables, "2025_Q3", "v1", archive)
    before = spark_rows(files.read_archive(spark, archive, "component_fact", "2025_Q3", "v1"))
    broken = tables.with_table("jurisdiction_rates", tables.jurisdiction_rates().withColumn("rate", F.raise_error(F.lit("made up")).cast("decimal(9,6)")))
    for lost in (broken, TableFolder(spark, os.path.join(scratch_dir, "absent"))):
        with pytest.raises(Exception):
            files.archive_period(lost, "2025_Q3", "v1", archive)
        assert spark_rows(files.read_archive(spark, archive, "component_fact", "2025_Q3", "v1")) == before
    with pytest.raises(ValueError, match="no archive"):
        files.read_archive(spark, archive, "component_fact", "2025_Q4")
