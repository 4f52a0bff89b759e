"""Date windows of placements and rates, and filing periods other than quarters; rows are made up for the tests."""

import dataclasses
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from levyline.operators import dimensions as dims, quality
from levyline.plans import facts, files, reports
from levyline.settings import DEFAULT
from levyline.sources.tables import MACHINE_MAP, TableFolder
from tests.builders import MACHINE_COLUMNS, RATE_COLUMNS, golden_tables, write_tables

D = dt.date
MONTHLY = dataclasses.replace(DEFAULT, filing_frequency="Monthly")


def test_overlap_ends_on_the_last_shared_day(spark):
    rows = [("1", "City", Decimal("0.01"), D(2025, 1, 1), D(2025, 12, 31)), ("1", "City", Decimal("0.02"), D(2025, 3, 1), D(2025, 3, 31))]
    found = quality.rate_window_audit(spark.createDataFrame(rows, RATE_COLUMNS)).collect()
    assert [(r.finding, r.from_date, r.to_date) for r in found] == [("overlap", D(2025, 3, 1), D(2025, 3, 31))]


def test_only_a_placement_without_end_is_open(spark):
    rows = [("1", "A", None, None, D(2025, 1, 1), D(9999, 12, 31)), ("2", "A", None, None, D(2025, 1, 1), None), ("2", "A", None, None, None, None)]
    assert [tuple(r) for r in dims.latest_open_placement(spark.createDataFrame(rows, MACHINE_COLUMNS)).collect()] == [("2", "A")]


@pytest.mark.parametrize(("period", "end"), [("2024_M02", D(2024, 2, 29)), ("2025_Q3", D(2025, 9, 30)), ("2025", D(2025, 12, 31)), ("x", None), (None, None)])
def test_last_day_of_a_period(spark, period, end):
    from levyline.functions.dates import period_end

    assert spark.createDataFrame([(period,)], "p string").select(period_end("p")).first()[0] == end


def test_monthly_filing_works_in_every_report_by_period(spark, sf001):
    late = reports.late_line_restatement(spark, sf001, MONTHLY)
    assert all(r.filing_period[4:6] == "_M" for r in late.collect())
    assert files.file_load_audit(spark, sf001, MONTHLY).agg(F.sum("late_lines")).first()[0] > 0
    packages = files.quarterly_return(spark, sf001, MONTHLY).collect()
    assert any(r.parity_groups for r in packages)
    assert all(r.signoff_status == "hold" for r in packages if not r.parity_groups)


def test_many_placements_do_not_shuffle_lines_by_jurisdiction(spark, sf01):
    tables = TableFolder(spark, sf01)
    more = tables.machine_map().crossJoin(spark.range(200)).withColumn("device_id", F.concat("device_id", F.lit("-"), "id")).drop("id")
    fact = facts.order_tax_lines(tables.with_table(MACHINE_MAP, tables.machine_map().unionByName(more)))
    fact.write.format("noop").mode("overwrite").save()
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "SortMergeJoin" in line and "jurisdiction_code" in line]


def test_a_date_finds_its_segment_or_none(spark, tmp_path):
    tables = golden_tables()
    rows = [("1001", "80104", None, None, D(2025, 10, 2), None), ("1002", "80104", None, None, None, None), ("1002", "80124", None, None, D(2025, 10, 1), D(2025, 10, 1))]
    tables["machine_map"] = (MACHINE_COLUMNS, rows)
    found = {r.row_no: r.jurisdiction_code for r in facts.component_fact(spark, write_tables(spark, str(tmp_path), tables)).collect()}
    assert found == {1: None, 2: None, 3: "80104", 4: None}
