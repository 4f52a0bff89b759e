"""Lines landed more than once, on rows made up for the test."""

import time
from collections import Counter

from pyspark.sql import functions as F

from levyline.operators import conform, copies, files
from levyline.plans.files import quarterly_return
from levyline.sources.tables import TableFolder
from tests.builders import ORDER_COLUMNS


def _lines(spark, keys):
    rows = [(f, n, "2025-10-01", "1001", "A", f"{f} {n}", "1", "1.50", "PAID") for f, n in keys]
    return spark.createDataFrame(rows, ORDER_COLUMNS).repartition(3)


def test_each_row_counts_once_however_often_it_comes(spark):
    keys = [("a", n) for n in range(-70, 400)] + [("a", n) for n in (-70, -1, 0, 63, 64, 64, 399)] + [("b", n) for n in range(300)] * 3
    keys += [("c", 20_000), ("c", 20_000), ("c", 20_001), (None, 1), (None, 1), (None, None), ("c", None), ("c", None)]
    found = Counter((r.source_file, r.row_no) for r in conform.conform_order_lines(_lines(spark, keys), few_copies=True).collect())
    assert found == Counter(set(keys))
    listed = {(r.copied_file, r.section): r.copied and sorted(r.copied) for r in copies.copied_rows(_lines(spark, keys)).collect()}
    assert listed.pop((None, 0)) == [1]
    assert listed == {("a", -1): [-70, -1], ("a", 0): [0, 63, *range(64, 128), 399], ("b", 0): None, ("c", 1): [20_000]}


def test_only_copied_lines_are_shuffled(spark, sf001):
    lines = conform.conform_order_lines(TableFolder(spark, sf001).order_details(), few_copies=True)
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Union") == 1 and plan.count("Aggregate") == 1
    assert "BroadcastHashJoin" in lines._jdf.queryExecution().executedPlan().toString()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_files_delivered_again_are_found_without_joining_all_lines(spark):
    keys = [(f, n) for f in ("a", "b", "c", "d") for n in range(50)] + [("d", 50), ("a", 7)]
    lines = _lines(spark, keys).withColumn("product_desc", F.lit(None).cast("string"))
    found = files.duplicate_deliveries(lines)
    assert sorted(map(tuple, found.collect())) == [("a", "b", 50), ("a", "c", 50), ("b", "c", 50)]
    assert "SortMergeJoin" not in _plan(found)
    surplus = files.surplus_files(lines)
    assert {r.source_file for r in surplus.collect()} == {"b", "c"}
    assert "BroadcastHashJoin" in _plan(lines.join(surplus, "source_file", "left_anti"))


def test_the_return_joins_periods_and_never_lines(spark, sf001):
    plan = quarterly_return(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.split("\n") if " Join " in f" {step}" and "row_no" in step]
