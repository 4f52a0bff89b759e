"""Refunds against a replay of the rule line by line."""

from collections import defaultdict

import pytest

from levyline.plans import facts, reconcile


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_refunds_take_the_latest_sale_still_open(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lines = facts.component_fact(spark, tables).where("amount != 0").collect()
    known = [r for r in lines if None not in (r.txn_date, r.device_id, r.sku)]
    open_sales, expected = defaultdict(list), {}
    for r in sorted(known, key=lambda r: (r.txn_date, r.amount < 0, r.source_file, r.row_no)):
        sales = open_sales[r.device_id, r.sku, abs(r.amount)]
        if r.amount > 0:
            sales.append((r.txn_date, r.tax_total))
        else:
            expected[r.source_file, r.row_no] = sales.pop() if sales else (None, None)
    for r in lines:
        if r.amount < 0:
            expected.setdefault((r.source_file, r.row_no), (None, None))
    found = reconcile.refund_matching(spark, tables).collect()
    assert {(r.source_file, r.row_no): (r.sale_date, r.sale_tax) for r in found} == expected
    assert len(found) == len(expected)
    assert all(r.correction == (None if r.sale_tax is None else -r.sale_tax - r.refund_tax) for r in found)


def test_refunds_made_up_for_the_test_pair_like_brackets(spark):
    from levyline.operators.reconcile import refund_matching

    rows = [(1, 1, "a", 5), (2, 2, "a", 5), (3, 3, "a", -5), (4, 4, "a", -5), (5, 5, "a", -5), (6, 6, "a", 5), (7, 6, "a", -5), (8, 7, None, -5)]
    fact = spark.createDataFrame(rows, "row_no long, day int, device_id string, n int").selectExpr(
        "'f' AS source_file", "row_no", "date_add(DATE '2025-01-01', day) AS txn_date", "device_id", "'s' AS sku",
        "'j' AS jurisdiction_code", "CAST(n AS DECIMAL(18,2)) AS amount", "CAST(n * row_no AS DECIMAL(18,2)) AS tax_total",
    )
    found = {r.row_no: r.sale_date and r.sale_date.day - 1 for r in refund_matching(fact).collect()}
    assert found == {3: 2, 4: 1, 5: None, 7: 6, 8: None}


def test_sales_are_matched_without_their_file_and_row(spark):
    from levyline.operators.reconcile import refund_matching

    columns = "source_file string, row_no long, txn_date date, device_id string, sku string, jurisdiction_code string, amount decimal(18,2), tax_total decimal(18,2)"
    plan = refund_matching(spark.createDataFrame([], columns).repartition(2))._jdf.queryExecution().analyzed().toString()
    assert "THEN source_file" in plan
