"""Laws that hold for any input: the back-out adds up, refunds negate, partitioning does not matter."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from levyline.functions import numbers
from levyline.operators.tax import back_out
from levyline.plans import facts, reports
from levyline.sources.tables import TableFolder
from tests.oracle import spark_rows

amounts = st.decimals(min_value=Decimal("-99999.99"), max_value=Decimal("99999.99"), places=2)
rates = st.decimals(min_value=Decimal("0"), max_value=Decimal("0.2"), places=6)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(amounts, rates), min_size=1, max_size=200))
def test_backout_adds_up_and_refunds_negate(spark, pairs):
    df = spark.createDataFrame([(str(a), str(r)) for a, r in pairs], "a string, r string").select(
        F.col("a").cast(numbers.MONEY).alias("a"), F.col("r").cast(numbers.RATE).alias("r")
    )
    ts, tax = back_out(F.col("a"), F.col("r"))
    nts, ntax = back_out(-F.col("a"), F.col("r"))
    for row in df.select("a", ts.alias("ts"), tax.alias("tax"), nts.alias("nts"), ntax.alias("ntax")).collect():
        assert row.ts + row.tax == row.a
        assert (row.nts, row.ntax) == (-row.ts, -row.tax)


def test_results_do_not_depend_on_partitioning(spark, sf01):
    tables = TableFolder(spark, sf01)
    spread = tables.with_table("order_details", tables.order_details().repartition(13, "sku"))
    base = reports.jurisdiction_period_summary(spark, sf01)
    from levyline.operators import reports as report_ops

    again = report_ops.jurisdiction_period_summary(facts.order_tax_lines(spread))
    assert spark_rows(base) == spark_rows(again)
