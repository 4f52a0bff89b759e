"""Checks of sales against each other before filing: missing exports, missing sales and refunds without their sale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions import numbers


def source_reconciliation(orders: DataFrame, exports: DataFrame) -> DataFrame:
    """Per device and day: sales of both sources, how many pair up, and the sales that only one reports.

    An order line and a vendor line pair if device, date, SKU and amount are
    equal, nulls included. Counting equal lines of each source tells how many
    pairs they make, so no line is joined with another.
    """
    one, none = F.lit(1), F.lit(0)
    ordered = orders.select("device_id", F.col("txn_date").alias("sale_date"), "sku", "amount", one.alias("o"), none.alias("v"))
    vended = exports.select("device_id", F.col("local_date").alias("sale_date"), "sku", F.col("gross").alias("amount"), none.alias("o"), one.alias("v"))
    equal = ordered.unionAll(vended).groupBy("device_id", "sale_date", "sku", "amount").agg(F.sum("o").alias("o"), F.sum("v").alias("v"))
    pairs = F.least("o", "v")
    unpaired = lambda side: F.sum(F.col("amount") * (F.col(side) - pairs)).cast(numbers.MONEY)
    return equal.groupBy("device_id", "sale_date").agg(
        F.sum("o").alias("order_lines"),
        F.sum("v").alias("vendor_lines"),
        F.sum(pairs).alias("matched_lines"),
        unpaired("o").alias("order_only_sales"),
        unpaired("v").alias("vendor_only_sales"),
    )


def silent_devices(
    paid: DataFrame, exports: DataFrame, schedule: DataFrame, first_day: dt.date, last_day: dt.date, min_days: int = 3
) -> DataFrame:
    """Runs of ``min_days`` or more days on which a placed device has no paid line, and what the vendor saw then.

    Placements become one row per device and day, at most the days asked for
    per device; lines are reduced to days before they meet them.
    """
    start, end = F.greatest("valid_from", F.lit(first_day)), F.least("valid_to", F.lit(last_day))
    windows = schedule.select("device_id", start.alias("start"), end.alias("end")).where("start <= end").distinct()
    placed = windows.select("device_id", F.explode(F.sequence("start", "end")).alias("day")).distinct()
    sold = paid.select("device_id", F.col("txn_date").alias("day")).distinct()
    vended = exports.groupBy("device_id", F.col("local_date").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum("gross").alias("gross"))
    silent = placed.join(sold, ["device_id", "day"], "left_anti").join(vended, ["device_id", "day"], "left")
    # Consecutive days stay equally far from their place in the order.
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("device_id").orderBy("day")))
    runs = silent.withColumn("run", run).groupBy("device_id", "run").agg(
        F.min("day").alias("gap_from"),
        F.max("day").alias("gap_to"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("vendor_lines"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast(numbers.MONEY).alias("vendor_sales"),
    )
    return runs.where(F.col("days") >= min_days).drop("run")


def refund_matching(fact: DataFrame) -> DataFrame:
    """Each refund with the latest earlier sale that it can reverse, and the tax given back by mistake.

    Among the lines of one device, SKU and amount, sales open and refunds
    close like brackets: a refund closes the latest sale still open. With the
    number of open sales as a running sum, a refund and its sale are
    neighbours among the lines that cross the same level. Lines without a
    date, device or SKU match nothing. Equal sales of one day have equal tax, so
    sales are sent without what tells them apart.
    """
    refund = F.col("amount") < 0
    # Lines that can't match get a key of their own, so they never meet in one task.
    known = F.col("txn_date").isNotNull() & F.col("device_id").isNotNull() & F.col("sku").isNotNull()
    alone = F.when(~known, F.struct("source_file", "row_no"))
    own = [F.when(refund, F.col(c)).alias(c) for c in ("source_file", "row_no", "jurisdiction_code")]
    lines = fact.where((F.col("amount") != 0) & (refund | known)).select(
        *own, "txn_date", "device_id", "sku", "amount", "tax_total", refund.alias("refund"), F.abs("amount").alias("size"), alone.alias("alone"),
    )
    key, order = ["device_id", "sku", "size", "alone"], ["txn_date", "refund", "source_file", "row_no"]
    open_sales = F.sum(F.when(F.col("refund"), -1).otherwise(1)).over(
        Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    level = open_sales + F.col("refund").cast("int")
    before = Window.partitionBy(*key, "level").orderBy(*order)
    matched = lines.withColumn("level", level).withColumns(
        {"sale_date": F.lag("txn_date").over(before), "sale_tax": F.lag("tax_total").over(before)}
    )
    return matched.where("refund").select(
        "source_file", "row_no", "txn_date", "device_id", "sku", "jurisdiction_code", "amount",
        F.col("tax_total").alias("refund_tax"), "sale_date", "sale_tax",
        (-F.col("sale_tax") - F.col("tax_total")).cast(numbers.MONEY).alias("correction"),
    )
