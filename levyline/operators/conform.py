"""Typing and validation of raw sale lines.

Exports land as text. These operators type every column, flag what could not
be read and keep every line: a bad amount becomes 0 with ``bad_amount``, a
bad date becomes null with ``bad_date``. Rows repeated with the same
(source_file, row_no) are one line ingested twice and are kept once; two
identical sales on different rows are both real and both stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.functions import dates, numbers, text
from levyline.operators.copies import distinct_rows
from levyline.settings import DEFAULT, TaxSettings


def status_ok(status, settings: TaxSettings = DEFAULT):
    """True for a completed sale; null or unknown statuses are false."""
    return F.coalesce(F.upper(text.clean(status)).isin(*settings.paid_statuses), F.lit(False))


def _distinct(lines: DataFrame, *columns: str | Column) -> DataFrame:
    return lines.select(*columns).distinct()


def conform_order_lines(order_details: DataFrame, settings: TaxSettings = DEFAULT, few_copies: bool = False) -> DataFrame:
    """Typed sale lines with parse flags, one per (source_file, row_no).

    Rows sharing that key are copies, so the typed lines are made distinct as
    a whole, by hashing. A filter on the result applies before the shuffle.
    With ``few_copies`` they are looked up first and only they are shuffled.
    That suits lines that are written or counted as they are. Taxing lines in
    the same step as reading them makes it too large for Spark to compile well.
    """
    amount = numbers.read_money("net_sales")
    txn_date = dates.parse_sale_date("txn_date")
    distinct = distinct_rows if few_copies else _distinct
    return distinct(
        order_details,
        "source_file",
        "row_no",
        txn_date.alias("txn_date"),
        text.clean_or_null("device_number").alias("device_id"),
        text.clean_or_null("sku").alias("sku"),
        F.col("product_desc").alias("description"),
        numbers.read_qty("qty").alias("qty"),
        F.coalesce(amount, numbers.zero_money()).alias("amount"),
        F.col("txn_status"),
        status_ok(F.col("txn_status"), settings).alias("status_ok"),
        txn_date.isNull().alias("bad_date"),
        amount.isNull().alias("bad_amount"),
        dates.filing_period(txn_date, settings.filing_frequency).alias("filing_period"),
    )


def paid_lines(conformed: DataFrame) -> DataFrame:
    """Conformed lines of completed sales."""
    return conformed.filter(F.col("status_ok"))


def conform_device_exports(device_exports: DataFrame, settings: TaxSettings = DEFAULT, few_copies: bool = False) -> DataFrame:
    """Typed vendor export lines: UTC sale time, local sale date, line amount and collected tax.

    The line amount is the extended price, else quantity times unit price
    less discount (a blank discount is 0), else 0; ``bad_amount`` marks a 0
    that came from text that could not be read. ``few_copies`` is as for order lines.
    """
    utc = dates.parse_utc_wallclock("timestamp")
    qty = numbers.read_qty("qty")
    unit_price = numbers.read_money("unit_price")
    extended = numbers.read_money("extended_price")
    discount = F.when(text.is_blank("discount"), numbers.zero_money()).otherwise(numbers.read_money("discount"))
    computed = numbers.money(qty * unit_price - discount)
    gross = F.coalesce(extended, computed)

    def unreadable(raw: str, value: Column) -> Column:
        return ~text.is_blank(raw) & value.isNull()

    from_bad_text = (
        unreadable("extended_price", extended) | unreadable("qty", qty) | unreadable("unit_price", unit_price)
        | unreadable("discount", discount)
    )
    distinct = distinct_rows if few_copies else _distinct
    return distinct(
        device_exports,
        "source_file",
        "row_no",
        text.clean_or_null("device_id").alias("device_id"),
        text.clean_or_null("sku").alias("sku"),
        text.clean_or_null("gtin").alias("gtin"),
        dates.utc_instant(utc).alias("sale_ts"),
        F.coalesce(dates.local_date(utc, settings.time_zone), dates.parse_iso_date("order_date")).alias("local_date"),
        qty.alias("qty"),
        F.coalesce(gross, numbers.zero_money()).alias("gross"),
        numbers.read_money("tax_collected").alias("tax_collected"),
        text.upper_key("class_label_raw").alias("class_label"),
        (gross.isNull() & from_bad_text).alias("bad_amount"),
        F.col("description"),
        F.col("device_name"),
        F.col("location_name"),
    )
