"""Landing-folder reports: which file feeds which source, file-level load audits and re-deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.functions import dates, numbers
from levyline.operators.copies import distinct_rows
from levyline.sources.storage import stored

# File-name prefixes and suffixes of each landed source, compared ignoring case.
ORDER_PREFIX = "order details_"
DEVICE_PREFIX = "device sales ranking details_"
LOCK_PREFIX = "~$"
REFS_FOLDER = "/_refs/"

CONTENT_COLUMNS = ["row_no", "txn_date", "device_number", "sku", "product_desc", "qty", "net_sales", "txn_status"]


def classify_file(file_name: Column, file_path: Column) -> tuple[Column, Column]:
    """(source, skipped_reason) of a landed file from its name and path."""
    name = F.lower(file_name)
    path = F.lower(file_path)
    lock = name.startswith(LOCK_PREFIX)
    source = (
        F.when(lock, F.lit(None).cast("string"))
        .when(name.startswith(ORDER_PREFIX) & name.endswith(".csv"), F.lit("order_details"))
        .when(name.startswith(DEVICE_PREFIX) & name.endswith(".csv"), F.lit("device_export"))
        .when(path.contains(REFS_FOLDER) & name.endswith(".xlsx"), F.lit("reference_workbook"))
        .when(name.startswith(ORDER_PREFIX) & name.endswith(".xlsx"), F.lit("order_workbook"))
    )
    reason = F.when(lock, F.lit("lock_file")).when(source.isNull(), F.lit("unsupported_type"))
    return source, reason


def source_manifest(landed_files: DataFrame) -> DataFrame:
    """Every landed file with the logical source it feeds, or why it is skipped."""
    source, reason = classify_file(F.col("file_name"), F.col("file_path"))
    return landed_files.select("file_id", "file_path", source.alias("source"), reason.alias("skipped_reason"))


def landed_times(landed_files: DataFrame) -> DataFrame:
    """Latest modification time per landed file name."""
    return landed_files.groupBy(F.col("file_name").alias("_landed_name")).agg(F.max("modified_at").alias("modified_at"))


def file_load_audit(order_details: DataFrame, conformed: DataFrame, landed_files: DataFrame, close_lag_days: int = 30) -> DataFrame:
    """Per order file: lines, status mix, unreadable values, sale date span, late and repeated lines."""
    raw_rows = order_details.groupBy(F.col("source_file").alias("_raw_file")).agg(F.count(F.lit(1)).alias("_raw_rows"))
    landed = landed_times(landed_files)
    x = conformed.join(landed, F.col("source_file") == F.col("_landed_name"), "left")
    landed_day = dates.utc_date("modified_at")
    late = F.coalesce(landed_day > F.date_add(dates.period_end("filing_period"), close_lag_days), F.lit(False))
    per = x.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("status_ok").alias("paid_lines"),
        F.count_if("bad_date").alias("bad_dates"),
        F.count_if("bad_amount").alias("bad_amounts"),
        F.min("txn_date").alias("min_date"),
        F.max("txn_date").alias("max_date"),
        F.count_if(late).alias("late_lines"),
    )
    return per.join(raw_rows, F.col("source_file") == F.col("_raw_file"), "left").select(
        "source_file", "lines", "paid_lines", "bad_dates", "bad_amounts", "min_date", "max_date", "late_lines",
        (F.col("_raw_rows") - F.col("lines")).alias("repeated_rows"),
    )


def duplicate_deliveries(order_details: DataFrame) -> DataFrame:
    """Pairs of distinct order files with identical content (their distinct rows, nulls equal).

    Each file gets an order-independent fingerprint (row count and two sums
    of row hashes) and files are paired only within a fingerprint. Only rows of
    paired files are then shuffled, to count those that both files hold, so
    the result is exact.
    """
    rows = distinct_rows(order_details, "source_file", *CONTENT_COLUMNS)
    prints = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64(*CONTENT_COLUMNS).cast("decimal(38,0)")).alias("s1"),
        F.sum(F.hash(*CONTENT_COLUMNS).cast("decimal(38,0)")).alias("s2"),
    )
    prints = stored(prints.where("source_file is not null"), "deliveries")
    a, b = (prints.withColumnRenamed("source_file", name) for name in ("file_a", "file_b"))
    pairs = a.join(b, ["lines", "s1", "s2"]).where("file_a < file_b").select("file_a", "file_b", "lines")
    sides = stored(pairs.withColumn("source_file", F.explode(F.array("file_a", "file_b"))), "deliveries")
    held = rows.join(sides, "source_file").groupBy("file_a", "file_b", "lines", *CONTENT_COLUMNS).agg(F.count(F.lit(1)).alias("files"))
    both = held.where("files = 2").groupBy("file_a", "file_b", "lines").agg(F.count(F.lit(1)).alias("matched"))
    return both.where("matched = lines").select("file_a", "file_b", "lines")


def surplus_files(order_details: DataFrame) -> DataFrame:
    """Order files whose content another file has too: all of a group but its first by name.

    The list is stored, so that Spark sends it to the lines while it is short.
    """
    return stored(duplicate_deliveries(order_details).select(F.col("file_b").alias("source_file")).distinct(), "deliveries")


def redelivery_correction(fact: DataFrame, surplus: DataFrame) -> DataFrame:
    """Lines and tax per period and jurisdiction, what surplus files added, and the tax without them."""
    extra = F.col("_surplus").isNotNull()
    marked = fact.join(surplus.select(F.col("source_file").alias("_surplus")), F.col("source_file") == F.col("_surplus"), "left")
    return marked.groupBy("filing_period", "jurisdiction_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("tax_total").cast(numbers.MONEY).alias("tax_due"),
        F.count_if(extra).alias("surplus_lines"),
        F.sum(F.when(extra, F.col("tax_total")).otherwise(0)).cast(numbers.MONEY).alias("surplus_tax"),
    ).withColumn("corrected_tax", (F.col("tax_due") - F.col("surplus_tax")).cast(numbers.MONEY))
