"""Summary and filing jobs over the tax fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.functions import numbers, text
from levyline.functions.taxability import classify_label
from levyline.operators import dimensions as dims, fact, files, quality, reports, sheets
from levyline.plans.facts import flat_fact, order_tax_lines
from levyline.settings import DEFAULT, TaxSettings
from levyline.sources.storage import stored
from levyline.sources.tables import TableFolder


def _wide(spark: SparkSession, tables_dir: str, settings: TaxSettings) -> DataFrame:
    return order_tax_lines(TableFolder(spark, tables_dir), settings)


def jurisdiction_summary(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Gross, exempt and taxable sales and tax due per jurisdiction."""
    return reports.jurisdiction_summary(_wide(spark, tables_dir, settings))


def jurisdiction_period_summary(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """The jurisdiction summary per filing quarter."""
    return reports.jurisdiction_period_summary(_wide(spark, tables_dir, settings))


def flat_summary(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Sales and flat-rate tax per jurisdiction for lines that found one."""
    return reports.flat_summary(flat_fact(spark, tables_dir, settings))


def device_rollup(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Sales by jurisdiction and device with jurisdiction subtotals and a grand total."""
    return reports.device_rollup(_wide(spark, tables_dir, settings))


def filing_lines(spark: SparkSession, tables_dir: str, frequency: str = "Quarterly", settings: TaxSettings = DEFAULT) -> DataFrame:
    """Return lines per filing period, jurisdiction and rate component."""
    return reports.filing_lines(_wide(spark, tables_dir, settings), frequency)


def backout_summary(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """True sales and included tax per jurisdiction when prices include tax."""
    return reports.backout_summary(reports.backout(_wide(spark, tables_dir, settings)))


def exemption_schedule(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Exempt and Local Only sales per period, jurisdiction and class: the deductions behind a return."""
    return reports.exemption_schedule(_wide(spark, tables_dir, settings))


def refund_adjustments(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Refund lines and the tax they give back per period and jurisdiction."""
    return reports.refund_adjustments(_wide(spark, tables_dir, settings))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Approximate median and 99th percentile of line amounts per period and jurisdiction."""
    return reports.approx_amount_quantiles(_wide(spark, tables_dir, settings))


def approx_distinct_counts(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Approximate active devices and distinct SKUs per period and jurisdiction."""
    return reports.approx_distinct_counts(_wide(spark, tables_dir, settings))


def late_line_restatement(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Lines that landed after their quarter closed, per period and jurisdiction."""
    tables = TableFolder(spark, tables_dir)
    return reports.late_line_restatement(order_tax_lines(tables, settings), tables.landed_files(), settings.close_lag_days)


def rate_change_impact(
    spark: SparkSession, tables_dir: str, change_date: dt.date = dt.date(2025, 7, 1), settings: TaxSettings = DEFAULT
) -> DataFrame:
    """Tax on lines from ``change_date`` on, at actual rates and at the rates of the day before."""
    tables = TableFolder(spark, tables_dir)
    after = order_tax_lines(tables, settings).filter(F.col("txn_date") >= F.lit(change_date))
    day_before = F.lit(change_date - dt.timedelta(days=1))
    retaxed = fact.retaxed_total(after, dims.rate_segments(tables.jurisdiction_rates()), "jurisdiction_code",
                                 day_before, "old_tax")
    return retaxed.groupBy("jurisdiction_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("tax_total").cast(numbers.MONEY).alias("actual_tax"),
        F.sum("old_tax").cast(numbers.MONEY).alias("old_rates_tax"),
    ).withColumn("delta", (F.col("actual_tax") - F.col("old_rates_tax")).cast(numbers.MONEY))


def device_move_impact(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Tax shifted by honouring device move dates instead of each device's latest placement."""
    tables = TableFolder(spark, tables_dir)
    schedule = dims.device_schedule(tables.machine_map())
    moved = dims.moved_devices(schedule)
    lines = order_tax_lines(tables, settings).join(moved, "device_id", "inner")
    retaxed = fact.retaxed_total(lines, dims.rate_segments(tables.jurisdiction_rates()), "latest_code",
                                 F.col("txn_date"), "alt_tax")
    return retaxed.groupBy("device_id", "jurisdiction_code", "latest_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("tax_total").cast(numbers.MONEY).alias("tax"),
        F.sum("alt_tax").cast(numbers.MONEY).alias("alt_tax"),
    )


def rate_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rates cut into non-overlapping date segments per jurisdiction."""
    return dims.rate_schedule(TableFolder(spark, tables_dir).jurisdiction_rates())


def device_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, trimmed, distinct device placements with open ends filled."""
    return dims.device_schedule(TableFolder(spark, tables_dir).machine_map())


def rate_card(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Total, state and local rate per jurisdiction in force on ``as_of``."""
    return dims.rate_card(TableFolder(spark, tables_dir).jurisdiction_rates(), as_of)


def zip_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placements with a missing jurisdiction filled from a ZIP that has exactly one."""
    return dims.zip_fallback(dims.device_schedule(TableFolder(spark, tables_dir).machine_map()))


def device_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's placements cut into non-overlapping date segments, with the jurisdiction in force."""
    schedule = dims.device_schedule(TableFolder(spark, tables_dir).machine_map())
    return dims.device_segments(schedule).select(
        "device_id", F.col("seg_from").alias("segment_from"), F.col("seg_to").alias("segment_to"), "jurisdiction_code"
    )


def policy_version_impact(
    spark: SparkSession, tables_dir: str, old: str = "v3", new: str = "v4", settings: TaxSettings = DEFAULT
) -> DataFrame:
    """Tax per jurisdiction and class under two versions of the class policy.

    A line whose class has no row or no label in a version keeps its own taxability there.
    """
    tables = TableFolder(spark, tables_dir)
    tmap, lines = sheets.taxability_map(tables.workbook_rows()), order_tax_lines(tables, settings)
    for version, name in ((old, "old_tax"), (new, "new_tax")):
        lines = sheets.attach_policy(lines, sheets.policy_by_class(tmap, version))
        label = F.when(F.col("map_taxability").isNotNull(), classify_label("map_taxability")).otherwise(F.col("taxability"))
        lines = fact.tax_total_as(lines, label, name).drop("class_category", "map_taxability", "map_rule_code")
    return lines.groupBy("jurisdiction_code", text.upper_key("class").alias("class")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast(numbers.MONEY).alias("sales"),
        F.sum("old_tax").cast(numbers.MONEY).alias("old_tax"),
        F.sum("new_tax").cast(numbers.MONEY).alias("new_tax"),
    ).withColumn("delta", (F.col("new_tax") - F.col("old_tax")).cast(numbers.MONEY))


def redelivery_correction(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Return figures with re-delivered order files counted once, and the tax that double counting had added."""
    tables = TableFolder(spark, tables_dir)
    return files.redelivery_correction(order_tax_lines(tables, settings), files.surplus_files(tables.order_details()))


def tax_by_file(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Tax due per order file, filing period and jurisdiction.

    These sums are few next to the lines. They are stored, so a job that needs them twice taxes the lines once.
    """
    by_file = _wide(spark, tables_dir, settings).groupBy("source_file", "filing_period", "jurisdiction_code")
    return stored(by_file.agg(F.sum("tax_total").alias("tax_due")), "tax_by_file")


def filed_return_parity(
    spark: SparkSession, tables_dir: str, filed: DataFrame, settings: TaxSettings = DEFAULT, due: DataFrame | None = None
) -> DataFrame:
    """Each return as filed (filing_period, jurisdiction_code, tax_filed) against the tax computed now.

    ``due`` is the result of :func:`tax_by_file` where the caller has it already.
    """
    now = due if due is not None else tax_by_file(spark, tables_dir, settings)
    return quality.parity_against_filed(now, filed, settings.parity_tolerance)
