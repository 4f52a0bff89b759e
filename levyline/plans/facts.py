"""Fact-building jobs over a folder of input tables.

Every job takes the Spark session and the folder of input tables and
returns a lazy DataFrame; nothing runs until the caller writes or collects
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from levyline.operators import conform, dimensions as dims, fact, reports
from levyline.settings import DEFAULT, TaxSettings
from levyline.sources.tables import TableFolder


def conformed_orders(tables: TableFolder, settings: TaxSettings = DEFAULT) -> DataFrame:
    return conform.conform_order_lines(tables.order_details(), settings)


def paid_orders(tables: TableFolder, settings: TaxSettings = DEFAULT) -> DataFrame:
    return conform.paid_lines(conformed_orders(tables, settings))


def order_tax_lines(tables: TableFolder, settings: TaxSettings = DEFAULT, paid: DataFrame | None = None) -> DataFrame:
    """Wide tax fact of paid order lines, with rate columns and helper columns kept."""
    lines = paid if paid is not None else paid_orders(tables, settings)
    return fact.tax_lines(
        lines,
        dims.sku_classes(tables.sku_tax_class()),
        dims.device_segments(dims.device_schedule(tables.machine_map())),
        dims.rate_segments(tables.jurisdiction_rates()),
    )


def conform_order_lines(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Typed, validated order lines with parse flags; every line kept."""
    return conformed_orders(TableFolder(spark, tables_dir), settings)


def component_fact(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Tax per rate component for each paid sale line, one row per line."""
    return fact.component_fact_columns(order_tax_lines(TableFolder(spark, tables_dir), settings))


def join_effective_rates(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Each paid line with each rate component in force on its date (long form)."""
    return reports.join_effective_rates(order_tax_lines(TableFolder(spark, tables_dir), settings))


def tax_in_backout(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Tax backed out of tax-inclusive line amounts with banker's rounding."""
    return reports.backout(order_tax_lines(TableFolder(spark, tables_dir), settings))


def flat_fact(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Flat-rate tax per paid line at the rates in force on ``settings.flat_as_of``."""
    tables = TableFolder(spark, tables_dir)
    return fact.flat_fact(
        paid_orders(tables, settings),
        dims.sku_classes(tables.sku_tax_class()),
        dims.latest_open_placement(tables.machine_map()),
        dims.rate_card(tables.jurisdiction_rates(), settings.flat_as_of),
        settings.state_rate,
    )


ZIP_FACT_COLUMNS = [
    "source_file", "row_no", "txn_date", "filing_period", "device_id", "amount", "taxability", "jurisdiction_code",
    "jurisdiction_source", "no_rate", "tax_total",
]


def zip_fallback_fact(
    spark: SparkSession, tables_dir: str, allow_zip_fallback: bool = True, settings: TaxSettings = DEFAULT
) -> DataFrame:
    """The fact where devices without a jurisdiction take the only one of their ZIP, and the line records it."""
    tables = TableFolder(spark, tables_dir)
    schedule = dims.device_schedule(tables.machine_map())
    by_zip = dims.zip_fallback(schedule)
    taxed = fact.tax_lines_by_zip(
        paid_orders(tables, settings),
        dims.sku_classes(tables.sku_tax_class()),
        dims.device_segments(schedule),
        dims.device_segments(by_zip if allow_zip_fallback else by_zip.limit(0)),
        dims.rate_segments(tables.jurisdiction_rates()),
    )
    return taxed.select(*ZIP_FACT_COLUMNS)
