"""Jobs that look for missing or mismatched sales before a return is filed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from levyline.operators import conform, dimensions as dims, files, reconcile
from levyline.plans.facts import component_fact, paid_orders
from levyline.plans.vendor import conformed_exports
from levyline.settings import DEFAULT, TaxSettings
from levyline.sources.tables import TableFolder


def source_reconciliation(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Order exports against vendor exports, sale by sale; an order file delivered twice counts once."""
    tables = TableFolder(spark, tables_dir)
    paid = conform.paid_lines(conform.conform_order_lines(tables.order_details(), settings, few_copies=True))
    once = paid.join(files.surplus_files(tables.order_details()), "source_file", "left_anti")
    return reconcile.source_reconciliation(once, conformed_exports(tables, settings, few_copies=True))


def silent_devices(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2024, 10, 1),
    last_day: dt.date = dt.date(2025, 12, 31),
    min_days: int = 3,
    settings: TaxSettings = DEFAULT,
) -> DataFrame:
    """Days on which a placed device reports no sales, so that missing exports are fetched in time."""
    tables = TableFolder(spark, tables_dir)
    schedule = dims.device_schedule(tables.machine_map())
    return reconcile.silent_devices(paid_orders(tables, settings), conformed_exports(tables, settings), schedule, first_day, last_day, min_days)


def refund_matching(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Refunds with the sales they reverse, and where the tax given back differs from the tax charged."""
    return reconcile.refund_matching(component_fact(spark, tables_dir, settings))
