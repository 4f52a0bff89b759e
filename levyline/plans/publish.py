"""The filing run: write the line fact once and publish the tables built from it.

At scale the expensive part of every report is reading and deduplicating the
sale lines. This job does that once, writes the wide fact partitioned by
filing period, and builds the summaries, exception tables and return lines
from the written fact, so each of them is a scan of one Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from levyline.operators import dimensions as dims, quality, reports
from levyline.plans.facts import order_tax_lines
from levyline.settings import DEFAULT, TaxSettings
from levyline.sources import sinks
from levyline.sources.tables import TableFolder


def publish_filing(
    spark: SparkSession, tables_dir: str, out_dir: str, settings: TaxSettings = DEFAULT
) -> dict[str, str]:
    """Write the fact and its reports under ``out_dir``; returns the path of each table."""
    tables = TableFolder(spark, tables_dir)
    root = out_dir.rstrip("/")
    paths = {
        name: f"{root}/{name}"
        for name in ("fact", "unmapped_skus", "unmapped_devices", "jurisdiction_summary", "jurisdiction_summary_csv",
                     "jurisdiction_period_summary", "filing_lines_csv", "mapping_exceptions")
    }
    sinks.write_partitioned(order_tax_lines(tables, settings), paths["fact"])
    fact: DataFrame = spark.read.parquet(paths["fact"])
    sinks.write_table(quality.unmapped_skus(fact), paths["unmapped_skus"])
    sinks.write_table(quality.unmapped_devices(fact, dims.device_schedule(tables.machine_map())), paths["unmapped_devices"])
    summary = reports.jurisdiction_summary(fact)
    sinks.write_table(summary, paths["jurisdiction_summary"])
    sinks.write_csv(spark.read.parquet(paths["jurisdiction_summary"]), paths["jurisdiction_summary_csv"])
    sinks.write_table(reports.jurisdiction_period_summary(fact), paths["jurisdiction_period_summary"])
    sinks.write_csv(reports.filing_lines(fact, settings.filing_frequency), paths["filing_lines_csv"], "filing_period")
    sinks.write_table(quality.mapping_exceptions(fact), paths["mapping_exceptions"])
    return paths
