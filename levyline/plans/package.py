"""The filing package as CSV files: return lines, jurisdiction summary and exceptions of each period."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.functions import numbers
from levyline.operators import dimensions as dims, quality, reports
from levyline.plans.facts import order_tax_lines
from levyline.settings import DEFAULT, TaxSettings
from levyline.sources import sinks
from levyline.sources.tables import TableFolder


#: What the three outputs read of the taxed lines.
LINE_COLUMNS = [
    "source_file", "row_no", "txn_date", "filing_period", "device_id", "sku", "amount", "taxability", "jurisdiction_code",
    *[f"{kind}_{c}" for kind in ("rate", "tax4") for c in dims.COMPONENTS], "other_rates", "tax_total",
    "bad_amount", "no_class", "no_jurisdiction", "no_rate",
]


def filing_package_csv(
    spark: SparkSession, tables_dir: str, out_dir: str, frequency: str = "Quarterly", settings: TaxSettings = DEFAULT
) -> DataFrame:
    """Write each period's package under ``out_dir`` and report what was written, read back from the files.

    ``return_lines``, ``summary`` and ``exceptions`` each hold one folder of
    CSV files per filing period. A further run replaces all of them, so no
    period stays that has no lines any more. Lines without a date are a period
    of their own, which has no return lines.
    """
    root, settings = out_dir.rstrip("/"), replace(settings, filing_frequency=frequency)
    sinks.write_table(order_tax_lines(TableFolder(spark, tables_dir), settings).select(*LINE_COLUMNS), f"{root}/lines")
    lines = spark.read.parquet(f"{root}/lines")
    reasons = lines.withColumn("reason", F.explode(quality.line_reasons(lines)))
    outputs = {
        "return_lines": (reports.filing_lines(lines, frequency), F.sum("tax")),
        "summary": (reports.jurisdiction_period_summary(lines), F.sum("tax_due")),
        "exceptions": (reasons.select("filing_period", "source_file", "row_no", "reason", "sku", "device_id", "txn_date", "amount"), None),
    }
    periods, written = lines.select(F.col("filing_period").alias("period")).distinct(), []
    for name, (rows, tax) in outputs.items():
        sinks.write_csv(rows, f"{root}/{name}", "filing_period")
        back = sinks.read_csv_back(spark, f"{root}/{name}", rows.schema).groupBy("filing_period")
        back = back.agg(F.count(F.lit(1)).alias("rows"), *([tax.alias("tax")] if tax is not None else []))
        found = periods.join(back, F.col("period").eqNullSafe(F.col("filing_period")), "left")
        total = F.lit(None) if tax is None else F.coalesce("tax", F.lit(0))
        columns = [F.lit(name).alias("output"), F.coalesce("rows", F.lit(0)).alias("rows"), total.cast(numbers.MONEY).alias("tax")]
        written.append(found.select(F.col("period").alias("filing_period"), *columns))
    return reduce(DataFrame.unionByName, written)
