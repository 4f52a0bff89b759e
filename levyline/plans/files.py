"""Jobs over the landing folder, the period archive and mapping trends."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levyline.functions import dates, numbers, text
from levyline.operators import dimensions as dims, files, quality, reports, suggest
from levyline.operators.audit import filing_parity as parity_of
from levyline.operators.fact import component_fact_columns
from levyline.plans.facts import conformed_orders, order_tax_lines
from levyline.plans.vendor import audit_wide
from levyline.settings import DEFAULT, TaxSettings
from levyline.sources import storage
from levyline.sources.tables import JURISDICTION_RATES, MACHINE_MAP, SKU_TAX_CLASS, TableFolder


def source_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with the logical source it feeds, or why it is skipped."""
    return files.source_manifest(TableFolder(spark, tables_dir).landed_files())


def duplicate_delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order files delivered twice under another name."""
    return files.duplicate_deliveries(TableFolder(spark, tables_dir).order_details())


def file_load_audit(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Per landed order file: lines, status mix, unreadable values, date span, late and repeated lines."""
    tables = TableFolder(spark, tables_dir)
    return files.file_load_audit(
        tables.order_details(), conformed_orders(tables, settings), tables.landed_files(), settings.close_lag_days
    )


def unmapped_trend(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Unmapped paid lines and sales per load day, with running shares across loads.

    A line's load day is the UTC date its file landed (null for files missing
    from the landing listing). ``cumulative_share`` is the unmapped share of
    all lines loaded up to that day, so a falling value means mapping gaps
    are being closed.
    """
    tables = TableFolder(spark, tables_dir)
    wide = order_tax_lines(tables, settings)
    landed = files.landed_times(tables.landed_files())
    x = wide.join(landed, F.col("source_file") == F.col("_landed_name"), "left")
    unmapped = ~quality.mapped(x)
    daily = x.groupBy(dates.utc_date("modified_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(unmapped).alias("unmapped_lines"),
        F.coalesce(F.sum(F.when(unmapped, F.col("amount"))), F.lit(0)).cast(numbers.MONEY).alias("unmapped_sales"),
    )
    running = Window.orderBy(F.col("load_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "load_date", "lines", "unmapped_lines", "unmapped_sales",
        (F.col("unmapped_lines") / F.col("lines")).alias("unmapped_share"),
        (F.sum("unmapped_lines").over(running) / F.sum("lines").over(running)).alias("cumulative_share"),
    )


def class_suggestion(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """A suggested tax class for each SKU sold without one, learned from mapped catalog products."""
    tables = TableFolder(spark, tables_dir)
    classes = dims.sku_classes(tables.sku_tax_class())
    word_stats, class_stats = suggest.train(suggest.catalog_examples(tables.product_catalog(), classes))
    wide = order_tax_lines(tables, settings)
    unmapped = wide.filter(F.col("no_class") & F.col("sku").isNotNull())
    counts = unmapped.groupBy("sku", "description").agg(F.count(F.lit(1)).alias("n"))
    line_desc = counts.groupBy("sku").agg(
        F.min_by("description", F.struct((-F.col("n")).alias("n"), F.col("description").alias("d"))).alias("line_desc")
    )
    catalog_desc = tables.product_catalog().select(text.clean_or_null("sku").alias("_c_sku"), "description").groupBy(
        "_c_sku"
    ).agg(F.min("description").alias("catalog_desc"))
    products = line_desc.join(catalog_desc, F.col("sku") == F.col("_c_sku"), "left").select(
        F.col("sku").alias("key"), F.coalesce("catalog_desc", "line_desc").alias("description")
    )
    return suggest.suggest(products, word_stats, class_stats).select(
        F.col("key").alias("sku"), "description", "suggested_class", "confidence"
    )


def quarterly_return(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """One filing package row per quarter: return totals, coverage gate, parity and exceptions, with sign-off status.

    ``signoff_status`` is ``ready`` when line coverage reaches the threshold,
    every parity group is within tolerance and no critical exception is
    open; otherwise ``hold``. A period without parity groups is on hold too.
    """
    tables = TableFolder(spark, tables_dir)
    wide = order_tax_lines(tables, settings)
    ret = reports.jurisdiction_period_summary(wide).groupBy("filing_period").agg(
        F.count(F.lit(1)).alias("jurisdictions"),
        F.sum("lines").alias("lines"),
        F.sum("gross_sales").cast(numbers.MONEY).alias("gross_sales"),
        F.sum("taxable_sales").cast(numbers.MONEY).alias("taxable_sales"),
        F.sum("tax_due").cast(numbers.MONEY).alias("tax_due"),
    )
    cov = wide.groupBy(F.col("filing_period").alias("_cov_p")).agg(
        (F.count_if(quality.mapped(wide)) / F.count(F.lit(1))).alias("line_coverage"),
        F.sum(F.size(quality.line_reasons(wide))).alias("exceptions"),
    )
    par = parity_of(audit_wide(tables, settings), settings.parity_tolerance, settings.filing_frequency).groupBy(
        F.col("filing_period").alias("_par_p")
    ).agg(F.count(F.lit(1)).alias("parity_groups"), F.count_if("within").alias("parity_within"))
    x = ret.join(cov, F.col("filing_period").eqNullSafe(F.col("_cov_p")), "left")
    x = x.join(par, F.col("filing_period").eqNullSafe(F.col("_par_p")), "left")
    coverage_ok = F.col("line_coverage") >= F.lit(settings.coverage_threshold)
    parity_ok = F.coalesce(F.col("parity_within") == F.col("parity_groups"), F.lit(False))
    open_exc = F.coalesce(F.col("exceptions"), F.lit(0))
    status = F.when(coverage_ok & parity_ok & (open_exc == 0), F.lit("ready")).otherwise(F.lit("hold"))
    return x.select(
        "filing_period", "jurisdictions", "lines", "gross_sales", "taxable_sales", "tax_due", "line_coverage",
        coverage_ok.alias("coverage_passed"), F.coalesce("parity_groups", F.lit(0)).alias("parity_groups"),
        F.coalesce("parity_within", F.lit(0)).alias("parity_within"), parity_ok.alias("parity_passed"),
        open_exc.alias("critical_exceptions"), status.alias("signoff_status"),
    )


ARCHIVED_REFERENCE_TABLES = (SKU_TAX_CLASS, MACHINE_MAP, JURISDICTION_RATES)


def archive_period(
    tables: TableFolder, filing_period: str, version: str, archive_dir: str, settings: TaxSettings = DEFAULT
) -> DataFrame:
    """Archive a period's fact, summary and the reference tables used.

    Everything is written to a new folder. Only then one row in the archive's
    manifest makes that folder the current one of the period and version, so a
    run that dies before leaves the earlier archive as it was, and readers
    never see half of a new one. Returns one row per archived table, counted by
    reading the archive back.
    """
    spark, root = tables.spark, archive_dir.rstrip("/")
    run = f"{root}/runs/{uuid.uuid4().hex}"
    fact = component_fact_columns(order_tax_lines(tables, settings).filter(F.col("filing_period") == filing_period))
    fact.write.parquet(f"{run}/component_fact")
    reports.jurisdiction_period_summary(spark.read.parquet(f"{run}/component_fact")).write.parquet(f"{run}/jurisdiction_period_summary")
    for name in ARCHIVED_REFERENCE_TABLES:
        tables.read(name).write.parquet(f"{run}/{name}")

    earlier = _manifest(spark, root)
    number = 0 if earlier is None else earlier.agg(F.max("number")).first()[0] + 1
    entry = spark.createDataFrame([(filing_period, version, number, run)], MANIFEST_COLUMNS)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/manifest")

    out = []
    for name in ("component_fact", "jurisdiction_period_summary", *ARCHIVED_REFERENCE_TABLES):
        tax = {"component_fact": "tax_total", "jurisdiction_period_summary": "tax_due"}.get(name)
        tax_sum = F.sum(tax).cast(numbers.MONEY) if tax else F.lit(None).cast(numbers.MONEY)
        counted = spark.read.parquet(f"{run}/{name}").agg(F.count(F.lit(1)).alias("rows"), tax_sum.alias("tax_sum"))
        named = {"filing_period": filing_period, "version": version, "table_name": name}
        out.append(counted.select(*[F.lit(v).alias(c) for c, v in named.items()], "rows", "tax_sum"))
    return reduce(DataFrame.unionByName, out)


MANIFEST_COLUMNS = "filing_period string, version string, number bigint, folder string"


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """Every archive ever completed under ``root``, numbered in order; None before the first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/manifest")
    if not path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path):
        return None
    return spark.read.schema(MANIFEST_COLUMNS).parquet(f"{root}/manifest")


def read_archive(spark: SparkSession, archive_dir: str, name: str, filing_period: str, version: str | None = None) -> DataFrame:
    """An archived table of one period, as last archived (under ``version``, if given)."""
    done = _manifest(spark, archive_dir.rstrip("/"))
    if done is not None:
        done = done.filter(F.col("filing_period") == filing_period)
        if version is not None:
            done = done.filter(F.col("version") == version)
        done = done.orderBy(F.desc("number"), F.desc("folder")).first()
    if done is None:
        raise ValueError(f"no archive of {filing_period} {version or ''} in {archive_dir}")
    return spark.read.parquet(f"{done['folder']}/{name}")


def period_archive(
    spark: SparkSession, tables_dir: str, filing_period: str = "2025_Q3", version: str = "v1",
    archive_dir: str | None = None, settings: TaxSettings = DEFAULT,
) -> DataFrame:
    """Archive a quarter's results and reference tables so the period can be reproduced."""
    folder = archive_dir or storage.run_folder(spark, "archive")
    return archive_period(TableFolder(spark, tables_dir), filing_period, version, folder, settings)


def rerun_period(
    tables: TableFolder, filing_period: str, archive_dir: str, version: str, new_version: str | None = None,
    settings: TaxSettings = DEFAULT,
) -> DataFrame:
    """Recompute a closed period from current tables and compare it with its archived summary.

    The restated result is then archived under ``new_version`` (default: the
    same version, replacing it).
    """
    spark = tables.spark
    old = read_archive(spark, archive_dir, "jurisdiction_period_summary", filing_period, version).select(
        F.col("jurisdiction_code").alias("o_code"), F.col("lines").alias("old_lines"), F.col("tax_due").alias("old_tax_due")
    )
    new = reports.jurisdiction_period_summary(
        order_tax_lines(tables, settings).filter(F.col("filing_period") == filing_period)
    ).select(F.col("jurisdiction_code").alias("n_code"), F.col("lines").alias("new_lines"), F.col("tax_due").alias("new_tax_due"))
    both = old.join(new, F.col("o_code").eqNullSafe(F.col("n_code")), "full_outer")
    delta = (F.coalesce("new_tax_due", F.lit(0)) - F.coalesce("old_tax_due", F.lit(0))).cast(numbers.MONEY)
    comparison = both.select(
        F.coalesce("o_code", "n_code").alias("jurisdiction_code"), "old_lines", "new_lines", "old_tax_due",
        "new_tax_due", delta.alias("delta"),
        ((delta != 0) | ~F.col("old_lines").eqNullSafe(F.col("new_lines"))).alias("changed"),
    )
    # The comparison is written before the restated archive, so it shows what was filed until now.
    saved = storage.run_folder(spark, "restatement")
    comparison.write.parquet(saved)
    archive_period(tables, filing_period, new_version or version, archive_dir, settings).collect()
    return spark.read.parquet(saved)


def period_rerun(
    spark: SparkSession, tables_dir: str, filing_period: str = "2025_Q3", archive_dir: str | None = None,
    version: str = "v1", settings: TaxSettings = DEFAULT,
) -> DataFrame:
    """Restate a closed quarter against its archive; archives it first when no archive is given."""
    tables = TableFolder(spark, tables_dir)
    folder = archive_dir
    if folder is None:
        folder = storage.run_folder(spark, "archive")
        archive_period(tables, filing_period, version, folder, settings).collect()
    return rerun_period(tables, filing_period, folder, version, settings=settings)
