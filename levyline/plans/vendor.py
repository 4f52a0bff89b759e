"""Jobs over vendor device exports: typing, the audit fact and collection checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.operators import audit, conform, dimensions as dims, quality, sheets
from levyline.settings import DEFAULT, TaxSettings
from levyline.sources.tables import TableFolder

CONFORMED_EXPORT_COLUMNS = [
    "source_file", "row_no", "device_id", "sku", "gtin", "sale_ts", "local_date", "qty", "gross", "tax_collected",
    "class_label", "bad_amount",
]


def conformed_exports(
    tables: TableFolder, settings: TaxSettings = DEFAULT, raw: DataFrame | None = None, few_copies: bool = False
) -> DataFrame:
    return conform.conform_device_exports(raw if raw is not None else tables.device_exports(), settings, few_copies)


def audit_wide(
    tables: TableFolder, settings: TaxSettings = DEFAULT, raw: DataFrame | None = None, policy: DataFrame | None = None
) -> DataFrame:
    """Wide audit fact of vendor export lines, with collected tax and helper columns kept."""
    return audit.audit_lines(
        conformed_exports(tables, settings, raw),
        dims.sku_classes(tables.sku_tax_class()),
        tables.product_rules(),
        tables.local_exemptions(),
        dims.catalog_gtins(tables.product_catalog()),
        dims.device_segments(dims.device_schedule(tables.machine_map())),
        dims.rate_segments(tables.jurisdiction_rates()),
        settings.broadcast_row_limit,
        policy,
    )


def conform_device_exports(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Typed vendor export lines with local sale date, line amount, collected tax and parse flags."""
    return conformed_exports(TableFolder(spark, tables_dir), settings, few_copies=True).select(*CONFORMED_EXPORT_COLUMNS)


def audit_fact(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Audit fact: final taxability with its decision path, effective rates and tax backed out of prices."""
    return audit.audit_fact_columns(audit_wide(TableFolder(spark, tables_dir), settings))


POLICY_AUDIT_COLUMNS = [
    "source_file", "row_no", "sku", "jurisdiction_code", "class_category", "taxability_final", "decision_path", "rule_code",
    "eff_total_rate", "gross", "true_sales", "sales_tax_computed",
]


def policy_audit_fact(spark: SparkSession, tables_dir: str, version: str = "v4", settings: TaxSettings = DEFAULT) -> DataFrame:
    """The audit fact with one version of the class policy map applied to lines that nothing else decides."""
    tables = TableFolder(spark, tables_dir)
    policy = sheets.policy_by_class(sheets.taxability_map(tables.workbook_rows()), version)
    wide = audit_wide(tables, settings, policy=policy)
    code = F.when(F.col("decision_path") == "product_rule", F.col("rule_code")).otherwise(F.col("map_rule_code"))
    return wide.withColumn("rule_code", code).select(*POLICY_AUDIT_COLUMNS)


def gtin_audit(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Invalid and shared GTINs of the catalog, and GTINs sold that it lacks."""
    tables = TableFolder(spark, tables_dir)
    return quality.gtin_audit(tables.product_catalog(), conformed_exports(tables, settings))


def filing_parity(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Computed tax against the tax the machines collected, per period and jurisdiction."""
    return audit.filing_parity(
        audit_wide(TableFolder(spark, tables_dir), settings), settings.parity_tolerance, settings.filing_frequency
    )


def collected_vs_due_by_device(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Over- and under-collection per device and quarter."""
    return audit.collected_vs_due_by_device(audit_wide(TableFolder(spark, tables_dir), settings))


def collected_rate_estimate(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Tax rate that each device appears to charge per quarter, against the rate due."""
    return audit.collected_rate_estimate(audit_wide(TableFolder(spark, tables_dir), settings))


def exemption_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local exemptions whose class or component does not exist."""
    tables = TableFolder(spark, tables_dir)
    return audit.exemption_rule_audit(tables.local_exemptions(), tables.sku_tax_class(), tables.jurisdiction_rates())


def vendor_class_mismatch(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """SKUs whose vendor class label disagrees with the policy class."""
    tables = TableFolder(spark, tables_dir)
    return audit.vendor_class_mismatch(conformed_exports(tables, settings), dims.sku_classes(tables.sku_tax_class()))


def export_folder_scan(spark: SparkSession, tables_dir: str, settings: TaxSettings = DEFAULT) -> DataFrame:
    """Order and vendor export lines in one canonical sale-line table, aligned by column name."""
    tables = TableFolder(spark, tables_dir)
    orders = conform.conform_order_lines(tables.order_details(), settings, few_copies=True).select(
        F.lit("order_details").alias("source"), "source_file", "row_no", "txn_date", "device_id", "sku", "description",
        "qty", "amount", "status_ok", "bad_date", "bad_amount",
    )
    exports = conformed_exports(tables, settings, few_copies=True).select(
        F.lit("device_export").alias("source"), "source_file", "row_no", F.col("local_date").alias("txn_date"),
        "device_id", "sku", "description", "qty", F.col("gross").alias("amount"), F.lit(True).alias("status_ok"),
        F.col("local_date").isNull().alias("bad_date"), "bad_amount", "tax_collected",
    )
    return orders.unionByName(exports, allowMissingColumns=True)
