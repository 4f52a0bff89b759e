"""Named input tables in a folder.

Each input is a Parquet table ``<folder>/<name>.parquet``. Reading through
``spark.read.parquet`` keeps column pruning and filter push-down in the scan,
so a job that needs two columns of a wide export reads two columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

ORDER_DETAILS = "order_details"
DEVICE_EXPORTS = "device_exports"
SKU_TAX_CLASS = "sku_tax_class"
PRODUCT_CATALOG = "product_catalog"
MACHINE_MAP = "machine_map"
JURISDICTION_RATES = "jurisdiction_rates"
PRODUCT_RULES = "product_rules"
LOCAL_EXEMPTIONS = "local_exemptions"
WORKBOOK_ROWS = "workbook_rows"
LANDED_FILES = "landed_files"


@dataclass(frozen=True)
class TableFolder:
    """A folder holding the input tables, read lazily by name."""

    spark: SparkSession
    folder: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return self.spark.read.parquet(self.path(name))

    def with_table(self, name: str, df: DataFrame) -> "TableFolder":
        """The same folder with ``name`` replaced by ``df`` (a stream, a staged or a what-if table)."""
        return replace(self, overrides={**self.overrides, name: df})

    def order_details(self) -> DataFrame:
        return self.read(ORDER_DETAILS)

    def device_exports(self) -> DataFrame:
        return self.read(DEVICE_EXPORTS)

    def sku_tax_class(self) -> DataFrame:
        return self.read(SKU_TAX_CLASS)

    def product_catalog(self) -> DataFrame:
        return self.read(PRODUCT_CATALOG)

    def machine_map(self) -> DataFrame:
        return self.read(MACHINE_MAP)

    def jurisdiction_rates(self) -> DataFrame:
        return self.read(JURISDICTION_RATES)

    def product_rules(self) -> DataFrame:
        return self.read(PRODUCT_RULES)

    def local_exemptions(self) -> DataFrame:
        return self.read(LOCAL_EXEMPTIONS)

    def workbook_rows(self) -> DataFrame:
        return self.read(WORKBOOK_ROWS)

    def landed_files(self) -> DataFrame:
        return self.read(LANDED_FILES)


def read_any(spark: SparkSession, path: str) -> DataFrame:
    """Read one input by its suffix: Parquet, CSV with a header (all text) or ``.xlsx`` cell rows.

    A missing path fails the read instead of yielding an empty table.
    """
    lower = path.lower().rstrip("/")
    if lower.endswith(".csv"):
        return spark.read.option("header", "true").option("enforceSchema", "false").csv(path)
    if lower.endswith(".xlsx"):
        from levyline.sources.workbook import read_workbooks

        return read_workbooks(spark, path, glob="*.xlsx", recursive=False)
    return spark.read.parquet(path)
