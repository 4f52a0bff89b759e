"""The line-level tax fact: paid sale lines with class, jurisdiction, rates and tax.

Lines are never dropped for lack of a mapping: a line without a class is
taxed as Taxable and flagged ``no_class``; a line without a jurisdiction, or
whose jurisdiction has no usable rate on its date, keeps tax 0 and is flagged
``no_jurisdiction`` or ``no_rate``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.operators import dimensions as dims
from levyline.operators.enrich import attach_class, attach_segment
from levyline.operators.tax import add_component_tax

RATE_COLUMNS = [f"rate_{c}" for c in dims.COMPONENTS] + ["other_rates", "has_rates"]

FACT_COLUMNS = [
    "source_file", "row_no", "txn_date", "filing_period", "device_id", "sku", "amount", "class",
    "taxability", "jurisdiction_code", "tax_state", "tax_county", "tax_city", "tax_rtd", "tax_special",
    "tax_local", "tax_total", "rounding_adj", "no_class", "no_jurisdiction", "no_rate",
]


def attach_jurisdiction(lines: DataFrame, device_segments: DataFrame, on_date: Column) -> DataFrame:
    """Add ``jurisdiction_code``: the device's placement in force on ``on_date``."""
    return attach_segment(lines, device_segments, "device_id", "device_id", on_date, ["jurisdiction_code"], "_dev_")


def attach_rates(lines: DataFrame, rate_segments: DataFrame, on_date: Column) -> DataFrame:
    """Add the rate columns of the jurisdiction's segment in force on ``on_date``."""
    return attach_segment(
        lines, rate_segments, "jurisdiction_code", "jurisdiction_code", on_date, RATE_COLUMNS, "_rate_"
    )


def flag_mapping(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "no_class": F.col("class").isNull(),
            "no_jurisdiction": F.col("jurisdiction_code").isNull(),
            "no_rate": F.col("jurisdiction_code").isNotNull() & ~F.coalesce(F.col("has_rates"), F.lit(False)),
        }
    )


def tax_lines(
    paid: DataFrame,
    classes: DataFrame,
    device_segments: DataFrame,
    rate_segments: DataFrame,
    date_column: str = "txn_date",
) -> DataFrame:
    """Wide fact: the paid lines with mapping, rate columns, flags and component tax."""
    on_date = F.col(date_column)
    x = attach_class(paid, classes)
    x = attach_jurisdiction(x, device_segments, on_date)
    x = attach_rates(x, rate_segments, on_date)
    return add_component_tax(flag_mapping(x))


def tax_lines_by_zip(
    paid: DataFrame, classes: DataFrame, device_segments: DataFrame, zip_segments: DataFrame, rate_segments: DataFrame
) -> DataFrame:
    """The wide fact with the ZIP fallback: a line without a jurisdiction takes its ZIP's only one.

    ``jurisdiction_source`` is ``placement``, ``zip`` or null. ``zip_segments``
    are device segments of the placements as filled from their ZIP.
    """
    on_date = F.col("txn_date")
    x = attach_jurisdiction(attach_class(paid, classes), device_segments, on_date)
    by_zip = zip_segments.withColumnRenamed("jurisdiction_code", "zip_code")
    x = attach_segment(x, by_zip, "device_id", "device_id", on_date, ["zip_code"], "_zip_")
    source = F.when(F.col("jurisdiction_code").isNotNull(), "placement").when(F.col("zip_code").isNotNull(), "zip")
    x = x.withColumns({"jurisdiction_source": source, "jurisdiction_code": F.coalesce("jurisdiction_code", "zip_code")})
    return add_component_tax(flag_mapping(attach_rates(x, rate_segments, on_date)))


def tax_total_as(lines: DataFrame, taxability: Column, name: str) -> DataFrame:
    """Add column ``name``: the tax total of fact lines if they had another taxability, at the same rates."""
    own = lines.withColumns({"_own_total": F.col("tax_total"), "_other_taxability": taxability})
    taxed = add_component_tax(own, taxability="_other_taxability")
    return taxed.withColumns({name: F.col("tax_total"), "tax_total": F.col("_own_total")}).drop("_own_total", "_other_taxability")


def component_fact_columns(wide: DataFrame) -> DataFrame:
    """The fact's published columns."""
    return wide.select(*FACT_COLUMNS)


def flat_fact(paid: DataFrame, classes: DataFrame, open_placements: DataFrame, card: DataFrame, state_rate) -> DataFrame:
    """Flat-rate tax per line: one summed rate per jurisdiction, state share removed for Local Only.

    ``open_placements`` gives each device's open-ended placement and
    ``card`` each jurisdiction's summed rate on the pricing date, so both
    joins are plain equi-joins on small dimensions.
    """
    from levyline.functions import numbers
    from levyline.operators.tax import flat_effective_rate

    x = attach_class(paid, classes)
    p = open_placements.select(F.col("device_id").alias("_p_dev"), "jurisdiction_code")
    x = x.join(p, F.col("device_id") == F.col("_p_dev"), "left").drop("_p_dev")
    c = card.select(F.col("jurisdiction_code").alias("_c_code"), F.col("total_rate").alias("_card_rate"))
    x = x.join(c, F.col("jurisdiction_code") == F.col("_c_code"), "left").drop("_c_code")
    total = F.coalesce(F.col("_card_rate"), numbers.zero_rate()).cast(numbers.RATE)
    eff = flat_effective_rate(total, F.col("taxability"), state_rate)
    return x.select(
        "source_file", "row_no", "txn_date", "device_id", "sku", "amount", "class", "taxability", "jurisdiction_code",
        total.alias("total_rate"), eff.alias("effective_rate"),
        numbers.money(F.col("amount") * eff).alias("line_tax"),
    )


TAX_OUTPUTS = (
    [f"rate_{c}" for c in dims.COMPONENTS] + ["other_rates", "has_rates"]
    + [f"tax4_{c}" for c in dims.COMPONENTS] + ["tax4_other"]
    + [f"tax_{c}" for c in dims.COMPONENTS] + ["tax_total", "rounding_adj"]
)


def retaxed_total(lines: DataFrame, rate_segments: DataFrame, code: str, on_date: Column, name: str) -> DataFrame:
    """Add column ``name``: the line's tax total at the rates of jurisdiction ``code`` on ``on_date``.

    The rates are attached with the same one-to-one segment join as the fact,
    so a what-if costs one more join and no shuffle of the lines.
    """
    keep = [c for c in lines.columns if c not in TAX_OUTPUTS]
    base = lines.select(*keep, F.col("tax_total").alias("_actual_tax"), F.col(code).alias("_alt_code"))
    x = attach_segment(base, rate_segments, "_alt_code", "jurisdiction_code", on_date, RATE_COLUMNS, "_alt_")
    taxed = add_component_tax(x)
    return taxed.select(*keep, F.col("_actual_tax").alias("tax_total"), F.col("tax_total").alias(name))
