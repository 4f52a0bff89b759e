"""Summaries over the line-level tax fact.

Every report is a grouped aggregate of the fact: Spark aggregates partially
on each task before the shuffle, so only one row per group and task crosses
the network, whatever the skew of devices or SKUs. Each line counts once,
however many rate components it has.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.functions import dates, numbers
from levyline.functions.taxability import EXEMPT, LOCAL_ONLY
from levyline.operators.dimensions import COMPONENTS
from levyline.operators.tax import other_component_tax

# Published component names of the fact's component columns.
COMPONENT_NAMES = {"state": "State", "county": "County", "city": "City", "rtd": "RTD", "special": "Special", "local": "Local"}


def _m(c: Column) -> Column:
    return c.cast(numbers.MONEY)


def sales_measures() -> list[Column]:
    """lines, gross, exempt and taxable sales and tax due of a group of fact lines."""
    exempt = F.sum(F.when(F.col("taxability") == EXEMPT, F.col("amount")).otherwise(F.lit(0)))
    gross = F.sum("amount")
    return [
        F.count(F.lit(1)).alias("lines"),
        _m(F.coalesce(gross, F.lit(0))).alias("gross_sales"),
        _m(F.coalesce(exempt, F.lit(0))).alias("exempt_sales"),
        _m(F.coalesce(gross - exempt, F.lit(0))).alias("taxable_sales"),
        _m(F.coalesce(F.sum("tax_total"), F.lit(0))).alias("tax_due"),
    ]


def jurisdiction_summary(fact: DataFrame) -> DataFrame:
    """Sales and tax due per jurisdiction; lines without one form the null group."""
    return fact.groupBy("jurisdiction_code").agg(*sales_measures())


def jurisdiction_period_summary(fact: DataFrame) -> DataFrame:
    """Sales and tax due per filing period and jurisdiction."""
    return fact.groupBy("filing_period", "jurisdiction_code").agg(*sales_measures())


def device_rollup(fact: DataFrame) -> DataFrame:
    """Detail rows per (jurisdiction, device), a subtotal per jurisdiction and a grand total.

    ``level`` is 0 for detail, 1 for subtotals and 2 for the grand total, so a
    null jurisdiction in a detail row is told apart from a subtotal.
    """
    rolled = fact.rollup("jurisdiction_code", "device_id").agg(F.grouping_id().alias("_gid"), *sales_measures())
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(
        level.alias("level"), "jurisdiction_code", "device_id", "lines", "gross_sales", "exempt_sales",
        "taxable_sales", "tax_due",
    )


def _component_items() -> Column:
    """Every component with a rate in force on a fact line: array of (component, rate, tax4)."""
    named = F.array(
        *[
            F.struct(
                F.lit(COMPONENT_NAMES[c]).alias("component"), F.col(f"rate_{c}").alias("rate"), F.col(f"tax4_{c}").alias("tax4")
            )
            for c in COMPONENTS
        ]
    )
    others = other_component_tax(F.col("amount"), F.col("taxability"))
    return F.concat(F.filter(named, lambda s: s["rate"].isNotNull()), F.coalesce(others, F.slice(named, 1, 0)))


def filing_lines(fact: DataFrame, frequency: str = "Quarterly") -> DataFrame:
    """Return data per filing period, jurisdiction and component.

    A line counts in every component it has a rate for. Exempt lines are
    exempt sales of every component; Local Only lines are exempt sales of
    the State component.

    The common components are summed side by side, so a line stays one row;
    only a component without a column of its own adds a row for its lines.
    """
    dated = fact.withColumn("filing_period", dates.filing_period("txn_date", frequency)).filter(
        F.col("filing_period").isNotNull() & F.col("jurisdiction_code").isNotNull()
    )
    others = other_component_tax(F.col("amount"), F.col("taxability"))
    own_row = F.array(F.lit(None).cast("struct<component:string,rate:decimal(9,6),tax4:decimal(18,4)>"))
    columns = [f"{kind}_{c}" for kind in ("rate", "tax4") for c in COMPONENTS]
    rows = dated.select(
        "filing_period", "jurisdiction_code", "amount", "taxability", *columns, F.explode(F.concat(own_row, F.coalesce(others, F.slice(own_row, 1, 0)))).alias("other")
    )
    zero, exempt = F.lit(0).cast(numbers.MONEY), F.col("taxability") == EXEMPT

    def sums(counts: Column, not_taxed: Column, tax4: Column) -> list[Column]:
        total = lambda when, value: F.sum(F.when(when, value).otherwise(zero))
        return [F.count_if(counts), total(counts, F.col("amount")), total(counts & not_taxed, F.col("amount")), total(counts, numbers.money(tax4))]

    measures = {"other": sums(F.col("other").isNotNull(), exempt, F.col("other.tax4"))}
    for c in COMPONENTS:
        not_taxed = exempt | (F.col("taxability") == LOCAL_ONLY) if c == "state" else exempt
        measures[c] = sums(F.col("other").isNull() & F.col(f"rate_{c}").isNotNull(), not_taxed, F.col(f"tax4_{c}"))
    parts = ("lines", "gross", "exempt", "tax")
    grouped = rows.groupBy("filing_period", "jurisdiction_code", F.col("other.component").alias("component")).agg(
        *[m.alias(f"{part}_{c}") for c, found in measures.items() for part, m in zip(parts, found)]
    )
    names = {"other": F.col("component")} | {c: F.lit(COMPONENT_NAMES[c]) for c in COMPONENTS}
    listed = F.array(*[F.struct(n.alias("component"), *[F.col(f"{part}_{c}").alias(part) for part in parts]) for c, n in names.items()])
    found = grouped.select("filing_period", "jurisdiction_code", F.inline(F.filter(listed, lambda m: m.lines > 0)))
    return found.select(
        "filing_period", "jurisdiction_code", "component", _m(F.col("gross")).alias("gross_sales"), _m(F.col("exempt")).alias("exempt_sales"),
        _m(F.col("gross") - F.col("exempt")).alias("taxable_sales"), _m(F.col("tax")).alias("tax"),
    )


def join_effective_rates(fact: DataFrame) -> DataFrame:
    """Long form: each line with each component in force; a line without rates gets one null row."""
    keep = ["source_file", "row_no", "jurisdiction_code", "amount"]
    return fact.select(*keep, F.explode_outer(_component_items()).alias("_c")).select(
        "source_file", "row_no", "jurisdiction_code", "_c.component", "_c.rate", "amount",
        F.col("_c.tax4").cast("decimal(18,4)").alias("component_tax"),
    )


def exemption_schedule(fact: DataFrame) -> DataFrame:
    """Exempt and Local Only sales per period, jurisdiction, class and taxability, with the state tax not charged."""
    rows = fact.filter(F.col("taxability").isin(EXEMPT, LOCAL_ONLY))
    avoided = F.sum(F.col("amount") * F.coalesce(F.col("rate_state"), numbers.zero_rate()))
    return rows.groupBy("filing_period", "jurisdiction_code", "class", "taxability").agg(
        F.count(F.lit(1)).alias("lines"),
        _m(F.sum("amount")).alias("sales"),
        numbers.money(avoided).alias("state_tax_avoided"),
    )


def refund_adjustments(fact: DataFrame) -> DataFrame:
    """Refund lines (negative amounts) and the tax they give back, per period and jurisdiction."""
    return fact.filter(F.col("amount") < 0).groupBy("filing_period", "jurisdiction_code").agg(
        F.count(F.lit(1)).alias("refund_lines"),
        _m(F.sum("amount")).alias("refund_amount"),
        _m(F.sum("tax_total")).alias("refund_tax"),
    )


def approx_amount_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of line amounts per period and jurisdiction.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot group
    costs no more memory than any other; with the default accuracy the rank
    error is at most 1/10000 of the group's lines.
    """
    q = F.percentile_approx("amount", [0.5, 0.99], accuracy)
    return fact.groupBy("filing_period", "jurisdiction_code").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "filing_period", "jurisdiction_code", "lines",
        _m(F.col("_q")[0]).alias("p50"), _m(F.col("_q")[1]).alias("p99"),
    )


def approx_distinct_counts(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate active devices and distinct SKUs per period and jurisdiction (HyperLogLog++)."""
    return fact.groupBy("filing_period", "jurisdiction_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("device_id", rsd).alias("devices"),
        F.approx_count_distinct("sku", rsd).alias("skus"),
    )


def backout(fact: DataFrame) -> DataFrame:
    """Tax-inclusive reading of each line: true sales and the tax included in the amount."""
    from levyline.operators.tax import back_out, effective_total_rate

    total = effective_total_rate(F.col("taxability"))
    true_sales, included = back_out(F.col("amount"), total)
    return fact.select(
        "source_file", "row_no", "jurisdiction_code", "amount",
        total.alias("total_rate"), true_sales.alias("true_sales"), included.alias("tax_included"),
    )


def backout_summary(backed: DataFrame) -> DataFrame:
    return backed.groupBy("jurisdiction_code").agg(
        F.count(F.lit(1)).alias("lines"),
        _m(F.sum("amount")).alias("gross"),
        _m(F.sum("true_sales")).alias("true_sales"),
        _m(F.sum("tax_included")).alias("tax_included"),
    )


def late_line_restatement(fact: DataFrame, landed_files: DataFrame, close_lag_days: int = 30) -> DataFrame:
    """Lines whose file landed more than ``close_lag_days`` after their period closed."""
    landed = landed_files.groupBy(F.col("file_name").alias("_file")).agg(F.max("modified_at").alias("_landed"))
    joined = fact.join(landed, F.col("source_file") == F.col("_file"), "inner")
    landed_day = dates.utc_date("_landed")
    late = landed_day > F.date_add(dates.period_end("filing_period"), close_lag_days)
    return joined.filter(F.col("filing_period").isNotNull() & late).groupBy("filing_period", "jurisdiction_code").agg(
        F.count(F.lit(1)).alias("late_lines"),
        _m(F.sum("amount")).alias("late_sales"),
        _m(F.sum("tax_total")).alias("late_tax"),
        F.max("_landed").alias("last_landed"),
    )


def flat_summary(flat: DataFrame) -> DataFrame:
    return flat.filter(F.col("jurisdiction_code").isNotNull()).groupBy("jurisdiction_code").agg(
        F.count(F.lit(1)).alias("lines"), _m(F.sum("amount")).alias("sales"), _m(F.sum("line_tax")).alias("tax")
    )


def pivot_components(long: DataFrame) -> DataFrame:
    """Fold the long form (one row per line and component) back to one row per line.

    One ``tax4_<component>`` column per known component (0 when absent), the
    taxes of all others by name in the map ``other_taxes``, and ``tax_total``
    over all of them, rounded half-even to cents.
    """
    known = {COMPONENT_NAMES[c]: c for c in COMPONENTS}
    tax, component = F.coalesce("component_tax", F.lit(0)).cast("decimal(18,4)"), F.col("component")
    sums = [F.sum(F.when(component == n, tax).otherwise(0)).cast("decimal(18,4)").alias(f"tax4_{c}") for n, c in known.items()]
    others = F.collect_list(F.when(~component.isin(*known), F.struct(component, tax)))
    total = numbers.money(F.sum(tax)).alias("tax_total")
    return long.groupBy("source_file", "row_no").agg(*sums, F.map_from_entries(others).alias("other_taxes"), total)
