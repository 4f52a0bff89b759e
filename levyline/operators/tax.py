"""Tax arithmetic on typed, enriched lines.

Each component's tax is the line amount times the component rate, rounded
half-even to 4 places. Exempt lines pay no component and Local Only lines
pay no State component. The line's tax is the sum of its 4-place
components rounded half-even to cents, and is authoritative; the components
rounded to cents one by one need not add up to it, and the difference is
kept as ``rounding_adj``. All of it is plain decimal column arithmetic, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from levyline.functions import numbers
from levyline.functions.taxability import EXEMPT, LOCAL_ONLY, TAXABLE
from levyline.operators.dimensions import COMPONENTS

TAX4 = DecimalType(18, 4)


def component_rate_after_taxability(component: str, rate: Column, taxability: Column) -> Column:
    """The rate a line pays for one component once its taxability applies (null rate: 0)."""
    paid = F.coalesce(rate, numbers.zero_rate())
    if component == "state":
        return F.when((taxability == EXEMPT) | (taxability == LOCAL_ONLY), numbers.zero_rate()).otherwise(paid)
    return F.when(taxability == EXEMPT, numbers.zero_rate()).otherwise(paid)


def four_place(amount: Column, rate: Column) -> Column:
    return F.bround(amount * rate, 4).cast(TAX4)


def other_component_tax(amount: Column, taxability: Column) -> Column:
    """Tax of each component that has no column of its own: array of (component, rate, tax4)."""
    return F.transform(
        "other_rates",
        lambda r: F.struct(
            r.component.alias("component"),
            r.rate.alias("rate"),
            four_place(amount, component_rate_after_taxability("other", r.rate, taxability)).alias("tax4"),
        ),
    )


def other_rate_total(exempt_components: Column | None = None) -> Column:
    """Sum of the rates in ``other_rates``, without exempt component keys."""
    rates = F.col("other_rates")
    if exempt_components is not None:
        rates = F.filter(rates, lambda r: ~F.array_contains(exempt_components, r.component_key))
    zero = F.lit(0).cast(numbers.RATE)
    return F.coalesce(F.aggregate(rates, zero, lambda acc, r: (acc + r.rate).cast(numbers.RATE)), zero)


def add_component_tax(lines: DataFrame, amount: str = "amount", taxability: str = "taxability") -> DataFrame:
    """Add ``tax4_<c>``, ``tax_<c>``, ``tax_total`` and ``rounding_adj`` from ``rate_<c>`` columns."""
    amt = F.col(amount)
    tax = F.col(taxability)
    tax4 = {c: four_place(amt, component_rate_after_taxability(c, F.col(f"rate_{c}"), tax)) for c in COMPONENTS}
    others = other_component_tax(amt, tax)
    other4 = F.coalesce(F.aggregate(others, F.lit(0).cast(TAX4), lambda acc, x: (acc + x.tax4).cast(TAX4)), F.lit(0).cast(TAX4))
    other_cents = F.aggregate(
        others, F.lit(0).cast(numbers.MONEY), lambda acc, x: (acc + numbers.money(x.tax4)).cast(numbers.MONEY)
    )
    total4 = sum((tax4[c] for c in COMPONENTS), other4)
    out = lines.withColumns({f"tax4_{c}": tax4[c] for c in COMPONENTS})
    out = out.withColumn("tax4_other", other4)
    out = out.withColumns({f"tax_{c}": numbers.money(F.col(f"tax4_{c}")) for c in COMPONENTS})
    out = out.withColumn("tax_total", numbers.money(total4))
    rounded_sum = sum((F.col(f"tax_{c}") for c in COMPONENTS), F.coalesce(other_cents, F.lit(0).cast(numbers.MONEY)))
    return out.withColumn("rounding_adj", (F.col("tax_total") - rounded_sum).cast(numbers.MONEY))


def effective_total_rate(taxability: Column, exempt_components: Column | None = None) -> Column:
    """Sum of the rates a line pays after taxability (and optional exempt component keys)."""
    total = None
    for c in COMPONENTS:
        r = component_rate_after_taxability(c, F.col(f"rate_{c}"), taxability)
        if exempt_components is not None:
            r = F.when(F.array_contains(exempt_components, c), numbers.zero_rate()).otherwise(r)
        total = r if total is None else total + r
    others = F.when(taxability == EXEMPT, numbers.zero_rate()).otherwise(other_rate_total(exempt_components))
    return (total + others).cast(numbers.RATE)


def back_out(gross: Column, total_rate: Column) -> tuple[Column, Column]:
    """Split a tax-inclusive amount into (true sales, included tax).

    True sales are the amount divided by one plus the rate, rounded
    half-even to cents; the decimal quotient keeps 13 places, far more than
    needed to decide a tie. Included tax is the remainder, so the two always
    add back to the amount, and a refund gives the exact negation.
    """
    rate = F.coalesce(total_rate, numbers.zero_rate())
    true_sales = numbers.money(gross / (F.lit(1).cast(numbers.RATE) + rate))
    return true_sales, (gross - true_sales).cast(numbers.MONEY)


def flat_effective_rate(total_rate: Column, taxability: Column, state_rate) -> Column:
    """Flat mode: the summed rate for Taxable, less the fixed state share (not below 0) for Local Only, 0 for Exempt."""
    local = F.greatest(F.lit(0).cast(numbers.RATE), total_rate - F.lit(state_rate).cast(numbers.RATE))
    return (
        F.when(taxability == TAXABLE, total_rate)
        .when(taxability == LOCAL_ONLY, local)
        .otherwise(numbers.zero_rate())
        .cast(numbers.RATE)
    )
