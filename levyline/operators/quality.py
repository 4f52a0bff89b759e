"""Data-quality and reconciliation reports.

Problems are surfaced as tables, never by dropping lines: every unmapped or
unreadable line of the fact appears in an exception report, and the gates
(coverage, unmatched products, fact reconciliation) are computed from those
tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions import numbers, text
from levyline.functions.taxability import ALLOWED_LABELS
from levyline.operators import dimensions as dims

# Reasons a paid line is not fully mapped or read, in report order.
LINE_REASONS = ("bad_date", "bad_amount", "no_class", "no_jurisdiction", "no_rate")


def _m(c: Column) -> Column:
    return c.cast(numbers.MONEY)


def line_reasons(fact: DataFrame) -> Column:
    """Array of the reasons that apply to a fact line (``bad_date`` is a null sale date)."""
    flags = {
        "bad_date": F.col("txn_date").isNull(),
        "bad_amount": F.col("bad_amount"),
        "no_class": F.col("no_class"),
        "no_jurisdiction": F.col("no_jurisdiction"),
        "no_rate": F.col("no_rate"),
    }
    return F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in LINE_REASONS]))


def mapping_exceptions(fact: DataFrame) -> DataFrame:
    """One row per line and reason it could not be fully mapped or read."""
    return fact.select(
        "source_file", "row_no", F.explode(line_reasons(fact)).alias("reason"), "sku", "device_id", "txn_date", "amount"
    )


def unmapped_skus(fact: DataFrame) -> DataFrame:
    """SKUs of lines without a usable class, with their lines and sales."""
    return fact.filter(F.col("no_class")).groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"), _m(F.sum("amount")).alias("sales")
    )


def unmapped_devices(fact: DataFrame, schedule: DataFrame) -> DataFrame:
    """Devices of lines without a jurisdiction on their date, and whether the placement table lists them."""
    grouped = fact.filter(F.col("no_jurisdiction")).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _m(F.sum("amount")).alias("sales"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )
    listed = schedule.select(F.col("device_id").alias("_listed_id")).distinct()
    return grouped.join(listed, F.col("device_id") == F.col("_listed_id"), "left").select(
        "device_id", "lines", "sales", "first_date", "last_date", F.col("_listed_id").isNotNull().alias("listed")
    )


def unmatched_descriptions(fact: DataFrame, gtins: DataFrame) -> DataFrame:
    """Lines and sales per cleaned description and reason; every reason but ``no_gtin`` is critical."""
    g = gtins.select(F.col("sku").alias("_g_sku"), "has_gtin")
    joined = fact.join(g, F.col("sku") == F.col("_g_sku"), "left")
    no_gtin = F.when(~F.coalesce(F.col("has_gtin"), F.lit(False)), F.lit("no_gtin"))
    reasons = F.array_compact(F.concat(line_reasons(fact), F.array(no_gtin)))
    rows = joined.select(
        F.upper(text.clean(F.col("description"))).alias("description"), F.explode(reasons).alias("reason"), "amount"
    )
    return rows.groupBy("description", "reason").agg(
        F.count(F.lit(1)).alias("lines"), _m(F.sum("amount")).alias("sales")
    ).withColumn("critical", F.col("reason") != "no_gtin")


def gate_passed(report: DataFrame) -> DataFrame:
    """One row: ``passed`` is true when no row of the report is critical."""
    return report.agg(F.coalesce(F.max(F.col("critical").cast("int")), F.lit(0)).alias("_any")).select(
        (F.col("_any") == 0).alias("passed")
    )


def mapped(fact: DataFrame) -> Column:
    return ~(F.col("no_class") | F.col("no_jurisdiction") | F.col("no_rate"))


def coverage_summary(fact: DataFrame, threshold: float = 0.99) -> DataFrame:
    """Share of lines and of absolute sales fully mapped; passes when the line share reaches ``threshold``."""
    ok = mapped(fact)
    agg = fact.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("mapped_lines"),
        F.coalesce(F.sum(F.abs("amount")), F.lit(0)).alias("abs_sales"),
        F.coalesce(F.sum(F.when(ok, F.abs("amount")).otherwise(F.lit(0))), F.lit(0)).alias("mapped_abs_sales"),
    )
    line_cov = F.try_divide(F.col("mapped_lines").cast("double"), F.col("lines").cast("double"))
    sales_cov = F.when(F.col("abs_sales") != 0, F.col("mapped_abs_sales").cast("double") / F.col("abs_sales").cast("double"))
    return agg.select(
        "lines", "mapped_lines", line_cov.alias("line_coverage"),
        _m(F.col("abs_sales")).alias("abs_sales"), _m(F.col("mapped_abs_sales")).alias("mapped_abs_sales"),
        sales_cov.alias("sales_coverage"), F.coalesce(line_cov >= F.lit(threshold), F.lit(False)).alias("passed"),
    )


def rate_coverage(fact: DataFrame) -> DataFrame:
    """Jurisdictions and dates with lines but no rate in force."""
    return fact.filter(F.col("no_rate")).groupBy("jurisdiction_code", "txn_date").agg(
        F.count(F.lit(1)).alias("lines"), _m(F.sum("amount")).alias("sales")
    )


def rate_window_audit(jurisdiction_rates: DataFrame) -> DataFrame:
    """Missing bounds, reversed windows, repeated rows, overlaps and gaps per jurisdiction and component."""
    raw = jurisdiction_rates.select(
        text.clean_or_null("jurisdiction_code").alias("jurisdiction_code"),
        F.upper(text.clean_or_null("component")).alias("component"),
        F.col("rate").cast(numbers.RATE).alias("rate"),
        F.col("rate_effective_from").alias("lo"),
        F.col("rate_effective_to").alias("hi"),
        F.col("component").alias("_raw_component"),
        F.col("jurisdiction_code").alias("_raw_code"),
    )
    cols = ["jurisdiction_code", "component", "finding", "from_date", "to_date", "rate"]
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    duplicates = copies.select(
        "jurisdiction_code", "component", F.lit("duplicate").alias("finding"), F.col("lo").alias("from_date"),
        F.col("hi").alias("to_date"), "rate", F.explode(F.sequence(F.lit(2), F.col("n"))).alias("_copy"),
    ).select(*cols)
    rows = raw.select("jurisdiction_code", "component", "rate", "lo", "hi").distinct()
    missing = rows.filter(F.col("lo").isNull() | F.col("hi").isNull()).select(
        "jurisdiction_code", "component", F.lit("missing_bound").alias("finding"), F.col("lo").alias("from_date"),
        F.col("hi").alias("to_date"), "rate",
    )
    reversed_ = rows.filter(F.col("lo") > F.col("hi")).select(
        "jurisdiction_code", "component", F.lit("reversed").alias("finding"), F.col("lo").alias("from_date"),
        F.col("hi").alias("to_date"), "rate",
    )
    valid = rows.filter(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")))
    overlaps = _overlapping_pairs(valid).select(
        "jurisdiction_code", "component", F.lit("overlap").alias("finding"), F.col("b_lo").alias("from_date"),
        F.least("a_hi", "b_hi").alias("to_date"), F.lit(None).cast(numbers.RATE).alias("rate"),
    )
    gaps = _gaps(valid).select(
        "jurisdiction_code", "component", F.lit("gap").alias("finding"), "from_date", "to_date",
        F.lit(None).cast(numbers.RATE).alias("rate"),
    )
    return missing.unionByName(reversed_).unionByName(duplicates).unionByName(overlaps).unionByName(gaps)


def _overlapping_pairs(valid: DataFrame) -> DataFrame:
    """Pairs of distinct rows of one (jurisdiction, component) sharing a day; a is the earlier row.

    Rows are ordered by (from, to, rate); the join only emits pairs whose
    windows actually overlap.
    """
    order = F.struct("lo", "hi", "rate")
    a = valid.select("jurisdiction_code", "component", F.col("lo").alias("a_lo"), F.col("hi").alias("a_hi"), order.alias("a_ord"))
    b = valid.select(
        F.col("jurisdiction_code").alias("b_code"), F.col("component").alias("b_comp"), F.col("lo").alias("b_lo"),
        F.col("hi").alias("b_hi"), order.alias("b_ord"),
    )
    cond = (
        F.col("jurisdiction_code").eqNullSafe(F.col("b_code"))
        & F.col("component").eqNullSafe(F.col("b_comp"))
        & (F.col("a_ord") < F.col("b_ord"))
        & (F.col("b_lo") <= F.col("a_hi"))
        & (F.col("a_lo") <= F.col("b_hi"))
        & (F.col("a_lo") <= F.col("a_hi"))
        & (F.col("b_lo") <= F.col("b_hi"))
    )
    return a.join(b, cond, "inner")


def _gaps(valid: DataFrame) -> DataFrame:
    """Uncovered stretches between the first and last valid row of each (jurisdiction, component)."""
    w = Window.partitionBy("jurisdiction_code", "component").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.max("hi").over(w)
    with_prev = valid.withColumn("_covered_to", covered_to)
    return with_prev.filter(F.col("lo") > F.date_add(F.col("_covered_to"), 1)).select(
        "jurisdiction_code", "component", F.date_add(F.col("_covered_to"), 1).alias("from_date"),
        F.date_sub(F.col("lo"), 1).alias("to_date"),
    )


def taxability_map_dq(tmap: DataFrame) -> DataFrame:
    """Null keys, keys with conflicting rows and labels outside the allowed set."""
    null_key = tmap.filter(F.col("class_category").isNull()).select(
        F.lit("null_key").alias("finding"), "class_category", F.lit(None).cast("string").alias("value"), "source_file"
    )
    keyed = tmap.filter(F.col("class_category").isNotNull())
    triples = F.count_distinct(
        F.struct(
            F.coalesce("assumed_taxability", F.lit("\u0000")),
            F.coalesce("rule_code", F.lit("\u0000")),
            F.coalesce("class_notes", F.lit("\u0000")),
        )
    )
    conflicting = keyed.groupBy("class_category").agg(
        triples.alias("_variants"), F.count(F.lit(1)).alias("_rows"), F.min("source_file").alias("source_file")
    ).filter(F.col("_variants") > 1).select(
        F.lit("conflicting_key").alias("finding"), "class_category", F.col("_rows").cast("string").alias("value"), "source_file"
    )
    allowed = F.lower(F.col("assumed_taxability")).isin(*ALLOWED_LABELS)
    bad_label = tmap.filter(~F.coalesce(allowed, F.lit(False))).select(
        F.lit("bad_label").alias("finding"), "class_category", F.col("assumed_taxability").alias("value"), "source_file"
    )
    return null_key.unionByName(conflicting).unionByName(bad_label)


def device_map_audit(schedule: DataFrame) -> DataFrame:
    """Overlapping placements per device, rows without a jurisdiction, and ZIPs in several jurisdictions."""
    row = F.struct("valid_from", "valid_to", F.coalesce("jurisdiction_code", F.lit("")), F.coalesce("zip", F.lit("")),
                   F.coalesce("jurisdiction_name", F.lit("")))
    a = schedule.select("device_id", F.col("valid_from").alias("a_lo"), F.col("valid_to").alias("a_hi"),
                        F.col("jurisdiction_code").alias("a_code"), row.alias("a_ord"))
    b = schedule.select(F.col("device_id").alias("b_dev"), F.col("valid_from").alias("b_lo"), F.col("valid_to").alias("b_hi"),
                        F.col("jurisdiction_code").alias("b_code"), row.alias("b_ord"))
    cond = (
        (F.col("device_id") == F.col("b_dev"))
        & (F.col("a_ord") < F.col("b_ord"))
        & (F.col("b_lo") <= F.col("a_hi"))
        & (F.col("a_lo") <= F.col("b_hi"))
        & (F.col("a_lo") <= F.col("a_hi"))
        & (F.col("b_lo") <= F.col("b_hi"))
    )
    codes = F.sort_array(F.array(F.coalesce("a_code", F.lit("")), F.coalesce("b_code", F.lit(""))))
    overlap = a.join(b, cond, "inner").select(
        F.lit("overlap").alias("finding"), F.col("device_id").alias("subject"), F.array_join(codes, ",").alias("detail")
    )
    no_code = schedule.filter(F.col("jurisdiction_code").isNull()).select(
        F.lit("no_jurisdiction").alias("finding"), F.col("device_id").alias("subject"), F.col("zip").alias("detail")
    )
    zip_codes = schedule.filter(F.col("zip").isNotNull() & F.col("jurisdiction_code").isNotNull()).groupBy("zip").agg(
        F.sort_array(F.collect_set("jurisdiction_code")).alias("_codes")
    )
    zip_multi = zip_codes.filter(F.size("_codes") > 1).select(
        F.lit("zip_multi").alias("finding"), F.col("zip").alias("subject"), F.array_join("_codes", ",").alias("detail")
    )
    return overlap.unionByName(no_code).unionByName(zip_multi)


def sentinel_rates(jurisdiction_rates: DataFrame, expected: DataFrame, as_of: dt.date) -> DataFrame:
    """Compare each expected (jurisdiction, total, local) rate with the rates in force on ``as_of``."""
    card = dims.rate_card(jurisdiction_rates, as_of).select(
        F.col("jurisdiction_code").alias("_code"), F.col("total_rate").alias("actual_total"),
        F.col("local_rate").alias("actual_local"),
    )
    exp = expected.select(
        text.clean_or_null("jurisdiction_code").alias("jurisdiction_code"),
        F.col("expected_total").cast(numbers.RATE).alias("expected_total"),
        F.col("expected_local").cast(numbers.RATE).alias("expected_local"),
    )
    joined = exp.join(card, F.col("jurisdiction_code") == F.col("_code"), "left")
    passed = F.coalesce(
        (F.col("actual_total") == F.col("expected_total")) & (F.col("actual_local") == F.col("expected_local")), F.lit(False)
    )
    return joined.select("jurisdiction_code", "expected_total", "actual_total", "expected_local", "actual_local",
                         passed.alias("passed"))


def fact_checks(paid: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and sales in against out, a non-empty fact and no unmapped class or jurisdiction.

    Each side is reduced to one row of measures, turned into (check,
    expected, actual) rows and the two sides are summed per check.
    """
    d38 = "decimal(38,2)"

    def side(df: DataFrame, items: list[tuple[str, Column, Column]]) -> DataFrame:
        structs = [F.struct(F.lit(n).alias("check"), e.cast(d38).alias("expected"), a.cast(d38).alias("actual"))
                   for n, e, a in items]
        return df.select(F.inline(F.array(*structs)))

    zero = F.lit(0)
    inn = paid.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), zero).alias("s"))
    out = fact.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("amount"), zero).alias("s"),
        F.count_if(F.col("class").isNull()).alias("nc"),
        F.count_if(F.col("jurisdiction_code").isNull()).alias("nj"),
    )
    expected = side(inn, [("lines_in_out", F.col("n"), zero), ("sales_in_out", F.col("s"), zero)])
    actual = side(
        out,
        [
            ("lines_in_out", zero, F.col("n")),
            ("sales_in_out", zero, F.col("s")),
            ("not_empty", F.lit(1), F.when(F.col("n") > 0, 1).otherwise(0)),
            ("null_class", zero, F.col("nc")),
            ("null_jurisdiction", zero, F.col("nj")),
        ],
    )
    summed = expected.unionByName(actual).groupBy("check").agg(
        F.sum("expected").cast(d38).alias("expected"), F.sum("actual").cast(d38).alias("actual")
    )
    return summed.withColumn("passed", F.col("expected") == F.col("actual"))


def table_contract_check(name: str, df: DataFrame, required: list[str]) -> DataFrame:
    """Per required column: present, table row count and blank cells, in one pass over the table."""
    present = {c.lower(): c for c in df.columns}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(required):
        if c.lower() in present:
            aggs.append(F.count_if(text.is_blank(F.col(f"`{present[c.lower()]}`"))).alias(f"_b{i}"))
    counted = df.agg(*aggs)
    items = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.lit(c.lower() in present).alias("present"),
            F.col("_rows").alias("rows"),
            (F.col(f"_b{i}") if c.lower() in present else F.lit(None).cast("bigint")).alias("blank_cells"),
        )
        for i, c in enumerate(required)
    ]
    return counted.select(F.inline(F.array(*items)))


def margin_check(fact_with_qty: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Per SKU: quantity sold, sales, unit cost (when the catalog has exactly one), cost and margin."""
    costs = product_catalog.select(text.clean_or_null("sku").alias("_c_sku"), F.col("unit_cost").cast(numbers.MONEY4).alias("unit_cost"))
    one_cost = costs.filter(F.col("_c_sku").isNotNull() & F.col("unit_cost").isNotNull()).groupBy("_c_sku").agg(
        F.count_distinct("unit_cost").alias("_n"), F.max("unit_cost").alias("unit_cost")
    ).select("_c_sku", F.when(F.col("_n") == 1, F.col("unit_cost")).alias("unit_cost"))
    sold = fact_with_qty.filter(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.sum("qty").cast("decimal(22,3)").alias("qty_sold"), _m(F.sum("amount")).alias("sales")
    )
    joined = sold.join(one_cost, F.col("sku") == F.col("_c_sku"), "left")
    cost = numbers.money(F.col("qty_sold") * F.col("unit_cost"))
    return joined.select(
        "sku", "qty_sold", "sales", F.col("unit_cost").cast(numbers.MONEY4).alias("unit_cost"), cost.alias("cost"),
        (F.col("sales") - cost).cast(numbers.MONEY).alias("margin"), ((F.col("sales") - cost) < 0).alias("negative"),
    )


def catalog_gaps(paid: DataFrame, gtins: DataFrame) -> DataFrame:
    """SKUs sold on paid lines without any GTIN in the catalog, tagged as pending exceptions."""
    g = gtins.select(F.col("sku").alias("_g_sku"), "has_gtin", "in_catalog")
    sold = paid.filter(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"), _m(F.sum("amount")).alias("sales")
    )
    joined = sold.join(g, F.col("sku") == F.col("_g_sku"), "left")
    return joined.filter(~F.coalesce(F.col("has_gtin"), F.lit(False))).select(
        "sku", F.lit("EXCEPTION_PENDING").alias("status"), "lines", "sales",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
    )


def parity_against_filed(computed: DataFrame, filed: DataFrame, tolerance) -> DataFrame:
    """Tax as filed against tax computed now, per (filing_period, jurisdiction_code), within ``tolerance``.

    ``computed`` holds ``tax_due`` and ``filed`` holds ``tax_filed``; rows of
    one key are added up. A key on one side only compares with 0. Lines
    without a period or jurisdiction belong to no return and are left out.
    """
    key = ["filing_period", "jurisdiction_code"]
    sums = lambda df, column, name: df.dropna(subset=key).groupBy(*key).agg(_m(F.sum(column)).alias(name))
    both = sums(filed, "tax_filed", "tax_filed").join(sums(computed, "tax_due", "tax_now"), key, "full_outer")
    delta = _m(F.coalesce("tax_now", F.lit(0)) - F.coalesce("tax_filed", F.lit(0)))
    return both.select(*key, "tax_filed", "tax_now", delta.alias("delta"), (F.abs(delta) <= F.lit(tolerance)).alias("within"))


def parity_gate(parity: DataFrame) -> DataFrame:
    """One row: how many returns were compared, how many differ, and whether none does."""
    differ = F.count_if(~F.col("within"))
    return parity.agg(F.count(F.lit(1)).alias("returns"), differ.alias("to_amend"), (differ == 0).alias("passed"))


def valid_gtin(gtin: Column) -> Column:
    """Whether text is a GTIN-14: 14 digits whose sum, weighted 3 and 1 in turn from the left, is a multiple of 10."""
    total = sum(F.substring(gtin, i + 1, 1).try_cast("int") * (3 if i % 2 == 0 else 1) for i in range(14))
    return gtin.rlike("^[0-9]{14}$") & F.coalesce(total % 10 == 0, F.lit(False))


def gtin_audit(product_catalog: DataFrame, exports: DataFrame) -> DataFrame:
    """Invalid GTINs, GTINs of several SKUs, and pairs of SKU and GTIN sold that the catalog lacks.

    ``exports`` are conformed vendor lines; ``lines`` counts those with the pair.
    A SKU may have several GTINs, such as one for a multipack.
    """
    pair = ["sku", "gtin"]
    listed = product_catalog.select(*[text.clean_or_null(c).alias(c) for c in pair]).dropna().distinct()
    sold = exports.select(*pair).dropna().groupBy(*pair).agg(F.count(F.lit(1)).alias("lines"))
    shared = listed.groupBy("gtin").agg((F.count(F.lit(1)) > 1).alias("shared"))
    both = listed.withColumn("listed", F.lit(True)).join(sold, pair, "full_outer").join(shared, "gtin", "left")
    findings = {
        "bad_gtin": F.col("listed") & ~valid_gtin(F.col("gtin")),
        "shared_gtin": F.col("listed") & F.col("shared"),
        "not_in_catalog": F.col("listed").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in findings.items()]))
    return both.select(F.explode(found).alias("finding"), *pair, F.coalesce("lines", F.lit(0)).alias("lines"))
