"""Policy and placement tables turned into lookups the fact can join once.

The fact joins each dimension one-to-one, so no line is multiplied and no
fact-side shuffle is needed to fold rows back:

* ``sku_classes``: one row per trimmed SKU with its class and label, or
  nulls when the SKU's policy rows conflict.
* ``device_segments``: each device's placement windows cut at every window
  bound, so any date falls in at most one segment; a segment where rows with
  different jurisdictions overlap resolves to null.
* ``rate_segments``: each jurisdiction's rate rows cut the same way, with
  one rate column per component.

All of these are computed on the dimension tables, which are small next to
the sale lines; windows partition them by their own keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions import numbers, text

OPEN_FROM = dt.date(1, 1, 1)
OPEN_TO = dt.date(9999, 12, 31)


def date_lit(d: dt.date) -> Column:
    """A date literal that also works for year 1."""
    return F.lit(d.isoformat()).cast("date")

# Rate components that get a column of their own in the fact, by their
# case-insensitive key. Any other component is carried by name in ``other_rates``.
COMPONENTS = ("state", "county", "city", "rtd", "special", "local")


OTHER_RATES = "array<struct<component:string,component_key:string,rate:decimal(9,6)>>"


def sku_classes(sku_tax_class: DataFrame) -> DataFrame:
    """Class and taxability label per trimmed SKU.

    Exact repeats count once. A SKU with several distinct (class, label)
    pairs gets null class and label and ``conflicting`` true; a blank class
    is null. Rows without a SKU are ignored.
    """
    pairs = (
        sku_tax_class.select(
            text.clean_or_null("sku").alias("sku"),
            text.clean_or_null("class").alias("class"),
            F.col("assumed_taxability").alias("label"),
        )
        .filter(F.col("sku").isNotNull())
        .distinct()
    )
    grouped = pairs.groupBy("sku").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("class").alias("class"),
        F.min("label").alias("label"),
    )
    single = F.col("pairs") == 1
    return grouped.select(
        "sku",
        F.when(single, F.col("class")).alias("class"),
        F.when(single, F.col("label")).alias("label"),
        (~single).alias("conflicting"),
    )


def device_schedule(machine_map: DataFrame) -> DataFrame:
    """Trimmed, distinct placement rows with open ends filled.

    A null ``effective_from`` becomes 0001-01-01 and a null ``effective_to``
    9999-12-31. Overlapping or conflicting rows are kept; the placement
    audit reports them.
    """
    return (
        machine_map.select(
            text.clean_or_null("device_id").alias("device_id"),
            text.clean_or_null("jurisdiction_code").alias("jurisdiction_code"),
            text.clean_or_null("zip").alias("zip"),
            text.clean_or_null("jurisdiction_name").alias("jurisdiction_name"),
            F.coalesce(F.col("effective_from"), date_lit(OPEN_FROM)).alias("valid_from"),
            F.coalesce(F.col("effective_to"), date_lit(OPEN_TO)).alias("valid_to"),
        )
        .filter(F.col("device_id").isNotNull())
        .distinct()
    )


def _segments(rows: DataFrame, key: str, lo: str, hi: str) -> DataFrame:
    """Cut each key's date range at every row bound: (key, seg_from, seg_to, in_force), without gaps' empty segments.

    Bounds are every ``lo`` and every ``hi`` + 1 day, so a row covers a segment
    wholly or not at all; ``in_force`` lists the rows that do. A key's rows are
    few (its placements or rates), so they are gathered once and cut as an
    array: no join of the table with itself, and no size estimate that grows
    with each one.
    """
    gathered = rows.groupBy(key).agg(F.collect_list(F.struct(*[c for c in rows.columns if c != key])).alias("_rows"))
    ends = F.transform(F.filter("_rows", lambda r: r[hi] < date_lit(OPEN_TO)), lambda r: F.date_add(r[hi], 1))
    bounds = F.array_sort(F.array_distinct(F.concat(F.transform("_rows", lambda r: r[lo]), ends)))
    cut = gathered.withColumn("_bounds", bounds).select(key, "_rows", "_bounds", F.posexplode("_bounds").alias("_i", "seg_from"))
    seg_to = F.coalesce(F.date_sub(F.get("_bounds", F.col("_i") + 1), 1), date_lit(OPEN_TO))
    cut = cut.select(key, "_rows", "seg_from", seg_to.alias("seg_to"))
    covering = F.filter("_rows", lambda r: (r[lo] <= F.col("seg_from")) & (r[hi] >= F.col("seg_to")))
    return cut.select(key, "seg_from", "seg_to", covering.alias("in_force")).where(F.size("in_force") > 0)


def device_segments(schedule: DataFrame) -> DataFrame:
    """One row per device segment in force: (device_id, seg_from, seg_to, jurisdiction_code).

    The code is the one distinct code of the rows in force, null when
    several distinct codes (a null code counts as one) overlap there.
    """
    placed = schedule.select("device_id", "jurisdiction_code", "valid_from", "valid_to")
    codes = F.array_distinct(F.transform("in_force", lambda r: r.jurisdiction_code))
    code = F.when(F.size(codes) == 1, codes[0]).alias("jurisdiction_code")
    return _segments(placed, "device_id", "valid_from", "valid_to").select("device_id", "seg_from", "seg_to", code)


def rate_rows(jurisdiction_rates: DataFrame) -> DataFrame:
    """Typed rate rows: trimmed code, canonical component and its key, exact repeats once."""
    return jurisdiction_rates.select(
        text.clean_or_null("jurisdiction_code").alias("jurisdiction_code"),
        text.component_name("component").alias("component"),
        text.component_key("component").alias("component_key"),
        F.col("rate").cast(numbers.RATE).alias("rate"),
        F.col("rate_effective_from"),
        F.col("rate_effective_to"),
    ).distinct()


def valid_rate_rows(rates: DataFrame) -> DataFrame:
    """Rate rows with both bounds and from <= to; a blank bound never matches a date."""
    return rates.filter(
        F.col("rate_effective_from").isNotNull()
        & F.col("rate_effective_to").isNotNull()
        & (F.col("rate_effective_from") <= F.col("rate_effective_to"))
    )


def rates_in_force(rates: DataFrame, on: Column) -> DataFrame:
    """Rate rows whose inclusive window holds the date ``on``; null bounds never match."""
    return rates.filter((F.col("rate_effective_from") <= on) & (F.col("rate_effective_to") >= on))


def rate_segment_rows(jurisdiction_rates: DataFrame) -> DataFrame:
    """Each jurisdiction's rate segments paired with the rate rows in force on them."""
    rows = valid_rate_rows(rate_rows(jurisdiction_rates))
    segments = _segments(rows, "jurisdiction_code", "rate_effective_from", "rate_effective_to")
    return segments.select("jurisdiction_code", "seg_from", "seg_to", F.explode("in_force").alias("r")).select(
        "jurisdiction_code", "seg_from", "seg_to", "r.component", "r.component_key", "r.rate"
    )


def rate_schedule(jurisdiction_rates: DataFrame) -> DataFrame:
    """Non-overlapping date segments per jurisdiction with the component rates in force."""
    pairs = rate_segment_rows(jurisdiction_rates)
    pair = F.struct(F.col("component"), F.col("rate"))
    grouped = pairs.groupBy("jurisdiction_code", "seg_from", "seg_to").agg(
        F.sort_array(F.collect_list(pair)).alias("components"),
        F.sum("rate").alias("total_rate"),
    )
    return grouped.select(
        "jurisdiction_code",
        F.col("seg_from").alias("segment_from"),
        F.col("seg_to").alias("segment_to"),
        "components",
        F.col("total_rate").cast(numbers.RATE).alias("total_rate"),
    )


def rate_segments(jurisdiction_rates: DataFrame) -> DataFrame:
    """Rate segments in wide form for the fact: one rate column per component.

    Within a segment the rates are distinct (component, rate) pairs. When a
    component has two different rates in force, the segment has no usable
    rates (``has_rates`` false) and lines dated in it are flagged.
    Components outside :data:`COMPONENTS` are kept in ``other_rates``, each
    with its name, key and rate.
    """
    pairs = rate_segment_rows(jurisdiction_rates).select(
        "jurisdiction_code", "seg_from", "seg_to", "component", "component_key", "rate"
    ).distinct()
    per_component = pairs.groupBy("jurisdiction_code", "seg_from", "seg_to", "component_key").agg(
        F.count_distinct("rate").alias("n"), F.max("rate").alias("rate"), F.min("component").alias("component")
    )
    known = F.col("component_key").isin(*COMPONENTS)
    aggs = [F.max(F.when(F.col("component_key") == c, F.col("rate"))).alias(f"rate_{c}") for c in COMPONENTS]
    grouped = per_component.groupBy("jurisdiction_code", "seg_from", "seg_to").agg(
        *aggs,
        F.sort_array(F.collect_list(F.when(~known, F.struct("component", "component_key", "rate")))).alias("other_rates"),
        F.max(F.col("n")).alias("max_n"),
    )
    ok = F.col("max_n") == 1
    return grouped.select(
        "jurisdiction_code",
        "seg_from",
        "seg_to",
        *[F.when(ok, F.col(f"rate_{c}")).alias(f"rate_{c}") for c in COMPONENTS],
        F.when(ok, F.col("other_rates")).otherwise(F.from_json(F.lit("[]"), OTHER_RATES)).alias("other_rates"),
        ok.alias("has_rates"),
    )


def latest_open_placement(machine_map: DataFrame) -> DataFrame:
    """Per device, the code of its placements without an end date; null when none or several distinct codes.

    A placement that ends on 9999-12-31 has an end date and isn't open.
    """
    open_rows = device_schedule(machine_map.filter(F.col("effective_to").isNull()))
    code_key = F.coalesce(F.col("jurisdiction_code"), F.lit("\u0000"))
    grouped = open_rows.groupBy("device_id").agg(
        F.count_distinct(code_key).alias("codes"), F.max("jurisdiction_code").alias("code")
    )
    return grouped.select("device_id", F.when(F.col("codes") == 1, F.col("code")).alias("jurisdiction_code"))


def rate_card(jurisdiction_rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Total, state and local rate per jurisdiction on ``as_of``."""
    rows = rates_in_force(rate_rows(jurisdiction_rates), F.lit(as_of))
    grouped = rows.groupBy("jurisdiction_code").agg(
        F.sum("rate").alias("total_rate"),
        F.sum(F.when(F.col("component_key") == "state", F.col("rate")).otherwise(F.lit(0))).alias("state_rate"),
        F.count(F.lit(1)).alias("components"),
    )
    return grouped.select(
        "jurisdiction_code",
        F.col("total_rate").cast(numbers.RATE).alias("total_rate"),
        F.col("state_rate").cast(numbers.RATE).alias("state_rate"),
        (F.col("total_rate") - F.col("state_rate")).cast(numbers.RATE).alias("local_rate"),
        F.col("components").cast("int").alias("components"),
    )


def catalog_gtins(product_catalog: DataFrame) -> DataFrame:
    """Per trimmed SKU: its single distinct GTIN (else null), whether any GTIN exists, and catalog presence."""
    rows = product_catalog.select(text.clean_or_null("sku").alias("sku"), text.clean_or_null("gtin").alias("gtin"))
    grouped = rows.filter(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count_distinct("gtin").alias("gtins"), F.max("gtin").alias("gtin")
    )
    return grouped.select(
        "sku",
        F.when(F.col("gtins") == 1, F.col("gtin")).alias("gtin"),
        (F.col("gtins") > 0).alias("has_gtin"),
        F.lit(True).alias("in_catalog"),
    )


def moved_devices(schedule: DataFrame) -> DataFrame:
    """Devices placed in more than one distinct jurisdiction, with their latest placement's code.

    The latest placement is the row with the greatest start (an open start
    is the lowest); if rows with different codes share that start, the
    latest code is null.
    """
    w = Window.partitionBy("device_id")
    ranked = schedule.withColumn("_max_from", F.max("valid_from").over(w))
    code_key = F.coalesce(F.col("jurisdiction_code"), F.lit("\u0000"))
    latest = F.when(F.col("valid_from") == F.col("_max_from"), code_key)
    grouped = ranked.groupBy("device_id").agg(
        F.count_distinct("jurisdiction_code").alias("_codes"),
        F.count_distinct(latest).alias("_latest_n"),
        F.max(F.when(F.col("valid_from") == F.col("_max_from"), F.col("jurisdiction_code"))).alias("_latest"),
    )
    return grouped.filter(F.col("_codes") > 1).select(
        "device_id", F.when(F.col("_latest_n") == 1, F.col("_latest")).alias("latest_code")
    )


def zip_fallback(schedule: DataFrame) -> DataFrame:
    """Fill a placement's missing jurisdiction from its ZIP when the ZIP maps to exactly one."""
    per_zip = schedule.filter(F.col("zip").isNotNull() & F.col("jurisdiction_code").isNotNull()).groupBy(
        F.col("zip").alias("_zip")
    ).agg(F.count_distinct("jurisdiction_code").alias("zip_jurisdictions"), F.max("jurisdiction_code").alias("_only"))
    joined = schedule.join(per_zip, F.col("zip") == F.col("_zip"), "left")
    fill = F.when(F.col("zip_jurisdictions") == 1, F.col("_only"))
    filled = F.col("jurisdiction_code").isNull() & fill.isNotNull()
    return joined.select(
        "device_id", "zip", "valid_from", "valid_to",
        F.coalesce(F.col("jurisdiction_code"), fill).alias("jurisdiction_code"),
        filled.alias("filled_from_zip"),
    )
