"""Workbook sheets as tables.

Workbook cells arrive as rows of (file_name, sheet_name, sheet_no, row_no,
cells). Row 0 of a sheet is its header. A sheet is promoted to a table by
joining its header row to its body rows once (an equi-join on the sheet) and
reading each field with ``try_element_at(cells, array_position(header, name))``,
which gives null for an absent header or a short row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.functions import text

# Sheet names that can hold each logical table, in order of preference;
# '*' stands for any text.
SHEET_CANDIDATES = {
    "tax_class": ("Tax_Class", "Tax Class"),
    "rates": ("Jurisdiction_Rates",),
    "machine_map": ("Machine_Map",),
    "orders": ("Order details_*",),
}

SHEET_KEY = ["file_name", "sheet_no"]


def distinct_cells(workbook_rows: DataFrame) -> DataFrame:
    """One row per (file_name, sheet_no, row_no); repeated rows are copies."""
    return workbook_rows.dropDuplicates(["file_name", "sheet_no", "row_no"])


def sheets(workbook_rows: DataFrame) -> DataFrame:
    return workbook_rows.select("file_name", "sheet_name", "sheet_no").distinct()


def _pattern_regex(candidate: str) -> str:
    return "(?i)^" + ".*".join(re.escape(p) for p in candidate.split("*")) + "$"


def sheet_resolve(workbook_rows: DataFrame, candidates: dict[str, tuple[str, ...]] = SHEET_CANDIDATES) -> DataFrame:
    """Best sheet per (file, logical table): exact name, then ignoring case and outer spaces, then by pattern.

    Every candidate is tested as a column expression on each sheet row, so
    the sheets are never paired with a candidate table. Ties go to the
    earlier candidate, then the lower sheet number. A file with no matching
    sheet gets no row; the first sheet is never taken by default.
    """
    name = F.col("sheet_name")
    folded = F.lower(text.clean(name))
    hits = []
    for table, names in candidates.items():
        for idx, cand in enumerate(names):
            tier = (
                F.when(name == F.lit(cand), 1)
                .when(folded == F.lit(cand.strip().lower()), 2)
                .when(text.clean(name).rlike(_pattern_regex(cand)), 3)
            )
            hits.append(
                F.struct(F.lit(table).alias("logical_table"), tier.alias("match_tier"), F.lit(idx).alias("cand"))
            )
    matched = sheets(workbook_rows).select(
        "file_name", "sheet_name", "sheet_no", F.explode(F.filter(F.array(*hits), lambda h: h["match_tier"].isNotNull())).alias("h")
    )
    rank = F.struct(F.col("h.match_tier"), F.col("h.cand"), F.col("sheet_no"), F.col("sheet_name"))
    best = matched.groupBy("file_name", F.col("h.logical_table").alias("logical_table")).agg(F.min(rank).alias("b"))
    return best.select(
        "file_name", "logical_table", F.col("b.sheet_name").alias("sheet_name"), F.col("b.sheet_no").alias("sheet_no"),
        F.col("b.match_tier").cast("int").alias("match_tier"),
    )


def promote_headers(workbook_rows: DataFrame, chosen_sheets: DataFrame) -> DataFrame:
    """Body rows of the chosen sheets, each with its sheet's trimmed header array.

    Returns file_name, sheet_name, sheet_no, row_no, cells and header.
    ``chosen_sheets`` holds (file_name, sheet_no).
    """
    rows = distinct_cells(workbook_rows).join(chosen_sheets.select(*SHEET_KEY).distinct(), SHEET_KEY, "left_semi")
    header = rows.filter(F.col("row_no") == 0).select(
        *SHEET_KEY, F.transform("cells", lambda c: text.clean(c)).alias("header")
    )
    body = rows.filter(F.col("row_no") > 0)
    return body.join(header, SHEET_KEY, "inner")


def cell(names: tuple[str, ...] | list[str], ignore_case: bool = False) -> Column:
    """The cell under the first of ``names`` present in the header, else null.

    The fallback happens on an absent column, not on a null value.
    """
    header = F.col("header")
    if ignore_case:
        header = F.transform(header, lambda h: F.lower(h))
    out = F.lit(None).cast("string")
    for n in reversed(list(names)):
        key = n.lower() if ignore_case else n
        pos = F.array_position(header, F.lit(key))
        out = F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int"))).otherwise(out)
    return out


def has_column(names: tuple[str, ...] | list[str], ignore_case: bool = False) -> Column:
    header = F.col("header")
    if ignore_case:
        header = F.transform(header, lambda h: F.lower(h))
    hits = [F.array_contains(header, F.lit(n.lower() if ignore_case else n)) for n in names]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def not_empty_row() -> Column:
    """True when at least one cell holds non-blank text."""
    return F.exists(F.col("cells"), lambda c: text.clean_or_null(c).isNotNull())


def resolved_body(workbook_rows: DataFrame, logical_table: str) -> DataFrame:
    """Non-empty body rows of the sheets chosen for ``logical_table``."""
    chosen = sheet_resolve(workbook_rows).filter(F.col("logical_table") == logical_table)
    return promote_headers(workbook_rows, chosen).filter(not_empty_row())


def taxability_map(workbook_rows: DataFrame) -> DataFrame:
    """Class/category taxability map from the policy sheets named 'tax class'.

    Fails at run time when a policy sheet has none of the Class/Category,
    Class or Category columns. Conflicting rows for one key are all kept;
    the map quality report lists them.
    """
    policy = sheets(workbook_rows).filter(F.lower(text.clean("sheet_name")) == "tax class")
    body = promote_headers(workbook_rows, policy)
    combined = has_column(["Class/Category"])
    split = has_column(["Class", "Category"])
    joined_key = F.nullif(
        F.upper(F.concat_ws("/", text.clean_or_null(cell(["Class"])), text.clean_or_null(cell(["Category"])))), F.lit("")
    )
    key = (
        F.when(combined, F.upper(text.clean_or_null(cell(["Class/Category"]))))
        .when(split, joined_key)
        .otherwise(F.raise_error(F.concat(F.lit("policy sheet without Class/Category, Class or Category: "),
                                          F.col("file_name"), F.lit(" / "), F.col("sheet_name"))).cast("string"))
    )

    def field(spaced: str) -> Column:
        return text.clean_or_null(cell([spaced, spaced.replace(" ", "_")]))

    mapped = body.select(
        key.alias("class_category"),
        text.proper_case(field("Assumed Taxability")).alias("assumed_taxability"),
        field("Rule Code").alias("rule_code"),
        field("Class Notes").alias("class_notes"),
        field("Tax Class Version").alias("tax_class_version"),
        F.col("file_name").alias("source_file"),
        F.col("sheet_name").alias("source_sheet"),
    )
    values = ["class_category", "assumed_taxability", "rule_code", "class_notes", "tax_class_version"]
    any_value = F.coalesce(*[F.col(c) for c in values]).isNotNull()
    return mapped.filter(any_value).distinct().orderBy(F.col("class_category").asc_nulls_first())


def policy_drift(tmap: DataFrame, old: str, new: str) -> DataFrame:
    """Classes added, removed or changed between two versions of the taxability map.

    Per version each class is reduced to its distinct (label, rule code)
    pairs, labels compared ignoring case.
    """
    rows = tmap.filter(F.col("class_category").isNotNull() & F.col("tax_class_version").isin(old, new))
    pair = F.struct(F.lower(F.col("assumed_taxability")).alias("t"), F.col("rule_code").alias("r"))

    def joined(c: str) -> Column:
        vals = F.array_sort(F.collect_set(c))
        return F.when(F.size(vals) > 0, F.array_join(vals, ";"))

    per = rows.groupBy("tax_class_version", "class_category").agg(
        F.array_sort(F.collect_set(pair)).alias("pairs"),
        joined("assumed_taxability").alias("taxability"),
        joined("rule_code").alias("rule_code"),
    )
    o = per.filter(F.col("tax_class_version") == old).select(
        F.col("class_category").alias("o_key"), F.col("pairs").alias("o_pairs"),
        F.col("taxability").alias("old_taxability"), F.col("rule_code").alias("old_rule_code"),
    )
    n = per.filter(F.col("tax_class_version") == new).select(
        F.col("class_category").alias("n_key"), F.col("pairs").alias("n_pairs"),
        F.col("taxability").alias("new_taxability"), F.col("rule_code").alias("new_rule_code"),
    )
    both = o.join(n, F.col("o_key") == F.col("n_key"), "full_outer")
    change = (
        F.when(F.col("o_key").isNull(), F.lit("added"))
        .when(F.col("n_key").isNull(), F.lit("removed"))
        .when(~F.col("o_pairs").eqNullSafe(F.col("n_pairs")), F.lit("changed"))
    )
    return both.select(
        F.coalesce("o_key", "n_key").alias("class_category"), change.alias("change"),
        "old_taxability", "new_taxability", "old_rule_code", "new_rule_code",
    ).filter(F.col("change").isNotNull())


def policy_by_class(tmap: DataFrame, version: str | None = None) -> DataFrame:
    """The map's one row for each class: (map_class, class_category, map_taxability, map_rule_code).

    A class finds a row by its whole ``class_category`` or by the part before
    the first ``/``. Rows that agree in key, label and rule code are one; a
    class that several different rows match has none, and is left out.
    ``version`` limits the map to one policy version.
    """
    rows = tmap.filter(F.col("class_category").isNotNull())
    if version is not None:
        rows = rows.filter(F.col("tax_class_version") == version)
    rows = rows.select("class_category", F.col("assumed_taxability").alias("map_taxability"), F.col("rule_code").alias("map_rule_code")).distinct()
    names = F.array(F.col("class_category"), F.split("class_category", "/")[0])
    names = F.array_compact(F.array_distinct(F.transform(names, lambda n: F.upper(text.clean_or_null(n)))))
    found = rows.select(F.explode(names).alias("map_class"), F.struct("*").alias("row"))
    single = found.groupBy("map_class").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("row")).where("n = 1")
    return single.select("map_class", "row.*")


def attach_policy(lines: DataFrame, by_class: DataFrame, class_column: Column | str = "class") -> DataFrame:
    """Left-join lines to their class's row of the policy map, ignoring case and padding."""
    key = F.upper(text.clean_or_null(class_column))
    return lines.join(by_class, key == F.col("map_class"), "left").drop("map_class")
