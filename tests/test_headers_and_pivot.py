"""Header clean-up of raw exports, and folding the long-form rates back to one row per line."""
from levyline.operators import reports as report_ops
from levyline.plans import facts
from tests.oracle import spark_rows


def test_pivot_of_long_form_gives_the_fact_taxes(spark, sf01):
    long = facts.join_effective_rates(spark, sf01)
    folded = report_ops.pivot_components(long.filter(long.component.isNotNull()))
    fact = facts.component_fact(spark, sf01).filter("NOT no_rate AND NOT no_jurisdiction")
    want = fact.select("source_file", "row_no", "tax_total")
    assert spark_rows(folded.select("source_file", "row_no", "tax_total")) == spark_rows(want)


def test_lines_join_the_map_by_class(spark):
    from levyline.operators import sheets

    # A made-up taxability map: one agreed key, one conflicting key.
    tmap = spark.createDataFrame(
        [("CANDY/CANDY", "Local Only", "FLOUR", None, "v3", "f", "s"),
         ("WATER/BEVERAGE", "Exempt", "WATER", None, "v3", "f", "s"),
         ("WATER", "Taxable", "WATER", None, "v4", "f", "s")],
        "class_category string, assumed_taxability string, rule_code string, class_notes string, "
        "tax_class_version string, source_file string, source_sheet string",
    )
    lines = spark.createDataFrame([(1, " candy "), (2, "Water"), (3, None)], "id int, class string")
    got = {r.id: (r.map_taxability, r.map_rule_code) for r in
           sheets.attach_policy(lines, sheets.policy_by_class(tmap)).collect()}
    assert got == {1: ("Local Only", "FLOUR"), 2: (None, None), 3: (None, None)}
    v3 = {r.id: r.map_taxability for r in sheets.attach_policy(lines, sheets.policy_by_class(tmap, "v3")).collect()}
    assert v3[2] == "Exempt"
