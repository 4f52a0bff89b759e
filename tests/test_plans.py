"""Physical plans: no Python in the hot path, no cartesian products, pruned scans, one-to-one joins."""

from levyline.plans import facts, reports, vendor


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_stays_in_the_jvm(spark, sf01):
    plan = plan_of(facts.component_fact(spark, sf01))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    assert "BroadcastHashJoin" in plan


def test_summary_scan_reads_only_needed_columns(spark, sf01):
    plan = plan_of(reports.jurisdiction_summary(spark, sf01))
    scans = [line for line in plan.splitlines() if "order_details.parquet" in line]
    assert scans and all("product_desc" not in s and "qty" not in s for s in scans)


def test_audit_fact_matches_rules_on_products_not_lines(spark, sf01):
    plan = plan_of(vendor.audit_fact(spark, sf01))
    assert "CartesianProduct" not in plan
    # Keywords are searched in Python, in each distinct product and never in the lines.
    steps = plan.splitlines()
    searches = [i for i, step in enumerate(steps) if "EvalPython" in step]
    assert searches and all("ArrowEvalPython [search(" in steps[i] and "HashAggregate(keys=[class" in steps[i + 1] for i in searches)


def test_fact_is_not_multiplied_by_rate_components(spark, sf01):
    fact = facts.component_fact(spark, sf01)
    assert fact.count() == fact.select("source_file", "row_no").distinct().count()
