"""Sketch-based reports against exact computations, within their stated error."""

import math

from pyspark.sql import functions as F

from levyline.plans import facts, reports


def test_distinct_counts_within_five_percent(spark, sf01):
    approx = {(r.filing_period, r.jurisdiction_code): r for r in reports.approx_distinct_counts(spark, sf01).collect()}
    exact = facts.component_fact(spark, sf01).groupBy("filing_period", "jurisdiction_code").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("device_id").alias("devices"), F.count_distinct("sku").alias("skus")
    ).collect()
    assert len(exact) == len(approx)
    for e in exact:
        a = approx[(e.filing_period, e.jurisdiction_code)]
        assert a.lines == e.lines
        assert abs(a.devices - e.devices) <= 0.05 * e.devices
        assert abs(a.skus - e.skus) <= 0.05 * e.skus


def test_quantile_ranks_within_one_percent(spark, sf01):
    approx = {(r.filing_period, r.jurisdiction_code): r for r in reports.approx_amount_quantiles(spark, sf01).collect()}
    groups = {}
    for r in facts.component_fact(spark, sf01).select("filing_period", "jurisdiction_code", "amount").collect():
        groups.setdefault((r.filing_period, r.jurisdiction_code), []).append(r.amount)
    assert set(groups) == set(approx)
    for key, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        a = approx[key]
        assert a.lines == n
        for q, value in ((0.5, a.p50), (0.99, a.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in amounts if x < value) + 1
            hi = sum(1 for x in amounts if x <= value)
            # Some rank the value takes lies within 1% of the group's lines of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (key, q)
