"""The four-line sample worked by hand, exact to the cent."""

from decimal import Decimal

import pytest

from levyline.plans import facts, reports
from tests.builders import golden_tables, write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden_tables())


def by_row(df, key="row_no"):
    return {r[key]: r for r in df.collect()}


def test_component_fact_lines(spark, golden):
    rows = by_row(facts.component_fact(spark, golden))
    assert len(rows) == 4
    want = {1: ("0.00", "0.08", "0.08"), 2: ("0.03", "0.05", "0.08"), 3: ("0.00", "0.00", "0.00"), 4: ("0.07", "0.13", "0.20")}
    for row_no, (state, local, total) in want.items():
        r = rows[row_no]
        assert (r.tax_state, r.tax_local, r.tax_total) == (Decimal(state), Decimal(local), Decimal(total))
    assert rows[1].taxability == "Local Only" and rows[3].taxability == "Exempt"
    # The second line's total is an exact tie, 0.075, which half-even takes to 0.08.
    assert rows[2].rounding_adj == Decimal("0.00")


def test_flat_fact_matches_components(spark, golden):
    rows = by_row(facts.flat_fact(spark, golden))
    assert [rows[i].line_tax for i in (1, 2, 3, 4)] == [Decimal("0.08"), Decimal("0.08"), Decimal("0.00"), Decimal("0.20")]


def test_backout(spark, golden):
    rows = by_row(facts.tax_in_backout(spark, golden))
    want = {1: ("1.43", "0.07"), 2: ("0.93", "0.07"), 3: ("1.00", "0.00"), 4: ("2.31", "0.19")}
    for row_no, (true_sales, tax) in want.items():
        assert (rows[row_no].true_sales, rows[row_no].tax_included) == (Decimal(true_sales), Decimal(tax))


def test_jurisdiction_summary(spark, golden):
    rows = by_row(reports.jurisdiction_summary(spark, golden), "jurisdiction_code")
    got = {k: (r.lines, r.gross_sales, r.exempt_sales, r.taxable_sales, r.tax_due) for k, r in rows.items()}
    assert got == {
        "80104": (3, Decimal("5.00"), Decimal("1.00"), Decimal("4.00"), Decimal("0.28")),
        "80124": (1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00"), Decimal("0.08")),
    }


def test_filing_lines_state_exempts_local_only(spark, golden):
    rows = {(r.jurisdiction_code, r.component): r for r in reports.filing_lines(spark, golden).collect()}
    state = rows[("80104", "State")]
    assert (state.gross_sales, state.exempt_sales, state.taxable_sales, state.tax) == (
        Decimal("5.00"), Decimal("2.50"), Decimal("2.50"), Decimal("0.07"))
    local = rows[("80104", "Local")]
    assert (local.exempt_sales, local.tax) == (Decimal("1.00"), Decimal("0.21"))
