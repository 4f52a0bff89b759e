"""Taxability labels.

Policy sheets spell labels many ways (``Taxable``, `` TAXABLE``,
``LOCAL-ONLY``, ``local only``, ``Exempt``). A label is classified by
substring: one containing both ``local`` and ``only`` is Local Only, else one
containing ``exempt`` is Exempt, else (null included) Taxable. Substring
matching means ``Non-Exempt`` reads as Exempt; the map quality check reports
such labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from levyline.functions.text import col_of

TAXABLE = "Taxable"
EXEMPT = "Exempt"
LOCAL_ONLY = "Local Only"

# Labels a policy row may carry, compared ignoring case.
ALLOWED_LABELS = ("taxable", "exempt", "local only", "local-only")


def classify_label(label: Column | str) -> Column:
    """One of Taxable, Exempt or Local Only for any label text, null included."""
    low = F.lower(F.coalesce(col_of(label), F.lit("")))
    return (
        F.when(low.contains("local") & low.contains("only"), F.lit(LOCAL_ONLY))
        .when(low.contains("exempt"), F.lit(EXEMPT))
        .otherwise(F.lit(TAXABLE))
    )
