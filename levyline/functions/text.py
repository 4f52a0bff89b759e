"""Text clean-up expressions.

Exports and policy sheets are typed by hand, so keys arrive padded with
spaces, tabs or no-break spaces. Spark's plain ``trim`` only strips spaces,
which is why every key goes through :func:`clean` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends of a text cell: space, tab, line feed,
# carriage return, form feed, vertical tab and the no-break space.
WHITESPACE = " \t\n\r\f\u000b "


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trim white space (including tabs and no-break spaces) at both ends."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def clean_or_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result turned into null."""
    return F.nullif(clean(c), F.lit(""))


def upper_key(c: Column | str) -> Column:
    """Trimmed, upper-cased key; blank becomes null."""
    return F.upper(clean_or_null(c))


def is_blank(c: Column | str) -> Column:
    """True for null or for text that is empty after trimming."""
    return clean_or_null(col_of(c).cast("string")).isNull()


def proper_case(c: Column | str) -> Column:
    """Title-case a label the way spreadsheet PROPER does.

    Every letter that follows a non-letter is capitalised and every other
    letter is lower-cased, so ``LOCAL-ONLY`` becomes ``Local-Only``. Spark's
    ``initcap`` only capitalises after spaces, giving ``Local-only``.
    """
    lowered = F.lower(col_of(c))
    pieces = F.split(lowered, r"(?<=[^\p{L}])|(?=[^\p{L}])")
    capped = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)),
    )
    return F.array_join(capped, "")


def component_name(c: Column | str) -> Column:
    """Canonical rate component: trimmed, title-cased, with ``RTD`` kept upper."""
    key = F.lower(clean_or_null(c))
    return F.when(key == "rtd", F.lit("RTD")).otherwise(F.initcap(key))


def component_key(c: Column | str) -> Column:
    """Component compared ignoring case and outer spaces."""
    return F.lower(clean_or_null(c))
