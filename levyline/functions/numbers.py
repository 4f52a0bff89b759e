"""Money and quantity parsing, and the rounding steps tax law asks for.

Amounts are exported as text. Only plain numbers are accepted: an optional
minus sign, digits and at most two decimals for money (three for
quantities). Anything else (``$1.50``, ``1,234.00``, ``N/A``) is unreadable;
the caller decides whether that becomes 0 or null and flags it. All money
math is in decimals and rounds half-even (banker's rounding) with
``bround``; Spark's ``round`` and decimal casts round half-up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from levyline.functions.text import clean, col_of

MONEY = DecimalType(18, 2)
MONEY4 = DecimalType(18, 4)
RATE = DecimalType(9, 6)
QTY = DecimalType(12, 3)

# Plain decimal text: optional minus sign, digits, then an optional fraction.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"
QTY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,3})?$"
RATE_PATTERN = r"^-?[0-9]*\.?[0-9]+$"


def read_decimal(c: Column | str, pattern: str, dtype: DecimalType) -> Column:
    """Trimmed text that matches ``pattern`` as a decimal, else null.

    Digit strings too long for ``dtype`` also give null rather than an error.
    """
    text = clean(col_of(c).cast("string"))
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def read_money(c: Column | str) -> Column:
    """Money text as decimal(18,2); null when unreadable."""
    return read_decimal(c, MONEY_PATTERN, MONEY)


def read_qty(c: Column | str) -> Column:
    """Quantity text as decimal(12,3); null when unreadable."""
    return read_decimal(c, QTY_PATTERN, QTY)


def read_rate(c: Column | str) -> Column:
    """Rate text (a fraction such as 0.029) as decimal(9,6); null when unreadable."""
    return read_decimal(c, RATE_PATTERN, RATE)


def half_even(c: Column, scale: int, dtype: DecimalType | None = None) -> Column:
    """Banker's rounding to ``scale`` places, cast to ``dtype`` when given."""
    rounded = F.bround(c, scale)
    return rounded.cast(dtype) if dtype is not None else rounded


def money(c: Column) -> Column:
    """Round half-even to cents as decimal(18,2)."""
    return half_even(c, 2, MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def zero_rate() -> Column:
    return F.lit(0).cast(RATE)
