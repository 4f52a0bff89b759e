"""Date and time parsing for sale lines, vendor exports and workbooks.

Every format is listed explicitly and parsed with ``try_to_date`` (or
assembled with ``try_make_timestamp_ntz``), so a bad value becomes null
instead of failing the job, and impossible calendar dates (``2025-02-30``)
are rejected. Nothing here depends on the session
time zone: UTC wall-clock text is parsed as ``timestamp_ntz`` and moved to
the business zone with ``convert_timezone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from levyline.functions.text import clean, col_of

# Sale date formats found in order exports (one per file), each with the
# text shape that selects it.
SALE_DATE_FORMATS = (
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
    ("MM/dd/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
)

# Spreadsheet day serials count days from this date.
SERIAL_EPOCH = "1899-12-30"


def parse_sale_date(c: Column | str) -> Column:
    """Sale date from any of the export formats, else null.

    The text's shape picks the one format to try, so a value is parsed once
    rather than failing through every format.
    """
    text = clean(col_of(c).cast("string"))
    out = None
    for fmt, shape in SALE_DATE_FORMATS:
        out = (F.when if out is None else out.when)(text.rlike(shape), F.try_to_date(text, fmt))
    return out


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date, else null."""
    text = clean(col_of(c).cast("string"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_utc_wallclock(c: Column | str) -> Column:
    """UTC timestamp text (``...T...Z`` or ``yyyy-MM-dd HH:mm:ss``) as timestamp_ntz.

    The fields are cut out by position and assembled with
    ``try_make_timestamp_ntz``, which rejects impossible values and never
    passes through the session time zone.
    """
    text = clean(col_of(c).cast("string"))
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z| [0-9]{2}:[0-9]{2}:[0-9]{2})$")

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(shaped, made)


def utc_instant(ntz: Column) -> Column:
    """An instant (``timestamp``) from a UTC wall-clock timestamp_ntz."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ntz).cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    wall = col_of(ts).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), wall))


def local_date(utc_ntz: Column, time_zone: str) -> Column:
    """Calendar date in ``time_zone`` of a UTC wall-clock timestamp."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_ntz))


def local_sale_date(wall_clock: Column, from_tz: str | None, to_tz: str) -> Column:
    """Sale date in the business zone ``to_tz``.

    A wall-clock timestamp recorded in ``from_tz`` is moved to ``to_tz``
    before its date is taken; with ``from_tz`` None the time is already
    local and only its date is taken.
    """
    if from_tz is None:
        return F.to_date(wall_clock)
    return F.to_date(F.convert_timezone(F.lit(from_tz), F.lit(to_tz), wall_clock.cast("timestamp_ntz")))


def serial_or_iso_date(c: Column | str) -> Column:
    """Workbook date cell: a digit-only day serial from 1899-12-30, or ``yyyy-MM-dd`` text."""
    text = clean(col_of(c).cast("string"))
    serial = F.when(text.rlike(r"^[0-9]{1,7}$"), text.try_cast("int"))
    return F.when(serial.isNotNull(), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial)).otherwise(
        parse_iso_date(text)
    )


def serial_or_sale_date(c: Column | str) -> Column:
    """Workbook sale date: a digit-only day serial, else any sale date format."""
    text = clean(col_of(c).cast("string"))
    serial = F.when(text.rlike(r"^[0-9]{1,7}$"), text.try_cast("int"))
    return F.when(serial.isNotNull(), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial)).otherwise(
        parse_sale_date(text)
    )


def filing_period(d: Column | str, frequency: str = "Quarterly") -> Column:
    """Filing period key of a date: ``2025_Q4``, ``2025_M07`` or ``2025``; null for a null date."""
    day = col_of(d)
    freq = frequency.lower()
    if freq == "quarterly":
        return F.when(day.isNotNull(), F.concat(F.year(day).cast("string"), F.lit("_Q"), F.quarter(day).cast("string")))
    if freq == "monthly":
        return F.when(day.isNotNull(), F.concat(F.year(day).cast("string"), F.lit("_M"), F.lpad(F.month(day).cast("string"), 2, "0")))
    if freq == "annual":
        return F.when(day.isNotNull(), F.year(day).cast("string"))
    raise ValueError(f"unknown filing frequency {frequency!r}; use Quarterly, Monthly or Annual")


def period_end(period: Column | str) -> Column:
    """Last day of a filing period key, whatever its frequency; null for any other text."""
    p = col_of(period)
    number = F.substring(p, 7, 2).try_cast("int")
    last_month = F.when(p.rlike("^[0-9]{4}_Q[1-4]$"), number * 3).when(p.rlike("^[0-9]{4}_M[0-9]{2}$"), number).when(p.rlike("^[0-9]{4}$"), 12)
    return F.last_day(F.make_date(F.substring(p, 1, 4).try_cast("int"), last_month, F.lit(1)))
