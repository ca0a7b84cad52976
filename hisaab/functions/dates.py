"""Calendar expressions: lenient date parsing, April-March fiscal years,
month names and exchange-local dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hisaab.functions.text import strip_outer

# Month names in fiscal order (April first), as used by budget columns.
FY_MONTHS = ["April", "May", "June", "July", "August", "September",
             "October", "November", "December", "January", "February", "March"]

# Accepted ledger date shapes: yyyy-M-d, optionally followed by a space or T
# and H:mm:ss (hours 0-23, minutes and seconds 0-59); or M/d/yyyy.
LEDGER_DATE_SHAPE = (r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
                     r"([ T]([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
                     r"|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})$")
_US_PATTERN = "M/d/yyyy"


def parse_ledger_date(col: Column) -> Column:
    """Parse typed date text into a DATE, or null when it does not parse.

    The text is trimmed first. Time of day is checked and then dropped.
    Impossible dates (2024-02-30, month 31, hour 25) give null, as do blanks
    and nulls. The result never depends on the order of rows or on the first
    value seen.

    One regular expression checks the whole shape, time ranges included.
    ISO-like text then goes through Spark's string-to-date cast (a hand-written
    parser that validates the calendar date and ignores the checked time);
    only ``M/d/yyyy`` text needs a datetime pattern. The expression has no
    repeated costly parts, so it stays cheap where Spark evaluates it twice (a
    null-date filter pushed below the projection that computes it).
    """
    s = strip_outer(col)
    return F.when(s.rlike(LEDGER_DATE_SHAPE),
                  F.when(s.contains("/"), F.try_to_date(s, _US_PATTERN))
                  .otherwise(s.try_cast("date")))


def fiscal_year_start(date: Column) -> Column:
    """Calendar year in which the date's April-March fiscal year starts."""
    return F.year(F.add_months(date, -3))


def fiscal_year(date: Column) -> Column:
    """Label of the April-March fiscal year, e.g. ``FY 2024-25``.

    2024-03-31 gives ``FY 2023-24``; a null date gives ``Unknown``.
    """
    y = fiscal_year_start(date)
    label = F.concat(F.lit("FY "), y.cast("string"), F.lit("-"),
                     F.lpad(((y + 1) % 100).cast("string"), 2, "0"))
    return F.when(date.isNull(), F.lit("Unknown")).otherwise(label)


def month_name(date: Column) -> Column:
    """Full English month name (``April``)."""
    return F.date_format(date, "MMMM")


def local_date(instant: Column, zone: str | Column) -> Column:
    """Calendar date of a TIMESTAMP instant in a time zone.

    ``zone`` is a name such as ``America/New_York``, whose summer time counts, or an
    offset such as ``+05:30``. The session's time zone plays no part: at +05:30 a bar
    stamped 18:45 UTC belongs to the next local day.
    """
    seconds = (F.unix_micros(instant) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    zone = F.lit(zone) if isinstance(zone, str) else zone
    return F.to_date(F.convert_timezone(F.lit("UTC"), zone, utc))


def date_part(ts: Column) -> Column:
    """Date part of a zoneless (TIMESTAMP_NTZ) value."""
    return F.to_date(ts)
