"""Date parsing and formatting as Spark expressions.

Three encodings meet in the feeds: ``dd/MM/yyyy`` text from export files, ordinal
``CYYDDD`` integers from the order system, and timestamps from the billing and
wallet databases.  The ledger carries every sale day as ``yyyyMMdd`` text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# d/m/y at the start of the text (after spaces or tabs): 1-2 digit day and month and a
# 1-4 digit year not followed by another digit; anything may follow.
LENIENT_DATE_PATTERN = r"^[ \t]*([0-9]{1,2}/[0-9]{1,2}/[0-9]{1,4})(?![0-9])"

# Exactly dd/MM/yyyy with nothing around it.
STRICT_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def lenient_day(text: Column) -> Column:
    """Parse day/month/year text the lenient way and return a ``date``.

    Out-of-range parts roll over (31/02/2019 is 3 March, day 0 is the last day of the
    previous month, month 13 is January of the next year), two-digit years are taken
    literally and trailing text is ignored.  NULL when the text does not match or
    the resulting year falls outside 1 to 9999.
    """
    # One regex run per row: the matched d/m/y ('' when none), split on '/'.
    parts = F.split(F.regexp_extract(text, LENIENT_DATE_PATTERN, 1), "/")
    d, m, y = (F.get(parts, i).try_cast("int") for i in range(3))
    # A year of at most four digits keeps make_date in its domain, and day and month
    # move the date by at most 99 months and 98 days; the result's year decides.
    day = F.date_add(F.add_months(F.make_date(y, F.lit(1), F.lit(1)), m - 1), d - 1)
    return F.when(F.year(day).between(1, 9999), day)


def lenient_date(text: Column) -> Column:
    """Lenient day/month/year text as ``yyyyMMdd`` text (see :func:`lenient_day`)."""
    return F.date_format(lenient_day(text), "yyyyMMdd")


def strict_date(text: Column) -> Column:
    """Exact ``dd/MM/yyyy`` text naming a real calendar day, as ``yyyyMMdd``; else NULL.

    A real day is one the lenient reading does not roll over, so wherever this gives
    a value the lenient reading gives the same value.
    """
    day = lenient_day(text)
    exact = text.rlike(STRICT_DATE_PATTERN) & (F.date_format(day, "dd/MM/yyyy") == text)
    return F.when(exact, F.date_format(day, "yyyyMMdd"))


def ordinal_to_date(ordinal: Column) -> Column:
    """Decode a ``CYYDDD`` integer ((year - 1900) * 1000 + day of year) into a date.

    NULL when the value is not positive, the day is 0 or past the end of its year
    (366 only in leap years), or the year lies beyond 9999.
    """
    j = ordinal.cast("long")
    year = (F.floor(j / 1000) + 1900).cast("int")
    day = (j % 1000).cast("int")
    valid_year = (j > 0) & (year <= 9999)
    first = F.when(valid_year, F.make_date(year, F.lit(1), F.lit(1)))
    year_length = F.dayofyear(F.when(valid_year, F.make_date(year, F.lit(12), F.lit(31))))
    return F.when(valid_year & (day >= 1) & (day <= year_length), F.date_add(first, day - 1))


def ordinal_to_day_text(ordinal: Column) -> Column:
    """Decode a ``CYYDDD`` integer into ``yyyyMMdd`` text."""
    return F.date_format(ordinal_to_date(ordinal), "yyyyMMdd")


def date_to_ordinal(day: Column) -> Column:
    """Encode a date as ``CYYDDD``: (year - 1900) * 1000 + day of year."""
    return ((F.year(day) - 1900) * 1000 + F.dayofyear(day)).cast("int")


def day_text(ts: Column) -> Column:
    """A timestamp's calendar day as ``dd/MM/yyyy``; the time of day is dropped."""
    return F.date_format(ts, "dd/MM/yyyy")
