"""Column expressions for calendar attributes and date keys.

Every function here returns a ``Column`` built from Spark's own SQL
functions, so the expressions stay inside whole-stage code generation and
never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day serials count from this date, so that 2024-01-01 is day 45292.
SERIAL_EPOCH = _dt.date(1899, 12, 30)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """yyyymmdd integer of a date or timestamp (NULL stays NULL)."""
    d = F.to_date(_c(d))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_or_unknown(d: Column | str, unknown: int = -1) -> Column:
    """yyyymmdd integer, or the unknown-member key when the date is NULL."""
    return F.coalesce(date_key(d), F.lit(unknown).cast("int"))


def weekday_monday_first(d: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_c(d)) + 1).cast("int")


def day_serial(d: Column | str) -> Column:
    """Days since 1899-12-30, the spreadsheet day number."""
    return F.datediff(_c(d), F.lit(SERIAL_EPOCH)).cast("int")


def week_of_year_sunday(d: Column | str) -> Column:
    """Week number with weeks starting on Sunday and 1 January in week 1.

    The first week runs from 1 January to the first Saturday, so a year can
    have 54 weeks (2000-12-31 is week 54).
    """
    d = _c(d)
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))  # Sunday = 1
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def iso_week(d: Column | str) -> Column:
    """ISO 8601 week number (2021-01-01 is week 53)."""
    return F.weekofyear(_c(d)).cast("int")


def month_id(d: Column | str) -> Column:
    """year * 12 + month, a gapless month counter."""
    d = _c(d)
    return (F.year(d) * 12 + F.month(d)).cast("int")


def shift_years(ts: Column | str, years: Column | int) -> Column:
    """Move a date or timestamp by whole years, keeping month, day and time.

    29 February becomes 28 February when the target year is not a leap
    year.  ``years`` may be a column, such as a broadcast offset.
    """
    ts = _c(ts)
    n = years if isinstance(years, Column) else F.lit(years)
    return F.timestamp_add("YEAR", n, ts)


def shift_date_years(d: Column | str, years: Column | int) -> Column:
    """Date flavour of :func:`shift_years`."""
    n = years if isinstance(years, Column) else F.lit(years)
    return F.add_months(_c(d), n * 12)


def ntz(value: _dt.datetime | None) -> Column:
    """A timestamp_ntz literal that does not depend on any time zone.

    A naive Python datetime passed to ``F.lit`` is read in the Python
    process's zone and then shifted into the session's; going through its
    text keeps the wall-clock value exactly.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def literal(value) -> Column:
    """``F.lit`` that keeps naive datetimes as wall-clock timestamp_ntz."""
    if isinstance(value, _dt.datetime) and value.tzinfo is None:
        return ntz(value)
    return F.lit(value)
