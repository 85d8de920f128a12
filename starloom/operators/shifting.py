"""Moving dates between years, as when refreshing demo data, and auditing
fact dates against dimension validity.

Offsets derived from the data (the latest year of a fact, the first year of
a fact) are single aggregate values; they are computed once and applied as
literals, so the per-row work is a projection with no join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import dates as D
from starloom.functions.dates import ntz
from starloom.operators import calendars


def year_offset(fact: DataFrame, anchor: str, target_year: int) -> int:
    """target_year minus the latest year of ``anchor``."""
    latest = fact.agg(F.max(F.year(anchor))).collect()[0][0]
    if latest is None:
        raise ValueError(f"{anchor} has no values to anchor the shift")
    return target_year - int(latest)


def shift_fact_years(
    fact: DataFrame, anchor: str, date_cols: Sequence[str], target_year: int
) -> DataFrame:
    """Move every listed date by (target_year - latest anchor year) years,
    keeping month, day and time of day; 29 February folds to the 28th in a
    common year, and NULL stays NULL."""
    n = year_offset(fact, anchor, target_year)
    return fact.withColumns({c: D.shift_years(c, n) for c in date_cols})


def shift_calendar_years(fact: DataFrame, anchor: str, target_year: int) -> DataFrame:
    """Days of the fact's years plus one, shifted so the latest fact year
    becomes ``target_year``: full_date, date_key, calendar_year, weekday.

    A leap day shifted into a common year folds onto 28 February and the
    duplicate is removed, so a common year shifted into a leap year has no
    29 February.
    """
    bounds = calendars.year_bounds(fact, anchor)
    if bounds is None:
        raise ValueError(f"{anchor} has no values to anchor the shift")
    n = target_year - bounds[1]
    days = calendars.day_series(
        fact.sparkSession, _dt.date(bounds[0], 1, 1), _dt.date(bounds[1] + 1, 12, 31), "d"
    )
    shifted = days.select(D.shift_date_years("d", n).alias("full_date")).distinct()
    return shifted.select(
        "full_date",
        D.date_key("full_date").alias("date_key"),
        F.year("full_date").alias("calendar_year"),
        D.weekday_monday_first("full_date").alias("weekday"),
    )


def remap_validity_dates(
    dim: DataFrame,
    fact: DataFrame,
    anchor: str,
    date_cols: Sequence[str],
    offsets: Mapping[_dt.datetime, int],
) -> DataFrame:
    """Replace listed dates by 1 January of (first fact year + offset).

    Dates not listed, and NULL, pass through unchanged.
    """
    first = fact.agg(F.min(F.year(anchor))).collect()[0][0]
    if first is None:
        raise ValueError(f"{anchor} has no values to anchor the mapping")

    def remap(c: str):
        expr = None
        for listed, offset in offsets.items():
            target = ntz(_dt.datetime(int(first) + offset, 1, 1))
            cond = F.col(c) == ntz(listed)
            expr = F.when(cond, target) if expr is None else expr.when(cond, target)
        return F.col(c) if expr is None else expr.otherwise(F.col(c))

    return dim.withColumns({c: remap(c) for c in date_cols})


def validity_audit(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    date_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Distinct (fact date, start, end) triples over the fact joined to every
    dimension version of its key, with ``inside`` = start <= date < end
    (NULL end is open-ended).

    The fact is first reduced to its distinct (key, day) pairs, which
    removes both the row volume and any hot key before the join shuffles.
    """
    days = fact.select(F.col(key), F.to_date(date_col).alias(date_col)).distinct()
    versions = dim.select(F.col(key), start, end)
    joined = days.join(versions, key, "inner")
    day_ts = F.col(date_col).cast("timestamp_ntz")
    return (
        joined.select(date_col, start, end)
        .distinct()
        .withColumn(
            "inside",
            (F.col(start) <= day_ts) & (F.col(end).isNull() | (day_ts < F.col(end))),
        )
    )
