"""Column-level building blocks: date keys, calendar attributes, safe conversions."""

from starloom.functions import dates
from starloom.functions.dates import date_key, date_key_or_unknown

__all__ = ["dates", "date_key", "date_key_or_unknown"]
