"""UTC day arithmetic that does not depend on the session time zone.

Timestamps are instants; a "day" here is always a UTC calendar day.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a DATE column."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86_400))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def parse_run_date(text: str | None, today: dt.date | None = None) -> dt.date:
    """A ``yyyy-mm-dd`` run date, falling back to today (UTC) when missing or invalid."""
    if text and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text.strip()):
        try:
            return dt.date.fromisoformat(text.strip())
        except ValueError:
            pass
    return today or dt.datetime.now(dt.timezone.utc).date()


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of each month from ``first`` to ``last`` inclusive."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
