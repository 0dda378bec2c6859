"""Date helpers. Inputs stay ``timestamp_ntz`` so no time-zone shift applies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions._col import ColumnOrName, as_col


def calendar_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp as recorded (local business time)."""
    return F.to_date(as_col(ts))


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Midnights crossed from ``start`` to ``end``: 23:59 to 00:01 is one day."""
    return F.datediff(calendar_date(end), calendar_date(start))


def month_key(d: ColumnOrName) -> Column:
    """'yyyy-MM' text of a date or timestamp."""
    return F.date_format(as_col(d), "yyyy-MM")
