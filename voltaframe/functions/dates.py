"""Calendar dates of points in time, in UTC whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(time: Column | str) -> Column:
    """The day on which a timestamp lies."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def utc_month(time: Column | str) -> Column:
    """The first day of the month in which a timestamp lies."""
    return F.trunc(utc_date(time), "month").cast("date")
