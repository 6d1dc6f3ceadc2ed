"""Date spines and the midnight cut of daily states.

A daily state is taken at 00:00 UTC of the day, ``m(d)``.  An instant ``t``
is at or before ``m(d)`` exactly when ``d >= ceil_day(t)``, and strictly
before ``m(d)`` exactly when ``d > floor_day(t)``.  Converting instants to
such day bounds once per row lets the metrics work on day ranges and
equi-joins instead of theta joins against a spine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per date from ``start`` through ``end`` in a ``date_key`` column.

    The spine is generated from two literals (one row per day of the span),
    so its size depends on the span only, never on the data.
    """
    start, end = as_date(start), as_date(end)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_key")
    )


def trailing_spine(spark: SparkSession, end: dt.date | str, n: int = 7) -> DataFrame:
    """The ``n`` dates ending on ``end``."""
    end = as_date(end)
    return date_spine(spark, end - dt.timedelta(days=n - 1), end)


def midnight(day: Column) -> Column:
    """00:00 of a date as ``timestamp_ntz``."""
    return day.cast("timestamp_ntz")


def ntz_literal(value: dt.datetime) -> Column:
    """A Python time as ``timestamp_ntz``, whatever the machine's time zone.

    ``F.lit`` of a datetime means an instant in local time; text has no zone.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def floor_day(ts: Column) -> Column:
    return F.to_date(ts)


def ceil_day(ts: Column) -> Column:
    """First date whose midnight is at or after ``ts``."""
    day = F.to_date(ts)
    return F.when(midnight(day) == ts, day).otherwise(F.date_add(day, 1))
