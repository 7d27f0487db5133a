"""Arithmetic on clock times (``timestamp_ntz``). None of it depends on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp resolution. Adding it turns an exclusive lower bound into an inclusive one.
TICK = timedelta(microseconds=1)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1)


def moment(time: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal, so that sums don't depend on row order."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def month_start(time: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(_to_column(time).cast("date"), "month")


def month_label(time: Column | str) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    return F.regexp_replace(_to_column(time).cast("date").cast("string"), "-..$", "")


def month_labels(start: Column, end: Column) -> Column:
    """Return an array with the ``month_label`` of every month from ``start`` to ``end``, inclusive."""
    months = F.sequence(
        month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH")
    )
    return F.transform(months, lambda month: month_label(month))


def time_bucket(time: Column | str, bucket_seconds: Column | int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``. The index is non-decreasing over time."""
    return F.floor((_to_column(time) - moment(_EPOCH)).cast("long") / bucket_seconds)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
