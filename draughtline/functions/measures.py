"""Aggregates and ratios shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from draughtline.sources.schemas import TOTAL_TONNES


def total_tonnes(tonnes: Column | str) -> Column:
    """Return the sum of ``tonnes``, treating nulls as 0."""
    return F.coalesce(F.sum(tonnes), F.lit(0)).cast(TOTAL_TONNES)


def exact_mean(value: Column | str) -> Column:
    """Return a decimal column's mean as a double. ``avg`` loses precision, and summing doubles is order-dependent."""
    return F.sum(value).cast("double") / F.count(value)


def coverage_ratio() -> Column:
    """Return ``count_matched / count_total`` rounded half up to four decimals, or null if the total is 0."""
    ratio = F.try_divide(
        F.col("count_matched").cast("decimal(19,0)"), F.col("count_total")
    )
    return F.round(ratio, 4).cast("decimal(5,4)")
