"""Exact quantiles computed without buffering a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.operators.joins import filter_not_null, lookup
from draughtline.operators.timeline import BusyKeys, scan, total
from draughtline.sources.scratch import materialize

RANGES_PER_HOT_KEY = 256


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, busy: BusyKeys, **quantiles: float
) -> DataFrame:
    """Compute the ``count``, ``mean`` and linearly interpolated named quantiles of each key's non-null values.

    Spark's ``percentile`` collects all of a group's values in one buffer. Instead, this ranks the distinct values using
    cumulative counts and selects the quantiles with a regular aggregation.
    """
    value_counts = (
        filter_not_null(rows, *keys, value)
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_equal"))
    )
    running_counts = {
        "before": {"_below": total("_equal")},
        "after": {"_above": total("_equal")},
    }
    ranked = scan(
        _with_range_buckets(value_counts, keys, value, busy),
        keys,
        [value],
        busy,
        **running_counts,
        slice_number=F.col("_range"),
    )
    count_below = F.col("_below")
    frequency = F.col("_equal")
    numeric_value = F.col(value).cast("double")
    last_rank = count_below + frequency + F.col("_above") - 1

    def value_at(rank: Column) -> Column:
        return F.max(F.when(count_below <= rank, numeric_value))

    def interpolate_quantile(fraction: float) -> Column:
        position = last_rank * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*keys).agg(
        F.sum(frequency).alias("count"),
        (F.sum(F.col(value) * frequency).cast("double") / F.sum(frequency)).alias(
            "mean"
        ),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
    )


def _with_range_buckets(
    value_counts: DataFrame, keys: Sequence[str], value: str, busy: BusyKeys
) -> DataFrame:
    """Add ``_range``, which splits each hot key's values into similarly sized buckets regardless of distribution."""
    if not busy.exist:
        return value_counts
    numeric_value = F.col(value).cast("double")
    fractions = [i / RANGES_PER_HOT_KEY for i in range(1, RANGES_PER_HOT_KEY)]
    boundaries = (
        value_counts.where(busy.holds_row())
        .groupBy(*keys)
        .agg(F.percentile_approx(numeric_value, fractions).alias("_cuts"))
    )
    # Approximate percentiles depend on task completion order, so materialize them before use.
    with_boundaries = lookup(value_counts, materialize(boundaries, "cuts"), keys)
    return with_boundaries.withColumn(
        "_range", F.size(F.filter("_cuts", lambda bound: bound < numeric_value))
    ).drop("_cuts")
