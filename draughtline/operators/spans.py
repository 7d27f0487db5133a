"""Sweep-line counting and merging of time spans, without pairwise comparisons."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.operators.timeline import BusyKeys, highest, scan, total


def sweep_spans(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, busy: BusyKeys
) -> DataFrame:
    """Return one row per key and ``instant`` at which a span starts or ends. Spans are half-open: [start, end).

    ``starts`` and ``ends`` count the spans that start and end at the instant, and ``open`` counts all spans that
    contain it. ``previous_starts`` is the value of ``starts`` at the key's previous instant.
    """
    endpoints = F.array(
        F.struct(
            F.col(start).alias("instant"),
            F.lit(1).alias("starts"),
            F.lit(0).alias("ends"),
        ),
        F.struct(
            F.col(end).alias("instant"),
            F.lit(0).alias("starts"),
            F.lit(1).alias("ends"),
        ),
    )
    endpoint_counts = (
        spans.select(*keys, F.inline(endpoints))
        .groupBy(*keys, "instant")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
    net_change = F.col("starts") - F.col("ends")
    running_aggs = {
        "open_before": total(net_change),
        "previous": highest(F.struct("instant", "starts")),
    }
    return scan(endpoint_counts, keys, ["instant"], busy, before=running_aggs).select(
        *endpoint_counts.columns,
        (F.col("open_before") + net_change).alias("open"),
        F.col("previous.starts").alias("previous_starts"),
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: timedelta,
    busy: BusyKeys,
    **measures: Callable[[str], Column],
) -> DataFrame:
    """Transitively merge each key's spans that overlap or are at most ``max_gap`` apart.

    ``measures`` maps additional columns to their aggregate functions, such as ``F.sum`` or ``F.min``. The result has
    the same structure as the input, so it can be merged again with new spans.
    """
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in {end: F.max, **measures}.items()
    ]
    deduplicated = spans.groupBy(*keys, start).agg(*agg_exprs)
    with_max_end = scan(
        deduplicated, keys, [start], busy, before={"_reach": highest(end)}
    )
    group_start = F.when(
        F.col("_reach").isNull() | (F.col(start) > F.col("_reach") + max_gap),
        F.col(start),
    )
    with_group_start = scan(
        with_max_end, keys, [start], busy, before={"_opened": highest(group_start)}
    )
    return with_group_start.groupBy(
        *keys, F.coalesce(group_start, "_opened").alias(start)
    ).agg(*agg_exprs)
