"""Tables maintained from the AIS stream: deduplicated port calls, daily counts and port stays."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from draughtline.functions.text import UNKNOWN
from draughtline.functions.times import month_label, month_labels
from draughtline.operators.joins import lookup
from draughtline.operators.timeline import BusyKeys
from draughtline.settings import Settings
from draughtline.sources.scratch import materialize
from draughtline.sources.store import Draft
from draughtline.sources.tables import Tables
from draughtline.streaming.live import LiveTable, RetractableTable
from draughtline.streaming.sink import start_updates
from draughtline.traffic.ports import (
    STAY_GAP,
    STAY_KEY,
    build_call_intervals,
    merge_stays,
)
from draughtline.voyages.calls import (
    deduplicate_calls,
    enrich_with_cargo_flags,
    is_discharge,
    is_loading,
    with_city,
)
from draughtline.voyages.layout import CALL_KEY

_COUNT_COLUMNS = ("calls", "loadings", "discharges")
_arrival_month = partial(month_label, "date_arrive")

# Long stays are partitioned separately, so a call only needs the monthly partitions of stays that end soon after it.
_SHORT_STAY, _LONG = timedelta(days=31), "long"


def _stay_period() -> Column:
    return F.when(
        F.col("stay_end") > F.col("stay_start") + _SHORT_STAY, _LONG
    ).otherwise(month_label("stay_end"))


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    return calls.groupBy(*CALL_KEY, "country").agg(
        *(F.max(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("arrival_date", "country").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return totals.where(F.greatest(*_COUNT_COLUMNS) > 0)


BEST_CALLS = LiveTable(
    "best_calls",
    _arrival_month,
    lambda df: deduplicate_calls(df, F.expr("sum(versions) versions")),
)
DAILY_CALLS = LiveTable(
    "daily_calls", partial(month_label, "arrival_date"), _sum_daily_counts
)
PORT_STAYS = RetractableTable("port_stays", _stay_period, STAY_KEY)
_COUNTED_CALLS = LiveTable(
    "counted_calls", _arrival_month, _deduplicate_calls, ("vessel", "poi")
)
_SEEN_CALLS = LiveTable("seen_calls", _arrival_month, key=("vessel", "poi"))


def keep_best_calls(
    tables: Tables, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``BEST_CALLS``: the most complete version of each call and the number of ``versions`` received."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        BEST_CALLS.add(draft, batch)

    return start_updates(
        tables.stream("port_calls").withColumn("versions", F.lit(1)),
        tables,
        location,
        process_batch,
        every,
    )


def count_daily_calls(
    tables: Tables,
    location: str,
    settings: Settings = Settings(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``DAILY_CALLS``: arrivals, loadings and discharges per day and country.

    Each call is counted once, even if it has multiple records. Its contribution to the counts is stored as state, so
    that each batch applies only the delta.
    """
    flagged_calls = with_city(
        enrich_with_cargo_flags(tables.stream("port_calls"), tables, settings),
        tables.places,
    ).select(
        *CALL_KEY,
        F.coalesce("country", F.lit(UNKNOWN)).alias("country"),
        F.lit(1).alias("calls"),
        is_loading().cast("int").alias("loadings"),
        is_discharge().cast("int").alias("discharges"),
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        incoming = _COUNTED_CALLS.add(draft, batch)
        existing = _COUNTED_CALLS.before(
            draft, incoming, _COUNTED_CALLS.parts_reached(draft, incoming)
        )
        already_counted = existing.join(incoming, list(CALL_KEY), "left_semi")
        retractions = already_counted.withColumns(
            {name: -F.col(name) for name in _COUNT_COLUMNS}
        )
        deltas = _deduplicate_calls(already_counted.union(incoming)).union(retractions)
        DAILY_CALLS.add(
            draft, deltas.withColumn("arrival_date", F.col("date_arrive").cast("date"))
        )

    return start_updates(flagged_calls, tables, location, process_batch, every)


def merge_port_stays(
    tables: Tables, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``PORT_STAYS`` by sessionizing each ship's anchorage and berth calls in the same city into stays."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        intervals = batch.groupBy(*STAY_KEY, "poi", "date_arrive", "stay_start").agg(
            F.max("stay_end").alias("stay_end")
        )
        intervals = materialize(intervals, "spans")
        seen_calls = _SEEN_CALLS.before(
            draft, intervals, _SEEN_CALLS.parts_reached(draft, intervals)
        )
        new_calls = _SEEN_CALLS.add(
            draft, intervals.join(seen_calls, list(CALL_KEY), "left_anti")
        )

        # Any row can extend a stay, but only a new call increments its call count.
        weighted = intervals.withColumn("calls", F.lit(0)).unionByName(
            new_calls.withColumn("calls", F.lit(1))
        )
        incoming = weighted.select(*STAY_KEY, "stay_start", "stay_end", "calls")
        affected_stays = _find_affected_stays(draft, incoming)
        combined = affected_stays.union(incoming)
        PORT_STAYS.revise(
            draft,
            affected_stays,
            merge_stays(combined, BusyKeys.measure(combined, STAY_KEY), calls=F.sum),
        )

    return start_updates(
        build_call_intervals(tables.stream("port_calls"), tables.places),
        tables,
        location,
        process_batch,
        every,
    )


def _find_affected_stays(draft: Draft, intervals: DataFrame) -> DataFrame:
    """Return existing stays that the intervals may extend or merge, matched by ship, city and time range."""
    if not draft.base.parts(PORT_STAYS.name):
        return intervals.limit(0)
    start = F.col("stay_start") - STAY_GAP
    end = F.col("stay_end") + STAY_GAP
    periods = F.array_append(month_labels(start, end + _SHORT_STAY), _LONG)
    existing = PORT_STAYS.before(
        draft, intervals, PORT_STAYS.parts_reached(draft, intervals, periods)
    )
    time_bounds = intervals.groupBy(*STAY_KEY).agg(
        F.min(start).alias("earliest"), F.max(end).alias("latest")
    )
    overlapping = lookup(existing, time_bounds, STAY_KEY, "inner").where(
        "stay_end >= earliest AND stay_start <= latest"
    )
    return materialize(overlapping.select(*intervals.columns), "reached")
