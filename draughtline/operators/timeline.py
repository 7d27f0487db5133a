"""Skew-aware running aggregates, group totals and as-of joins over each key's history.

A window over a key's full history is the cheapest approach, but it processes that history in a single task. Rows are
therefore counted per key first to detect hot keys. A hot key's history is split into one-hour slices that are scanned
independently, then combined using partial aggregates with one row per slice. Both paths give the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from draughtline.functions.times import time_bucket
from draughtline.operators.joins import all_not_null, filter_not_null, lookup
from draughtline.sources.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.draughtline.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
MAX_LISTED_KEYS = 2_000
SLICE_SECONDS = 3_600


@dataclass(frozen=True)
class BusyKeys:
    """Hashes of the values of ``columns`` that have too many rows for one task. ``None`` marks all keys as hot."""

    columns: tuple[str, ...] = ()
    hashes: tuple[int, ...] | None = ()

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        weight: str | None = None,
        limit: int | None = None,
    ) -> BusyKeys:
        """Detect hot keys by row count or total ``weight``. If there are too many to list, treat all keys as hot."""
        limit = limit or int(
            rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        size = F.sum(weight) if weight else F.count("*")
        key_sizes = (
            filter_not_null(rows, *columns)
            .groupBy(F.xxhash64(*columns).alias("hash"))
            .agg(size.alias("size"))
        )
        hot_keys = (
            key_sizes.where(F.col("size") > limit)
            .orderBy("hash")
            .take(MAX_LISTED_KEYS + 1)
        )
        return cls(
            tuple(columns),
            (
                tuple(row.hash for row in hot_keys)
                if len(hot_keys) <= MAX_LISTED_KEYS
                else None
            ),
        )

    def __or__(self, other: BusyKeys) -> BusyKeys:
        if self.hashes is None or other.hashes is None:
            return BusyKeys(self.columns, None)
        return BusyKeys(self.columns, tuple(sorted({*self.hashes, *other.hashes})))

    @property
    def exist(self) -> bool:
        """Whether there are any hot keys."""
        return self.hashes != ()

    def cover(self, other: BusyKeys) -> bool:
        """Return whether these hot keys are a superset of ``other``."""
        return self.hashes is None or (
            other.hashes is not None and set(other.hashes) <= set(self.hashes)
        )

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.expr(self.condition())

    def condition(self) -> str:
        """Return the hot-key predicate as a SQL expression."""
        if not self.hashes:
            return str(self.exist)
        return f"xxhash64({', '.join(self.columns)}) IN ({', '.join(map(str, self.hashes))})"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results over two row ranges can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum, which is 0 over an empty frame."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def highest(value: Column | str) -> RunningAggregate:
    """Return a running maximum. For structs whose first field is a timestamp, this selects the latest."""
    return RunningAggregate(value, F.max, F.greatest)


def lowest(value: Column | str) -> RunningAggregate:
    """Return a running minimum. For structs whose first field is a timestamp, this selects the earliest."""
    return RunningAggregate(value, F.min, F.least)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    busy: BusyKeys,
    *,
    before: Mapping[str, RunningAggregate] | None = None,
    after: Mapping[str, RunningAggregate] | None = None,
    slice_number: Column | None = None,
) -> DataFrame:
    """Add running aggregates over the rows with the same key strictly ``before`` or strictly ``after`` each row.

    ``order`` is a timestamp column followed by any tie-breakers. The timestamp and keys must be non-null, and
    ``busy`` must have been measured on a subset of the keys. To order by something other than a timestamp, pass a
    ``slice_number`` that is non-decreasing in that order.
    """
    if not set(busy.columns) <= set(keys):
        raise ValueError(
            f"busy keys were measured on {busy.columns}, which aren't all among {keys}"
        )
    before, after = before or {}, after or {}
    running_aggs = {**before, **after}

    def build_window(
        name: str, partition_cols: Sequence[str], columns: Sequence[str]
    ) -> WindowSpec:
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort and use a preceding frame.
        direction = F.desc if name in after else F.asc
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, columns))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    input_cols = rows.columns
    partition_cols = list(keys)
    carry_in = {name: F.lit(None) for name in running_aggs}
    if busy.exist:
        partition_cols.append("_slice")
        slice_id = (
            time_bucket(order[0], SLICE_SECONDS)
            if slice_number is None
            else slice_number
        )
        rows = rows.withColumn(
            "_slice", F.when(busy.holds_row(), slice_id).otherwise(0)
        )
        partial_aggs = (
            agg.aggregate(agg.value).alias(name) for name, agg in running_aggs.items()
        )
        cross_slice_aggs = (
            agg.aggregate(name)
            .over(build_window(name, keys, ["_slice"]))
            .alias(f"_carried_{name}")
            for name, agg in running_aggs.items()
        )
        slices = (
            rows.where(busy.holds_row()).groupBy(*partition_cols).agg(*partial_aggs)
        )
        rows = rows.join(
            slices.select(*partition_cols, *cross_slice_aggs), partition_cols, "left"
        )
        carry_in = {name: F.col(f"_carried_{name}") for name in running_aggs}

    result_cols = (
        agg.merge(
            agg.aggregate(agg.value).over(build_window(name, partition_cols, order)),
            carry_in[name],
        ).alias(name)
        for name, agg in running_aggs.items()
    )
    return rows.select(
        *(name for name in input_cols if name not in running_aggs), *result_cols
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], busy: BusyKeys, **aggregates: Column
) -> DataFrame:
    """Add aggregates over all rows with the same keys. Each group must fall within a single key measured by ``busy``.

    A window needs only one shuffle. Hot-key groups can be arbitrarily large, so they use a ``groupBy`` with map-side
    aggregation instead, and the totals are joined back.
    """
    window_exprs = {
        name: agg.over(Window.partitionBy(*keys)) for name, agg in aggregates.items()
    }
    if not busy.exist:
        return rows.withColumns(window_exprs)
    rows = materialize(rows, "grouped")
    hot_rows = rows.where(busy.holds_row())
    hot_totals = hot_rows.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    cold_results = rows.where(~busy.holds_row()).withColumns(window_exprs)
    return cold_results.unionByName(
        lookup(hot_rows, hot_totals, keys, nulls_match=True)
    )


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    busy: BusyKeys,
    *,
    earlier: Sequence[str] = (),
    later: Sequence[str] = (),
    keep_incomplete: bool = False,
) -> DataFrame:
    """As-of join each row to the nearest events with the same key, without generating row-event pairs.

    Both sides need the ``keys`` and ``time`` columns. Rows with a null in any of them are dropped unless
    ``keep_incomplete`` is set. Each event column in ``earlier`` is added as its maximum over the events strictly before
    the row, and each one in ``later`` as its minimum over those at or after it. These columns hold either the event
    timestamp or a struct of the timestamp, tie-breakers and any payload fields; they are null for events to ignore.
    """
    join_keys = [*keys, time]
    if keep_incomplete:
        joined = asof_join(rows, events, keys, time, busy, earlier=earlier, later=later)
        return joined.unionByName(
            rows.where(~all_not_null(*join_keys)), allowMissingColumns=True
        )

    rows = filter_not_null(rows, *join_keys)
    events = filter_not_null(events, *join_keys).select(*join_keys, *earlier, *later)
    before = {name: highest(name) for name in earlier}
    after = {name: lowest(name) for name in later}

    def match_events(
        probe_df: DataFrame, events_df: DataFrame, hot_keys: BusyKeys
    ) -> DataFrame:
        combined = probe_df.withColumn("_is_event", F.lit(False)).unionByName(
            events_df.withColumn("_is_event", F.lit(True)), allowMissingColumns=True
        )
        scanned = scan(
            combined, keys, [time, "_is_event"], hot_keys, before=before, after=after
        )
        return scanned.where(~F.col("_is_event")).drop("_is_event")

    if not busy.exist:
        return match_events(rows, events, busy)

    # Slicing can't split a single timestamp, so scan each distinct timestamp of a hot key once and join back.
    is_hot = busy.holds_row()
    hot_rows = rows.where(is_hot)
    agg_exprs = (
        agg.aggregate(name).alias(name) for name, agg in {**before, **after}.items()
    )
    hot_events = events.where(is_hot).groupBy(*join_keys).agg(*agg_exprs)
    hot_matches = match_events(hot_rows.select(*join_keys).distinct(), hot_events, busy)
    cold_results = match_events(rows.where(~is_hot), events.where(~is_hot), BusyKeys())
    return cold_results.unionByName(lookup(hot_rows, hot_matches, join_keys))


def nearest_event(
    time: str, earlier: Column, later: Column, tolerance: timedelta
) -> Column:
    """Return the closer of the two events around ``time`` if it is within ``tolerance``. Ties go to ``earlier``.

    Each event is a struct with its timestamp in the field named by ``time``, and either may be null.
    """
    gap_before = F.col(time) - earlier[time]
    gap_after = later[time] - F.col(time)
    return F.when(gap_before <= F.least(gap_after, F.lit(tolerance)), earlier).when(
        gap_after <= tolerance, later
    )
