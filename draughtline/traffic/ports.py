"""Port metrics: occupancy, stay durations, waiting times and distinct ship counts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.measures import exact_mean
from draughtline.functions.text import NEXT_PORT_PLACEHOLDERS, normalize_name
from draughtline.functions.times import (
    SECONDS_PER_HOUR,
    TICK,
    hours_between,
    month_label,
    month_start,
    seconds_between,
)
from draughtline.operators.joins import filter_not_null
from draughtline.operators.spans import merge_spans, sweep_spans
from draughtline.operators.timeline import BusyKeys
from draughtline.settings import Settings
from draughtline.sources.schemas import TIME
from draughtline.sources.tables import Tables
from draughtline.voyages.calls import (
    enrich_with_cargo_flags,
    get_completed_stays,
    is_discharge,
    is_loading,
    tracked_calls,
    with_city,
)
from draughtline.voyages.layout import CALL_KEY

# A ship's calls in the same city (e.g. anchorage, then berth) are merged into one stay if they are within this gap.
STAY_KEY = ("vessel", "country", "city")
STAY_GAP = timedelta(hours=24)

# A theta sketch of the 2^12 lowest hashes is exact up to that many ships, with a 1.6% standard error above that.
_SKETCH_BITS = 12
# Approximate quantiles have a rank error of at most 1/1000 of the row count.
_QUANTILE_ACCURACY = 1_000


def build_call_intervals(calls: DataFrame, places: DataFrame) -> DataFrame:
    """Build a stay interval for each call in a known city. A missing or invalid departure gives a zero-length interval."""
    interval_cols = {
        "stay_start": F.col("date_arrive"),
        "stay_end": F.greatest("date_arrive", "date_depart"),
    }
    return filter_not_null(with_city(calls, places), "country", "city").withColumns(
        interval_cols
    )


def merge_stays(
    intervals: DataFrame, hot_keys: BusyKeys, **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Merge call intervals, or previously computed stays, into port stays."""
    return merge_spans(
        intervals,
        STAY_KEY,
        "stay_start",
        "stay_end",
        STAY_GAP,
        hot_keys,
        **aggregations,
    )


def compute_waiting_times(tables: Tables, settings: Settings = Settings()) -> DataFrame:
    """Aggregate the time from a stay's start to its first call loading or discharging the commodity, by city and month."""
    intervals = build_call_intervals(
        enrich_with_cargo_flags(tables.port_calls, tables, settings), tables.places
    )
    with_cargo_start = intervals.withColumn(
        "cargo_start", F.when(is_loading() | is_discharge(), F.col("date_arrive"))
    )
    stays = merge_stays(
        with_cargo_start,
        BusyKeys.measure(tables.port_calls, ["vessel"]),
        cargo_start=F.min,
    )
    wait_seconds = seconds_between("stay_start", "cargo_start")
    return (
        filter_not_null(stays, "cargo_start")
        .groupBy("country", "city", month_start("stay_start").alias("stay_month"))
        .agg(
            F.count("*").alias("stays"),
            F.count_if(wait_seconds > 0).alias("waited"),
            (exact_mean(wait_seconds) / SECONDS_PER_HOUR).alias("mean_wait_hours"),
            (F.max(wait_seconds).cast("double") / SECONDS_PER_HOUR).alias(
                "max_wait_hours"
            ),
        )
    )


def compute_daily_occupancy(calls: DataFrame) -> DataFrame:
    """Compute the stay count, ship-hours and peak number of concurrent stays per place and day."""
    days = F.sequence(
        F.col("date_arrive").cast("date"), (F.col("date_depart") - TICK).cast("date")
    )
    midnight = F.col("stay_date").cast(TIME)
    clipped_bounds = {
        "start": F.greatest("date_arrive", midnight),
        "end": F.least("date_depart", midnight + timedelta(days=1)),
    }
    daily_intervals = (
        get_completed_stays(calls, CALL_KEY)
        .withColumn("stay_date", F.explode(days))
        .withColumns(clipped_bounds)
    )
    events = sweep_spans(
        daily_intervals,
        ["poi", "stay_date"],
        "start",
        "end",
        BusyKeys.measure(calls, ["poi"]),
    )
    # The total duration of the intervals equals the sum of their end times minus the sum of their start times.
    total_seconds = F.sum(
        (F.col("ends") - F.col("starts")) * seconds_between(midnight, "instant")
    )
    return events.groupBy("poi", "stay_date").agg(
        F.sum("starts").alias("stays"),
        (total_seconds.cast("double") / SECONDS_PER_HOUR).alias("ship_hours"),
        F.max("open").alias("peak"),
    )


def estimate_distinct_vessels(tables: Tables) -> DataFrame:
    """Count calls and estimate distinct ships per country and ``period`` (each month, plus an ``ALL`` rollup)."""
    calls = filter_not_null(
        with_city(tracked_calls(tables.port_calls, tables), tables.places), "country"
    )
    monthly_sketches = calls.groupBy(
        "country", month_start("date_arrive").alias("month")
    ).agg(
        F.count("*").alias("calls"),
        F.theta_sketch_agg("imo", _SKETCH_BITS).alias("sketch"),
    )
    period_sketches = monthly_sketches.withColumn(
        "period", F.explode(F.array(month_label("month"), F.lit("ALL")))
    )
    return period_sketches.groupBy("country", "period").agg(
        F.sum("calls").alias("calls"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "ships"
        ),
    )


def estimate_stay_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile call duration per place, in hours."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    hours = hours_between("date_arrive", "date_depart")
    estimates = F.percentile_approx(hours, [*quantiles.values()], _QUANTILE_ACCURACY)
    return (
        calls.where(F.col("date_depart") > F.col("date_arrive"))
        .groupBy("poi")
        .agg(
            F.count("*").alias("calls"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_frequent_lanes(reports: DataFrame, support_divisor: int = 2_000) -> DataFrame:
    """Find (port, declared next port) pairs that make up at least ``1 / support_divisor`` of the reports naming both.

    Map-side partial aggregation means that a frequent lane is shuffled as just one row per task, which makes exact
    counts about as cheap as a sketch.
    """
    port_cols = ("port", "next_port")
    normalized = reports.select(
        *(normalize_name(port_col).alias(port_col) for port_col in port_cols)
    )
    for port_col in port_cols:
        normalized = normalized.where(
            ~F.col(port_col).isin("", *NEXT_PORT_PLACEHOLDERS)
        )
    lanes = normalized.groupBy(*port_cols).agg(F.count("*").alias("reports"))
    return lanes.where(
        F.col("reports") * support_divisor >= normalized.agg(F.count("*")).scalar()
    )
