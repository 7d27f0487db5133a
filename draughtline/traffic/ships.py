"""Derive sea legs and shuttle routes from each vessel's port calls."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.functions.measures import exact_mean
from draughtline.functions.times import SECONDS_PER_DAY, hours_between, seconds_between
from draughtline.operators.joins import filter_not_null
from draughtline.operators.timeline import BusyKeys, highest, lowest, scan, total
from draughtline.sources.tables import Tables
from draughtline.voyages.calls import (
    find_skewed_vessels,
    draught_flag_aggregates,
    tracked_calls,
    with_city,
)
from draughtline.voyages.layout import VISIT_KEY, Layout

LOADED, DISCHARGED = "LOADED", "DISCHARGED"

_TRACK_SORT_COLUMNS = ("date_arrive", "poi")


def build_sea_legs(tables: Tables) -> DataFrame:
    """Build one row per pair of consecutive vessel visits, with the last cargo operation before departure."""
    return build_legs_from_visits(
        aggregate_visits(tracked_calls(tables.port_calls, tables)),
        find_skewed_vessels(tables),
    ).drop("stay_start")


def aggregate_visits(calls: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Aggregate calls of known vessels into visits, with the latest departure and ``draught_flag_aggregates``."""
    return layout.per_visit(
        calls, F.max("date_depart").alias("date_depart"), *draught_flag_aggregates()
    )


def build_legs_from_visits(
    visits: DataFrame, hot_keys: BusyKeys, vessel_key: Sequence[str] = ("imo",)
) -> DataFrame:
    """Build legs per ``vessel_key`` from ``aggregate_visits`` output. ``stay_start`` is the previous arrival time."""
    operation = F.when(
        F.col("fell") | F.col("rose"), F.struct(*_TRACK_SORT_COLUMNS, "fell")
    )
    running_aggregates = {
        "leg_no": total(F.lit(1)),
        "previous": highest(F.struct(*_TRACK_SORT_COLUMNS, "date_depart")),
        "operation": highest(operation),
    }
    arrivals = scan(
        visits, vessel_key, _TRACK_SORT_COLUMNS, hot_keys, before=running_aggregates
    )
    return arrivals.where(F.col("leg_no") > 0).select(
        *vessel_key,
        "leg_no",
        F.col("previous.date_arrive").alias("stay_start"),
        "previous.date_depart",
        F.col("previous.poi").alias("poi_depart"),
        "date_arrive",
        F.col("poi").alias("poi_arrive"),
        hours_between("previous.date_depart", "date_arrive").alias("sea_hours"),
        F.when(F.col("operation.fell"), DISCHARGED)
        .when(~F.col("operation.fell"), LOADED)
        .alias("last_operation"),
    )


def find_shuttles(
    tables: Tables,
    max_trip_duration: timedelta = timedelta(days=10),
    min_trips: int = 4,
) -> DataFrame:
    """Find each combination of vessel, home city and far city with at least ``min_trips`` short, direct round trips."""
    hot_keys = find_skewed_vessels(tables)
    calls = with_city(
        tracked_calls(tables.port_calls, tables).select(*VISIT_KEY).distinct(),
        tables.places,
    )
    city_key = F.col("town")
    city_calls = filter_not_null(calls, "country", "city").select(
        *VISIT_KEY, F.struct("country", "city").alias("town")
    )
    call_struct = F.struct(*_TRACK_SORT_COLUMNS, city_key)

    # Collapse consecutive calls in the same city into one visit, keeping the first call.
    with_previous = scan(
        city_calls,
        ["imo"],
        _TRACK_SORT_COLUMNS,
        hot_keys,
        before={"last_call": highest(call_struct)},
    )
    visits = with_previous.where(~city_key.eqNullSafe(F.col("last_call.town"))).drop(
        "last_call"
    )
    with_adjacent = scan(
        visits,
        ["imo"],
        _TRACK_SORT_COLUMNS,
        hot_keys,
        before={"out": highest(call_struct)},
        after={"back": lowest(call_struct)},
    )

    trip_start = F.col("out.date_arrive")
    trip_end = F.col("back.date_arrive")
    round_trips = with_adjacent.where(
        (F.col("out.town") == F.col("back.town"))
        & (trip_end <= trip_start + max_trip_duration)
    )
    route_stats = round_trips.groupBy(
        "imo", F.col("out.town").alias("home"), city_key
    ).agg(
        F.count("*").alias("trips"),
        (exact_mean(seconds_between(trip_start, trip_end)) / SECONDS_PER_DAY).alias(
            "days"
        ),
    )
    frequent_routes = route_stats.where(F.col("trips") >= min_trips).select(
        "imo", "home.*", "town.*", "trips", "days"
    )
    return frequent_routes.toDF(
        "imo",
        "home_country",
        "home_city",
        "far_country",
        "far_city",
        "round_trips",
        "mean_days",
    )
