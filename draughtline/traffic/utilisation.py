"""Monthly vessel utilisation: hours spent in port, laden and in ballast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.draught import size_class
from draughtline.functions.times import (
    SECONDS_PER_HOUR,
    TICK,
    month_start,
    seconds_between,
)
from draughtline.operators.joins import filter_not_null, lookup
from draughtline.operators.timeline import BusyKeys
from draughtline.sources.schemas import TIME
from draughtline.traffic.ships import (
    DISCHARGED,
    LOADED,
    aggregate_visits,
    build_legs_from_visits,
)
from draughtline.voyages.history import CallHistory
from draughtline.voyages.layout import TRACK_COLUMN


def compute_fleet_utilisation(history: CallHistory, tonnage: DataFrame) -> DataFrame:
    """Run ``compute_monthly_hours`` for every vessel and add its size class.

    Only skewed vessels are shuffled. Any other vessel's stored calls are read and aggregated within a single task.
    """
    visits = aggregate_visits(filter_not_null(history.rows, "imo"), history.layout)
    hot_keys = history.busy
    vessel_key = [name for name in ("imo", TRACK_COLUMN) if name in visits.columns]
    monthly_hours = compute_monthly_hours(
        build_legs_from_visits(
            visits.where(~hot_keys.holds_row()), BusyKeys(), vessel_key
        ),
        vessel_key,
    ).drop(TRACK_COLUMN)
    if hot_keys.exist:
        monthly_hours = monthly_hours.union(
            compute_monthly_hours(
                build_legs_from_visits(visits.where(hot_keys.holds_row()), hot_keys)
            )
        )
    hour_columns = monthly_hours.drop("imo", "activity_month").columns
    return lookup(monthly_hours, tonnage, ["imo"]).select(
        "imo", "activity_month", size_class().alias("size_class"), *hour_columns
    )


def compute_monthly_hours(
    legs: DataFrame, vessel_key: Sequence[str] = ("imo",)
) -> DataFrame:
    """Compute each vessel's monthly port, laden, ballast and unknown hours between its first and last arrival.

    Time before a leg's departure counts as port time. The rest is laden after a loading, ballast after a discharge,
    and unknown before either. Without a valid departure, port and sea time can't be split, so the whole leg is unknown.
    """
    stay_start = F.col("stay_start")
    departure = F.col("date_depart")
    arrival = F.col("date_arrive")
    has_valid_departure = departure >= stay_start
    operation = F.col("last_operation")
    sea_start = F.when(has_valid_departure, F.least(departure, arrival)).otherwise(
        stay_start
    )
    load_status = F.when(has_valid_departure & (operation == LOADED), "laden").when(
        has_valid_departure & (operation == DISCHARGED), "ballast"
    )
    spanned_months = F.sequence(
        month_start(stay_start), month_start(arrival - TICK), F.expr("INTERVAL 1 MONTH")
    )
    classified_legs = legs.where(stay_start < arrival).withColumns(
        {"sailed": sea_start, "at_sea": load_status.otherwise("unknown")}
    )

    def overlap_seconds(start: Column, end: Column) -> Column:
        """Return the overlap between an interval and the row's month, in seconds."""
        period_start = F.col("activity_month").cast(TIME)
        period_end = F.add_months("activity_month", 1).cast(TIME)
        return F.greatest(
            seconds_between(F.greatest(start, period_start), F.least(end, period_end)),
            F.lit(0),
        )

    seconds_by_status = {"port": overlap_seconds(stay_start, F.col("sailed"))}
    for status in ("laden", "ballast", "unknown"):
        seconds_by_status[status] = F.when(
            F.col("at_sea") == status, overlap_seconds(F.col("sailed"), arrival)
        ).otherwise(0)
    hour_aggregates = (
        (F.sum(seconds).cast("double") / SECONDS_PER_HOUR).alias(f"{status}_hours")
        for status, seconds in seconds_by_status.items()
    )
    return (
        classified_legs.withColumn("activity_month", F.explode(spanned_months))
        .groupBy(*vessel_key, "activity_month")
        .agg(*hour_aggregates)
    )
