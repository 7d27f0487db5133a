"""Streaming voyage tracking, from each cargo's loading report to the discharge detected in AIS data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from draughtline.functions.text import LOAD, parse_side
from draughtline.functions.times import month_label, month_labels
from draughtline.operators.joins import filter_not_null, lookup
from draughtline.operators.timeline import BusyKeys
from draughtline.settings import Settings
from draughtline.sources.schemas import ID, TIME
from draughtline.sources.scratch import materialize
from draughtline.sources.store import Draft
from draughtline.sources.tables import Tables
from draughtline.streaming.live import LiveTable, RetractableTable
from draughtline.streaming.sink import interleave, start_updates
from draughtline.voyages.calls import enrich_with_cargo_flags, is_discharge
from draughtline.voyages.catalog import filter_by_commodity
from draughtline.voyages.discharges import with_next_discharge
from draughtline.voyages.layout import VISIT_KEY

OPEN = "OPEN"
DISCHARGED = "DISCHARGED"
EXPIRED = "EXPIRED"


def _voyage_period() -> Column:
    """Return the departure month, or a separate period for open voyages, which a new call can expire at any age."""
    return F.when(F.col("status") == OPEN, OPEN).otherwise(month_label("date_depart"))


def _latest_arrival_per_ship(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("imo").agg(F.max("last_arrival").alias("last_arrival"))


TRACKED_VOYAGES = RetractableTable("tracked_voyages", _voyage_period, ("imo",))
_DISCHARGES = LiveTable("discharges", partial(month_label, "date_arrive"), key=("imo",))
_LAST_ARRIVALS = LiveTable(
    "last_arrivals", partial(F.lit, "fleet"), _latest_arrival_per_ship, ("imo",)
)


def track_voyages(
    tables: Tables,
    location: str,
    settings: Settings = Settings(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``TRACKED_VOYAGES``: the ``status`` of each reported departure with a cargo.

    A voyage is marked discharged at the ship's first discharge within the horizon. Otherwise it stays open, and expires
    once the ship has an arrival beyond the horizon. Late records can still close it or set an earlier discharge.
    """
    reports = tables.stream("agent_reports")
    calls = tables.stream("port_calls")
    load_reports = filter_by_commodity(
        reports.where(parse_side("direction") == LOAD), tables, settings.commodity
    )
    arrivals = filter_not_null(enrich_with_cargo_flags(calls, tables, settings), "imo")
    events = interleave(
        filter_not_null(load_reports, "imo", "date_depart").select(
            "imo", "date_depart"
        ),
        arrivals.select(*VISIT_KEY, is_discharge().alias("discharge")),
    )
    return start_updates(
        events, tables, location, partial(_process_batch, settings=settings), every
    )


def _process_batch(batch: DataFrame, draft: Draft, settings: Settings) -> None:
    events = materialize(batch, "events")
    departure = F.col("date_depart")
    arrival = F.col("date_arrive")
    null_arrival_columns = {
        "date_arrive": F.lit(None).cast(TIME),
        "poi_arrive": F.lit(None).cast(ID),
    }
    reported = filter_not_null(events, "date_depart").select(
        "imo", departure, F.lit(OPEN).alias("status")
    )
    departures = reported.withColumns(null_arrival_columns)
    discharges = _DISCHARGES.add(
        draft, events.where("discharge").select(*VISIT_KEY).distinct()
    )
    batch_ships = _LAST_ARRIVALS.add(
        draft, events.select("imo", arrival.alias("last_arrival"))
    )

    def filter_to_batch_ships(df: DataFrame) -> DataFrame:
        return lookup(df, batch_ships, ["imo"], "left_semi")

    # A discharged or expired voyage is read only if it is reported again or a new discharge falls within its horizon.
    voyage_parts = [
        *TRACKED_VOYAGES.parts_reached(draft, batch_ships, F.lit([OPEN])),
        *TRACKED_VOYAGES.parts_reached(
            draft, departures, month_labels(departure, departure)
        ),
        *TRACKED_VOYAGES.parts_reached(
            draft, discharges, month_labels(arrival - settings.horizon, arrival)
        ),
    ]
    discharge_parts = _DISCHARGES.parts_reached(
        draft, departures, month_labels(departure, departure + settings.horizon)
    )
    previous_arrivals = _LAST_ARRIVALS.before(
        draft, batch_ships, _LAST_ARRIVALS.parts_reached(draft, batch_ships)
    )
    existing = materialize(
        filter_to_batch_ships(TRACKED_VOYAGES.before(draft, departures, voyage_parts)),
        "voyages",
    )
    updated = _with_status(
        existing.union(departures),
        filter_to_batch_ships(
            _DISCHARGES.before(draft, discharges, discharge_parts)
        ).union(discharges),
        _latest_arrival_per_ship(
            filter_to_batch_ships(previous_arrivals).union(batch_ships)
        ),
        settings,
    )
    TRACKED_VOYAGES.revise(draft, existing, updated)


def _with_status(
    voyages: DataFrame,
    discharges: DataFrame,
    last_arrivals: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Deduplicate voyages and derive their status, using the earlier of the existing and newly matched discharge."""
    discharge = F.when(
        F.col("date_arrive").isNotNull(), F.struct("date_arrive", "poi_arrive")
    )
    deduplicated = voyages.groupBy("imo", "date_depart").agg(
        F.min(discharge).alias("known")
    )
    hot_keys = BusyKeys.measure(
        voyages.select("imo").union(discharges.select("imo")), ["imo"]
    )
    joined = lookup(
        with_next_discharge(deduplicated, discharges, hot_keys, settings),
        last_arrivals,
        ["imo"],
    )

    first_discharge = F.least("known", discharge)
    is_past_horizon = F.col("last_arrival") > F.col("date_depart") + settings.horizon
    status = (
        F.when(first_discharge.isNotNull(), DISCHARGED)
        .when(is_past_horizon, EXPIRED)
        .otherwise(OPEN)
    )
    return joined.withColumn("first", first_discharge).select(
        "imo", "date_depart", status.alias("status"), "first.*"
    )
