"""Enrich, classify and aggregate AIS port calls using vessel, location and cargo data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.draught import (
    draught_change,
    draught_changed,
    draught_drop,
    draught_decreased,
    draught_rise,
)
from draughtline.functions.times import moment
from draughtline.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    filter_not_null,
    lookup,
    prefilter_by_keys,
    with_count_upper_bound,
)
from draughtline.operators.timeline import BusyKeys
from draughtline.settings import Settings
from draughtline.sources.tables import Tables
from draughtline.voyages.layout import CALL_KEY, TRACK_COLUMN, VISIT_KEY, Layout


def tracked_calls(calls: DataFrame, tables: Tables) -> DataFrame:
    """Keep the calls of vessels with a known IMO number and add ``imo``."""
    return lookup(calls, filter_not_null(tables.vessels, "imo"), ["vessel"], "inner")


def with_ship(calls: DataFrame, tables: Tables) -> DataFrame:
    """Add ``imo`` and ``dwt``, null if unknown. The two lookups are joined first to avoid shuffling calls twice."""
    vessel_lookup = lookup(tables.vessels, tables.vessel_tonnage, ["imo"])
    return lookup(
        calls,
        broadcast_if_small(vessel_lookup, tables.vessels, tables.vessel_tonnage),
        ["vessel"],
    )


def with_city(
    rows: DataFrame, places: DataFrame, poi: str = "poi", prefix: str = ""
) -> DataFrame:
    """Add ``<prefix>country`` and ``<prefix>city`` of the place in the column ``poi``, null if unknown."""
    city_lookup = places.select("poi", "lo_country_code", "lo_city_code").toDF(
        poi, f"{prefix}country", f"{prefix}city"
    )
    return lookup(rows, city_lookup, [poi])


def with_country(rows: DataFrame, places: DataFrame, poi: str, name: str) -> DataFrame:
    """Add the country of the place in the column ``poi`` as ``name``, null if unknown."""
    return lookup(rows, places.select("poi", "lo_country_code").toDF(poi, name), [poi])


def with_route(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``origin`` and ``destination``, the countries of ``poi_depart`` and ``poi_arrive``, null if unknown."""
    return with_country(
        with_country(rows, places, "poi_depart", "origin"),
        places,
        "poi_arrive",
        "destination",
    )


def with_region(
    rows: DataFrame,
    countries: DataFrame,
    country: str = "country",
    name: str = "region",
) -> DataFrame:
    """Add the region of the column ``country`` as ``name``, null if unknown."""
    return lookup(
        rows, countries.select("un_code", "region").toDF(country, name), [country]
    )


def with_handling(rows: DataFrame, place_cargo: DataFrame, commodity: str) -> DataFrame:
    """Add ``loads`` and ``unloads`` flags for whether the place ``poi`` loads or unloads the commodity."""
    flags = F.upper("loadunl")
    handling = (
        place_cargo.where(F.col("cmdty") == commodity)
        .groupBy("poi")
        .agg(
            F.bool_or(flags.contains("L")).alias("loads"),
            F.bool_or(flags.contains("U")).alias("unloads"),
        )
    )
    return lookup(rows, handling, ["poi"]).fillna(False, ["loads", "unloads"])


def enrich_calls(tables: Tables) -> DataFrame:
    """Enrich every call with its IMO number, country and city."""
    enriched = lookup(
        lookup(tables.port_calls, tables.vessels, ["vessel"]), tables.places, ["poi"]
    )
    return enriched.select(
        "imo", "lo_country_code", "lo_city_code", *tables.port_calls.columns
    )


def enrich_with_cargo_flags(
    calls: DataFrame, tables: Tables, settings: Settings = Settings()
) -> DataFrame:
    """Add vessel attributes, cargo handling flags, ``draught_drop`` and ``draught_rise``. Flags are never null."""
    return with_cargo_flags(with_ship(calls, tables), tables.place_cargo, settings)


def with_cargo_flags(
    calls: DataFrame, place_cargo: DataFrame, settings: Settings
) -> DataFrame:
    """Add cargo handling and draught flags to calls that already have the vessel's ``dwt``."""
    flagged_calls = with_handling(calls, place_cargo, settings.commodity)
    return flagged_calls.withColumns(
        {"draught_drop": draught_drop(settings.draught), "draught_rise": draught_rise()}
    )


def is_loading() -> Column:
    """Match classified calls with a draught increase at a place that loads the commodity."""
    return F.col("loads") & F.col("draught_rise")


def is_discharge() -> Column:
    """Match classified calls with a significant draught decrease at a place that unloads the commodity."""
    return F.col("unloads") & F.col("draught_drop")


def deduplicate_calls(calls: DataFrame, *also: Column) -> DataFrame:
    """Deduplicate calls, preferring the latest departure, then the deepest draughts. ``also`` adds extra aggregates."""
    latest_row = F.max(F.struct("date_depart", "draught_depart", "draught_arrive"))
    latest_columns = (
        latest_row[name].alias(name)
        for name in ("date_depart", "draught_arrive", "draught_depart")
    )
    return calls.groupBy(*CALL_KEY).agg(*latest_columns, *also)


def get_completed_stays(calls: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest ``date_depart`` per ``key`` among calls whose departure is after their arrival."""
    completed_calls = calls.where(F.col("date_depart") > F.col("date_arrive"))
    return completed_calls.groupBy(*key).agg(F.max("date_depart").alias("date_depart"))


def draught_flag_aggregates() -> list[Column]:
    """Return aggregates for whether the draught ``rose`` or ``fell`` in any row of a visit. Both can be true."""
    return [
        F.bool_or(draught_rise()).alias("rose"),
        F.bool_or(draught_decreased()).alias("fell"),
    ]


def draught_change_aggregates() -> list[Column]:
    """Return the visit aggregates ``net_change`` (sum of draught changes) and ``unchanged`` (no-change row count)."""
    return [
        F.sum(draught_change()).alias("net_change"),
        F.count_if(~draught_changed()).alias("unchanged"),
    ]


def filter_relevant_calls(tables: Tables, settings: Settings) -> DataFrame:
    """Filter ``port_calls`` to the data that can affect a run with these settings, without shuffling the calls.

    Keep a call if its place unloads the commodity, its draught changed, it ended late enough to close an open voyage,
    or a manual link may arrive at it. Its departure is set to null unless it is that late or the draught increased.
    """
    overrides = tables.voyage_overrides
    arrival_key = ("poi", "date_arrive")
    # A manual link takes its arrival from the override or, for a discharge, from the report itself.
    overridden_reports = prefilter_by_keys(
        tables.agent_reports, overrides, "imo", "operation_date"
    )
    manual_arrivals = overrides.select(*arrival_key).union(
        overridden_reports.select(*arrival_key)
    )

    is_recent = F.col("date_depart") >= moment(settings.open_since)
    flagged_calls = with_handling(
        tables.port_calls, tables.place_cargo, settings.commodity
    )
    relevant_calls = prefilter_by_keys(
        flagged_calls,
        manual_arrivals,
        *arrival_key,
        also=F.col("unloads") | draught_changed() | is_recent,
    )
    departure = F.when(draught_rise() | is_recent, F.col("date_depart"))
    return relevant_calls.withColumn("date_depart", departure).select(
        *tables.port_calls.columns
    )


def cargo_calls(tables: Tables, settings: Settings) -> DataFrame:
    """Return the classified calls of vessels with a known IMO number, projected to the columns a run needs."""
    calls = tables.port_calls
    if not fits_broadcast(tables.vessels, tables.vessel_tonnage):
        # Prefilter so that calls of unknown vessels, which may include a hot key, aren't shuffled only to be dropped.
        calls = prefilter_by_keys(
            calls, filter_not_null(tables.vessels, "imo"), "vessel"
        )
    classified = filter_not_null(
        enrich_with_cargo_flags(calls, tables, settings), "imo"
    )
    draught_columns = ("draught_arrive", "draught_depart", "draught_drop")
    return classified.select(
        *VISIT_KEY, "date_depart", *draught_columns, "loads", "unloads"
    )


def unloading_visits(
    calls: DataFrame, tables: Tables, layout: Layout = Layout()
) -> DataFrame:
    """Aggregate ``cargo_calls`` at unloading places into visits, with their location and ``draught_change_aggregates``.

    ``drops`` counts the AIS rows of a visit that show a discharge.
    """
    drop_count = F.count_if("draught_drop").alias("drops")
    visits = layout.per_visit(
        calls.where("unloads"), drop_count, *draught_change_aggregates()
    ).drop(TRACK_COLUMN)
    return with_region(with_city(visits, tables.places), tables.countries)


def loading_calls(
    calls: DataFrame, tables: Tables, layout: Layout = Layout()
) -> DataFrame:
    """Return the distinct loadings in ``cargo_calls`` with their location. ``copies`` is each loading's row count."""
    loading_rows = calls.where(F.col("loads") & draught_rise())
    loadings = layout.per_visit(
        loading_rows, F.count("*").alias("copies"), also=["date_depart"]
    ).drop(TRACK_COLUMN)
    return with_region(with_city(loadings, tables.places), tables.countries)


def find_skewed_vessels(tables: Tables, *extra_dfs: DataFrame) -> BusyKeys:
    """Find skewed IMO numbers by row count across calls and ``extra_dfs``, such as one shared by many small craft.

    If the vessel table is too large to broadcast, exact counts are computed only for candidates that an upper-bound
    estimate can't rule out.
    """

    def detect_hot_keys(call_counts: DataFrame, vessel_filter: Column) -> BusyKeys:
        row_counts = call_counts.select("imo", "count")
        for df in extra_dfs:
            row_counts = row_counts.union(df.select("imo", F.lit(1)))
        return BusyKeys.measure(
            row_counts.where(vessel_filter), ["imo"], weight="count"
        )

    calls, vessel_filter = tables.port_calls, F.lit(True)
    if not fits_broadcast(tables.vessels):
        candidates = detect_hot_keys(
            with_count_upper_bound(tables.vessels, calls, "vessel"), vessel_filter
        )
        if not candidates.exist:
            return candidates
        vessel_filter = candidates.holds_row()
        calls = prefilter_by_keys(calls, tables.vessels.where(vessel_filter), "vessel")
    return detect_hot_keys(
        tracked_calls(calls.groupBy("vessel").count(), tables), vessel_filter
    )
