"""Coverage gaps in a run: unmatched reports, unreported shipments and places missing from the reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draughtline.functions.measures import coverage_ratio
from draughtline.functions.text import LOAD, NEXT_PORT_PLACEHOLDERS
from draughtline.functions.times import month_start
from draughtline.operators.joins import filter_not_null, lookup
from draughtline.operators.timeline import asof_join
from draughtline.plans.run import VoyageRun
from draughtline.settings import Settings
from draughtline.sources.scratch import materialize
from draughtline.sources.tables import Tables
from draughtline.voyages.calls import (
    enrich_with_cargo_flags,
    with_city,
    with_country,
    with_handling,
    with_route,
)
from draughtline.voyages.discharges import with_next_discharge
from draughtline.voyages.links import PASSAGE_COLUMNS, counterpart_poi
from draughtline.voyages.reports import get_reports_with_direction


def explain_unmatched(run: VoyageRun) -> DataFrame:
    """Return each report that has no published voyage, with the first applicable ``reason``."""
    is_load = F.col("side") == LOAD
    time = F.col("time")
    arrival = F.col("date_arrive")
    unmatched = run.outcomes.where(~F.col("published")).select(
        "rec_id",
        "side",
        "imo",
        "duplicate",
        F.when(is_load, F.col("date_depart")).otherwise(arrival).alias("time"),
    )
    prev_cols = {
        "last_call": arrival,
        "last_loading_place": F.when(F.col("loads"), arrival),
    }
    next_cols = {
        "next_call": arrival,
        "next_unloading_place": F.when(F.col("unloads"), arrival),
    }
    calls = run.tracked_calls
    events = calls.withColumns({"time": arrival, **prev_cols, **next_cols})
    with_nearest_calls = asof_join(
        unmatched,
        events,
        ["imo"],
        "time",
        run.busy,
        earlier=list(prev_cols),
        later=list(next_cols),
        keep_incomplete=True,
    )

    gap_to_any_call = F.when(is_load, F.col("next_call") - time).otherwise(
        time - F.col("last_call")
    )
    gap_to_eligible_call = F.when(
        is_load, F.col("next_unloading_place") - time
    ).otherwise(time - F.col("last_loading_place"))
    reason = (
        F.when(F.col("duplicate"), "DUPLICATE")
        .when(F.col("side").isNull(), "NO DIRECTION")
        .when(F.col("imo").isNull(), "NO IMO")
        .when(time.isNull(), "NO TIME")
        .when(F.coalesce("last_call", "next_call").isNull(), "SHIP NOT TRACKED")
        .when(gap_to_eligible_call <= run.settings.horizon, "RULES NOT MET")
        .when(gap_to_any_call <= run.settings.horizon, "NO GRAIN PLACE")
        .otherwise("NO CALL IN RANGE")
    )
    return with_nearest_calls.select("rec_id", "side", reason.alias("reason"))


def coverage_by_country(outcomes: DataFrame) -> DataFrame:
    """Roll up match coverage by reporting country and month, by country, and overall; ``scope`` gives the level."""
    scope = F.when(F.grouping("port_country") == 1, "ALL").when(
        F.grouping("operation_month") == 1, "COUNTRY"
    )
    counts = {
        "count_total": F.count("*"),
        "count_matched": F.count_if("published"),
        "count_open": F.count_if("open"),
    }
    return (
        outcomes.withColumn("operation_month", month_start("operation_date"))
        .rollup("port_country", "operation_month")
        .agg(
            scope.otherwise("MONTH").alias("scope"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .select(
            "scope",
            "port_country",
            "operation_month",
            *counts,
            coverage_ratio().alias("coverage"),
        )
    )


def summarize_diversions(run: VoyageRun) -> DataFrame:
    """Count loadings by declared and actual destination country, for those that declare exactly one country."""
    arrivals = with_country(
        filter_not_null(run.shared, "date_arrive"),
        run.tables.places,
        "poi_arrive",
        "country",
    )
    last_country = F.max_by(
        "country", F.struct("date_arrive", F.bitwise_not("poi_arrive"))
    )
    load_arrivals = filter_not_null(arrivals, "country").where(F.col("side") == LOAD)
    actual = load_arrivals.groupBy("rec_id").agg(last_country.alias("actual_country"))

    unique_country = F.when(F.min("country") == F.max("country"), F.min("country"))
    declared = (
        run.declared.where(F.col("side") == LOAD)
        .groupBy("rec_id")
        .agg(unique_country.alias("declared_country"))
    )
    pairs = filter_not_null(declared, "declared_country").join(actual, "rec_id")
    pair_counts = pairs.groupBy("declared_country", "actual_country").agg(
        F.count("*").alias("reports")
    )
    return pair_counts.withColumns(
        {
            "diverted": F.col("declared_country") != F.col("actual_country"),
            "share": F.col("reports")
            / F.sum("reports").over(Window.partitionBy("declared_country")),
        }
    )


def find_unreported_loadings(run: VoyageRun) -> DataFrame:
    """Return AIS loadings that no published voyage covers, each with the ship's next discharge, if any."""
    departure_key = ["imo", "date_depart", "poi_depart"]
    published_departures = run.shared.select(*departure_key)
    ais_departures = (
        filter_not_null(run.loading_calls, "date_depart")
        .withColumnRenamed("poi", "poi_depart")
        .select(*departure_key)
    )
    unreported = ais_departures.distinct().join(
        published_departures.distinct(), departure_key, "left_anti"
    )
    discharges = run.unloading_visits.where(F.col("drops") > 0)
    shipments = with_next_discharge(unreported, discharges, run.busy, run.settings)
    return with_route(shipments, run.tables.places).select(
        "imo", *PASSAGE_COLUMNS, "origin", "destination"
    )


def find_unlisted_places(tables: Tables, settings: Settings = Settings()) -> DataFrame:
    """Return reported (place, side) pairs that the place directory doesn't allow, with supporting AIS call counts."""
    is_load = F.col("side") == LOAD
    reports = filter_not_null(
        get_reports_with_direction(tables, settings.commodity), "side", "poi"
    )
    is_allowed = F.when(is_load, F.col("loads")).otherwise(F.col("unloads"))
    unlisted = (
        with_handling(reports, tables.place_cargo, settings.commodity)
        .where(~is_allowed)
        .groupBy("poi", "side")
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("imo").alias("ships"),
            F.max("operation_date").alias("last_operation"),
        )
    )
    draught_change_counts = (
        enrich_with_cargo_flags(tables.port_calls, tables, settings)
        .groupBy("poi")
        .agg(
            F.count_if("draught_rise").alias("rises"),
            F.count_if("draught_drop").alias("drops"),
        )
    )
    supporting_calls = F.coalesce(
        F.when(is_load, F.col("rises")).otherwise(F.col("drops")), F.lit(0)
    )
    return unlisted.join(draught_change_counts, "poi", "left").select(
        *unlisted.columns, supporting_calls.alias("supporting_calls")
    )


def infer_aliases(run: VoyageRun, min_support: int = 3) -> DataFrame:
    """Infer a city for each declared name without an alias, by majority vote over its voyages' counterpart ports.

    ``voyages`` counts the distinct ship departures and arrivals that declare the name and have a known counterpart
    city, ignoring duplicate reports. ``agreeing`` counts those with the most frequent city. That city is returned only
    if ``agreeing`` is at least ``min_support`` and more than half of ``voyages``. Unlike fuzzy string matching, this
    also resolves codes and clauses.
    """
    name_col = "declared_name"
    agreeing = F.col("agreeing")
    event_time = F.when(F.col("side") == LOAD, F.col("date_depart")).otherwise(
        F.col("date_arrive")
    )
    counterparts = run.shared.select(
        "rec_id",
        counterpart_poi().alias("poi"),
        F.struct("imo", event_time.alias("time")).alias("voyage"),
    )
    counterpart_cities = filter_not_null(
        with_city(counterparts, run.tables.places), "country", "city"
    )
    declared_names = run.briefs.select("rec_id", name_col).where(
        ~F.col(name_col).isin("", *NEXT_PORT_PLACEHOLDERS)
    )
    unmapped = lookup(
        declared_names,
        run.tables.port_aliases.select(F.col("name").alias(name_col)),
        [name_col],
        "left_anti",
    )
    observations = materialize(
        counterpart_cities.join(unmapped, "rec_id").drop("rec_id", "poi").distinct(),
        "sightings",
    )

    city_counts = observations.groupBy(name_col, "country", "city").agg(
        F.count("*").alias("agreeing")
    )
    most_frequent = F.min_by(
        F.struct("country", "city", agreeing), F.struct(-agreeing, "country", "city")
    )
    top_cities = (
        city_counts.groupBy(name_col)
        .agg(most_frequent.alias("best"))
        .select(name_col, "best.*")
    )
    totals = observations.groupBy(name_col).agg(
        F.count_distinct("voyage").alias("voyages")
    )
    candidates = (
        unmapped.select(name_col)
        .distinct()
        .join(top_cities.join(totals, name_col), name_col, "left")
        .fillna(0)
    )
    is_supported = (agreeing >= min_support) & (2 * agreeing > F.col("voyages"))
    place_cols = (
        F.when(is_supported, F.col(field)).alias(field) for field in ("country", "city")
    )
    return candidates.select(name_col, *place_cols, agreeing, "voyages")
