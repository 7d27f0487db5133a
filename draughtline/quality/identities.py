"""Resolve reports to vessels and port calls, and detect IMO numbers shared by multiple vessels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.functions.text import normalize_name
from draughtline.functions.times import hours_between, time_bucket
from draughtline.operators.graphs import connected_components
from draughtline.operators.joins import cluster_key, filter_not_null, lookup
from draughtline.operators.spans import sweep_spans
from draughtline.operators.timeline import nearest_event, asof_join
from draughtline.plans.run import VoyageRun
from draughtline.sources.scratch import materialize
from draughtline.sources.tables import Tables
from draughtline.voyages.calls import (
    find_skewed_vessels,
    get_completed_stays,
    tracked_calls,
    with_country,
)
from draughtline.voyages.layout import VISIT_KEY
from draughtline.voyages.reports import reported_arrival

# The "motor vessel" prefix that agents add to vessel names.
_NAME_PREFIX_PATTERN = "^(MV|M/V) "


def find_overlapping_stays(tables: Tables) -> DataFrame:
    """Find IMO numbers with overlapping stays, with the overlap count, peak concurrency and time of the first peak."""
    stays = get_completed_stays(tracked_calls(tables.port_calls, tables), VISIT_KEY)
    sweep_events = sweep_spans(
        stays, ["imo"], "date_arrive", "date_depart", find_skewed_vessels(tables)
    )
    # A stay has no overlap if it was the only one to start at the event before its end, and no other stay was open.
    ends_isolated_stay = (
        (F.col("ends") == 1)
        & (F.col("previous_starts") == 1)
        & (F.col("open") == F.col("starts"))
    )
    vessel_stats = sweep_events.groupBy("imo").agg(
        F.sum("starts").alias("stays"),
        (F.sum("starts") - F.count_if(ends_isolated_stay)).alias("overlapping"),
        F.max("open").alias("peak"),
        F.min_by("instant", F.struct(-F.col("open"), "instant")).alias("peak_at"),
    )
    return vessel_stats.where(F.col("peak") > 1)


def find_nearest_calls(
    reports: DataFrame,
    tables: Tables,
    tolerance: timedelta = timedelta(hours=72),
    run: VoyageRun | None = None,
) -> DataFrame:
    """For each numbered report with no exact call match, find its vessel's nearest call in the same country, if any.

    If the reports' ``run`` is given, its calls are searched in their existing partitioning, and a ``call_depart``
    column is added with the latest departure among the call's rows.
    """
    calls = run.tracked_calls if run else tracked_calls(tables.port_calls, tables)
    visits = calls.select(*VISIT_KEY).distinct()
    unmatched = lookup(reports, visits, VISIT_KEY, "left_anti")
    store = run.store if run else materialize
    unmatched = store(
        unmatched.select(
            "rec_id", "imo", "port_country", reported_arrival().alias("time")
        ),
        "loose",
    )
    if run:
        candidates = store(
            _find_candidate_visits(calls, unmatched, tables.places, tolerance),
            "in-reach",
        )
    else:
        candidates = with_country(visits, tables.places, "poi", "port_country")

    # The backward search takes the maximum, so invert the bits of poi to break ties by the lowest poi.
    events = candidates.withColumnRenamed("date_arrive", "time").withColumns(
        {
            "last": F.struct("time", F.bitwise_not("poi").alias("poi")),
            "next": F.struct("time", "poi"),
        }
    )
    hot_keys = run.busy if run else find_skewed_vessels(tables, unmatched)
    joined = asof_join(
        unmatched,
        events,
        ["imo", "port_country"],
        "time",
        hot_keys,
        earlier=["last"],
        later=["next"],
        keep_incomplete=True,
    )
    call = nearest_event(
        "time",
        F.col("last").withField("poi", F.bitwise_not("last.poi")),
        F.col("next"),
        tolerance,
    )
    match_cols = {
        "call_poi": call["poi"],
        "call_arrive": call["time"],
        "offset_hours": hours_between("time", call["time"]),
    }
    nearest = joined.withColumns(match_cols)
    columns = [*cluster_key("rec_id"), *match_cols]
    if not run:
        return nearest.select(*columns)
    departures = candidates.selectExpr(
        "imo", "poi AS call_poi", "date_arrive AS call_arrive", "call_depart"
    )
    return lookup(nearest, departures, ["imo", "call_poi", "call_arrive"]).select(
        *columns, "call_depart"
    )


def _find_candidate_visits(
    calls: DataFrame, reports: DataFrame, places: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Find visits that may be within ``tolerance`` of the ``time`` of a report for the same vessel and country.

    Each visit includes its latest departure.
    """
    join_keys = ["imo", "port_country"]
    time = F.col("time")
    bucket_seconds = max(int(tolerance.total_seconds()), 1)
    periods = F.sequence(
        time_bucket(time - tolerance, bucket_seconds),
        time_bucket(time + tolerance, bucket_seconds),
    )
    report_periods = reports.select(
        *join_keys, F.explode(periods).alias("period")
    ).distinct()
    binned_calls = calls.withColumn(
        "period", time_bucket("date_arrive", bucket_seconds)
    )
    candidates = lookup(
        with_country(binned_calls, places, "poi", "port_country"),
        report_periods,
        [*join_keys, "period"],
        "left_semi",
    )
    return candidates.groupBy(*VISIT_KEY, "port_country").agg(
        F.max("date_depart").alias("call_depart")
    )


def recover_ship_numbers(reports: DataFrame, tables: Tables) -> DataFrame:
    """For each numbered report without a known IMO number, infer it from the vessel name or the agents' vessel ID."""
    known_imos = tables.vessels.select("imo")
    pair_counts = lookup(
        tables.agent_reports.groupBy("vessel_id", "imo").count(),
        known_imos,
        ["imo"],
        "left_semi",
    )
    most_common_imos = pair_counts.groupBy("vessel_id").agg(
        F.min_by("imo", F.struct(-F.col("count"), "imo")).alias("by_id")
    )

    unmatched = lookup(reports, known_imos, ["imo"], "left_anti").withColumnRenamed(
        "imo", "reported_imo"
    )
    normalized = unmatched.withColumn(
        "vessel", F.regexp_replace(normalize_name("vessel"), _NAME_PREFIX_PATTERN, "")
    )
    name_matches = lookup(
        normalized, tables.vessels.withColumnRenamed("imo", "by_name"), ["vessel"]
    )
    found_by = F.when(F.col("by_name").isNotNull(), "NAME").when(
        F.col("by_id").isNotNull(), "VESSEL_ID"
    )
    return lookup(name_matches, most_common_imos, ["vessel_id"]).select(
        "rec_id",
        "reported_imo",
        F.coalesce("by_name", "by_id").alias("imo"),
        found_by.alias("found_by"),
    )


def group_ship_identities(reports: DataFrame) -> DataFrame:
    """Group IMO numbers into connected components linked by shared vessel names or agents' vessel IDs."""
    by_identity = filter_not_null(reports, "imo").groupBy(
        "imo", "vessel_id", normalize_name("vessel").alias("name")
    )
    identity_counts = materialize(
        by_identity.agg(F.count("*").alias("reports")), "usages"
    )

    # Link each IMO number to the lowest one with the same identifier, which connects them without generating all pairs.
    identifiers = F.array(F.col("vessel_id").cast("string"), F.col("name"))
    exploded = identity_counts.select(
        "imo", F.posexplode(identifiers).alias("kind", "mark")
    ).where(F.col("mark") != "")
    min_imos = exploded.groupBy("kind", "mark").agg(F.min("imo").alias("target"))
    components = connected_components(
        lookup(exploded, min_imos, ["kind", "mark"]).withColumnRenamed("imo", "source")
    )

    report_counts = identity_counts.groupBy("imo").agg(
        F.sum("reports").alias("reports")
    )
    members = report_counts.join(
        components.toDF("imo", "component"), "imo", "left"
    ).select("imo", "reports", F.coalesce("component", "imo").alias("group_id"))
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.min_by("imo", F.struct(-F.col("reports"), "imo")).alias("main_imo"),
    )
    return lookup(members, group_stats, ["group_id"])
