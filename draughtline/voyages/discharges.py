"""Match loadings to the subsequent calls where the cargo was discharged."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draughtline.functions.text import LOAD
from draughtline.functions.times import TICK
from draughtline.operators.joins import (
    cluster_key,
    filter_not_null,
    lookup,
    overlap_join,
)
from draughtline.operators.timeline import BusyKeys, with_group_totals, asof_join
from draughtline.settings import Settings
from draughtline.voyages.calls import draught_change_aggregates
from draughtline.voyages.layout import TRACK_COLUMN, Layout
from draughtline.voyages.links import INTERMEDIATE_NOTE, LINK_COLUMNS, union_links
from draughtline.voyages.rules import (
    DISCHARGE_RULES,
    MULTI_CALL_BIN_SIZES,
    VESSEL_AREA_KEY,
    MatchLevel,
    MatchRule,
    explode_by_area,
    by_searched_area,
    build_rule_anchors,
)

# The time to first arrival ranges from minutes (for an IMO number shared by many craft) to months.
_PASSAGE_BIN_SIZES = (timedelta(minutes=20), timedelta(hours=12), timedelta(days=20))


def discharge_anchors(
    declared: DataFrame,
    visits: DataFrame,
    busy: BusyKeys,
    settings: Settings,
    rules: Sequence[MatchRule] = DISCHARGE_RULES,
) -> DataFrame:
    """Link each loading report to the earliest matching call per rule, breaking ties by the lowest ``poi``.

    ``declared`` holds reports with their resolved ports, and ``visits`` is the result of ``unloading_visits``.
    """
    departure = F.col("date_depart")
    loading_reports = declared.where(F.col("side") == LOAD).select(
        "rec_id",
        "imo",
        "date_depart",
        F.col("poi").alias("poi_depart"),
        "port_country",
        "country",
        "city",
        "region",
    )
    is_any_area = F.col("level") == MatchLevel.ANYWHERE.value
    search_start = F.when(is_any_area, departure + settings.shortest_passage).otherwise(
        departure
    )
    call_struct = F.struct("date_arrive", "poi")
    arrivals = by_searched_area(visits, loading_reports, busy).withColumns(
        {
            "time": F.col("date_arrive"),
            "any_call": call_struct,
            "drop_call": F.when(F.col("drops") > 0, call_struct),
        }
    )
    candidates = asof_join(
        explode_by_area(loading_reports).withColumn("time", search_start),
        arrivals,
        VESSEL_AREA_KEY,
        "time",
        busy,
        later=["any_call", "drop_call"],
    )

    next_calls = (
        F.col("drop_call" if rule.needs_draught else "any_call") for rule in rules
    )
    calls_within_horizon = [
        F.when(next_call["date_arrive"] <= departure + settings.horizon, next_call)
        for next_call in next_calls
    ]
    anchors = build_rule_anchors(candidates, rules, calls_within_horizon, F.asc("call"))
    anchor_links = anchors.withColumns(
        {"date_arrive": F.col("anchor.date_arrive"), "poi_arrive": F.col("anchor.poi")}
    )
    return anchor_links.select(*LINK_COLUMNS, "port_country", "rank", "several", "area")


def build_discharge_links(
    anchors: DataFrame, visits: DataFrame, settings: Settings
) -> DataFrame:
    """Build links to each anchor or, for multi-call rules, all discharges in its area within the multi-call window."""
    window_start = F.col("date_arrive")
    arrival = F.col("call_arrive")
    window_end = F.least(
        window_start + settings.multi_call_window,
        F.col("date_depart") + settings.horizon,
    )
    discharges = explode_by_area(_select_discharges(visits)).where(
        F.col("level") != MatchLevel.ANYWHERE.value
    )
    multi_call_matches = overlap_join(
        anchors.where("several"),
        discharges,
        VESSEL_AREA_KEY,
        (window_start, window_end),
        (arrival, arrival),
        MULTI_CALL_BIN_SIZES,
    )
    return union_links(
        anchors.where(~F.col("several")), _with_arrival_from_call(multi_call_matches)
    )


def build_intermediate_links(
    links: DataFrame, visits: DataFrame, busy: BusyKeys
) -> DataFrame:
    """Build links to discharges in other countries strictly between a report's departure and its first arrival.

    ``links`` must include the report's ``port_country``. In the result, ``port_country`` and ``port_city`` refer to
    the discharge call.
    """
    sort_order = map(F.asc_nulls_last, ("date_arrive", "date_depart", "poi_depart"))
    row_num = F.row_number().over(
        Window.partitionBy(*cluster_key("rec_id")).orderBy(*sort_order)
    )
    completed_links = filter_not_null(links, "date_arrive", "port_country")
    earliest_links = completed_links.withColumn("place", row_num).where(
        F.col("place") == 1
    )

    passage_interval = (F.col("date_depart") + TICK, F.col("date_arrive") - TICK)
    arrival = F.col("call_arrive")
    intermediate_discharges = overlap_join(
        earliest_links,
        _select_discharges(visits),
        ["imo"],
        passage_interval,
        (arrival, arrival),
        _PASSAGE_BIN_SIZES,
        dense=busy.holds_row(),
    )
    foreign_discharges = _with_arrival_from_call(
        intermediate_discharges.where(F.col("country") != F.col("port_country"))
    )
    return foreign_discharges.withColumn("note", F.lit(INTERMEDIATE_NOTE)).select(
        *LINK_COLUMNS,
        F.col("country").alias("port_country"),
        F.col("city").alias("port_city"),
    )


def get_arrival_visits(
    unloading_visits: DataFrame,
    manual: DataFrame,
    calls: DataFrame,
    layout: Layout = Layout(),
) -> DataFrame:
    """Return draught change aggregates for every visit that a link can arrive at.

    Only ``manual`` links can arrive at places that don't unload the commodity.
    """
    manual_calls = layout.of_visits(
        calls.where(~F.col("unloads")), manual.withColumnRenamed("poi_arrive", "poi")
    )
    manual_visits = layout.per_visit(manual_calls, *draught_change_aggregates()).drop(
        TRACK_COLUMN
    )
    return manual_visits.union(unloading_visits.select(*manual_visits.columns))


def mark_false_discharges(
    links: DataFrame, visits: DataFrame, busy: BusyKeys
) -> DataFrame:
    """Add ``false_calls``, which is positive for links that are false discharges.

    If the net draught change across a report's arrivals is negative, an arrival with unchanged draught is treated as
    a stop without a discharge. ``false_calls`` counts that arrival's AIS rows with unchanged draught.
    """
    arrivals = visits.select(
        "imo",
        F.col("poi").alias("poi_arrive"),
        "date_arrive",
        "net_change",
        "unchanged",
    )
    links_with_draught = lookup(links, arrivals, ["imo", "poi_arrive", "date_arrive"])
    total_change = F.sum(F.col("net_change") * F.col("copies"))
    links_with_totals = with_group_totals(
        links_with_draught, cluster_key("rec_id"), busy, report_change=total_change
    )
    false_calls = F.coalesce(
        F.when(F.col("report_change") < 0, F.col("unchanged")), F.lit(0)
    )
    return links_with_totals.select(*links.columns, false_calls.alias("false_calls"))


def with_next_discharge(
    departures: DataFrame, discharges: DataFrame, busy: BusyKeys, settings: Settings
) -> DataFrame:
    """Add ``date_arrive`` and ``poi_arrive`` of the first discharge in each departure's search window, null if none."""
    timed_departures = departures.withColumn(
        "time", F.col("date_depart") + settings.shortest_passage
    )
    calls = discharges.withColumns(
        {"time": F.col("date_arrive"), "call": F.struct("date_arrive", "poi")}
    )
    joined = asof_join(timed_departures, calls, ["imo"], "time", busy, later=["call"])
    next_call = F.when(
        F.col("call.date_arrive") <= F.col("date_depart") + settings.horizon,
        F.col("call"),
    )
    return joined.select(
        *departures.columns,
        next_call["date_arrive"].alias("date_arrive"),
        next_call["poi"].alias("poi_arrive"),
    )


def _select_discharges(visits: DataFrame) -> DataFrame:
    return visits.where(F.col("drops") > 0).select(
        "imo",
        F.col("poi").alias("call_poi"),
        F.col("date_arrive").alias("call_arrive"),
        "drops",
        "country",
        "city",
        "region",
    )


def _with_arrival_from_call(matches: DataFrame) -> DataFrame:
    return matches.withColumns(
        {
            "date_arrive": F.col("call_arrive"),
            "poi_arrive": F.col("call_poi"),
            "copies": F.col("drops"),
        }
    )
