"""Match discharge reports to the port calls where the cargo was loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.functions.text import DISCHARGE
from draughtline.operators.joins import filter_not_null, overlap_join
from draughtline.operators.timeline import BusyKeys, asof_join
from draughtline.settings import Settings
from draughtline.voyages.links import LINK_COLUMNS, union_links
from draughtline.voyages.rules import (
    LOADING_RULES,
    MULTI_CALL_BIN_SIZES,
    VESSEL_AREA_KEY,
    MatchLevel,
    MatchRule,
    explode_by_area,
    build_rule_anchors,
)


def loading_anchors(
    resolved_reports: DataFrame,
    loadings: DataFrame,
    hot_keys: BusyKeys,
    settings: Settings,
    rules: Sequence[MatchRule] = LOADING_RULES,
) -> DataFrame:
    """Return a link from the latest matching loading call for each discharge report and rule.

    ``resolved_reports`` holds reports with their declared ports resolved, and ``loadings`` is the output of
    ``loading_calls``. Ties are broken by latest departure, then lowest poi. Multi-call rules measure their window from
    the anchor's departure, so they find no match if it is missing from AIS.
    """
    discharges = resolved_reports.where(F.col("side") == DISCHARGE).select(
        "rec_id",
        "imo",
        "date_arrive",
        F.col("poi").alias("poi_arrive"),
        "country",
        "city",
        "region",
    )
    # Bitwise NOT reverses the sort order, so the lowest poi sorts highest.
    sort_key = F.struct(
        "date_arrive", "date_depart", F.bitwise_not("poi").alias("inverted_poi")
    )
    calls = explode_by_area(loadings).withColumn("latest", sort_key)
    candidates = asof_join(
        explode_by_area(discharges),
        calls,
        VESSEL_AREA_KEY,
        "date_arrive",
        hot_keys,
        earlier=["latest"],
    )

    latest_within_horizon = F.when(
        F.col("latest.date_arrive") >= F.col("date_arrive") - settings.horizon,
        F.col("latest"),
    )
    anchors = build_rule_anchors(
        candidates, rules, [latest_within_horizon] * len(rules), F.desc("call")
    ).withColumns(
        {
            "date_depart": F.col("anchor.date_depart"),
            "poi_depart": F.bitwise_not("anchor.inverted_poi"),
            "anchor_arrive": F.col("anchor.date_arrive"),
        }
    )
    valid_anchors = anchors.where(~F.col("several") | F.col("date_depart").isNotNull())
    return valid_anchors.select(
        *LINK_COLUMNS, "anchor_arrive", "rank", "several", "area"
    )


def build_loading_links(
    anchors: DataFrame, loadings: DataFrame, settings: Settings
) -> DataFrame:
    """Build a link for each anchor or, for multi-call rules, each loading in its area and departure window."""
    column_mapping = {
        "poi": "call_poi",
        "date_arrive": "call_arrive",
        "date_depart": "call_depart",
        "copies": "call_copies",
    }
    calls = explode_by_area(
        filter_not_null(loadings, "date_depart").withColumnsRenamed(column_mapping)
    )
    call_arrive = F.col("call_arrive")
    call_depart = F.col("call_depart")
    anchor_arrive = F.col("anchor_arrive")
    earliest_arrive = F.col("date_arrive") - settings.horizon
    earliest_depart = F.col("date_depart") - settings.multi_call_window

    # A matching call arrives by anchor_arrive and departs no earlier than earliest_depart, so it overlaps the interval
    # between the two. Both intervals are clamped to the horizon to limit the cost of mistyped departure dates.
    search_interval = (
        F.greatest(earliest_arrive, F.least(earliest_depart, anchor_arrive)),
        anchor_arrive,
    )
    call_interval = (
        call_arrive,
        F.greatest(call_arrive, F.least(call_depart, call_arrive + settings.horizon)),
    )
    area_calls = calls.where(F.col("level") != MatchLevel.ANYWHERE.value)
    candidates = overlap_join(
        anchors.where("several"),
        area_calls,
        VESSEL_AREA_KEY,
        search_interval,
        call_interval,
        MULTI_CALL_BIN_SIZES,
    )
    multi_call_links = candidates.where(
        (call_arrive >= earliest_arrive) & (call_depart >= earliest_depart)
    ).withColumns(
        {
            "date_depart": call_depart,
            "poi_depart": F.col("call_poi"),
            "copies": F.col("call_copies"),
        }
    )
    return union_links(anchors.where(~F.col("several")), multi_call_links)
