"""Matching rules and helpers shared by the discharge and loading searches.

A rule looks for calls by the report's vessel in an area around the declared port: its city, its country, its region
or anywhere. Reports and calls are both exploded into their four areas. One as-of join on vessel and area then gives
every rule its *anchor*, the call nearest to the report. The strictest rule with an anchor is selected, and additional
calls are fetched only for that rule. No step cross joins the reports and calls of a high-volume vessel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draughtline.operators.joins import (
    all_not_null,
    cluster_key,
    equi_join_conditions,
    repartition_by_cluster_key,
    filter_not_null,
    lookup,
)
from draughtline.operators.timeline import BusyKeys
from draughtline.sources.scratch import materialize


class MatchLevel(IntEnum):
    """Geographic level at which a call must match the declared port."""

    CITY = 0
    COUNTRY = 1
    REGION = 2
    ANYWHERE = 3


@dataclass(frozen=True)
class MatchRule:
    """A rule for finding the other end of a voyage. ``note`` is recorded on the voyages it matches."""

    note: str
    level: MatchLevel
    needs_draught: bool = True

    @property
    def keeps_several(self) -> bool:
        """Whether a cargo may span multiple calls, which requires both a declared port and a draught change."""
        return self.needs_draught and self.level != MatchLevel.ANYWHERE


# The rules for each direction, strictest first.
DISCHARGE_RULES = (
    MatchRule("FIND DISCHARGE BY CITY WITH DRAFT", MatchLevel.CITY),
    MatchRule(
        "FIND DISCHARGE BY CITY WITHOUT DRAFT", MatchLevel.CITY, needs_draught=False
    ),
    MatchRule("FIND DISCHARGE BY COUNTRY WITH DRAFT", MatchLevel.COUNTRY),
    MatchRule(
        "FIND DISCHARGE BY COUNTRY WITHOUT DRAFT",
        MatchLevel.COUNTRY,
        needs_draught=False,
    ),
    MatchRule("FIND DISCHARGE BY REGION WITH DRAFT", MatchLevel.REGION),
    MatchRule(
        "FIND DISCHARGE BY REGION WITHOUT DRAFT", MatchLevel.REGION, needs_draught=False
    ),
    MatchRule("FIND DISCHARGE BY 1ST ARRIVAL WITH DRAFT", MatchLevel.ANYWHERE),
    MatchRule(
        "FIND DISCHARGE BY 1ST ARRIVAL WITHOUT DRAFT",
        MatchLevel.ANYWHERE,
        needs_draught=False,
    ),
)
LOADING_RULES = (
    MatchRule("FIND LOAD BY CITY", MatchLevel.CITY),
    MatchRule("FIND LOAD BY COUNTRY", MatchLevel.COUNTRY),
    MatchRule("FIND LOAD BY REGION", MatchLevel.REGION),
    MatchRule("FIND LOAD BY 1ST POS DRAUGHT CHANGE DEPART", MatchLevel.ANYWHERE),
)

# Columns that identify the area at each level. City codes are only unique within a country.
_AREA_COLUMNS = {
    MatchLevel.CITY: ("country", "city"),
    MatchLevel.COUNTRY: ("country",),
    MatchLevel.REGION: ("region",),
    MatchLevel.ANYWHERE: (),
}
VESSEL_AREA_KEY = ("area", "imo")

# Time bin size for the range join between anchors and additional calls of the same cargo.
MULTI_CALL_BIN_SIZES = (timedelta(days=10),)


def area_of(level: MatchLevel) -> Column:
    """Return a row's area key at ``level`` from its ``country``, ``city`` and ``region``, or null if unknown.

    The key is a 64-bit hash of the vessel and area columns, which keeps rows narrow and lets a single value resolve
    most sort comparisons. It only needs to be unique among the few hundred areas of one vessel.
    """
    area_cols = _AREA_COLUMNS[level]
    return F.when(
        all_not_null("imo", *area_cols),
        F.xxhash64("imo", F.lit(level.value), *area_cols),
    )


def explode_by_area(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``level`` at which its ``area`` is known."""
    exploded_df = df.select(
        "*", F.posexplode(F.array(*map(area_of, MatchLevel))).alias("level", "area")
    )
    return filter_not_null(exploded_df, "area").drop("country", "city", "region")


def by_searched_area(
    calls: DataFrame, reports: DataFrame, busy: BusyKeys = BusyKeys()
) -> DataFrame:
    """Explode calls into only the areas their vessel's reports search. The port aliases bound the number of areas."""
    searched_areas = (
        explode_by_area(reports)
        .groupBy("imo")
        .agg(F.collect_set("area").alias("searched"))
    )
    if busy.exist:
        # Materialize so that a small result is broadcast. A shuffle would send all of a vessel's calls to one task.
        searched_areas = materialize(searched_areas, "searched-areas")
    exploded_calls = explode_by_area(lookup(calls, searched_areas, ["imo"], "inner"))
    return exploded_calls.where(F.array_contains("searched", F.col("area"))).drop(
        "searched"
    )


def build_rule_anchors(
    searches: DataFrame,
    rules: Sequence[MatchRule],
    calls: Sequence[Column],
    call_order: Column,
) -> DataFrame:
    """Build each rule's anchors from search results with one row per report and area.

    ``calls`` holds the nearest call that a search found for each rule. A report can declare multiple areas at one
    level; the ``anchor`` is then the first of their calls by ``call_order``, a sort expression on the ``call`` column.
    Multi-call rules (flagged ``several``) return one row per area with a call; other rules return a single row.
    """
    rule_structs = [
        F.struct(
            F.lit(rank).alias("rank"),
            F.when(F.col("level") == rule.level.value, call).alias("call"),
        )
        for rank, (rule, call) in enumerate(zip(rules, calls, strict=True))
    ]
    candidates = filter_not_null(
        searches.select("*", F.inline(F.array(*rule_structs))), "call"
    )
    rule_window = Window.partitionBy(*cluster_key("rec_id", "rank")).orderBy(call_order)
    # Partition by report only, so that selecting the highest-priority rule needs no additional shuffle.
    ranked_candidates = repartition_by_cluster_key(candidates, "rec_id").withColumns(
        {
            "anchor": F.first("call").over(rule_window),
            "place": F.row_number().over(rule_window),
        }
    )
    anchors = ranked_candidates.withColumns(
        {
            "note": F.get(F.lit([rule.note for rule in rules]), "rank"),
            "several": F.get(F.lit([rule.keeps_several for rule in rules]), "rank"),
            "copies": F.lit(1).cast("long"),
        }
    )
    return anchors.where(F.col("several") | (F.col("place") == 1))


def select_highest_priority_anchors(anchors: DataFrame) -> DataFrame:
    """Return the anchors of the highest-priority matching rule for each report."""
    best_rank = F.min("rank").over(Window.partitionBy(*cluster_key("rec_id")))
    return (
        anchors.withColumn("winner", best_rank)
        .where(F.col("rank") == F.col("winner"))
        .drop("winner")
    )


def exclude_matched_reports(
    links: DataFrame, existing_links: DataFrame, exempt_rule: MatchRule
) -> DataFrame:
    """Drop links whose report is already in ``existing_links``, except those found by ``exempt_rule``."""
    key_renames = {key: f"settled_{key}" for key in cluster_key("rec_id")}
    matched_ids = existing_links.select(*key_renames).withColumnsRenamed(key_renames)
    return links.join(
        matched_ids,
        [*equi_join_conditions(key_renames), F.col("note") != exempt_rule.note],
        "left_anti",
    )
