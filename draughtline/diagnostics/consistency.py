"""Consistency checks of the published voyages against each other and against ship capacity."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.measures import total_tonnes
from draughtline.functions.text import DISCHARGE, LOAD
from draughtline.operators.graphs import connected_components
from draughtline.operators.joins import cluster_key, filter_not_null, join_on, lookup
from draughtline.operators.timeline import BusyKeys, scan, total
from draughtline.plans.run import VoyageRun
from draughtline.sources.schemas import TOTAL_TONNES
from draughtline.trade.movements import filter_complete_passages
from draughtline.voyages.links import MOVEMENT_KEY, REVISED_SUFFIX
from draughtline.voyages.reports import OVERLOAD_RATIO


def summarize_matches_by_rule(links: DataFrame) -> DataFrame:
    """Aggregate the final links by ``rule`` into report, voyage row, tonnage and ``confirmed`` row totals.

    A row is confirmed if a report from the opposite side resolves to the same movement. Not every cargo is reported
    at both ends, so the confirmed share is not an accuracy metric; use it only to compare rules.
    """
    copies = F.col("copies")
    movements = links.groupBy(*MOVEMENT_KEY).agg(
        (F.min("side") != F.max("side")).alias("both_ends")
    )
    rule_stats = (
        lookup(links, movements.where("both_ends"), MOVEMENT_KEY)
        .groupBy(F.substring_index("note", REVISED_SUFFIX, 1).alias("rule"))
        .agg(
            F.count_distinct("rec_id").alias("reports"),
            F.sum(copies).alias("voyages"),
            total_tonnes(F.col("quantity") * copies).alias("tonnes"),
            F.sum(F.when(F.col("both_ends"), copies).otherwise(0)).alias("confirmed"),
        )
    )
    return rule_stats.withColumn(
        "confirmed_share", F.col("confirmed") / F.col("voyages")
    )


def find_quantity_mismatches(
    run: VoyageRun, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Return cargoes whose reported loaded and discharged tonnes differ by more than ``tolerance`` times the former.

    A cargo is a connected component of port calls linked by voyages of the same ship and grade, so it can span several
    loadings and discharges. Each call contributes the raw quantity from its latest report. A cargo is not flagged if
    the side with the smaller total has an unreported call. ``finding`` is IMPLAUSIBLE FIGURE if the job had to repair
    a quantity, and MISMATCH otherwise.
    """
    return run.by_ship(lambda sub_run: _find_quantity_mismatches(sub_run, tolerance))


def _find_quantity_mismatches(run: VoyageRun, tolerance: Decimal) -> DataFrame:
    ship_key = cluster_key()
    endpoints = [
        _call_key(F.lit(LOAD), "poi_depart", "date_depart"),
        _call_key(F.lit(DISCHARGE), "poi_arrive", "date_arrive"),
    ]
    edges = (
        filter_complete_passages(run.shared)
        .select(*ship_key, *endpoints)
        .toDF(*ship_key, "source", "target")
    )
    components = connected_components(edges, run.store)
    calls = components.union(
        components.select(*ship_key, "component", "component").distinct()
    ).toDF(*ship_key, "call", "cargo")

    is_load = F.col("side") == LOAD
    raw_quantities = run.numbered.select(
        *ship_key, "rec_id", "archive_time", F.col("quantity").alias("stated")
    )
    reports = run.briefs.withColumn(
        "time", F.when(is_load, F.col("date_depart")).otherwise(F.col("date_arrive"))
    )
    is_repaired = (~F.col("stated").eqNullSafe(F.col("quantity"))).alias("repaired")
    latest_reports = (
        join_on(
            reports, filter_not_null(raw_quantities, "stated"), [*ship_key, "rec_id"]
        )
        .groupBy(*ship_key, _call_key(F.col("side"), "poi", "time").alias("call"))
        .agg(
            F.max(F.struct("archive_time", "rec_id", "stated", is_repaired)).alias(
                "latest"
            )
        )
    )
    call_fields = (
        f"call.{name}"
        for name in calls.select("call.*").columns
        if name not in ship_key
    )
    call_quantities = join_on(
        calls, latest_reports, [*ship_key, "call"], "left"
    ).select(*ship_key, "cargo", *call_fields, "latest.*")
    totals = call_quantities.groupBy("cargo", "imo", "grade").agg(
        F.min(F.when(is_load, F.col("time"))).alias("first_depart"),
        F.max(F.when(~is_load, F.col("time"))).alias("last_arrive"),
        F.min(F.when(is_load, F.col("rec_id"))).alias("load_rec_id"),
        F.min(F.when(~is_load, F.col("rec_id"))).alias("discharge_rec_id"),
        F.sum(F.when(is_load, F.col("stated")))
        .cast(TOTAL_TONNES)
        .alias("loaded_tonnes"),
        F.sum(F.when(~is_load, F.col("stated")))
        .cast(TOTAL_TONNES)
        .alias("discharged_tonnes"),
        F.count("*").alias("calls"),
        F.when(F.bool_or("repaired"), "IMPLAUSIBLE FIGURE")
        .otherwise("MISMATCH")
        .alias("finding"),
        F.collect_set(F.when(F.col("stated").isNull(), F.col("side"))).alias(
            "partly_reported"
        ),
    )
    loaded = F.col("loaded_tonnes")
    discharged = F.col("discharged_tonnes")
    smaller_side_incomplete = F.array_contains(
        "partly_reported", F.when(loaded < discharged, LOAD).otherwise(DISCHARGE)
    )
    mismatches = totals.where(
        (F.abs(discharged - loaded) > F.abs(loaded) * tolerance)
        & ~smaller_side_incomplete
    )
    return mismatches.drop("cargo", "partly_reported")


def _call_key(side: Column, poi_col: str, time_col: str) -> Column:
    return F.struct(
        "imo",
        "grade",
        side.alias("side"),
        F.col(poi_col).alias("poi"),
        F.col(time_col).alias("time"),
    )


def find_overloaded_ships(
    movements: DataFrame, tonnage: DataFrame, hot_keys: BusyKeys
) -> DataFrame:
    """Return ships whose running cargo total exceeds deadweight times ``OVERLOAD_RATIO`` at any departure."""
    tonnes, dwt = F.col("tonnes"), F.col("dwt")
    events = F.array(
        F.struct(
            F.col("date_depart").alias("time"),
            tonnes.alias("change"),
            F.lit(True).alias("sails"),
        ),
        F.struct(
            F.col("date_arrive").alias("time"),
            (-tonnes).alias("change"),
            F.lit(False).alias("sails"),
        ),
    )
    net_changes = (
        movements.select("imo", F.inline(events))
        .groupBy("imo", "time")
        .agg(total_tonnes("change").alias("change"), F.bool_or("sails").alias("sails"))
    )
    tonnes_aboard = F.col("carried").cast(TOTAL_TONNES) + F.col("change")
    departures = scan(
        net_changes, ["imo"], ["time"], hot_keys, before={"carried": total("change")}
    ).where("sails")
    ship_stats = (
        lookup(departures, tonnage.where(dwt > 0), ["imo"], "inner")
        .groupBy("imo", "dwt")
        .agg(
            F.count("*").alias("departures"),
            F.count_if(tonnes_aboard > dwt * OVERLOAD_RATIO).alias("overloaded"),
            F.max(tonnes_aboard).cast(TOTAL_TONNES).alias("peak_tonnes"),
            F.min_by("time", F.struct(-tonnes_aboard, "time")).alias("peak_at"),
        )
    )
    return ship_stats.where(F.col("overloaded") > 0)
