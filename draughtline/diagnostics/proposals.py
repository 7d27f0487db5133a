"""Propose overrides for voyages that agents reported at both ends but AIS matching missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.text import DISCHARGE, LOAD, normalize_name
from draughtline.functions.times import TICK
from draughtline.operators.joins import filter_not_null, prefilter_by_keys
from draughtline.operators.timeline import BusyKeys, asof_join
from draughtline.plans.publish import UNMATCHED_DISCHARGES, UNMATCHED_LOADS
from draughtline.settings import Settings
from draughtline.sources.schemas import SCHEMAS
from draughtline.sources.scratch import materialize, scratch_scope
from draughtline.sources.store import Draft, Version, open_version

PAIRED_REPORTS = "paired_reports"
PROPOSED_OVERRIDES = "proposed_overrides"

_CARGO_KEYS = ("imo", "grade")


def publish_proposals(publication: Version, settings: Settings = Settings()) -> Version:
    """Pair a publication's unmatched reports and overwrite the two tables in its ``proposals`` directory.

    ``PAIRED_REPORTS`` is for review. ``PROPOSED_OVERRIDES`` holds the deduplicated proposals in the
    ``voyage_overrides`` schema, so accepted rows can be appended to that table. No input table is read or modified.
    """
    draft = Draft(open_version(publication.spark, f"{publication.location}/proposals"))
    with scratch_scope(publication.spark):
        unmatched = publication.read(UNMATCHED_LOADS), publication.read(
            UNMATCHED_DISCHARGES
        )
        paired = draft.replace(PAIRED_REPORTS, pair_unmatched(*unmatched, settings))
    draft.replace(
        PROPOSED_OVERRIDES, paired.select(*SCHEMAS["voyage_overrides"].names).distinct()
    )
    return draft.publish(
        run_time=publication.properties["run_time"], voyages_version=publication.number
    )


def pair_unmatched(
    loads: DataFrame, discharges: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return each report with the place and time of its partner, the nearest matching report from the opposite side.

    A loading and a discharge match if they have the same ship and grade, both have a place, and the passage duration
    is between ``shortest_passage`` and ``horizon``. Ties go to the lowest id, and pairing is not necessarily symmetric.
    A report without ``operation_date`` or ``port`` can be a partner but gets no row of its own, because an override
    could not reference it.
    """
    departures = _select_report_endpoints(loads, LOAD, "depart")
    arrivals = _select_report_endpoints(discharges, DISCHARGE, "arrive")
    # Only cargo keys present on both sides can pair. Deduplicate, as a report has one row per candidate declared port.
    pairable = prefilter_by_keys(departures, arrivals, *_CARGO_KEYS).union(
        prefilter_by_keys(arrivals, departures, *_CARGO_KEYS)
    )
    endpoints = materialize(pairable.distinct(), "unmatched")
    is_load = F.col("side") == LOAD
    time = F.col("time")

    def build_candidate(tie_breaker: Column) -> Column:
        return F.struct("time", tie_breaker.alias("tie_breaker"), "rec_id", "poi")

    # A single as-of join handles both sides: loadings match the next discharge, discharges the previous loading.
    candidates = endpoints.withColumns(
        {
            "from": time,
            "load": F.when(is_load, build_candidate(-endpoints.rec_id)),
            "discharge": F.when(~is_load, build_candidate(endpoints.rec_id)),
        }
    )
    search_start = F.when(is_load, time + settings.shortest_passage).otherwise(
        time - settings.shortest_passage + TICK
    )
    probes = filter_not_null(endpoints, "operation_date", "port").withColumn(
        "from", search_start
    )
    hot_keys = BusyKeys.measure(endpoints, _CARGO_KEYS)
    joined = asof_join(
        probes,
        candidates,
        _CARGO_KEYS,
        "from",
        hot_keys,
        earlier=["load"],
        later=["discharge"],
    )

    partner = F.when(is_load, F.col("discharge")).otherwise(F.col("load"))
    return joined.where(F.abs(partner["time"] - time) <= settings.horizon).select(
        *(
            "rec_id",
            "side",
            partner["rec_id"].alias("partner_rec_id"),
            "imo",
            "operation_date",
            "port",
        ),
        partner["poi"].alias("poi"),
        F.when(is_load, partner["time"]).alias("date_arrive"),
        F.when(~is_load, partner["time"]).alias("date_depart"),
    )


def _select_report_endpoints(reports: DataFrame, side: str, end: str) -> DataFrame:
    """Select each report's own endpoint as ``poi`` and ``time``, dropping rows where these or a cargo key are null."""
    endpoint_cols = (
        normalize_name("port").alias("port"),
        F.col(f"poi_{end}").alias("poi"),
        F.col(f"date_{end}").alias("time"),
    )
    endpoints = reports.select(
        "rec_id",
        F.lit(side).alias("side"),
        *_CARGO_KEYS,
        "operation_date",
        *endpoint_cols,
    )
    return filter_not_null(endpoints, *_CARGO_KEYS, "poi", "time")
