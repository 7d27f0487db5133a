"""Post-process matched links: flag duplicates, add open voyages, trim shuttle voyages and allocate quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draughtline.functions.draught import draught_rise
from draughtline.functions.text import LOAD
from draughtline.functions.times import moment
from draughtline.operators.joins import cluster_key, flag_present, join_on, lookup
from draughtline.operators.timeline import BusyKeys, with_group_totals, asof_join
from draughtline.settings import Settings
from draughtline.sources.schemas import ID, TIME, TONNES
from draughtline.voyages.links import (
    LINK_COLUMNS,
    OPEN_NOTE,
    PASSAGE_COLUMNS,
    REVISED_SUFFIX,
)

# Together with the IMO number and passage columns, these report columns form the deduplication key for a cargo.
_CARGO_KEY = ("vessel", "quantity", "grade", "port")


def mark_duplicates(links: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``duplicate``: true for all links of a report if each of its voyages also appears in an earlier report."""
    report_key = cluster_key("rec_id")
    cargoes = join_on(links, reports.select(*report_key, *_CARGO_KEY), report_key)
    earliest_reports = cargoes.groupBy("imo", *_CARGO_KEY, *PASSAGE_COLUMNS).agg(
        F.min("rec_id").alias("rec_id")
    )
    flagged_links = flag_present(links, earliest_reports, report_key, "original")
    return flagged_links.select(*links.columns, (~F.col("original")).alias("duplicate"))


def build_open_links(
    links: DataFrame, reports: DataFrame, calls: DataFrame, settings: Settings
) -> DataFrame:
    """Build a link with a null arrival for each recent loading missing from ``links`` whose vessel is still at sea.

    A vessel is considered at sea if AIS shows at most one departure from the loading onwards: the loading's own.
    """
    is_recent = F.col("date_depart") >= moment(settings.open_since)
    # Spark also applies the row number limit before the shuffle, so each task emits at most two rows per vessel.
    row_num = F.row_number().over(
        Window.partitionBy("imo").orderBy(F.desc("date_depart"))
    )
    ranked_departures = calls.where(is_recent).select(
        "imo", F.col("date_depart").alias("second_last"), row_num.alias("place")
    )
    second_last_departures = ranked_departures.where(F.col("place") == 2)

    loading_reports = reports.where((F.col("side") == LOAD) & is_recent)
    at_sea_reports = lookup(loading_reports, second_last_departures, ["imo"]).where(
        F.col("second_last").isNull() | (F.col("second_last") < F.col("date_depart"))
    )
    open_link_columns = {
        "poi_depart": F.col("poi"),
        "date_arrive": F.lit(None).cast(TIME),
        "poi_arrive": F.lit(None).cast(ID),
        "note": F.lit(OPEN_NOTE),
        "copies": F.lit(1).cast("long"),
    }
    # All links of a loading share its departure time, so the anti join only needs the recent links.
    unmatched_reports = join_on(
        at_sea_reports, links.where(is_recent), cluster_key("rec_id"), "left_anti"
    )
    return unmatched_reports.withColumns(open_link_columns).select(*LINK_COLUMNS)


def with_report_stats(links: DataFrame, busy: BusyKeys) -> DataFrame:
    """Add each report's voyage row count (``report_rows``) and earliest arrival (``first_arrival``) to its links."""
    report_key = cluster_key("rec_id")
    return with_group_totals(
        links,
        report_key,
        busy,
        report_rows=F.sum("copies"),
        first_arrival=F.min("date_arrive"),
    )


def trim_shuttles(
    links: DataFrame, calls: DataFrame, busy: BusyKeys, settings: Settings
) -> DataFrame:
    """For reports with more than ``settings.shuttle_rows`` rows, drop all arrivals after the vessel reloaded.

    ``links`` must have the columns added by ``with_report_stats``. The remaining links of these reports are marked as
    revised, even if none were dropped.
    """
    is_shuttle_candidate = F.col("report_rows") > settings.shuttle_rows
    arrival = F.col("date_arrive")
    first_arrival = F.col("first_arrival")
    report_key = cluster_key("rec_id")
    later_arrivals = links.where(
        is_shuttle_candidate & (arrival > first_arrival)
    ).select("rec_id", "imo", arrival, first_arrival)
    draught_rise_calls = lookup(
        calls.where(draught_rise()),
        later_arrivals.select("imo").distinct(),
        ["imo"],
        "left_semi",
    )
    loadings = draught_rise_calls.withColumn("loading", arrival)
    with_last_loading = asof_join(
        later_arrivals, loadings, ["imo"], "date_arrive", busy, earlier=["loading"]
    )

    # A reload must fall strictly between two arrivals, so exclude loadings that coincide with an arrival.
    arrival_times = later_arrivals.select(*report_key, arrival.alias("loading"))
    arrivals_after_reload = lookup(
        with_last_loading.where(F.col("loading") > first_arrival),
        arrival_times,
        [*report_key, "loading"],
        "left_anti",
    )
    cutoffs = arrivals_after_reload.groupBy(*report_key).agg(
        F.min(arrival).alias("cut")
    )

    trimmed_links = lookup(links, cutoffs, report_key).where(
        F.col("cut").isNull() | (arrival < F.col("cut"))
    )
    note = F.when(
        is_shuttle_candidate, F.concat("note", F.lit(REVISED_SUFFIX))
    ).otherwise(F.col("note"))
    return trimmed_links.withColumn("note", note).select(*LINK_COLUMNS)


def share_quantity(links: DataFrame, reports: DataFrame, busy: BusyKeys) -> DataFrame:
    """Join each report's cargo to its links, splitting ``quantity`` evenly over its ``shares`` rows in whole tonnes."""
    report_key = cluster_key("rec_id")
    links_with_shares = with_group_totals(
        links, report_key, busy, shares=F.sum("copies")
    )
    links_with_cargo = join_on(
        links_with_shares,
        reports.select(*report_key, "quantity", "grade", "direction", "side"),
        report_key,
    )
    quantity = F.col("quantity")
    shares = F.col("shares")
    return links_with_cargo.withColumn(
        "quantity",
        F.when(shares > 1, F.round(quantity / shares).cast(TONNES)).otherwise(quantity),
    )
