"""Queries that compute grain trade statistics from the tables in a folder.

If a ``location`` is given, movement statistics use the voyages published there instead of rerunning the matching.
``balance_trade_matrix`` requires a run that persisted its intermediate tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from draughtline.plans.publish import (
    VOYAGES,
    published,
    get_or_build_publication,
    get_or_create_run,
)
from draughtline.plans.run import VoyageRun
from draughtline.settings import CRUDE, GRAIN, Settings
from draughtline.sources.scratch import scratch_path
from draughtline.sources.tables import Tables
from draughtline.trade import statistics
from draughtline.trade.afloat import afloat_by_day
from draughtline.trade.backfill import backfill_exports, export_revisions
from draughtline.trade.balancing import balance_flows
from draughtline.trade.companies import DIRECTORY, company_flows, publish_directory
from draughtline.trade.movements import (
    reconcile_movements,
    build_movements_from_stored,
    trace_origins,
)
from draughtline.trade.ports import port_balance
from draughtline.trade.publish import (
    LEDGER,
    publish_statistics,
    build_afloat_from_publication,
)

REPLAYED_RUNS = (
    Settings(GRAIN, datetime(2024, 7, 1)),
    Settings(GRAIN, datetime(2024, 8, 1)),
    Settings(GRAIN, datetime(2024, 9, 1)),
    Settings(CRUDE, datetime(2024, 9, 1)),
)


def cargo_movements(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Deduplicate voyages reported at both endpoints, or more than once, into unique movements."""
    if location is None:
        return reconcile_movements(VoyageRun.over(spark, folder))
    voyages = published(spark, location, Settings.of(spark).commodity).read(VOYAGES)
    return build_movements_from_stored(voyages, Tables(spark, folder).places)


def trade_flows(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return monthly grain tonnage by origin and destination country."""
    return statistics.monthly_flows(cargo_movements(spark, folder, location))


def grain_afloat_daily(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return the grain at sea per day and destination country, including cargoes still in transit."""
    if location is None:
        run = VoyageRun.over(spark, folder)
        return afloat_by_day(
            reconcile_movements(run), run.open_cargoes, run.settings.run_time
        )
    publication = published(spark, location, Settings.of(spark).commodity)
    return build_afloat_from_publication(
        publication, cargo_movements(spark, folder, location)
    )


def route_transit_times(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return transit time statistics for each pair of countries."""
    return statistics.transit_times(cargo_movements(spark, folder, location))


def top_charterers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return the top five grain charterers per origin country and year, with their market share."""
    return statistics.largest_charterers(cargo_movements(spark, folder, location))


def export_pace(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Compare each country's year-to-date grain exports with the same period of the prior year."""
    return statistics.cumulative_exports(cargo_movements(spark, folder, location))


def trace_cargo_origins(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Trace re-exported grain back through transshipment ports to where it was first loaded."""
    return trace_origins(
        cargo_movements(spark, folder, location), Tables(spark, folder).places
    )


def publish_trade_statistics(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Publish statistics for the published voyages and return the monthly ledger by first origin and destination."""
    tables = Tables(spark, folder)
    return publish_statistics(
        get_or_build_publication(tables, location, Settings.of(spark)), tables.places
    ).read(LEDGER)


def company_trade_flows(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Rebuild and publish the company directory from all reports, then return yearly grain flows between companies."""
    tables = Tables(spark, folder)
    voyages = get_or_build_publication(tables, location, Settings.of(spark)).read(
        VOYAGES
    )
    directory = publish_directory(
        tables.agent_reports, location or scratch_path(spark, "published")
    ).read(DIRECTORY)
    # All rows of a report have the same parties, so deduplicate on the join key and shuffle the long lists only once.
    parties = voyages.select("rec_id", "supplier", "receiver").dropDuplicates(
        ["rec_id"]
    )
    return company_flows(
        build_movements_from_stored(voyages, tables.places), parties, directory
    )


def balance_trade_matrix(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Scale matched flows up to the reported totals, allocating unmatched tonnage to likely destinations."""
    run = get_or_create_run(spark, folder, location)
    return balance_flows(reconcile_movements(run), run.outcomes, run.tables.places)


def published_port_balance(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return grain loaded and discharged per port and month from the published tables, building them if missing."""
    tables = Tables(spark, folder)
    publication = get_or_build_publication(tables, location, Settings.of(spark))
    publication.create_views("published_")
    return port_balance(publication, tables.places)


def backfill_export_figures(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Backfill monthly exports for three grain runs and one crude run in summer 2024, with each run's revisions."""
    location = location or scratch_path(spark, "backfill")
    return export_revisions(
        backfill_exports(Tables(spark, folder), location, REPLAYED_RUNS)
    )
