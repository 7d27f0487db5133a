"""Query entry points that run the end-to-end job over the tables in a folder.

Each publishes all five output tables and returns one of them. If no ``location`` is given, the tables are published to
the scratch folder and kept for the lifetime of the application.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from draughtline.plans import publish
from draughtline.plans.changes import compare_voyages
from draughtline.plans.run import VoyageRun
from draughtline.session import run_concurrently
from draughtline.settings import CRUDE, Settings
from draughtline.sources.scratch import scratch_path
from draughtline.sources.store import Version
from draughtline.sources.tables import Tables

# The monthly run before the default run time.
PREVIOUS_RUN_TIME = datetime(2024, 12, 1)


def build_voyages(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Build the grain voyages by matching each report to the port calls at the other end of its cargo's passage."""
    return _publish(spark, folder, location, Settings.of(spark)).read(publish.VOYAGES)


def build_crude_voyages(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Build the crude oil voyages, using the same job as for grain."""
    return _publish(
        spark, folder, location, replace(Settings.of(spark), commodity=CRUDE)
    ).read(publish.VOYAGES)


def discarded_voyages(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return the grain voyage rows discarded as false discharges or duplicates, with the discard reason."""
    return _publish(spark, folder, location, Settings.of(spark)).read(publish.DISCARDS)


def unmatched_loads(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return the grain loads with no matching voyage."""
    return _publish(spark, folder, location, Settings.of(spark)).read(
        publish.UNMATCHED_LOADS
    )


def unmatched_discharges(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return the grain discharges with no matching load."""
    return _publish(spark, folder, location, Settings.of(spark)).read(
        publish.UNMATCHED_DISCHARGES
    )


def coverage_stats(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return the coverage log: the share of grain reports matched to voyages in each run."""
    return _publish(spark, folder, location, Settings.of(spark)).read(
        publish.COVERAGE_LOG
    )


def voyage_changes(
    spark: SparkSession, folder: str, since: datetime = PREVIOUS_RUN_TIME
) -> DataFrame:
    """Return the grain voyages added, removed or changed since a previous run."""
    current_run = VoyageRun.over(spark, folder)
    previous_run = current_run.as_of(since)
    return compare_voyages(
        *run_concurrently(
            spark, lambda: previous_run.voyages, lambda: current_run.voyages
        )
    )


def _publish(
    spark: SparkSession, folder: str, location: str | None, settings: Settings
) -> Version:
    return publish.publish_voyages(
        Tables(spark, folder), location or scratch_path(spark, "published"), settings
    )
