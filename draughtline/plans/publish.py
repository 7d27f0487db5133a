"""End-to-end job that builds a commodity's voyages and publishes its five output tables atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draughtline.functions.times import moment
from draughtline.plans.run import VoyageRun
from draughtline.plans.workings import Workings
from draughtline.session import run_concurrently
from draughtline.settings import GRAIN, Settings
from draughtline.sources.names import Namespace
from draughtline.sources.scratch import scratch_path, scratch_scope
from draughtline.sources.store import COMPACT_CODEC, Draft, Version, open_version
from draughtline.sources.tables import Tables
from draughtline.voyages.history import CallHistory

VOYAGES = "voyages"
DISCARDS = "discards"
UNMATCHED_LOADS = "unmatched_loads"
UNMATCHED_DISCHARGES = "unmatched_discharges"
COVERAGE_LOG = "coverage_log"
OUTPUTS = (VOYAGES, DISCARDS, UNMATCHED_LOADS, UNMATCHED_DISCHARGES, COVERAGE_LOG)


def _log_table_write(table: str) -> None:
    logging.getLogger(__name__).info("writing %s", table)


def publish_voyages(
    tables: Tables,
    location: str,
    settings: Settings = Settings(),
    progress: Callable[[str], None] = _log_table_write,
    namespace: str | None = None,
    history: CallHistory | None = None,
    keep_workings: bool = False,
    replay: bool = False,
) -> Version:
    """Validate the inputs, run the job and publish its results to a per-commodity folder under ``location``.

    The voyage, discard and unmatched tables are overwritten, and the coverage log is upserted by run time. Readers
    see the previous version until all five tables are written, so an interrupted run can safely be restarted.
    ``progress`` is called with each table's name before it is written, and can abort the run by raising an exception.

    If ``namespace`` is given, any session can then query ``<namespace>.voyages`` and the other four tables. If
    ``history`` is given, calls are read from it instead of ``port_calls``.

    With ``keep_workings``, intermediate tables are cached at the location. Later runs, including restarts, reuse those
    whose input files and settings are unchanged, and ``VoyageRun.behind`` restores the run for analysis.

    With ``replay``, only reports loaded and calls started before the run time are matched. A replay caches only the
    classified calls, visits and numbered reports of the input files, which can be reused for any other run time.
    """
    tables = tables.replace(port_calls=history.port_calls) if history else tables
    tables.require_valid()
    draft = Draft(published(tables.spark, location, settings.commodity), COMPACT_CODEC)
    stage_cache = (
        Workings.of(tables, settings, draft.base.location, history)
        if keep_workings
        else None
    )
    run = VoyageRun(
        tables,
        settings,
        history=history,
        workings=stage_cache,
        results_only=not keep_workings,
    )
    if target_namespace := namespace and Namespace(tables.spark, namespace):
        target_namespace.require_free(draft.base.location, OUTPUTS)
    with scratch_scope(tables.spark):
        version = publish_run(
            run.replayed(settings.run_time) if replay else run, draft, progress
        )
    if target_namespace:
        target_namespace.show(version)
    return version


def get_or_build_publication(
    tables: Tables, location: str | None, settings: Settings
) -> Version:
    """Return the latest published version, building one if needed. ``location`` defaults to the scratch folder."""
    location = location or scratch_path(tables.spark, "published")
    publication = published(tables.spark, location, settings.commodity)
    return (
        publication
        if publication.number
        else publish_voyages(tables, location, settings)
    )


def get_or_create_run(
    spark: SparkSession, folder: str, location: str | None
) -> VoyageRun:
    """Restore the latest run published at ``location``, or create a run over ``folder`` if ``location`` is None."""
    if location is None:
        return VoyageRun.over(spark, folder)
    return VoyageRun.behind(published(spark, location, Settings.of(spark).commodity))


def publish_run(
    run: VoyageRun, draft: Draft, progress: Callable[[str], None] = _log_table_write
) -> Version:
    """Write a run's five output tables and publish them along with anything else in the draft."""
    table_builders = {
        VOYAGES: lambda: run.voyages,
        DISCARDS: lambda: run.discards,
        UNMATCHED_LOADS: lambda: run.unmatched_loads,
        UNMATCHED_DISCHARGES: lambda: run.unmatched_discharges,
        COVERAGE_LOG: lambda: upsert_coverage_log(
            draft.base, run.coverage, run.settings.run_time
        ),
    }

    def write_table(table: str) -> None:
        progress(table)
        draft.replace(table, table_builders[table]())

    run.build("shared")
    run_concurrently(
        run.tables.spark, *(partial(write_table, table) for table in table_builders)
    )
    return draft.publish(
        run_time=run.settings.run_time.isoformat(), workings=run.finish_workings()
    )


def published(
    spark: SparkSession,
    location: str,
    commodity: str = GRAIN,
    version: int | None = None,
) -> Version:
    """Open the five output tables of a commodity's latest completed run, or of an earlier ``version``."""
    return open_version(spark, f"{location}/commodity-{commodity}", version)


def upsert_coverage_log(
    base_version: Version, entry: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the coverage log of ``base_version`` with ``entry`` added, replacing any row for the same run time."""
    if COVERAGE_LOG not in base_version.tables:
        return entry
    other_entries = base_version.read(COVERAGE_LOG).where(
        F.col("date_run") != moment(run_time)
    )
    return other_entries.unionByName(entry).hint("rebalance")
