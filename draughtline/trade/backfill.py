"""Backfill export figures as of past run times, to show how late-arriving reports and port calls revise them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draughtline.functions.measures import total_tonnes
from draughtline.functions.times import moment, month_start
from draughtline.operators.joins import filter_not_null
from draughtline.plans.run import VoyageRun
from draughtline.settings import GRAIN, Settings
from draughtline.sources.schemas import TOTAL_TONNES
from draughtline.sources.scratch import scratch_scope
from draughtline.sources.store import Draft, Version, open_version
from draughtline.sources.tables import Tables
from draughtline.trade.movements import reconcile_movements
from draughtline.voyages.calls import with_country
from draughtline.voyages.outputs import with_published_quantity

EXPORT_FIGURES = "export_figures"

_SERIES_KEY = ("cmdty", "origin", "depart_month")


def backfill_exports(
    tables: Tables, location: str, run_settings: Iterable[Settings]
) -> Version:
    """Replay the job for each commodity and run time on point-in-time input, and store each run's figures.

    Each run is published as soon as it finishes and overwrites only an earlier run with the same commodity and time.
    Consecutive runs that differ only in commodity and time share one classification of the port calls. Consecutive
    runs of the same commodity also share their visits and numbered reports.
    """
    tables.require_valid()
    version = open_version(tables.spark, location)
    for _, group in groupby(
        run_settings, lambda run: replace(run, commodity=GRAIN, run_time=datetime.min)
    ):
        batch = list(group)
        settings = batch[0]
        run_times = [run.run_time for run in batch]
        with scratch_scope(tables.spark):
            latest_run = VoyageRun(
                tables.known_before(max(run_times)),
                replace(settings, run_time=max(run_times)),
            )
            # Build the calls in the outer scratch scope so they outlive each commodity's intermediate tables.
            latest_run.build("tracked_calls")
            for commodity, commodity_runs in groupby(batch, attrgetter("commodity")):
                version = _replay_commodity(
                    latest_run,
                    commodity,
                    [run.run_time for run in commodity_runs],
                    version,
                )
    return version


def _replay_commodity(
    latest_run: VoyageRun, commodity: str, run_times: list[datetime], version: Version
) -> Version:
    with scratch_scope(latest_run.tables.spark):
        run = latest_run.for_commodity(commodity, max(run_times)).narrowed(
            min(run_times)
        )
        for run_time in run_times:
            version = _publish_figures(run.as_of(run_time), Draft(version))
    return version


def _publish_figures(run: VoyageRun, draft: Draft) -> Version:
    partition = f"{run.settings.commodity} {run.settings.run_time.isoformat()}"
    with scratch_scope(run.tables.spark):
        draft.replace(EXPORT_FIGURES, export_figures(run), part=partition)
    return draft.publish()


def export_figures(run: VoyageRun) -> DataFrame:
    """Sum the ``tonnes`` delivered to another country and the tonnes still at sea, by origin and departure month."""
    exports = (
        reconcile_movements(run)
        .where(F.col("origin") != F.col("destination"))
        .select("origin", "date_depart", "tonnes")
    )
    cargoes = with_published_quantity(run.open_cargoes, run.tables.vessel_tonnage)
    in_transit = filter_not_null(
        with_country(cargoes, run.tables.places, "poi_depart", "origin"), "origin"
    )
    combined = exports.unionByName(
        in_transit.select("origin", "date_depart", "quantity"), allowMissingColumns=True
    )
    totals = combined.groupBy(
        "origin", month_start("date_depart").alias("depart_month")
    ).agg(
        total_tonnes("tonnes").alias("tonnes"),
        total_tonnes("quantity").alias("open_tonnes"),
    )
    return totals.withColumns(
        {
            "cmdty": F.lit(run.settings.commodity),
            "date_run": moment(run.settings.run_time),
        }
    )


def export_revisions(version: Version) -> DataFrame:
    """Return the stored figures with the ``revision`` since the commodity's previous run (null for its first run).

    Once an origin and month appears, it gets a row in every later run, so removed figures also show up as revisions.
    """
    run_times: dict[str, list[datetime]] = {}
    for commodity, timestamp in map(str.split, version.parts(EXPORT_FIGURES)):
        run_times.setdefault(commodity, []).append(datetime.fromisoformat(timestamp))
    runs = F.coalesce(
        *(
            F.when(F.col("cmdty") == name, F.array(*map(moment, times)))
            for name, times in run_times.items()
        )
    )

    figures = version.read(EXPORT_FIGURES)
    series = figures.groupBy(*_SERIES_KEY).agg(F.min("date_run").alias("first_run"))
    run_spine = series.withColumn("date_run", F.explode(runs)).where(
        "date_run >= first_run"
    )
    filled = run_spine.join(figures, [*_SERIES_KEY, "date_run"], "left").fillna(
        0, ["tonnes", "open_tonnes"]
    )
    delta = F.col("tonnes") - F.lag("tonnes", default=0).over(
        Window.partitionBy(*_SERIES_KEY).orderBy("date_run")
    )
    revision = (
        F.when(F.col("date_run") > F.array_min(runs), delta)
        .cast(TOTAL_TONNES)
        .alias("revision")
    )
    return filled.select(
        "cmdty", "date_run", "origin", "depart_month", "tonnes", "open_tonnes", revision
    )
