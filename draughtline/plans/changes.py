"""Change detection between runs and incremental refresh of a stored voyage table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.functions.measures import total_tonnes
from draughtline.functions.times import moment
from draughtline.operators.joins import lookup, prefilter_by_keys
from draughtline.plans.publish import published
from draughtline.plans.run import VoyageRun
from draughtline.settings import Settings
from draughtline.sources.scratch import materialize, scratch_scope
from draughtline.sources.store import COMPACT_CODEC, Draft, Version
from draughtline.sources.tables import Tables
from draughtline.voyages.catalog import filter_by_commodity
from draughtline.voyages.history import CallHistory
from draughtline.voyages.links import MOVEMENT_KEY, OPEN_NOTE

_SHIP_VOYAGES = "ship_voyage_versions"
_REPLACED_SHIPS = "replaced_ships"


def compare_voyages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the voyages whose row count or total tonnes differs between two voyage tables.

    ``rec_id`` is not stable when new reports arrive, so voyages are keyed by ship, grade and passage.
    """
    is_after = F.col("later")
    quantity = F.col("quantity")
    combined = before.withColumn("later", F.lit(False)).unionByName(
        after.withColumn("later", F.lit(True))
    )
    measures = {
        "rows_before": F.count_if(~is_after),
        "rows_after": F.count_if(is_after),
        "tonnes_before": total_tonnes(F.when(~is_after, quantity)),
        "tonnes_after": total_tonnes(F.when(is_after, quantity)),
    }
    totals = combined.groupBy(*MOVEMENT_KEY).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    kind = (
        F.when(F.col("rows_before") == 0, "ADDED")
        .when(F.col("rows_after") == 0, "REMOVED")
        .otherwise("CHANGED")
    )
    changes = totals.where("rows_before <> rows_after OR tonnes_before <> tonnes_after")
    return changes.select(*MOVEMENT_KEY, kind.alias("change_kind"), *measures)


def store_ship_voyages(
    tables: Tables,
    location: str,
    settings: Settings = Settings(),
    history: CallHistory | None = None,
) -> Version:
    """Write a full snapshot of all ships' voyages as the baseline for later refreshes, discarding earlier ones."""
    draft = Draft(published(tables.spark, location, settings.commodity), COMPACT_CODEC)
    with scratch_scope(tables.spark):
        snapshot = draft.replace(
            _SHIP_VOYAGES, _build_ship_voyages(tables, settings, history, refresh=0)
        )
    draft.replace(_REPLACED_SHIPS, snapshot.select("imo", "refresh").limit(0))
    return draft.publish(
        refresh=0,
        open_since=settings.open_since.isoformat(),
        **_call_history_metadata(history),
    )


def refresh_ship_voyages(
    tables: Tables,
    location: str,
    since: datetime,
    settings: Settings = Settings(),
    history: CallHistory | None = None,
) -> Version:
    """Incrementally refresh the stored voyages of ships with reports loaded or calls started at or after ``since``.

    Only those ships are reprocessed, and only their new voyages and IMO numbers are written. Every rule applies within
    a single ship, so ``read_ship_voyages`` then matches a full run, provided that lookups, overrides and settings are
    unchanged and there are no late-arriving AIS rows. Calls have no ingestion timestamp, so a late or corrected call
    is detected only if its arrival time is at or after ``since``.

    If ``history`` is given, ``since`` applies to reports only. Calls are diffed against the version used to build the
    stored voyages, which detects late, corrected and deleted calls as well as changes to their ships and places.
    """
    draft = Draft(published(tables.spark, location, settings.commodity))
    if _SHIP_VOYAGES not in draft.base.tables:
        raise LookupError(f"no voyages are stored at {location} yet")
    metadata = draft.base.properties
    if history and metadata.get("calls_location") != history.version.location:
        raise LookupError(
            f"the voyages at {location} don't come from the calls at {history.version.location}"
        )
    refresh = metadata["refresh"] + 1
    call_changes = history and history.ships_changed_since(metadata["calls_version"])
    with scratch_scope(tables.spark):
        ships = find_changed_ships(
            tables, since, settings.commodity, call_changes
        ).withColumn("refresh", F.lit(refresh))
        changed = draft.append(
            _REPLACED_SHIPS, ships, F.lit("refreshes"), _latest_refresh_per_ship
        ).select("imo")
        voyages = _build_ship_voyages(
            _filter_to_ships(tables, changed),
            settings,
            history and history.of_ships(changed),
            refresh,
        )
        draft.append(_SHIP_VOYAGES, voyages, F.lit("refreshes"))
    return draft.publish(
        refresh=refresh,
        open_since=settings.open_since.isoformat(),
        **_call_history_metadata(history),
    )


def read_ship_voyages(version: Version) -> DataFrame:
    """Read each ship's current voyages, without ``rec_id``, which is not stable when new reports arrive.

    Rows from the latest refresh are flagged as ``refreshed``. If the run time has advanced, the other rows keep their
    ``update_time``, and any expired open voyages among them are filtered out.
    """
    latest_refreshes = _latest_refresh_per_ship(
        version.read(_REPLACED_SHIPS)
    ).withColumnRenamed("refresh", "replaced_by")
    voyages = lookup(
        version.read(_SHIP_VOYAGES), latest_refreshes, ["imo"], nulls_match=True
    )
    is_recent = F.col("date_depart") >= moment(
        datetime.fromisoformat(version.properties["open_since"])
    )
    current = voyages.where("refresh >= coalesce(replaced_by, 0)").where(
        (F.col("note") != OPEN_NOTE) | is_recent
    )
    is_refreshed = (F.col("refresh") > 0) & (
        F.col("refresh") == version.properties["refresh"]
    )
    return current.withColumn("refreshed", is_refreshed).drop("refresh", "replaced_by")


def find_changed_ships(
    tables: Tables,
    since: datetime,
    commodity: str,
    call_changes: DataFrame | None = None,
) -> DataFrame:
    """Return the ``imo`` values with a new report for the commodity or a new call. Unknown ships share one null row.

    If given, ``call_changes`` lists the ships with new or changed calls and replaces detection by arrival time.
    """
    reports = filter_by_commodity(
        tables.agent_reports.where(F.col("archive_time") >= moment(since)),
        tables,
        commodity,
    )
    if call_changes is None:
        call_changes = lookup(
            tables.port_calls.where(F.col("date_arrive") >= moment(since)),
            tables.vessels,
            ["vessel"],
        )
    return reports.select("imo").union(call_changes.select("imo")).distinct()


def _filter_to_ships(tables: Tables, ships: DataFrame) -> Tables:
    """Filter the inputs to ``ships``. The call prefilter's few false positives have no match in ``vessels``."""
    filtered = {
        name: materialize(
            lookup(getattr(tables, name), ships, ["imo"], "left_semi"),
            f"changed-{name}",
        )
        for name in ("vessels", "vessel_tonnage", "voyage_overrides")
    }
    reports = lookup(
        prefilter_by_keys(tables.agent_reports, ships, "imo"),
        ships,
        ["imo"],
        "left_semi",
        nulls_match=True,
    )
    return tables.replace(
        agent_reports=reports,
        port_calls=prefilter_by_keys(tables.port_calls, filtered["vessels"], "vessel"),
        **filtered,
    )


def _call_history_metadata(history: CallHistory | None) -> dict[str, str | int | None]:
    return {
        "calls_location": history and history.version.location,
        "calls_version": history and history.version.number,
    }


def _latest_refresh_per_ship(ships: DataFrame) -> DataFrame:
    return ships.groupBy("imo").agg(F.max("refresh").alias("refresh"))


def _build_ship_voyages(
    tables: Tables, settings: Settings, history: CallHistory | None, refresh: int
) -> DataFrame:
    return (
        VoyageRun(tables, settings, history=history)
        .voyages.drop("rec_id")
        .withColumn("refresh", F.lit(refresh))
    )
