"""Apply the suggested repairs to the reports, rerun matching and compare the results with the baseline run."""

from __future__ import annotations

from functools import partial
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.text import NEXT_PORT_PLACEHOLDERS, normalize_name
from draughtline.operators.joins import cluster_key, filter_not_null, join_on, lookup
from draughtline.plans.publish import publish_run, published
from draughtline.plans.run import VoyageRun
from draughtline.quality.identities import find_nearest_calls, recover_ship_numbers
from draughtline.quality.names import suggest_aliases
from draughtline.session import run_concurrently
from draughtline.sources.scratch import materialize
from draughtline.sources.store import Draft, Version
from draughtline.voyages.links import PASSAGE_COLUMNS

REPAIR_LOG = "repair_log"
REPAIR_EFFECTS = "repair_effects"

_LOG_SCHEMA = (
    "array<struct<step: string, field: string, old_value: string, new_value: string>>"
)


def publish_repaired(baseline: VoyageRun, location: str) -> Version:
    """Publish a run over the repaired reports to ``<location>/repaired``, separately from the baseline results.

    In addition to the run's five tables, this writes ``repair_log`` (one row per replaced value) and
    ``repair_effects`` (one row per report, with its status in both runs).
    """
    tables = baseline.tables
    settings = baseline.settings
    tables.require_valid()
    repaired = repair_reports(baseline)
    # If the repairs turn a ship into a hot key, the two runs partition their calls differently and can't share them.
    if repaired.busy == baseline.busy:
        baseline = baseline.narrowed(settings.run_time, repaired)
        repaired = repaired.on_calls_of(baseline)
    reports = repaired.numbered
    run_concurrently(tables.spark, lambda: baseline.shared, lambda: repaired.shared)

    draft = Draft(published(tables.spark, f"{location}/repaired", settings.commodity))
    draft.replace(
        REPAIR_LOG,
        reports.select("rec_id", F.inline("log")).where("NOT old_value <=> new_value"),
    )
    repair_steps = reports.select(
        "rec_id", F.concat_ws(",", F.array_distinct("log.step")).alias("repairs")
    )
    draft.replace(
        REPAIR_EFFECTS,
        repair_steps.join(_compute_repair_effects(baseline, repaired), "rec_id"),
    )
    return publish_run(repaired, draft)


def repair_reports(run: VoyageRun) -> VoyageRun:
    """Return a run whose numbered reports have their IMO number, call and declared ports repaired, in that order.

    Repairs are recorded in the ``log`` column. Only a new IMO number moves a report to another partition; the other
    repairs leave it co-located with the ship's calls.
    """
    tables = run.tables
    reports = run.by_ship(attrgetter("numbered"))
    ships = recover_ship_numbers(reports, tables).selectExpr(
        "rec_id", "reported_imo AS imo", "imo AS new_imo"
    )
    imo_repaired = run.with_reports(
        run.by_ship(
            partial(_repair_ship_numbers, materialize(ships, "recovered-ships"))
        )
    )

    suggestions = filter_not_null(
        suggest_aliases(tables.agent_reports, tables.port_aliases), "suggestion"
    )
    corrections = materialize(
        suggestions.where(~F.col("declared_name").isin(*NEXT_PORT_PLACEHOLDERS)),
        "spellings",
    )
    return imo_repaired.revised(
        lambda sub_run: _repair_ports(_repair_calls(sub_run), corrections)
    )


def _repair_ship_numbers(ships: DataFrame, run: VoyageRun) -> DataFrame:
    reports = run.numbered.withColumn("log", F.array().cast(_LOG_SCHEMA))
    join_key = cluster_key("rec_id")
    return _apply_repairs(
        join_on(reports, ships.select(*join_key, "new_imo").dropna(), join_key, "left"),
        "IMO",
        "imo",
    )


def _repair_calls(run: VoyageRun) -> DataFrame:
    reports = run.numbered
    join_key = cluster_key("rec_id")
    nearest_calls = filter_not_null(
        find_nearest_calls(reports, run.tables, run=run), "call_poi"
    )
    repair_exprs = (
        "call_poi AS new_poi",
        "call_arrive AS new_date_arrive",
        "call_depart AS new_date_depart",
    )
    calls = run.store(nearest_calls.selectExpr(*join_key, *repair_exprs), "linked")
    return _apply_repairs(
        join_on(reports, calls, join_key, "left"),
        "CALL",
        "poi",
        "date_arrive",
        "date_depart",
    )


def _repair_ports(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    for column in ("next_port", "previous_port"):
        normalized = reports.withColumn("declared_name", normalize_name(column))
        joined = lookup(
            normalized,
            corrections.selectExpr("declared_name", f"suggestion AS new_{column}"),
            ["declared_name"],
        )
        reports = _apply_repairs(joined, "PORT", column).drop("declared_name")
    return reports


def _apply_repairs(reports: DataFrame, step: str, *fields: str) -> DataFrame:
    """Overwrite each field with ``new_<field>`` where that is not null, and append the change to ``log``."""
    for field in fields:
        old_value = F.col(field)
        new_value = F.col(f"new_{field}")
        log_entry = F.array(
            F.struct(F.lit(step), F.lit(field), old_value, new_value)
        ).cast(_LOG_SCHEMA)
        log = F.when(new_value.isNull(), F.col("log")).otherwise(
            F.concat("log", log_entry)
        )
        reports = reports.withColumns(
            {field: F.coalesce(new_value, old_value), "log": log}
        ).drop(f"new_{field}")
    return reports


def _compute_repair_effects(baseline: VoyageRun, repaired: VoyageRun) -> DataFrame:
    """Return each report's status in both runs and whether its set of published passages changed."""

    def status_column(name: str) -> Column:
        status = F.when(F.col("published"), "PUBLISHED").when(
            F.col("duplicate"), "DUPLICATE"
        )
        return status.otherwise("UNMATCHED").alias(name)

    passages = baseline.shared.select(
        "rec_id", *PASSAGE_COLUMNS, F.lit(False).alias("repaired")
    )
    passages = passages.union(
        repaired.shared.select("rec_id", *PASSAGE_COLUMNS, F.lit(True))
    )
    passage_diff = passages.groupBy("rec_id", *PASSAGE_COLUMNS).agg(
        (F.min("repaired") == F.max("repaired")).alias("in_one_run")
    )
    changes = passage_diff.groupBy("rec_id").agg(
        F.bool_or("in_one_run").alias("voyage_changed")
    )
    statuses = baseline.outcomes.select("rec_id", status_column("status_before"))
    # Publishing the run materializes ``set_aside`` anyway, and any report not in it is PUBLISHED.
    statuses = statuses.join(
        repaired.set_aside.select("rec_id", status_column("status_after")),
        "rec_id",
        "left",
    )
    return statuses.join(changes, "rec_id", "left").fillna(
        {"status_after": "PUBLISHED", "voyage_changed": False}
    )
