"""Data quality queries over the input tables in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draughtline.plans.run import VoyageRun
from draughtline.quality import draughts, identities, inputs, names, repairs
from draughtline.settings import Settings
from draughtline.sources.scratch import scratch_path
from draughtline.sources.tables import Tables


def validate_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows that fail each of ten checks. Raises on a schema mismatch or a unique key violation."""
    tables = Tables(spark, input_dir)
    tables.require_valid()
    return inputs.count_check_failures(tables)


def quarantine_reports(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Publish valid and rejected reports together, and return the rejected ones with their reasons."""
    version = inputs.quarantine(
        Tables(spark, input_dir), location or scratch_path(spark, "quarantine")
    )
    return version.read(inputs.QUARANTINE)


def source_file_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return uniqueness, completeness and timeliness metrics for each agent spreadsheet."""
    return inputs.profile_source_files(Tables(spark, input_dir).agent_reports)


def overlapping_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find IMO numbers with overlapping AIS stays, a sign of shared identities or overlapping places."""
    return identities.find_overlapping_stays(Tables(spark, input_dir))


def link_reports_to_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the nearest AIS call within 72 hours for each grain report that has no exact match."""
    run = VoyageRun.over(spark, input_dir)
    return identities.find_nearest_calls(run.numbered, run.tables)


def recover_missing_imo(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the IMO number for each grain report where it is missing or unknown."""
    run = VoyageRun.over(spark, input_dir)
    return identities.recover_ship_numbers(run.numbered, run.tables)


def vessel_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group IMO numbers that agents confuse with each other."""
    return identities.group_ship_identities(Tables(spark, input_dir).agent_reports)


def suggest_port_aliases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return declared port names missing from the alias table, each with the closest known name."""
    tables = Tables(spark, input_dir)
    return names.suggest_aliases(tables.agent_reports, tables.port_aliases)


def similar_party_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find name variants that probably refer to the same charterer, supplier or receiver."""
    return names.find_similar_parties(Tables(spark, input_dir).agent_reports)


def repair_call_draughts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing and stale draughts from adjacent calls; return each call with any grain operation this reveals."""
    return draughts.repair_draughts(Tables(spark, input_dir), Settings.of(spark))


def rematch_repaired_reports(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Return how each grain report's match result changes under the suggested IMO, call and port repairs."""
    location = location or scratch_path(spark, "published")
    return repairs.publish_repaired(VoyageRun.over(spark, input_dir), location).read(
        repairs.REPAIR_EFFECTS
    )
