"""Diagnostic queries for grain voyage matching, run against a directory of input tables.

Queries given a ``location`` read the tables published there instead of rerunning the matching. All of these except
``propose_overrides`` and ``overloaded_ships`` require a run that persisted its intermediate tables (``keep_workings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draughtline.diagnostics import consistency, gaps, overrides, proposals, thresholds
from draughtline.operators.timeline import BusyKeys
from draughtline.plans.publish import get_or_build_publication, get_or_create_run
from draughtline.settings import Settings
from draughtline.sources.scratch import materialize
from draughtline.sources.tables import Tables
from draughtline.trade.queries import cargo_movements


def calibrate_draught_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the draught drop at discharge by ship size class, the basis for the 8% threshold."""
    return thresholds.draught_drop_by_size_class(
        Tables(spark, folder), Settings.of(spark)
    )


def matching_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the loadings matched to a discharge across a range of search horizons and draught thresholds."""
    return thresholds.sweep_thresholds(
        Tables(spark, folder), settings=Settings.of(spark)
    )


def audit_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reports each override matches, to find overrides that match none or produce an invalid voyage."""
    return overrides.build_override_audit(
        Tables(spark, folder), Settings.of(spark).commodity
    )


def override_agreement(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Evaluate the automatic rules against the voyages that analysts entered manually."""
    return overrides.compare_overrides_to_rules(
        get_or_create_run(spark, folder, location)
    )


def propose_overrides(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Pair unmatched loadings with unmatched discharges and store them as proposed overrides for analyst review."""
    settings = Settings.of(spark)
    publication = get_or_build_publication(Tables(spark, folder), location, settings)
    return proposals.publish_proposals(publication, settings).read(
        proposals.PAIRED_REPORTS
    )


def unmatched_reasons(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return the reason each unmatched grain report has no voyage."""
    return gaps.explain_unmatched(get_or_create_run(spark, folder, location))


def coverage_breakdown(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Compute match coverage by reporting country and month, with subtotals."""
    return gaps.coverage_by_country(get_or_create_run(spark, folder, location).outcomes)


def destination_diversions(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Compare the declared destination country of cargoes with their final discharge country."""
    return gaps.summarize_diversions(get_or_create_run(spark, folder, location))


def unreported_voyages(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Infer likely grain shipments from AIS alone, for loadings that no published voyage covers."""
    return gaps.find_unreported_loadings(get_or_create_run(spark, folder, location))


def suggest_grain_places(spark: SparkSession, folder: str) -> DataFrame:
    """Find places where agents report grain operations that the place directory doesn't allow."""
    return gaps.find_unlisted_places(Tables(spark, folder), Settings.of(spark))


def infer_port_aliases(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """List declared port names without an alias, with an inferred city where enough voyages agree."""
    return gaps.infer_aliases(get_or_create_run(spark, folder, location))


def rule_yield(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Summarize each rule's contribution to the published table and how often an opposite-side report confirms it."""
    return consistency.summarize_matches_by_rule(
        get_or_create_run(spark, folder, location).shared
    )


def quantity_mismatches(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Find cargoes whose reported loaded and discharged tonnes differ by more than 5%."""
    return consistency.find_quantity_mismatches(
        get_or_create_run(spark, folder, location)
    )


def overloaded_ships(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Find ships whose concurrent movements exceed their capacity, a sign of double-counted cargo."""
    passages = cargo_movements(spark, folder, location).select(
        "imo", "date_depart", "date_arrive", "tonnes"
    )
    movements = materialize(passages, "movements")
    return consistency.find_overloaded_ships(
        movements,
        Tables(spark, folder).vessel_tonnage,
        BusyKeys.measure(movements, ["imo"]),
    )
