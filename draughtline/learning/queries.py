"""Query entry points that run the models on the tables in a folder. The training cutoff is 1 July 2024.

Queries given a ``location`` read the voyages published there instead of rerunning the matching. All of those except
``predict_transit_time`` and ``forecast_exports`` require a run that persisted its intermediate tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draughtline.learning import (
    choices,
    destinations,
    exports,
    fleet,
    passages,
    reports,
)
from draughtline.plans.publish import get_or_create_run
from draughtline.settings import Settings
from draughtline.sources.tables import Tables
from draughtline.trade.queries import cargo_movements, export_pace


def predict_direction(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Classify grain reports as loadings or discharges where the draught doesn't determine the direction."""
    return reports.predict_directions(get_or_create_run(spark, folder, location))


def predict_quantity(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Estimate missing or implausible quantities from vessel size and draught change."""
    return reports.predict_quantities(get_or_create_run(spark, folder, location))


def predict_destination(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Predict the discharge country of cargoes that are still in transit."""
    return destinations.predict_countries(get_or_create_run(spark, folder, location))


def learn_discharge_choice(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Predict each cargo's discharge from the analysts' manual voyages, as a cross-check on the matching rules."""
    return choices.predict_discharges(get_or_create_run(spark, folder, location))


def predict_transit_time(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Predict a cargo's transit days to a given discharge place, using only information available at departure."""
    return passages.predict_transits(
        cargo_movements(spark, folder, location), Tables(spark, folder)
    )


def score_unusual_voyages(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Rank published voyages for manual review by how anomalous their route, duration and quantity are."""
    return passages.rank_anomalous_voyages(get_or_create_run(spark, folder, location))


def cluster_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Group vessels into four clusters by trading pattern."""
    return fleet.cluster_ships(
        Tables(spark, folder), commodity=Settings.of(spark).commodity
    )


def forecast_exports(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return a three-month forecast of each country's grain exports alongside the actuals."""
    return exports.forecast_monthly_tonnes(export_pace(spark, folder, location))
