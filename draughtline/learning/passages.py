"""Transit time prediction and anomaly detection for published voyages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draughtline.functions.times import days_between, moment
from draughtline.learning.models import DEFAULT_CUTOFF, with_hierarchical_median
from draughtline.operators.joins import all_not_null, filter_not_null, lookup
from draughtline.operators.numbering import number_rows
from draughtline.plans.run import VoyageRun
from draughtline.settings import DraughtRule
from draughtline.sources.schemas import TOTAL_TONNES
from draughtline.sources.scratch import materialize
from draughtline.sources.tables import Tables
from draughtline.voyages.calls import with_region, with_route
from draughtline.voyages.links import MOVEMENT_KEY, OPEN_NOTE, PASSAGE_COLUMNS

# Grouping keys for comparing passages, from coarsest to finest.
_PASSAGE_LEVELS = (
    ("from_region", "to_region"),
    ("from_region", "to_region", "domestic", "small_ship"),
    ("origin", "destination", "small_ship"),
)

# Data quality errors that need correcting regardless of the anomaly score, most severe first.
IMPOSSIBLE = "IMPOSSIBLE"
INCOMPLETE = "INCOMPLETE"

# Lower bound on the spread, so that a deviation of about 10% stays normal even when other voyages are near-identical.
_MIN_SPREAD = 0.1


def predict_transits(
    movements_df: DataFrame, tables: Tables, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict transit days for movements departing at or after the cutoff, training on those that arrived before it."""
    passages_df = materialize(
        _add_passage_features(
            movements_df.select(*MOVEMENT_KEY, "origin", "destination"), tables
        ),
        "passages",
    )
    test_df = passages_df.where(F.col("date_depart") >= moment(cutoff))
    train_df = passages_df.where(F.col("date_arrive") < moment(cutoff))
    predictions_df = with_hierarchical_median(
        test_df, train_df, F.col("days"), _PASSAGE_LEVELS, default=0.0
    )
    return predictions_df.select(
        *MOVEMENT_KEY,
        F.col("days").alias("actual_days"),
        F.col("typical").alias("predicted_days"),
    )


def rank_anomalous_voyages(run: VoyageRun) -> DataFrame:
    """Rank the distinct published voyages by review priority, starting at 1, and add the ``main_reason``.

    Impossible voyages (arrival at or before departure) rank first, then incomplete ones (not open, but missing a time
    or place), then the rest. Each tier is ordered by ``score``, the sum of three anomaly scores. The route score is the
    log ratio of the count of the origin's most frequent destination to that of the voyage's destination. The duration
    and deadweight utilisation scores are the absolute log deviation from the typical value, divided by the median
    deviation. Null values score 0.
    """
    deviations_df = materialize(_score_voyages(run), "measured")
    scores = {"ROUTE": F.col("rarity")}
    for component, distance_col in (
        ("DURATION", "duration_distance"),
        ("QUANTITY", "quantity_distance"),
    ):
        median_distance = deviations_df.agg(
            F.percentile_approx(distance_col, 0.5)
        ).scalar()
        scores[component] = F.col(distance_col) / F.greatest(
            median_distance, F.lit(_MIN_SPREAD)
        )
    scores = {
        component: F.coalesce(score, F.lit(0.0)) for component, score in scores.items()
    }
    total_score = sum(scores.values())
    top_component = F.greatest(
        *(
            F.struct(score.alias("size"), F.lit(name).alias("name"))
            for name, score in scores.items()
        )
    )

    is_impossible = F.col("days") <= 0
    is_incomplete = (F.col("note") != OPEN_NOTE) & ~all_not_null(*PASSAGE_COLUMNS)
    reason = (
        F.when(is_impossible, IMPOSSIBLE)
        .when(is_incomplete, INCOMPLETE)
        .when(total_score > 0, top_component["name"])
    )
    # Materialize the small route table so that Spark has the size statistics it needs to broadcast it.
    route_rarity_df = materialize(_route_rarity_scores(deviations_df), "rarities")
    scored_df = lookup(
        deviations_df, route_rarity_df, ["origin", "destination"]
    ).select(
        *(
            "rec_id",
            "imo",
            *PASSAGE_COLUMNS,
            "note",
            "origin",
            "destination",
            "report_tonnes",
            "dwt",
            "days",
            "expected_days",
        ),
        *(
            score.alias(f"{component.lower()}_surprise")
            for component, score in scores.items()
        ),
        total_score.alias("score"),
        reason.alias("main_reason"),
        F.struct(
            F.when(is_impossible, 0).when(is_incomplete, 1).otherwise(2), -total_score
        ).alias("usualness"),
    )
    return number_rows(
        scored_df, ["usualness", "rec_id", *PASSAGE_COLUMNS], "rank"
    ).drop("usualness")


def _score_voyages(run: VoyageRun) -> DataFrame:
    """Return the distinct voyages with ``expected_days``, ``duration_distance`` and ``quantity_distance``."""
    voyages_df = materialize(run.by_ship(_distinct_voyages), "voyages")
    days = F.col("days")
    utilisation = F.try_divide(F.col("report_tonnes").cast("double"), "dwt")

    def log_distance(value: Column) -> Column:
        return F.abs(F.log(value / F.col("typical")))

    duration_df = with_hierarchical_median(
        voyages_df, voyages_df.where(days > 0), days, _PASSAGE_LEVELS, default=1.0
    ).withColumns(
        {
            "expected_days": F.when(days.isNotNull(), F.col("typical")),
            "duration_distance": log_distance(days),
        }
    )
    utilisation_df = with_hierarchical_median(
        duration_df,
        voyages_df.where(utilisation > 0),
        utilisation,
        [("small_ship",)],
        default=1.0,
    )
    return utilisation_df.withColumn("quantity_distance", log_distance(utilisation))


def _distinct_voyages(run: VoyageRun) -> DataFrame:
    deduplicated_df = run.shared.groupBy("rec_id", "imo", *PASSAGE_COLUMNS).agg(
        F.min("note").alias("note"),
        F.max(F.col("quantity") * F.col("shares"))
        .cast(TOTAL_TONNES)
        .alias("report_tonnes"),
    )
    return _add_passage_features(
        with_route(deduplicated_df, run.tables.places), run.tables
    )


def _add_passage_features(passages: DataFrame, tables: Tables) -> DataFrame:
    """Add ``days``, ``dwt`` and the grouping columns used to compare passages."""
    passages = with_region(passages, tables.countries, "origin", "from_region")
    passages = with_region(passages, tables.countries, "destination", "to_region")
    return lookup(passages, tables.vessel_tonnage, ["imo"]).withColumns(
        {
            "days": days_between("date_depart", "date_arrive"),
            "domestic": F.col("origin") == F.col("destination"),
            "small_ship": F.coalesce(
                F.col("dwt") < DraughtRule().shuttle_dwt, F.lit(False)
            ),
        }
    )


def _route_rarity_scores(voyages_df: DataFrame) -> DataFrame:
    route_counts_df = (
        filter_not_null(voyages_df, "origin", "destination")
        .groupBy("origin", "destination")
        .count()
    )
    max_count = F.max("count").over(Window.partitionBy("origin"))
    return route_counts_df.select(
        "origin", "destination", F.log(max_count / F.col("count")).alias("rarity")
    )
