"""Predict the discharge country of cargoes that are still at sea."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.functions.text import LOAD, UNKNOWN
from draughtline.functions.times import moment
from draughtline.learning.models import (
    DEFAULT_CUTOFF,
    SCORE,
    TEST,
    TRAIN,
    fit_probability,
)
from draughtline.operators.joins import all_not_null, filter_not_null, lookup
from draughtline.plans.run import VoyageRun
from draughtline.sources.scratch import materialize
from draughtline.voyages.calls import with_country
from draughtline.voyages.links import OPEN_NOTE

# Features known at departure. Each votes for the most frequent destination of earlier cargoes with the same value.
# ``side`` is constant across loadings, so it always provides a fallback vote.
_FEATURE_COLUMNS = (
    "declared_name",
    "declared_country",
    "declared_region",
    "poi",
    "port_country",
    "imo",
    "side",
)
_NUM_FOLDS = 5


def predict_countries(run: VoyageRun, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Predict the discharge country of open voyages and of completed ones that departed at or after the cutoff.

    Each feature votes for a country, and the declared country gets a vote of its own. A logistic regression learns the
    weight of each vote. Votes for training reports are computed out of fold to avoid target leakage.
    """
    loads_df = materialize(_label_loadings(run, cutoff), "loads")
    is_train = F.col("row_use") == TRAIN
    country = F.col("country")
    fold = (
        F.when(is_train, F.pmod(F.xxhash64("imo", "date_depart"), F.lit(_NUM_FOLDS)))
        .otherwise(_NUM_FOLDS)
        .cast("int")
    )
    features = F.posexplode(
        F.array(*(F.col(name).cast("string") for name in _FEATURE_COLUMNS))
    ).alias("cue", "value")
    features_df = loads_df.select(
        "rec_id", "row_use", "actual", fold.alias("fold"), features
    )
    encoded_df = lookup(
        features_df,
        _out_of_fold_majorities(features_df.where(is_train)),
        ["cue", "value", "fold"],
    )

    train_countries_df = (
        loads_df.where(is_train).select(F.col("actual").alias("country")).distinct()
    )
    declared_df = lookup(
        loads_df.withColumnRenamed("declared_country", "country"),
        train_countries_df,
        ["country"],
        "left_semi",
    )
    keys = ["rec_id", "row_use", "actual", "country"]
    votes_df = encoded_df.select(*keys, "cue", "support").union(
        declared_df.select(*keys, F.lit(len(_FEATURE_COLUMNS)), F.lit(1.0))
    )
    support_aggs = {
        f"support_{i}": F.max(F.when(F.col("cue") == i, F.col("support")))
        for i in range(len(_FEATURE_COLUMNS) + 1)
    }
    candidates_df = materialize(
        votes_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in support_aggs.items())
        ),
        "votes",
    )

    probability = fit_probability(
        candidates_df,
        [F.col(name) for name in support_aggs],
        F.when(is_train, country == F.col("actual")),
    )
    top_country = F.min_by(country, F.struct(country.isNull(), -probability, country))
    predicted = F.coalesce(top_country, F.lit(UNKNOWN)).alias("predicted")
    return (
        candidates_df.where(~is_train)
        .groupBy("rec_id", "row_use", "actual")
        .agg(predicted)
    )


def _label_loadings(run: VoyageRun, cutoff: datetime) -> DataFrame:
    """Return loadings with their features, ``row_use`` split and ``actual`` label (the country of first arrival)."""
    links_df = with_country(
        run.shared.where(F.col("side") == LOAD),
        run.tables.places,
        "poi_arrive",
        "actual",
    )
    arrival = F.when(
        all_not_null("date_arrive", "actual"),
        F.struct("date_arrive", "poi_arrive", "actual"),
    )
    outcomes_df = links_df.groupBy("rec_id").agg(
        F.min(arrival).alias("first"),
        F.bool_or(F.col("note") == OPEN_NOTE).alias("under_way"),
    )
    loads_df = (
        filter_not_null(run.declared, "date_depart")
        .where(F.col("side") == LOAD)
        .groupBy(
            "rec_id",
            "imo",
            "poi",
            "port_country",
            "declared_name",
            "side",
            "date_depart",
        )
        .agg(
            F.min("country").alias("declared_country"),
            F.min("region").alias("declared_region"),
        )
        .join(outcomes_df, "rec_id")
    )
    arrival_time = F.col("first.date_arrive")
    departed_before_cutoff = F.col("date_depart") < moment(cutoff)
    split = (
        F.when(F.col("under_way"), SCORE)
        .when(departed_before_cutoff & (arrival_time < moment(cutoff)), TRAIN)
        .when(~departed_before_cutoff & arrival_time.isNotNull(), TEST)
    )
    return filter_not_null(
        loads_df.select(
            "rec_id",
            "date_depart",
            *_FEATURE_COLUMNS,
            split.alias("row_use"),
            "first.actual",
        ),
        "row_use",
    )


def _out_of_fold_majorities(train_df: DataFrame) -> DataFrame:
    """Return the most frequent out-of-fold country and its smoothed share (``support``) per feature, value and fold."""
    out_of_fold_counts = F.array(
        *(F.count_if(F.col("fold") != fold) for fold in range(_NUM_FOLDS + 1))
    )
    counts_df = train_df.groupBy("cue", "value", "actual").agg(
        out_of_fold_counts.alias("counts")
    )
    per_fold_df = counts_df.select(
        "cue", "value", "actual", F.posexplode("counts").alias("fold", "count")
    )
    return (
        per_fold_df.where(F.col("count") > 0)
        .groupBy("cue", "value", "fold")
        .agg(
            F.min_by("actual", F.struct(-F.col("count"), "actual")).alias("country"),
            (F.max("count") / (F.sum("count") + 2)).alias("support"),
        )
    )
