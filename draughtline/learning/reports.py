"""Impute missing report directions and quantities."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.functions.draught import draught_change, draught_changed, size_class
from draughtline.functions.text import DISCHARGE, LOAD
from draughtline.functions.times import moment
from draughtline.learning.models import (
    DEFAULT_CUTOFF,
    SCORE,
    TEST,
    TRAIN,
    fit_probability,
    with_hierarchical_median,
)
from draughtline.operators.joins import filter_not_null, lookup
from draughtline.operators.timeline import nearest_event, asof_join
from draughtline.plans.run import VoyageRun
from draughtline.sources.scratch import materialize
from draughtline.voyages.calls import with_handling
from draughtline.voyages.reports import (
    MIN_CARGO_TONNES,
    is_direction_missing,
    reported_arrival,
)

# Grouping keys for target encoding. Each group's historical log odds of loading versus discharge is a feature.
_GROUPING_KEYS = {
    "place": ("poi",),
    "city": ("port_country", "port_city"),
    "country": ("port_country",),
    "trade": ("port_country", "grade"),
}

# AIS reports 0 for a missing draught and this sentinel value, in metres, for one that is out of range.
_DRAUGHT_OUT_OF_RANGE = 25.5
_IMMERSION_STEPS = 40
_CALL_MATCH_TOLERANCE = timedelta(hours=72)


def predict_directions(run: VoyageRun, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Predict the probability ``p_load`` that a report is a loading from its location and the cargo handled there.

    The stated direction and the draughts are not features, as the model targets reports where neither is informative.
    """
    labelled_date = F.when(F.col("side").isNotNull(), F.col("operation_date"))
    split = (
        F.when(is_direction_missing(), SCORE)
        .when(labelled_date < moment(cutoff), TRAIN)
        .when(labelled_date.isNotNull(), TEST)
    )
    reports_df = filter_not_null(run.prepared.withColumn("row_use", split), "row_use")
    reports_df = reports_df.select(
        "rec_id", "row_use", "side", "poi", "port_country", "port_city", "grade"
    )
    reports_df = materialize(
        with_handling(reports_df, run.tables.place_cargo, run.settings.commodity),
        "reports",
    )

    label = F.when(F.col("row_use") == TRAIN, F.col("side") == LOAD)
    is_load, is_discharge = (
        F.coalesce(flag.cast("int"), F.lit(0)) for flag in (label, ~label)
    )
    # Leave-one-out encoding: exclude a training report from its own group, or the model would overfit to small groups.
    log_odds = F.log(
        (F.col("loadings") - is_load + 1) / (F.col("discharges") - is_discharge + 1)
    )
    features_df = reports_df
    for name, keys in _GROUPING_KEYS.items():
        counts_df = reports_df.groupBy(*keys).agg(
            F.sum(is_load).alias("loadings"), F.sum(is_discharge).alias("discharges")
        )
        features_df = (
            lookup(features_df, counts_df, keys)
            .withColumn(name, log_odds)
            .drop("loadings", "discharges")
        )
    features_df = materialize(features_df, "habits")

    p_load = fit_probability(
        features_df,
        [F.col(name) for name in (*_GROUPING_KEYS, "loads", "unloads")],
        label,
    )
    return features_df.where(F.col("row_use") != TRAIN).select(
        "rec_id",
        "row_use",
        F.col("side").alias("actual"),
        F.when(p_load >= 0.5, LOAD).otherwise(DISCHARGE).alias("predicted"),
        p_load.alias("p_load"),
    )


def predict_quantities(run: VoyageRun, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Predict each report's tonnes from the vessel's size and the relative draught change at the matching call."""
    run.build("numbered", "busy")
    quantity = F.col("quantity")
    dwt = F.col("dwt")
    operation_date = F.col("operation_date")
    is_valid = F.coalesce(quantity.between(MIN_CARGO_TONNES, dwt), F.lit(False))
    split = (
        F.when(~is_valid, SCORE)
        .when(operation_date < moment(cutoff), TRAIN)
        .when(operation_date.isNotNull(), TEST)
    )
    with_dwt_df = lookup(
        run.numbered,
        run.tables.vessel_tonnage.where(dwt >= MIN_CARGO_TONNES),
        ["imo"],
        "inner",
    )
    eligible_df = filter_not_null(
        with_dwt_df.withColumns({"row_use": split, "size": size_class()}), "row_use"
    )
    reports_df = eligible_df.select(
        "rec_id",
        "imo",
        "poi",
        quantity,
        dwt,
        "row_use",
        "size",
        reported_arrival().alias("time"),
    )
    reports_df = materialize(_with_immersion(reports_df, run), "cargoes")

    is_train = F.col("row_use") == TRAIN
    utilisation = (quantity / dwt).cast("double")
    levels = [["immersion"], ["immersion", "size"]]
    return with_hierarchical_median(
        reports_df.where(~is_train),
        reports_df.where(is_train),
        utilisation,
        levels,
        default=1.0,
    ).select(
        "rec_id",
        "row_use",
        dwt,
        F.when(is_valid, quantity).alias("actual"),
        (F.least("typical", F.lit(1.0)) * dwt).alias("predicted"),
    )


def _with_immersion(reports_df: DataFrame, run: VoyageRun) -> DataFrame:
    """Add ``immersion``: the nearest call's draught change as a binned share of its larger draught; null if unknown."""
    min_draught = F.least("draught_arrive", "draught_depart")
    max_draught = F.greatest("draught_arrive", "draught_depart")
    changed_df = run.tracked_calls.where(
        draught_changed() & (min_draught > 0) & (max_draught < _DRAUGHT_OUT_OF_RANGE)
    )
    call = F.struct(
        "time",
        F.floor(F.abs(draught_change()) * _IMMERSION_STEPS / max_draught).alias(
            "immersion"
        ),
    )
    calls_df = changed_df.withColumnRenamed("date_arrive", "time")
    events_df = calls_df.withColumns({"last": call, "next": call})
    joined_df = asof_join(
        reports_df,
        events_df,
        ["imo", "poi"],
        "time",
        run.busy,
        earlier=["last"],
        later=["next"],
        keep_incomplete=True,
    )
    nearest_call = nearest_event(
        "time", F.col("last"), F.col("next"), _CALL_MATCH_TOLERANCE
    )
    return joined_df.select(
        *reports_df.columns, nearest_call["immersion"].alias("immersion")
    )
