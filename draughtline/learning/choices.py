"""Predict which port call is a cargo's discharge, using the analysts' manual voyages as labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draughtline.functions.text import LOAD
from draughtline.functions.times import days_between, moment, time_bucket
from draughtline.learning.models import (
    DEFAULT_CUTOFF,
    SCORE,
    TEST,
    TRAIN,
    fit_probability,
)
from draughtline.operators.joins import flag_present, filter_not_null, lookup
from draughtline.operators.timeline import asof_join
from draughtline.plans.run import VoyageRun
from draughtline.sources.scratch import materialize
from draughtline.voyages.calls import with_city, with_region
from draughtline.voyages.rules import (
    DISCHARGE_RULES,
    MatchRule,
    area_of,
    explode_by_area,
)

# Calls that share these keys differ only in their arrival time.
_CANDIDATE_KEYS = ("imo", "poi_arrive", "dropped")


def predict_discharges(run: VoyageRun, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Predict the discharge call that analysts would enter for each loading that has a call within the horizon.

    A logistic regression trained on manual voyages before the cutoff ranks the calls within the horizon. Its weights
    are constrained so that arriving later can only lower a call's score. The earliest call per place and draught-drop
    flag therefore outranks the later ones, so an as-of join finds the overall best without cross joining a skewed
    vessel's reports with all of its calls.
    """
    candidates_df = materialize(
        add_candidate_features(generate_candidates(run), run, cutoff), "options"
    )
    return select_best_candidates(
        candidates_df, fit_candidate_probability(candidates_df)
    )


def generate_candidates(run: VoyageRun) -> DataFrame:
    """Return each loading's first call within the horizon per unloading place and ``dropped`` value."""
    run.build("briefs", "unloading_visits", "busy")
    horizon = run.settings.horizon
    departure = F.col("date_depart")
    bucket_size = max(int(horizon.total_seconds()), 1)
    calls_df = run.unloading_visits.selectExpr(
        "imo", "poi AS poi_arrive", "drops > 0 AS dropped", "date_arrive"
    )
    call_keys_df = calls_df.select(
        *_CANDIDATE_KEYS, time_bucket("date_arrive", bucket_size).alias("cell")
    ).distinct()

    buckets = F.explode(
        F.sequence(
            time_bucket(departure, bucket_size),
            time_bucket(departure + horizon, bucket_size),
        )
    )
    loads_df = filter_not_null(
        run.briefs.where(F.col("side") == LOAD), "date_depart"
    ).select("rec_id", "imo", departure)
    probe_df = lookup(
        loads_df.withColumn("cell", buckets), call_keys_df, ["imo", "cell"], "inner"
    )
    join_inputs = probe_df.withColumn("time", departure), calls_df.withColumn(
        "time", F.col("date_arrive")
    )
    joined_df = asof_join(
        *join_inputs, _CANDIDATE_KEYS, "time", run.busy, later=["date_arrive"]
    )
    in_same_bucket = time_bucket("date_arrive", bucket_size) == F.col("cell")
    return joined_df.where(
        in_same_bucket & (F.col("date_arrive") <= departure + horizon)
    ).drop("cell", "time")


def add_candidate_features(
    candidates_df: DataFrame, run: VoyageRun, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Add the features, the ``hit`` label and the ``row_use`` split to each candidate.

    For each rule, ``fits`` flags whether the call matches it, and ``behind`` whether both the call and an earlier
    candidate do.
    """
    by_report = explode_by_area(run.declared).groupBy(
        "rec_id", "operation_date", "port_country"
    )
    declared_df = by_report.agg(F.collect_set("area").alias("declared"))
    enriched_df = with_region(
        with_city(candidates_df, run.tables.places, "poi_arrive"), run.tables.countries
    )
    labelled_df = flag_present(
        enriched_df, run.manual, ["rec_id", "poi_arrive"], "hit"
    ).join(declared_df, "rec_id")
    window = Window.partitionBy("rec_id")
    sort_key = F.struct("date_arrive", "poi_arrive")

    def matches(rule: MatchRule) -> Column:
        in_area = F.coalesce(
            F.array_contains("declared", area_of(rule.level)), F.lit(False)
        )
        return in_area & F.col("dropped") if rule.needs_draught else in_area

    split = F.when(F.col("operation_date") < moment(cutoff), TRAIN).otherwise(TEST)
    later_match_flags = (
        matches(rule) & (sort_key > F.min(F.when(matches(rule), sort_key)).over(window))
        for rule in DISCHARGE_RULES
    )
    return labelled_df.select(
        *("rec_id", "date_depart", "date_arrive", "poi_arrive", "hit"),
        F.when(F.bool_or("hit").over(window), split).otherwise(SCORE).alias("row_use"),
        (F.col("country") == F.col("port_country")).alias("domestic"),
        F.array(*map(matches, DISCHARGE_RULES)).alias("fits"),
        F.array(*later_match_flags).alias("behind"),
    )


def fit_candidate_probability(candidates_df: DataFrame) -> Column:
    """Fit on the candidate features and return the probability that analysts would enter a candidate's place."""
    match_flags, later_match_flags = (
        [F.col(name)[i] for i in range(len(DISCHARGE_RULES))]
        for name in ("fits", "behind")
    )
    delay_features = [
        *later_match_flags,
        F.log1p(days_between("date_depart", "date_arrive")),
    ]
    label = F.when(F.col("row_use") == TRAIN, F.col("hit"))
    return fit_probability(
        candidates_df,
        [*match_flags, F.col("domestic")],
        label,
        drawbacks=delay_features,
    )


def select_best_candidates(candidates_df: DataFrame, probability: Column) -> DataFrame:
    """Return the most probable candidate per report, breaking ties by earliest arrival and then lowest place ID."""
    candidate = F.struct(
        "poi_arrive",
        "date_arrive",
        F.when(F.col("row_use") != SCORE, F.col("hit")).alias("hit"),
    )
    best = F.min_by(
        candidate, F.struct(-probability, "date_arrive", "poi_arrive")
    ).alias("pick")
    return (
        candidates_df.groupBy("rec_id", "row_use")
        .agg(best)
        .select("rec_id", "row_use", "pick.*")
    )
