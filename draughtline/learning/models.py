"""Shared estimators (logistic regression and hierarchical median) and train/test split constants."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.operators.joins import lookup
from draughtline.sources.scratch import materialize

# Models are trained on data before this time unless the caller passes another cutoff.
DEFAULT_CUTOFF = datetime(2024, 7, 1)

# Dataset splits: training, evaluation against a known label, and inference where the label is missing.
TRAIN = "TRAIN"
TEST = "TEST"
SCORE = "SCORE"

# An effectively unlimited ``maxIter``, so the optimiser stops only when it reaches its convergence tolerance.
UNTIL_CONVERGED = 2**31 - 1

# Spark scales coefficient bounds by the feature's standard deviation, so infinite bounds fail for a constant feature.
_COEFFICIENT_BOUND = 1e6

# The group size at which a group's own median has the same weight as the estimate from the coarser levels.
_SHRINKAGE_PRIOR_WEIGHT = 10


def fit_probability(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    drawbacks: Sequence[Column] = (),
) -> Column:
    """Fit a logistic regression on rows with a non-null ``label`` and return the predicted probability as a column.

    ``drawbacks`` are additional features whose coefficients are constrained to be non-positive. Null features are
    imputed as 0. Unless both classes are present, no model is fitted and every row gets the smoothed base rate.
    """
    feature_cols = [
        F.coalesce(feature.cast("double"), F.lit(0.0))
        for feature in (*features, *drawbacks)
    ]
    labelled_df = df.where(label.isNotNull())
    num_rows, num_positives = labelled_df.agg(F.count("*"), F.count_if(label)).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    train_df = labelled_df.select(
        array_to_vector(F.array(*feature_cols)), label.cast("double")
    ).toDF("features", "label")
    estimator = LogisticRegression(
        regParam=1 / num_rows, maxIter=UNTIL_CONVERGED, tol=1e-3
    )
    if drawbacks:
        upper_bounds = [_COEFFICIENT_BOUND] * len(features) + [0] * len(drawbacks)
        estimator.setUpperBoundsOnCoefficients(
            DenseMatrix(1, len(feature_cols), upper_bounds)
        )
        estimator.setLowerBoundsOnCoefficients(
            DenseMatrix(1, len(feature_cols), [-_COEFFICIENT_BOUND] * len(feature_cols))
        )
    model = estimator.fit(train_df)
    terms = (
        col * float(weight)
        for col, weight in zip(feature_cols, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def with_hierarchical_median(
    df: DataFrame,
    train_df: DataFrame,
    value: Column,
    levels: Sequence[Sequence[str]],
    default: float,
) -> DataFrame:
    """Add ``typical``: the median ``value`` of similar training rows, or ``default`` if there is no training data.

    ``levels`` lists grouping keys from coarsest to finest, which are joined with null-safe equality. The estimate
    starts at the global median and moves towards each finer group's median, with a weight that grows with group size.
    Rare or unseen groups therefore fall back to a coarser level. Medians minimise absolute error and are robust to
    outliers such as data entry errors.
    """
    group_cols = list(dict.fromkeys(name for level in levels for name in level))
    grouped = train_df.withColumn("_value", value).groupingSets(
        [[], *map(list, levels)], *group_cols
    )
    stats = F.struct(
        F.percentile_approx("_value", 0.5, 1_000).alias("median"),
        F.count("_value").alias("size"),
    )
    medians_df = materialize(
        grouped.agg(F.grouping_id().alias("_level"), stats.alias("_group")), "medians"
    )

    def get_level_stats(level: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(group_cols))
            if name not in level
        )
        return medians_df.where(F.col("_level") == grouping_id).select(*level, "_group")

    estimate = F.col("typical")
    median = F.col("_group.median")
    size = F.col("_group.size")
    df = df.withColumn(
        "typical",
        F.coalesce(get_level_stats([]).select(median).scalar(), F.lit(default)),
    )
    for level in levels:
        smoothed = F.coalesce(
            estimate + (median - estimate) * size / (size + _SHRINKAGE_PRIOR_WEIGHT),
            estimate,
        )
        df = (
            lookup(df, get_level_stats(level), level, nulls_match=True)
            .withColumn("typical", smoothed)
            .drop("_group")
        )
    return df
