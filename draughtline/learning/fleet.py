"""Cluster vessels by trading pattern."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.learning.models import UNTIL_CONVERGED
from draughtline.operators.joins import flag_present
from draughtline.settings import GRAIN
from draughtline.sources.scratch import materialize
from draughtline.sources.tables import Tables
from draughtline.voyages.calls import tracked_calls
from draughtline.voyages.layout import VISIT_KEY

_SEED = 7
_NEGLIGIBLE_SPREAD = 1e-12


def cluster_ships(
    tables: Tables, num_clusters: int = 4, commodity: str = GRAIN
) -> DataFrame:
    """Assign each vessel a k-means ``cluster_id`` from its visit count, place count and share of grain-place visits."""
    visits_df = tracked_calls(tables.port_calls, tables).select(*VISIT_KEY).distinct()
    commodity_places_df = tables.place_cargo.where(F.col("cmdty") == commodity)
    visit_counts_df = flag_present(
        visits_df.groupBy("imo", "poi").count(), commodity_places_df, ["poi"], "handles"
    )
    profiles_df = visit_counts_df.groupBy("imo").agg(
        F.sum("count").alias("visits"),
        F.count("*").alias("places_seen"),
        (
            F.sum(F.when(F.col("handles"), F.col("count")).otherwise(0))
            / F.sum("count")
        ).alias("grain_share"),
    )
    vessels_df = materialize(profiles_df.sortWithinPartitions("imo"), "ships")

    features = [F.log("visits"), F.log("places_seen"), F.col("grain_share")]
    feature_stats = vessels_df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
        if stddev is not None and stddev > _NEGLIGIBLE_SPREAD
    ]
    if not scaled_features:
        return vessels_df.withColumn("cluster_id", F.lit(0))
    features_df = vessels_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters,
        seed=_SEED,
        maxIter=UNTIL_CONVERGED,
        tol=1e-3,
        predictionCol="cluster_id",
    ).fit(features_df)
    return model.transform(features_df).drop("features")
