"""Deduplicate voyages into movements: one row per passage and grade, across all load and discharge reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.functions.text import LOAD, parse_side
from draughtline.functions.times import TICK
from draughtline.operators.graphs import follow_to_end
from draughtline.operators.joins import (
    cluster_key,
    fits_broadcast,
    filter_not_null,
    join_on,
    lookup,
)
from draughtline.operators.timeline import BusyKeys, asof_join
from draughtline.plans.run import VoyageRun
from draughtline.sources.schemas import TOTAL_TONNES
from draughtline.sources.scratch import materialize
from draughtline.voyages.calls import with_city, with_country, with_route
from draughtline.voyages.links import MOVEMENT_KEY
from draughtline.voyages.outputs import with_published_quantity

# Target voyage rows per partition, small enough for a task to aggregate in memory.
_VOYAGES_PER_TASK = 200_000


def reconcile_movements(run: VoyageRun) -> DataFrame:
    """Build the movements of a run without materializing duplicate voyage rows."""
    return run.by_ship(_build_run_movements)


def _build_run_movements(run: VoyageRun) -> DataFrame:
    links = with_published_quantity(run.shared, run.tables.vessel_tonnage)
    join_key = cluster_key("rec_id")
    enriched = join_on(
        links, run.numbered.select(*join_key, "archive_time", "charterer"), join_key
    )
    return build_movements(
        enriched.withColumn("quantity", F.col("quantity") * F.col("copies")),
        run.tables.places,
    )


def filter_complete_passages(voyages: DataFrame) -> DataFrame:
    """Keep voyages where both places are known and the arrival is later than the departure."""
    return filter_not_null(voyages, "poi_depart", "poi_arrive").where(
        F.col("date_arrive") > F.col("date_depart")
    )


def build_movements(voyages: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per complete passage and grade, with the tonnes and charterer of its primary report.

    Load reports take precedence over discharge reports, and ties go to the most recently received report.
    """
    report_cols = (
        (parse_side("direction") == LOAD).alias("is_load"),
        "archive_time",
        "rec_id",
        "charterer",
    )
    tonnes = F.sum("quantity").cast(TOTAL_TONNES).alias("tonnes")
    report_totals = (
        filter_complete_passages(voyages)
        .groupBy(*MOVEMENT_KEY, *report_cols)
        .agg(tonnes)
    )
    movements = report_totals.groupBy(*MOVEMENT_KEY).agg(
        F.max(
            F.struct("is_load", "archive_time", "rec_id", "charterer", "tonnes")
        ).alias("leading"),
        F.count("*").alias("reports"),
        (F.min("is_load") != F.max("is_load")).alias("both_ends"),
    )
    primary_cols = ("leading.rec_id", "leading.charterer", "leading.tonnes")
    enriched = with_route(movements, places)
    return enriched.select(
        *MOVEMENT_KEY, "origin", "destination", *primary_cols, "reports", "both_ends"
    )


def build_movements_from_stored(voyages: DataFrame, places: DataFrame) -> DataFrame:
    """Run ``build_movements`` on stored voyages. Both aggregations share one shuffle by ship, except for hot keys."""
    if fits_broadcast(voyages):
        return build_movements(voyages, places)
    is_hot_key = BusyKeys.measure(voyages, ["imo"]).holds_row()
    num_partitions = max(
        voyages.sparkSession.sparkContext.defaultParallelism,
        voyages.count() // _VOYAGES_PER_TASK,
    )
    non_skewed = (
        filter_complete_passages(voyages)
        .where(~is_hot_key)
        .repartition(num_partitions, "imo")
    )
    return build_movements(non_skewed, places).unionByName(
        build_movements(voyages.where(is_hot_key), places)
    )


def trace_origins(
    movements: DataFrame,
    places: DataFrame,
    max_storage_time: timedelta = timedelta(days=30),
    also: Sequence[str] = (),
) -> DataFrame:
    """Trace each movement back to the first loading of its cargo and count the transshipments (``hops``) since.

    A movement's feeder is the latest movement that delivered the same grade to its departure city, at most
    ``max_storage_time`` before it departed. Columns listed in ``also`` are passed through.
    """
    # Traverse the chains by surrogate ID, which is much smaller than the composite movement key.
    with_ids = movements.select(
        F.monotonically_increasing_id().alias("source"), *MOVEMENT_KEY, *also
    )
    nodes = materialize(with_ids, "movements")
    loadings = nodes.select("source", "poi_depart", "date_depart").toDF(
        "target", "first_poi", "first_depart"
    )
    chains = lookup(
        follow_to_end(_build_feeder_edges(nodes, places, max_storage_time)),
        loadings,
        ["target"],
        "inner",
    )
    has_feeder = F.col("hops").isNotNull()
    traced = nodes.join(chains, "source", "left").withColumns(
        {
            "hops": F.coalesce("hops", F.lit(0)),
            "first_poi": F.when(has_feeder, F.col("first_poi")).otherwise(
                F.col("poi_depart")
            ),
            "first_depart": F.when(has_feeder, F.col("first_depart")).otherwise(
                F.col("date_depart")
            ),
        }
    )
    enriched = with_country(traced, places, "first_poi", "first_origin")
    return enriched.select(
        *MOVEMENT_KEY, "hops", "first_poi", "first_origin", "first_depart", *also
    )


def _build_feeder_edges(
    movements: DataFrame, places: DataFrame, max_storage_time: timedelta
) -> DataFrame:
    """Build an edge from each movement to its feeder. Ties on arrival time go to the lowest movement key."""
    join_key = ["grade", "country", "city"]
    departure = F.col("date_depart")
    time = F.col("time")
    departures = with_city(movements, places, "poi_depart").select(
        *join_key, (departure + TICK).alias("time"), "source"
    )
    # Invert each key component so that the lowest key sorts highest.
    imo_order = (F.isnull("imo"), F.bitwise_not("imo"))
    poi_order = map(F.bitwise_not, ("poi_depart", "poi_arrive"))
    feeder = F.struct(time, *imo_order, time - departure, *poi_order, "source").alias(
        "feeder"
    )
    arrivals = with_city(movements, places, "poi_arrive").withColumnRenamed(
        "date_arrive", "time"
    )
    hot_keys = BusyKeys.measure(
        departures.select(*join_key).union(arrivals.select(*join_key)), join_key
    )
    joined = asof_join(
        departures,
        arrivals.select(*join_key, time, feeder),
        join_key,
        "time",
        hot_keys,
        earlier=["feeder"],
    )
    within_window = joined.where(F.col("feeder.time") >= time - TICK - max_storage_time)
    return within_window.select("source", F.col("feeder.source").alias("target"))
