"""Graph analytics on the shipping network, with places as nodes and legs as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.functions.times import SECONDS_PER_HOUR, seconds_between
from draughtline.operators.communities import find_communities
from draughtline.operators.graphs import page_rank, shortest_paths
from draughtline.operators.joins import filter_not_null, lookup
from draughtline.operators.quantiles import exact_quantiles
from draughtline.operators.timeline import BusyKeys
from draughtline.sources.scratch import materialize
from draughtline.voyages.calls import with_city, with_country

_EDGE_COLUMNS = ("source", "target")


def rank_places(legs: DataFrame) -> DataFrame:
    """Compute each place's inbound and outbound leg counts and its PageRank ``score``, weighting edges by leg count."""
    edges = _count_legs(legs)
    inbound = edges.select(
        F.col("target").alias("poi"),
        F.col("weight").alias("legs_in"),
        F.lit(0).alias("legs_out"),
    )
    endpoints = inbound.union(edges.select("source", F.lit(0), "weight"))
    degrees = endpoints.groupBy("poi").agg(
        F.sum("legs_in").alias("legs_in"), F.sum("legs_out").alias("legs_out")
    )
    return degrees.join(page_rank(edges).withColumnRenamed("node", "poi"), "poi")


def find_trading_areas(legs: DataFrame, places: DataFrame) -> DataFrame:
    """Detect each place's ``community`` from the legs only, and add its country for comparison."""
    communities = find_communities(_count_legs(legs)).withColumnRenamed("node", "poi")
    return with_country(communities, places, "poi", "country").select(
        "poi", "country", "community"
    )


def sailing_times(legs: DataFrame, places: DataFrame) -> DataFrame:
    """Compute the shortest-path sailing ``hours`` between all cities over known routes, and the ``direct_hours``."""
    routes = materialize(_build_routes(legs, places), "routes")
    direct_routes = routes.withColumnRenamed("length", "direct")
    paths = shortest_paths(routes).join(direct_routes, list(_EDGE_COLUMNS), "left")
    enriched = with_city(
        with_city(paths, places, "source", "from_"), places, "target", "to_"
    )
    return enriched.select(
        *("from_country", "from_city", "to_country", "to_city"),
        (F.col("length") / SECONDS_PER_HOUR).alias("hours"),
        (F.col("direct") / SECONDS_PER_HOUR).alias("direct_hours"),
    )


def _build_routes(legs: DataFrame, places: DataFrame) -> DataFrame:
    """Compute median transit seconds for city pairs sailed by at least two ships. A city's ID is its lowest poi."""
    city_key = ["lo_country_code", "lo_city_code"]
    city_ids = (
        filter_not_null(places, *city_key)
        .groupBy(*city_key)
        .agg(F.min("poi").alias("name"))
    )
    edges = legs.where(F.col("date_arrive") > F.col("date_depart"))
    for poi_col, endpoint in (("poi_depart", "source"), ("poi_arrive", "target")):
        enriched = lookup(
            edges, places.withColumnRenamed("poi", poi_col), [poi_col], "inner"
        )
        edges = lookup(
            enriched, city_ids.withColumnRenamed("name", endpoint), city_key, "inner"
        ).drop(*city_key)
    seconds = seconds_between("date_depart", "date_arrive").alias("seconds")
    durations = materialize(
        edges.where(F.col("source") != F.col("target")).select(
            *_EDGE_COLUMNS, "imo", seconds
        ),
        "crossings",
    )

    medians = exact_quantiles(
        durations,
        _EDGE_COLUMNS,
        "seconds",
        BusyKeys.measure(durations, _EDGE_COLUMNS),
        length=0.5,
    )
    route_flags = durations.groupBy(*_EDGE_COLUMNS).agg(
        (F.min("imo") != F.max("imo")).alias("by_several")
    )
    return medians.join(
        route_flags.where("by_several"), list(_EDGE_COLUMNS), "left_semi"
    ).select(*_EDGE_COLUMNS, "length")


def _count_legs(legs: DataFrame) -> DataFrame:
    non_loop_legs = legs.where(F.col("poi_depart") != F.col("poi_arrive"))
    return materialize(
        non_loop_legs.groupBy("poi_depart", "poi_arrive")
        .count()
        .toDF(*_EDGE_COLUMNS, "weight"),
        "edges",
    )
