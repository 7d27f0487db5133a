"""Vessel traffic analytics queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draughtline.settings import Settings
from draughtline.sources.scratch import scratch_path
from draughtline.sources.store import open_version
from draughtline.sources.tables import Tables
from draughtline.traffic import network, ports, ships
from draughtline.traffic.utilisation import compute_fleet_utilisation
from draughtline.voyages.history import store_calls, stored_calls


def vessel_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's sequence of sea legs, with the last cargo operation before each leg."""
    return ships.build_sea_legs(Tables(spark, data_dir))


def fleet_utilisation(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Compute monthly port, laden and ballast hours per vessel from the call store, populating it first if needed."""
    tables = Tables(spark, data_dir)
    store_path = store_path or scratch_path(spark, "calls")
    history = (
        stored_calls(spark, store_path)
        if open_version(spark, store_path).number
        else store_calls(tables, store_path)
    )
    return compute_fleet_utilisation(history, tables.vessel_tonnage)


def shuttle_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels that shuttle between two cities, which makes their voyages easy to mismatch."""
    return ships.find_shuttles(Tables(spark, data_dir))


def port_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vessel count and time in port per place and day."""
    return ports.compute_daily_occupancy(Tables(spark, data_dir).port_calls)


def port_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long vessels wait before loading or discharging grain, per port and month."""
    return ports.compute_waiting_times(Tables(spark, data_dir), Settings.of(spark))


def approx_distinct_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct vessels calling in each country, per month and overall."""
    return ports.estimate_distinct_vessels(Tables(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stay duration quantiles for each place."""
    return ports.estimate_stay_quantiles(Tables(spark, data_dir).port_calls)


def approx_busiest_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently declared port-to-port lanes among the high-cardinality free-text combinations."""
    return ports.find_frequent_lanes(Tables(spark, data_dir).agent_reports)


def port_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank places by their centrality in the vessel movement graph."""
    return network.rank_places(vessel_legs(spark, data_dir))


def shortest_sailing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest sailing times between all connected cities, including pairs with no direct leg."""
    tables = Tables(spark, data_dir)
    return network.sailing_times(ships.build_sea_legs(tables), tables.places)


def port_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trading areas from traffic alone, as an alternative to the fixed regions used in matching."""
    tables = Tables(spark, data_dir)
    return network.find_trading_areas(ships.build_sea_legs(tables), tables.places)
