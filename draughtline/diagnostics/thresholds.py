"""Diagnostics for tuning the draught rule and the search horizon."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.draught import (
    draught_change,
    draught_drop,
    draught_decreased,
    size_class,
)
from draughtline.functions.measures import exact_mean
from draughtline.functions.text import LOAD
from draughtline.functions.times import SECONDS_PER_DAY, seconds_between
from draughtline.operators.timeline import asof_join
from draughtline.settings import Settings
from draughtline.sources.scratch import materialize
from draughtline.sources.tables import Tables
from draughtline.voyages.calls import find_skewed_vessels, enrich_with_cargo_flags
from draughtline.voyages.reports import get_reports_with_direction


def draught_drop_by_size_class(
    tables: Tables, settings: Settings = Settings()
) -> DataFrame:
    """Return the mean draught drop at unloading places and the count of calls passing the rule, per size class."""
    decreased_df = tables.port_calls.where(
        draught_decreased() & (F.col("draught_depart") > 0)
    )
    stats_df = (
        enrich_with_cargo_flags(decreased_df, tables, settings)
        .where("unloads")
        .groupBy(size_class().alias("size_class"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if("draught_drop").alias("passing"),
            exact_mean(-draught_change()).alias("mean_fall"),
            exact_mean("draught_arrive").alias("mean_draught"),
        )
    )
    return stats_df.withColumn("ratio", F.col("mean_fall") / F.col("mean_draught"))


def sweep_thresholds(
    tables: Tables,
    settings: Settings = Settings(),
    horizon_days: Sequence[int] = (20, 40, 80, 120),
    drop_percents: Sequence[int] = (4, 8, 12, 16),
) -> DataFrame:
    """Return the count of matched loadings and the mean days to discharge for each horizon and draught threshold.

    A discharge at any unloading place counts as a match. A single as-of join finds each loading's first discharge for
    all thresholds; the horizons are then applied as filters on its result.
    """
    loads_df = get_reports_with_direction(tables, settings.commodity).where(
        F.col("side") == LOAD
    )
    departures_df = materialize(
        loads_df.groupBy("imo", "date_depart").agg(F.count("*").alias("reports")),
        "departures",
    )
    rules = {
        percent: replace(settings.draught, fall_ratio=Decimal(percent) / 100)
        for percent in drop_percents
    }
    drop_times = {
        f"first_{percent}": F.when(draught_drop(rule), F.col("time"))
        for percent, rule in rules.items()
    }
    calls_df = enrich_with_cargo_flags(
        tables.port_calls, tables, settings
    ).withColumnRenamed("date_arrive", "time")
    discharges_df = (
        calls_df.where("unloads")
        .withColumns(drop_times)
        .where(F.coalesce(*drop_times).isNotNull())
    )
    probe_df = departures_df.withColumn(
        "time", F.col("date_depart") + settings.shortest_passage
    )
    skewed_df = find_skewed_vessels(tables, departures_df)
    joined_df = asof_join(
        probe_df,
        discharges_df,
        ["imo"],
        "time",
        skewed_df,
        later=list(drop_times),
        keep_incomplete=True,
    )

    def build_metrics(days: int, percent: int) -> Column:
        first_discharge = F.col(f"first_{percent}")
        matched = F.when(
            first_discharge <= F.col("date_depart") + timedelta(days=days),
            F.col("reports"),
        )
        total_seconds = F.sum(
            matched * seconds_between("date_depart", first_discharge)
        ).cast("double")
        return F.struct(
            F.lit(days).alias("horizon_days"),
            F.lit(percent).alias("drop_percent"),
            F.coalesce(F.sum("reports"), F.lit(0)).alias("reports"),
            F.coalesce(F.sum(matched), F.lit(0)).alias("matched"),
            (total_seconds / F.sum(matched) / SECONDS_PER_DAY).alias("mean_days"),
        )

    metrics = F.array(
        *(
            build_metrics(days, percent)
            for days in horizon_days
            for percent in drop_percents
        )
    )
    return joined_df.agg(metrics.alias("outcomes")).select(F.inline("outcomes"))
