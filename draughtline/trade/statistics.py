"""Trade flows, transit times, market shares and cumulative exports, aggregated from the movements table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draughtline.functions.measures import total_tonnes
from draughtline.functions.text import normalize_name
from draughtline.functions.times import SECONDS_PER_DAY, month_start, seconds_between
from draughtline.operators.joins import filter_not_null
from draughtline.operators.quantiles import exact_quantiles
from draughtline.operators.timeline import BusyKeys
from draughtline.sources.schemas import TOTAL_TONNES
from draughtline.sources.scratch import materialize

ROUTE = ("origin", "destination")


def monthly_flows(movements: DataFrame) -> DataFrame:
    """Aggregate movements, ships and tonnes by departure month and route, with the share of the origin's monthly tonnes."""
    flows = (
        filter_not_null(movements, *ROUTE)
        .groupBy(month_start("date_depart").alias("depart_month"), *ROUTE)
        .agg(
            F.count("*").alias("movements"),
            F.count_distinct("imo").alias("ships"),
            total_tonnes("tonnes").alias("tonnes"),
        )
    )
    origin_total = F.sum("tonnes").over(Window.partitionBy("depart_month", "origin"))
    return flows.withColumn("origin_share", _share_of(origin_total))


def transit_times(movements: DataFrame) -> DataFrame:
    """Compute the minimum, mean, median and 90th percentile transit time per route, in days."""
    seconds = seconds_between("date_depart", "date_arrive").alias("seconds")
    durations = materialize(
        filter_not_null(movements, *ROUTE).select(*ROUTE, seconds), "transits"
    )
    summary = exact_quantiles(
        durations,
        ROUTE,
        "seconds",
        BusyKeys.measure(durations, ROUTE),
        min=0.0,
        median=0.5,
        p90=0.9,
    )
    day_cols = (
        (F.col(name) / SECONDS_PER_DAY).alias(f"{name}_days")
        for name in ("min", "mean", "median", "p90")
    )
    return summary.select(*ROUTE, F.col("count").alias("movements"), *day_cols)


def largest_charterers(movements: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` charterers by tonnes per origin and year, with their share among all named charterers."""
    market_key = ["origin", "depart_year"]
    normalized = filter_not_null(movements, "origin").withColumns(
        {"charterer": normalize_name("charterer"), "depart_year": F.year("date_depart")}
    )
    charterers = materialize(
        normalized.where(F.col("charterer") != "")
        .groupBy(*market_key, "charterer")
        .agg(F.count("*").alias("movements"), total_tonnes("tonnes").alias("tonnes")),
        "charterers",
    )
    # Aggregate the totals separately, so each task shuffles only its local top N rows instead of a whole market.
    rank = F.row_number().over(
        Window.partitionBy(*market_key).orderBy(F.desc("tonnes"), "charterer")
    )
    top_ranked = charterers.withColumn("place_no", rank).where(
        F.col("place_no") <= top_n
    )
    totals = charterers.groupBy(*market_key).agg(F.sum("tonnes").alias("market_tonnes"))
    share = _share_of(F.col("market_tonnes")).alias("share")
    return top_ranked.join(totals, market_key).select(
        *market_key, "place_no", "charterer", "movements", "tonnes", share
    )


def cumulative_exports(movements: DataFrame) -> DataFrame:
    """Compute monthly, year-to-date and prior year-to-date export tonnes for every origin and month."""
    month = F.col("depart_month")
    exports = movements.where(F.col("origin") != F.col("destination"))
    by_month = exports.groupBy(
        "origin", month_start("date_depart").alias("depart_month")
    )
    monthly_totals = materialize(
        by_month.agg(F.sum("tonnes").alias("tonnes")), "exports"
    )

    calendar = monthly_totals.agg(
        F.sequence(F.min(month), F.max(month), F.expr("INTERVAL 1 MONTH"))
    ).scalar()
    origins = monthly_totals.select("origin").distinct().withColumn("months", calendar)
    month_spine = origins.select("origin", F.explode("months").alias("depart_month"))
    filled = month_spine.join(monthly_totals, ["origin", "depart_month"], "left")

    tonnes = F.coalesce("tonnes", F.lit(0)).cast(TOTAL_TONNES)
    ytd = F.sum(tonnes).over(Window.partitionBy("origin", F.year(month)).orderBy(month))
    with_ytd = filled.withColumns(
        {"tonnes": tonnes, "ytd_tonnes": ytd.cast(TOTAL_TONNES)}
    )
    prior_ytd = F.lag("ytd_tonnes", 12).over(
        Window.partitionBy("origin").orderBy(month)
    )
    return with_ytd.withColumn("prior_ytd_tonnes", prior_ytd)


def _share_of(total: Column) -> Column:
    return F.try_divide(F.col("tonnes").cast("double"), total.cast("double"))
