"""Forecast monthly exports per country."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draughtline.learning.models import DEFAULT_CUTOFF
from draughtline.sources.scratch import materialize


def forecast_monthly_tonnes(
    monthly_df: DataFrame, cutoff: datetime = DEFAULT_CUTOFF, months: int = 3
) -> DataFrame:
    """Forecast each origin's tonnes for ``months`` months, starting with the cutoff month.

    The input must be a gap-free monthly series per origin. The baseline is the trailing twelve-month mean. The forecast
    adds the seasonal deviation from a year earlier, scaled by a weight between 0 and 1. The weight is fitted on the
    history of all origins and is 0 if there is no recurring seasonality.
    """
    month_offset = (
        (F.year("depart_month") - cutoff.year) * 12
        + F.month("depart_month")
        - cutoff.month
    )
    past_tonnes = F.when(month_offset < 0, F.col("tonnes"))
    origin_window = Window.partitionBy("origin")
    prior_season_window = origin_window.orderBy(month_offset).rangeBetween(-13, -11)
    mean_tonnes = F.avg(past_tonnes).over(origin_window)
    last_year_total = F.sum(F.when(month_offset >= -12, past_tonnes)).over(
        origin_window
    )
    features = {
        "baseline_tonnes": F.coalesce(last_year_total, F.lit(0)).cast("double") / 12,
        "season": (F.avg(past_tonnes).over(prior_season_window) - mean_tonnes).cast(
            "double"
        ),
        "excess": (past_tonnes - mean_tonnes).cast("double"),
    }
    features_df = materialize(
        monthly_df.select("origin", "depart_month", "tonnes").withColumns(features),
        "seasons",
    )

    seasonal = F.col("season")
    deviation = F.col("excess")
    slope = F.try_divide(F.sum(seasonal * deviation), F.sum(seasonal * seasonal))
    weight = (
        features_df.where(deviation.isNotNull())
        .agg(F.least(F.greatest(slope, F.lit(0.0)), F.lit(1.0)))
        .scalar()
    )
    forecast = F.col("baseline_tonnes") + weight * F.coalesce(seasonal, F.lit(0.0))
    return features_df.where(month_offset.between(0, months - 1)).select(
        "origin",
        "depart_month",
        F.col("tonnes").alias("actual_tonnes"),
        "baseline_tonnes",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_tonnes"),
    )
