"""Daily totals of cargo at sea."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draughtline.functions.measures import total_tonnes
from draughtline.functions.text import UNKNOWN
from draughtline.functions.times import TICK, moment
from draughtline.sources.schemas import TOTAL_TONNES


def afloat_by_day(
    movements: DataFrame, open_voyages: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the cargoes, ships and tonnes at sea each midnight, by destination. Open voyages count up to ``run_time``.

    Each cargo emits a positive delta on its first day at sea and a negative delta on its first day back in port, and
    running sums give the totals in between. The aggregation cost is therefore independent of voyage length, and each
    window partition has at most one row per day.
    """
    sum_exprs = [
        F.sum("cargoes").alias("cargoes"),
        total_tonnes("tonnes").alias("tonnes"),
    ]
    per_ship = (
        _cargo_deltas(movements, open_voyages, run_time)
        .groupBy("destination", "imo", "day")
        .agg(*sum_exprs)
    )

    # Count a ship for a destination as long as it carries at least one cargo bound there.
    cargoes_aboard = F.sum("cargoes").over(
        Window.partitionBy("destination", "imo").orderBy("day")
    )
    ship_delta = (cargoes_aboard > 0).cast("long") - (
        cargoes_aboard > F.col("cargoes")
    ).cast("long")
    with_ship_deltas = per_ship.withColumn(
        "ships", F.when(F.col("imo").isNotNull(), ship_delta).otherwise(0)
    )
    daily_deltas = with_ship_deltas.groupBy("destination", "day").agg(
        *sum_exprs, F.sum("ships").alias("ships")
    )

    window = Window.partitionBy("destination").orderBy("day")
    running_sums = {
        name: F.sum(name).over(window) for name in ("cargoes", "ships", "tonnes")
    }
    at_sea = daily_deltas.withColumns(
        {**running_sums, "until": F.lead("day").over(window)}
    ).where(F.col("cargoes") > 0)
    dates = F.explode(F.sequence("day", F.date_sub("until", 1))).alias("afloat_date")
    return at_sea.select(
        dates, "destination", "cargoes", "ships", F.col("tonnes").cast(TOTAL_TONNES)
    )


def _cargo_deltas(
    movements: DataFrame, open_voyages: DataFrame, run_time: datetime
) -> DataFrame:
    """Return signed ``cargoes`` and ``tonnes`` deltas for each cargo's departure and arrival ``day``."""
    closed = movements.select(
        F.coalesce("destination", F.lit(UNKNOWN)),
        "imo",
        "tonnes",
        "date_depart",
        "date_arrive",
    )
    in_transit = open_voyages.select(
        F.lit(UNKNOWN), "imo", "quantity", "date_depart", moment(run_time + TICK)
    )
    cargoes = closed.union(in_transit).toDF(
        "destination", "imo", "load", "sailed", "landed"
    )

    def build_delta(time_column: str, sign: int) -> Column:
        day = _next_midnight(time_column)
        tonnes = F.col("load") * sign
        return F.struct(
            day.alias("day"), F.lit(sign).alias("cargoes"), tonnes.alias("tonnes")
        )

    overnight = cargoes.where(_next_midnight("sailed") < _next_midnight("landed"))
    return overnight.select(
        "destination",
        "imo",
        F.inline(F.array(build_delta("sailed", 1), build_delta("landed", -1))),
    )


def _next_midnight(time_column: str) -> Column:
    """Return the date of the first midnight at or after the timestamp."""
    return F.date_add((F.col(time_column) - TICK).cast("date"), 1)
