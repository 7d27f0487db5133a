"""Monthly ledger of cargo shipped, landed and afloat, by original loading country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.functions.measures import total_tonnes
from draughtline.functions.times import month_start
from draughtline.operators.joins import lookup
from draughtline.voyages.links import MOVEMENT_KEY

# Movement columns that the ledger requires in addition to the movement key and the first origin.
BOOKED_COLUMNS = ("destination", "tonnes")

_ACCOUNT_KEY = ("first_origin", "destination")


def monthly_ledger(movements: DataFrame, origins: DataFrame | None = None) -> DataFrame:
    """Build the ledger, with one row per first origin, destination and month that has a movement in transit.

    ``origins`` is the result of ``trace_origins``. The tonnes afloat satisfy opening + shipped - landed = closing.
    ``reshipped_tonnes`` is the portion of the shipped tonnes that previously arrived by sea. Unknown countries are
    null, and unknown tonnes count as 0. If the movements were traced with their ``BOOKED_COLUMNS``, omit ``origins``
    to skip the join.
    """
    traced = (
        movements
        if origins is None
        else lookup(movements, origins, MOVEMENT_KEY, "inner", nulls_match=True)
    )
    month, depart_month, arrive_month, tonnes = map(
        F.col, ("ledger_month", "sailed", "landed", "tonnes")
    )
    # Pre-aggregate by departure and arrival month, so only the totals are exploded across the months in between.
    totals = traced.groupBy(
        *_ACCOUNT_KEY,
        month_start("date_depart").alias("sailed"),
        month_start("date_arrive").alias("landed"),
    ).agg(
        total_tonnes(tonnes).alias("tonnes"),
        total_tonnes(F.when(F.col("hops") > 0, tonnes)).alias("reshipped"),
    )
    measures = {
        "opening_tonnes": F.when(depart_month < month, tonnes),
        "shipped_tonnes": F.when(depart_month == month, tonnes),
        "reshipped_tonnes": F.when(depart_month == month, F.col("reshipped")),
        "landed_tonnes": F.when(arrive_month == month, tonnes),
        "closing_tonnes": F.when(arrive_month > month, tonnes),
    }
    by_month = totals.withColumn(
        "ledger_month",
        F.explode(F.sequence(depart_month, arrive_month, F.expr("INTERVAL 1 MONTH"))),
    )
    return by_month.groupBy(*_ACCOUNT_KEY, month).agg(
        *(total_tonnes(expr).alias(name) for name, expr in measures.items())
    )
