"""Tonnage loaded and discharged per port, computed from the published tables only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.measures import total_tonnes
from draughtline.functions.times import month_start
from draughtline.plans.publish import UNMATCHED_DISCHARGES, UNMATCHED_LOADS, VOYAGES
from draughtline.sources.store import Version
from draughtline.trade.movements import build_movements_from_stored
from draughtline.voyages.calls import with_city
from draughtline.voyages.links import OPEN_NOTE

_ACCOUNTS = ("loaded", "open", "unmatched_load", "discharged", "unmatched_discharge")


def port_balance(publication: Version, places: DataFrame) -> DataFrame:
    """Compute outbound and inbound tonnes by match status, and the net balance, per city and month.

    A movement counts once at each endpoint. An unmatched report counts once, however many ports it declared.
    """
    voyages = publication.read(VOYAGES)
    movements = build_movements_from_stored(voyages, places).withColumnRenamed(
        "tonnes", "quantity"
    )

    def read_unmatched(table: str, endpoint: str) -> DataFrame:
        return (
            publication.read(table)
            .select("rec_id", f"poi_{endpoint}", f"date_{endpoint}", "quantity")
            .distinct()
        )

    def build_entry(account: str, endpoint: str) -> Column:
        return F.struct(
            F.col(f"poi_{endpoint}").alias("poi"),
            month_start(f"date_{endpoint}").alias("port_month"),
            F.lit(account).alias("account"),
            F.lit(endpoint == "depart").alias("leaves"),
        )

    # Emit both endpoints of a movement in a single pass, so that the voyages are reconciled only once.
    sources = (
        (
            movements,
            build_entry("loaded", "depart"),
            build_entry("discharged", "arrive"),
        ),
        (voyages.where(F.col("note") == OPEN_NOTE), build_entry("open", "depart")),
        (
            read_unmatched(UNMATCHED_LOADS, "depart"),
            build_entry("unmatched_load", "depart"),
        ),
        (
            read_unmatched(UNMATCHED_DISCHARGES, "arrive"),
            build_entry("unmatched_discharge", "arrive"),
        ),
    )
    entries = reduce(
        DataFrame.union,
        (
            df.select(F.inline(F.array(*structs)), "quantity")
            for df, *structs in sources
        ),
    )
    quantity = F.col("quantity")
    totals = (
        total_tonnes(F.when(F.col("account") == name, quantity)).alias(f"{name}_tonnes")
        for name in _ACCOUNTS
    )
    net = total_tonnes(F.when(F.col("leaves"), quantity).otherwise(-quantity)).alias(
        "net_tonnes"
    )
    return (
        with_city(entries, places)
        .groupBy("country", "city", "port_month")
        .agg(*totals, net)
    )
