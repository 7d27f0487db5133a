"""Repair draughts that crews omitted or updated only after departure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.draught import draught_drop, draught_rise, is_discharge_drop
from draughtline.functions.text import DISCHARGE, LOAD
from draughtline.operators.joins import filter_not_null
from draughtline.operators.timeline import BusyKeys, highest, lowest, scan
from draughtline.settings import Settings
from draughtline.sources.scratch import materialize
from draughtline.sources.tables import Tables
from draughtline.voyages.calls import deduplicate_calls, with_handling, with_ship
from draughtline.voyages.layout import CALL_KEY

_DRAUGHT_COLUMNS = ("draught_arrive", "draught_depart")
_SORT_COLUMNS = ("date_arrive", "poi", "vessel")


def repair_draughts(tables: Tables, settings: Settings = Settings()) -> DataFrame:
    """Deduplicate calls, impute draughts from adjacent calls, and infer the operation before and after the repair.

    A vessel's draught doesn't change at sea, so a null or non-positive value is filled from the other end of the leg,
    if that is within the horizon. A departure draught equal to the arrival draught is treated as stale and also
    replaced if the next arrival draught differs by enough to meet the discharge threshold.
    """
    valid_draughts = {
        name: F.when(F.col(name) > 0, F.col(name)) for name in _DRAUGHT_COLUMNS
    }
    calls = materialize(
        with_ship(deduplicate_calls(tables.port_calls), tables).withColumns(
            valid_draughts
        ),
        "best-calls",
    )
    adjacent_aggs = {
        "before": {
            "previous": highest(
                F.struct(*_SORT_COLUMNS, "date_depart", "draught_depart")
            )
        },
        "after": {"next": lowest(F.struct(*_SORT_COLUMNS, "draught_arrive"))},
    }
    tracks = scan(
        filter_not_null(calls, "imo"),
        ["imo"],
        _SORT_COLUMNS,
        BusyKeys.measure(calls, ["imo"]),
        **adjacent_aggs,
    )
    all_calls = tracks.unionByName(
        calls.where(F.col("imo").isNull()), allowMissingColumns=True
    )

    def get_leg_draught(departure: str, arrival: str, draught: str) -> Column:
        return F.when(
            F.col(arrival).between(
                F.col(departure), F.col(departure) + settings.horizon
            ),
            F.col(draught),
        )

    arrive, depart = map(F.col, _DRAUGHT_COLUMNS)
    prev_depart = get_leg_draught(
        "previous.date_depart", "date_arrive", "previous.draught_depart"
    )
    next_arrive = get_leg_draught(
        "date_depart", "next.date_arrive", "next.draught_arrive"
    )
    is_stale = (depart == arrive) & is_discharge_drop(
        F.greatest(depart, next_arrive), F.least(depart, next_arrive), settings.draught
    )
    is_discharge = F.col("unloads") & draught_drop(settings.draught)
    operation = F.when(is_discharge, DISCHARGE).when(
        F.col("loads") & draught_rise(), LOAD
    )
    repaired = with_handling(
        all_calls, tables.place_cargo, settings.commodity
    ).withColumns(
        {
            "operation_before": operation,
            "draught_arrive": F.coalesce(arrive, prev_depart),
            "draught_depart": F.coalesce(
                F.when(is_stale, next_arrive), depart, next_arrive
            ),
        }
    )
    return repaired.select(
        *CALL_KEY,
        "imo",
        *_DRAUGHT_COLUMNS,
        "operation_before",
        operation.alias("operation_after"),
    )
