"""Column expressions that infer cargo operations from port call draughts. A null draught implies no operation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from draughtline.functions.text import UNKNOWN
from draughtline.settings import DraughtRule

# Bulk carrier size classes, each with its exclusive upper bound on deadweight.
SIZE_CLASSES = (
    ("SHUTTLE", 10_000),
    ("HANDYSIZE", 35_000),
    ("HANDYMAX", 60_000),
    ("PANAMAX", 80_000),
)
LARGEST_CLASS = "CAPESIZE"


def draught_change() -> Column:
    """Return the departure draught minus the arrival draught, in metres."""
    return F.col("draught_depart") - F.col("draught_arrive")


def draught_changed() -> Column:
    """Return whether the arrival and departure draughts differ, or null if either is null."""
    return F.col("draught_depart") != F.col("draught_arrive")


def draught_rise() -> Column:
    """Return whether the draught increased by any amount during the call."""
    return F.coalesce(F.col("draught_depart") > F.col("draught_arrive"), F.lit(False))


def draught_decreased() -> Column:
    """Return whether the draught decreased by any amount during the call."""
    return F.coalesce(F.col("draught_depart") < F.col("draught_arrive"), F.lit(False))


def draught_drop(rule: DraughtRule = DraughtRule()) -> Column:
    """Return whether the draught dropped enough during the call to indicate a discharge, given the vessel's ``dwt``."""
    return is_discharge_drop(F.col("draught_arrive"), F.col("draught_depart"), rule)


def is_discharge_drop(before: Column, after: Column, rule: DraughtRule) -> Column:
    """Return whether the drop from ``before`` to ``after`` indicates a discharge, given the vessel's ``dwt``."""
    drop = before - after
    is_shuttle = F.col("dwt") < rule.shuttle_dwt
    meets_threshold = F.when(is_shuttle, drop >= rule.shuttle_fall).otherwise(
        drop > before * rule.fall_ratio
    )
    return F.coalesce(meets_threshold, F.lit(False))


def size_class() -> Column:
    """Return the vessel size class based on the ``dwt`` column."""
    dwt = F.col("dwt")
    case_expr = F.when(dwt.isNull(), UNKNOWN)
    for name, upper_bound in SIZE_CLASSES:
        case_expr = case_expr.when(dwt < upper_bound, name)
    return case_expr.otherwise(LARGEST_CLASS)
