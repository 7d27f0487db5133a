"""Prepare agent reports for matching: assign IDs, repair quantities, and resolve directions and declared ports."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.draught import draught_changed, draught_rise
from draughtline.functions.text import (
    DISCHARGE,
    LOAD,
    NEXT_PORT_PLACEHOLDERS,
    PREVIOUS_PORT_PLACEHOLDERS,
    UNSTATED,
    normalize_name,
    parse_side,
)
from draughtline.functions.times import moment
from draughtline.operators.joins import (
    cluster_key,
    flag_present,
    filter_not_null,
    join_on,
    lookup,
)
from draughtline.operators.numbering import assign_ids, number_rows
from draughtline.settings import Settings
from draughtline.sources.schemas import SCHEMAS, TIME, TONNES
from draughtline.sources.tables import Tables
from draughtline.voyages.calls import (
    draught_flag_aggregates,
    tracked_calls,
    with_region,
)
from draughtline.voyages.catalog import filter_by_commodity
from draughtline.voyages.layout import VISIT_KEY, Layout

# A quantity is suspect below this many tonnes, or above this multiple of the vessel's deadweight.
MIN_CARGO_TONNES = 1000
OVERLOAD_RATIO = Decimal("1.1")
# A small quantity is still accepted if it exceeds this fraction of a small vessel's deadweight.
PART_LOAD_RATIO = Decimal("0.25")
TONNES_PER_KILOTONNE = 1000

_COLUMN_RENAMES = {"lo_country_code": "port_country", "lo_city_code": "port_city"}
_LEADING_SORT_COLUMNS = ("vessel", "operation_date", "imo")
_SORT_COLUMNS = (
    *_LEADING_SORT_COLUMNS,
    *(
        name
        for name in SCHEMAS["agent_reports"].names
        if name not in _LEADING_SORT_COLUMNS
    ),
)
_PLACEHOLDERS_BY_COLUMN = {
    "next_port": NEXT_PORT_PLACEHOLDERS,
    "previous_port": PREVIOUS_PORT_PLACEHOLDERS,
}

# Key shared by all reports of a cargo operation. Later files repeat operations, sometimes with a different quantity.
OPERATION_KEY = ("imo", "operation_date", "port", "grade")
REPORT_COLUMNS = (
    "rec_id",
    *(_COLUMN_RENAMES.get(name, name) for name in SCHEMAS["agent_reports"].names),
)


def number_reports(tables: Tables, settings: Settings) -> DataFrame:
    """Return the commodity's reports with a deterministic ``rec_id`` based on content rather than input order."""
    commodity_reports = filter_by_commodity(
        tables.agent_reports, tables, settings.commodity
    )
    numbered_reports = number_rows(
        commodity_reports, _SORT_COLUMNS, "rec_id", settings.first_rec_id
    )
    return numbered_reports.withColumnsRenamed(_COLUMN_RENAMES).select(*REPORT_COLUMNS)


def generate_report_ids(tables: Tables, settings: Settings) -> DataFrame:
    """Return the ``imo`` and ``rec_id`` of each report, sorting on only the three leading sort columns."""
    sort_keys = filter_by_commodity(
        tables.agent_reports, tables, settings.commodity
    ).select(*_LEADING_SORT_COLUMNS)
    return number_rows(
        sort_keys, _LEADING_SORT_COLUMNS, "rec_id", settings.first_rec_id
    ).select("imo", "rec_id")


def with_report_ids(commodity_reports: DataFrame, report_ids: DataFrame) -> DataFrame:
    """Reproduce ``number_reports`` for a subset of vessels, using their IDs from ``generate_report_ids``."""
    return (
        assign_ids(commodity_reports, _SORT_COLUMNS, report_ids, "rec_id")
        .withColumnsRenamed(_COLUMN_RENAMES)
        .select(*REPORT_COLUMNS)
    )


def reassign_report_ids(reports: DataFrame, report_ids: DataFrame) -> DataFrame:
    """Renumber a subset of reports, preserving order, with IDs from ``generate_report_ids`` for that subset alone."""
    reports_with_former_id = reports.withColumnRenamed("rec_id", "former_id")
    return assign_ids(
        reports_with_former_id, ["former_id"], report_ids, "rec_id"
    ).select(*REPORT_COLUMNS)


def prepare(
    reports: DataFrame,
    calls: DataFrame,
    tonnage: DataFrame,
    settings: Settings,
    layout: Layout = Layout(),
) -> DataFrame:
    """Repair quantities and directions, and add the voyage ``side`` that each report describes, if any.

    Corrections are rare and are computed on narrow projections, so full rows are shuffled at most once, by report ID.
    """
    repair_quantity = (
        repair_quantity_by_report
        if settings.quantity_per_report
        else repair_quantity_by_ship
    )
    repaired_reports = repair_quantity(
        reports.select("rec_id", "imo", "quantity"), tonnage
    )
    join_key = cluster_key("rec_id")
    quantity_updates = repaired_reports.where(
        "NOT quantity <=> reported_quantity"
    ).selectExpr(*join_key, "struct(quantity) AS revised")
    reports_without_direction = reports.where(is_direction_missing()).select(
        "rec_id", *VISIT_KEY
    )
    direction_updates = lookup(
        reports_without_direction,
        infer_visit_directions(reports, calls, layout),
        VISIT_KEY,
        "inner",
    ).select(*join_key, "shown")
    corrected_reports = join_on(
        join_on(reports, quantity_updates, join_key, "left"),
        direction_updates,
        join_key,
        "left",
    ).withColumns(
        {
            "quantity": F.when(F.col("revised").isNull(), F.col("quantity")).otherwise(
                F.col("revised.quantity")
            ),
            "direction": F.coalesce("shown", "direction"),
        }
    )
    reports_with_side = corrected_reports.select(
        *reports.columns, parse_side("direction").alias("side")
    )
    return (
        blank_placeholders(reports_with_side)
        if settings.blank_placeholders
        else reports_with_side
    )


def get_reports_with_direction(tables: Tables, commodity: str) -> DataFrame:
    """Return the commodity's reports with direction and side. Skips ID assignment, so it is cheap to use for counts."""
    reports = filter_by_commodity(tables.agent_reports, tables, commodity)
    return resolve_directions(
        reports,
        infer_visit_directions(reports, tracked_calls(tables.port_calls, tables)),
    )


def repair_quantity_by_ship(reports: DataFrame, tonnage: DataFrame) -> DataFrame:
    """Replace a vessel's implausible quantities with a single value derived from its lowest suspect quantity.

    If a vessel has any suspect report, every quantity above its deadweight is replaced, including those within the
    overload tolerance. Adds ``dwt``, ``reported_quantity`` and ``repaired``.
    """
    # If the vessel's minimum quantity is too small, it is the lowest suspect value. Otherwise all suspect values are
    # too large and are revised to the deadweight. The min and max per vessel are therefore sufficient.
    min_quantity = F.col("lowest")
    max_quantity = F.col("highest")
    quantity = F.col("quantity")
    quantity_ranges = reports.groupBy("imo").agg(
        F.min(quantity).alias("lowest"), F.max(quantity).alias("highest")
    )
    suspect_quantity = F.when(_is_suspect_quantity(min_quantity), min_quantity).when(
        _is_suspect_quantity(max_quantity), max_quantity
    )
    vessels = lookup(quantity_ranges, tonnage, ["imo"]).select(
        "imo", "dwt", suspect_quantity.alias("suspect")
    )

    is_implausible = (quantity < MIN_CARGO_TONNES) | (quantity > F.col("dwt"))
    needs_repair = F.coalesce(
        F.col("suspect").isNotNull() & is_implausible, F.lit(False)
    )
    revised_quantity = F.when(
        needs_repair, _revise_quantity(F.col("suspect"))
    ).otherwise(quantity)
    column_updates = {
        "reported_quantity": quantity,
        "repaired": needs_repair,
        "quantity": revised_quantity,
    }
    return lookup(reports, vessels, ["imo"]).withColumns(column_updates).drop("suspect")


def repair_quantity_by_report(reports: DataFrame, tonnage: DataFrame) -> DataFrame:
    """Repair each suspect quantity independently. Adds ``dwt`` and ``reported_quantity``."""
    quantity = F.col("quantity")
    column_updates = {
        "reported_quantity": quantity,
        "quantity": _revise_quantity_per_report(quantity),
    }
    return lookup(reports, tonnage, ["imo"]).withColumns(column_updates)


def compare_quantity_repairs(reports: DataFrame, tonnage: DataFrame) -> DataFrame:
    """Return quantities repaired per report, with a ``differs`` flag where the per-vessel repair disagrees."""
    per_report_quantity = _revise_quantity_per_report(F.col("reported_quantity"))
    differs = ~per_report_quantity.eqNullSafe(F.col("quantity"))
    repaired_by_vessel = repair_quantity_by_ship(reports, tonnage)
    return repaired_by_vessel.select(
        "rec_id",
        "reported_quantity",
        per_report_quantity.alias("quantity"),
        differs.alias("differs"),
    )


def _is_suspect_quantity(quantity: Column) -> Column:
    return (quantity < MIN_CARGO_TONNES) | (quantity > F.col("dwt") * OVERLOAD_RATIO)


def _revise_quantity(quantity: Column) -> Column:
    """Interpret a suspect quantity as kilotonnes if that fits the vessel, else as a part load, else as a full load."""
    dwt = F.col("dwt")
    scaled_quantity = quantity * TONNES_PER_KILOTONNE
    return (
        F.when((quantity > 0) & (scaled_quantity < dwt), scaled_quantity)
        .when((quantity > dwt * PART_LOAD_RATIO) & (quantity < dwt), quantity)
        .otherwise(dwt)
        .cast(TONNES)
    )


def _revise_quantity_per_report(quantity: Column) -> Column:
    return F.when(
        F.col("imo").isNotNull() & _is_suspect_quantity(quantity),
        _revise_quantity(quantity),
    ).otherwise(quantity)


def reported_arrival() -> Column:
    """Return the reported arrival time, defaulting to noon on the operation date."""
    return F.coalesce(
        "date_arrive", F.col("operation_date").cast(TIME) + timedelta(hours=12)
    )


def is_direction_missing() -> Column:
    """Return a predicate for reports that do not state whether the vessel loaded or discharged."""
    return normalize_name("direction") == UNSTATED


def inferred_direction() -> Column:
    """Infer a visit's direction from its draught changes, if any. Discharge takes precedence when rows conflict."""
    return F.when(F.col("fell"), DISCHARGE).when(F.col("rose"), LOAD)


def infer_visit_directions(
    reports: DataFrame, calls: DataFrame, layout: Layout = Layout()
) -> DataFrame:
    """Return the visits referenced by reports without a direction, with any inferred direction in ``shown``."""
    referenced_calls = layout.of_visits(
        calls.where(draught_changed()), reports.where(is_direction_missing())
    )
    return layout.per_visit(referenced_calls, *draught_flag_aggregates()).select(
        *VISIT_KEY, inferred_direction().alias("shown")
    )


def filter_supplementary_calls(
    reports: DataFrame, calls: DataFrame, overrides: DataFrame, since: datetime
) -> DataFrame:
    """Return the ``cargo_calls`` that matching may need in addition to ``unloading_visits`` and ``loading_calls``.

    A call is kept if it may resolve a missing direction, may be the arrival of a manual link, has a draught increase
    (which can cut a shuttle voyage short), or departed at or after ``since`` (which can close an open voyage).
    """
    if cluster_key():
        # Drop calls of vessels with no reports. Without bucketing, this join would send a hot vessel to a single task.
        calls = lookup(calls, reports.select("imo"), ["imo"], "left_semi")
    # A manual link takes its arrival from the override or, for a discharge, from the report itself.
    flagged_reports = flag_present(
        reports, overrides, ["imo", "operation_date"], "overridden"
    )
    calls_with_report_flag = flag_present(
        calls,
        flagged_reports.where(F.col("overridden") | is_direction_missing()),
        VISIT_KEY,
        "reported",
    )
    flagged_calls = flag_present(
        calls_with_report_flag, overrides, VISIT_KEY, "entered"
    )
    is_recent = F.col("date_depart") >= moment(since)
    return flagged_calls.where(
        F.col("reported") | F.col("entered") | draught_rise() | is_recent
    ).select(*calls.columns)


def resolve_directions(reports: DataFrame, visit_directions: DataFrame) -> DataFrame:
    """Fill missing directions from the output of ``infer_visit_directions`` and derive ``side`` from the result."""
    direction = F.coalesce(F.when(is_direction_missing(), F.col("shown")), "direction")
    resolved_reports = (
        lookup(reports, visit_directions, VISIT_KEY)
        .withColumn("direction", direction)
        .drop("shown")
    )
    return resolved_reports.withColumn("side", parse_side("direction"))


def blank_placeholders(reports: DataFrame) -> DataFrame:
    """Set declared ports to null where they are placeholders for an unknown port."""
    return reports.withColumns(
        {
            port_col: F.when(_extract_placeholder(port_col).isNull(), F.col(port_col))
            for port_col in _PLACEHOLDERS_BY_COLUMN
        }
    )


def audit_placeholders(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each report's cleaned ports, the number of placeholders ``blanked``, and whether any had an alias."""
    flagged_reports = reports.withColumns(
        {
            f"{port_col}_blank": _extract_placeholder(port_col)
            for port_col in _PLACEHOLDERS_BY_COLUMN
        }
    )
    placeholder_aliases = aliases.select("name").where(
        F.col("name").isin(*NEXT_PORT_PLACEHOLDERS, *PREVIOUS_PORT_PLACEHOLDERS)
    )
    for port_col in _PLACEHOLDERS_BY_COLUMN:
        flagged_reports = flag_present(
            flagged_reports,
            placeholder_aliases.toDF(f"{port_col}_blank"),
            [f"{port_col}_blank"],
            f"{port_col}_listed",
        )
    return blank_placeholders(flagged_reports).select(
        "rec_id",
        *_PLACEHOLDERS_BY_COLUMN,
        sum(
            F.col(f"{port_col}_blank").isNotNull().cast("int")
            for port_col in _PLACEHOLDERS_BY_COLUMN
        ).alias("blanked"),
        (F.col("next_port_listed") | F.col("previous_port_listed")).alias("alias_lost"),
    )


def _extract_placeholder(port_col: str) -> Column:
    port_name = normalize_name(port_col)
    return F.when(port_name.isin(*_PLACEHOLDERS_BY_COLUMN[port_col]), port_name)


def with_declared_name(reports: DataFrame) -> DataFrame:
    """Add ``declared_name``: the normalized next port of a loading or previous port of a discharge."""
    side = F.col("side")
    declared_port = F.when(side == LOAD, F.col("next_port")).when(
        side == DISCHARGE, F.col("previous_port")
    )
    return reports.withColumn("declared_name", normalize_name(declared_port))


def resolve_declared(reports: DataFrame, tables: Tables) -> DataFrame:
    """Add country, city and region to reports that have a side, with one row per alias matching ``declared_name``."""
    aliases = tables.port_aliases.select("name", "country_un", "code_un").toDF(
        "declared_name", "country", "city"
    )
    return with_region(
        lookup(filter_not_null(reports, "side"), aliases, ["declared_name"]),
        tables.countries,
    )
