"""Voyages whose origin or destination comes from an analyst's manual override."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.text import DISCHARGE, LOAD, normalize_name
from draughtline.operators.joins import lookup
from draughtline.voyages.links import LINK_COLUMNS, MANUAL_NOTE

# Join key between overrides and reports. Port names are normalized before joining.
OVERRIDE_KEY = ("imo", "operation_date", "port")
OTHER_END_COLUMNS = {
    "poi": "other_poi",
    "date_arrive": "other_arrive",
    "date_depart": "other_depart",
}


def build_manual_links(reports: DataFrame, overrides: DataFrame) -> DataFrame:
    """Build a link for each matching report and override, including the report's ``port_country``.

    The report supplies one endpoint and the override the other; neither is validated. Both endpoints are null if the
    report has no ``side``.
    """
    normalized_overrides = overrides.withColumn(
        "port", normalize_name("port")
    ).withColumnsRenamed(OTHER_END_COLUMNS)
    override_counts = normalized_overrides.groupBy(*normalized_overrides.columns).agg(
        F.count("*").alias("copies")
    )
    matched_reports = lookup(
        reports.withColumn("port", normalize_name("port")),
        override_counts,
        OVERRIDE_KEY,
        "inner",
    )
    links = matched_reports.withColumns(
        {**manual_passage_columns(), "note": F.lit(MANUAL_NOTE)}
    )
    return links.select(*LINK_COLUMNS, "port_country", "side")


def manual_passage_columns() -> dict[str, Column]:
    """Return the departure and arrival columns for a report joined to an override renamed by ``OTHER_END_COLUMNS``."""
    return {
        "date_depart": _column_for_side("date_depart", "other_depart"),
        "poi_depart": _column_for_side("poi", "other_poi"),
        "date_arrive": _column_for_side("other_arrive", "date_arrive"),
        "poi_arrive": _column_for_side("other_poi", "poi"),
    }


def _column_for_side(load_column: str, discharge_column: str) -> Column:
    return F.when(F.col("side") == LOAD, F.col(load_column)).when(
        F.col("side") == DISCHARGE, F.col(discharge_column)
    )
