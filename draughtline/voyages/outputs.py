"""Build the output tables published by a run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.functions.measures import coverage_ratio
from draughtline.functions.text import DISCHARGE, LOAD
from draughtline.functions.times import moment
from draughtline.operators.joins import cluster_key, join_on, lookup
from draughtline.operators.numbering import repeat_rows
from draughtline.sources.tables import Tables
from draughtline.voyages.calls import with_city
from draughtline.voyages.links import (
    INTERMEDIATE_NOTE,
    OPEN_NOTE,
    PASSAGE_COLUMNS,
    union_links,
)
from draughtline.voyages.reports import (
    REPORT_COLUMNS,
    resolve_declared,
    with_declared_name,
)

VOYAGE_COLUMNS = (
    "rec_id",
    "vessel",
    "imo",
    "vessel_id",
    "operation",
    "operation_date",
    "quantity",
    "grade",
    "unit",
    "direction",
    "port",
    "port_country",
    "port_city",
    *PASSAGE_COLUMNS,
    "charterer",
    "supplier",
    "receiver",
    "source_file",
    "source_sheet",
    "report_date",
    "archive_time",
    "update_time",
    "note",
)

# Values of the discard_reason column.
FALSE_DISCHARGE_REASON = "FAKE MULTI DISCH"
DUPLICATE_REASON = "DUPLICATED VOYAGE"

# Unmatched report columns per side: (declared port prefix, output name for poi, timestamp column to drop).
_UNMATCHED_COLUMNS_BY_SIDE = {
    LOAD: ("dis", "poi_depart", "date_arrive"),
    DISCHARGE: ("load", "poi_arrive", "date_depart"),
}


def with_published_quantity(
    allocated_links: DataFrame, tonnage: DataFrame
) -> DataFrame:
    """Treat a quantity of 0 as a full load and replace it with the vessel's ``dwt``."""
    quantity = F.when(F.col("quantity") == 0, F.col("dwt")).otherwise(F.col("quantity"))
    return lookup(allocated_links, tonnage, ["imo"]).withColumn("quantity", quantity)


def build_voyage_table(
    allocated_links: DataFrame, reports: DataFrame, tables: Tables, run_time: datetime
) -> DataFrame:
    """Build the published voyage table from links with their allocated quantities."""
    filled_links = with_published_quantity(allocated_links, tables.vessel_tonnage)
    return _enrich_links(filled_links, reports, tables, run_time).select(
        *VOYAGE_COLUMNS
    )


def get_discarded_links(
    marked_links: DataFrame, screened_links: DataFrame
) -> DataFrame:
    """Return duplicates from ``marked_links`` and false discharges from ``screened_links``.

    A false discharge is counted once per call that shows it to be false.
    """
    duplicates = marked_links.where("duplicate").withColumn(
        "discard_reason", F.lit(DUPLICATE_REASON)
    )
    false_discharges = screened_links.where(F.col("false_calls") > 0).withColumns(
        {
            "copies": F.col("copies") * F.col("false_calls"),
            "discard_reason": F.lit(FALSE_DISCHARGE_REASON),
        }
    )
    return union_links(duplicates, false_discharges, also=("discard_reason",))


def build_discard_table(
    discarded_links: DataFrame, reports: DataFrame, tables: Tables, run_time: datetime
) -> DataFrame:
    """Build voyage rows for discarded links, with their ``discard_reason`` and the report's full, unsplit quantity."""
    return _enrich_links(discarded_links, reports, tables, run_time).select(
        *VOYAGE_COLUMNS, "discard_reason"
    )


def compute_report_outcomes(
    final_links: DataFrame, discarded_links: DataFrame, reports: DataFrame
) -> DataFrame:
    """Add ``published``, ``open``, ``discarded`` and ``duplicate`` flags, each true if any link of the report is.

    A duplicate is also flagged as published if it reappears as an open voyage.
    """
    true_lit = F.lit(True)
    false_lit = F.lit(False)
    join_key = cluster_key("rec_id")
    flags = ["published", "open", "discarded", "duplicate"]
    published_flags = final_links.select(
        *join_key, true_lit, F.col("note") == OPEN_NOTE, false_lit, false_lit
    ).toDF(*join_key, *flags)
    discarded_flags = discarded_links.select(
        *join_key,
        false_lit,
        false_lit,
        true_lit,
        F.col("discard_reason") == DUPLICATE_REASON,
    )
    outcomes = (
        published_flags.union(discarded_flags)
        .groupBy(*join_key)
        .agg(*(F.bool_or(flag).alias(flag) for flag in flags))
    )
    return join_on(reports, outcomes, join_key, "left").fillna(False, flags)


def build_unmatched_table(outcomes: DataFrame, tables: Tables, side: str) -> DataFrame:
    """Return the unpublished, non-duplicate reports for ``side``, with one row per candidate declared location."""
    prefix, poi_column, column_to_drop = _UNMATCHED_COLUMNS_BY_SIDE[side]
    unmatched_reports = outcomes.where(
        (F.col("side") == side) & ~F.col("published") & ~F.col("duplicate")
    )
    resolved_reports = resolve_declared(
        with_declared_name(unmatched_reports), tables
    ).select("country", "city", *REPORT_COLUMNS)
    column_mapping = {
        "country": f"{prefix}_country_decl",
        "city": f"{prefix}_city_decl",
        "poi": poi_column,
    }
    return resolved_reports.drop(column_to_drop).withColumnsRenamed(column_mapping)


def build_coverage_summary(
    outcomes: DataFrame, reports: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a one-row summary of how many reports were published. ``outcomes`` must include all unpublished reports."""
    unpublished_count = outcomes.agg(F.count_if(~F.col("published"))).scalar()
    counts = reports.agg(F.count("*").alias("count_total")).withColumn(
        "count_matched", F.col("count_total") - unpublished_count
    )
    return counts.select(
        moment(run_time).alias("date_run"), "*", coverage_ratio().alias("coverage")
    )


def _enrich_links(
    links: DataFrame, reports: DataFrame, tables: Tables, run_time: datetime
) -> DataFrame:
    """Join links to their reports and explode them into voyage rows.

    Intermediate discharges use the country and city of their arrival port instead of the report's.
    """
    join_key = cluster_key("rec_id")
    missing_columns = [name for name in reports.columns if name not in links.columns]
    voyages = with_city(
        repeat_rows(
            join_on(links, reports.select(*join_key, *missing_columns), join_key)
        ),
        tables.places,
        "poi_arrive",
    )
    is_intermediate = F.col("note").startswith(INTERMEDIATE_NOTE)
    return voyages.withColumns(
        {
            "port_country": F.when(is_intermediate, F.col("country")).otherwise(
                F.col("port_country")
            ),
            "port_city": F.when(is_intermediate, F.col("city")).otherwise(
                F.col("port_city")
            ),
            "update_time": moment(run_time),
        }
    )
