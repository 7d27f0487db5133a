"""Each step of the grain job, exposed as a query over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draughtline.plans.run import VoyageRun
from draughtline.settings import Settings
from draughtline.sources.scratch import materialize
from draughtline.sources.tables import Tables
from draughtline.voyages import calls, reports
from draughtline.voyages.catalog import build_catalog
from draughtline.voyages.discharges import build_discharge_links
from draughtline.voyages.layout import VISIT_KEY
from draughtline.voyages.links import explode_links
from draughtline.voyages.loadings import build_loading_links
from draughtline.voyages.manual import build_manual_links


def commodity_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return a combined catalog of product and crude grades with their commodity."""
    return build_catalog(Tables(spark, folder))


def enrich_port_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each AIS call with its IMO number, country and city."""
    return calls.enrich_calls(Tables(spark, folder))


def classify_cargo_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each AIS call is at a place that handles grain, and whether the draught rose or dropped."""
    tables = Tables(spark, folder)
    classified_calls = calls.enrich_with_cargo_flags(
        tables.port_calls, tables, Settings.of(spark)
    )
    calls_with_location = calls.with_region(
        calls.with_city(classified_calls, tables.places), tables.countries
    )
    return calls_with_location.withColumnsRenamed(
        {"loads": "loads_grain", "unloads": "unloads_grain"}
    ).select(
        *("vessel", "imo", "dwt", "poi", "country", "city", "region"),
        *("date_arrive", "date_depart", "draught_arrive", "draught_depart"),
        *("loads_grain", "unloads_grain", "draught_drop", "draught_rise"),
    )


def number_grain_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential IDs to the raw grain reports."""
    return VoyageRun.over(spark, folder).numbered


def repair_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each grain report's quantity before and after repair, using one revised value per vessel."""
    run = VoyageRun.over(spark, folder)
    repaired_reports = reports.repair_quantity_by_ship(
        run.numbered, run.tables.vessel_tonnage
    )
    return repaired_reports.select(
        "rec_id", "imo", "dwt", "reported_quantity", "quantity", "repaired"
    )


def repair_quantity_per_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repair each grain report's quantity from its own value and flag differences from the per-vessel repair."""
    run = VoyageRun.over(spark, folder)
    return reports.compare_quantity_repairs(run.numbered, run.tables.vessel_tonnage)


def infer_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the direction of grain reports marked X from the draught at their port call."""
    run = VoyageRun.over(spark, folder)
    reports_without_direction = run.numbered.where(reports.is_direction_missing())
    visits = reports.infer_visit_directions(
        reports_without_direction,
        calls.tracked_calls(run.tables.port_calls, run.tables),
    )
    return reports.resolve_directions(reports_without_direction, visits).select(
        "rec_id", *VISIT_KEY, "direction"
    )


def blank_placeholder_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Clear placeholders from each grain report's declared ports and flag any that would have matched a real port."""
    run = VoyageRun.over(spark, folder)
    return reports.audit_placeholders(run.numbered, run.tables.port_aliases)


def prepare_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Assign IDs to the grain reports and repair them for matching."""
    run = VoyageRun.over(spark, folder)
    tracked_calls = calls.tracked_calls(run.tables.port_calls, run.tables)
    return reports.prepare(
        run.numbered, tracked_calls, run.tables.vessel_tonnage, run.settings
    )


def resolve_declared_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each report's declared port to its candidate countries, cities and regions."""
    run = VoyageRun.over(spark, folder)
    resolved_reports = reports.resolve_declared(
        reports.with_declared_name(run.prepared), run.tables
    )
    return resolved_reports.select(
        "rec_id", "side", "declared_name", "country", "city", "region"
    )


def apply_manual_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the voyages defined by analysts' manual overrides."""
    run = VoyageRun.over(spark, folder)
    return explode_links(build_manual_links(run.prepared, run.tables.voyage_overrides))


def match_discharges(spark: SparkSession, folder: str) -> DataFrame:
    """Match each loaded cargo to its discharge calls, using the strictest of the eight rules that finds a call."""
    return explode_links(VoyageRun.over(spark, folder).matched_discharges)


def discharge_rules_alone(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each of the eight discharge rules independently and return the matches with arrival country and city."""
    run = VoyageRun.over(spark, folder)
    links = build_discharge_links(
        materialize(run.discharge_anchors, "anchors"),
        run.unloading_visits,
        run.settings,
    )
    return explode_links(
        calls.with_city(links, run.tables.places, "poi_arrive", "arr_"),
        "arr_country",
        "arr_city",
    )


def intermediate_discharges(spark: SparkSession, folder: str) -> DataFrame:
    """Return discharges at foreign ports between a departure and its first matched arrival."""
    return explode_links(
        VoyageRun.over(spark, folder).intermediate, "port_country", "port_city"
    )


def forward_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Return manual voyages, matched discharges and intermediate discharges, excluding false discharges."""
    return explode_links(VoyageRun.over(spark, folder).forward)


def backward_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Match each discharged cargo to its loading calls, using the strictest of the four rules that finds a call."""
    return explode_links(VoyageRun.over(spark, folder).backward)


def loading_rules_alone(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each of the four loading rules independently and return the matches with departure country and city."""
    run = VoyageRun.over(spark, folder)
    links = build_loading_links(
        materialize(run.loading_anchors, "anchors"), run.loading_calls, run.settings
    )
    links_with_location = calls.with_city(
        links, run.tables.places, "poi_depart", "depart_"
    )
    return explode_links(links_with_location, "depart_country", "depart_city")


def mark_duplicate_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Return all matched voyages, flagging reports that only duplicate earlier ones."""
    return explode_links(VoyageRun.over(spark, folder).marked, "duplicate")


def open_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Return recently loaded cargoes whose vessel is still in transit."""
    return explode_links(VoyageRun.over(spark, folder).under_way)


def trim_shuttle_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the voyages, excluding arrivals after a shuttle vessel's next loading."""
    return explode_links(VoyageRun.over(spark, folder).trimmed)


def split_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final voyage rows, with each report's quantity split evenly across its rows."""
    return explode_links(VoyageRun.over(spark, folder).shared, "shares", "quantity")
