"""Validate manual overrides and compare them with the automatic matching rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.text import normalize_name
from draughtline.operators.joins import all_not_null, filter_not_null, lookup
from draughtline.plans.run import VoyageRun
from draughtline.settings import GRAIN
from draughtline.sources.tables import Tables
from draughtline.voyages.calls import with_country
from draughtline.voyages.discharges import build_discharge_links
from draughtline.voyages.links import PASSAGE_COLUMNS, counterpart_poi
from draughtline.voyages.manual import (
    OTHER_END_COLUMNS,
    OVERRIDE_KEY,
    manual_passage_columns,
)
from draughtline.voyages.reports import get_reports_with_direction


def build_override_audit(tables: Tables, commodity: str = GRAIN) -> DataFrame:
    """Return each distinct override with counts of its ``copies``, matching ``reports`` and invalid voyages.

    A voyage is ``incomplete`` if a time or place is missing, and ``backwards`` if it arrives before it departs.
    """
    override_cols = tables.voyage_overrides.columns
    distinct_overrides = tables.voyage_overrides.groupBy(*override_cols).agg(
        F.count("*").alias("copies")
    )
    normalized = distinct_overrides.withColumn("override", F.struct("*")).withColumn(
        "port", normalize_name("port")
    )
    reports = get_reports_with_direction(tables, commodity).withColumn(
        "port", normalize_name("port")
    )
    report_counts = reports.groupBy(*OVERRIDE_KEY, "side", *OTHER_END_COLUMNS).agg(
        F.count("*").alias("alike")
    )
    voyages = lookup(
        normalized.withColumnsRenamed(OTHER_END_COLUMNS), report_counts, OVERRIDE_KEY
    ).withColumns(manual_passage_columns())

    def count_reports_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("alike"))), F.lit(0))

    audit = voyages.groupBy("override").agg(
        count_reports_if(F.lit(True)).alias("reports"),
        count_reports_if(~all_not_null(*PASSAGE_COLUMNS)).alias("incomplete"),
        count_reports_if(F.col("date_arrive") < F.col("date_depart")).alias(
            "backwards"
        ),
    )
    return audit.select("override.*", "reports", "incomplete", "backwards")


def compare_overrides_to_rules(run: VoyageRun) -> DataFrame:
    """For each overridden report, return the automatic rule that matches and whether its place or country agrees."""
    run.build("manual", "best_discharge_anchors", "matched_loadings")
    manual = filter_not_null(run.manual, "side")
    anchors = run.best_discharge_anchors.join(manual, "rec_id", "left_semi")
    forward_links = build_discharge_links(anchors, run.unloading_visits, run.settings)
    backward_links = run.matched_loadings.join(manual, "rec_id", "left_semi")

    # Only manual endpoints have a side and only automatic ones have a note, so a group with both means they agree.
    automatic = forward_links.select("rec_id", "note", "poi_arrive").union(
        backward_links.select("rec_id", "note", "poi_depart")
    )
    endpoints = manual.select(
        "rec_id", "side", counterpart_poi().alias("poi")
    ).unionByName(automatic.toDF("rec_id", "note", "poi"), allowMissingColumns=True)
    location_groups = with_country(
        endpoints, run.tables.places, "poi", "country"
    ).groupingSets(
        [["rec_id", "poi"], ["rec_id", "country"]], "rec_id", "poi", "country"
    )
    label_aggs = [F.max("side").alias("side"), F.max("note").alias("note")]
    return (
        location_groups.agg(*label_aggs)
        .groupBy("rec_id")
        .agg(
            *label_aggs,
            F.bool_or(all_not_null("side", "note", "poi")).alias("same_place"),
            F.bool_or(all_not_null("side", "note", "country")).alias("same_country"),
        )
    )
