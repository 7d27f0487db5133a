"""Data quality checks for the input tables and quarantine of invalid reports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.text import DISCHARGE, LOAD, UNSTATED, normalize_name
from draughtline.operators.joins import all_not_null, flag_present, lookup
from draughtline.operators.quantiles import exact_quantiles
from draughtline.operators.timeline import BusyKeys
from draughtline.session import run_concurrently
from draughtline.sources.store import Draft, Version, open_version
from draughtline.sources.tables import Tables
from draughtline.voyages.calls import with_region
from draughtline.voyages.layout import CALL_KEY
from draughtline.voyages.reports import OPERATION_KEY

ACCEPTED = "accepted_reports"
QUARANTINE = "quarantined_reports"


def count_check_failures(tables: Tables) -> DataFrame:
    """Return ``rows_checked`` and ``rows_failed`` for each ``check_name``. None of these failures aborts a run."""
    return reduce(
        DataFrame.union,
        (
            check(tables)
            for check in (_check_calls, _check_reports, _check_aliases, _places)
        ),
    )


def _check_calls(tables: Tables) -> DataFrame:
    row_count = F.col("rows")
    calls = tables.port_calls.groupBy(*CALL_KEY).agg(
        F.count("*").alias("rows"), F.count_if(_departs_before_arrival()).alias("bad")
    )
    calls = flag_present(
        flag_present(calls, tables.vessels, ["vessel"], "named"),
        tables.places,
        ["poi"],
        "placed",
    )
    return _summarise_checks(
        calls,
        row_count,
        call_unknown_vessel=F.when(~F.col("named"), row_count),
        call_unknown_place=F.when(~F.col("placed"), row_count),
        call_negative_stay=F.col("bad"),
        call_repeated_key=row_count - 1,
    )


def _check_reports(tables: Tables) -> DataFrame:
    report_counts = tables.agent_reports.groupBy("imo", "grade").agg(
        F.count("*").alias("rows")
    )
    report_counts = flag_present(
        lookup(report_counts, tables.vessel_tonnage, ["imo"]),
        tables.vessels,
        ["imo"],
        "tracked",
    )
    row_count = F.col("rows")
    return _summarise_checks(
        _with_known_grade(report_counts, tables),
        row_count,
        report_unknown_ship=F.when(~F.col("tracked"), row_count),
        report_no_tonnage=F.when(F.col("dwt").isNull(), row_count),
        report_unknown_grade=F.when(~F.col("known_grade"), row_count),
    )


def _check_aliases(tables: Tables) -> DataFrame:
    name, row_count = F.col("name"), F.col("rows")
    return _summarise_checks(
        tables.port_aliases.groupBy(name).agg(F.count("*").alias("rows")),
        row_count,
        alias_repeated_name=F.when(name.isNotNull() & (row_count > 1), row_count),
        alias_unreachable=F.when(
            name.isNull() | (name != normalize_name(name)), row_count
        ),
    )


def _places(tables: Tables) -> DataFrame:
    places = with_region(tables.places, tables.countries, "lo_country_code")
    return _summarise_checks(
        places, F.lit(1), place_no_region=F.col("region").isNull().cast("int")
    )


def _summarise_checks(
    df: DataFrame, row_count: Column, **failure_counts: Column
) -> DataFrame:
    counts = {"rows_checked": row_count, **failure_counts}
    totals = df.agg(
        *(
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in counts.items()
        )
    )
    unpivoted = totals.unpivot(
        "rows_checked", list(failure_counts), "check_name", "rows_failed"
    )
    return unpivoted.select("check_name", "rows_checked", "rows_failed")


def with_rejection_reasons(reports: DataFrame, tables: Tables) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the validation rules a report fails; empty for a valid report."""
    rejection_rules = {
        "NO_IMO": F.col("imo").isNull(),
        "BAD_DIRECTION": F.col("direction").isNull()
        | ~normalize_name("direction").isin(LOAD, DISCHARGE, UNSTATED),
        "UNKNOWN_GRADE": ~F.col("known_grade"),
        "NO_TIMES": F.col("date_arrive").isNull() & F.col("date_depart").isNull(),
        "NEGATIVE_STAY": _departs_before_arrival(),
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, reason) for reason, condition in rejection_rules.items()),
    )
    return _with_known_grade(reports, tables).select(
        *reports.columns, reasons.alias("reasons")
    )


def quarantine(tables: Tables, location: str) -> Version:
    """Publish valid reports and rejected reports (with reasons) as two tables. Each input row lands in exactly one."""
    tables.require_valid("agent_reports")
    checked = with_rejection_reasons(tables.agent_reports, tables)
    is_valid = F.col("reasons") == ""
    draft = Draft(open_version(tables.spark, location))
    run_concurrently(
        tables.spark,
        partial(draft.replace, ACCEPTED, checked.where(is_valid).drop("reasons")),
        partial(draft.replace, QUARANTINE, checked.where(~is_valid)),
    )
    return draft.publish()


def profile_source_files(reports: DataFrame) -> DataFrame:
    """Return duplicate, restated and unlinkable row counts and the reporting lag for each ``source_file``."""
    occurrences = F.col("copies")
    distinct_reports = reports.groupBy(*reports.columns).agg(
        F.count("*").alias("copies")
    )
    first_seen = reports.groupBy(*OPERATION_KEY).agg(
        F.min("archive_time").alias("first_seen")
    )
    counts = (
        lookup(distinct_reports, first_seen, OPERATION_KEY)
        .groupBy("source_file")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(occurrences - 1).alias("repeated"),
            F.sum(
                F.when(
                    F.col("archive_time") > F.col("first_seen"), occurrences
                ).otherwise(0)
            ).alias("restated"),
            F.sum(
                F.when(all_not_null("imo", "poi", "date_arrive"), 0).otherwise(
                    occurrences
                )
            ).alias("unlinked"),
        )
    )
    # Lags are whole days, so their cardinality is low even in a huge file and no hot-key splitting is needed.
    lags = reports.withColumn(
        "lag", F.datediff(F.col("archive_time").cast("date"), "operation_date")
    )
    lag_quantiles = exact_quantiles(
        lags, ["source_file"], "lag", BusyKeys(), median_lag_days=0.5, max_lag_days=1.0
    )
    return counts.join(lag_quantiles, "source_file", "left").select(
        *counts.columns, "median_lag_days", F.col("max_lag_days").cast("int")
    )


def _with_known_grade(df: DataFrame, tables: Tables) -> DataFrame:
    grades = (
        tables.products.select("product_code").union(tables.crude_grades).toDF("grade")
    )
    return flag_present(df, grades, ["grade"], "known_grade")


def _departs_before_arrival() -> Column:
    return F.col("date_depart") < F.col("date_arrive")
