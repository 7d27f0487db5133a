"""Resolve the company names in agent reports to canonical companies, and aggregate the trade flows between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.measures import total_tonnes
from draughtline.operators.joins import lookup
from draughtline.operators.spelling import find_root_spellings
from draughtline.sources.scratch import scratch_scope
from draughtline.sources.store import Draft, Version, open_version

DIRECTORY = "company_directory"

# The delimiter that agents use in company lists, and the optional legal suffixes of a company name.
LIST_SEPARATOR = " / "
LEGAL_FORMS = ("LTD", "SA", "CO", "COOP", "GROUP")

_PARTY_COLUMNS = ("supplier", "receiver")


def normalise_company_name(raw_name: Column | str) -> Column:
    """Uppercase a single company name and strip full stops, surrounding spaces and one trailing legal suffix."""
    cleaned = F.trim(F.replace(F.upper(raw_name), F.lit("."), F.lit("")))
    return F.regexp_replace(cleaned, rf" (?:{'|'.join(LEGAL_FORMS)})\z", "")


def company_directory(reports: DataFrame) -> DataFrame:
    """Return each supplier or receiver ``name`` with its count of ``mentions`` and its canonical ``company``.

    A name maps to the most frequent name at edit distance 1 that occurs at least twice as often, applied transitively.
    """
    party_lists = reports.select(F.explode(F.array(*_PARTY_COLUMNS)).alias("listed"))
    raw_counts = (
        party_lists.select(
            F.explode(F.split("listed", LIST_SEPARATOR)).alias("written")
        )
        .groupBy("written")
        .count()
    )
    name_counts = raw_counts.groupBy(
        normalise_company_name("written").alias("text")
    ).agg(F.sum("count").alias("mentions"))
    return find_root_spellings(name_counts.where(F.col("text") != "")).toDF(
        "name", "mentions", "company"
    )


def publish_directory(reports: DataFrame, location: str) -> Version:
    """Overwrite the ``DIRECTORY`` table at ``location``. The table is shared by all commodities."""
    draft = Draft(open_version(reports.sparkSession, f"{location}/companies"))
    with scratch_scope(reports.sparkSession):
        draft.replace(DIRECTORY, company_directory(reports))
    return draft.publish()


def company_flows(
    movements: DataFrame, reports: DataFrame, directory: DataFrame
) -> DataFrame:
    """Aggregate movement counts and tonnes by supplier, receiver and departure year.

    ``reports`` must have one row of parties per ``rec_id``. A movement's tonnes are split equally across the distinct
    supplier-receiver pairs of its primary report, and it counts once per pair. A side with no names becomes a single
    null company, and a name missing from the directory is treated as its own company.
    """
    cargo_cols = ("rec_id", "depart_year", "movements", "tonnes")
    totals = movements.groupBy(
        "rec_id", F.year("date_depart").alias("depart_year")
    ).agg(F.count("*").alias("movements"), total_tonnes("tonnes").alias("tonnes"))
    lists = totals.join(reports.select("rec_id", *_PARTY_COLUMNS), "rec_id").unpivot(
        cargo_cols, _PARTY_COLUMNS, "party", "listed"
    )
    raw_names = lists.select(
        *cargo_cols,
        "party",
        F.explode_outer(F.split("listed", LIST_SEPARATOR)).alias("written"),
    )
    normalised = raw_names.withColumn(
        "name", F.nullif(normalise_company_name("written"), F.lit(""))
    )
    company_aggs = (
        F.collect_set(
            F.when(F.col("party") == party, F.coalesce("company", "name"))
        ).alias(party)
        for party in _PARTY_COLUMNS
    )
    pairs = (
        lookup(normalised, directory.select("name", "company"), ["name"])
        .groupBy(*cargo_cols)
        .agg(*company_aggs)
    )

    for party in _PARTY_COLUMNS:
        allocated_tonnes = F.col("tonnes").cast("double") / F.greatest(
            F.size(party), F.lit(1)
        )
        pairs = pairs.withColumn("tonnes", allocated_tonnes).withColumn(
            party, F.explode_outer(party)
        )
    return pairs.groupBy(*_PARTY_COLUMNS, "depart_year").agg(
        *(F.sum(name).alias(name) for name in ("movements", "tonnes"))
    )
