"""Fuzzy matching of misspelt port and company names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.functions.text import normalize_name
from draughtline.operators.similarity import find_similar_pairs, edit_distance_join
from draughtline.sources.scratch import materialize


def suggest_aliases(
    reports: DataFrame, aliases: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unmatched declared port name with its ``mentions`` and closest alias within ``max_edits``, if any."""
    known_names = aliases.select(F.col("name").alias("known")).distinct()
    declared_names = _count_spellings(reports, "next_port", "previous_port").where(
        F.col("text") != ""
    )
    unmatched = materialize(
        declared_names.join(known_names.toDF("text"), "text", "left_anti"),
        "unknown-ports",
    )
    candidates = edit_distance_join(unmatched, known_names, max_edits)
    best_matches = candidates.groupBy("text").agg(
        F.min(F.struct("distance", "known")).alias("best")
    )
    return (
        unmatched.join(best_matches, "text", "left")
        .select("text", "mentions", "best.known", "best.distance")
        .toDF("declared_name", "mentions", "suggestion", "distance")
    )


def find_similar_parties(reports: DataFrame) -> DataFrame:
    """Return pairs of charterer, supplier and receiver names that share at least 80% of their trigrams."""
    names = _count_spellings(reports, "charterer", "supplier", "receiver")
    return find_similar_pairs(names).toDF("name_a", "name_b", "similarity")


def _count_spellings(reports: DataFrame, *columns: str) -> DataFrame:
    """Count the ``mentions`` of each normalized ``text`` value across the given columns."""
    raw_names = reports.select(F.explode(F.array(*columns)).alias("written"))
    return raw_names.groupBy(normalize_name("written").alias("text")).agg(
        F.count("*").alias("mentions")
    )
