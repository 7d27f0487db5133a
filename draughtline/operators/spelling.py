"""Frequency-based mapping of misspellings to their canonical spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.operators.graphs import follow_to_end
from draughtline.operators.joins import lookup, repartition_for_compute
from draughtline.operators.numbering import number_rows
from draughtline.sources.scratch import materialize


def find_root_spellings(texts: DataFrame, min_ratio: float = 2) -> DataFrame:
    """Add the canonical spelling (``root``) of each distinct ``text``, given its frequency in ``mentions``.

    A text's parent is the most frequent text one edit away, provided it is at least ``min_ratio`` times as frequent;
    ties go to the lowest in byte order. Following parents leads to the root. A text without a parent is its own root.

    No pairwise comparison is needed: texts one edit apart share a single-wildcard pattern, and only a pattern's most
    frequent text can be a parent. The cost therefore scales with the character count, however similar the texts are.
    """
    if min_ratio <= 1:
        raise ValueError("a parent must be more frequent than its misspelling")
    frequencies = texts.select("text", "mentions", (-texts.mentions).alias("rarity"))
    ranked = number_rows(frequencies, ["rarity", "text"], "rank")
    patterns = materialize(
        _wildcard_hashes(repartition_for_compute(ranked, "rank")), "patterns"
    )
    pattern_stats = patterns.groupBy("pattern").agg(
        F.min("rank").alias("leader"),
        F.max("mentions").alias("most"),
        F.min("mentions").alias("fewest"),
    )
    eligible = pattern_stats.where(F.col("most") >= min_ratio * F.col("fewest"))
    candidates = lookup(patterns, eligible, ["pattern"], "inner").where(
        F.col("most") >= min_ratio * F.col("mentions")
    )
    roots = follow_to_end(
        candidates.groupBy("rank").agg(F.min("leader")).toDF("source", "target")
    )

    root_texts = lookup(
        roots, ranked.select("rank", "text").toDF("target", "root"), ["target"]
    )
    with_roots = ranked.join(
        root_texts.select(F.col("source").alias("rank"), "root"), "rank", "left"
    )
    return with_roots.select(
        "text", "mentions", F.coalesce("root", "text").alias("root")
    )


def _wildcard_hashes(ranked: DataFrame) -> DataFrame:
    """Return a 128-bit hash of each pattern formed by inserting a wildcard or substituting one for a character."""
    position = F.col("at")
    num_replaced = F.col("replaced")
    length = F.length("text")
    positions = ranked.withColumn("at", F.explode(F.sequence(F.lit(0), length)))
    edits = positions.withColumn("replaced", F.explode(F.lit([0, 1]))).where(
        position + num_replaced <= length
    )
    pattern = F.concat_ws(
        ":", position, F.overlay("text", F.lit(""), position + 1, num_replaced)
    )
    return edits.select(F.unhex(F.md5(pattern)).alias("pattern"), "rank", "mentions")
