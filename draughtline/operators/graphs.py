"""Iterative graph algorithms built on joins and aggregations. Edges have ``source`` and ``target`` columns.

Each loop checkpoints its state, so query plans stay short and losing an executor costs only the current iteration.
There is no iteration limit; every algorithm runs to convergence.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.operators.joins import cluster_key, lookup, repartition_for_compute
from draughtline.sources.scratch import materialize

# Number of steps chained in one query plan between checkpoints.
_RANK_STEPS = 10
_PATH_STEPS = 6


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame, str], DataFrame] = materialize
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID connected to it. These root nodes are omitted.

    Alternating large-star and small-star steps (Kiveris et al., 2014) rewire edges to smaller nodes until the graph is
    a star forest. Adjacency lists are never collected, so a high-degree node costs no more than its edges.

    Inside ``clustered_by``, each cluster value is a separate graph, and ``checkpoint`` can preserve the bucketing.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("lowest")
    cluster_cols = cluster_key()
    endpoints = ("source", "target")
    oriented = edges.select(
        *cluster_cols,
        F.greatest(*endpoints).alias("high"),
        F.least(*endpoints).alias("low"),
    )
    stars = checkpoint(oriented.where(high != low).distinct(), "stars")
    while not _is_star_forest(stars):
        min_by_low = (
            stars.groupBy(*cluster_cols, high)
            .agg(F.min(low))
            .toDF(*cluster_cols, "low", "lowest")
        )
        large_star = lookup(stars, min_by_low, [*cluster_cols, "low"]).select(
            *cluster_cols, high, F.coalesce(min_neighbour, low).alias("low")
        )
        min_by_high = large_star.groupBy(*cluster_cols, high).agg(
            F.min(low).alias("lowest")
        )
        new_high = F.when(low == min_neighbour, high).otherwise(low)
        small_star = lookup(large_star, min_by_high, [*cluster_cols, "high"]).select(
            *cluster_cols, new_high, min_neighbour
        )
        stars = checkpoint(
            small_star.toDF(*cluster_cols, "high", "low").distinct(), "stars"
        )
    return stars.toDF(*cluster_cols, "node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        *cluster_key(), F.posexplode(F.array("high", "low")).alias("end", "node")
    )
    is_leaf = F.bool_or(F.col("end") == 0).alias("is_leaf")
    nodes = endpoints.groupBy(*cluster_key("node")).agg(
        F.count("*").alias("edges"), is_leaf
    )
    return nodes.where(F.col("is_leaf") & (F.col("edges") > 1)).isEmpty()


def follow_to_end(edges: DataFrame) -> DataFrame:
    """Resolve each ``source`` to the final ``target`` of its chain, with the number of ``hops`` to reach it.

    Requires one outgoing edge per source and no cycles. Pointer jumping doubles the distance covered per iteration.
    """
    pointers = materialize(
        edges.select("source", "target", F.lit(1).alias("hops")), "jumps"
    )
    while True:
        successors = pointers.select("source", "target", "hops").toDF(
            "target", "further", "further_hops"
        )
        next_pointers = lookup(pointers, successors, ["target"]).select(
            "source",
            F.coalesce("further", "target").alias("target"),
            (F.col("hops") + F.coalesce("further_hops", F.lit(0))).alias("hops"),
            F.col("further").isNotNull().alias("moved"),
        )
        pointers = materialize(next_pointers, "jumps")
        if pointers.where("moved").isEmpty():
            return pointers.drop("moved")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` from each ``source`` to every other reachable ``target``.

    Edge lengths must be positive. Each step extends only the paths improved by the previous step. Paths are partitioned
    by source, so the steps between checkpoints need no shuffle as long as the edges are small enough to broadcast.
    """
    length = F.col("length")
    self_loops = (
        edges.select("target").distinct().select("target", "target", F.lit(None))
    )
    transitions = (
        edges.select("source", "target", length)
        .union(self_loops)
        .toDF("via", "next", "step")
    )
    transitions = materialize(transitions, "moves")
    paths = (
        edges.groupBy("source", "target")
        .agg(F.min(length).alias("length"))
        .withColumn("improved", F.lit(True))
    )
    while True:
        paths = repartition_for_compute(paths, "source")
        for _ in range(_PATH_STEPS):
            extended = paths.withColumn(
                "via", F.when(F.col("improved"), F.col("target"))
            ).join(transitions, "via", "left")
            best_length = F.min(length + F.coalesce("step", F.lit(0)))
            previous_length = F.min(F.when(F.col("step").isNull(), length))
            paths = extended.groupBy(
                "source", F.coalesce("next", "target").alias("target")
            ).agg(
                best_length.alias("length"),
                (~best_length.eqNullSafe(previous_length)).alias("improved"),
            )
        paths = materialize(paths, "paths")
        if paths.where("improved").isEmpty():
            return paths.where(F.col("source") != F.col("target")).drop("improved")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a ``weight``.

    Dangling nodes distribute their rank uniformly, just like teleportation. Scores are therefore proportional to the
    solution of "rank = 1 + damping * incoming rank", and no step needs a global sum. Every few steps, reduced rank
    extrapolation combines the latest iterates to minimize the residual, which roughly halves the number of steps.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    normalized_edges = lookup(edges, out_weights, ["source"]).select(
        "source", "target", F.col("weight") / F.col("leaving")
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    # Self-loops with a null share keep every node and its previous ranks in the state.
    self_loops = nodes.select("node", "node", F.lit(None))
    transitions = materialize(
        normalized_edges.union(self_loops).toDF("node", "target", "share"), "flows"
    )
    is_self_loop = F.col("share").isNull()

    ranks = transitions.where(is_self_loop).select(
        "node", F.lit(1 / (1 - damping)).alias("rank_0")
    )
    residual, extrapolating = float("inf"), True
    while residual > tolerance:
        for step in range(_RANK_STEPS):
            previous_ranks = [
                F.max(F.when(is_self_loop, F.col(name))).alias(name)
                for name in ranks.columns[1:]
            ]
            incoming_rank = F.coalesce(
                F.sum(F.col("share") * F.col(f"rank_{step}")), F.lit(0.0)
            )
            contributions = transitions.join(
                ranks.hint("shuffle_hash"), "node"
            ).groupBy(F.col("target").alias("node"))
            ranks = contributions.agg(
                *previous_ranks, (1 + damping * incoming_rank).alias(f"rank_{step + 1}")
            )
        ranks = materialize(ranks, "ranks")

        gram_matrix = _mean_change_products(ranks)
        weights = (
            _extrapolation_weights(gram_matrix)
            if extrapolating
            else np.eye(_RANK_STEPS)[-1]
        )
        previous_residual = residual
        residual = float(np.sqrt(abs(weights @ gram_matrix @ weights)))
        # Plain iteration always converges, so fall back to it once extrapolation stops halving the residual.
        extrapolating = extrapolating and residual < previous_residual / 2
        combined_rank = sum(
            F.col(f"rank_{step + 1}") * float(weight)
            for step, weight in enumerate(weights)
        )
        ranks = ranks.select("node", combined_rank.alias("rank_0"))
    return ranks.select(
        "node", (F.col("rank_0") / ranks.agg(F.sum("rank_0")).scalar()).alias("score")
    )


def _mean_change_products(ranks: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of the per-step rank deltas, averaged over all nodes."""
    pairs = list(combinations_with_replacement(range(_RANK_STEPS), 2))
    deltas = [f"(rank_{step + 1} - rank_{step})" for step in range(_RANK_STEPS)]
    means = ranks.selectExpr(
        *(f"sum({deltas[i]} * {deltas[j]}) / count(*)" for i, j in pairs)
    ).first()
    gram_matrix = np.zeros((_RANK_STEPS, _RANK_STEPS))
    for (i, j), mean in zip(pairs, means, strict=True):
        gram_matrix[i, j] = gram_matrix[j, i] = mean or 0.0
    return gram_matrix


def _extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the weights that sum to 1 and minimize the norm of the combined rank deltas."""
    identity = np.eye(len(gram_matrix))
    if not gram_matrix.diagonal().all():
        return identity[-1]
    scale = 1 / np.sqrt(gram_matrix.diagonal())
    weights = scale * np.linalg.solve(
        gram_matrix * np.outer(scale, scale) + 1e-13 * identity, scale
    )
    return weights / weights.sum()
