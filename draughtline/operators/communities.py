"""Community detection on weighted graphs using the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.operators.joins import lookup
from draughtline.sources.scratch import materialize

_INTEGER_TYPE = "decimal(18,0)"
_MOVE_FRACTION = 0.75
_RANDOM_RANGE = 1 << 30


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``community``, labelled by its smallest node ID. Edges are treated as undirected.

    Nodes move to the neighbouring community with the largest modularity gain; each community is then collapsed into
    one node and the process repeats. It stops only when neither moving a node nor merging two communities improves
    modularity. Weights are integers and ties are broken by node ID, so the result is deterministic.
    """
    undirected_edges = edges.select("source", "target", "weight").union(
        edges.select("target", "source", "weight")
    )
    graph = materialize(_sum_edge_weights(undirected_edges), "graph")
    membership = _run_local_moves(
        graph, _init_singleton_communities(graph)
    ) or _init_singleton_communities(graph)
    while merged := _merge_communities(graph, membership):
        while merged:
            membership = merged
            merged = _merge_communities(graph, merged)
        membership = _run_local_moves(graph, membership) or membership
    labels = membership.groupBy("community").agg(F.min("source").alias("lowest"))
    return (
        lookup(membership, labels, ["community"])
        .select("source", "lowest")
        .toDF("node", "community")
    )


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    """Compute the weighted ``degree`` of each node (``source``) and assign it to its own ``community``."""
    nodes = graph.groupBy("source").agg(F.sum("weight").alias("degree"))
    return materialize(nodes.withColumn("community", F.col("source")), "communities")


def _merge_communities(graph: DataFrame, membership: DataFrame) -> DataFrame | None:
    """Merge communities by local moves on the coarsened graph. Return ``None`` if no merge improves modularity."""
    coarse_graph = materialize(
        _sum_edge_weights(
            _map_to_communities(
                _map_to_communities(graph, membership, "source"), membership, "target"
            )
        ),
        "graph",
    )
    merged = _run_local_moves(coarse_graph, _init_singleton_communities(coarse_graph))
    return merged and materialize(
        _map_to_communities(membership, merged, "community"), "communities"
    )


def _run_local_moves(graph: DataFrame, membership: DataFrame) -> DataFrame | None:
    """Move nodes until no move improves modularity. Return the new membership, or ``None`` if already converged.

    Nodes move in parallel, so their gains can cancel out. Each iteration therefore moves only a sample of the nodes,
    and is retried with a smaller sample if modularity doesn't improve. The node with the largest gain always moves,
    which guarantees progress once it moves alone.
    """
    moves, modularity, max_gain_node = _evaluate_moves(graph, membership)
    if max_gain_node is None:
        return None
    fraction = _MOVE_FRACTION
    for iteration in count():
        is_sampled = F.pmod(
            F.xxhash64("source", F.lit(iteration)), F.lit(_RANDOM_RANGE)
        ) < int(fraction * _RANDOM_RANGE)
        new_community = F.when(
            is_sampled | (F.col("source") == max_gain_node), F.col("best")
        ).otherwise(F.col("community"))
        trial = _evaluate_moves(
            graph, moves.select("source", "degree", new_community.alias("community"))
        )
        if trial[1] > modularity:
            (moves, modularity, max_gain_node), fraction = trial, min(
                2 * fraction, _MOVE_FRACTION
            )
        else:
            fraction /= 2
        if max_gain_node is None:
            return moves.select("source", "degree", "community")


def _evaluate_moves(
    graph: DataFrame, membership: DataFrame
) -> tuple[DataFrame, int, int | None]:
    """Return each node's ``best`` community, an integer modularity score, and the node with the largest gain."""
    community = F.col("community")
    candidate = F.col("option")
    degree = F.col("degree").cast(_INTEGER_TYPE)
    neighbours = _map_to_communities(
        graph.where(F.col("source") != F.col("target")), membership, "target"
    )
    candidates = neighbours.selectExpr("source", "target AS option", "weight")
    candidates = candidates.union(membership.select("source", community, F.lit(0)))
    link_weights = candidates.groupBy("source", candidate).agg(
        F.sum("weight").cast(_INTEGER_TYPE).alias("pull")
    )
    volumes = membership.groupBy(community.alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    candidate_stats = lookup(
        lookup(link_weights, volumes, ["option"]), membership, ["source"]
    )

    volume_without_node = F.col("volume") - F.when(
        candidate == community, F.col("degree")
    ).otherwise(0)
    score = (
        F.col("pull") * membership.agg(F.sum("degree")).scalar()
        - degree * volume_without_node
    )
    current_score = F.max(F.when(candidate == community, score))
    moves = candidate_stats.groupBy("source", "degree", community).agg(
        F.min_by(candidate, F.struct(-score, candidate != community, candidate)).alias(
            "best"
        ),
        current_score.alias("fit"),
        (F.max(score) - current_score).alias("gain"),
    )
    moves = materialize(moves, "communities")
    max_gain_node = F.max(F.when(F.col("gain") > 0, F.struct("gain", "source")))[
        "source"
    ]
    return moves, *moves.agg(F.sum("fit"), max_gain_node).first()


def _map_to_communities(df: DataFrame, membership: DataFrame, column: str) -> DataFrame:
    """Replace each node ID in ``column`` with its community ID."""
    joined = lookup(
        df, membership.select("source", "community").toDF(column, "joined"), [column]
    )
    return joined.withColumn(column, F.col("joined")).drop("joined")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
