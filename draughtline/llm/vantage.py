"""Find all pairs of 64-bit fingerprints within a Hamming distance threshold using vantage-point trees.

Each node splits its points by their Hamming distance to a vantage point. By the triangle inequality, the distances of
two points to the vantage point differ by no more than their distance to each other. The inner branch therefore also
includes points up to that margin beyond the boundary, so no comparisons are needed across the two branches.

A smaller margin replicates fewer points to both branches. Two fingerprints within ``d`` bits are within ``d // 2``
bits in their upper or lower half, so one tree is built for each half with that margin. The top levels are fitted on
a sample and route every fingerprint to its shards; each shard builds the remaining levels from all of its points.

A bounded sample can define only a limited number of shards. Beyond that limit, each oversized shard is split on the
executors using a subtree fitted on its own sample, so shard size doesn't grow with the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.llm.tasks import flat_map_kernel, prepare_workers
from draughtline.operators.joins import lookup, repartition_for_compute
from draughtline.sources.scratch import materialize

SHARD_SIZE = 8192
MAX_SAMPLE = 1 << 17

_HALF_MASKS = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))
_FULL_MASK = _HALF_MASKS[0] | _HALF_MASKS[1]
_NODE_DTYPE = np.dtype(
    [
        ("bits", "u8"),
        ("vantage", "u8"),
        ("boundary", "u1"),
        ("margin", "u1"),
        ("inner", "i4"),
    ]
)
_LEAF_NODE = (0, 0, 0, 0, 0)
_SAMPLE_PER_SHARD = 64
_VANTAGE_CANDIDATES = 4
_LEAF_SIZE = 256
_ROUTED_AT_ONCE = 1 << 17
_COMPARISON_BATCH_SIZE = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


class VantageTree:
    """Vantage-point tree where points within ``max_distance``, and half of that under ``half_mask``, share a leaf."""

    def __init__(
        self,
        points: np.ndarray,
        half_mask: np.uint64,
        max_distance: int,
        leaf_size: int,
    ) -> None:
        nodes, pending = [_LEAF_NODE], [(0, points)]
        while pending:
            node_id, node_points = pending.pop()
            if len(node_points) <= leaf_size:
                continue
            # Fall back to the full fingerprint when the points are too similar in this half to split.
            if split := _find_best_split(
                node_points, half_mask, max_distance // 2
            ) or _find_best_split(node_points, _FULL_MASK, max_distance):
                mask, vantage, boundary, margin = split
                distances = np.bitwise_count((node_points ^ vantage) & mask)
                nodes[node_id] = (*split, len(nodes))
                for in_branch in (distances <= boundary + margin, distances > boundary):
                    pending.append((len(nodes), node_points[in_branch]))
                    nodes.append(_LEAF_NODE)
        self._nodes = np.array(nodes, _NODE_DTYPE)

    @classmethod
    def from_bytes(cls, data: bytes) -> VantageTree:
        """Deserialize a tree from the output of ``bytes(tree)``."""
        tree = cls.__new__(cls)
        tree._nodes = np.frombuffer(data, _NODE_DTYPE)
        return tree

    def __bytes__(self) -> bytes:
        return self._nodes.tobytes()

    def route(self, points: np.ndarray) -> Pairs:
        """Return parallel arrays of point indices and leaf IDs, with one entry for each leaf a point reaches."""
        indices = np.arange(len(points))
        node_ids = np.zeros(len(points), np.int64)
        assignments = [(indices[:0], node_ids[:0])]
        while len(indices):
            nodes = self._nodes[node_ids]
            distances = np.bitwise_count(
                (points[indices] ^ nodes["vantage"]) & nodes["bits"]
            )
            is_branch = nodes["inner"] > 0
            assignments.append((indices[~is_branch], node_ids[~is_branch]))
            inner = is_branch & (distances <= nodes["boundary"] + nodes["margin"])
            outer = is_branch & (distances > nodes["boundary"])
            indices = np.append(indices[inner], indices[outer])
            node_ids = np.append(nodes["inner"][inner], nodes["inner"][outer] + 1)
        return tuple(map(np.concatenate, zip(*assignments, strict=True)))


def find_close_pairs(
    fingerprints_df: DataFrame,
    max_distance: int,
    shard_size: int = SHARD_SIZE,
    max_sample: int = MAX_SAMPLE,
) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within ``max_distance`` bits, as ``source`` < ``target``.

    The top tree levels are fitted on at most ``max_sample`` fingerprints. This affects shard sizes, never the result.
    """

    def concat_pairs(blocks: Iterator[Pairs], _: int) -> Pairs:
        return tuple(map(np.concatenate, zip(*blocks, strict=True)))

    return _search_shards(
        fingerprints_df, max_distance, shard_size, max_sample, concat_pairs
    )


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    shard_size: int = SHARD_SIZE,
    max_sample: int = MAX_SAMPLE,
) -> DataFrame:
    """Return edges with the same connected components as ``find_close_pairs``, at most one per fingerprint per shard."""
    return _search_shards(
        fingerprints_df, max_distance, shard_size, max_sample, _edges_to_roots
    )


def _search_shards(
    fingerprints_df: DataFrame,
    max_distance: int,
    shard_size: int,
    max_sample: int,
    reduce_pairs: Callable,
) -> DataFrame:
    """Search each shard for close pairs; ``reduce_pairs`` builds its output from its pair blocks and point count."""
    if max_sample < 2 * _SAMPLE_PER_SHARD:
        raise ValueError(
            f"a sample of under {2 * _SAMPLE_PER_SHARD} fingerprints can't shape two shards"
        )
    prepare_workers(fingerprints_df.sparkSession)
    values = fingerprints_df.select("fingerprint").dropna()
    size = values.count()
    sample = _sample_fingerprints(values, size, shard_size, max_sample)
    routing_trees = [
        VantageTree(sample, half_mask, max_distance, _SAMPLE_PER_SHARD)
        for half_mask in _HALF_MASKS
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            for tree_index, tree in enumerate(routing_trees):
                indices, leaf_ids = tree.route(points.view(np.uint64))
                yield pa.record_batch(
                    {
                        "shard": leaf_ids * len(routing_trees) + tree_index,
                        "fingerprint": points[indices],
                    }
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        points = np.unique(shard["fingerprint"].to_numpy())
        half_mask = _get_half_mask(shard)
        source, target = reduce_pairs(
            _iter_leaf_pairs(points.view(np.uint64), half_mask, max_distance),
            len(points),
        )
        return pa.table({"source": points[source], "target": points[target]})

    routed = values.distinct().mapInArrow(assign_shards, "shard long, fingerprint long")
    while (size := size * _SAMPLE_PER_SHARD // max_sample) > shard_size:
        routed = _divided_again(routed, max_distance, shard_size, max_sample)
    return (
        repartition_for_compute(routed, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, "source long, target long")
        .distinct()
    )


def _divided_again(
    routed: DataFrame, max_distance: int, shard_size: int, max_sample: int
) -> DataFrame:
    """Split each oversized shard using its own subtree, without loading the whole shard into a single task."""
    routed = materialize(routed, "shards")
    oversized_shards_df = (
        routed.groupBy("shard")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 2 * shard_size)
    )
    oversized_shards_df = materialize(oversized_shards_df, "oversized_shards")
    oversized_rows_df = lookup(routed, oversized_shards_df, ["shard"], "inner")
    row_hash = F.xxhash64("shard", "fingerprint")

    def fit_subtree(sample: pa.Table) -> pa.Table:
        points = np.sort(sample["fingerprint"].to_numpy()).view(np.uint64)
        tree = VantageTree(
            points, _get_half_mask(sample), max_distance, _SAMPLE_PER_SHARD
        )
        return pa.table({"shard": sample["shard"][:1], "tree": [bytes(tree)]})

    def route_batches(batches: pa.Array, shards: pa.Array, trees: pa.Array) -> list:
        parts = []
        for batch, shard, tree in zip(
            batches, shards.to_pylist(), trees.to_pylist(), strict=True
        ):
            points = batch.values.to_numpy()
            indices, leaf_ids = VantageTree.from_bytes(
                tree or bytes(_NODE_DTYPE.itemsize)
            ).route(points.view(np.uint64))
            parts.append([np.full(len(indices), shard), leaf_ids, points[indices]])
        return list(np.hstack(parts))

    sample_modulus = F.greatest(
        F.lit(shard_size // _SAMPLE_PER_SHARD), F.ceil(F.col("size") / max_sample)
    )
    grouped_samples = repartition_for_compute(
        oversized_rows_df.where(row_hash % sample_modulus == 0), "shard"
    ).groupBy("shard")
    point_batches = oversized_rows_df.groupBy(
        "shard", F.pmod(row_hash, F.ceil(F.col("size") / _ROUTED_AT_ONCE))
    )
    point_batches = point_batches.agg(F.collect_list("fingerprint").alias("points"))
    # A shard with an empty sample has no tree. It falls back to a single leaf, serialized as all-zero bytes.
    batches_with_trees_df = lookup(
        point_batches,
        grouped_samples.applyInArrow(fit_subtree, "shard long, tree binary"),
        ["shard"],
    )
    assignments_df = flat_map_kernel(
        batches_with_trees_df.select("points", "shard", "tree"),
        route_batches,
        "shard long, leaf long, fingerprint long",
    )
    resharded_df = assignments_df.selectExpr(
        "shiftleft(xxhash64(shard, leaf), 1) | (shard & 1) AS shard", "fingerprint"
    )
    return lookup(routed, oversized_shards_df, ["shard"], "left_anti").union(
        resharded_df
    )


def _get_half_mask(shard: pa.Table) -> np.uint64:
    """Return the bit mask for the shard's tree, which is identified by the lowest bit of the shard ID."""
    return _HALF_MASKS[shard["shard"][0].as_py() & 1]


def _sample_fingerprints(
    values: DataFrame, count: int, shard_size: int, max_sample: int
) -> np.ndarray:
    if count <= shard_size:
        return np.zeros(0, np.uint64)
    sample_modulus = max(shard_size // _SAMPLE_PER_SHARD, -(-count // max_sample))
    sample_df = (
        values.where(F.xxhash64("fingerprint") % sample_modulus == 0)
        .distinct()
        .limit(max_sample)
    )
    return np.sort(sample_df.toArrow()["fingerprint"].to_numpy()).view(np.uint64)


def _find_best_split(points: np.ndarray, mask: np.uint64, margin: int) -> tuple | None:
    """Return the candidate split that minimizes pairwise comparisons, or ``None`` if none saves more than 10%."""
    best_split = None
    best_cost = 0.9 * len(points) ** 2
    for vantage in points[
        np.random.default_rng(len(points)).integers(
            len(points), size=_VANTAGE_CANDIDATES
        )
    ]:
        cumulative_counts = np.bincount(
            np.bitwise_count((points ^ vantage) & mask), minlength=65 + margin
        ).cumsum()
        costs = (
            cumulative_counts[margin:] ** 2
            + (len(points) - cumulative_counts[:65]) ** 2
        )
        if costs.min() < best_cost:
            best_split = (mask, vantage, int(costs.argmin()), margin)
            best_cost = costs.min()
    return best_split


def _iter_leaf_pairs(
    points: np.ndarray, half_mask: np.uint64, max_distance: int
) -> Iterator[Pairs]:
    """Yield blocks of index pairs for close points, lower index first. A pair is emitted once per shared leaf."""
    indices, leaf_ids = VantageTree(points, half_mask, max_distance, _LEAF_SIZE).route(
        points
    )
    order = np.lexsort((indices, leaf_ids))
    for member_indices in np.split(
        indices[order], np.flatnonzero(np.diff(leaf_ids[order])) + 1
    ):
        values = points[member_indices]
        step = max(_COMPARISON_BATCH_SIZE // len(member_indices), 1)
        for start in range(0, len(member_indices), step):
            rows, columns = np.nonzero(
                np.bitwise_count(values[start : start + step, None] ^ values)
                <= max_distance
            )
            is_ascending = rows + start < columns
            yield member_indices[rows[is_ascending] + start], member_indices[
                columns[is_ascending]
            ]


def _edges_to_roots(blocks: Iterator[Pairs], count: int) -> Pairs:
    """Return a (root, point) edge for each non-root point; the root is the lowest index in its connected component."""
    roots = np.arange(count)
    buffer = []
    num_buffered = 0
    for block in blocks:
        if num_buffered > count:
            roots = _union_pairs(roots, np.hstack(buffer))
            buffer = []
            num_buffered = 0
        buffer.append(np.stack(block))
        num_buffered += len(block[0])
    roots = _union_pairs(roots, np.hstack(buffer))
    non_root_indices = np.flatnonzero(roots != np.arange(count))
    return roots[non_root_indices], non_root_indices


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        endpoint_roots = roots[pairs]
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
