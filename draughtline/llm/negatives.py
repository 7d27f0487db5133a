"""Hard negative mining: find rows with a different label that score almost as high as one of an anchor's positives.

A *window* is a score range within which an anchor's top-k rows are retrieved. Positives come from a single unbounded
window, and each positive defines the window for its negatives. Both searches are exact and follow the same steps:

1. Group anchors that are adjacent on the curve, with a bounded group size.
2. Use only the zone maps to prune blocks whose score bounds overlap none of a group's windows.
3. Shuffle the remaining blocks to the group, in tiles of bounded size. Within a tile, an anchor is scored against a
   block only if the bounds show that the block could improve the current top-k of one of its windows. A block that can
   at best tie must also contain a lower id, so heavily duplicated data needs little more than its first block scanned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draughtline.llm.vectors import to_matrix
from draughtline.llm.zones import BlockIndex, inner_products, score_bounds
from draughtline.operators.joins import lookup, repartition_for_compute
from draughtline.operators.numbering import number_rows
from draughtline.sources.scratch import materialize

_UNBOUNDED = 2**63 - 1
_ANCHOR_BATCH_SIZE = 256
_ZONES_PER_TILE = 4096
_MAX_LISTED_BLOCKS = 2000
_MATCH_SCHEMA = "anchor long, window long, found_id long, score long"


@dataclass(frozen=True)
class TileConfig:
    """Maximum number of ``anchors`` and ``blocks`` that a task holds at a time. Does not affect results."""

    anchors: int = 16_384
    blocks: int = 64


def mine_hard_negatives(
    anchors: DataFrame,
    index: BlockIndex,
    positives: int = 5,
    negatives: int = 5,
    percents: tuple[int, int] = (80, 100),
    tiles: TileConfig = TileConfig(),
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    Like the indexed rows, anchors have ``vec_id``, ``label`` and an integer ``vector``. Rows are ranked by descending
    inner product with the anchor, with ties broken by lower id. An anchor's positives are its top rows with the same
    label. Each positive's negatives are the top rows with a different label that score within the inclusive
    ``percents`` range of the positive's score. A positive with a score below zero therefore has no negatives.

    Rows with a null id, label, vector or component are excluded, and an anchor never matches a row with its own id.
    Neither anchors nor candidates are deduplicated. Missing components are treated as zero and other columns are
    ignored. The result is empty if there are no anchors or no candidates. Raises if scores could overflow 64 bits.
    """
    if min(positives, negatives) < 1:
        raise ValueError("at least one positive and one negative must be wanted")
    numbered = number_rows(
        index.curve.placed(anchors), ["key", "vec_id"], "anchor", first=0
    )
    grouped = numbered.drop("key").withColumn(
        "group", F.expr(f"anchor DIV {tiles.anchors}")
    )

    unbounded_windows = F.array(
        _score_window(F.lit(0), F.lit(-_UNBOUNDED), F.lit(_UNBOUNDED))
    )
    positive_matches = _search_top_k(
        grouped.withColumn("windows", unbounded_windows), index, True, positives, tiles
    )
    positives_df = positive_matches.selectExpr(
        "anchor", "rank AS window", "found_id AS positive_id", "score AS positive_score"
    )
    positives_df = materialize(positives_df, "positives")

    low, high = (
        F.col("positive_score").cast("decimal(19)") * percent / 100
        for percent in percents
    )
    windows = F.collect_list(
        _score_window(F.col("window"), F.ceil(low), F.floor(high))
    ).alias("windows")
    negatives_df = _search_top_k(
        grouped.join(positives_df.groupBy("anchor").agg(windows), "anchor"),
        index,
        False,
        negatives,
        tiles,
    )
    triplets = negatives_df.join(positives_df, ["anchor", "window"]).join(
        grouped.select("anchor", "vec_id"), "anchor"
    )
    return triplets.selectExpr(
        *("vec_id AS anchor_id", "positive_id", "rank", "found_id AS negative_id"),
        *("positive_score", "score AS negative_score"),
    )


def blocks_to_read(anchors: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the (``group``, ``block``) pairs where the block's score bounds overlap one of the group's ``windows``."""
    num_groups = (anchors.agg(F.max("group")).first()[0] or 0) + 1
    num_stripes = zones.count() // _ZONES_PER_TILE + 1

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    tiled_zones = zones.withColumn(
        "stripe", F.pmod(F.xxhash64("block"), F.lit(num_stripes))
    ).withColumn("group", explode_range(num_groups))
    return _cogroup_tiles(
        anchors.withColumn("stripe", explode_range(num_stripes)),
        tiled_zones,
        _plan_tile,
        "group long, block long",
    )


def _score_window(number: Column, low: Column, high: Column) -> Column:
    return F.struct(number, low, high).cast(
        "struct<number: long, low: long, high: long>"
    )


def _search_top_k(
    anchors: DataFrame,
    index: BlockIndex,
    same_label: bool,
    count: int,
    tiles: TileConfig,
) -> DataFrame:
    """Return the top ``count`` rows in each window of each anchor, with their ``rank``."""
    anchors = materialize(anchors, "anchors")
    plan = blocks_to_read(anchors, index.zones).withColumn(
        "stripe", F.expr(f"block DIV {tiles.blocks}")
    )
    plan = materialize(plan, "planned_blocks")
    candidates = index.candidates
    # A short IN list is pushed down to the Parquet reader, which then skips the other row groups.
    planned_blocks = plan.select("block").distinct().take(_MAX_LISTED_BLOCKS + 1)
    if len(planned_blocks) <= _MAX_LISTED_BLOCKS:
        candidates = candidates.where(
            F.col("block").isin([row.block for row in planned_blocks])
        )

    tiled_anchors = lookup(
        anchors, plan.select("group", "stripe").distinct(), ["group"], "inner"
    )
    tiled_candidates = lookup(candidates, plan, ["block"], "inner")
    matches = _cogroup_tiles(
        tiled_anchors,
        tiled_candidates,
        lambda left, right: _search_tile(left, right, same_label, count),
        _MATCH_SCHEMA,
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found_id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= count)


def _cogroup_tiles(
    anchors: DataFrame, blocks: DataFrame, func: Callable, schema: str
) -> DataFrame:
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
    sides = (
        repartition_for_compute(side.toDF(*side.columns), "group", "stripe")
        for side in (anchors, blocks)
    )
    left, right = (side.groupBy("group", "stripe") for side in sides)
    return left.cogroup(right).applyInArrow(func, schema)


class _TopKWindows:
    """Tracks the running top-k rows in each score window of a batch of anchors.

    Once a window holds k rows, its lower bound rises to the k-th row's score, and a tie must have a lower id to win.
    """

    def __init__(self, anchors: pa.Table) -> None:
        self.vectors = to_matrix(anchors["vector"])
        self._anchors, self._ids, self._labels = (
            anchors[name].to_numpy() for name in ("anchor", "vec_id", "label")
        )
        windows = anchors["windows"].combine_chunks()
        self._owners = np.arange(len(anchors)).repeat(pc.list_value_length(windows))
        self._numbers, self._lows, self._highs = (
            np.array(field) for field in windows.flatten().flatten()
        )
        self._best, self._last_ids = np.zeros((3, 0), np.int64), np.full(
            len(self._owners), _UNBOUNDED
        )

    @classmethod
    def in_slices(cls, anchors: pa.Table) -> Iterator[_TopKWindows]:
        sorted_anchors = anchors.sort_by("anchor")
        return (
            cls(sorted_anchors.slice(start, _ANCHOR_BATCH_SIZE))
            for start in range(0, len(sorted_anchors), _ANCHOR_BATCH_SIZE)
        )

    def reached(self, min_scores: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
        """Return a (windows, zones) mask that is true where the zone's ``score_bounds`` overlap the window."""
        lows = self._lows[:, None]
        highs = self._highs[:, None]
        return np.maximum(min_scores[self._owners], lows) <= np.minimum(
            max_scores[self._owners], highs
        )

    def improvable(
        self, min_scores: np.ndarray, max_scores: np.ndarray, min_id: int
    ) -> np.ndarray:
        """Return the indices of the windows a block could improve, given its ``score_bounds`` column and lowest id."""
        can_outrank = (max_scores[self._owners, 0] > self._lows) | (
            min_id <= self._last_ids
        )
        return np.flatnonzero(self.reached(min_scores, max_scores)[:, 0] & can_outrank)

    def offer(
        self,
        windows: np.ndarray,
        block: tuple[np.ndarray, ...],
        same_label: bool,
        count: int,
    ) -> None:
        """Update the top-k of the given windows from a block of (ids, labels, vectors) sorted by ascending id."""
        ids, labels, vectors = block
        anchors, window_starts, score_rows = np.unique(
            self._owners[windows], return_index=True, return_inverse=True
        )
        scores = inner_products(self.vectors[anchors], vectors)
        # Nearly all scores fall below every window of their anchor, so prune them before the per-window checks.
        candidate_mask = (
            scores >= np.minimum.reduceat(self._lows[windows], window_starts)[:, None]
        ).any(axis=0)
        window_mask = scores.max(axis=1)[score_rows] >= self._lows[windows]
        windows = windows[window_mask]
        scores = scores[:, candidate_mask][score_rows[window_mask]]
        ids = ids[candidate_mask]
        labels = labels[candidate_mask]

        anchor_indices = self._owners[windows, None]
        lows = self._lows[windows, None]
        eligible = ((self._labels[anchor_indices] == labels) == same_label) & (
            self._ids[anchor_indices] != ids
        )
        meets_threshold = (scores > lows) | (
            (scores == lows) & (ids <= self._last_ids[windows, None])
        )
        rows, columns = _top_k_candidates(
            scores,
            eligible & meets_threshold & (scores <= self._highs[windows, None]),
            count,
        )

        merged = np.hstack(
            [self._best, [windows[rows], ids[columns], scores[rows, columns]]]
        )
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
        self._best, kth_best = merged[:, ranks < count], merged[:, ranks == count - 1]
        self._last_ids[kth_best[0]], self._lows[kth_best[0]] = kth_best[1:]

    def found(self) -> np.ndarray:
        """Return the current matches, with one array row per column of ``_MATCH_SCHEMA``."""
        windows, ids, scores = self._best
        return np.array(
            [self._anchors[self._owners[windows]], self._numbers[windows], ids, scores]
        )


def _top_k_candidates(
    scores: np.ndarray, mask: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of cells in ``mask`` that may rank in their row's top ``count``. The leftmost tie wins."""
    overfull_rows = np.flatnonzero(mask.sum(axis=1) > count)
    if len(overfull_rows):
        masked_scores = np.where(
            mask[overfull_rows], scores[overfull_rows], -_UNBOUNDED
        )
        thresholds = np.partition(masked_scores, -count, axis=1)[:, [-count]]
        tied = masked_scores == thresholds
        mask[overfull_rows] = (masked_scores > thresholds) | (
            tied & (tied.cumsum(axis=1) <= count)
        )
    return np.nonzero(mask)


def _plan_tile(anchors: pa.Table, zones: pa.Table) -> pa.Table:
    needed = np.zeros(len(zones), bool)
    if len(zones):
        lows = to_matrix(zones["lows"])
        highs = to_matrix(zones["highs"])
        for windows in _TopKWindows.in_slices(anchors):
            needed |= windows.reached(*score_bounds(windows.vectors, lows, highs)).any(
                axis=0
            )
    return zones.select(["group", "block"]).filter(needed)


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, same_label: bool, count: int
) -> pa.Table:
    candidates = candidates.sort_by([("block", "ascending"), ("vec_id", "ascending")])
    block_starts = np.unique(candidates["block"].to_numpy(), return_index=True)[1]
    columns = (
        candidates["vec_id"].to_numpy(),
        candidates["label"].to_numpy(),
        to_matrix(candidates["vector"]),
    )
    blocks = list(
        zip(*(np.split(column, block_starts[1:]) for column in columns), strict=True)
    )
    lows = np.minimum.reduceat(columns[2], block_starts)
    highs = np.maximum.reduceat(columns[2], block_starts)

    matches = []
    for windows in _TopKWindows.in_slices(anchors):
        min_scores, max_scores = score_bounds(windows.vectors, lows, highs)
        # Scan the blocks with the highest mean upper bound first, since their matches may prune the rest.
        for block_idx in np.argsort(-max_scores.mean(axis=0), kind="stable"):
            active_windows = windows.improvable(
                min_scores[:, [block_idx]],
                max_scores[:, [block_idx]],
                columns[0][block_starts[block_idx]],
            )
            if len(active_windows):
                windows.offer(active_windows, blocks[block_idx], same_label, count)
        matches.append(windows.found())
    return pa.table(
        list(np.hstack(matches)), names=["anchor", "window", "found_id", "score"]
    )
