"""Detect benchmark passages in training documents, tolerating some word substitutions.

Words are case-insensitive runs of letters and digits, or single characters in scripts written without spaces. A *seed*
(spaced seed) is a hash of the words selected by a mask, so it is unaffected by substitutions at ignored positions. An
item that is too short for any mask has a single seed covering all of its words.

1. Build a fixed-size Bloom filter of the benchmark's seeds.
2. Reduce each document to short *excerpts* around the seeds that pass the filter, so only those leave the task.
3. Join the seeds of the deduplicated excerpts with the seeds of the benchmark passages.
4. Verify each candidate pair that shares a seed with a word-level alignment, which alone determines a match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.llm.arrays import (
    HASH_MULTIPLIER,
    Words,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from draughtline.llm.columns import (
    digest,
    text_bytes,
    unique_column_name,
    sanitize_utf8,
)
from draughtline.llm.sieve import (
    BIT_FIELDS,
    CELL_SHIFT,
    bloom_left_join_lookup,
    build_bloom_filter,
)
from draughtline.llm.tasks import apply_kernel, flat_map_kernel
from draughtline.operators.joins import lookup
from draughtline.sources.scratch import materialize

MAX_FILTER_BYTES = 64 << 20

_MIN_FILTER_BYTES = 1 << 20
_CHUNK_STEP = 96


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words of an item with at most ``max_substitutions`` replaced.

    A shorter item must match exactly and in full. Items with fewer than ``min_quoted_words`` words, such as "Yes" or
    "All of them", appear in many texts by chance, so they only match documents that contain no other words.

    In ``masks``, 0 marks an ignored position. The masks are rejected unless every possible overlap contains a seed.
    """

    window: int = 13
    max_substitutions: int = 2
    min_quoted_words: int = 4
    masks: tuple[str, ...] = ("11101111", "1111001011", "10010111011")

    def __post_init__(self) -> None:
        placements = [
            {shift + position for position, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {replaced}"
                )
        if self.min_quoted_words > self.window:
            raise ValueError("min_quoted_words can't be above the window")

    def seeds(
        self, word_hashes: np.ndarray, exact_lengths: Sequence[int] = ()
    ) -> Iterator[tuple[np.ndarray, int]]:
        """For each mask and each of ``exact_lengths``, yield the seeds at all valid positions and the seed length."""
        for mask in (*self.masks, *("1" * length for length in exact_lengths)):
            seeds = np.full(
                max(len(word_hashes) - len(mask) + 1, 0),
                int(mask, 2) % 2**64,
                np.uint64,
            )
            for position in (
                position for position, bit in enumerate(mask) if bit == "1"
            ):
                seeds *= HASH_MULTIPLIER
                seeds += word_hashes[position : position + len(seeds)]
            yield seeds, len(mask)

    @property
    def unmasked(self) -> range:
        """The word counts that are too short for any mask."""
        return range(1, min(map(len, self.masks)))


@dataclass(frozen=True)
class _SeedBloomFilter:
    """Bloom filter ``cells`` for the benchmark's seeds, and the ``lengths`` of items too short for any mask."""

    cells: np.ndarray
    lengths: tuple[int, ...]


def mark_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``contaminated`` and ``overlaps`` columns, given a benchmark with ``item_id`` and ``text`` columns.

    ``overlaps`` has one entry per matched item, in ascending ID order: ``item_id``, the ``matched_words`` count, and
    the ``first_word`` and ``last_word`` positions in the document. Benchmark rows with the same ID, including null,
    count as one item. Null and empty texts on either side never match, duplicate documents are all marked, and
    existing columns with the same names as the output columns are overwritten.

    Only the Bloom filter is broadcast, capped at ``max_filter_bytes``. If the benchmark is too large for it, more
    false-positive excerpts reach the join, but the result is the same.
    """
    overlaps_df = _find_overlaps(docs_df, benchmark_df, rule, max_filter_bytes)
    joined_df = bloom_left_join_lookup(docs_df, digest(text_bytes()), overlaps_df)
    overlaps = F.col("overlaps")
    return joined_df.withColumns(
        {
            "contaminated": overlaps.isNotNull(),
            "overlaps": F.coalesce(overlaps, F.array()),
        }
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag, keeping clean duplicates, null texts and input columns."""
    flag_col = unique_column_name(docs_df)
    flagged_df = _find_overlaps(docs_df, benchmark_df, rule, max_filter_bytes).select(
        "key", F.lit(True).alias(flag_col)
    )
    return (
        bloom_left_join_lookup(docs_df, digest(text_bytes()), flagged_df)
        .where(F.col(flag_col).isNull())
        .drop(flag_col)
    )


def _find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: OverlapRule,
    max_filter_bytes: int,
) -> DataFrame:
    """Return the ``overlaps`` of each contaminated text, with the text's digest as ``key``."""
    items_df = benchmark_df.select(sanitize_utf8(), "item_id")
    passages_df = flat_map_kernel(
        items_df,
        partial(_extract_passages, rule),
        f"item_id {items_df.dtypes[1][1]}, words binary",
    )
    passages_df = materialize(
        passages_df.withColumn("passage", digest(F.col("words"))), "benchmark_passages"
    )
    test_words_df = passages_df.select("words", "passage").distinct()
    test_seeds_df = flat_map_kernel(
        test_words_df, partial(_extract_seeds, rule, None), "seed long, passage binary"
    )
    test_seeds_df = materialize(test_seeds_df, "benchmark_seeds")
    seed_filter = docs_df.sparkSession.sparkContext.broadcast(
        _build_seed_filter(rule, test_seeds_df, passages_df, max_filter_bytes)
    )

    texts_df = docs_df.select(sanitize_utf8(), digest(text_bytes()))
    excerpts_df = flat_map_kernel(
        texts_df,
        partial(_extract_excerpts, rule, seed_filter),
        "key binary, start long, words binary",
    )
    excerpts_df = materialize(
        excerpts_df.distinct().withColumn("excerpt", digest(F.col("words"))), "excerpts"
    )
    train_words_df = excerpts_df.select("words", "excerpt").distinct()
    train_seeds_df = flat_map_kernel(
        train_words_df,
        partial(_extract_seeds, rule, seed_filter),
        "seed long, excerpt binary",
    )

    candidates_df = (
        lookup(train_seeds_df, test_seeds_df, ["seed"], "inner")
        .select("excerpt", "passage")
        .distinct()
    )
    pairs_df = lookup(
        lookup(candidates_df, train_words_df, ["excerpt"]),
        test_words_df.toDF("test_words", "passage"),
        ["passage"],
    )
    alignment = apply_kernel(
        docs_df.sparkSession,
        partial(_align, rule),
        "places array<int>",
        pairs_df.words,
        pairs_df.test_words,
    )
    verified_df = pairs_df.select(
        "excerpt", "passage", alignment["places"].alias("places")
    ).where(F.size("places") > 0)
    item_matches_df = lookup(
        verified_df,
        passages_df.select("passage", "item_id").distinct(),
        ["passage"],
        "inner",
    )

    doc_positions = F.transform("places", lambda position: position + F.col("start"))
    grouped = lookup(excerpts_df, item_matches_df, ["excerpt"], "inner").groupBy(
        "key", "item_id"
    )
    matched_df = grouped.agg(
        F.array_distinct(F.flatten(F.collect_set(doc_positions))).alias("places")
    )
    overlap = F.struct(
        "item_id",
        F.size("places").alias("matched_words"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
    )
    return materialize(
        matched_df.groupBy("key").agg(
            F.sort_array(F.collect_list(overlap)).alias("overlaps")
        ),
        "overlaps",
    )


def _build_seed_filter(
    rule: OverlapRule, seeds_df: DataFrame, passages: DataFrame, max_bytes: int
) -> _SeedBloomFilter:
    """Build a Bloom filter sized at one 64-bit cell per seed, capped at ``max_bytes``."""
    cells = np.zeros(
        max(min(max(8 * seeds_df.count(), _MIN_FILTER_BYTES), max_bytes) // 8, 1),
        np.uint64,
    )
    nonzero_cells = build_bloom_filter(seeds_df.select("seed"), len(cells)).toArrow()
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy().view(np.uint64)
    lengths_df = passages.select(F.expr("length(words) DIV 8").alias("n")).where(
        F.col("n") < rule.unmasked.stop
    )
    return _SeedBloomFilter(
        cells, tuple(sorted(row.n for row in lengths_df.distinct().collect()))
    )


def _find_seed_hits(
    rule: OverlapRule,
    known: Broadcast | None,
    word_hashes: np.ndarray,
    offsets: np.ndarray,
) -> list[np.ndarray]:
    """Return the seeds that don't cross a text boundary, with their positions and text indices.

    If the Bloom filter ``known`` is given, only seeds that pass it are returned. Otherwise the texts are treated as
    benchmark items and all of their seeds are returned.
    """
    hits = []
    for seeds, length in rule.seeds(
        word_hashes, known.value.lengths if known else rule.unmasked
    ):
        positions = (
            _probe_bloom_filter(seeds, known.value.cells)
            if known
            else np.arange(len(seeds))
        )
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        is_valid = positions + length <= offsets[text_indices + 1]
        if length in rule.unmasked and (not known or length < rule.min_quoted_words):
            is_valid &= np.diff(offsets)[text_indices] == length
        hits.append(
            (
                seeds[positions[is_valid]].view(np.int64),
                positions[is_valid],
                text_indices[is_valid],
            )
        )
    return [np.concatenate(column) for column in zip(*hits, strict=True)]


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    seed_cells = cells.take(
        (seeds >> np.uint64(CELL_SHIFT)).view(np.int64) % len(cells)
    )
    hits = np.flatnonzero(seed_cells)
    for shift in BIT_FIELDS:
        hits = hits[
            seed_cells[hits] >> (seeds[hits] >> np.uint64(shift) & np.uint64(63))
            & np.uint64(1)
            == 1
        ]
    return hits


def _extract_seeds(
    rule: OverlapRule, known: Broadcast | None, chunks: pa.Array, keys: pa.Array
) -> list:
    data, offsets = flatten_bytes(chunks)
    seeds, _, chunk_indices = _find_seed_hits(
        rule, known, data.view(np.uint64), offsets // 8
    )
    distinct = (
        pa.table({"seed": seeds, "chunk": chunk_indices})
        .group_by(["seed", "chunk"], use_threads=False)
        .aggregate([])
    )
    return [distinct["seed"].to_numpy(), keys.take(distinct["chunk"].to_numpy())]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    return words.hashes(), words.offsets


def _extract_passages(rule: OverlapRule, texts: pa.Array, item_ids: pa.Array) -> list:
    word_hashes, offsets = _hash_words(texts)
    nonempty_items = np.flatnonzero(np.diff(offsets))
    span_indices, _, chunks = _split_into_chunks(
        rule, word_hashes, offsets[nonempty_items], offsets[nonempty_items + 1]
    )
    return [item_ids.take(nonempty_items[span_indices]), chunks]


def _extract_excerpts(
    rule: OverlapRule, known: Broadcast, texts: pa.Array, keys: pa.Array
) -> list:
    """Extract the word spans that cover every window around a seed hit."""
    word_hashes, offsets = _hash_words(texts)
    hits = np.unique(_find_seed_hits(rule, known, word_hashes, offsets)[1])
    text_indices = np.searchsorted(offsets, hits, "right") - 1
    starts = np.maximum(hits - rule.window, offsets[text_indices])
    stops = np.minimum(hits + rule.window, offsets[text_indices + 1])
    is_new_span = starts >= np.append(0, stops)[:-1]
    span_indices, starts, chunks = _split_into_chunks(
        rule, word_hashes, starts[is_new_span], stops[np.roll(is_new_span, -1)]
    )
    text_indices = text_indices[is_new_span][span_indices]
    return [keys.take(text_indices), starts - offsets[text_indices], chunks]


def _split_into_chunks(
    rule: OverlapRule, word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple:
    """Split spans into short overlapping chunks so that every window fits entirely within one chunk.

    Returns the span index, start position and word hashes of each chunk.
    """
    chunk_counts = np.maximum(stops - starts - rule.window, 0) // _CHUNK_STEP + 1
    span_indices = np.arange(len(starts)).repeat(chunk_counts)
    starts = starts[span_indices] + _CHUNK_STEP * concat_ranges(0, chunk_counts)
    lengths = np.minimum(stops[span_indices] - starts, _CHUNK_STEP + rule.window - 1)
    return (
        span_indices,
        starts,
        to_binary_array(
            word_hashes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ),
    )


def _align(rule: OverlapRule, excerpts: pa.Array, passages: pa.Array) -> list:
    pairs = zip(excerpts.to_pylist(), passages.to_pylist(), strict=True)
    return [
        [
            _matched_positions(
                rule, *(np.frombuffer(chunk, np.uint64) for chunk in pair)
            )
            for pair in pairs
        ]
    ]


def _matched_positions(
    rule: OverlapRule, excerpt: np.ndarray, passage: np.ndarray
) -> list[int]:
    """Return the positions of the excerpt words that match the aligned passage word in at least one overlap."""
    window = min(rule.window, len(passage))
    min_matches = window - rule.max_substitutions if window == rule.window else window
    num_rows = len(excerpt) - window + 1
    num_cols = len(passage) - window + 1
    if num_rows < 1:
        return []
    is_match = excerpt[:, None] == passage
    match_counts = sum(
        (is_match[i : i + num_rows, i : i + num_cols] for i in range(window)),
        np.int16(0),
    )
    excerpt_pos, passage_pos = (
        starts[:, None] + np.arange(window)
        for starts in np.nonzero(match_counts >= min_matches)
    )
    return np.unique(excerpt_pos[is_match[excerpt_pos, passage_pos]]).tolist()
