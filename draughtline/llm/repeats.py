"""Exact substring deduplication: find and remove repeated passages in a corpus using sharded suffix arrays.

A *window* is a substring of one text with the minimum match length. Its *anchor* (minimizer) is the lowest hash of its
shorter substrings, so identical windows have the same anchor at any position, and consecutive windows usually share one.

1. Split texts into *segments*, runs of windows with the same anchor. Only their positions and hashes are shuffled.
2. Drop segments whose anchor is unique, as they contain no repeat. Deduplicate identical segments, keeping a count.
3. Extract the remaining segments' bytes, shuffling only their source texts, and partition them into shards by anchor. A
   shard's suffix array makes identical windows adjacent. Anchors from the same region of a text usually share a shard,
   where their segments form a *chain* that stores overlapping bytes only once.
4. Process skewed anchors, those with too many segments for one shard (e.g. in a passage quoted by a third of all pages),
   recursively with longer anchors. The longest anchors are whole windows, so this terminates without missing a match.

One search can serve several match lengths. Identical substrings of any of these lengths start with identical windows
of the shortest, so they land in the same shard.

To keep first occurrences, text keys sort in document order. Each segment is then searched at its first occurrence,
where only matches with earlier text count. All its later occurrences are marked as repeats in full.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from draughtline.llm.columns import digest, let, text_bytes, unique_column_name
from draughtline.llm.sieve import bloom_left_join_lookup, split_by_bloom_filter
from draughtline.llm.suffix_array import (
    longest_previous_factors,
    permuted_lcp,
    suffix_array,
)
from draughtline.llm.tasks import flat_map_kernel, eager_shuffle_cleanup
from draughtline.llm.windows import WindowLength, find_anchor_changes
from draughtline.operators.joins import filter_not_null, lookup
from draughtline.sources.scratch import materialize

# Matches start only in a segment's first ``own`` bytes. The rest overlaps the next segment and only completes them.
_SEGMENT_SCHEMA = "key binary, copies long, start int, own int, length int, anchor long, anchor_recurs boolean, content binary"
_MATCH_SCHEMA = "key binary, measure byte, start int, stop int"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_ANCHOR_LENGTH_RATIOS = (1 / 4, 15 / 16, 1)
_SEGMENT_STEP = 512
_DIGEST_BYTES = 16
_END, _SEPARATOR, _FIRST_BYTE = range(3)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 20,
    output: str = "repeated_spans",
    min_words: int | None = None,
    keep_first: bool = False,
) -> DataFrame:
    """Add ``repeated_spans``: the maximal UTF-8 byte ranges covered by repeated substrings of at least ``min_bytes``.

    With ``min_words``, substrings of that many words also match, regardless of byte length. Words are delimited by
    ASCII whitespace, and a substring may start or end mid-word.

    Spans are sorted, half-open ranges from ``start`` to ``stop``. Every occurrence counts, including the first, within
    or across texts, overlapping or not; no match crosses a text boundary. Duplicate rows are therefore fully covered,
    while null, empty and too-short texts have no spans. Only ``text`` is read, and an existing ``output`` column is
    replaced. ``shard_bytes`` affects only partitioning; a task needs about 100 times that much memory.

    With ``keep_first``, a substring counts only if it also starts earlier: in the same text, or in one with a lower
    integer ``doc_id``. Null ids sort last, and ties are broken by the text's SHA-256. Rows with the same id and text
    are treated as one document, so they get the same spans and don't match each other.
    """
    return _with_spans(
        docs, {output: WindowLength(min_bytes, min_words)}, shard_bytes, keep_first
    )


def find_repeats_by_lengths(
    docs: DataFrame, lengths: Mapping[str, WindowLength], shard_bytes: int = 1 << 20
) -> DataFrame:
    """Add a column of ``find_repeats`` spans for each named length, at about the cost of a single search."""
    return _with_spans(docs, lengths, shard_bytes, keep_first=False)


def _with_spans(
    docs: DataFrame,
    lengths: Mapping[str, WindowLength],
    shard_bytes: int,
    keep_first: bool,
) -> DataFrame:
    """Add a span column per length. ``keep_first`` requires a single length, so that every segment meets it."""
    key = _sortable_doc_key() if keep_first else digest(text_bytes())
    measures = list(lengths.values())
    texts = docs.select(
        text_bytes().alias("bytes"),
        key.alias("key"),
        F.lit(1).cast("long").alias("copies"),
    )
    texts = texts.withColumn("own", F.length("bytes"))
    anchor_lengths = list(
        dict.fromkeys(
            map(WindowLength.shortest(measures).scaled, _ANCHOR_LENGTH_RATIOS)
        )
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        repeats = _find_repeated_spans(
            texts, measures, anchor_lengths, shard_bytes, keep_first
        )
        spans_by_key = repeats.select(
            "key",
            *(F.col("spans")[index].alias(name) for index, name in enumerate(lengths)),
        )
        joined = bloom_left_join_lookup(
            docs, key, materialize(spans_by_key, "repeated_spans")
        )
    return joined.withColumns(
        {name: F.coalesce(name, F.array().cast(_SPANS_TYPE)) for name in lengths}
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 20,
    min_words: int | None = None,
    keep_first: bool = False,
) -> DataFrame:
    """Remove the ``find_repeats`` spans from ``text``, including any partially covered characters.

    Documents left with only whitespace are dropped. Documents without spans, including null and empty ones, are
    unchanged, as are all other columns.
    """
    spans_col = unique_column_name(docs)
    remaining_text = F.array_join(
        F.transform(
            _slices_outside_spans(_expand_to_char_boundaries(F.col(spans_col))),
            F.make_valid_utf8,
        ),
        "",
    )
    has_no_spans = F.size(spans_col) == 0
    with_spans = find_repeats(
        docs, min_bytes, shard_bytes, spans_col, min_words, keep_first
    )
    cleaned = with_spans.withColumn(
        "text", F.when(has_no_spans, F.col("text")).otherwise(remaining_text)
    )
    return cleaned.where(has_no_spans | F.col("text").rlike(r"\S")).drop(spans_col)


def bytes_outside_spans(spans: Column) -> Column:
    """Return the bytes of ``text`` outside the spans. The result is invalid UTF-8 if a span splits a character."""
    return F.array_join(_slices_outside_spans(spans), "").cast("binary")


def _sortable_doc_key() -> Column:
    """Build a binary document key that sorts by ``doc_id``, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    sort_prefix = F.coalesce(
        F.concat(F.lit(b"\0"), _to_big_endian(doc_id.bitwiseXOR(-(2**63)))),
        F.lit(b"\1" * 9),
    )
    return F.concat(sort_prefix, digest(text_bytes()))


def _to_big_endian(number: Column) -> Column:
    return F.unhex(F.lpad(F.hex(number), 16, "0"))


def _expand_to_char_boundaries(spans: Column) -> Column:
    """Expand each span outward to the nearest UTF-8 character boundaries."""

    def expand_spans(data: Column) -> Column:
        def find_boundary(position: Column, step: int) -> Column:
            continuation_flags = (
                F.substring(data, position + 1 + step * distance, 1).between(
                    b"\x80", b"\xbf"
                )
                for distance in range(3)
            )
            return position + step * F.coalesce(
                *(
                    F.when(~flag, distance)
                    for distance, flag in enumerate(continuation_flags)
                ),
                F.lit(3),
            )

        def expand_span(span: Column) -> Column:
            return F.struct(
                F.greatest(find_boundary(span.start, -1), F.lit(0)),
                find_boundary(span.stop, 1),
            )

        return F.transform(spans, expand_span).cast(_SPANS_TYPE)

    return let(text_bytes(), expand_spans)


def _slices_outside_spans(spans: Column) -> Column:
    def extract_slices(data: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(data, start + 1, stop - start).cast(
                "string"
            ),
        )

    return let(text_bytes(), extract_slices)


def _merge_spans(sorted_spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Each contains a window no other does, so the stops are sorted too."""

    def merge(spans: Column) -> Column:
        first_spans = F.filter(
            spans,
            lambda span, i: F.coalesce(
                F.get(spans, i - 1).stop < span.start, F.lit(True)
            ),
        )
        last_spans = F.filter(
            spans,
            lambda span, i: F.coalesce(
                span.stop < F.get(spans, i + 1).start, F.lit(True)
            ),
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("stop", last.stop),
        )

    return let(sorted_spans, merge)


def _find_repeated_spans(
    texts: DataFrame,
    measures: Sequence[WindowLength],
    anchor_lengths: Sequence[WindowLength],
    shard_bytes: int,
    keep_first: bool,
) -> DataFrame:
    """Return ``key`` and ``spans`` per match length for each text with repeats. A text counts ``copies`` times."""
    anchor_length, *longer_anchor_lengths = anchor_lengths
    split_kernel = partial(_split_into_segments, measures, anchor_length)
    segments = materialize(
        flat_map_kernel(
            texts.select("bytes", "key", "copies", "own"), split_kernel, _SEGMENT_SCHEMA
        ),
        "segments",
    )
    is_shared = ((F.sum("copies") > 1) | F.bool_or("anchor_recurs")).alias("shared")
    anchors = (
        segments.groupBy(F.col("anchor").alias("key")).agg(is_shared).where("shared")
    )
    candidates = materialize(
        split_by_bloom_filter(
            segments, F.col("anchor"), materialize(anchors, "anchors")
        )[0],
        "candidate_segments",
    )

    distinct_segments = candidates.groupBy("content", "anchor", "own", "length").agg(
        F.sum("copies").alias("copies"),
        F.bool_or("anchor_recurs").alias("anchor_recurs"),
        F.min(F.struct("key", "start")).alias("place"),
    )
    distinct_segments = materialize(distinct_segments, "distinct_segments")
    is_skewed = (
        (F.sum("length") > shard_bytes) & F.lit(bool(longer_anchor_lengths))
    ).alias("crowded")
    anchor_bytes = F.sum("length")
    first_occurrence = F.min("place")
    # A region has about 30 anchors. If each of them is small, together they still fit in one shard.
    region = F.floor(
        first_occurrence["start"]
        / (12 * WindowLength.shortest(measures).bytes_beyond(anchor_length) + 1)
    )
    shard_hash = (
        F.when(
            anchor_bytes <= shard_bytes // 32, F.hash(first_occurrence["key"], region)
        )
        .otherwise(F.hash("anchor"))
        .alias("lot")
    )
    anchor_sizes = (
        distinct_segments.groupBy("anchor")
        .agg(is_shared, is_skewed, shard_hash, anchor_bytes.alias("size"))
        .where("shared")
    )
    anchor_sizes = materialize(anchor_sizes, "anchor_sizes")
    total_bytes, has_skew = anchor_sizes.agg(
        F.sum("size"), F.bool_or("crowded")
    ).first()

    shard = F.pmod("lot", F.lit(1 + 2 * (total_bytes or 0) // shard_bytes))
    anchor_shards = anchor_sizes.select(
        "anchor", F.when(~F.col("crowded"), shard).alias("shard")
    )
    segment_bytes = materialize(
        _with_segment_bytes(
            lookup(distinct_segments, anchor_shards, ["anchor"], "inner"), texts
        ),
        "segment_bytes",
    )
    by_shard = filter_not_null(segment_bytes, "shard").groupBy("shard")
    matches = by_shard.applyInArrow(
        lambda rows: _search_shard(rows, measures, keep_first), _MATCH_SCHEMA
    )
    if has_skew:
        key = (
            F.concat("source", _to_big_endian(F.col("start")), "key")
            if keep_first
            else F.col("key")
        )
        skewed_segments = segment_bytes.where("shard IS NULL").withColumn("key", key)
        skewed_spans = _find_repeated_spans(
            skewed_segments, measures, longer_anchor_lengths, shard_bytes, keep_first
        ).select("key", F.posexplode("spans"))
        matches = matches.union(
            skewed_spans.select(
                F.substring("key", -_DIGEST_BYTES, _DIGEST_BYTES),
                "pos",
                F.inline("col"),
            )
        )

    segment_spans = matches.toDF("content", "measure", "first", "last")
    occurrences = (
        _expand_to_occurrences(candidates, distinct_segments, segment_spans)
        if keep_first
        else lookup(candidates, segment_spans, ["content"], "inner")
    )
    span = F.expr("struct(start + first AS start, start + last AS stop)")
    spans_by_measure = (
        F.collect_set(F.when(F.col("measure") == index, span))
        for index in range(len(measures))
    )
    return occurrences.groupBy("key").agg(
        F.array(
            *(_merge_spans(F.sort_array(spans)) for spans in spans_by_measure)
        ).alias("spans")
    )


def _expand_to_occurrences(
    segments: DataFrame, distinct_segments: DataFrame, segment_spans: DataFrame
) -> DataFrame:
    """Map ``segment_spans`` to each distinct segment's first occurrence, and mark later occurrences in full."""
    duplicates = lookup(
        segments,
        distinct_segments.where("copies > 1").select("content", "place"),
        ["content"],
        "inner",
    )
    later_occurrences = duplicates.where(
        F.struct("key", "start") > F.col("place")
    ).selectExpr("key", "start", "0", "0", "length")
    return (
        distinct_segments.join(segment_spans, "content")
        .select("place.*", "measure", "first", "last")
        .union(later_occurrences)
    )


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment as a standalone text from the location given by its ``source`` and ``start``.

    If a segment overlaps the next one with the same source and shard, its ``bytes`` are truncated where that one
    starts, and so are shorter than ``length``.
    """
    request_struct = F.struct(
        "place.start", F.col("content").alias("key"), "copies", "shard", "own", "length"
    )
    requests = materialize(
        segments.select("place.key", request_struct.alias("request")), "requests"
    )
    candidate_texts, _ = split_by_bloom_filter(
        texts.select("key", "bytes"), F.col("key"), requests
    )
    requests_by_source = requests.groupBy("key").agg(
        F.sort_array(F.collect_list("request")).alias("requests")
    )

    def extract_segments(data: Column) -> Column:
        def extract_segment(request: Column, index: Column) -> Column:
            next_request = F.get("requests", index + 1)
            size = F.least(
                request.length,
                F.when(
                    next_request.shard == request.shard,
                    next_request.start - request.start,
                ),
            )
            return request.withField(
                "bytes", F.substring(data, request.start + 1, size)
            )

        return F.transform("requests", extract_segment)

    sources = candidate_texts.dropDuplicates(["key"]).join(requests_by_source, "key")
    return sources.select(
        F.col("key").alias("source"), F.inline(let(F.col("bytes"), extract_segments))
    )


def _split_into_segments(
    measures: Sequence[WindowLength],
    anchor: WindowLength,
    texts: pa.Array,
    keys: pa.Array,
    copies: pa.Array,
    own: pa.Array,
) -> list:
    """Split texts into segments, each ending one byte before the longest window at the next segment's start does."""
    (data, offsets), window = flatten_bytes(texts), WindowLength.shortest(measures)
    run_starts, anchors, anchor_recurs = _anchor_runs(data, window, anchor)
    boundaries = np.union1d(run_starts, offsets)
    starts, text_indices = (
        boundaries[:-1],
        np.searchsorted(offsets, boundaries[:-1], "right") - 1,
    )
    next_starts = np.minimum(
        boundaries[1:], (offsets[:-1] + own.to_numpy())[text_indices]
    )
    stops = np.minimum(
        np.max([measure.stops(data, next_starts) for measure in measures], axis=0) - 1,
        offsets[text_indices + 1],
    )
    has_window = (starts < next_starts) & (window.stops(data, starts) <= stops)
    starts, next_starts, stops, text_indices = (
        column[has_window] for column in (starts, next_starts, stops, text_indices)
    )

    # The end of a text's last run depends on the bytes after the text. Normalize it so identical texts split identically.
    own = (
        np.where(window.stops(data, next_starts) <= stops, next_starts, stops) - starts
    )
    view = memoryview(data)
    run_indices = np.searchsorted(run_starts, starts, "right") - 1
    extents = zip(starts.tolist(), stops.tolist(), own.tolist(), strict=True)
    content_hashes = [
        xxhash.xxh3_128_digest(view[start:stop], seed) for start, stop, seed in extents
    ]
    location_columns = [
        keys.take(text_indices),
        copies.take(text_indices),
        starts - offsets[text_indices],
        own,
        stops - starts,
    ]
    return [
        *location_columns,
        anchors[run_indices].view(np.int64),
        anchor_recurs[run_indices],
        content_hashes,
    ]


def _anchor_runs(
    data: np.ndarray, window: WindowLength, anchor: WindowLength
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows with the same anchor, return its start, the anchor, and whether the anchor recurs in it.

    Two identical windows have their anchors at different positions, so a run with a single anchor position contains no
    duplicate windows. Long runs, which occur in periodic text, are split into shorter ones.
    """
    change_positions, anchors = find_anchor_changes(data, window, anchor)
    is_new_anchor = np.diff(anchors, prepend=~anchors[:1]) != 0
    chunk_indices = (
        change_positions - np.maximum.accumulate(change_positions * is_new_anchor)
    ) // _SEGMENT_STEP
    first_indices = np.flatnonzero(
        is_new_anchor | (np.diff(chunk_indices, prepend=0) != 0)
    )
    return (
        change_positions[first_indices],
        anchors[first_indices],
        np.diff(first_indices, append=len(change_positions)) > 1,
    )


def _search_shard(
    segments: pa.Table, measures: Sequence[WindowLength], keep_first: bool = False
) -> pa.Table:
    """For each match length, find the byte ranges covered by substrings at least that long that repeat in a shard."""
    segments = segments.sort_by([("source", "ascending"), ("start", "ascending")])
    (data, offsets), lengths = (
        flatten_bytes(segments["bytes"].combine_chunks()),
        segments["length"].to_numpy(),
    )
    own = np.minimum(segments["own"].to_numpy(), np.diff(offsets))
    is_chain_end = np.diff(offsets) == lengths
    text = np.insert(
        data.astype(np.uint16) + _FIRST_BYTE, offsets[1:][is_chain_end], _SEPARATOR
    )
    data, segment_starts = (
        np.insert(data, offsets[1:][is_chain_end], 0),
        (offsets + lengths_to_offsets(is_chain_end))[:-1],
    )
    text[-1] = _END

    positions = concat_ranges(segment_starts, own)
    segment_indices = offsets_to_parent_indices(lengths_to_offsets(own))
    match_lengths = _longest_matches(text, positions, earlier_only=keep_first)
    if not keep_first:
        match_lengths[segments["copies"].to_numpy()[segment_indices] > 1] = len(text)
    match_stops = np.minimum(
        positions + match_lengths, (segment_starts + lengths)[segment_indices]
    )
    # Build spans as if the segments were disjoint, since each may also occur in texts where it has other neighbors.
    disjoint_starts = lengths_to_offsets(lengths + 1)[:-1]

    def build_spans(measure_index: int, measure: WindowLength) -> pa.Table:
        match_indices = np.flatnonzero(measure.stops(data, positions) <= match_stops)
        base_offsets = disjoint_starts[segment_indices[match_indices]]
        shifts = (disjoint_starts - segment_starts)[segment_indices[match_indices]]
        starts = positions[match_indices] + shifts
        stops = np.maximum.accumulate(match_stops[match_indices] + shifts)
        is_span_start = starts > np.append(-1, stops)[:-1]
        return pa.table(
            {
                "key": segments["key"].take(
                    segment_indices[match_indices[is_span_start]]
                ),
                "measure": np.full(is_span_start.sum(), measure_index, np.int8),
                "start": (starts - base_offsets)[is_span_start].astype(np.int32),
                "stop": (stops - base_offsets)[np.roll(is_span_start, -1)].astype(
                    np.int32
                ),
            }
        )

    return pa.concat_tables(
        build_spans(*indexed_measure) for indexed_measure in enumerate(measures)
    )


def _longest_matches(
    text: np.ndarray, positions: np.ndarray, earlier_only: bool
) -> np.ndarray:
    """For each of the sorted positions, return the longest common prefix (LCP) length with any other one's suffix."""
    suffixes = suffix_array(text)
    position_indices = np.full(len(text), -1, np.int32)
    position_indices[positions] = np.arange(len(positions))
    ranks = np.flatnonzero(position_indices[suffixes] >= 0)
    # The LCP of two suffixes is the minimum of the adjacent LCPs between them. The last suffix has no successor, so use 0.
    lcp_with_next = np.minimum.reduceat(
        np.append(permuted_lcp(text, suffixes)[1][suffixes], 0), ranks + 1
    )
    match_lengths = np.empty(len(positions), np.int64)
    order = position_indices[suffixes[ranks]]
    if earlier_only:
        match_lengths[order] = longest_previous_factors(order, lcp_with_next)
    else:
        match_lengths[order] = np.maximum(lcp_with_next, np.roll(lcp_with_next, 1))
    return match_lengths
