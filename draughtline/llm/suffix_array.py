"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and permuted LCP arrays.

A suffix is *S-type* if it is smaller than the next suffix and *L-type* if it is larger. An S-type suffix preceded by
an L-type suffix is *leftmost S-type* (LMS). Sorted LMS suffixes induce the order of all others in two linear scans.
"""

from __future__ import annotations

import numpy as np

from draughtline.llm.arrays import lengths_to_offsets, concat_ranges

# Vectorizing doesn't pay off for queue segments shorter than this, so this many entries go through a scalar loop.
_SCALAR_SCAN_THRESHOLD = 32


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. ``text`` must end with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    buckets = _Buckets(text)
    lms_positions = (
        np.flatnonzero(buckets.smaller[1:] & ~buckets.smaller[:-1]).astype(np.int32) + 1
    )
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))

    # Inducing from any initial order sorts the LMS substrings, which span from one LMS position to the next.
    order = lms_indices[
        buckets.induce(lms_positions[_radix_argsort(text[lms_positions])])[1]
    ]
    order = order[order >= 0]
    reduced_text = _rank_lms_substrings(text, lms_positions, order)
    if reduced_text[order[-1]] + 1 < len(reduced_text):
        order = suffix_array(reduced_text)
    return buckets.interleave(*buckets.induce(lms_positions[order]))


def permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in sort order and their longest common prefix (LCP) length, in text order.

    If both suffixes are preceded by the same symbol, the LCP is that of the previous position minus one. Only the
    remaining, irreducible values are computed by comparing symbols (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(text), dtype=np.int32)
    predecessors = np.empty_like(positions)
    predecessors[suffixes] = np.roll(suffixes, 1)
    prev_symbols = np.roll(text, 1)
    pending = np.flatnonzero(prev_symbols[:-1] != prev_symbols[predecessors[:-1]])

    symbols_per_word = 8 // text.itemsize
    padded = np.concatenate([text, np.zeros(symbols_per_word, text.dtype)])
    words = np.ndarray(len(text), "<u8", padded, strides=text.itemsize)
    match_ends = positions.copy()
    pos = pending
    pred_pos = predecessors[pending]
    while len(pending):
        diff = words[pos] ^ words[pred_pos]
        equal_bits = np.bitwise_count(~diff & (diff - np.uint64(1)))
        match_ends[pending] = pos + equal_bits // (8 * text.itemsize)
        matching = np.flatnonzero(diff == 0)
        pending = pending[matching]
        pos = pos[matching] + symbols_per_word
        pred_pos = pred_pos[matching] + symbols_per_word
    return predecessors, np.maximum.accumulate(match_ends) - positions


class _Buckets:
    """Suffix types (S or L) of a text, and bucket sizes by first symbol."""

    def __init__(self, text: np.ndarray) -> None:
        self.text = text
        # Every position in a run of equal symbols has the same type as the last one.
        run_ends = np.flatnonzero(text[:-1] != text[1:])
        run_is_s_type = (text[:-1] < text[1:])[run_ends]
        self.smaller = np.append(
            np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True
        )
        bucket_sizes = np.bincount(text)
        self._smaller_sizes = np.bincount(
            text[self.smaller], minlength=len(bucket_sizes)
        )
        self._larger_sizes = bucket_sizes - self._smaller_sizes

    def induce(self, lms_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the L-type and S-type suffixes, each in ascending order. The second scan mirrors the first."""
        prev_is_l_type = np.append(False, ~self.smaller[:-1])
        prev_is_s_type = np.append(False, self.smaller[:-1])
        l_suffixes = _induced_sort(
            self.text, prev_is_l_type, self._larger_sizes, lms_positions
        )
        seeds = l_suffixes[prev_is_s_type[l_suffixes]][::-1]
        s_suffixes_desc = _induced_sort(
            self.text.max() - self.text,
            prev_is_s_type,
            self._smaller_sizes[:0:-1],
            seeds,
        )
        return l_suffixes, np.append(s_suffixes_desc, len(self.text) - 1)[::-1]

    def interleave(self, l_suffixes: np.ndarray, s_suffixes: np.ndarray) -> np.ndarray:
        """Merge both types into one suffix array, with L-type before S-type suffixes in each bucket."""
        bucket_starts = lengths_to_offsets(self._larger_sizes + self._smaller_sizes)[
            :-1
        ]
        suffixes = np.empty(len(self.text), np.int32)
        suffixes[concat_ranges(bucket_starts, self._larger_sizes)] = l_suffixes
        suffixes[
            concat_ranges(bucket_starts + self._larger_sizes, self._smaller_sizes)
        ] = s_suffixes
        return suffixes


def _induced_sort(
    text: np.ndarray,
    induce_mask: np.ndarray,
    bucket_sizes: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    """Sort the suffixes of one type, counted per symbol in ``bucket_sizes``, from sorted seeds of the other type.

    The queue is scanned left to right, and each entry set in ``induce_mask`` inserts the preceding suffix at the head
    of that suffix's bucket. All entries up to the first empty slot are already final, so they are processed as a batch.
    """
    seed_symbols = text[seeds]
    bucket_starts = lengths_to_offsets(
        bucket_sizes + np.bincount(seed_symbols, minlength=len(bucket_sizes))
    )
    queue = np.full(bucket_starts[-1] + 1, -1, np.int64)
    heads = bucket_starts[:-1].copy()
    queue[np.cumsum(bucket_sizes)[seed_symbols] + np.arange(len(seeds))] = seeds

    pos = 0
    end = int(bucket_starts[-1])
    lookahead = _SCALAR_SCAN_THRESHOLD
    while pos < end:
        is_empty = queue[pos : pos + lookahead] < 0
        batch_size = int(is_empty.argmax()) or len(is_empty)
        if batch_size < _SCALAR_SCAN_THRESHOLD:
            batch_size = min(_SCALAR_SCAN_THRESHOLD, end - pos)
            _induce_scalar(
                *map(memoryview, (queue, heads, text, induce_mask)),
                pos,
                pos + batch_size,
            )
        else:
            entries = queue[pos : pos + batch_size]
            _append_to_buckets(
                queue, heads, text, entries.compress(induce_mask.take(entries)) - 1
            )
        pos, lookahead = pos + batch_size, 8 * batch_size
    return queue[concat_ranges(bucket_starts[:-1], bucket_sizes)]


def _induce_scalar(
    queue: memoryview,
    heads: memoryview,
    text: memoryview,
    induce_mask: memoryview,
    start: int,
    stop: int,
):
    for slot in range(start, stop):
        suffix = queue[slot]
        if induce_mask[suffix]:
            symbol = text[suffix - 1]
            queue[heads[symbol]] = suffix - 1
            heads[symbol] += 1


def _append_to_buckets(
    queue: np.ndarray, heads: np.ndarray, text: np.ndarray, suffixes: np.ndarray
) -> None:
    if not len(suffixes):
        return
    symbols = text.take(suffixes)
    order = _radix_argsort(symbols)
    symbols = symbols.take(order)
    boundaries = np.concatenate(
        [[True], symbols[1:] != symbols[:-1], [True]]
    ).nonzero()[0]
    buckets = symbols[boundaries[:-1]]
    counts = boundaries[1:] - boundaries[:-1]
    queue[(heads[buckets] - boundaries[:-1]).repeat(counts) + np.arange(len(order))] = (
        suffixes.take(order)
    )
    heads[buckets] += counts


def _radix_argsort(symbols: np.ndarray) -> np.ndarray:
    """Stable argsort in 16-bit passes, since NumPy only uses radix sort for keys of up to 16 bits."""
    order = symbols.astype(np.uint16, copy=False).argsort(kind="stable")
    if symbols.itemsize <= 2:
        return order
    return order[(symbols[order] >> 16).astype(np.uint16).argsort(kind="stable")]


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    pair_lengths = lengths[same_length]
    positions = concat_ranges(starts[same_length], pair_lengths)
    mismatches = (
        text[positions]
        != text[
            positions
            + np.repeat(starts[same_length + 1] - starts[same_length], pair_lengths)
        ]
    )
    is_new_rank = np.arange(len(order)) > 0
    is_new_rank[same_length + 1] = (
        np.diff(lengths_to_offsets(mismatches)[lengths_to_offsets(pair_lengths)]) > 0
    )
    ranks = np.cumsum(is_new_rank)
    reduced_text = np.empty(len(order), np.min_scalar_type(ranks[-1] + 1))
    reduced_text[order] = ranks
    return reduced_text


def longest_previous_factors(
    order: np.ndarray, lcp_with_next: np.ndarray
) -> np.ndarray:
    """For a sorted subset of suffixes, return each one's maximum LCP with any suffix that has a lower ``order``.

    ``order`` numbers the suffixes from 0. ``lcp_with_next`` is each suffix's LCP with the next one, and 0 for the last.
    """
    lcp_from_right = _lcp_with_lower_order(order[::-1], lcp_with_next[::-1])[::-1]
    return np.maximum(
        _lcp_with_lower_order(order, np.roll(lcp_with_next, 1)), lcp_from_right
    )


def _lcp_with_lower_order(
    order: np.ndarray, lcp_with_previous: np.ndarray
) -> np.ndarray:
    """One-sided ``longest_previous_factors``: at each doubling of the block size, right blocks search left blocks."""
    count = len(order)
    levels = (len(order) - 1).bit_length()
    columns = np.zeros((3, 1 << levels), np.int64)
    columns[:2, :count] = order, lcp_with_previous
    for level in range(levels):
        orders, adjacent_lcp, max_lcp = columns.reshape(3, -1, 2, 1 << level)
        # All three running minima extend outward from the midpoint of each pair of blocks.
        min_order = np.minimum.accumulate(orders[:, 0, ::-1], axis=1)
        left_lcp = np.minimum.accumulate(
            np.hstack([adjacent_lcp[:, 1, :1], adjacent_lcp[:, 0, :0:-1]]), axis=1
        )
        right_lcp = np.minimum.accumulate(adjacent_lcp[:, 1], axis=1)

        pair, pos = np.nonzero(
            (right_lcp > max_lcp[:, 1]) & (orders[:, 1] > min_order[:, -1:])
        )
        search_keys = (np.arange(len(min_order))[:, None] * count - min_order).ravel()
        nearest = np.searchsorted(
            search_keys, pair * count - orders[pair, 1, pos], "right"
        )
        lcp = np.minimum(right_lcp[pair, pos], left_lcp.ravel()[nearest])
        max_lcp[pair, 1, pos] = np.maximum(max_lcp[pair, 1, pos], lcp)
    return columns[2, :count]
