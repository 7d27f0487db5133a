"""Minimum-length passage windows and the anchor hashes (minimizers) used to match identical windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from draughtline.llm.arrays import HASH_MULTIPLIER, runs

_HASH_BLOCK_SIZE = 1 << 15
_IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])


@dataclass(frozen=True)
class WindowLength:
    """A length threshold, met by either ``n_bytes`` bytes or ``n_words`` words separated by ASCII whitespace.

    Partial words at either end count as words, so the result never depends on the surrounding text.
    """

    n_bytes: int
    n_words: int | None = None

    def __post_init__(self) -> None:
        if self.n_bytes < 1 or (self.n_words is not None and self.n_words < 2):
            raise ValueError(
                "a passage needs at least one byte, and two words if they are counted"
            )

    @classmethod
    def shortest(cls, lengths: Sequence[WindowLength]) -> WindowLength:
        """Return the threshold that is met whenever any of ``lengths`` is met."""
        word_counts = (length.n_words for length in lengths if length.n_words)
        return cls(
            min(length.n_bytes for length in lengths), min(word_counts, default=None)
        )

    def scaled(self, fraction: float) -> WindowLength:
        """Scale both limits down by ``fraction``, to a minimum of one byte and two words."""
        return WindowLength(
            max(int(fraction * self.n_bytes), 1),
            self.n_words and max(int(fraction * self.n_words), 2),
        )

    def bytes_beyond(self, shorter: WindowLength) -> int:
        """Estimate by how many bytes this length exceeds a ``scaled`` one, assuming six bytes per word."""
        byte_diff = self.n_bytes - shorter.n_bytes
        return (
            min(byte_diff, 6 * (self.n_words - shorter.n_words))
            if self.n_words
            else byte_diff
        )

    def is_reached_by(self, data: np.ndarray) -> bool:
        """Return whether ``data`` as a whole meets this threshold."""
        return len(data) >= self.n_bytes or (
            self.n_words is not None and len(bytes(data).split()) >= self.n_words
        )

    def stops(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the window end offset for each of the sorted ``starts``, past the end of ``data`` if none fits."""
        if self.n_words is None:
            return starts + self.n_bytes
        word_starts, word_stops = runs(_IS_WORD_BYTE.take(data))
        stops_by_words = np.append(word_starts[self.n_words - 1 :], len(data)) + 1
        starts_per_word = np.diff(
            starts.searchsorted(word_stops[: len(stops_by_words) - 1]),
            prepend=0,
            append=len(starts),
        )
        return np.minimum(starts + self.n_bytes, stops_by_words.repeat(starts_per_word))

    def windows(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending start and stop offsets of all minimal substrings that meet this threshold."""
        stops = self.stops(data, np.arange(len(data) + 1))
        starts = np.flatnonzero((stops[:-1] < stops[1:]) & (stops[:-1] <= len(data)))
        return starts, stops.take(starts)


def find_anchor_changes(
    data: np.ndarray, window: WindowLength, anchor: WindowLength
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor hash of each run of windows that share an anchor position.

    A window's anchor is the minimum hash of its ``anchor``-length subwindows. A run begins one byte after the start of
    the preceding window.
    """
    min_hash_fn = (
        _min_hash_fixed_windows
        if window.n_words is None
        else _min_hash_variable_windows
    )
    run_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, len(data), _HASH_BLOCK_SIZE):
        # Blocks overlap so that each includes the first window of the next.
        block = _RollingHashBlock(
            data[offset : offset + _HASH_BLOCK_SIZE + window.n_bytes],
            _HASH_BLOCK_SIZE + window.n_bytes,
        )
        if not window.is_reached_by(block.data):
            break
        starts, hashes, minima = min_hash_fn(block, window, anchor)
        changes = np.flatnonzero(
            np.append(
                offset == 0,
                (minima[1:] != minima[:-1]) & (starts[:-1] < _HASH_BLOCK_SIZE),
            )
        )
        run_starts.append(offset + np.where(changes > 0, starts[changes - 1] + 1, 0))
        anchors.append(hashes[minima[changes] & block.number_mask])
    return np.concatenate(run_starts), np.concatenate(anchors)


class _RollingHashBlock:
    """A block of up to ``capacity`` bytes, with prefix sums for computing the polynomial hash of any substring."""

    def __init__(self, data: np.ndarray, capacity: int) -> None:
        self.data = data
        self.number_mask = np.uint64((1 << capacity.bit_length()) - 1)
        powers, self._inverse_powers = _hash_powers(capacity)
        self._sums = np.cumulative_sum(data * powers[: len(data)], include_initial=True)

    def hashes(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """Replace the low bits of each hash with its index, so that a minimum also encodes its position."""
        return hashes & ~self.number_mask | np.arange(len(hashes), dtype=np.uint64)


def _min_hash_fixed_windows(
    block: _RollingHashBlock, window: WindowLength, anchor: WindowLength
) -> tuple[np.ndarray, ...]:
    """Return the window starts, the subwindow hashes and each fixed-length window's minimum index-tagged hash."""
    hashes = block.hashes(
        np.s_[: len(block.data) - anchor.n_bytes + 1], np.s_[anchor.n_bytes :]
    )
    minima = block.numbered(hashes)
    span = 1
    width = window.n_bytes - anchor.n_bytes + 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return np.arange(len(minima)), hashes, minima


def _min_hash_variable_windows(
    block: _RollingHashBlock, window: WindowLength, anchor: WindowLength
) -> tuple[np.ndarray, ...]:
    """Like ``_min_hash_fixed_windows``, but cover each variable-length window with two power-of-two ranges."""
    (starts, stops), (anchor_starts, anchor_stops) = window.windows(
        block.data
    ), anchor.windows(block.data)
    first = anchor_starts.searchsorted(starts)
    end = anchor_stops.searchsorted(stops, "right")
    hashes = block.hashes(anchor_starts, anchor_stops)
    widths = end - first
    range_minima = block.numbered(hashes)
    span = 1
    minima = np.zeros(len(starts), np.uint64)
    for _ in range(int(widths.max()).bit_length()):
        indices = np.flatnonzero((span <= widths) & (widths < 2 * span))
        minima[indices] = np.minimum(
            range_minima[first[indices]], range_minima[end[indices] - span]
        )
        range_minima = np.minimum(range_minima[:-span], range_minima[span:])
        span = 2 * span
    return starts, hashes, minima


@cache
def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the hash multiplier and the modular inverses that shift a weighted sum to offset 0."""
    inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
    return np.cumprod(np.full(count, HASH_MULTIPLIER)), np.cumulative_prod(
        np.full(count, inverse), include_initial=True
    )
