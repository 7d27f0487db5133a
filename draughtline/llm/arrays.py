"""Utilities for storing a batch of texts as one flat array, with offsets that mark the text boundaries."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd number nearest to 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Scripts written without spaces between words: Thai through Myanmar, Khmer, kana, and CJK ideographs.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
_MIN_UNSPACED_CODE_POINT = 0x0E00


class CharacterTable:
    """Lazy lookup table that maps a function over code point arrays, calling it once per distinct character."""

    def __init__(
        self, func: Callable[[str], int], dtype: type[np.signedinteger]
    ) -> None:
        self._function = func
        self._values = np.full(sys.maxunicode + 1, -1, dtype)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._values.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        uncached = np.unique(code_points[values < 0])
        self._values[uncached] = [
            self._function(chr(code_point)) for code_point in uncached
        ]
        return self._values.take(code_points)


def _fold_case(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


# Maps letters, marks and digits to their lowercase code points, and word separators to 0.
fold_case = CharacterTable(_fold_case, np.int32)
_is_unspaced_script = CharacterTable(
    lambda character: bool(_UNSPACED_SCRIPT_PATTERN.match(character)), np.int8
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that each output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of a flat array in an Arrow binary array without copying the values."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and their offsets. The input must not contain nulls."""
    decoded = str(flatten_bytes(texts)[0], "utf-8")
    return np.frombuffer(decoded.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


class Words:
    """Texts split into case-folded words (runs of letters and digits). ``offsets`` delimits the words of each text.

    In scripts written without spaces, each character counts as a word.
    """

    def __init__(self, texts: pa.Array) -> None:
        code_points, offsets = to_code_points(texts)
        folded = np.insert(fold_case(code_points), offsets[1:], 0)
        in_word = folded != 0
        starts, stops = runs(in_word)
        candidate_indices = np.flatnonzero(folded >= _MIN_UNSPACED_CODE_POINT)
        if len(
            unspaced_indices := candidate_indices[
                _is_unspaced_script(folded[candidate_indices]) > 0
            ]
        ):
            boundaries = np.union1d(unspaced_indices, unspaced_indices + 1)
            split_points = boundaries[in_word[boundaries - 1] & in_word[boundaries]]
            starts = np.union1d(starts, split_points)
            stops = np.union1d(stops, split_points)
        self.offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        self.lengths = stops - starts
        powers = np.cumprod(np.full(self.lengths.max(initial=0), HASH_MULTIPLIER))
        terms = folded[in_word].astype(np.uint64) * powers.take(
            concat_ranges(0, self.lengths)
        )
        self._sums, self._firsts = (
            np.cumulative_sum(terms, include_initial=True),
            lengths_to_offsets(self.lengths)[:-1],
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters if given."""
        return mix64(
            self._sums[self._firsts + self.lengths.clip(max=prefix_length)]
            - self._sums[self._firsts]
        )
