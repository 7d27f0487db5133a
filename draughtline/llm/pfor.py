"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., 2006) for unsigned 32-bit integers.

A block stores 256 values as deltas from its minimum, bit-packed at the width needed for a given percentile. Larger
deltas are *exceptions*: their low bits are packed as usual, and their high bits go in a patch list. Layout, in bytes:

    4  block minimum                               32 * width  low bits of all deltas, least significant bit first
    1  bit width                                        count  position of each exception
    1  exception count                           count * size  high bits of each exception
    1  byte size of an exception's high bits

All fields are little-endian. The block offsets allow any range to be decoded without reading the other blocks.
"""

from __future__ import annotations

import numpy as np

from draughtline.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 256

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("count", "u1"), ("size", "u1")]
)
_BLOCKS_PER_BATCH = 1024


def encode(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the block offsets. The last block is padded with its minimum."""
    batch_size = BLOCK_SIZE * _BLOCKS_PER_BATCH
    batches = [
        _encode_blocks(values[start : start + batch_size], percentile)
        for start in range(0, len(values), batch_size)
    ]
    data, sizes = zip(
        (np.zeros(0, np.uint8), np.zeros(0, np.int64)), *batches, strict=True
    )
    return np.concatenate(data), lengths_to_offsets(np.concatenate(sizes))


def decode(data: np.ndarray, offsets: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Decode the values from ``start`` to ``stop`` (exclusive), reading only the blocks that contain them."""
    block_starts = offsets[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE)].astype(
        np.int64
    )
    batches = (
        _decode_blocks(data, block_starts[i : i + _BLOCKS_PER_BATCH])
        for i in range(0, len(block_starts), _BLOCKS_PER_BATCH)
    )
    return np.concatenate([np.zeros(0, "<u4"), *batches])[start % BLOCK_SIZE :][
        : stop - start
    ]


def _encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    pad_value = values[(len(values) - 1) // BLOCK_SIZE * BLOCK_SIZE :].min()
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), constant_values=pad_value
    ).reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    rank = max(int(np.ceil(percentile / 100 * BLOCK_SIZE)), 1) - 1
    widths = _bit_lengths(np.partition(deltas, rank, axis=1)[:, rank])

    high_bits = deltas >> widths.astype(np.uint64)[:, None]
    block_idx, positions = np.nonzero(high_bits)
    counts = np.bincount(block_idx, minlength=len(blocks))
    sizes = -(-_bit_lengths(high_bits.max(axis=1)) // 8)
    lengths = _HEADER_DTYPE.itemsize + widths * BLOCK_SIZE // 8 + counts * (1 + sizes)
    starts = lengths_to_offsets(lengths)[:-1]
    data = np.empty(lengths.sum(), np.uint8)

    headers = np.rec.fromarrays([minima, widths, counts, sizes], dtype=_HEADER_DTYPE)
    data[_range_indices(starts, _HEADER_DTYPE.itemsize)] = headers.view(np.uint8)
    for width in np.unique(widths):
        bits = np.unpackbits(
            deltas[widths == width].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        packed = np.packbits(bits[:, :width].ravel(), bitorder="little")
        data[
            _range_indices(
                starts[widths == width] + _HEADER_DTYPE.itemsize,
                width * BLOCK_SIZE // 8,
            )
        ] = packed
    exception_starts = starts + _HEADER_DTYPE.itemsize + widths * BLOCK_SIZE // 8
    patches = (
        high_bits[block_idx, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    data[concat_ranges(exception_starts, counts)] = positions
    data[concat_ranges(exception_starts + counts, counts * sizes)] = patches[
        np.arange(4) < sizes[block_idx, None]
    ]
    return data, lengths


def _decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    headers = data[_range_indices(starts, _HEADER_DTYPE.itemsize)].view(_HEADER_DTYPE)
    widths, counts, sizes = (
        headers[name].astype(np.int64) for name in ("width", "count", "size")
    )
    deltas = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width in np.unique(widths[widths > 0]):
        matching_blocks = np.flatnonzero(widths == width)
        packed = data.take(
            _range_indices(
                starts[matching_blocks] + _HEADER_DTYPE.itemsize,
                width * BLOCK_SIZE // 8,
            )
        )
        bits = np.zeros((len(matching_blocks) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        deltas[matching_blocks] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )

    exception_starts = starts + _HEADER_DTYPE.itemsize + widths * BLOCK_SIZE // 8
    block_idx = np.arange(len(starts)).repeat(counts)
    patches = np.zeros((len(block_idx), 4), np.uint8)
    patches[np.arange(4) < sizes[block_idx, None]] = data[
        concat_ranges(exception_starts + counts, counts * sizes)
    ]
    deltas[block_idx, data[concat_ranges(exception_starts, counts)]] |= (
        patches.view("<u4").ravel() << headers["width"][block_idx]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _range_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return (starts[:, None] + np.arange(length)).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
