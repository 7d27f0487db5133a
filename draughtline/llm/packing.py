"""Pack documents into fixed-capacity training sequences, splitting only the documents that exceed the capacity."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from draughtline.llm.bins import best_fit_decreasing, improve_packing
from draughtline.llm.bpe import SLICE_BYTES, load_encoder
from draughtline.llm.columns import unique_column_name, sanitize_utf8
from draughtline.llm.tasks import flat_map_kernel, prepare_workers
from draughtline.operators.joins import filter_not_null, repartition_for_compute
from draughtline.sources.scratch import materialize

DEFAULT_SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "row long, length long, sequence_id long, offset long, fill long"


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the tokens into pieces of at most ``capacity``.

    Returns one row per piece, with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).
    Only documents longer than ``capacity`` are split, and only their first piece may be shorter than ``capacity``. A
    null or empty text yields one piece containing just ``end_id``. Each row is processed independently, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer_file))

    def split_batch(texts: pa.Array, doc_ids: pa.Array) -> list:
        token_ids, offsets = encoder.value.encode(texts)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = offsets_to_parent_indices(lengths_to_offsets(piece_counts))
        piece_idx = concat_ranges(0, piece_counts)
        stops = (
            doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        )
        lengths = np.minimum(stops, capacity)
        terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
        return [
            doc_ids.take(doc_idx),
            piece_idx,
            stops - lengths,
            lengths,
            to_binary_array(terminated_ids, lengths_to_offsets(lengths)),
        ]

    inputs = docs.select(sanitize_utf8(), "doc_id")
    return flat_map_kernel(
        inputs,
        split_batch,
        f"doc_id {inputs.dtypes[1][1]}, {_PIECE_SCHEMA}",
        SLICE_BYTES,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH, group_size: int = 30_000
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    A full-length piece forms its own sequence and is not shuffled. The rest are hash-partitioned into groups of about
    ``group_size``, each packed with best-fit decreasing and refined by swapping pieces. Underfull sequences are then
    regrouped and repacked until a round no longer reduces the number of sequences.

    Every row gets its own slot, including duplicates. The placement of equal-length pieces depends on the input
    partitioning. A null length is treated as 0, and a length outside 0 to ``capacity`` raises an error. Other columns
    pass through, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    prepare_workers(pieces.sparkSession)
    row_id_col = unique_column_name(pieces)
    # The row ids are nondeterministic, so materialize them to keep them stable across later tasks and retries.
    numbered = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    materialized = materialize(numbered, "pieces")

    is_full = F.col("length").eqNullSafe(capacity)
    short_pieces = materialized.where(~is_full)
    pending = short_pieces.selectExpr(
        f"{row_id_col} AS row",
        "bigint(coalesce(length, 0)) AS length",
        "bigint(NULL) AS sequence_id",
    )
    completed, num_pending = [], short_pieces.count()
    is_underfull = F.col("fill") < capacity
    is_first_piece = F.col("row") == F.col("sequence_id")
    prev_num_underfull = math.inf
    while True:
        num_groups = max(-(-num_pending // group_size), 1)
        group = F.pmod(
            F.xxhash64(F.coalesce("sequence_id", "row"), F.lit(len(completed))),
            num_groups,
        )
        grouped = repartition_for_compute(
            pending.withColumn("group", group), "group"
        ).groupBy("group")
        packed = materialize(
            grouped.applyInArrow(
                lambda rows: _pack_group(rows, capacity), _PLACEMENT_SCHEMA
            ),
            "places",
        )
        if num_groups == 1:
            break
        num_sequences, num_underfull, num_pending = packed.agg(
            *map(
                F.count_if,
                (is_first_piece, is_first_piece & is_underfull, is_underfull),
            )
        ).first()
        if num_sequences == prev_num_underfull:
            break
        completed.append(packed.where(~is_underfull))
        pending = packed.where(is_underfull)
        prev_num_underfull = num_underfull
    placements = reduce(DataFrame.union, completed, packed).select(
        F.col("row").alias(row_id_col), "sequence_id", "offset"
    )
    full_pieces = materialized.where(is_full).withColumns(
        {"sequence_id": F.col(row_id_col), "offset": F.lit(0).cast("long")}
    )
    return (
        short_pieces.join(placements, row_id_col)
        .drop(row_id_col)
        .union(full_pieces.drop(row_id_col))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``sequence_id``, concatenated ``ids`` and piece ``lengths``.

    A piece with null ``ids`` contributes no tokens, and one with a null ``sequence_id`` is dropped. Other columns are
    ignored, and empty input gives an empty result.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids",
        F.lit(b""),
        lambda acc, piece_ids: F.concat(acc, F.coalesce(piece_ids, F.lit(b""))),
    )
    sequences = (
        filter_not_null(packed, "sequence_id").groupBy("sequence_id").agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one group, starting from its existing sequences if any. A sequence's id is that of its first row."""
    group = group.sort_by([("length", "ascending"), ("row", "ascending")])
    lengths = group["length"].to_pylist()
    if lengths[0] < 0 or lengths[-1] > capacity:
        raise ValueError(f"lengths must be between 0 and {capacity}")
    if group["sequence_id"].null_count:
        bins = best_fit_decreasing(lengths, capacity)
    else:
        lengths_by_sequence = defaultdict(list)
        for sequence_id, length in zip(
            group["sequence_id"].to_pylist(), lengths, strict=True
        ):
            lengths_by_sequence[sequence_id].append(length)
        bins = list(lengths_by_sequence.values())
    bins = improve_packing(bins, capacity)

    slot_lengths = np.concatenate(bins)
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    row_ids = np.empty(len(slot_lengths), np.int64)
    token_offsets = lengths_to_offsets(slot_lengths)
    bin_idx = offsets_to_parent_indices(bin_offsets)
    row_ids[slot_lengths.argsort(kind="stable")] = group["row"].to_numpy()
    return pa.table(
        {
            "row": row_ids,
            "length": slot_lengths,
            "sequence_id": row_ids[bin_offsets[bin_idx]],
            "offset": token_offsets[:-1] - token_offsets[bin_offsets[bin_idx]],
            "fill": np.diff(token_offsets[bin_offsets])[bin_idx],
        }
    )
