"""Tests that sequence packing preserves all tokens, respects capacity and uses a near-minimal number of sequences."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import chain, combinations, permutations

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from draughtline.llm import queries
from draughtline.llm.bins import best_fit_decreasing, improve_packing
from draughtline.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.support import documents, generate_text, stored
from tests.support import create_df, collect_tuples


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        pieces, key=lambda piece: (piece["offset"], piece["length"] or 0)
    ):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"] or 0
    return list(sequence_lengths.values())


def test_improve_packing_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([5, 4, 3, 3, 3, 2], 10)
    assert initial_bins == [[5, 4], [3, 3, 3], [2]]
    assert sorted(map(sorted, improve_packing(initial_bins, 10))) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


@pytest.mark.parametrize("seed", range(20))
def test_improve_packing_reaches_local_optimum(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(15, 60) for _ in range(40)]
    bins = improve_packing(best_fit_decreasing(lengths, 100), 100)
    assert sorted(chain(*bins)) == sorted(lengths)
    assert max(map(sum, bins)) <= 100
    assert len(bins) <= len(best_fit_decreasing(lengths, 100))
    for target_bin, source_bin in permutations(bins, 2):
        for num_removed, num_added in ((0, 1), (1, 1), (2, 1), (1, 2)):
            gains = {
                sum(added) - sum(removed)
                for removed in combinations(target_bin, num_removed)
                for added in combinations(source_bin, num_added)
            }
            assert sum(target_bin) <= sum(source_bin) or not any(
                0 < gain <= 100 - sum(target_bin) for gain in gains
            )


def test_repacks_underfilled_sequences_across_groups(spark):
    rng = random.Random(1)
    rows = [(rng.randint(1, 60), "extra") for _ in range(3000)] + [
        (None, "extra"),
        (0, None),
        (100, "extra"),
    ]
    packed_rows = (
        pack_pieces(
            create_df(spark, "length long, row string", rows), 100, group_size=100
        )
        .toArrow()
        .to_pylist()
    )
    sequence_lengths = get_sequence_lengths(packed_rows)
    assert Counter((piece["length"], piece["row"]) for piece in packed_rows) == Counter(
        rows
    )
    assert max(sequence_lengths) <= 100
    assert len(sequence_lengths) <= -(-sum(sequence_lengths) // 100) + 1


def test_regrouping_continues_while_sequence_count_decreases(spark):
    # Each length has exactly one complement that fills a sequence, and the two are rarely in the same group.
    lengths = [(length,) for length in range(400, 601) if length != 500]
    packed_df = pack_pieces(
        create_df(spark, "length long", lengths + [(999,)] * 300), 1000, group_size=100
    )
    assert len(get_sequence_lengths(packed_df.toArrow().to_pylist())) <= 300 + 100 + 4


def test_assemble_sequences_handles_null_ids_and_empty_input(spark):
    pieces = [(1, 1, None, None), (1, 0, 1, b"abcd"), (None, 0, 1, b"efgh")]
    packed_df = create_df(
        spark, "sequence_id long, offset long, length long, ids binary", pieces
    )
    assert collect_tuples(assemble_sequences(packed_df)) == [(1, b"abcd", [1, None])]
    assert collect_tuples(assemble_sequences(packed_df.limit(0))) == []


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises((PySparkException, Py4JJavaError), match="between 0 and 10"):
        pack_pieces(create_df(spark, "length long", [(11,)]), 10)


def test_document_tokens_round_trip_through_packed_sequences(spark, library):
    texts = [
        None,
        "",
        " a" * 15,
        " a" * 16,
        " a" * 31,
        *(generate_text(seed, seed) for seed in range(30)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, texts), capacity=16), capacity=16
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in collect_tuples(assemble_sequences(packed_df))
    }
    restored_tokens = defaultdict(list)
    piece_lengths = defaultdict(list)
    for piece in packed_df.toArrow().sort_by("piece").to_pylist():
        assert piece["start"] == len(restored_tokens[piece["doc_id"]])
        restored_tokens[piece["doc_id"]] += sequences[piece["sequence_id"]][
            piece["offset"] :
        ][: piece["length"]]
        piece_lengths[piece["doc_id"]].append(piece["length"])
    assert restored_tokens == {
        doc_id: [*library.encode(text or "").ids, 0]
        for doc_id, text in enumerate(texts)
    }
    assert [piece_lengths[doc_id] for doc_id in range(5)] == [
        [1],
        [1],
        [16],
        [1, 16],
        [16, 16],
    ]


def test_query_packs_all_documents_near_optimally(spark, sample_folder, library):
    expected = []
    for doc in stored(sample_folder, "documents"):
        ids = np.array(
            [*library.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, stop in enumerate(
            range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        ):
            start = max(stop - 2048, 0)
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    stop - start,
                    zlib.crc32(ids[start:stop]),
                )
            )
    packed_table = queries.packed_pieces(spark, sample_folder).toArrow()
    assert (
        sorted(
            collect_tuples(
                packed_table.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            )
        )
        == expected
    )
    sequence_lengths = get_sequence_lengths(packed_table.to_pylist())
    assert max(sequence_lengths) <= 2048
    assert len(sequence_lengths) <= -(-sum(sequence_lengths) // 2048) + 1
