"""Tests that hard negative mining matches a brute-force search regardless of block pruning."""

import math
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from draughtline.llm import negatives, queries
from draughtline.llm.hilbert import hilbert_keys
from draughtline.llm.negatives import TileConfig, mine_hard_negatives
from draughtline.llm.vectors import to_list_array
from draughtline.llm.zones import (
    index_candidates,
    inner_products,
    open_index,
    score_bounds,
)
from tests.llm.support import stored
from tests.support import assert_same_rows, create_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, label string, vector array<long>"


def brute_force_triples(anchors, candidates, max_positives=5, max_negatives=5):
    def drop_rows_with_nulls(rows):
        return [row for row in rows if None not in row and None not in row[2]]

    for anchor_id, label, vector in drop_rows_with_nulls(anchors):
        scored = [
            (sum(map(math.prod, zip(vector, row[2], strict=False))), *row)
            for row in drop_rows_with_nulls(candidates)
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, *_ in [
            row for row in ranked if row[2] == label
        ][:max_positives]:
            hard_negatives = [
                row
                for row in ranked
                if row[2] != label
                and 80 * positive_score <= 100 * row[0] <= 100 * positive_score
            ]
            for rank, (negative_score, negative_id, *_) in enumerate(
                hard_negatives[:max_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [bytes(key) for key in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_score_bounds_match_min_and_max_over_zone_corners():
    rng = np.random.default_rng(0)
    vectors, (zone_mins, zone_maxs) = rng.integers(-9, 9, (20, 4)), np.sort(
        rng.integers(-9, 9, (2, 1, 4)), axis=0
    )
    corner_scores = (
        vectors
        @ np.array(list(product(*zip(zone_mins[0], zone_maxs[0], strict=True)))).T
    )
    lower_bounds, upper_bounds = score_bounds(vectors, zone_mins, zone_maxs)
    assert (lower_bounds[:, 0] == corner_scores.min(axis=1)).all() and (
        upper_bounds[:, 0] == corner_scores.max(axis=1)
    ).all()


def test_inner_products_are_exact_beyond_float64_precision_and_raise_on_int64_overflow():
    large_vectors = np.array([[2**30 + 1, 1]])
    assert inner_products(large_vectors, large_vectors).item() == (2**30 + 1) ** 2 + 1
    with pytest.raises(OverflowError):
        inner_products(large_vectors * 4, large_vectors * 4)


@pytest.mark.usefixtures("as_if_huge")
def test_mining_clustered_vectors_prunes_most_blocks_and_matches_brute_force(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 3))
    centroids = 1000 * centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = (
        (centroids[np.arange(3000) % 30] + rng.normal(0, 40, (3000, 3)))
        .astype(int)
        .tolist()
    )
    rows = [(vec_id, str(vec_id % 7), point) for vec_id, point in enumerate(points)]
    index_candidates(
        create_df(spark, VECTOR_SCHEMA, rows), str(tmp_path), block_rows=25
    )
    index = open_index(spark, str(tmp_path))

    footers = [
        pq.read_metadata(file) for file in (tmp_path / "blocks").glob("*.parquet")
    ]
    row_group_stats = [
        footer.row_group(i).column(0).statistics
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert sorted((stats.min, stats.max) for stats in row_group_stats) == sorted(
        collect_tuples(index.zones.select("block", "block"))
    )

    read_plans = []
    original_blocks_to_read = negatives.blocks_to_read
    monkeypatch.setattr(
        negatives,
        "blocks_to_read",
        lambda *args: read_plans.append(original_blocks_to_read(*args))
        or read_plans[-1],
    )
    triples_df = mine_hard_negatives(
        create_df(spark, VECTOR_SCHEMA, rows[::101]),
        index,
        tiles=TileConfig(anchors=2, blocks=40),
    )
    assert sorted(collect_tuples(triples_df)) == sorted(
        brute_force_triples(rows[::101], rows)
    )
    assert read_plans[1].count() < 0.4 * 15 * index.zones.count()


def test_handles_ties_duplicates_nulls_and_mismatched_dimensions(spark):
    rng = np.random.default_rng(2)
    rows = [
        (vec_id, "ab"[vec_id % 2], rng.integers(-2, 3, 3).tolist())
        for vec_id in range(60)
    ]
    rows += [(vec_id, "abc"[vec_id % 3], [2, 2, 1]) for vec_id in range(100, 160)]
    edge_cases = [
        (None, "a", [9, 9, 9]),
        (200, None, [9, 9, 9]),
        (201, "a", None),
        (202, "a", [9, None, 9]),
        (203, "a", []),
    ]
    edge_cases += [
        (204, "b", [3]),
        *[(205, "a", [1, 2, 3])] * 2,
        (-(2**63), "alone", [1, 1, 1]),
        (206, "b", [0, 0, 0]),
    ]
    edge_cases += [(207, "opposed", [5, 0, 0]), (208, "opposed", [-1, 0, 0])]
    anchors = [*rows[::9], *edge_cases, (300, "a", [1, 1, 1, 50])]
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("key", "block", "anchor", "group", "rank", "source", "with.dot")
    }
    index = index_candidates(
        create_df(spark, VECTOR_SCHEMA, rows + edge_cases).withColumns(
            conflicting_columns
        ),
        block_rows=8,
    )
    triples_df = mine_hard_negatives(
        create_df(spark, VECTOR_SCHEMA, anchors).withColumns(conflicting_columns),
        index,
        3,
        4,
        tiles=TileConfig(9, 4),
    )
    assert sorted(collect_tuples(triples_df)) == sorted(
        brute_force_triples(anchors, rows + edge_cases, 3, 4)
    )
    assert (
        collect_tuples(mine_hard_negatives(create_df(spark, VECTOR_SCHEMA, []), index))
        == []
    )


def test_scores_only_one_block_when_all_vectors_are_duplicates(monkeypatch):
    ids = np.arange(5000)
    duplicate_vectors = np.tile([3, 4], (5000, 1))
    candidates = pa.table(
        {
            "block": ids // 100,
            "vec_id": ids,
            "label": ids % 2,
            "vector": to_list_array(duplicate_vectors),
        }
    )
    windows = pa.array(
        [[(1, 20, 25)]],
        pa.list_(pa.struct([(name, pa.int64()) for name in ("number", "low", "high")])),
    )
    anchors = pa.table(
        {
            "anchor": [0],
            "vec_id": [0],
            "label": [0],
            "vector": [[3, 4]],
            "windows": windows,
        }
    )
    calls = []
    monkeypatch.setattr(
        negatives,
        "inner_products",
        lambda *args: calls.append(args) or inner_products(*args),
    )
    matches = negatives._search_tile(anchors, candidates.take(ids[::-1]), False, 5)
    assert (matches["found_id"].to_pylist(), len(calls)) == ([1, 3, 5, 7, 9], 1)


def test_empty_index_returns_no_rows_and_float_vectors_are_rejected(spark):
    index = index_candidates(create_df(spark, VECTOR_SCHEMA, []))
    assert (
        collect_tuples(
            mine_hard_negatives(
                create_df(spark, VECTOR_SCHEMA, [(1, "a", [1, 2])]), index
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="whole numbers"):
        index_candidates(
            create_df(spark, VECTOR_SCHEMA.replace("<long>", "<float>"), [])
        )


def test_query_matches_brute_force(spark, sample_folder, tmp_path):
    sample_rows = [tuple(row.values()) for row in stored(sample_folder, "embeddings")]
    # Synthetic anchors with NaN, infinite or null components, which the query must exclude.
    invalid_rows = [
        (1000 * (1 + i), [value] * 64, 1)
        for i, value in enumerate([math.nan, -math.inf, None])
    ]
    embeddings_df = create_df(
        spark,
        "vec_id long, embedding array<float>, label int",
        sample_rows + invalid_rows,
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [
        (
            vec_id,
            (label + 1) % 10 if vec_id % 7 == 0 else label,
            [math.floor(256 * value) for value in vector],
        )
        for vec_id, vector, label in sample_rows
    ]
    triples_df = queries.hard_negatives(spark, str(tmp_path))
    assert [dtype for _, dtype in triples_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert (
        sorted(collect_tuples(triples_df))
        == sorted(brute_force_triples([row for row in rows if row[0] % 100 == 0], rows))
        != []
    )
    duckdb_result = (
        duckdb.connect()
        .register("embeddings", embeddings_df.toArrow())
        .sql(queries.HARD_NEGATIVES_SQL)
    )
    assert_same_rows(triples_df, duckdb_result.to_arrow_table())
