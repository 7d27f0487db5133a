"""Test that whitening fitted on weighted distinct vectors matches standard PCA on all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from draughtline.llm import queries
from draughtline.llm.whitening import WhiteningModel, whiten_embeddings
from tests.llm.support import stored
from tests.support import create_df, collect_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def embeddings(spark, vectors):
    return create_df(spark, EMBEDDING_SCHEMA, list(enumerate(vectors))).repartition(3)


def collect_sorted_vectors(result):
    return result.rows.toArrow().sort_by("vec_id")["whitened"].to_pylist()


def reference_whitening(train_vectors, vectors, n_components):
    """Whiten using an SVD of the centred training vectors, making each axis's largest-magnitude entry positive."""
    _, singular_values, axes = np.linalg.svd(
        train_vectors - train_vectors.mean(axis=0), full_matrices=False
    )
    axes, variances = np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in axes]
    ), singular_values**2 / len(train_vectors)
    whitened = (
        (vectors - train_vectors.mean(axis=0))
        @ axes[:n_components].T
        / np.sqrt(variances[:n_components])
    )
    return whitened, variances[:n_components] / variances.sum()


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("count_copies", [True, False])
def test_duplicate_weighting_matches_reference_with_large_mean(spark, count_copies):
    rng = np.random.default_rng(0)
    distinct = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 1e7
    vectors = distinct.repeat([150, 7, *[1] * 198], axis=0)
    result = whiten_embeddings(
        embeddings(spark, vectors.tolist()), components=4, count_copies=count_copies
    )
    expected, explained = reference_whitening(
        vectors if count_copies else distinct, vectors, 4
    )
    assert np.array(collect_sorted_vectors(result)) == pytest.approx(expected, abs=1e-6)
    assert result.model.explained == pytest.approx(explained)
    assert (result.model.weight, result.identity_error) == (
        355 if count_copies else 200,
        pytest.approx(0, abs=1e-9),
    )


def test_fitted_model_whitens_new_rows_and_reports_identity_error(spark):
    model = whiten_embeddings(
        embeddings(spark, [[2, 0], [-2, 0], [0, 1], [0, -1]])
    ).model
    result = whiten_embeddings(
        embeddings(spark, [[4, 0], [-4, 0], [1, 2, 3]]), model=model
    )
    assert collect_sorted_vectors(result) == [
        pytest.approx([8**0.5, 0]),
        pytest.approx([-(8**0.5), 0]),
        None,
    ]
    assert result.identity_error == pytest.approx(7)


@pytest.mark.parametrize(
    "vectors", [[], [[1, 2]], [[0.1, 2, 3], [1, 0.3, 7], [5, 1, 1], [2, 2, 9]]]
)
def test_saved_model_round_trips_exactly(spark, tmp_path, vectors):
    model = whiten_embeddings(embeddings(spark, vectors), components=2).model
    model.save(spark, f"{tmp_path}/model")
    loaded = WhiteningModel.load(spark, f"{tmp_path}/model")
    assert all(
        np.array_equal(getattr(loaded, name), value)
        for name, value in vars(model).items()
    )


def test_wide_deviation_is_exact_on_int64_overflow(spark, tmp_path):
    vectors = [[i % 7 - 200.3, 0.1 * i] for i in range(99)] + [[-100_000.5, 3]]
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    x = np.array(
        [
            [math.floor(1024 * value) + 100_000 for value in vector]
            for vector in vectors
        ],
        object,
    )
    expected = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert expected[0] < 2**63 < expected[-1]
    actual_df = queries.whitened_components(spark, str(tmp_path)).select(
        "vec_id", "deviation", "wide_deviation"
    )
    assert set(collect_tuples(actual_df)) == {
        (vec_id, value if value < 2**63 else None, value)
        for vec_id, value in enumerate(expected)
    }


def test_invalid_vectors_yield_null_and_other_columns_pass_through(spark):
    invalid_vectors = [
        None,
        [],
        [1, None, 0, 0.1],
        [math.nan, 0, 0],
        [0, math.inf, 0],
        [1, 2],
    ]
    equal_variance_vectors = [[1, 0, 0.1], [-1, -0.0, 0.1], [0, 1, 0.1], [0, -1, 0.1]]
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("vector", "weight", "key", "whitened", "_spare", "with.dot")
    }
    result = whiten_embeddings(
        embeddings(spark, invalid_vectors + equal_variance_vectors).withColumns(
            conflicting_columns
        )
    )
    whitened = collect_sorted_vectors(result)
    assert whitened[:6] == [None] * 6
    assert np.cov(np.array(whitened[6:]).T, bias=True) == pytest.approx(np.eye(2))
    assert set(collect_tuples(result.rows.drop("vec_id", "embedding", "whitened"))) == {
        ("mine",) * 5
    }


@pytest.mark.parametrize("vectors", [[], [[0.1, 0.7]] * 3])
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    result = whiten_embeddings(embeddings(spark, vectors))
    assert (collect_sorted_vectors(result), result.identity_error) == (
        [[]] * len(vectors),
        0,
    )
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_tuples(queries.whitened_components(spark, str(tmp_path))) == []


def test_query_matches_brute_force(spark, sample_folder):
    rows = stored(sample_folder, "embeddings")
    x = np.array(
        [
            [math.floor(1024 * value) + 100_000 for value in row["embedding"]]
            for row in rows
        ]
    )
    whitened, explained = reference_whitening(x.astype(float), x, 8)
    table = queries.whitened_components(spark, sample_folder).toArrow()
    table = table.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    deviations = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert collect_tuples(table.select(["vec_id", "component", "n", "deviation"])) == [
        (row["vec_id"], component, len(x), deviation)
        for row, deviation in zip(rows, deviations, strict=True)
        for component in range(1, 9)
    ]
    assert table["whitened"].to_numpy() == pytest.approx(whitened.ravel(), abs=1e-9)
    assert table["explained"].to_numpy() == pytest.approx(np.tile(explained, len(x)))
    assert max(table["identity_error"].to_pylist()) < 1e-12
