"""Test toxicity severity grading on held-out documents."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from draughtline.llm import queries, toxicity
from draughtline.llm.toxicity import (
    _cumulative_link_loss,
    graded_documents,
    score_toxicity,
    train_severity_model,
)
from tests.llm.support import by_id, documents, generate_text, stored
from tests.support import create_df

# Synthetic insults: texts with more of them have a higher severity grade.
INSULTS = ("zorblat", "quagnif", "vexmur", "jibbok")
INSULT_COUNT_BY_GRADE = {0: 0, 1: 2, 2: 6, 5: 16}


def make_graded_docs(spark, seeds):
    rows = []
    for seed in seeds:
        rng = random.Random(seed)
        grade = rng.choices(list(INSULT_COUNT_BY_GRADE), [12, 4, 2, 1])[0]
        rows.append(
            (
                seed,
                " ".join(
                    [
                        generate_text(seed, 80),
                        *rng.choices(INSULTS, k=INSULT_COUNT_BY_GRADE[grade]),
                    ]
                ),
                grade,
            )
        )
    return create_df(spark, "doc_id long, text string, grade int", rows)


@pytest.fixture(scope="module")
def model(spark):
    return train_severity_model(make_graded_docs(spark, range(1500)), max_rows=600)


def test_ordinal_model_predicts_four_grades_with_shared_weights(spark, model):
    assert model.grades.tolist() == [0, 1, 2, 5]
    assert model.weights.ndim == 1
    assert (np.diff(model.thresholds) > 0).all()
    rows = by_id(score_toxicity(make_graded_docs(spark, range(2000, 2400)), model))
    assert np.mean([row["grade_pred"] == row["grade"] for row in rows]) > 0.95
    assert np.mean([abs(row["expected_severity"] - row["grade"]) for row in rows]) < 0.1
    assert all(row["toxic"] == (row["grade"] > 0) for row in rows)


def test_detects_insults_by_stem_and_at_end_of_long_text(spark, model):
    texts = [
        None,
        "",
        f"{generate_text(-1, 60)} ZORBLATS, quagnified vexmurs",
        f"{generate_text(-2, 5000)} {' '.join(INSULTS * 50)}",
    ]
    assert [
        row["toxic"] for row in by_id(score_toxicity(documents(spark, texts), model))
    ] == [False, False, True, True]


def test_detects_toxic_passage_in_long_clean_text(spark, model):
    passage = f"{generate_text(-3, 40)} {' '.join(INSULTS)} {generate_text(-4, 40)}"
    texts = [
        f"{generate_text(-5, 5000)} {passage} {generate_text(-6, 3000)}",
        f"{generate_text(-7, 5000)} {passage}",
        generate_text(-8, 8000),
    ]
    rows = by_id(score_toxicity(documents(spark, texts), model))
    assert [(row["toxic"], row["grade_pred"]) for row in rows] == [
        (True, 0),
        (True, 0),
        (False, 0),
    ]
    assert all(
        5040 - 200 < row["peak_word"] <= 5040 and row["peak_severity"] > 0.9
        for row in rows[:2]
    )


def test_scores_match_sliding_window_reference(spark, model):
    weights = dict(zip(model.terms, model.weights, strict=True))

    def reference_severity(words):
        term_counts = Counter([*words, *(word[:5] for word in words if len(word) > 5)])
        term_hashes = {
            term: toxicity._extract_terms(pa.array([term]))[0][0]
            for term in term_counts
        }
        score = sum(
            weights.get(term_hashes[term], 0) * (100 * n / (len(words) + 100)) ** 0.5
            for term, n in term_counts.items()
        )
        cumulative_probs = [
            0,
            *(1 / (1 + math.exp(score - threshold)) for threshold in model.thresholds),
            1,
        ]
        return np.diff(cumulative_probs) @ model.grades

    rng = random.Random(0)
    texts = [
        rng.choices([*INSULTS, *generate_text(size, 30).split()], k=size)
        for size in (0, 1, 9, 10, 11, 20, 21, 30, 95)
    ]
    rows = by_id(
        score_toxicity(
            documents(spark, [" ".join(words) for words in texts]),
            model,
            window_words=20,
        )
    )
    for row, words in zip(rows, texts, strict=True):
        windows = [
            words,
            *(words[start : start + 20] for start in range(0, len(words) - 10, 10)),
        ]
        expected = [reference_severity(words), max(map(reference_severity, windows))]
        assert [row["expected_severity"], row["peak_severity"]] == pytest.approx(
            expected, abs=1e-4
        )


def test_probability_at_threshold_is_toxic(spark, model):
    boundary_model = replace(model, thresholds=np.array([0.0, 1, 2]))
    [row] = by_id(score_toxicity(documents(spark, [None]), boundary_model))
    assert (
        row["toxic_probability"],
        row["grade_pred"],
        row["toxic"],
        row["peak_word"],
    ) == (0.5, 1, True, 0)


def test_scores_stay_aligned_with_rows_in_large_partition(spark, model):
    texts = [
        " ".join(INSULTS) if i % 3 == 0 else generate_text(i, 4) for i in range(9000)
    ]
    rows = by_id(score_toxicity(documents(spark, texts).coalesce(1), model))
    assert [row["toxic"] for row in rows] == [i % 3 == 0 for i in range(9000)]


def test_single_grade_model_predicts_constant_severity(spark):
    docs_df = make_graded_docs(spark, range(60)).where("grade = 1")
    rows = by_id(score_toxicity(docs_df, train_severity_model(docs_df)))
    assert {(row["expected_severity"], row["toxic"]) for row in rows} == {(1.0, False)}


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_label_join_uses_max_grade_per_document(spark, max_broadcast_rows):
    labels_df = create_df(
        spark, "doc_id long, grade int", [(0, 1), (0, 2), (0, None), (None, 1), (9, 1)]
    )
    graded_df = graded_documents(
        documents(spark, ["labelled", "not"]), labels_df, max_broadcast_rows
    )
    assert by_id(graded_df) == [{"doc_id": 0, "text": "labelled", "grade": 2}]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=8)
    thresholds = np.array([-1, 0.2, 2])
    ranks = np.arange(8) % 4
    weights = rng.random(8)
    loss, score_grad, threshold_grad = _cumulative_link_loss(
        scores, thresholds, ranks, weights
    )
    perturbed = np.append(scores, thresholds) + 1e-7 * np.eye(11)
    numerical_grad = [
        (_cumulative_link_loss(point[:8], point[8:], ranks, weights)[0] - loss) / 1e-7
        for point in perturbed
    ]
    assert numerical_grad == pytest.approx([*score_grad, *threshold_grad], abs=1e-5)


def test_query_scores_every_document_and_agrees_with_labels(spark, sample_folder):
    predictions = {
        row["doc_id"]: row["toxic"]
        for row in by_id(queries.document_toxicity(spark, sample_folder))
    }
    assert len(predictions) == len(stored(sample_folder, "documents"))
    labels = stored(sample_folder, "labels")
    assert (
        np.mean([predictions[label["doc_id"]] for label in labels if label["toxic"]])
        > 0.9
    )
    assert (
        np.mean(
            [predictions[label["doc_id"]] for label in labels if not label["toxic"]]
        )
        < 0.01
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_folder, tmp_path):
    large_sample_dir = sample_folder.replace("sf0.01", "sf0.1")
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    spark.read.parquet(f"{large_sample_dir}/labels.parquet").where(
        "doc_id % 4 != 1"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    predictions = {
        row["doc_id"]: row["toxic"]
        for row in by_id(queries.document_toxicity(spark, str(tmp_path)))
    }
    held_out = [
        label
        for label in stored(large_sample_dir, "labels")
        if label["doc_id"] % 4 == 1
    ]
    assert (
        np.mean([predictions[label["doc_id"]] for label in held_out if label["toxic"]])
        > 0.9
    )
    assert (
        np.mean(
            [predictions[label["doc_id"]] for label in held_out if not label["toxic"]]
        )
        < 0.01
    )
