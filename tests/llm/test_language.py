"""Tests for language identification, evaluated on held-out documents."""

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from draughtline.llm import language, queries
from draughtline.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from draughtline.llm.sparse import balanced_sample
from tests.llm.support import DOCUMENT_SCHEMA, by_id, documents, generate_text, stored
from tests.support import create_df, collect_tuples


def corpus(spark, wrong_one_in=None):
    rows = []
    for doc_id in range(1200):
        lang, wrong_lang = ("xa", "xb") if doc_id % 2 else ("xb", "xa")
        rows.append(
            (
                doc_id,
                generate_text(doc_id, 40, lang),
                wrong_lang if wrong_one_in and doc_id % wrong_one_in == 0 else lang,
            )
        )
    return create_df(spark, DOCUMENT_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(corpus(spark))


def test_classifies_full_text_and_marks_text_without_letters_undetermined(spark, model):
    mostly_xb_text = f"{generate_text(-1, 20, 'xa')} {generate_text(-2, 20_000, 'xb')}"
    docs = documents(
        spark,
        [
            generate_text(-3, 4, "xa"),
            generate_text(-4, 4, "xb").upper(),
            mostly_xb_text,
            None,
            "",
            "12 %!",
        ],
    )
    rows = by_id(identify_language(docs, model))
    assert [row["lang_pred"] for row in rows] == ["xa", "xb", "xb", "und", "und", "und"]
    assert [row["score"] for row in rows[3:]] == [0, 0, 0]
    assert [row["doc_id"] for row in by_id(filter_by_language_score(docs, model))] == [
        0,
        1,
        2,
    ]


def test_classifies_many_short_texts_in_single_partition(spark, model):
    languages = ["xa", "xb", "xb"] * 3000
    docs = documents(
        spark, [generate_text(seed, 4, lang) for seed, lang in enumerate(languages)]
    ).coalesce(1)
    assert [
        row["lang_pred"] for row in by_id(identify_language(docs, model))
    ] == languages


def test_unknown_script_scores_below_threshold(spark, model):
    texts = [
        "совсем другой язык",
        "完全不同的语言，2024 年。",
        f"{generate_text(1, 3)} {'完全不同的语言' * 40}",
        f"{generate_text(1, 40)} 语言",
    ]
    assert [
        row["doc_id"]
        for row in by_id(filter_by_language_score(documents(spark, texts), model))
    ] == [3]


def test_ties_resolve_to_first_language_and_threshold_is_inclusive(spark):
    same_text_df = create_df(
        spark, DOCUMENT_SCHEMA, [(0, "same words", "zz"), (1, "same words", "aa")]
    )
    tied_model = train_language_model(same_text_df)
    assert (
        collect_tuples(
            identify_language(same_text_df, tied_model).select("lang_pred", "score")
        )
        == [("aa", 0.5)] * 2
    )
    assert filter_by_language_score(same_text_df, tied_model).count() == 2


def test_nulls_and_duplicates_do_not_skew_training_sample(spark):
    docs = corpus(spark).where("lang = 'xa' OR doc_id < 60")
    nulls_and_duplicates_df = spark.range(300_000).select(
        "id", F.when(F.col("id") % 3 == 0, generate_text(0, 3, "xb")), F.lit("xb")
    )
    trained_model = train_language_model(docs.union(nulls_and_duplicates_df))
    probabilities = trained_model.probabilities(
        pa.array([generate_text(-seed, 40, "xb") for seed in range(2000, 2100)])
    )
    assert trained_model.languages == ("xa", "xb")
    assert probabilities[:, 1].min() > 0.9


def test_balanced_sample_selects_lowest_hashes_per_label_within_row_and_byte_limits(
    spark,
):
    df = spark.range(4000).selectExpr(
        "least(id DIV 20, 2) AS label", "lpad(id % 3000, 10, '0') AS text"
    )
    hashed_rows = collect_tuples(
        df.select("label", F.pmod(F.xxhash64("text"), F.lit(2**52)), "text").distinct()
    )

    def get_lowest_hash_rows(*counts):
        return [
            row
            for label, count in enumerate(counts)
            for row in sorted(r for r in hashed_rows if r[0] == label)[:count]
        ]

    def collect_sample(**limits):
        return sorted(
            collect_tuples(
                balanced_sample(df, "text", **limits).select("label", "draw", "text")
            )
        )

    assert collect_sample(max_rows=100) == get_lowest_hash_rows(20, 20, 60)
    assert collect_sample(max_rows=100, max_bytes=45) == get_lowest_hash_rows(1, 1, 3)


def test_ftrl_weights_match_reference_implementation():
    texts = [generate_text(seed, 3, "xa" if seed % 3 else "xb") for seed in range(12)]
    classes = np.arange(12) % 3
    vectors = language._tf_idf(
        np.ones(2**20, np.float32), language._ngram_counts(pa.array(texts))
    )
    rows = [
        dict(zip(row.features, row.values, strict=True))
        for row in map(vectors.take, np.arange(12)[:, None])
    ]
    keys = sorted(
        {
            (feature, label)
            for row, label in zip(rows, classes, strict=True)
            for feature in row
        }
    )
    z, squared_grad_sums, weights = (dict.fromkeys(keys, 0.0) for _ in range(3))

    feature_language_matrix = language._build_feature_language_matrix(
        vectors, classes, 3
    )
    for actual_weights in language._train_ftrl(
        vectors,
        np.eye(3)[classes],
        np.arange(12),
        feature_language_matrix,
        0.05,
        0.5,
        0.2,
    ):
        exp_logits = np.exp(
            [
                [
                    sum(x * weights.get((f, c), 0) for f, x in row.items())
                    for c in range(3)
                ]
                for row in rows
            ]
        )
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(3)[classes]
        for key in keys:
            grad = sum(
                row.get(key[0], 0) * error[key[1]]
                for row, error in zip(rows, errors, strict=True)
            )
            z[key] += (
                grad
                - (
                    (squared_grad_sums[key] + grad**2) ** 0.5
                    - squared_grad_sums[key] ** 0.5
                )
                / 0.2
                * weights[key]
            )
            squared_grad_sums[key] += grad**2
            soft_thresholded = np.sign(z[key]) * max(abs(z[key]) - 0.05, 0)
            weights[key] = -soft_thresholded / (
                (0.1 + squared_grad_sums[key] ** 0.5) / 0.2 + 0.5
            )
        assert actual_weights == pytest.approx(list(weights.values()), abs=1e-5)


def test_training_on_100_languages_stays_within_memory_limit():
    def generate_synthetic_text(seed):
        """Generate text in one of 100 synthetic languages with disjoint 30-letter alphabets."""
        letters = [chr(0x4E00 + 30 * (seed % 100) + offset) for offset in range(30)]
        return "".join(random.Random(seed).choices([*letters, *" " * 5], k=600))

    idf = np.ones(2**20, np.float32)
    vectors = language._tf_idf(
        idf, language._ngram_counts(pa.array(map(generate_synthetic_text, range(2000))))
    )
    tracemalloc.start()
    model = language._fit(
        vectors, [f"{seed % 100:02}" for seed in range(2000)], idf, 0.02, 0.01, 1.0
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(vectors.features)) > 500_000
    assert peak_bytes < 100 << 20
    assert model.probabilities(
        pa.array(map(generate_synthetic_text, range(5000, 5100)))
    ).argmax(axis=1).tolist() == [*range(100)]


def test_scores_are_calibrated_under_label_noise(spark):
    noisy_model = train_language_model(corpus(spark, wrong_one_in=5))
    texts = pa.array([generate_text(-seed, 40, "xa") for seed in range(2000, 2300)])
    assert noisy_model.probabilities(texts)[:, 0].mean() == pytest.approx(0.8, abs=0.1)


def test_l1_penalty_produces_sparse_weights(spark, model):
    sparse_model = train_language_model(corpus(spark), l1=2.0)
    assert 0 < len(sparse_model.weights.values) < len(model.weights.values) / 2
    assert sparse_model.probabilities(
        pa.array([generate_text(-1, 40, "xa"), generate_text(-2, 40, "xb")])
    ).argmax(axis=1).tolist() == [0, 1]


def test_small_sample_includes_rare_language_and_is_independent_of_partitioning(spark):
    docs = corpus(spark).where("lang = 'xa' OR doc_id < 12")
    baseline_model, repartitioned_model = (
        train_language_model(df, max_rows=40) for df in (docs, docs.repartition(3))
    )
    assert baseline_model.languages == ("xa", "xb")
    assert np.array_equal(
        baseline_model.weights.values, repartitioned_model.weights.values
    )


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs = documents(spark, ["words", "123", None], lang=None)
    untrained_model = train_language_model(docs)
    assert {
        row["lang_pred"] for row in by_id(identify_language(docs, untrained_model))
    } == {"und"}
    assert [
        row["text"] for row in by_id(filter_by_language_score(docs, untrained_model))
    ] == ["words"]


def test_query_is_accurate_on_held_out_documents(spark, sample_folder):
    rows = by_id(queries.document_languages(spark, sample_folder))
    docs = stored(sample_folder, "documents")
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs
    ]
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(rows, docs, strict=True)
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98
