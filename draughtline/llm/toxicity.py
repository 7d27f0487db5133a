"""Toxicity grading with cumulative-link ordinal regression on sparse word features.

The *terms* of a text are its words and their stems, which generalise to word forms not seen in training. A linear model
with one weight per term scores the text, and ascending thresholds map the score to grades: the probability of a grade
above the k-th is ``sigmoid(score - threshold[k])``. All grades share the weights, so a rare severe grade benefits from
examples of milder ones.

Terms are hashed to a fixed number of bits, which bounds the model size regardless of the vocabulary. A long clean text
would dilute a toxic passage, so overlapping word windows are scored in addition to the full text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.llm.arrays import (
    Words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from draughtline.llm.columns import sanitize_utf8, expand_struct
from draughtline.llm.sparse import (
    MAX_SAMPLE_BYTES,
    VECTOR_SCHEMA,
    SparseRows,
    balanced_sample,
    collect_vectors,
    label_counts,
)
from draughtline.llm.tasks import apply_kernel, flat_map_kernel
from draughtline.operators.joins import lookup
from draughtline.sources.scratch import materialize

_TERM_BITS = 24
_STEM_LENGTH = 5
_MIN_TREND = 3.0
_ADDED_WORDS = 100
_INITIAL_WORKING_SET_SIZE = 100
_TOLERANCE = 1e-6
_RESULT_SCHEMA = (
    "expected_severity double, grade_pred double, toxic_probability double, "
    "peak_severity double, peak_probability double, peak_word long"
)


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ascending ``grades``, the ``thresholds`` between them and ``terms`` with non-zero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    terms: pd.Index
    weights: np.ndarray

    def chances_above(self, scores: np.ndarray) -> np.ndarray:
        """Return, for each score, the probability of exceeding each grade except the highest."""
        return _sigmoid(scores[:, None] - self.thresholds)

    def scores(
        self, texts: pa.Array, window_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's score, its highest window score and the word offset of the first such window."""
        occurrences = _TermOccurrences(self.terms, texts)
        windows, offsets, starts = occurrences.in_windows(window_words)
        window_scores = windows.times(self.weights)
        peak_indices = np.lexsort((-window_scores, offsets_to_parent_indices(offsets)))[
            offsets[:-1]
        ]
        return (
            occurrences.in_texts().times(self.weights),
            window_scores[peak_indices],
            starts[peak_indices],
        )


def graded_documents(
    docs: DataFrame, labels: DataFrame, max_broadcast_rows: int = 2_000_000
) -> DataFrame:
    """Inner-join each document's ``text`` to its highest ``grade`` in ``labels`` on ``doc_id``.

    Labels cover a small part of a corpus, so they are broadcast up to ``max_broadcast_rows``. Above that limit, both
    sides are shuffled.
    """
    grades = labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    can_broadcast = labels.count() <= max_broadcast_rows
    return lookup(
        docs.select("doc_id", "text"),
        F.broadcast(grades) if can_broadcast else grades,
        ["doc_id"],
        "inner",
    )


def train_severity_model(
    docs: DataFrame,
    max_rows: int = 50_000,
    l1: float = 0.1,
    l2: float = 0.03,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> SeverityModel:
    """Train on the rows with a ``text`` and a numeric ``grade``, which may take two or more distinct values.

    Features are the terms significantly associated with higher grades across all those rows. The weights are fitted on
    a stratified sample of at most ``max_rows`` distinct documents and about ``max_bytes``, with an equal quota per
    grade, reweighted to the true grade distribution. With one grade the model always predicts it; with none, 0.
    """
    labelled = docs.select(
        sanitize_utf8().alias("text"), F.col("grade").cast("double").alias("label")
    ).dropna()
    labelled = materialize(labelled.where(F.col("text") != ""), "graded_documents")
    counts = label_counts(labelled)
    terms = _select_significant_terms(labelled, counts)

    def vectorize(texts: pa.Array) -> list:
        return _TermOccurrences(terms, texts).in_texts().to_arrow()

    vector = apply_kernel(docs.sparkSession, vectorize, VECTOR_SCHEMA, F.col("text"))
    vectors, labels = collect_vectors(
        balanced_sample(labelled, "text", max_rows, max_bytes), vector
    )

    grades, ranks, sample_counts = np.unique(
        labels or [0.0], return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return SeverityModel(grades, np.zeros(0), terms[:0], np.zeros(0))
    row_weights = (np.array([counts[grade] for grade in grades]) / sample_counts)[ranks]
    weights, thresholds = _fit_ordinal_regression(
        vectors, len(terms), ranks, row_weights / row_weights.min(), l1, l2
    )
    return SeverityModel(grades, thresholds, terms[weights != 0], weights[weights != 0])


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    min_probability: float = 0.5,
    window_words: int = 200,
) -> DataFrame:
    """Add full-text ``expected_severity``, ``grade_pred`` (median grade) and ``toxic_probability``, plus peak scores.

    ``toxic_probability`` is the probability of any grade above the lowest. Windows of ``window_words`` overlap by half.
    ``peak_severity`` and ``peak_probability`` are the maxima over all windows and the full text, and ``peak_word`` is
    the word offset of the highest-scoring window (the first on ties). A text is ``toxic`` if its ``peak_probability``
    is at least ``min_probability``.

    Null and empty texts are scored like any text with no model terms. Duplicate rows get the same result, and existing
    columns with the same names as the outputs are overwritten.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        text_scores, max_window_scores, peak_word = broadcast_model.value.scores(
            texts, window_words
        )
        grades = broadcast_model.value.grades
        text_probs, peak_probs = map(
            broadcast_model.value.chances_above,
            (text_scores, np.maximum(text_scores, max_window_scores)),
        )
        severity, peak_severity = (
            grades[0] + probs @ np.diff(grades) for probs in (text_probs, peak_probs)
        )
        probability, peak_probability = (
            probs[:, :1].sum(axis=1) for probs in (text_probs, peak_probs)
        )
        return [
            severity,
            grades[(text_probs >= 0.5).sum(axis=1)],
            probability,
            peak_severity,
            peak_probability,
            peak_word,
        ]

    scored = expand_struct(
        docs, apply_kernel(spark, score_batch, _RESULT_SCHEMA, sanitize_utf8())
    )
    return scored.withColumn("toxic", F.col("peak_probability") >= min_probability)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed terms (words and stems of long words), each term's word index and the texts' word offsets."""
    words = Words(texts)
    long_word_indices = np.flatnonzero(words.lengths > _STEM_LENGTH)
    terms = np.append(
        words.hashes(), words.hashes(_STEM_LENGTH)[long_word_indices]
    ) >> np.uint64(64 - _TERM_BITS)
    return (
        terms.view(np.int64),
        np.append(np.arange(len(words.lengths)), long_word_indices),
        words.offsets,
    )


class _TermOccurrences:
    """Positions of vocabulary terms in a batch of texts."""

    def __init__(self, vocabulary: pd.Index, texts: pa.Array) -> None:
        terms, word_indices, offsets = _extract_terms(texts)
        features = vocabulary.get_indexer(terms)
        self._features = features[features >= 0]
        word_indices = word_indices[features >= 0]
        self._texts = np.searchsorted(offsets, word_indices, "right") - 1
        self._places = word_indices - offsets[self._texts]
        self._sizes = np.diff(offsets)

    def in_texts(self) -> SparseRows:
        """Return one feature vector per text."""
        return _build_feature_vectors(self._texts, self._features, self._sizes)

    def in_windows(
        self, window_words: int
    ) -> tuple[SparseRows, np.ndarray, np.ndarray]:
        """Return one feature vector per window, each text's offset into them and each window's start word offset."""
        stride = max(window_words // 2, 1)
        window_counts = (-(-self._sizes // stride) - 1).clip(min=1)
        offsets = lengths_to_offsets(window_counts)
        starts = stride * concat_ranges(0, window_counts)
        text_ids = np.tile(self._texts, 2)
        window_ids = np.append(self._places // stride, self._places // stride - 1)
        in_bounds = (window_ids >= 0) & (window_ids < window_counts[text_ids])
        sizes = np.minimum(self._sizes.repeat(window_counts) - starts, 2 * stride)
        return (
            _build_feature_vectors(
                (offsets[text_ids] + window_ids)[in_bounds],
                np.tile(self._features, 2)[in_bounds],
                sizes,
            ),
            offsets,
            starts,
        )


def _build_feature_vectors(
    row_indices: np.ndarray, features: np.ndarray, word_counts: np.ndarray
) -> SparseRows:
    """Return the square root of each feature's frequency per 100 words, with length smoothing to damp short texts."""
    counts = SparseRows.counted(
        row_indices << _TERM_BITS | features, len(word_counts), _TERM_BITS
    )
    return counts.with_values(
        np.sqrt(100 * counts.values / (word_counts + _ADDED_WORDS)[counts.row_of])
    )


def _term_totals(texts: pa.Array, grades: pa.Array) -> list:
    terms, word_indices, offsets = _extract_terms(texts)
    doc_terms = SparseRows.counted(
        offsets_to_parent_indices(offsets)[word_indices] << _TERM_BITS | terms,
        len(texts),
        _TERM_BITS,
    )
    codes, unique_terms = pd.factorize(doc_terms.features)
    return [
        unique_terms,
        np.bincount(codes),
        np.bincount(codes, grades.to_numpy()[doc_terms.row_of]),
    ]


def _select_significant_terms(
    labelled: DataFrame, counts: dict[float, int]
) -> pd.Index:
    """Select terms with the Cochran-Armitage trend test.

    The statistic is the number of standard errors by which a term's mean document grade exceeds the overall mean.
    """
    if len(counts) < 2:
        return pd.Index([], np.int64)
    grades, doc_counts = np.array(list(counts.items())).T
    mean = float(np.average(grades, weights=doc_counts))
    variance = float(np.average((grades - mean) ** 2, weights=doc_counts))
    totals = flat_map_kernel(
        labelled, _term_totals, "term long, documents long, grades double", 4 << 20
    ).groupBy("term")
    trend = (F.sum("grades") - mean * F.sum("documents")) / F.sqrt(
        variance * F.sum("documents")
    )
    term_stats = totals.agg(trend.alias("trend"), F.sum("documents").alias("documents"))
    significant_terms = term_stats.where(
        (F.col("trend") >= _MIN_TREND) & (F.col("documents") > 1)
    ).select("term")
    return pd.Index(np.sort(significant_terms.toArrow()["term"].to_numpy()))


def _fit_ordinal_regression(
    vectors: SparseRows,
    width: int,
    ranks: np.ndarray,
    row_weights: np.ndarray,
    l1: float,
    l2: float,
) -> tuple:
    """Return the weights and thresholds that minimise the penalised loss.

    Most weights stay at zero, so only a working set is fitted. It grows until no other weight would become non-zero.
    """
    cum_weights = np.bincount(ranks, row_weights).cumsum()
    weights = np.zeros(width)
    thresholds = np.log(cum_weights[:-1] / (cum_weights[-1] - cum_weights[:-1]))
    sum_squares = (
        vectors.with_values(vectors.values**2).feature_sums(row_weights, width) + 1
    )
    working_set = np.zeros(width, bool)
    while True:
        _, score_grad, _ = _cumulative_link_loss(
            vectors.times(weights), thresholds, ranks, row_weights
        )
        violations = np.where(
            working_set, 0, np.abs(vectors.feature_sums(score_grad, width)) - l1
        ) / np.sqrt(sum_squares)
        new_features = np.argsort(-violations)[
            : min(
                (violations > 0).sum(),
                max(working_set.sum(), _INITIAL_WORKING_SET_SIZE),
            )
        ]
        if not len(new_features):
            return weights, thresholds
        working_set[new_features] = True
        scales = 1 / np.append(
            sum_squares[working_set], cum_weights[1:] - np.append(0, cum_weights[:-2])
        )
        loss_fn = partial(
            _smooth_loss,
            vectors.with_features(working_set),
            working_set.sum(),
            ranks,
            row_weights,
            l2,
        )
        penalties = np.repeat([l1, 0], [working_set.sum(), len(thresholds)])
        solution = _minimise_proximal_gradient(
            loss_fn, np.append(weights[working_set], thresholds), scales, penalties
        )
        weights[working_set], thresholds = np.split(solution, [working_set.sum()])


def _smooth_loss(
    vectors: SparseRows,
    width: int,
    ranks: np.ndarray,
    row_weights: np.ndarray,
    l2: float,
    point: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient, excluding the L1 penalty. ``point`` holds weights, then ascending thresholds."""
    weights, thresholds = np.split(point, [width])
    if (np.diff(thresholds) <= 0).any():
        return np.inf, point
    loss, score_grad, threshold_grad = _cumulative_link_loss(
        vectors.times(weights), thresholds, ranks, row_weights
    )
    weight_grad = vectors.feature_sums(score_grad, width) + l2 * weights
    return loss + l2 / 2 * weights @ weights, np.append(weight_grad, threshold_grad)


def _minimise_proximal_gradient(
    loss_fn: Callable, point: np.ndarray, scales: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise a smooth loss plus L1 penalties with accelerated proximal gradient descent.

    Stops when a step without momentum improves the objective by less than the relative tolerance.
    """
    previous = point
    best_objective = np.inf
    step_size = 1.0
    momentum_steps = 0
    while True:
        start = point + momentum_steps / (momentum_steps + 3) * (point - previous)
        start_loss, gradient = loss_fn(start)
        if start_loss == np.inf:
            momentum_steps = 0
            continue
        candidate = start - step_size * scales * gradient
        candidate = np.sign(candidate) * np.maximum(
            np.abs(candidate) - step_size * scales * penalties, 0
        )
        delta = candidate - start
        candidate_loss = loss_fn(candidate)[0]
        if (
            candidate_loss
            > start_loss
            + gradient @ delta
            + delta @ (delta / scales) / (2 * step_size)
            + 1e-9
        ):
            step_size /= 2
            continue
        objective = candidate_loss + penalties @ np.abs(candidate)
        stalled = best_objective - objective < _TOLERANCE * objective
        if stalled and momentum_steps == 0:
            return candidate
        if objective < best_objective:
            previous = point
            point = candidate
            best_objective = objective
        step_size = 1.2 * step_size
        momentum_steps = 0 if stalled else momentum_steps + 1


def _cumulative_link_loss(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray, weights: np.ndarray
) -> tuple:
    """Return the weighted negative log-likelihood and its gradients with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = bounds[ranks] - scores
    upper = bounds[ranks + 1] - scores
    # Split the grade probability, sigmoid(upper) - sigmoid(lower), into three factors with numerically stable logs.
    gap_factor = -np.expm1(-np.diff(bounds))[ranks]
    losses = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
    lower_grad = weights * (_sigmoid(lower) + 1 / gap_factor - 1)
    upper_grad = weights * (_sigmoid(upper) - 1 / gap_factor)
    threshold_grad = (
        np.bincount(ranks, lower_grad)[1:] + np.bincount(ranks, upper_grad)[:-1]
    )
    return weights @ losses, -(lower_grad + upper_grad), threshold_grad


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
