"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most of them
exactly zero. A held-out validation set selects the best epoch and the softmax temperature that calibrates the
probabilities.

An n-gram has a weight only for the languages whose training sample contains it, so the optimiser state and the model
scale with the sample size rather than with the number of n-grams times the number of languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draughtline.llm.arrays import (
    to_code_points,
    fold_case,
    lengths_to_offsets,
    concat_ranges,
)
from draughtline.llm.columns import unique_column_name, sanitize_utf8, expand_struct
from draughtline.llm.sparse import (
    VECTOR_SCHEMA,
    SparseRows,
    balanced_sample,
    collect_vectors,
)
from draughtline.llm.tasks import apply_kernel, flat_map_kernel

UNDETERMINED = "und"

# With 12 bits for the row index within a slice, a (row, feature) key fits in 32 bits, which sorts fastest.
_FEATURE_BITS = 20
# Feature ids below this are unigrams, indexed by code point. Longer n-grams are hashed into the remaining ids.
_ALPHABET_SIZE = 1 << 17
_MAX_NGRAM_LENGTH = 3
_SLICE_BYTES = 1 << 18
# The 32-bit constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_ROWS = 16
_NUM_EPOCHS = 5
_SMOOTHING = 0.1
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.02, 20, 121).tolist()


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. ``weights`` is a sparse feature-by-language matrix; ``alphabet`` masks known characters."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: SparseRows
    alphabet: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per language.

        A row sums to 1 if at least half of the text's letters are in the alphabet. Below that, it scales linearly to 0.
        """
        counts = _ngram_counts(texts)
        scores = _EntryWeightPairs(
            _tf_idf(self.idf, counts), self.weights, len(self.languages)
        ).scores(self.weights.values)
        letter_indices = np.flatnonzero(
            (counts.features > ord("9")) & (counts.features < _ALPHABET_SIZE)
        )
        rows = counts.row_of[letter_indices]
        letter_counts = counts.values[letter_indices]
        known_counts = np.bincount(
            rows,
            letter_counts * self.alphabet[counts.features[letter_indices]],
            len(texts),
        )
        coverage_factor = (
            2 * known_counts / np.bincount(rows, letter_counts, len(texts)).clip(min=1)
        ).clip(max=1)
        return (
            np.exp(_log_softmax(scores / self.temperature)) * coverage_factor[:, None]
        )


def train_language_model(
    docs: DataFrame,
    max_rows: int = 8000,
    l1: float = 0.02,
    l2: float = 0.01,
    learning_rate: float = 1.0,
    max_bytes: int = 64 << 20,
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The weights and the temperature are fitted on a sample of at
    most ``max_rows`` distinct documents and about ``max_bytes``, with an equal quota for each language. If no rows
    qualify, the model has no languages.
    """
    labelled_df = docs.select(
        sanitize_utf8().alias("text"), F.col("lang").cast("string").alias("label")
    )
    labelled_df = labelled_df.where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(labelled_df)

    def vectorise(texts: pa.Array) -> list:
        return _tf_idf(idf, _ngram_counts(texts)).to_arrow()

    vector_col = apply_kernel(
        docs.sparkSession, vectorise, VECTOR_SCHEMA, F.col("text")
    )
    sample = collect_vectors(
        balanced_sample(labelled_df, "text", max_rows, max_bytes), vector_col
    )
    return _fit(*sample, idf, l1, l2, learning_rate)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its probability as ``score``.

    Only ``text`` is read. Texts that are null or have no letters get ``und`` with score 0, as does every row if the
    model has no languages. A text in an unknown script gets an arbitrary language with score 0. Ties go to the language
    that sorts first. Duplicate rows get the same result, and existing columns with the output names are overwritten.
    """
    return expand_struct(docs, _prediction_column(docs.sparkSession, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows predicted to be in one of the model's languages with a probability of at least ``min_score``.

    Rows are returned unchanged. Texts that are null, have no letters or use an unknown script are dropped. A model with
    no languages cannot score anything, so it drops only null texts and those without letters.
    """
    if not model.languages:
        return docs.where(sanitize_utf8().rlike(r"\p{L}"))
    score_col = unique_column_name(docs)
    scored_df = docs.withColumn(
        score_col, _prediction_column(docs.sparkSession, model)["score"]
    )
    return scored_df.where(
        (F.col(score_col) > 0) & (F.col(score_col) >= min_score)
    ).drop(score_col)


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list:
        if not broadcast_model.value.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        probabilities = broadcast_model.value.probabilities(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(broadcast_model.value.languages).take(
            probabilities.argmax(axis=1)
        )
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, probabilities.max(axis=1), 0.0),
        ]

    # An n-gram may have a weight for every language, so use smaller slices to bound memory when there are many.
    slice_bytes = min(_SLICE_BYTES, 2 * _SLICE_BYTES // max(len(model.languages), 1))
    return apply_kernel(
        spark,
        predict,
        "lang_pred string, score double",
        sanitize_utf8(),
        slice_bytes=slice_bytes,
    )


class _EntryWeightPairs:
    """Join of sparse vector entries with their features' weights, used to compute scores and gradients."""

    def __init__(
        self, vectors: SparseRows, weights: SparseRows, num_languages: int
    ) -> None:
        starts = weights.offsets.take(vectors.features)
        counts = weights.offsets.take(vectors.features + 1) - starts
        self._weight_of = concat_ranges(starts, counts)
        self._factors = vectors.values.repeat(counts)
        self._cells = (vectors.row_of * num_languages).repeat(
            counts
        ) + weights.features.take(self._weight_of)
        self._size = len(vectors) * num_languages
        self._shape = (len(vectors), num_languages)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the logits, with one row per vector and one column per language."""
        return np.bincount(
            self._cells, self._factors * weights.take(self._weight_of), self._size
        ).reshape(self._shape)

    def gradient(self, score_gradient: np.ndarray) -> np.ndarray:
        """Return the gradient with respect to each weight, up to the highest weight index in use."""
        return np.bincount(
            self._weight_of, self._factors * score_gradient.take(self._cells)
        )


def _ngram_counts(texts: pa.Array) -> SparseRows:
    """Count hashed character n-grams after lowercasing and normalising word boundaries to a single separator."""
    code_points, offsets = to_code_points(texts)
    characters = np.insert(fold_case(code_points), offsets.repeat(2)[1:-1], 0).view(
        np.uint32
    )
    row_keys = (np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS).repeat(
        np.diff(offsets) + 2
    )
    keep_mask = np.append(
        True,
        ((characters[1:] | characters[:-1]) != 0) | (row_keys[1:] != row_keys[:-1]),
    )
    characters = characters[keep_mask]
    row_keys = row_keys[keep_mask]

    keys = []
    hashes = np.ones(len(characters) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + characters[shift:]
        ) * _HASH_MULTIPLIER
        end_row_keys = row_keys[shift:]
        buckets = hashes >> (32 - _FEATURE_BITS)
        features = (
            np.where(buckets < _ALPHABET_SIZE, buckets + _ALPHABET_SIZE, buckets)
            if shift
            else characters % _ALPHABET_SIZE
        )
        keys.append(
            (end_row_keys | features)[end_row_keys == row_keys[: len(end_row_keys)]]
        )
    return SparseRows.counted(np.concatenate(keys), len(texts), _FEATURE_BITS)


def _tf_idf(idf: np.ndarray, counts: SparseRows) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with sublinear term frequencies."""
    values = (1 + np.log(counts.values)) * idf.take(counts.features)
    norms = np.sqrt(counts.row_sums(values * values)).clip(min=1e-9)
    return counts.with_values(values / norms.repeat(np.diff(counts.offsets)))


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the IDF of each feature, smoothed as if one extra document contained every n-gram.

    Unseen n-grams get the highest IDF, which dampens the scores of text in an unknown language.
    """

    def count_document_frequencies(texts: pa.Array) -> list:
        return list(np.unique(_ngram_counts(texts).features, return_counts=True))

    partial_counts = flat_map_kernel(
        docs.select("text"),
        count_document_frequencies,
        "feature int, documents long",
        _SLICE_BYTES,
    )
    features, doc_counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    doc_freq = np.bincount(
        features.to_numpy(), doc_counts.to_numpy(), 1 << _FEATURE_BITS
    )
    # Every document contains the separator (feature 0), so its frequency is the total document count.
    return (1 + np.log((1 + doc_freq[0]) / (1 + doc_freq))).astype(np.float32)


def _fit(
    vectors: SparseRows,
    labels: list,
    idf: np.ndarray,
    l1: float,
    l2: float,
    learning_rate: float,
) -> LanguageModel:
    languages, class_ids = np.unique(labels, return_inverse=True)
    weight_matrix = _build_feature_language_matrix(vectors, class_ids, len(languages))
    alphabet = np.diff(weight_matrix.offsets[: _ALPHABET_SIZE + 1]) > 0
    if not labels:
        return LanguageModel((), idf, weight_matrix, alphabet, 1.0)

    targets = np.eye(len(languages), dtype=np.float32)[class_ids]
    rank_in_language = (targets.cumsum(axis=0) * targets).sum(axis=1)
    is_holdout = rank_in_language % _CALIBRATION_STRIDE == 0
    best_loss = np.inf
    for epoch_weights in _train_ftrl(
        vectors,
        targets,
        np.flatnonzero(~is_holdout),
        weight_matrix,
        l1,
        l2,
        learning_rate,
    ):
        batches = (
            _EntryWeightPairs(vectors.take(rows), weight_matrix, len(languages))
            for rows in _split_into_batches(np.flatnonzero(is_holdout))
        )
        loss, temperature = _calibrate_temperature(
            np.vstack([batch.scores(epoch_weights) for batch in batches]),
            targets[is_holdout],
        )
        if loss <= best_loss:
            best_loss = loss
            best_weights = epoch_weights
            best_temperature = temperature

    nonzero = best_weights != 0
    pruned_weights = SparseRows(
        lengths_to_offsets(nonzero)[weight_matrix.offsets].astype(np.int32),
        weight_matrix.features[nonzero],
        best_weights[nonzero],
    )
    return LanguageModel(
        tuple(languages.tolist()), idf, pruned_weights, alphabet, best_temperature
    )


def _build_feature_language_matrix(
    vectors: SparseRows, class_ids: np.ndarray, num_languages: int
) -> SparseRows:
    """Build a sparse feature-by-language matrix with an explicit zero for each pair observed in ``vectors``."""
    keys = [np.zeros(0, np.int32)]
    for language_id in range(num_languages):
        has_feature = np.zeros(1 << _FEATURE_BITS, bool)
        for row in np.flatnonzero(class_ids == language_id):
            has_feature[
                vectors.features[vectors.offsets[row] : vectors.offsets[row + 1]]
            ] = True
        keys.append(
            (np.flatnonzero(has_feature) * num_languages + language_id).astype(np.int32)
        )
    features, language_ids = np.divmod(
        np.sort(np.concatenate(keys)), max(num_languages, 1)
    )
    offsets = lengths_to_offsets(np.bincount(features, minlength=1 << _FEATURE_BITS))
    return SparseRows(
        offsets, language_ids.astype(np.int16), np.zeros(len(language_ids), np.float32)
    )


def _train_ftrl(
    vectors: SparseRows,
    targets: np.ndarray,
    train_rows: np.ndarray,
    weight_matrix: SparseRows,
    l1: float,
    l2: float,
    learning_rate: float,
) -> Iterator[np.ndarray]:
    """Yield the weights for the entries of ``weight_matrix`` after each epoch of FTRL-Proximal.

    Each weight minimises its linearised past losses plus the penalties. As in the paper, ``z`` accumulates the adjusted
    gradients and ``n`` the squared gradients.
    """
    z, n = np.zeros((2, len(weight_matrix.values)), np.float32)

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        thresholded = np.maximum(np.abs(z[indices]) - l1, 0)
        return (
            -np.sign(z[indices])
            * thresholded
            / ((_SMOOTHING + np.sqrt(n[indices])) / learning_rate + l2)
        )

    shuffle = partial(np.random.default_rng(0).permutation, train_rows)
    for _ in range(_NUM_EPOCHS):
        for batch_rows in _split_into_batches(shuffle()):
            batch = vectors.take(batch_rows)
            features, local_ids = np.unique(batch.features, return_inverse=True)
            submatrix = weight_matrix.take(features)
            indices = concat_ranges(
                weight_matrix.offsets[features], np.diff(submatrix.offsets)
            )
            pairs = _EntryWeightPairs(
                replace(batch, features=local_ids), submatrix, targets.shape[1]
            )
            weights = compute_weights(indices)
            gradient = pairs.gradient(
                np.exp(_log_softmax(pairs.scores(weights))) - targets[batch_rows]
            )
            n_old = n[indices]
            n[indices] = n_new = n_old + gradient**2
            z[indices] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / learning_rate * weights
            )
        yield compute_weights(slice(None))


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, max(-(-len(rows) // _BATCH_ROWS), 1))


def _calibrate_temperature(
    scores: np.ndarray, targets: np.ndarray
) -> tuple[float, float]:
    """Grid-search the softmax temperature and return the lowest cross-entropy loss with its temperature.

    Label smoothing allows for one more error than was observed, so an error-free sample doesn't cause overconfidence.
    """
    if not len(scores):
        return 0.0, 1.0
    smoothed_targets = (len(scores) * targets + 1 / targets.shape[1]) / (
        len(scores) + 1
    )
    return min(
        (-(smoothed_targets * _log_softmax(scores / temperature)).sum(), temperature)
        for temperature in _TEMPERATURES
    )


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
