"""Document quality filters based on simple counts and on distance from per-language reference distributions.

Within a language, prose has a similar distribution of character classes and function words regardless of topic.
Menus, tables, all-caps text and keyword lists do not. This module uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draughtline.llm.columns import let, sanitize_utf8
from draughtline.operators.joins import lookup
from draughtline.sources.scratch import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 5
_INLINE_WHITESPACE = "\t\v\f\r"
_LOWERCASE_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Uppercase, digits and sentence punctuation, counted in addition to lowercase, symbols, whitespace and "other".
_EXTRA_CHARACTER_CLASSES = (r"[\p{Lu}\p{Lt}]", r"\p{N}", r"""[.,;:'"()\-。，、；：]""")
_HISTOGRAMS = ("characters", "common_words", "own_words")
# Above this mean word length, the script is assumed not to be space-delimited, so word counts are meaningless.
_MAX_MEAN_WORD_LENGTH = 20


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    The base rules are ``min_words`` and ``max_repeat_percent``. A histogram is evaluated only if its total count is at
    least ``judged_from_*``. Its Jensen-Shannon distance may then exceed ``max_*_distance`` by the sampling noise
    expected at that sample size. The word histogram has a bin for each of the language's ``common_words`` most frequent
    function words, defined as words of at most ``function_word_length`` characters.

    A reference distribution requires at least ``min_reference_words`` words and ``min_reference_documents`` documents.
    Because languages differ, the maximum distances are multiplied by ``pooled_slack`` when comparing against the
    corpus-wide reference instead of a per-language one.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    common_words: int = 12
    function_word_length: int = 4
    min_reference_words: int = 1000
    min_reference_documents: int = 10
    judged_from_characters: int = 250
    judged_from_words: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.18
    pooled_slack: float = 1.5


def judge_quality(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return counts, two distances and a ``kept`` flag for each row of ``doc_id``, ``text`` and ``lang``.

    Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words covered
    by 5-grams that occur more than once in the text). ``base_failed`` indicates whether a base rule failed, and
    ``reason`` names the first failed rule: too_short, repetitive, odd_characters or odd_words.

    Each language's reference distribution is built from its documents that pass the base rules, then rebuilt without
    those rejected by the first pass. Identical histograms are deduplicated so that copies cannot skew the reference.

    A document whose language is null or too rare for a reference falls back to the ``pooled`` corpus-wide reference.
    Its language's function words are unknown, so its own most frequent ones are compared by rank instead. This works
    because every language has a few high-frequency function words.

    A distance is null if the text is too short to evaluate or the whole corpus is too small for a reference, in which
    case only the base rules apply. Null and empty texts have no words and fail. A value exactly at a threshold passes.
    Rows are not deduplicated, and other columns are ignored.
    """
    texts = docs.select(
        "doc_id", F.col("lang").cast("string"), sanitize_utf8().alias("text")
    )
    common_words = materialize(_common_words(texts, limits), "common_words")
    profiles = lookup(texts, common_words, ["lang"]).select(
        "doc_id", "lang", F.inline(F.array(_text_profile(limits)))
    )
    is_too_short = F.col("n_words") < limits.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col(
        "n_words"
    )
    profiles = materialize(profiles, "profiles").withColumn(
        "base_failed", is_too_short | is_repetitive
    )

    is_pooled = F.col("pooled")
    slack = F.when(is_pooled, limits.pooled_slack).otherwise(1.0)
    reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(
            _exceeds_distance("characters", slack * limits.max_character_distance),
            "odd_characters",
        )
        .when(_exceeds_distance("words", slack * limits.max_word_distance), "odd_words")
    )
    passing = profiles.where(~F.col("base_failed"))
    for _ in range(2):
        is_space_delimited = F.col("word_chars") <= _MAX_MEAN_WORD_LENGTH * F.col(
            "n_words"
        )
        scored = _join_reference_distributions(
            profiles,
            materialize(_build_reference_distributions(passing, limits), "references"),
        ).withColumns(
            {
                "characters_distance": _distance(
                    "characters", limits.judged_from_characters
                ),
                "words_distance": F.when(
                    is_space_delimited | ~is_pooled,
                    _distance("words", limits.judged_from_words),
                ),
            }
        )
        passing = scored.where(reason.isNull())
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = [
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "characters_distance",
        "words_distance",
    ]
    return scored.select("doc_id", *count_cols, "base_failed", *result_cols, is_pooled)


def jensen_shannon_distance(counts: Column, probabilities: Column) -> Column:
    """Return the distance between a histogram and a probability distribution, from 0 (identical) to 1 (disjoint)."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def divergence(total: Column) -> Column:
        return (
            _array_sum(
                F.zip_with(
                    counts,
                    probabilities,
                    lambda n, q: kl_term(n / total, q) + kl_term(q, n / total),
                )
            )
            / 2
        )

    return F.sqrt(F.greatest(let(_array_sum(counts), divergence), F.lit(0.0)))


def _split_words() -> Column:
    """Split ``text`` on whitespace. Literal replacements and a single-character split cost half as much as a regex."""
    normalized = reduce(
        lambda text, char: F.replace(text, F.lit(char), F.lit(" ")),
        f"\n{_INLINE_WHITESPACE}",
        "text",
    )
    return F.array_remove(F.split(normalized, " "), "")


def _function_words(words: Column, limits: QualityThresholds) -> Column:
    return F.filter(words, lambda word: F.length(word) <= limits.function_word_length)


def _common_words(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return each language's top function words by document frequency, breaking ties by byte order."""
    doc_words = texts.select(
        "lang",
        F.explode(F.array_distinct(_function_words(_split_words(), limits))).alias(
            "word"
        ),
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    ranked = doc_words.groupBy("lang", "word").count().withColumn("rank", rank)
    top_words = ranked.where(F.col("rank") <= limits.common_words)
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("common")
    )


def _text_profile(limits: QualityThresholds) -> Column:
    """Return a struct of the text's counts and histograms."""

    def profile_words(words: Column) -> Column:
        def build_profile(stats: Column) -> Column:
            class_counts = stats["classes"]
            word_freqs = stats["short"]
            counts = {
                "n_words": F.size(words),
                "word_chars": _array_sum(class_counts),
                "n_symbols": class_counts[0],
                "n_dup_lines": _count_duplicate_lines(),
                "n_repeat_words": _count_repeated_words(words),
            }
            return F.struct(
                *(count.cast("long").alias(name) for name, count in counts.items()),
                _append_remainder(class_counts, F.length("text")).alias("characters"),
                _append_remainder(
                    _lookup_counts(F.coalesce("common", F.array()), word_freqs),
                    F.size(words),
                ).alias("common_words"),
                _append_remainder(
                    _top_counts(word_freqs["counts"], limits.common_words),
                    F.size(words),
                ).alias("own_words"),
            )

        class_counts = let(F.concat_ws("", words), _count_character_classes)
        word_freqs = _word_frequencies(_function_words(words, limits))
        return let(
            F.struct(class_counts.alias("classes"), word_freqs.alias("short")),
            build_profile,
        )

    return let(_split_words(), profile_words)


def _count_character_classes(joined: Column) -> Column:
    """Count the symbols, each extra class, other characters and lowercase letters in whitespace-free text."""

    def count_classes(non_lowercase: Column) -> Column:
        class_counts = F.array(
            *(
                F.regexp_count(non_lowercase, F.lit(pattern))
                for pattern in (_SYMBOL_PATTERN, *_EXTRA_CHARACTER_CLASSES)
            )
        )
        return _append_remainder(
            _append_remainder(class_counts, F.length(non_lowercase)), F.length(joined)
        )

    # Unicode classes are slow to match, so remove most letters with an ASCII range first.
    return let(
        F.regexp_replace(
            F.regexp_replace(joined, "[a-z]+", ""), _LOWERCASE_PATTERN, ""
        ),
        count_classes,
    )


def _count_duplicate_lines() -> Column:
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^ {_INLINE_WHITESPACE}]")
    )
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated 5-grams. Only the few 5-grams with matching hashes are compared exactly."""

    def find_candidate_starts(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda value, start: F.shiftleft(value, 31).bitwiseOR(start)
        )
        duplicates = _filter_duplicate_keys(
            packed, lambda entry: F.shiftright(entry, 31)
        )
        starts = F.transform(
            duplicates, lambda entry: entry.bitwiseAND((1 << 31) - 1).cast("int")
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), starts
        ).otherwise(F.array())

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(_REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(_REPEAT_WINDOW)
                ),
            )
        )

    ngrams = F.transform(let(_window_hashes(words), find_candidate_starts), build_ngram)
    return let(
        F.sort_array(
            _filter_duplicate_keys(ngrams, lambda entry: entry.window)["start"]
        ),
        count_covered_words,
    )


def _window_hashes(words: Column) -> Column:
    """Return a hash for each word 5-gram, built up from unigram, bigram and 4-gram hashes."""

    def combine_hashes(
        heads: Column, head_length: int, tails: Column, tail_length: int
    ) -> Column:
        aligned_tails = F.slice(tails, head_length + 1, F.size(tails))
        return F.zip_with(
            heads,
            aligned_tails,
            lambda head, tail: F.shiftright(head, tail_length).bitwiseXOR(tail),
        )

    def hash_ngrams(unigrams: Column) -> Column:
        return combine_hashes(
            let(
                combine_hashes(unigrams, 1, unigrams, 1),
                lambda bigrams: combine_hashes(bigrams, 2, bigrams, 2),
            ),
            4,
            unigrams,
            1,
        )

    ngram_hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)
    return F.slice(
        ngram_hashes, 1, F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. The key must be the entries' primary sort key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            ),
        )

    return let(F.sort_array(entries), filter_adjacent_duplicates)


def _word_frequencies(words: Column) -> Column:
    """Return a struct of the ``distinct`` words and their ``counts``."""

    def run_length_encode(sorted_words: Column) -> Column:
        def build_frequencies(run_ends: Column) -> Column:
            counts = F.transform(
                run_ends,
                lambda end, i: end - F.coalesce(F.get(run_ends, i - 1), F.lit(0)),
            )
            return F.struct(
                F.array_distinct(sorted_words).alias("distinct"), counts.alias("counts")
            )

        run_ends = F.transform(
            sorted_words,
            lambda word, i: F.when(
                word.eqNullSafe(F.get(sorted_words, i + 1)), 0
            ).otherwise(i + 1),
        )
        return let(F.array_remove(run_ends, 0), build_frequencies)

    return let(F.sort_array(words), run_length_encode)


def _lookup_counts(words: Column, frequencies: Column) -> Column:
    positions = F.transform(
        words, lambda word: F.array_position(frequencies["distinct"], word).cast("int")
    )
    return F.transform(
        positions,
        lambda position: F.coalesce(
            F.get(frequencies["counts"], position - 1), F.lit(0)
        ),
    )


def _top_counts(counts: Column, k: int) -> Column:
    return F.slice(
        F.concat(F.sort_array(counts, asc=False), F.array_repeat(F.lit(0), k)), 1, k
    )


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts,
        lambda bins: F.array_append(bins, (total - _array_sum(bins)).cast("int")),
    )


def _build_reference_distributions(
    profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return normalized histograms per language and corpus-wide (null ``lang``), where there is enough data."""
    deduplicated = profiles.select("lang", *_HISTOGRAMS).distinct()
    bins = deduplicated.select(
        "lang", F.posexplode(F.arrays_zip(*_HISTOGRAMS)).alias("bin", "counts")
    )
    sums = [F.sum(name).alias(name) for name in ("documents", *_HISTOGRAMS)]
    per_language = (
        bins.select("lang", "bin", F.lit(1).alias("documents"), "counts.*")
        .groupBy("lang", "bin")
        .agg(*sums)
    )
    rollup_key = F.explode(F.array_distinct(F.array("lang", F.lit(None))))
    rolled_up = (
        per_language.withColumn("lang", rollup_key).groupBy("lang", "bin").agg(*sums)
    )
    sorted_bins = rolled_up.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("bin", *_HISTOGRAMS))).alias("bins"),
        F.max("documents").alias("documents"),
    )
    totals = sorted_bins.withColumns(
        {name: F.array_compact(f"bins.{name}") for name in _HISTOGRAMS}
    )

    def make_normalizer(name: str) -> Callable[[Column], Column]:
        return lambda count: F.try_divide(count, _array_sum(F.col(name)))

    distributions = (
        F.transform(name, make_normalizer(name)).alias(f"usual_{name}")
        for name in _HISTOGRAMS
    )
    with_enough_words = totals.where(
        _array_sum(F.col("own_words")) >= limits.min_reference_words
    )
    return with_enough_words.where(
        F.col("documents") >= limits.min_reference_documents
    ).select("lang", *distributions)


def _join_reference_distributions(
    profiles: DataFrame, references: DataFrame
) -> DataFrame:
    """Add ``usual_characters``, ``words`` and ``usual_words`` per language, falling back to the ``pooled`` ones."""
    pooled_reference = references.where(F.col("lang").isNull())
    is_pooled = F.col("usual_characters").isNull()

    def resolve_reference(language_histogram: str, pooled_histogram: str) -> Column:
        return F.coalesce(
            f"usual_{language_histogram}",
            pooled_reference.agg(F.first(f"usual_{pooled_histogram}")).scalar(),
        )

    return lookup(profiles, references, ["lang"]).withColumns(
        {
            "pooled": is_pooled,
            "words": F.when(is_pooled, F.col("own_words")).otherwise(
                F.col("common_words")
            ),
            "usual_words": resolve_reference("common_words", "own_words"),
            "usual_characters": resolve_reference("characters", "characters"),
        }
    )


def _distance(histogram: str, min_sample_size: int) -> Column:
    counts = F.col(histogram)
    reference = F.col(f"usual_{histogram}")
    return F.when(
        reference.isNotNull() & (_array_sum(counts) >= max(min_sample_size, 1)),
        jensen_shannon_distance(counts, reference),
    )


def _exceeds_distance(histogram: str, max_distance: Column) -> Column:
    """Check whether the distance exceeds ``max_distance`` after allowing for sampling noise.

    A sample of size n drawn from the reference diverges by chi-square / (8 n ln 2). The allowance is the mean of that
    divergence plus two standard deviations.
    """
    degrees_of_freedom = F.size(histogram) - 1
    sampling_noise = F.try_divide(
        degrees_of_freedom + 2 * F.sqrt(2 * degrees_of_freedom),
        8 * math.log(2) * _array_sum(F.col(histogram)),
    )
    return F.col(f"{histogram}_distance") > F.sqrt(max_distance**2 + sampling_noise)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
