"""Tests that quality counts match a reference implementation and distances separate low-quality text from prose."""

import math
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from pyspark.sql import functions as F

from draughtline.llm import queries
from draughtline.llm.quality import jensen_shannon_distance, judge_quality
from tests.llm.support import DOCUMENT_SCHEMA, by_id, documents, generate_text, stored
from tests.support import create_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def assert_counts_match_reference(rows, texts):
    expected = list(map(plain_counts, texts))
    assert [{name: row[name] for name in expected[0]} for row in rows] == expected
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_counts_match_reference_for_random_and_boundary_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*"a a a b \n\n\t\r\v\f#😀\xa0\x85"], k=rng.randrange(150)))
        for _ in range(300)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(200)]
    texts += [
        " ".join([*"abcde", *map(str, range(num_filler_words)), *"abcde"])
        for num_filler_words in (39, 40)
    ]
    texts += [
        None,
        "",
        " ".join("abcdefghi"),
        " ".join("abcdefghij"),
        "a a a a a a",
        "x\nx\r\nx\n \n ",
    ]
    assert_counts_match_reference(by_id(judge_quality(documents(spark, texts))), texts)


def test_jensen_shannon_distance_matches_known_values(spark):
    cases = [([2, 2], [0.5, 0.5]), ([3, 0], [0.0, 1.0]), ([4, 0], [0.5, 0.5])]
    distances_df = spark.range(1).select(
        *(
            jensen_shannon_distance(F.lit(counts), F.lit(distribution))
            for counts, distribution in cases
        )
    )
    assert list(distances_df.first()) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_scores_each_text_against_its_language_profile(spark):
    keywords = " ".join(word for word in generate_text(1, 400).split() if len(word) > 4)
    # Synthetic low-quality texts of several kinds, each with its expected rejection reason (None if kept).
    cases = [
        (generate_text(2, 300).upper(), "xa", "odd_characters"),
        (generate_text(3, 300).replace(" ", "$$$ "), "xa", "odd_characters"),
        (keywords, "xa", "odd_words"),
        (generate_text(4, 300, "xa"), "xb", "odd_words"),
        (generate_text(5, 20).upper(), "xa", None),
        (keywords, None, "odd_words"),
        (keywords, "rare", "odd_words"),
        *(
            (
                " ".join(map("${}#|".format, range(123456, 123856))),
                lang,
                "odd_characters",
            )
            for lang in (None, "it")
        ),
        (generate_text(8, 300, "xa"), None, None),
        (
            generate_text(9, 300, "xa").translate(
                str.maketrans("aeioukdnt", "аеиоукднт")
            ),
            "rare",
            None,
        ),
        (generate_text(6, 9), "xa", "too_short"),
        (f"{generate_text(7, 50)} " * 2, "xa", "repetitive"),
    ]
    cases += [
        (generate_text(seed, 10 + 7 * seed, lang), lang, None)
        for seed in range(10, 60)
        for lang in ("xa", "xb")
    ]
    cases += cases[:1] * 200
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)],
    )
    rows = by_id(judge_quality(docs))
    assert [(row["reason"], row["kept"]) for row in rows] == [
        (reason, reason is None) for _, _, reason in cases
    ]
    assert rows[4]["words_distance"] is None
    assert [row["pooled"] for row in rows] == [
        lang not in ("xa", "xb") for _, lang, _ in cases
    ]


def reference_quality_results(docs):
    """Return (character distance, word distance, kept) for each (text, language) pair, using the default thresholds."""
    doc_freqs = {lang: Counter() for _, lang in docs}
    for text, lang in docs:
        doc_freqs[lang].update({word for word in text.split() if len(word) <= 4})

    def build_histograms(text, lang):
        words = text.split()
        stop_words = sorted(
            doc_freqs[lang], key=lambda word: (-doc_freqs[lang][word], word.encode())
        )[:12]
        char_predicates = (
            "#*$%&|<>".__contains__,
            str.isupper,
            str.isdigit,
            ".,;:'\"()-".__contains__,
            str.islower,
            str.isspace,
        )
        top_word_counts = sorted(
            [*Counter(word for word in words if len(word) <= 4).values(), *[0] * 12],
            reverse=True,
        )[:12]
        histograms = (
            [sum(map(predicate, text)) for predicate in char_predicates],
            [*map(words.count, stop_words)],
            top_word_counts,
        )
        totals = len(text), len(words), len(words)
        return tuple(
            (*bins, total - sum(bins))
            for bins, total in zip(histograms, totals, strict=True)
        )

    def score_histogram(counts, references, min_count, threshold):
        if sum(counts) < min_count:
            return None, True
        observed, expected = (
            np.array(histogram) / sum(histogram)
            for histogram in (counts, np.sum(references, axis=0))
        )
        divergence = (
            sum(
                p * math.log2(2 * p / (p + q))
                for p, q in zip(
                    [*observed, *expected], [*expected, *observed], strict=True
                )
                if p
            )
            / 2
        )
        sampling_noise = (len(counts) - 1 + math.sqrt(8 * (len(counts) - 1))) / (
            8 * math.log(2) * sum(counts)
        )
        return math.sqrt(divergence), bool(divergence <= threshold**2 + sampling_noise)

    profiles = [(lang, *build_histograms(text, lang)) for text, lang in docs]
    keep_mask = base_mask = [not plain_counts(text)["base_failed"] for text, _ in docs]
    for _ in range(2):
        accepted_profiles, results = set(compress(profiles, keep_mask)), []
        for profile, passed_base in zip(profiles, base_mask, strict=True):
            references = [ref for ref in accepted_profiles if ref[0] == profile[0]]
            has_language_profile = (
                profile[0]
                and len(references) >= 10
                and sum(sum(ref[2]) for ref in references) >= 1000
            )
            references, word_hist_index, threshold_scale = (
                (references, 2, 1)
                if has_language_profile
                else (accepted_profiles, 3, 1.5)
            )
            char_result = score_histogram(
                profile[1], [ref[1] for ref in references], 250, 0.25 * threshold_scale
            )
            word_result = score_histogram(
                profile[word_hist_index],
                [ref[word_hist_index] for ref in references],
                50,
                0.18 * threshold_scale,
            )
            results.append(
                (
                    char_result[0],
                    word_result[0],
                    passed_base and char_result[1] and word_result[1],
                )
            )
        keep_mask = [is_kept for *_, is_kept in results]
    return results


@pytest.mark.parametrize("labels", [["xa", "xa", None, "xb"], [None]])
def test_distances_and_filtering_match_reference_with_and_without_labels(spark, labels):
    rng = random.Random(1)
    docs = [(generate_text(0, 200), labels[0] and "rare")]
    for seed in range(1, 120):
        # Corrupt a different fraction of the words in each text.
        corrupt, corruption_rate = (
            rng.choice([str.upper, "{}123".format, "<{}>".format, "{}sano".format]),
            rng.random() ** 4,
        )
        lang = rng.choice(labels)
        words = generate_text(
            seed, rng.randrange(5, 400), lang or rng.choice(["xa", "xb"])
        ).split()
        docs.append(
            (
                " ".join(
                    corrupt(word) if rng.random() < corruption_rate else word
                    for word in words
                ),
                lang,
            )
        )
    rows = by_id(
        judge_quality(
            create_df(
                spark,
                DOCUMENT_SCHEMA,
                [(doc_id, *doc) for doc_id, doc in enumerate(docs)],
            )
        )
    )
    actual = [
        (row["characters_distance"], row["words_distance"], row["kept"]) for row in rows
    ]
    assert actual == [
        pytest.approx(result) for result in reference_quality_results(docs)
    ]
    assert {row["reason"] for row in rows} >= {None, "odd_characters"}


def test_query_matches_reference_counts_and_agrees_with_quality_labels(
    spark, sample_folder
):
    rows = by_id(queries.document_quality(spark, sample_folder))
    assert_counts_match_reference(
        rows, [doc["text"] for doc in stored(sample_folder, "documents")]
    )
    quality_by_id = {
        label["doc_id"]: label["quality"] for label in stored(sample_folder, "labels")
    }
    confusion_matrix = Counter(
        (quality_by_id.get(row["doc_id"]), row["kept"])
        for row in rows
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
