"""Test that spaced seeds find exactly the same overlaps as a brute-force comparison of all window pairs."""

import random
import re

import pytest

from draughtline.llm import queries
from draughtline.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    mark_contaminated,
)
from tests.llm.support import by_id, documents, generate_text, stored
from tests.support import create_df

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        r"[^\W_]+", re.sub("[ぁ-ヿ一-鿿]", r" \g<0> ", (text or "").lower())
    )


def brute_force_overlaps(text, items):
    doc_words = split_words(text)
    for item_id, item_text in items:
        item_words, matched_positions = split_words(item_text), set()
        window_size = min(len(item_words), 13)
        for doc_start in range(
            len(doc_words) - window_size + 1
            if len(item_words) >= 4 or doc_words == item_words
            else 0
        ):
            for item_start in range(len(item_words) - window_size + 1):
                window_matches = [
                    doc_start + offset
                    for offset in range(window_size)
                    if doc_words[doc_start + offset] == item_words[item_start + offset]
                ]
                if len(window_matches) >= (11 if window_size == 13 else window_size):
                    matched_positions.update(window_matches)
        if matched_positions:
            yield dict(
                item_id=item_id,
                matched_words=len(matched_positions),
                first_word=min(matched_positions),
                last_word=max(matched_positions),
            )


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 64])
def test_overlaps_match_brute_force_even_with_saturated_filter(spark, max_filter_bytes):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, num_words))
        for item_id, num_words in enumerate((7, 8, 12, 13, 14, 30, 230))
    ]
    texts = [
        None,
        "",
        items[6][1],
        items[5][1].upper().replace(" ", ",\n"),
        *(text for _, text in items[:5]),
    ]
    # Add passages from the benchmark items with random word substitutions.
    for seed in range(100, 160):
        words, substitution_rate = rng.choice(items)[1].split(), rng.choice(
            [0, 0.1, 0.2, 0.35]
        )
        passage = words[rng.randrange(max(len(words) - 12, 1)) :][: rng.randint(10, 40)]
        mutated_passage = [
            "other" if rng.random() < substitution_rate else word for word in passage
        ]
        texts.append(
            " ".join(
                [
                    generate_text(seed, rng.randrange(15)),
                    *mutated_passage,
                    generate_text(seed + 99, rng.randrange(15)),
                ]
            )
        )
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, [*items, items[5], (20, None), (21, "")]
    )
    rows = by_id(
        mark_contaminated(
            documents(spark, texts), benchmark, max_filter_bytes=max_filter_bytes
        )
    )
    assert [row["overlaps"] for row in rows] == [
        list(brute_force_overlaps(text, items)) for text in texts
    ]
    assert [row["contaminated"] for row in rows] == [
        bool(row["overlaps"]) for row in rows
    ]
    assert 20 < sum(row["contaminated"] for row in rows) < len(rows) - 20


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 8])
def test_overlaps_match_brute_force_for_short_items_and_cjk_text(
    spark, max_filter_bytes
):
    # These questions are synthetic test data.
    question = "Who wrote the novel Pride and Prejudice?"
    chinese_question = "一辆火车以每小时80公里的速度从甲地开往乙地，三小时后到达，请问甲乙两地之间的距离是多少公里？"
    item_texts = [
        question,
        chinese_question,
        "日本の首都はどこ",
        "Yes",
        *(generate_text(num_words, num_words) for num_words in range(2, 9)),
    ]
    items = list(enumerate(item_texts))
    texts = [
        *item_texts,
        f"题目：{chinese_question}答案见下。",
        chinese_question.replace("火", "汽").replace("三", "四"),
        "日本の首都は東京",
    ]
    texts += [
        f"{generate_text(50, 3)}, {text.upper()} - {generate_text(51, 20)}"
        for text in item_texts
    ]
    texts += [
        question.replace("novel", "book"),
        question.rpartition(" ")[0],
        "Prejudice?",
        "yes!",
        "yes yes",
    ]
    benchmark = create_df(spark, BENCHMARK_SCHEMA, items)
    rows = by_id(
        mark_contaminated(
            documents(spark, texts), benchmark, max_filter_bytes=max_filter_bytes
        )
    )
    assert [row["overlaps"] for row in rows] == [
        list(brute_force_overlaps(text, items)) for text in texts
    ]
    assert [row["contaminated"] for row in rows[: len(item_texts) + 3]] == [True] * (
        len(item_texts) + 2
    ) + [False]
    assert [row["contaminated"] for row in rows[-5:]] == [
        False,
        False,
        False,
        True,
        False,
    ]


def test_min_quoted_words_allows_single_word_matches(spark):
    docs = documents(spark, ["oh yes, indeed", "eyes"])
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, "Yes")])
    clean_docs = drop_contaminated(docs, benchmark, OverlapRule(min_quoted_words=1))
    assert [row["text"] for row in by_id(clean_docs)] == ["eyes"]


@pytest.mark.usefixtures("as_if_huge")
def test_drops_only_contaminated_documents(spark):
    item_text = generate_text(1, 16)
    first_half = " ".join(item_text.split()[:8])
    second_half = " ".join(item_text.split()[8:])
    docs = documents(
        spark,
        [
            first_half,
            second_half,
            f"{generate_text(2, 5000)} {item_text}",
            item_text,
            item_text,
            None,
        ],
    )
    clean_docs = drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(None, item_text)])
    )
    assert clean_docs.columns == docs.columns
    assert [row["doc_id"] for row in by_id(clean_docs)] == [0, 1, 5]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("1111111",))
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(max_substitutions=3)


def test_query_finds_quoted_items_without_false_positives(spark, sample_folder):
    words_by_item = {
        item["item_id"]: split_words(item["text"])
        for item in stored(sample_folder, "benchmark")
    }
    rows = by_id(queries.benchmark_overlaps(spark, sample_folder))
    assert any(row["contaminated"] for row in rows)
    for row, doc in zip(rows, stored(sample_folder, "documents"), strict=True):
        text = f" {' '.join(split_words(doc['text']))} "
        assert {
            item_id
            for item_id, words in words_by_item.items()
            if f" {' '.join(words)} " in text
        } <= set(row["item_ids"])
        matched_items = [
            (item_id, " ".join(words_by_item[item_id])) for item_id in row["item_ids"]
        ]
        overlaps = list(brute_force_overlaps(text, matched_items))
        assert [overlap["item_id"] for overlap in overlaps] == row["item_ids"]
        assert (
            sum(overlap["matched_words"] for overlap in overlaps)
            == row["matched_words"]
        )
