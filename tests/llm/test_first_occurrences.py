"""Test that ``keep_first`` deduplication matches a sequential scan that removes previously seen substrings."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from draughtline.llm.repeats import find_repeats, remove_repeats
from draughtline.llm.suffix_array import longest_previous_factors
from tests.llm.support import generate_text
from tests.support import create_df, collect_tuples

TEXT_SCHEMA = "doc_id long, text string"


def brute_force_spans(rows, min_bytes, min_words):
    def sort_key(row):
        return row[0] is None, row[0], hashlib.sha256((row[1] or "").encode()).digest()

    corpus, spans = b"", {}
    for row in sorted(set(rows), key=sort_key):
        # The 0xFF separator never occurs in UTF-8, so matches cannot span documents.
        text_bytes = (row[1] or "").encode()
        doc_offset = len(corpus)
        corpus, duplicate_mask, stop = (
            corpus + text_bytes + b"\xff",
            bytearray(len(text_bytes)),
            0,
        )
        for start in range(len(text_bytes)):
            stop = max(stop, start)
            while (
                stop < len(text_bytes)
                and corpus.find(text_bytes[start : stop + 1]) < doc_offset + start
            ):
                stop += 1
            if stop - start >= min_bytes or (
                min_words and len(text_bytes[start:stop].split()) >= min_words
            ):
                duplicate_mask[start:stop] = b"x" * (stop - start)
        spans[row] = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
    return spans


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=70))
def test_longest_previous_factors_match_brute_force(text):
    def common_prefix_length(left_start, right_start):
        return len(os.path.commonprefix([text[left_start:], text[right_start:]]))

    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    factors = longest_previous_factors(
        np.array(suffix_array),
        np.array([*map(common_prefix_length, suffix_array, suffix_array[1:]), 0]),
    )
    assert factors.tolist() == [
        max(
            (
                common_prefix_length(start, earlier_start)
                for earlier_start in range(start)
            ),
            default=0,
        )
        for start in suffix_array
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("min_bytes", "min_words", "shard_bytes"), [(24, None, 1 << 20), (32, 6, 600)]
)
def test_spans_match_brute_force_even_when_anchor_overflows_shard(
    spark, min_bytes, min_words, shard_bytes
):
    rng = random.Random(min_bytes)
    shared_passage = generate_text(1, 40, "xb")

    def generate_document():
        start = rng.randrange(100)
        parts = [
            shared_passage[start : start + rng.randrange(200)],
            generate_text(rng.randrange(60), 8),
            "ab " * rng.randrange(30),
        ]
        return " ".join(rng.sample([*parts, "".join(rng.choices("ab ", k=40))], 3))

    rows = [
        (
            rng.choice([None, -(2**63), 2**63 - 1, *range(-40, 300, 7)]),
            generate_document(),
        )
        for _ in range(120)
    ]
    rows += [
        *rows[:5],
        *((1000 + i, rows[9][1]) for i in range(30)),
        (3, None),
        (4, ""),
        (5, "z" * 3000),
    ]
    result = find_repeats(
        create_df(spark, TEXT_SCHEMA, rows),
        min_bytes,
        shard_bytes,
        min_words=min_words,
        keep_first=True,
    )
    expected_spans = brute_force_spans(rows, min_bytes, min_words)
    assert sorted(collect_tuples(result), key=repr) == sorted(
        ((*row, expected_spans[row]) for row in rows), key=repr
    )


def test_keeps_first_occurrence_and_preserves_other_columns(spark):
    passage = generate_text(1, 100)
    rows = [
        (7, f"A{passage}B"),
        (None, f"C{passage}D"),
        (-2, f"E{passage}F{passage}G"),
        (9, passage),
        (10, None),
    ]
    docs = create_df(spark, TEXT_SCHEMA, rows).withColumns(
        {name: F.lit("mine") for name in ("key", "place")}
    )
    expected_rows = {(7, "AB"), (None, "CD"), (-2, f"E{passage}FG"), (10, None)}
    assert set(collect_tuples(remove_repeats(docs, keep_first=True))) == {
        (*row, "mine", "mine") for row in expected_rows
    }
    assert (
        collect_tuples(
            remove_repeats(create_df(spark, TEXT_SCHEMA, []), keep_first=True)
        )
        == []
    )
