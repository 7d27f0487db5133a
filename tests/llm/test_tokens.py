"""Test token ids and counts against the tokenizers library."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from draughtline.llm import queries
from draughtline.llm.bpe import load_encoder
from draughtline.llm.token_counts import count_tokens
from tests.llm.support import by_id, documents, stored

FRAGMENTS = [
    *"ab  \n\t'stdm1é!\0中😀\xa0\u2003\x1c\x85",
    "re",
    "ll",
    "the",
    "<|endoftext|>",
    "<|",
]
FRAGMENTS += ["a" * 60, " " * 50]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
        "".join
    ),
    min_size=1,
)


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_ids_and_counts_match_reference_tokenizer(library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = load_encoder().encode(pa.array(texts))
    assert [
        ids[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ] == expected
    assert load_encoder().count(pa.array(texts)).tolist() == list(map(len, expected))


def test_whole_token_lookup_excludes_tokens_unreachable_by_merges(tmp_path):
    vocab = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))

    encoder = load_encoder(path)
    assert {b"ab", b"bc"} <= set(encoder.whole_tokens.to_pylist())
    assert b"abc" not in encoder.whole_tokens.to_pylist()
    assert (
        encoder.count(pa.array(["abc", "ab"])).tolist()
        == [len(tokenizer.encode("abc")), 1]
        == [2, 1]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_over_limit_is_false_at_exact_limit(spark):
    rows = by_id(
        count_tokens(
            documents(spark, [None, "", "a b", "a b c", "<|endoftext|>"]), limit=2
        )
    )
    assert [row["n_tokens"] for row in rows] == [0, 0, 2, 3, 1]
    assert [row["over_limit"] for row in rows] == [False, False, False, True, False]


def test_query_counts_tokens_for_every_document(spark, sample_folder, library):
    docs = stored(sample_folder, "documents")
    counts = [
        len(library.encode(doc["text"], add_special_tokens=False)) for doc in docs
    ]
    assert by_id(queries.token_counts(spark, sample_folder)) == [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(doc["text"].encode()),
            "n_tokens": count,
            "over_limit": count > 1024,
        }
        for doc, count in zip(docs, counts, strict=True)
    ]
