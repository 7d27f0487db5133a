"""Test that token files round-trip the exact ids produced by the tokenizers library, in document order."""

import os
import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from draughtline.llm import pfor, queries, tokenizing
from draughtline.llm.bpe import DEFAULT_TOKENIZER
from draughtline.llm.token_files import (
    Manifest,
    read_documents,
    read_sequences,
    read_token_range,
    write_token_files,
)
from draughtline.llm.tokenizing import TextEncoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    DOCUMENT_SCHEMA,
    by_id,
    documents,
    generate_text,
    stored,
)
from tests.support import create_df, collect_tuples

TEXT_FRAGMENTS = [
    *"aZ9 \t\n\r\v\f\x1c\x85\xa0\u2003\u0301ΣİßÅ한😀.'\0",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "e\u0301",
]


@pytest.fixture(scope="module")
def word_library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)
    )


@pytest.fixture(scope="module")
def encoder():
    word_encoder = TextEncoder.load(queries.WORD_TOKENIZER, by_words=True)
    assert word_encoder.merges
    return word_encoder


def reference_decode_block(data):
    """Decode one PFOR block per the format spec and return its values, bit width and exception count."""
    minimum, bit_width, n_exceptions, exception_size = struct.unpack_from("<IBBB", data)
    low_bits = int.from_bytes(data[7 : 7 + 32 * bit_width], "little")
    exception_data = data[7 + 32 * bit_width :]
    values = [
        minimum + (low_bits >> i * bit_width & (1 << bit_width) - 1) for i in range(256)
    ]
    for index, position in enumerate(exception_data[:n_exceptions]):
        values[position] += (
            int.from_bytes(
                exception_data[n_exceptions + index * exception_size :][
                    :exception_size
                ],
                "little",
            )
            << bit_width
        )
    assert len(exception_data) == n_exceptions * (1 + exception_size)
    return values, bit_width, n_exceptions


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(0, 900),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0, 32),
)
def test_pfor_round_trips_arbitrary_ranges(seed, size, percentile, bits):
    rng = np.random.default_rng(seed)
    values = rng.integers(
        2 ** rng.choice([bits, bits, bits // 2, 32 * (seed % 2)], size)
    ).astype(np.uint32)
    data, offsets = pfor.encode(values, percentile)
    start, stop = sorted(rng.integers(size + 1, size=2))
    assert pfor.decode(data, offsets, 0, size).tolist() == values.tolist()
    assert (
        pfor.decode(data, offsets, start, stop).tolist() == values[start:stop].tolist()
    )
    blocks = [
        reference_decode_block(bytes(block))[0]
        for block in np.split(data, offsets[1:])[:-1]
    ]
    assert sum(blocks, [])[:size] == values.tolist()


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = np.arange(256) % 8 + 5000
    values[[3, 200]] = 70_000, 2**32 - 1
    data, _ = pfor.encode(values, 90)
    assert reference_decode_block(bytes(data)) == (values.tolist(), 3, 2)
    assert len(data) == 7 + 96 + 2 * 5
    assert reference_decode_block(bytes(pfor.encode(values, 100)[0]))[1:] == (32, 0)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, word_library, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_BYTES", 5000)
        ids, offsets = encoder.encode(pa.array(["before", *texts])[1:])
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        word_library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding(
    spark, library, tmp_path
):
    with pytest.raises(ValueError, match="doesn't drop white space"):
        TextEncoder.load(DEFAULT_TOKENIZER, by_words=True)
    texts = ["two  spaces\n", "", generate_text(1, 300)]
    write_token_files(
        documents(spark, texts),
        f"{tmp_path}/ids",
        TextEncoder.load(DEFAULT_TOKENIZER),
        end_id=2**32 - 1,
    )
    actual = [
        np.frombuffer(row["ids"], "<u4").tolist()
        for row in by_id(read_documents(spark, f"{tmp_path}/ids"))
    ]
    assert actual == [[*library.encode(text).ids, 2**32 - 1] for text in texts]


def test_edge_case_rows_round_trip_in_order_and_range_reads_prune_files(
    spark, word_library, tmp_path
):
    # The last row deliberately contains invalid UTF-8.
    docs_df = create_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS).union(
        spark.sql("SELECT 30L, CAST(X'61FF' AS STRING), 'xa'")
    )
    docs_df = docs_df.repartition(3).withColumns(
        {name: F.lit("mine") for name in ("source", "start", "ids", "with.dot")}
    )
    output_dir = f"{tmp_path}/ids"
    fresh_encoder = TextEncoder.load(queries.WORD_TOKENIZER, by_words=True)
    write_token_files(docs_df, output_dir, fresh_encoder, end_id=2, file_tokens=1000)

    def reference_encode(text):
        return np.array(
            [*word_library.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        ).tobytes()

    doc_ids, starts, sizes, ids = zip(
        *collect_tuples(read_documents(spark, output_dir).toArrow().sort_by("start")),
        strict=True,
    )
    expected = [
        (doc_id, reference_encode(text))
        for doc_id, text, _ in [*EDGE_CASE_ROWS, (30, "a�", None)]
    ]
    assert Counter(zip(doc_ids, ids, strict=True)) == Counter(expected)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == [0, *accumulate(sizes[:-1])]
    assert [4 * size for size in sizes] == [*map(len, ids)]

    # Corrupt the first file. It precedes the requested range, so the range read should skip it.
    [first_file] = (tmp_path / "ids" / "start=0").glob("*/part-*")
    first_file.write_bytes(first_file.read_bytes()[:-9] + b"damaged!\n")
    first_file.with_name(f".{first_file.name}.crc").unlink()
    range_rows = sorted(collect_tuples(read_token_range(spark, output_dir, 2500, 5001)))
    assert (range_rows[0][0], b"".join(part for _, part in range_rows)) == (
        2500,
        b"".join(ids)[4 * 2500 : 4 * 5001],
    )
    with pytest.raises(PySparkException, match="starts at 0 is damaged"):
        read_documents(spark, output_dir).collect()


def test_read_sequences_chunks_corpus_across_file_boundaries(
    spark, word_library, tmp_path
):
    texts = [
        generate_text(1, 40),
        None,
        "",
        generate_text(2, 700),
        *[generate_text(3, 9)] * 5,
        generate_text(4, 55),
    ]
    output_dir = f"{tmp_path}/ids"
    text_encoder = TextEncoder.load(queries.WORD_TOKENIZER)
    write_token_files(
        documents(spark, texts), output_dir, text_encoder, end_id=2, file_tokens=30
    )
    encoded = [
        [*word_library.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    corpus = np.concatenate(encoded).astype("<u4")
    doc_offsets = [0, *accumulate(map(len, encoded[:-1]))]
    for length in (1, 7, 128, len(corpus), 10**7):
        expected = [
            (
                i,
                corpus[start:][:length].tobytes(),
                [
                    offset - start
                    for offset in doc_offsets
                    if start <= offset < start + length
                ],
            )
            for i, start in enumerate(range(0, len(corpus), length))
        ]
        assert (
            sorted(collect_tuples(read_sequences(spark, output_dir, length)))
            == expected
        )
    with pytest.raises(ValueError, match="at least one id"):
        read_sequences(spark, output_dir, 0)


def test_rejects_missing_files_duplicate_files_and_incomplete_writes(spark, tmp_path):
    output_dir = f"{tmp_path}/ids"
    text_encoder = TextEncoder.load(queries.WORD_TOKENIZER)
    write_token_files(
        documents(spark, [""] * 4), output_dir, text_encoder, end_id=2, file_tokens=1
    )
    assert Manifest.of(spark, output_dir) == Manifest(n_tokens=4, end_id=2)
    first, second, _, last = sorted((tmp_path / "ids").glob("*/*/part-*"))

    # Faults accumulate, so inject each one at a lower offset than the previous ones.
    faults = {
        3: last.unlink,
        1: lambda: second.with_name("copy").write_bytes(second.read_bytes()),
        0: first.unlink,
    }
    for offset, inject_fault in faults.items():
        inject_fault()
        with pytest.raises(
            ValueError, match=f"missing or doubled from place {offset} on"
        ):
            read_documents(spark, output_dir)
    assert collect_tuples(read_token_range(spark, output_dir, 2, 3)) == [
        (2, struct.pack("<I", 2))
    ]
    assert collect_tuples(read_token_range(spark, output_dir, 4, 9)) == []
    (tmp_path / "ids" / "_manifest.json").unlink()
    with pytest.raises(ValueError, match="written to the end"):
        read_token_range(spark, output_dir, 2, 3)


def test_empty_input_reads_back_empty(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        f"{tmp_path}/ids",
        TextEncoder.load(queries.WORD_TOKENIZER),
        end_id=2,
    )
    assert collect_tuples(read_documents(spark, f"{tmp_path}/ids")) == []
    assert collect_tuples(read_token_range(spark, f"{tmp_path}/ids", 0, 9)) == []
    assert collect_tuples(read_sequences(spark, f"{tmp_path}/ids", 9)) == []


def test_query_matches_reference_tokenizer(spark, sample_folder, word_library):
    expected, start = [], 0
    for doc in stored(sample_folder, "documents"):
        ids = np.array(
            [*word_library.encode(doc["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append(
            {
                "doc_id": doc["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids)
    assert by_id(queries.stored_tokens(spark, sample_folder)) == expected
