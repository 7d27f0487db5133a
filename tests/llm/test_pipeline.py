"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from draughtline.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, DOCUMENT_SCHEMA, generate_text
from tests.support import create_df, collect_tuples

ITEM = generate_text(100, 30)
PASSAGE = generate_text(101, 90)
ORIGINAL = generate_text(102, 3000)
TEXT_UNDER_400_BYTES = generate_text(106, 51)
INJECTED_ROWS = [
    (40, ORIGINAL, "xa"),
    (41, ORIGINAL + " end", "xa"),
    (42, f"{generate_text(103, 50)}.{PASSAGE}", "xa"),
    (43, f"{PASSAGE}!{generate_text(104, 50)}", "xa"),
    (44, f"{generate_text(105, 50)} {ITEM}", "xa"),
    (45, f"{generate_text(107, 50)}.{TEXT_UNDER_400_BYTES}", "xa"),
    (46, f"{TEXT_UNDER_400_BYTES}!{generate_text(108, 50)}", "xa"),
]
UNKNOWN_SCRIPT_ROW = (47, "这是一篇用完全不同的文字写成的文章。", None)


def write_corpus(spark, corpus_dir, rows):
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        **{name: F.lit("mine") for name in ("score", "key", "_spare")},
    }
    create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_columns).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input documents followed by each stage's output, as Arrow tables."""
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*EDGE_CASE_ROWS, *INJECTED_ROWS, UNKNOWN_SCRIPT_ROW],
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    tables = [docs.toArrow()]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        tables.append(docs.toArrow())
    return tables


def test_all_stages_except_last_preserve_schema(results):
    assert all(table.schema == results[0].schema for table in results[1:-1])
    assert set(collect_tuples(results[-2].select(["score", "key", "_spare"]))) == {
        ("mine",) * 3
    }


def test_each_stage_drops_expected_documents(results):
    id_counts = [Counter(table["doc_id"].to_pylist()) for table in results[:-1]]
    assert [
        before - after for before, after in zip(id_counts, id_counts[1:], strict=False)
    ] == [
        Counter([20, 21, 22, 47, None, -(2**63)]),
        Counter([25, 25, 41]),
        Counter([29]),
        Counter([44]),
    ]


def test_removes_duplicate_passages_and_leaves_other_texts_unchanged(results):
    changed_rows = set(
        collect_tuples(results[3].select(["doc_id", "text", "n_chars"]))
    ) - set(collect_tuples(results[2].select(["doc_id", "text", "n_chars"])))
    expected_texts = {
        42: f"{generate_text(103, 50)}.",
        43: f"!{generate_text(104, 50)}",
        45: f"{generate_text(107, 50)}.",
        46: f"!{generate_text(108, 50)}",
    }
    assert changed_rows == {
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    }


def test_packed_tokens_match_cleaned_texts(results, library):
    actual, expected = Counter(), Counter()
    for doc_id, ids in collect_tuples(results[-1].select(["doc_id", "ids"])):
        actual.update((doc_id, token) for token in np.frombuffer(ids, "<u4").tolist())
    for doc_id, text in collect_tuples(results[-2].select(["doc_id", "text"])):
        expected.update((doc_id, token) for token in [*library.encode(text).ids, 0])
    assert actual == expected


def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed_df.columns)
    assert packed_df.count() == 0


def test_keep_first_preserves_first_occurrence_of_duplicate_passage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2:3])
    deduplicated_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, INJECTED_ROWS[-2:]), keep_first=True
    )
    assert dict(collect_tuples(deduplicated_df.select("doc_id", "text"))) == {
        45: INJECTED_ROWS[-2][1],
        46: f"!{generate_text(108, 50)}",
    }


def test_resumes_from_failed_stage_only_with_same_input_and_options(
    spark, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(spark, tmp_path / "corpus", INJECTED_ROWS)
    checkpoint_dir = str(tmp_path / "stages")
    calls = []

    def drop_document(doc_id, _spark, docs, _corpus_dir):
        calls.append(doc_id)
        if calls == [40, 41]:
            raise OSError("stopped")
        return docs.where(docs.doc_id != doc_id)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"drop_{n}", partial(drop_document, n)) for n in (40, 41, 42)],
    )
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.run(spark, corpus_dir, checkpoint_dir)
    assert sorted(
        collect_tuples(
            corpus_pipeline.run(spark, corpus_dir, checkpoint_dir).select("doc_id")
        )
    ) == [(43,), (44,), (45,), (46,)]
    assert calls == [40, 41, 41, 42]
    with pytest.raises(ValueError, match="keep_first=False"):
        corpus_pipeline.run(spark, corpus_dir, checkpoint_dir, keep_first=True)

    create_df(spark, "item_id long, text string", [(2, ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run(spark, corpus_dir, checkpoint_dir)
