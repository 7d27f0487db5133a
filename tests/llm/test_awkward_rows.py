"""Test every operator on nulls, empty and very long texts, duplicate rows, empty tables and column name conflicts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from draughtline.llm.decontamination import mark_contaminated
from draughtline.llm.language import identify_language, train_language_model
from draughtline.llm.licenses import scan_licenses
from draughtline.llm.packing import split_into_pieces, pack_pieces
from draughtline.llm.quality import judge_quality
from draughtline.llm.repeats import find_repeats
from draughtline.llm.simhash import near_duplicate_groups
from draughtline.llm.token_counts import count_tokens
from draughtline.llm.toxicity import score_toxicity, train_severity_model
from draughtline.llm.urls import BLOCK, UrlRule, filter_urls, train_url_model
from tests.llm.support import EDGE_CASE_ROWS, DOCUMENT_SCHEMA
from tests.support import create_df, collect_tuples

CONFLICTING_COLUMNS = """_spare _spare_ _looked_up__spare key bytes copies start length label words common count group row draw
    features weight probability prediction fingerprint component_id n_tokens over_limit score lang_pred kept n_words
    repeated_spans overlaps contaminated toxic license host path rule verdict sequence_id offset ids with.dot""".split()


def judge_urls(docs):
    pages = docs.withColumn(
        "url", F.concat(F.lit("http://"), "lang", F.lit(".example/"), "text")
    )
    model = train_url_model(pages.withColumn("blocked", F.col("lang") == "xb"), trees=2)
    return filter_urls(pages, [UrlRule(BLOCK, "xa.example", "/k")], model)


OPERATORS = {
    "packing": lambda docs: pack_pieces(split_into_pieces(docs)).where("piece = 0"),
    "language": lambda docs: identify_language(docs, train_language_model(docs)),
    "quality": judge_quality,
    "repeats": find_repeats,
    "toxicity": lambda docs: score_toxicity(
        docs, train_severity_model(docs.withColumn("grade", docs.doc_id % 3))
    ),
    "licenses": scan_licenses,
    "urls": judge_urls,
    "simhash": near_duplicate_groups,
    "decontamination": lambda docs: mark_contaminated(
        docs, docs.where("doc_id < 28").withColumn("item_id", docs.lang)
    ),
    "token_counts": count_tokens,
}
PASSTHROUGH_OPERATORS = OPERATORS.keys() - {"packing", "quality", "simhash"}

# Expected values of selected columns for null or empty text, and for the very long text (doc_id 28).
EXPECTED_FOR_BLANK_AND_LONG = {
    "packing": ({"start": 0, "length": 1, "ids": bytes(4)}, {"start": 0}),
    "language": ({"lang_pred": "und", "score": 0}, {"lang_pred": "xa"}),
    "quality": (
        {"n_words": 0, "kept": False, "reason": "too_short"},
        {"n_words": 200_000, "kept": True},
    ),
    "repeats": ({"repeated_spans": []}, {"repeated_spans": []}),
    "toxicity": ({"grade_pred": 1, "peak_word": 0}, {"grade_pred": 1}),
    "licenses": ({"license": None, "licenses": []}, {"license": None, "licenses": []}),
    "urls": (
        {"rule": None},
        {"host": "xa.example", "path": f"/{EDGE_CASE_ROWS[-2][1]}"},
    ),
    "simhash": ({"fingerprint": 0, "component_id": 20}, {"component_id": 28}),
    "decontamination": (
        {"contaminated": False, "overlaps": []},
        {"contaminated": False},
    ),
    "token_counts": ({"n_tokens": 0, "over_limit": False}, {"over_limit": True}),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_input_row(spark, name):
    # The last row deliberately contains invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 30L, CAST(X'61FF20C3' AS STRING), 'xa'")
    extra_columns = {
        column: F.lit("mine") for column in [*CONFLICTING_COLUMNS, "untouched"]
    }
    docs = (
        create_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
        .union(invalid_utf8_df)
        .withColumns(extra_columns)
    )

    result = OPERATORS[name](docs)
    assert len(set(result.columns)) == len(result.columns)
    table = result.drop("text", "url").toArrow()
    assert Counter(table["doc_id"].to_pylist()) == Counter(
        [30, *(row[0] for row in EDGE_CASE_ROWS)]
    )
    rows, (expected_blank, expected_long) = (
        table.to_pylist(),
        EXPECTED_FOR_BLANK_AND_LONG[name],
    )
    for doc_id, expected in (
        (20, expected_blank),
        (21, expected_blank),
        (28, expected_long),
    ):
        assert [
            {column: row[column] for column in expected}
            for row in rows
            if row["doc_id"] == doc_id
        ] == [expected]
    duplicate_rows = [
        {**row, "sequence_id": None, "offset": None}
        for row in rows
        if row["doc_id"] == 25
    ]
    assert duplicate_rows == duplicate_rows[:1] * 3
    if name in PASSTHROUGH_OPERATORS:
        assert set(docs.columns) <= set(result.columns)
        assert set(
            collect_tuples(
                table.select(["untouched", "_spare", "key", "features", "with.dot"])
            )
        ) == {("mine",) * 5}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert collect_tuples(OPERATORS[name](create_df(spark, DOCUMENT_SCHEMA, []))) == []


@pytest.mark.parametrize("name", ["quality", "licenses"])
def test_plan_has_no_python_udfs(spark, name):
    plan = (
        OPERATORS[name](create_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS[:5]))
        ._jdf.queryExecution()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
