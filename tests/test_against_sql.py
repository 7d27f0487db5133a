"""Check that every query with a reference SQL implementation returns the same result as that SQL."""

import pytest

from draughtline.cli import all_queries
from draughtline.plain_sql import statements
from draughtline.voyages.links import (
    INTERMEDIATE_NOTE,
    MANUAL_NOTE,
    OPEN_NOTE,
    REVISED_SUFFIX,
)
from draughtline.voyages.rules import DISCHARGE_RULES, LOADING_RULES
from tests.support import assert_same_rows, stated

QUERIES = {name: query for name, query in all_queries().items() if name in statements()}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_tables(spark, sample_folder, name):
    assert_same_rows(QUERIES[name](spark, sample_folder), stated(sample_folder, name))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not name.startswith("stream_")]
)
def test_query_matches_sql_on_edge_case_tables(spark, odd_folder, name):
    expected = stated(odd_folder, name)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, odd_folder), expected)


def test_edge_case_tables_cover_every_rule(odd_folder):
    notes = set(stated(odd_folder, "build_voyages")["note"].to_pylist())
    rule_notes = {rule.note for rule in DISCHARGE_RULES + LOADING_RULES}
    assert (
        rule_notes
        | {
            MANUAL_NOTE,
            INTERMEDIATE_NOTE,
            OPEN_NOTE,
            INTERMEDIATE_NOTE + REVISED_SUFFIX,
        }
        <= notes
    )
