"""Tests for input data quality checks, using synthetic ships with hand-computed expected results."""

from decimal import Decimal

import pytest

from draughtline.quality import queries
from tests.small_world import (
    BERTH,
    FAR,
    HOME,
    LEVEL,
    NEAR_HOME,
    call,
    make_report,
    write_fixture_tables,
)
from tests.support import day, collect_tuples

FLEET = [
    {"vessel": name, "imo": imo}
    for imo, name in enumerate(["ALDER", "BIRCH", "CEDAR"], start=1)
]


def make_call_row(vessel, poi, arrival_day, days=1):
    return {"vessel": vessel, **call(poi, arrival_day, LEVEL, days)}


def load(imo, at=100, **overrides):
    return {"imo": imo, **make_report("LOAD", at), **overrides}


@pytest.fixture
def world(tmp_path):
    return lambda **tables: write_fixture_tables(tmp_path, vessels=FLEET, **tables)


def test_validation_counts_failed_and_checked_rows(spark, world):
    folder = world(
        port_calls=[
            *[make_call_row("ALDER", HOME, 1)] * 3,
            *[make_call_row("GHOST", 99, 2)] * 2,
            make_call_row("BIRCH", 99, 3, days=-1),
        ],
        agent_reports=[load(1), load(2), load(2, grade="wheat"), load(77)],
        vessel_tonnage=[{"imo": 1, "dwt": Decimal(50_000)}],
    )
    counts = {
        name: (failed, checked)
        for name, checked, failed in collect_tuples(
            queries.validate_inputs(spark, folder)
        )
    }
    assert counts == {
        "call_unknown_vessel": (2, 6),
        "call_unknown_place": (3, 6),
        "call_negative_stay": (1, 6),
        "call_repeated_key": (3, 6),
        "report_unknown_ship": (1, 4),
        "report_no_tonnage": (3, 4),
        "report_unknown_grade": (1, 4),
        "alias_repeated_name": (0, 2),
        "alias_unreachable": (0, 2),
        "place_no_region": (0, 8),
    }


def test_duplicate_in_later_file_counts_as_restated(spark, world):
    first, second = (
        {"source_file": name, "archive_time": day(at)}
        for name, at in (("first", 102), ("second", 110))
    )
    folder = world(
        agent_reports=[
            load(1, **first),
            load(1, **first),
            load(1, **second),
            load(None, 106, **second),
        ]
    )
    columns = (
        "source_file",
        "row_count",
        "repeated",
        "restated",
        "unlinked",
        "median_lag_days",
        "max_lag_days",
    )
    assert sorted(
        collect_tuples(queries.source_file_quality(spark, folder).select(*columns))
    ) == [
        ("first", 2, 1, 0, 0, 2, 2),
        ("second", 2, 0, 1, 1, 7, 10),
    ]


def test_overlap_excludes_stays_sharing_only_an_endpoint(spark, world):
    overlapping_calls = [
        make_call_row("ALDER", HOME, 1, 5),
        make_call_row("ALDER", BERTH, 2, 2),
        make_call_row("ALDER", FAR, 3),
        make_call_row("ALDER", FAR, 20),
    ]
    adjacent_calls = [
        make_call_row("BIRCH", HOME, 1),
        make_call_row("BIRCH", HOME, 1),
        make_call_row("BIRCH", BERTH, 2),
    ]
    overlaps_df = queries.overlapping_calls(
        spark, world(port_calls=overlapping_calls + adjacent_calls)
    )
    assert collect_tuples(
        overlaps_df.select("imo", "stays", "overlapping", "peak", "peak_at")
    ) == [(1, 4, 3, 3, day(3))]


def test_unlinked_report_matches_nearest_call_in_same_country_within_three_days(
    spark, world
):
    calls = [
        make_call_row("ALDER", HOME, 98),
        make_call_row("ALDER", NEAR_HOME, 100.5),
        make_call_row("ALDER", FAR, 100.25),
    ]
    calls += [make_call_row("BIRCH", HOME, 100), make_call_row("CEDAR", HOME, 103.5)]
    linked_df = queries.link_reports_to_calls(
        spark, world(port_calls=calls, agent_reports=[load(1), load(2), load(3)])
    )
    assert collect_tuples(linked_df.orderBy("call_poi").drop("rec_id")) == [
        (None, None, None),
        (NEAR_HOME, day(100.5), 12),
    ]


def test_imo_recovery_prefers_name_over_vessel_id(spark, world):
    known_reports = [
        load(2, vessel_id=7),
        load(2, 110, vessel_id=7),
        load(3, vessel_id=7),
    ]
    unknown_reports = [
        load(None, vessel=" m/v Alder", vessel_id=7),
        load(88, vessel_id=7),
        load(99, vessel="GHOST"),
    ]
    recovered_df = queries.recover_missing_imo(
        spark, world(agent_reports=known_reports + unknown_reports)
    )
    assert collect_tuples(recovered_df.orderBy("reported_imo").drop("rec_id")) == [
        (None, 1, "NAME"),
        (88, 2, "VESSEL_ID"),
        (99, None, None),
    ]


def test_identity_groups_link_names_and_ids_transitively_and_ignore_blank_names(
    spark, world
):
    linked_reports = [
        load(1, vessel="Alder "),
        load(2, vessel="ALDER", vessel_id=7),
        *[load(3, vessel_id=7)] * 2,
    ]
    folder = world(
        agent_reports=[*linked_reports, load(4, vessel=" "), load(5, vessel="")]
    )
    groups_df = queries.vessel_identity_groups(spark, folder).select(
        "imo", "group_id", "group_size", "main_imo"
    )
    assert sorted(collect_tuples(groups_df)) == [
        (1, 1, 3, 3),
        (2, 1, 3, 3),
        (3, 1, 3, 3),
        (4, 4, 1, 4),
        (5, 5, 1, 5),
    ]
