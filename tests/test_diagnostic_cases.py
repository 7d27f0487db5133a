"""Hand-computed tests for the queries that diagnose gaps in a run. Each case uses one fictional vessel."""

from datetime import date
from decimal import Decimal

import pytest

from draughtline import VoyageRun
from draughtline.diagnostics import queries
from tests.small_world import (
    BERTH,
    DROP,
    FAR,
    HOME,
    NEXT_BERTH,
    NO_GRAIN,
    RISE,
    call,
    make_report,
    write_fixture_tables,
)
from tests.support import day, collect_tuples

LOADING = call(HOME, 99, RISE)
LOADED = {**make_report("LOAD"), "date_arrive": day(99)}
# Vessel name -> (port calls, agent reports).
SHIPS = {
    "AS DECLARED": ([LOADING, call(BERTH, 120, DROP)], [LOADED]),
    "DIVERTED": ([LOADING, call(FAR, 120, DROP)], [LOADED]),
    "OVERRIDDEN NEARBY": ([LOADING, call(BERTH, 120, DROP)], [LOADED]),
    "OVERRIDDEN BACKWARDS": ([], [LOADED]),
    "UNREPORTED": ([LOADING, call(FAR, 125, DROP)], []),
    "UNTRACKED": ([], [LOADED]),
    "NO NUMBER": ([], [{**LOADED, "imo": None}]),
    "NO DEPARTURE": ([], [{**LOADED, "date_depart": None}]),
    "VANISHED": ([LOADING], [LOADED]),
    "UNLISTED BERTH": (
        [call(NO_GRAIN, 120, DROP)],
        [
            LOADED,
            {**make_report("DISCHARGE", 125), "poi": NO_GRAIN, "lo_country_code": "AA"},
        ],
    ),
}
IMO = {name: imo for imo, name in enumerate(SHIPS)}
UNKNOWN_IMO = 99


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def make_override(imo, poi, arrival):
        return {
            "imo": imo,
            "operation_date": day(100).date(),
            "port": " HOME",
            "poi": poi,
            "date_arrive": day(arrival),
        }

    return write_fixture_tables(
        tmp_path_factory.mktemp("diagnostics"),
        port_calls=[
            {"vessel": name, **row}
            for name, (calls, _) in SHIPS.items()
            for row in calls
        ],
        agent_reports=[
            {"vessel": name, "imo": IMO[name], **row}
            for name, (_, rows) in SHIPS.items()
            for row in rows
        ],
        voyage_overrides=[
            make_override(IMO["OVERRIDDEN NEARBY"], NEXT_BERTH, 121),
            make_override(IMO["OVERRIDDEN BACKWARDS"], BERTH, 90),
            *[make_override(UNKNOWN_IMO, BERTH, 120)] * 2,
        ],
        vessels=[{"vessel": name, "imo": imo} for name, imo in IMO.items()],
        vessel_tonnage=[{"imo": imo, "dwt": Decimal(50_000)} for imo in IMO.values()],
    )


@pytest.fixture
def by_ship(spark, folder):
    vessels_df = VoyageRun.over(spark, folder).numbered.select("rec_id", "vessel")
    return lambda query, *columns: sorted(
        collect_tuples(
            query(spark, folder).join(vessels_df, "rec_id").select("vessel", *columns)
        )
    )


def test_unmatched_reports_get_first_applicable_reason(by_ship):
    assert by_ship(queries.unmatched_reasons, "side", "reason") == [
        ("NO DEPARTURE", "LOAD", "NO TIME"),
        ("NO NUMBER", "LOAD", "NO IMO"),
        ("UNLISTED BERTH", "DISCHARGE", "NO GRAIN PLACE"),
        ("UNLISTED BERTH", "LOAD", "NO GRAIN PLACE"),
        ("UNTRACKED", "LOAD", "SHIP NOT TRACKED"),
        ("VANISHED", "LOAD", "NO CALL IN RANGE"),
    ]


def test_coverage_rolls_up_from_month_to_country_to_total(spark, folder):
    columns = (
        "scope",
        "port_country",
        "operation_month",
        "count_matched",
        "count_total",
    )
    assert sorted(
        collect_tuples(queries.coverage_breakdown(spark, folder).select(*columns))
    ) == [
        ("ALL", None, None, 4, 10),
        ("COUNTRY", "AA", None, 0, 1),
        ("COUNTRY", "HH", None, 4, 9),
        ("MONTH", "AA", date(2024, 5, 1), 0, 1),
        ("MONTH", "HH", date(2024, 4, 1), 4, 9),
    ]


def test_destination_diversions_computes_diverted_share(spark, folder):
    columns = ("declared_country", "actual_country", "reports", "diverted", "share")
    assert sorted(
        collect_tuples(queries.destination_diversions(spark, folder).select(*columns))
    ) == [
        ("AA", "AA", 3, False, 0.75),
        ("AA", "CC", 1, True, 0.25),
    ]


def test_unreported_voyages_links_unmatched_loadings_to_discharges(spark, folder):
    columns = ("imo", "origin", "destination", "date_depart", "date_arrive")
    assert sorted(
        collect_tuples(queries.unreported_voyages(spark, folder).select(*columns))
    ) == [
        (IMO["UNREPORTED"], "HH", "CC", day(100), day(125)),
        (IMO["VANISHED"], "HH", None, day(100), None),
    ]


def test_suggests_unlisted_berth_with_reported_discharge(spark, folder):
    suggestions_df = queries.suggest_grain_places(spark, folder).select(
        "poi", "side", "reports", "supporting_calls"
    )
    assert collect_tuples(suggestions_df) == [(NO_GRAIN, "DISCHARGE", 1, 1)]


def test_audit_flags_overrides_with_reversed_dates_or_no_matching_report(spark, folder):
    columns = ("imo", "copies", "reports", "incomplete", "backwards")
    assert sorted(
        collect_tuples(queries.audit_overrides(spark, folder).select(*columns))
    ) == [
        (IMO["OVERRIDDEN NEARBY"], 1, 1, 0, 0),
        (IMO["OVERRIDDEN BACKWARDS"], 1, 1, 0, 1),
        (UNKNOWN_IMO, 2, 0, 0, 0),
    ]


def test_override_agreement_compares_place_and_country_separately(by_ship):
    assert by_ship(
        queries.override_agreement, "note", "same_place", "same_country"
    ) == [
        ("OVERRIDDEN BACKWARDS", None, False, False),
        ("OVERRIDDEN NEARBY", "FIND DISCHARGE BY CITY WITH DRAFT", False, True),
    ]
