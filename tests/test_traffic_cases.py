"""Test traffic, threshold and balance queries on synthetic vessels with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from draughtline import Tables
from draughtline.diagnostics.consistency import find_overloaded_ships
from draughtline.diagnostics.thresholds import (
    draught_drop_by_size_class,
    sweep_thresholds,
)
from draughtline.operators.timeline import BusyKeys
from draughtline.plans import publish
from draughtline.plans.changes import compare_voyages
from draughtline.session import configured
from draughtline.settings import COMMODITY_SETTING
from draughtline.sources.store import Draft, open_version
from draughtline.trade.ports import port_balance
from draughtline.traffic import ports, ships
from draughtline.voyages.links import OPEN_NOTE
from draughtline.voyages.queries import classify_cargo_calls
from tests.small_world import (
    BERTH,
    DROP,
    FAR,
    HOME,
    LEVEL,
    NEXT_BERTH,
    NO_GRAIN,
    RISE,
    call,
    make_report,
    write_fixture_tables,
)
from tests.support import day, create_df, collect_tuples

PASSAGE_SCHEMA = (
    "rec_id long, imo long, date_depart timestamp_ntz, poi_depart long, date_arrive timestamp_ntz, poi_arrive long, "
    "quantity decimal(18, 3)"
)


@pytest.fixture
def one_ship(spark, tmp_path):
    def make_tables(calls, reports=()):
        rows_by_table = {
            "port_calls": [{"vessel": "SHIP", **port_call} for port_call in calls],
            "agent_reports": [{"imo": 1, **report} for report in reports],
            "vessels": [{"vessel": "SHIP", "imo": 1}],
            "vessel_tonnage": [{"imo": 1, "dwt": Decimal(35_000)}],
        }
        return Tables(spark, write_fixture_tables(tmp_path, **rows_by_table))

    return make_tables


def passages(spark, *rows):
    """Build wheat voyages from HOME to BERTH from (id, departure day, arrival day, tonnes); id is both rec_id and imo."""
    voyage_rows = [
        (
            imo,
            imo,
            day(departure),
            HOME,
            arrival and day(arrival),
            BERTH,
            Decimal(tonnes),
        )
        for imo, departure, arrival, tonnes in rows
    ]
    return create_df(spark, PASSAGE_SCHEMA, voyage_rows).selectExpr(
        "*", "'WHEAT' AS grade"
    )


def test_sea_legs_forward_fill_last_cargo_operation(one_ship):
    calls = [
        call(FAR, 0, LEVEL, None),
        call(HOME, 2, RISE),
        call(HOME, 2, LEVEL, 2),
        call(FAR, 5, LEVEL, 3),
    ]
    calls += [call(BERTH, 7, RISE), call(BERTH, 7, DROP), call(HOME, 10, LEVEL)]
    legs_df = ships.build_sea_legs(one_ship(calls)).select(
        "leg_no", "poi_depart", "poi_arrive", "sea_hours", "last_operation"
    )
    assert sorted(collect_tuples(legs_df)) == [
        (1, FAR, HOME, None, None),
        (2, HOME, FAR, 24, "LOADED"),
        (3, FAR, BERTH, -24, "LOADED"),
        (4, BERTH, HOME, 48, "DISCHARGED"),
    ]


def test_find_shuttles_requires_four_short_round_trips_and_merges_berths_by_city(
    one_ship,
):
    calls = [call(HOME, arrival, LEVEL) for arrival in (0, 4, 10, 20, 24, 60)]
    calls += [
        *(call(BERTH, arrival, LEVEL) for arrival in (2, 6, 12, 23, 30)),
        call(NEXT_BERTH, 3, LEVEL),
    ]
    assert collect_tuples(ships.find_shuttles(one_ship(calls))) == [
        (1, "HH", "HOM", "AA", "DES", 4, 6.0)
    ]


def test_daily_occupancy_splits_stays_at_midnight_and_treats_departure_as_exclusive(
    one_ship,
):
    calls = [
        *[call(HOME, 0.5, LEVEL)] * 2,
        call(HOME, 1.25, LEVEL, 0.25),
        call(HOME, 1.5, LEVEL, 0.5),
    ]
    occupancy_df = ports.compute_daily_occupancy(
        one_ship([*calls, call(HOME, 1.3, LEVEL, None)]).port_calls
    )
    assert sorted(collect_tuples(occupancy_df)) == [
        (HOME, day(0).date(), 1, 12, 1),
        (HOME, day(1).date(), 3, 30, 2),
    ]


def test_waiting_time_is_measured_from_stay_start_to_first_cargo_call(one_ship):
    calls = [
        call(NO_GRAIN, 1, DROP),
        call(BERTH, 3, DROP),
        call(NEXT_BERTH, 4, DROP),
        call(BERTH, 10, RISE),
    ]
    waiting_times_df = ports.compute_waiting_times(
        one_ship([*calls, call(BERTH, 20, LEVEL)])
    )
    assert collect_tuples(waiting_times_df) == [
        ("AA", "DES", date(2024, 1, 1), 2, 1, 24, 48)
    ]


def test_frequent_lane_threshold_counts_only_reports_with_both_ports(spark):
    lanes = [
        ("Home", " far"),
        ("HOME ", "FAR"),
        ("Home", "Near"),
        ("Far", "Home"),
        *[("Home", "TBN"), (None, "X")] * 5,
    ]
    assert collect_tuples(
        ports.find_frequent_lanes(
            create_df(spark, "port string, next_port string", lanes), 2
        )
    ) == [("HOME", "FAR", 2)]


def test_mean_draught_drop_includes_all_valid_drops_at_unloading_places(one_ship):
    calls = [
        call(BERTH, 1, DROP),
        call(BERTH, 3, ("10", "9.2")),
        call(BERTH, 5, ("10", "0")),
        call(NO_GRAIN, 7, DROP),
    ]
    assert collect_tuples(draught_drop_by_size_class(one_ship(calls))) == [
        pytest.approx(("HANDYMAX", 2, 1, 2.4, 10, 0.24))
    ]


def test_stricter_threshold_matches_later_discharge_or_none_within_horizon(one_ship):
    tables = one_ship(
        [call(BERTH, 110, ("10", "9")), call(FAR, 130, DROP)],
        [make_report("LOAD"), make_report("LOAD", at=200)],
    )
    assert sorted(
        collect_tuples(
            sweep_thresholds(tables, horizon_days=(20, 30), drop_percents=(8, 10))
        )
    ) == [
        (20, 8, 2, 1, 10),
        (20, 10, 2, 0, None),
        (30, 8, 2, 1, 10),
        (30, 10, 2, 1, 30),
    ]


def test_classify_cargo_calls_uses_commodity_from_session_config(
    spark, one_ship, tmp_path
):
    one_ship([call(BERTH, 1, DROP)])
    assert classify_cargo_calls(spark, str(tmp_path)).first().unloads_grain
    with configured(spark, {COMMODITY_SETTING: "C"}):
        assert not classify_cargo_calls(spark, str(tmp_path)).first().unloads_grain


def test_compare_voyages_detects_additions_removals_and_row_count_or_tonnage_changes(
    spark,
):
    before_df = passages(
        spark, (1, 1, 5, 10), (2, 1, 5, 10), (3, 1, 5, 10), (4, 1, None, 10)
    )
    after_df = passages(
        spark, (1, 1, 5, 10), (2, 1, 5, 11), (3, 1, 5, 5), (3, 1, 5, 5), (4, 1, 9, 10)
    )
    changes_df = compare_voyages(before_df, after_df).drop(
        "grade", "date_depart", "poi_depart", "date_arrive", "poi_arrive"
    )
    assert sorted(collect_tuples(changes_df)) == [
        (2, "CHANGED", 1, 1, 10, 11),
        (3, "CHANGED", 1, 2, 10, 10),
        (4, "ADDED", 0, 1, 0, 10),
        (4, "REMOVED", 1, 0, 10, 0),
    ]


def test_ship_is_overloaded_when_overlapping_cargoes_exceed_deadweight_tolerance(
    spark, one_ship
):
    cargoes_df = passages(
        spark,
        (1, 0, 10, 30_000),
        (1, 2, 4, 8500),
        (1, 5, 12, 8501),
        (1, 10, 20, 20_000),
    )
    overloaded_df = find_overloaded_ships(
        cargoes_df.withColumnRenamed("quantity", "tonnes"),
        one_ship([]).vessel_tonnage,
        BusyKeys(),
    )
    assert collect_tuples(overloaded_df) == [(1, 35_000, 4, 1, 38_501, day(5))]


def test_port_balance_counts_each_movement_and_unmatched_report_once(
    spark, one_ship, tmp_path
):
    note_expr = f"if(date_arrive IS NULL, '{OPEN_NOTE}', 'MATCHED') AS note"
    voyages_df = passages(spark, (1, 20, 40, 100), (2, 25, None, 7))
    report_exprs = (
        "'LOAD' AS direction",
        "date_depart AS archive_time",
        "'ACME' AS charterer",
    )
    draft = Draft(open_version(spark, str(tmp_path / "published")))
    draft.replace(publish.VOYAGES, voyages_df.selectExpr("*", note_expr, *report_exprs))
    draft.replace(publish.UNMATCHED_LOADS, passages(spark, *[(3, 1, None, 20)] * 2))
    draft.replace(publish.UNMATCHED_DISCHARGES, passages(spark, (4, 1, 35, 3)))
    assert sorted(
        collect_tuples(port_balance(draft.publish(), one_ship([]).places))
    ) == [
        ("AA", "DES", date(2024, 2, 1), 0, 0, 0, 100, 3, -103),
        ("HH", "HOM", date(2024, 1, 1), 100, 7, 20, 0, 0, 127),
    ]
