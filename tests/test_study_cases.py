"""Hand-computed test cases for trade statistics, diagnostics, repairs and models, one synthetic ship per case."""

from datetime import date
from decimal import Decimal

import pytest

from draughtline import Tables, cli, published
from draughtline.quality.inputs import ACCEPTED, QUARANTINE, quarantine
from draughtline.quality.repairs import REPAIR_LOG
from tests.small_world import (
    BERTH,
    DROP,
    FAR,
    HOME,
    LEVEL,
    NEXT_BERTH,
    RISE,
    call,
    make_report,
    write_fixture_tables,
)
from tests.support import assert_same_rows, day, collect_tuples


def load(quantity=30_000, at=100, **overrides):
    return {
        **make_report("LOAD", at, quantity),
        "date_arrive": day(at - 1),
        "previous_port": None,
        **overrides,
    }


def discharge(quantity, poi=BERTH, at=120, **overrides):
    place = {
        "port": "Destination",
        "poi": poi,
        "lo_country_code": "AA",
        "lo_city_code": "DES",
    }
    return {
        **make_report("DISCHARGE", at, quantity, declared=None),
        **place,
        **overrides,
    }


def make_trip_calls(at=100, to=BERTH, days=20):
    return [call(HOME, at - 1, RISE), call(to, at + days, DROP)]


TWO_BERTH_CALLS = [*make_trip_calls(), call(NEXT_BERTH, 123, DROP)]
# Maps each ship name to its (port calls, agent reports).
SHIPS = {
    "ONE REPORT FOR TWO BERTHS": (TWO_BERTH_CALLS, [load(), discharge(30_000)]),
    "A REPORT FOR EACH BERTH": (
        TWO_BERTH_CALLS,
        [load(), discharge(20_000), discharge(10_000, NEXT_BERTH, 123)],
    ),
    "SECOND BERTH UNREPORTED": (TWO_BERTH_CALLS, [load(), discharge(20_000)]),
    "FIVE PERCENT SHORT": (make_trip_calls(), [load(), discharge(28_500)]),
    "CORRECTED LATER": (
        make_trip_calls(),
        [load(), discharge(3_000), discharge(30_000, archive_time=day(140))],
    ),
    "SHORT DELIVERY": (make_trip_calls(), [load(charterer=" Acme"), discharge(25_000)]),
    "KILOTONNES": (make_trip_calls(), [load(30), discharge(30_000)]),
    "STRAY": (
        make_trip_calls(to=FAR),
        [load(quantity, next_port="once") for quantity in (30_000, 31_000, 32_000)],
    ),
    "REGULAR": (
        [
            *make_trip_calls(160, FAR),
            *make_trip_calls(200, FAR),
            *make_trip_calls(250, FAR),
        ],
        [load(at=at, next_port="often") for at in (160, 200, 250)],
    ),
    "FAST": (make_trip_calls(days=0.1), [load()]),
    "FASTER": (make_trip_calls(days=0.01), [load()]),
    "BACKWARDS": ([], [load()]),
    "NO ARRIVAL TIME": ([], [load()]),
    "MISTYPED": (
        make_trip_calls(),
        [load(imo=999, date_arrive=day(98), next_port="destinaton")],
    ),
    "STALE DRAUGHT": (
        [
            call(BERTH, 10, ("10", "10")),
            call(HOME, 30, ("6", "0")),
            call(FAR, 50, DROP),
        ],
        [],
    ),
}
IMO = {name: imo for imo, name in enumerate(SHIPS)}


def write_vessel_fixtures(folder, ships, overrides):
    def build_rows(table_index):
        return [
            {"vessel": name, "imo": imo, **row}
            for imo, (name, ship) in enumerate(ships.items())
            for row in ship[table_index]
        ]

    return write_fixture_tables(
        folder,
        port_calls=build_rows(0),
        agent_reports=build_rows(1),
        voyage_overrides=[
            {"operation_date": day(100).date(), "port": "Home", **row}
            for row in overrides
        ],
        vessels=[{"vessel": name, "imo": imo} for imo, name in enumerate(ships)],
        vessel_tonnage=[
            {"imo": imo, "dwt": Decimal(50_000)} for imo in range(len(ships))
        ],
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    overrides = [{"imo": IMO["BACKWARDS"], "poi": BERTH, "date_arrive": day(90)}]
    overrides.append({"imo": IMO["NO ARRIVAL TIME"], "poi": BERTH})
    return write_vessel_fixtures(tmp_path_factory.mktemp("studies"), SHIPS, overrides)


@pytest.fixture
def answer(spark, folder):
    return lambda name, *columns: sorted(
        collect_tuples(cli.all_queries()[name](spark, folder).select(*columns))
    )


def test_quantity_mismatches_flag_only_fully_reported_cargoes_with_differing_totals(
    answer,
):
    assert answer(
        "quantity_mismatches", "imo", "loaded_tonnes", "discharged_tonnes", "finding"
    ) == [
        (IMO["SHORT DELIVERY"], 30_000, 25_000, "MISMATCH"),
        (IMO["KILOTONNES"], 30, 30_000, "IMPLAUSIBLE FIGURE"),
    ]


def test_port_alias_is_not_inferred_from_single_voyage_with_multiple_reports(answer):
    assert answer(
        "infer_port_aliases", "declared_name", "city", "agreeing", "voyages"
    ) == [
        ("DESTINATON", None, 0, 0),
        ("OFTEN", "FAR", 3, 3),
        ("ONCE", None, 1, 1),
    ]


def test_anomaly_ranking_orders_impossible_then_incomplete_then_largest_outliers(
    answer,
):
    assert answer("score_unusual_voyages", "rank", "imo", "main_reason")[:4] == [
        (1, IMO["BACKWARDS"], "IMPOSSIBLE"),
        (2, IMO["NO ARRIVAL TIME"], "INCOMPLETE"),
        (3, IMO["FASTER"], "DURATION"),
        (4, IMO["FAST"], "DURATION"),
    ]


def test_trade_flows_count_each_passage_once_using_latest_load_report(answer):
    assert answer(
        "trade_flows", "depart_month", "destination", "movements", "ships", "tonnes"
    ) == [
        (date(2024, 4, 1), "AA", 12, 9, 9 * 30_000),
        (date(2024, 4, 1), "CC", 1, 1, 32_000),
        *((date(2024, month, 1), "CC", 1, 1, 30_000) for month in (6, 7, 9)),
    ]
    assert answer("top_charterers", "origin", "charterer", "tonnes") == [
        ("HH", "ACME", 30_000)
    ]
    assert answer("route_transit_times", "destination", "min_days", "median_days") == [
        ("AA", 0.01, 20),
        ("CC", 20, 20),
    ]


def test_cargo_reported_at_load_and_discharge_is_not_flagged_as_overload(answer):
    assert answer("overloaded_ships", "imo") == []
    expected_city_rule = ("FIND DISCHARGE BY CITY WITH DRAFT", 9, 12, 8)
    assert expected_city_rule in answer(
        "rule_yield", "rule", "reports", "voyages", "confirmed"
    )


def test_draught_repair_infers_discharge_and_load_from_adjacent_calls(answer):
    operation_columns = ("operation_before", "operation_after")
    repaired_rows = answer(
        "repair_call_draughts",
        "imo",
        "date_arrive",
        "draught_depart",
        *operation_columns,
    )
    assert [row[2:] for row in repaired_rows if row[0] == IMO["STALE DRAUGHT"]] == [
        (6, None, "DISCHARGE"),
        (10, None, "LOAD"),
        (6, "DISCHARGE", "DISCHARGE"),
    ]


def test_repairs_are_logged_and_published_separately(spark, folder, tmp_path):
    effects_df = cli.all_queries()["rematch_repaired_reports"](
        spark, folder, str(tmp_path)
    )
    assert effects_df.count() == sum(len(reports) for _, reports in SHIPS.values())
    [(rec_id, *effect)] = collect_tuples(
        effects_df.where(
            "repairs <> '' OR voyage_changed OR status_before <> status_after"
        )
    )
    assert effect == ["IMO,CALL,PORT", "UNMATCHED", "PUBLISHED", True]

    repaired = published(spark, f"{tmp_path}/repaired")
    assert sorted(collect_tuples(repaired.read(REPAIR_LOG))) == [
        (rec_id, "CALL", "date_arrive", str(day(98)), str(day(99))),
        (rec_id, "IMO", "imo", "999", str(IMO["MISTYPED"])),
        (rec_id, "PORT", "next_port", "destinaton", "DESTINATION"),
    ]
    assert collect_tuples(
        repaired.read("voyages").where(f"rec_id = {rec_id}").select("poi_arrive")
    ) == [(BERTH,)]
    assert published(spark, str(tmp_path)).tables == {}


def test_backfill_revises_open_cargo_into_exports_without_double_counting(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    run_times = [day(offset).isoformat() for offset in (130, 110, 130)]
    cli.main(
        [
            "backfill",
            folder,
            str(tmp_path / "runs"),
            "--run-times",
            *run_times,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    totals_df = spark.read.parquet(str(tmp_path / "out")).select(
        "date_run", "tonnes", "open_tonnes", "revision"
    )
    assert sorted(collect_tuples(totals_df)) == [
        (day(110), 2 * 30_000, 8 * 30_000 + 93_000, None),
        (day(130), 9 * 30_000 + 32_000, 30_000, 7 * 30_000 + 32_000),
    ]


def test_model_learns_discharge_call_that_no_rule_matches(spark, tmp_path):
    calls = [*make_trip_calls(days=5), call(FAR, 130, LEVEL), call(FAR, 140, LEVEL)]
    ships = {f"SHIP {imo}": (calls, [load()]) for imo in range(9)}
    overrides = [{"imo": imo, "poi": FAR, "date_arrive": day(130)} for imo in range(8)]
    predictions_df = cli.all_queries()["learn_discharge_choice"](
        spark, write_vessel_fixtures(tmp_path, ships, overrides)
    )
    assert set(collect_tuples(predictions_df.drop("rec_id"))) == {
        ("TRAIN", FAR, day(130), True),
        ("SCORE", FAR, day(130), None),
    }


def test_union_of_accepted_and_quarantined_reports_equals_input(
    spark, odd_folder, tmp_path
):
    tables = Tables(spark, odd_folder)
    accepted_df, quarantined_df = map(
        quarantine(tables, str(tmp_path)).read, (ACCEPTED, QUARANTINE)
    )
    assert not accepted_df.isEmpty() and not quarantined_df.isEmpty()
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("reasons")),
        tables.agent_reports.toArrow(),
    )
