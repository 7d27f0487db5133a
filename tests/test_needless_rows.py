"""Rows that can't affect a result are neither shuffled nor materialized. All vessels and reports are synthetic."""

from decimal import Decimal

import pytest

from draughtline import Tables, VoyageRun, publish_voyages
from draughtline.diagnostics import proposals
from draughtline.operators import joins
from draughtline.operators.timeline import HOT_KEY_ROWS_SETTING
from draughtline.session import configured
from draughtline.settings import Settings
from draughtline.voyages import calls, discharges
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    count_downstream_shuffles,
    stated,
    collect_tuples,
    write_tables,
)
from tests.test_publishing import STATEMENT_BY_TABLE
from tests.test_ship_buckets import LARGE_SCALE_CONF


def test_pairing_materializes_only_cargoes_present_on_both_sides(spark, monkeypatch):
    def make_reports(suffix, time, cargoes):
        side_schema = f"operation_date date, port string, poi_{suffix} long, date_{suffix} timestamp_ntz"
        rows = [(*cargo, time.date(), "PORT", 5, time) for cargo in cargoes]
        return create_df(
            spark, f"rec_id long, imo long, grade string, {side_schema}", rows
        )

    materialized = {}
    original_fn = proposals.materialize
    monkeypatch.setattr(
        proposals,
        "materialize",
        lambda df, name: materialized.setdefault(name, original_fn(df, name)),
    )
    loads = make_reports(
        "depart",
        day(0),
        [(1, 7, "WHEAT"), (1, 7, "WHEAT"), (2, 7, "RYE"), (3, 8, "WHEAT")],
    )
    unloads = make_reports(
        "arrive", day(9), [(4, 7, "WHEAT"), (5, 8, "RYE"), (6, 9, "WHEAT")]
    )
    paired = proposals.pair_unmatched(loads, unloads)
    assert sorted(collect_tuples(paired.select("rec_id", "partner_rec_id"))) == [
        (1, 4),
        (4, 1),
    ]
    assert sorted(collect_tuples(materialized["unmatched"].select("rec_id"))) == [
        (1,),
        (4,),
    ]


@pytest.mark.parametrize(("cells", "names"), [(1 << 15, "ABCD"), (1, "ABCDEF")])
def test_calls_are_counted_by_name_only_for_potentially_skewed_vessels(
    spark, as_if_huge, tmp_path, monkeypatch, cells, names
):
    captured_counts = []
    original_fn = calls.tracked_calls
    monkeypatch.setattr(
        calls,
        "tracked_calls",
        lambda df, tables: captured_counts.append(df) or original_fn(df, tables),
    )
    monkeypatch.setattr(joins, "_COUNT_CELLS", cells, raising=False)
    # Vessel 2 is skewed only across both names, vessel 3 only with its reports; vessel 4 is exactly at the threshold.
    fleet = {
        "A": (1, 61),
        "B": (2, 31),
        "C": (2, 30),
        "D": (3, 59),
        "E": (4, 60),
        "F": (5, 2),
        "G": (6, 0),
    }
    folder = write_tables(
        tmp_path,
        vessels=[{"vessel": name, "imo": imo} for name, (imo, _) in fleet.items()],
        port_calls=[
            {"vessel": name} for name, (_, count) in fleet.items() for _ in range(count)
        ],
        agent_reports=[{"imo": 3}] * 2 + [{"imo": 6}] * 61,
    )
    tables = Tables(spark, folder)
    hot_keys = calls.find_skewed_vessels(tables, tables.agent_reports)
    assert {
        imo for _, imo in collect_tuples(tables.vessels.where(hot_keys.holds_row()))
    } == {1, 2, 3, 6}
    assert sorted(collect_tuples(captured_counts[0])) == [
        (name, fleet[name][1]) for name in names
    ]


def test_skewed_vessel_visits_are_not_shuffled_for_search_area_lookup(
    spark, odd_folder, monkeypatch
):
    run = VoyageRun(Tables(spark, odd_folder))
    expected = run.discharge_anchors.toArrow()
    with configured(spark, {HOT_KEY_ROWS_SETTING: "600"}):
        hot_keys = calls.find_skewed_vessels(run.tables, run.tables.agent_reports)
    captured_dfs = []
    original_fn = discharges.by_searched_area
    monkeypatch.setattr(
        discharges,
        "by_searched_area",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    # Only the materialized areas fit this threshold. The cross join adds no rows but inflates Spark's size estimates.
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        single_row_df = spark.range(100_000).where("id = 0")
        declared, visits = (
            df.crossJoin(single_row_df).drop("id")
            for df in (run.declared, run.unloading_visits)
        )
        anchors = discharges.discharge_anchors(declared, visits, hot_keys, run.settings)
        assert any("searched-areas" in file for file in captured_dfs[0].inputFiles())
        assert hot_keys.exist
        assert count_downstream_shuffles(captured_dfs[0], "unloading_visits-") == 0
    assert_same_rows(anchors.drop("area"), expected.drop_columns("area"))


def test_calls_and_departures_are_kept_when_needed_downstream(spark, tmp_path):
    def make_call(poi, draught, departure=day(1)):
        draughts = {
            "draught_arrive": Decimal(9),
            "draught_depart": draught and Decimal(draught),
        }
        return {
            "vessel": "A",
            "poi": poi,
            "date_arrive": day(0),
            "date_depart": departure,
            **draughts,
        }

    open_since = Settings().open_since
    common_fields = {"imo": 1, "operation_date": day(0).date(), "date_arrive": day(0)}
    relevant_calls = [
        make_call(1, 9),
        make_call(2, 12),
        make_call(3, 6),
        make_call(4, 9, open_since),
        make_call(5, 9),
        make_call(6, 9),
    ]
    folder = write_tables(
        tmp_path,
        port_calls=[
            *relevant_calls,
            make_call(6, 9),
            make_call(7, 9),
            make_call(8, None),
            make_call(9, 9, None),
        ],
        place_cargo=[
            {"poi": 1, "cmdty": "R", "loadunl": "U"},
            {"poi": 7, "cmdty": "R", "loadunl": "L"},
        ],
        voyage_overrides=[{**common_fields, "poi": 5}] * 2,
        agent_reports=[
            {**common_fields, "poi": 6},
            {**common_fields, "imo": 2, "poi": 7},
        ],
    )
    filtered_df = calls.filter_relevant_calls(Tables(spark, folder), Settings())
    expected = [
        (1, None),
        (2, day(1)),
        (3, None),
        (4, open_since),
        (5, None),
        (6, None),
        (6, None),
    ]
    assert (
        collect_tuples(filtered_df.select("poi", "date_depart").orderBy("poi"))
        == expected
    )
    assert count_downstream_shuffles(filtered_df, "port_calls.parquet") == 0


def test_publish_prunes_calls_without_changing_output_tables(
    spark, odd_folder, tmp_path, monkeypatch
):
    input_counts = []
    original_fn = calls.cargo_calls
    tables = Tables(spark, odd_folder)

    def count_and_classify(input_tables, settings):
        input_counts.append(input_tables.port_calls.count())
        return original_fn(input_tables, settings)

    monkeypatch.setattr(calls, "cargo_calls", count_and_classify)
    with configured(spark, LARGE_SCALE_CONF):
        version = publish_voyages(tables, str(tmp_path))
    assert max(input_counts) < tables.port_calls.count()
    for table, name in STATEMENT_BY_TABLE.items():
        assert_same_rows(version.read(table), stated(odd_folder, name))


def test_results_only_run_rejects_different_run_time(spark, odd_folder):
    with pytest.raises(ValueError, match="another run time"):
        VoyageRun(Tables(spark, odd_folder), results_only=True).as_of(day(300))
