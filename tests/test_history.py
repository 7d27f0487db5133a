"""Tests for the call history stored by vessel and period: scan pruning, shuffle counts and result equivalence."""

import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from draughtline import (
    Tables,
    VoyageRun,
    cli,
    publish_voyages,
    published,
    store_calls,
    stored_calls,
)
from draughtline.operators.timeline import HOT_KEY_ROWS_SETTING
from draughtline.plans.changes import read_ship_voyages
from draughtline.session import configured
from draughtline.sources.store import Draft, open_version
from draughtline.traffic.utilisation import compute_fleet_utilisation
from draughtline.voyages import calls, discharges, reports
from draughtline.voyages.layout import ByShip
from tests.odd_tables import generate_edge_case_tables
from tests.small_world import (
    BERTH,
    DROP,
    FAR,
    HOME,
    LEVEL,
    RISE,
    call,
    make_report,
    write_fixture_tables,
)
from tests.support import (
    assert_same_rows,
    count_scanned_rows,
    count_downstream_shuffles,
    sql,
    stated,
    collect_tuples,
    write_rows,
)
from tests.test_publishing import STATEMENT_BY_TABLE

BUCKETS = 8
BUSY_SHIP, ORDINARY_SHIP = 2**40, 2**40 + 1
SCAN_TABLE_PREFIX = "default.calls_"


@pytest.fixture(scope="module")
def location(spark, odd_folder, tmp_path_factory):
    """Store the edge-case calls and return their path. The vessel with over a third of them is the only hot key."""
    location = str(tmp_path_factory.mktemp("calls"))
    with configured(spark, {HOT_KEY_ROWS_SETTING: "600"}):
        assert (
            len(store_calls(Tables(spark, odd_folder), location, BUCKETS).busy.hashes)
            == 1
        )
    return location


@pytest.fixture
def history(spark, location):
    return stored_calls(spark, location)


def count_rows_per_bucket(df):
    return Counter(
        collect_tuples(
            df.select(F.regexp_extract(F.input_file_name(), r"_(\d+)\.c000", 1))
        )
    )


def get_scanned_buckets(df):
    partitions = (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .inputRDD()
        .partitions()
    )
    return {
        re.search(r"_(\d+)\.c000", file.urlEncodedPath())[1]
        for partition in partitions
        for file in partition.files()
    }


def test_stores_all_calls_and_spreads_hot_key_across_buckets(history, odd_folder):
    assert_same_rows(history.enriched, stated(odd_folder, "enrich_port_calls"))
    hot_key_counts = count_rows_per_bucket(history.of_ship(BUSY_SHIP))
    assert hot_key_counts.total() > history.rows.count() / 3
    assert max(hot_key_counts.values()) < 1.5 * hot_key_counts.total() / BUCKETS
    assert len(count_rows_per_bucket(history.of_ship(ORDINARY_SHIP))) == 1


@pytest.mark.parametrize(
    ("imo", "most_read"), [(ORDINARY_SHIP, 0.05), (BUSY_SHIP, 0.2)]
)
def test_vessel_and_period_filters_prune_scan(history, odd_folder, imo, most_read):
    start = datetime(2024, 10, 5)
    end = datetime(2024, 11, 1)
    actual_df = history.of_ship(imo, start, end)
    expected_sql = f"SELECT * FROM enrich_port_calls WHERE imo = {imo} AND date_arrive >= '{start}' AND date_arrive < '{end}'"
    assert (
        Counter(collect_tuples(actual_df))
        == Counter(sql(odd_folder, expected_sql))
        != Counter()
    )
    assert (
        count_scanned_rows(history.of_ship(imo, start, end))
        < most_read * history.rows.count()
    )


def test_catalog_query_prunes_to_one_bucket_for_non_hot_key(spark, history, odd_folder):
    reader_session = spark.newSession()
    history.show_in("ais")
    assert_same_rows(
        reader_session.table("ais.calls").drop("period"),
        stated(odd_folder, "enrich_port_calls"),
    )
    for imo, expected_buckets in ((ORDINARY_SHIP, 1), (BUSY_SHIP, BUCKETS)):
        actual_df = reader_session.sql(
            f"SELECT * EXCEPT (period) FROM ais.calls WHERE imo = {imo}"
        )
        assert len(get_scanned_buckets(actual_df)) == expected_buckets
        assert Counter(collect_tuples(actual_df)) == Counter(
            sql(odd_folder, f"SELECT * FROM enrich_port_calls WHERE imo = {imo}")
        )


@pytest.mark.usefixtures("as_if_huge")
def test_builds_visits_without_shuffling_stored_calls(spark, history, odd_folder):
    # Broadcast only the fixed-size lookup tables, to simulate a fleet that is too large to broadcast.
    tables = Tables(spark, odd_folder)
    broadcast_lookups = {
        name: F.broadcast(getattr(tables, name))
        for name in ("places", "place_cargo", "countries")
    }
    run = VoyageRun(tables.replace(**broadcast_lookups), history=history)
    overrides_df = tables.voyage_overrides.withColumnRenamed("poi", "poi_arrive")
    unloadings_df = calls.unloading_visits(run.tracked_calls, run.tables, run.layout)
    step_dfs = [
        unloadings_df,
        calls.loading_calls(run.tracked_calls, run.tables, run.layout),
        reports.infer_visit_directions(
            tables.agent_reports, run.tracked_calls, run.layout
        ),
        discharges.get_arrival_visits(
            unloadings_df, overrides_df, run.tracked_calls, run.layout
        ),
    ]
    assert [count_downstream_shuffles(df, SCAN_TABLE_PREFIX) for df in step_dfs] == [
        0
    ] * 4
    assert (
        count_downstream_shuffles(
            reports.infer_visit_directions(tables.agent_reports, run.tracked_calls),
            SCAN_TABLE_PREFIX,
        )
        > 0
    )


@pytest.mark.usefixtures("as_if_huge")
def test_publish_and_fleet_utilisation_run_without_raw_port_calls(
    spark, history, odd_folder, tmp_path
):
    for table_name, rows in generate_edge_case_tables().items():
        if table_name != "port_calls":
            write_rows(tmp_path / "tables" / f"{table_name}.parquet", table_name, rows)
    tables = Tables(spark, str(tmp_path / "tables"))
    version = publish_voyages(tables, str(tmp_path / "out"), history=history)
    for table_name, statement_name in STATEMENT_BY_TABLE.items():
        assert_same_rows(version.read(table_name), stated(odd_folder, statement_name))
    assert_same_rows(
        compute_fleet_utilisation(history, tables.vessel_tonnage),
        stated(odd_folder, "fleet_utilisation"),
    )


def test_reregisters_stored_calls_when_missing_from_catalog(
    spark, location, odd_folder, tmp_path, monkeypatch
):
    spark.sql(f"DROP TABLE {open_version(spark, location).properties['name']}")
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    cli.main(
        [
            "calls",
            location,
            str(ORDINARY_SHIP),
            "--since",
            "2024-10-01",
            "--output",
            str(tmp_path / "calls"),
        ]
    )
    expected_sql = f"SELECT * FROM enrich_port_calls WHERE imo = {ORDINARY_SHIP} AND date_arrive >= '2024-10-01'"
    assert Counter(
        collect_tuples(spark.read.parquet(str(tmp_path / "calls")))
    ) == Counter(sql(odd_folder, expected_sql))
    reloaded = stored_calls(spark, location)
    assert (
        count_downstream_shuffles(
            reloaded.layout.per_visit(reloaded.rows, F.count("*")), SCAN_TABLE_PREFIX
        )
        == 0
    )


def make_single_vessel_tables(spark, folder, port_calls):
    vessel_tables = {
        "vessels": [{"vessel": "SHIP", "imo": 1}],
        "vessel_tonnage": [{"imo": 1, "dwt": Decimal(60_000)}],
    }
    return Tables(
        spark,
        write_fixture_tables(
            folder,
            port_calls=[{"vessel": "SHIP", **row} for row in port_calls],
            **vessel_tables,
        ),
    )


def test_monthly_utilisation_matches_expected_values_without_shuffle(spark, tmp_path):
    port_calls = [
        call(FAR, 20, LEVEL),
        *[call(HOME, 25, RISE, stay=2)] * 2,
        call(BERTH, 35, DROP, stay=3),
        call(FAR, 40, LEVEL, stay=None),
        call(FAR, 42, LEVEL, stay=-1),
        call(HOME, 43, LEVEL, stay=99),
        call(BERTH, 60, RISE),
    ]
    tables = make_single_vessel_tables(spark, tmp_path / "tables", port_calls)
    utilisation_df = compute_fleet_utilisation(
        store_calls(tables, str(tmp_path / "calls"), 2), tables.vessel_tonnage
    )
    assert sorted(collect_tuples(utilisation_df)) == [
        (1, date(2024, 1, 1), "PANAMAX", 3 * 24, 4 * 24, 0, 4 * 24),
        (1, date(2024, 2, 1), "PANAMAX", 20 * 24, 4 * 24, 2 * 24, 3 * 24),
    ]
    assert count_downstream_shuffles(utilisation_df, SCAN_TABLE_PREFIX) == 0


def test_heavily_duplicated_call_is_spread_across_buckets_and_counted_as_one_visit(
    spark, tmp_path
):
    tables = make_single_vessel_tables(
        spark,
        tmp_path / "tables",
        [call(HOME, 1, RISE)] * 3000 + [call(BERTH, 5, DROP)],
    )
    with configured(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        history = store_calls(
            tables.replace(port_calls=tables.port_calls.repartition(24)),
            str(tmp_path / "calls"),
            4,
        )
    assert not isinstance(history.layout, ByShip)
    assert max(count_rows_per_bucket(history.of_ship(1)).values()) < 1500
    assert collect_tuples(
        compute_fleet_utilisation(history, tables.vessel_tonnage)
    ) == [(1, date(2024, 1, 1), "PANAMAX", 24, 72, 0, 0)]


def test_store_calls_overwrites_atomically(spark, tmp_path, monkeypatch):
    location = str(tmp_path / "calls")
    tables = make_single_vessel_tables(
        spark, tmp_path / "tables", [call(HOME, 1, RISE)]
    )
    with pytest.raises(LookupError, match="no calls are stored"):
        stored_calls(spark, location)
    assert (
        store_calls(tables.known_before(datetime(2020, 1, 1)), location).rows.count()
        == 0
    )

    def fail_publish(*_, **__):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Draft, "publish", fail_publish)
        store_calls(tables, location)
    assert stored_calls(spark, location).rows.count() == 0
    store_calls(tables, location)
    assert stored_calls(spark, location).rows.count() == 1


def test_refresh_from_stored_calls_includes_late_arriving_call(
    spark, tmp_path, monkeypatch
):
    vessels = [{"vessel": "SHIP", "imo": 1}, {"vessel": "OTHER", "imo": 2}]
    load_reports = [{**make_report("LOAD", HOME, 10), **vessel} for vessel in vessels]
    port_calls = [
        {**call(FAR, 30, DROP), "vessel": vessel["vessel"]} for vessel in vessels
    ]
    folder = write_fixture_tables(
        tmp_path / "tables",
        vessels=vessels,
        agent_reports=load_reports,
        port_calls=port_calls,
    )
    location = str(tmp_path / "voyages")
    calls_location = str(tmp_path / "calls")
    monkeypatch.setattr(cli, "start_session", lambda: spark)

    def run_refresh(*options):
        cli.main(["update-calls", folder, calls_location])
        cli.main(
            [
                "refresh",
                folder,
                location,
                "--run-time",
                "2025-01-01",
                "--calls",
                calls_location,
                *options,
            ]
        )
        return sorted(
            collect_tuples(
                read_ship_voyages(published(spark, location)).select(
                    "imo", "poi_arrive", "refreshed"
                )
            )
        )

    assert run_refresh() == [(1, FAR, False), (2, FAR, False)]
    late_call = {**call(BERTH, 20, DROP), "vessel": "SHIP"}
    write_rows(
        tmp_path / "tables" / "port_calls.parquet",
        "port_calls",
        [*port_calls, late_call],
    )
    assert run_refresh("--since", "2024-12-31") == [(1, BERTH, True), (2, FAR, False)]
    store_calls(Tables(spark, folder), other_calls_location := str(tmp_path / "others"))
    with pytest.raises(LookupError, match="don't come from the calls"):
        cli.main(
            [
                "refresh",
                folder,
                location,
                "--calls",
                other_calls_location,
                "--since",
                "2024-12-31",
            ]
        )
