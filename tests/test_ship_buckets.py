"""Tests that bucketing non-skewed ships in large runs avoids shuffles without changing results."""

from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from draughtline import Tables, VoyageRun, publish_voyages, store_calls
from draughtline.diagnostics.consistency import find_quantity_mismatches
from draughtline.learning import passages
from draughtline.operators.timeline import HOT_KEY_ROWS_SETTING
from draughtline.plans.queries import voyage_changes
from draughtline.plans.run import MAX_SHIP_REPORTS
from draughtline.plans.workings import Workings
from draughtline.quality.repairs import REPAIR_EFFECTS, publish_repaired
from draughtline.session import configured
from draughtline.settings import Settings
from draughtline.sources.buckets import Buckets
from draughtline.trade.movements import reconcile_movements
from draughtline.voyages.history import _bucket_count
from draughtline.voyages.links import PASSAGE_COLUMNS
from tests.support import assert_same_rows, count_downstream_shuffles, stated
from tests.test_publishing import STATEMENT_BY_TABLE

# Matches the scan of any bucketed table.
SCAN_TABLE_PREFIX = "default.buckets_"
# Disable automatic broadcast joins and make one ship in the edge-case tables a hot key.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "600",
}


def with_broadcast_lookups(tables):
    lookup_names = ("places", "place_cargo", "countries", "port_aliases")
    return tables.replace(
        **{name: F.broadcast(getattr(tables, name)) for name in lookup_names}
    )


@contextmanager
def noting_writes():
    """Yield a list that captures each DataFrame written to a bucketed table within the context."""
    writes, write = [], Buckets.write
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Buckets,
            "write",
            lambda spec, df, path: writes.append(df) or write(spec, df, path),
        )
        yield writes


@pytest.fixture(scope="module", autouse=True)
def large(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="module")
def run(spark, odd_folder):
    run = VoyageRun(with_broadcast_lookups(Tables(spark, odd_folder)))
    run.build("prepared")
    return run


def test_non_skewed_ships_are_matched_without_shuffle(spark, run, odd_folder):
    with noting_writes() as writes:
        run.build("set_aside")
    assert run.busy.exist
    assert [count_downstream_shuffles(df, SCAN_TABLE_PREFIX) for df in writes] == [
        0
    ] * 11
    assert_same_rows(run.voyages, stated(odd_folder, "build_voyages"))
    assert spark.sql("SHOW TABLES LIKE 'buckets_*'").isEmpty()


def test_restart_reuses_buckets_from_interrupted_run(spark, odd_folder, tmp_path):
    def interrupt_on_coverage_log(table):
        if table == "coverage_log":
            raise InterruptedError

    tables = Tables(spark, odd_folder)
    with noting_writes() as initial_writes, pytest.raises(InterruptedError):
        publish_voyages(
            tables,
            str(tmp_path),
            progress=interrupt_on_coverage_log,
            keep_workings=True,
        )
    with noting_writes() as restart_writes:
        version = publish_voyages(tables, str(tmp_path), keep_workings=True)
    assert initial_writes and not restart_writes
    for table, name in STATEMENT_BY_TABLE.items():
        assert_same_rows(version.read(table), stated(odd_folder, name))
    assert_same_rows(
        VoyageRun.behind(version).voyages, stated(odd_folder, "build_voyages")
    )


def test_ship_exceeding_report_limit_is_excluded_from_buckets(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    skewed_df = (
        tables.agent_reports.where("imo > 0")
        .limit(1)
        .crossJoin(spark.range(MAX_SHIP_REPORTS + 1))
        .drop("id")
    )
    with configured(spark, {HOT_KEY_ROWS_SETTING: "50000"}):
        assert not VoyageRun(tables).busy.exist
        assert VoyageRun(tables.replace(agent_reports=skewed_df)).busy.exist


def test_movement_reconciliation_does_not_shuffle_buckets(run, odd_folder):
    assert count_downstream_shuffles(reconcile_movements(run), SCAN_TABLE_PREFIX) == 0
    assert_same_rows(reconcile_movements(run), stated(odd_folder, "cargo_movements"))


def test_as_of_run_reuses_buckets(run, odd_folder):
    earlier_run = run.as_of(datetime(2024, 12, 1))
    assert set(earlier_run.tracked_calls.inputFiles()) == set(
        run.tracked_calls.inputFiles()
    )
    expected = stated(
        odd_folder, "build_voyages", run_time="2024-12-01", known_before="2024-12-01"
    )
    assert_same_rows(
        earlier_run.voyages.drop("rec_id"), expected.drop_columns("rec_id")
    )


def test_repairs_shuffle_reports_but_not_calls(spark, run, odd_folder, tmp_path):
    with noting_writes() as writes:
        version = publish_repaired(run, str(tmp_path))
    shuffled_columns = [
        df.columns for df in writes if count_downstream_shuffles(df, SCAN_TABLE_PREFIX)
    ]
    assert [set(columns) for columns in shuffled_columns] == [
        {*run.numbered.columns, "log"}
    ]
    with configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "10m", HOT_KEY_ROWS_SETTING: "50000"},
    ):
        unbucketed = publish_repaired(
            VoyageRun(Tables(spark, odd_folder)), str(tmp_path / "undivided")
        )
    assert_same_rows(
        version.read(REPAIR_EFFECTS), unbucketed.read(REPAIR_EFFECTS).toArrow()
    )


def test_ship_that_becomes_hot_key_after_corrections_is_excluded_from_buckets(
    spark, run
):
    skewed_df = (
        run.numbered.crossJoin(spark.range(10))
        .drop("id")
        .withColumn("imo", F.lit(7).cast("long"))
    )
    assert skewed_df.where(run.busy.holds_row()).isEmpty()
    assert skewed_df.where(~run.with_reports(skewed_df).busy.holds_row()).isEmpty()


def test_voyage_changes_do_not_rebucket_inputs(spark, run, odd_folder, monkeypatch):
    monkeypatch.setattr(VoyageRun, "over", lambda *_: run)
    with noting_writes() as writes:
        assert_same_rows(
            voyage_changes(spark, odd_folder), stated(odd_folder, "voyage_changes")
        )
    assert {count_downstream_shuffles(df, SCAN_TABLE_PREFIX) for df in writes} == {0}


def test_quantity_mismatch_detection_does_not_shuffle_buckets(spark, run, odd_folder):
    run.build("shared")
    with noting_writes() as writes:
        mismatches_df = find_quantity_mismatches(run)
    assert len(writes) > 1
    assert {
        count_downstream_shuffles(df, SCAN_TABLE_PREFIX)
        for df in [*writes, mismatches_df]
    } == {0}
    with configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "10m", HOT_KEY_ROWS_SETTING: "50000"},
    ):
        unbucketed = find_quantity_mismatches(
            VoyageRun(Tables(spark, odd_folder))
        ).toArrow()
    assert unbucketed.num_rows > 0
    assert_same_rows(mismatches_df, unbucketed)


def test_stored_calls_are_matched_using_existing_buckets(spark, odd_folder, tmp_path):
    tables = Tables(spark, odd_folder)
    run = VoyageRun(
        with_broadcast_lookups(tables), history=store_calls(tables, str(tmp_path), 3)
    )
    with noting_writes() as writes:
        run.build("unloading_visits", "loading_calls")
    assert [count_downstream_shuffles(df, "default.calls_") for df in writes] == [0, 0]
    assert count_downstream_shuffles(run.discharge_anchors, SCAN_TABLE_PREFIX) == 0
    assert count_downstream_shuffles(run.trimmed, "default.calls_") == 0
    assert_same_rows(run.voyages, stated(odd_folder, "build_voyages"))


def test_stored_call_bucket_size_is_bounded(spark):
    for num_calls in (30_000_000, 200_000_000):
        assert num_calls / _bucket_count(spark.range(num_calls)) <= 500_000


def test_replay_matches_standalone_run_and_caches_inputs_for_next_run(
    spark, odd_folder, tmp_path
):
    tables = Tables(spark, odd_folder)
    december_settings = Settings(run_time=datetime(2024, 12, 1))
    replayed = publish_voyages(
        tables, str(tmp_path), december_settings, keep_workings=True, replay=True
    )
    for table, name in STATEMENT_BY_TABLE.items():
        expected = stated(
            odd_folder, name, run_time="2024-12-01", known_before="2024-12-01"
        )
        assert_same_rows(replayed.read(table), expected)
    next_run = VoyageRun(
        tables, workings=Workings.of(tables, Settings(), replayed.location)
    )
    with noting_writes() as writes:
        next_run.build("prepared")
    assert not writes
    assert not next_run.numbered.where("archive_time >= '2024-12-01'").isEmpty()


def test_anomaly_ranking_features_do_not_shuffle_buckets(run, monkeypatch):
    captured, materialize = {}, passages.materialize
    monkeypatch.setattr(
        passages,
        "materialize",
        lambda df, name: materialize(captured.setdefault(name, df), name),
    )
    ranked_df = passages.rank_anomalous_voyages(run)
    key_columns = ("rec_id", "imo", *PASSAGE_COLUMNS)
    assert count_downstream_shuffles(captured["voyages"], SCAN_TABLE_PREFIX) == 0
    assert_same_rows(
        ranked_df.select(*key_columns),
        run.shared.select(*key_columns).distinct().toArrow(),
    )
