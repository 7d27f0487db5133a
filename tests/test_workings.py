"""Test that cached stages support queries on a published run and that later runs reuse exactly those still valid."""

import json
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from draughtline import Settings, Tables, VoyageRun, cli, publish_voyages, published
from draughtline.plans.publish import VOYAGES
from draughtline.plans.workings import LOOKUP_TABLES, STAGES, Workings
from draughtline.settings import DraughtRule
from draughtline.sources.store import Draft
from draughtline.voyages import cleanup
from draughtline.voyages.history import store_calls
from draughtline.voyages.links import MANUAL_NOTE, OPEN_NOTE
from tests.small_world import (
    BERTH,
    DROP,
    FAR,
    SAME_REGION,
    call,
    make_report,
    write_fixture_tables,
)
from tests.support import assert_same_rows, day, stated, collect_tuples, write_rows

SQL_CHECKED_QUERIES = [
    "unmatched_reasons",
    "coverage_breakdown",
    "destination_diversions",
    "unreported_voyages",
]
SQL_CHECKED_QUERIES += ["override_agreement", "infer_port_aliases", "rule_yield"]
MODEL_QUERIES = [
    "predict_direction",
    "predict_destination",
    "learn_discharge_choice",
    "score_unusual_voyages",
]
CALL_STAGES = {"tracked_calls", "unloading_visits", "loading_calls"}
FINAL_STAGES = {"shared", "set_aside"}
OVERRIDE_DEPENDENT_STAGES = {"manual", "screened", "marked", *FINAL_STAGES}


@pytest.fixture(scope="module")
def location(spark, odd_folder, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "start_session", lambda: spark)
        cli.main(
            [
                "build",
                odd_folder,
                output_dir,
                "--run-time",
                "2025-01-01",
                "--keep-workings",
            ]
        )
    return output_dir


@pytest.fixture
def world(tmp_path):
    """Write input tables for two vessels: one discharges far from its declared port, the other has just departed."""
    return write_fixture_tables(
        tmp_path / "tables",
        vessels=[{"vessel": "ONE", "imo": 1}],
        port_calls=[{"vessel": "ONE", **call(FAR, 120, DROP)}],
        agent_reports=[
            {"imo": 1, **make_report("LOAD")},
            {"imo": 2, **make_report("LOAD", at=360)},
        ],
    )


def written(output_dir):
    """Map each data directory in the stage cache to its table name."""
    return {
        data_dir: data_dir.name.split("-")[0]
        for data_dir in Path(output_dir).glob("commodity-R/workings/*/data/*")
    }


@pytest.mark.parametrize("name", SQL_CHECKED_QUERIES)
def test_query_matches_reference_sql_without_input_tables(
    spark, odd_folder, location, tmp_path, name
):
    assert_same_rows(
        cli.all_queries()[name](spark, str(tmp_path), location),
        stated(odd_folder, name),
    )


@pytest.mark.parametrize(
    "name", ["quantity_mismatches", "balance_trade_matrix", "predict_quantity"]
)
def test_estimates_from_cached_stages_match_estimates_from_inputs(
    spark, odd_folder, location, tmp_path, name
):
    query = cli.all_queries()[name]
    assert_same_rows(
        query(spark, str(tmp_path), location), query(spark, odd_folder).toArrow()
    )


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_model_trains_from_cached_stages_only(spark, location, tmp_path, name):
    assert collect_tuples(cli.all_queries()[name](spark, str(tmp_path), location))


def test_stages_restored_from_publication_match_fresh_run(spark, odd_folder, location):
    restored_run = VoyageRun.behind(published(spark, location))
    fresh_run = VoyageRun.over(spark, odd_folder)
    for stage in (
        "prepared",
        "declared",
        "voyages",
        "discards",
        "unmatched_loads",
        "coverage",
    ):
        assert_same_rows(
            getattr(restored_run, stage), getattr(fresh_run, stage).toArrow()
        )


def test_run_from_call_history_caches_tracked_calls(spark, world, tmp_path):
    tables = Tables(spark, world)
    history = store_calls(tables, str(tmp_path / "calls"), buckets=2)
    run = VoyageRun.behind(
        publish_voyages(
            tables, str(tmp_path / "published"), history=history, keep_workings=True
        )
    )
    assert collect_tuples(run.tracked_calls.select("imo", "poi")) == [(1, FAR)]
    assert set(collect_tuples(run.voyages.select("imo", "poi_arrive"))) == {
        (1, FAR),
        (2, None),
    }


def test_restoring_run_without_cached_stages_raises(spark, tmp_path):
    publication = Draft(published(spark, str(tmp_path))).publish(workings=None)
    with pytest.raises(LookupError, match="kept its workings"):
        VoyageRun.behind(publication)


def test_settings_round_trip_through_json():
    rule = DraughtRule(5, Decimal("0.25"), Decimal("0.125"))
    settings = Settings(
        "C",
        day(3.3),
        timedelta(hours=7, microseconds=1),
        draught=rule,
        blank_placeholders=True,
    )
    assert (
        Settings.from_description(json.loads(json.dumps(settings.described())))
        == settings
    )


def test_input_or_settings_change_invalidates_dependent_stages(spark, world):
    def compute_digests(settings=Settings(), **table_overrides):
        return Workings.of(
            Tables(spark, world, **table_overrides), settings, "anywhere"
        ).digests

    def diff_digests(before, after):
        return {name for name in before if before[name] != after[name]}

    baseline = compute_digests()
    assert (
        diff_digests(baseline, compute_digests(Settings(run_time=day(500))))
        == FINAL_STAGES
    )
    assert diff_digests(
        baseline, compute_digests(Settings(horizon=timedelta(days=3)))
    ) == set(STAGES)
    assert diff_digests(
        baseline, compute_digests(port_calls=Tables(spark, world).port_calls)
    ) == set(STAGES) - {"numbered"}
    write_rows(Path(world, "agent_reports.parquet"), "agent_reports", [])
    assert diff_digests(baseline, compute_digests()) == set(STAGES) - CALL_STAGES
    write_rows(Path(world, "places.parquet"), "places", [])
    assert diff_digests(baseline, compute_digests()) == {*STAGES, "places"}


def test_interrupted_run_resumes_and_new_overrides_rebuild_only_dependent_stages(
    spark, world, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def collect_arrivals(voyages_df):
        return set(collect_tuples(voyages_df.select("imo", "poi_arrive", "note")))

    output_dir = str(tmp_path / "published")
    settings = Settings(horizon=timedelta(days=30))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cleanup, "share_quantity", raise_interrupted)
        publish_voyages(Tables(spark, world), output_dir, settings, keep_workings=True)
    partial_cache = written(output_dir)
    assert (published(spark, output_dir).number, set(partial_cache.values())) == (
        0,
        set(STAGES) - FINAL_STAGES,
    )

    first_version = publish_voyages(
        Tables(spark, world), output_dir, settings, keep_workings=True
    )
    full_cache = written(output_dir)
    assert sorted(
        full_cache[data_dir] for data_dir in full_cache.keys() - partial_cache
    ) == sorted([*FINAL_STAGES, *LOOKUP_TABLES])
    rule_based_arrivals = {
        (1, FAR, "FIND DISCHARGE BY 1ST ARRIVAL WITH DRAFT"),
        (2, None, OPEN_NOTE),
    }
    assert collect_arrivals(first_version.read(VOYAGES)) == rule_based_arrivals

    override = {
        "imo": 1,
        "operation_date": day(100).date(),
        "port": "Home",
        "date_arrive": day(110),
    }
    overrides = [{**override, "poi": poi} for poi in (BERTH, SAME_REGION)]
    write_rows(Path(world, "voyage_overrides.parquet"), "voyage_overrides", overrides)
    second_version = publish_voyages(
        Tables(spark, world),
        output_dir,
        replace(settings, run_time=day(500)),
        keep_workings=True,
    )
    rebuilt_stages = [
        name
        for data_dir, name in written(output_dir).items()
        if data_dir not in full_cache
    ]
    assert sorted(rebuilt_stages) == sorted(OVERRIDE_DEPENDENT_STAGES)
    assert collect_arrivals(second_version.read(VOYAGES)) == {
        (1, BERTH, MANUAL_NOTE),
        (1, SAME_REGION, MANUAL_NOTE),
    }

    previous_run = VoyageRun.behind(published(spark, output_dir, version=1))
    assert (previous_run.settings, collect_arrivals(previous_run.voyages)) == (
        settings,
        rule_based_arrivals,
    )
