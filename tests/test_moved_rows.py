"""Stages around the voyage job minimize shuffles and storage without changing their results."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from draughtline import Tables
from draughtline.operators import joins
from draughtline.operators.timeline import HOT_KEY_ROWS_SETTING
from draughtline.plans import queries as job_queries
from draughtline.plans.changes import _filter_to_ships
from draughtline.session import configured
from draughtline.settings import Settings
from draughtline.sources.store import Draft, open_version
from draughtline.trade import movements, queries
from draughtline.trade import publish as statistics
from draughtline.trade.ports import port_balance
from draughtline.voyages import calls as port_calls
from tests.support import (
    assert_same_rows,
    create_df,
    count_downstream_shuffles,
    stated,
    collect_tuples,
)
from tests.test_publishing import STATEMENT_BY_TABLE
from tests.test_scaling import get_executed_plan


@pytest.fixture(autouse=True)
def nothing_broadcast_unasked(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def places(spark, odd_folder):
    return F.broadcast(Tables(spark, odd_folder).places)


@pytest.fixture(scope="module")
def publication(spark, odd_folder, tmp_path_factory):
    """Publish the five output tables as computed by the reference SQL."""
    folder = tmp_path_factory.mktemp("stated")
    draft = Draft(open_version(spark, f"{folder}/commodity-R"))
    for table, name in STATEMENT_BY_TABLE.items():
        pq.write_table(stated(odd_folder, name), folder / table)
        draft.replace(table, spark.read.parquet(str(folder / table)))
    return draft.publish(run_time=datetime(2025, 1, 1).isoformat())


def test_stored_voyages_are_shuffled_once_without_skew(
    spark, publication, places, odd_folder
):
    for hot_key_threshold, expected_shuffles in (("50000", 1), ("20", 2)):
        with configured(spark, {HOT_KEY_ROWS_SETTING: hot_key_threshold}):
            result = movements.build_movements_from_stored(
                publication.read("voyages"), places
            )
        assert count_downstream_shuffles(result, "data/voyages-") == expected_shuffles
        assert_same_rows(result, stated(odd_folder, "cargo_movements"))


def test_ledger_is_built_without_joining_movements_to_origins(
    publication, places, odd_folder, monkeypatch
):
    ledgers = []
    original_fn = statistics.monthly_ledger
    monkeypatch.setattr(
        statistics,
        "monthly_ledger",
        lambda *args: ledgers.append(original_fn(*args)) or ledgers[0],
    )
    version = statistics.publish_statistics(publication, places)
    assert "Join" not in get_executed_plan(ledgers[0])
    assert_same_rows(
        version.read(statistics.LEDGER), stated(odd_folder, "publish_trade_statistics")
    )
    assert_same_rows(
        version.read(statistics.ORIGINS), stated(odd_folder, "trace_cargo_origins")
    )


@pytest.mark.parametrize(("words", "most"), [(1 << 18, 1_010), (2, 10_000)])
def test_prefilter_has_no_false_negatives_or_shuffles_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    keys = [(None,), *((key,) for key in range(10, 10_000, 10))]
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS key")
    filtered_df = joins.prefilter_by_keys(
        df, create_df(spark, "key long", keys * 2), "key"
    )
    assert count_downstream_shuffles(filtered_df, "Range") == 0
    assert set(keys) <= set(collect_tuples(filtered_df))
    assert filtered_df.count() <= most


def test_refresh_does_not_shuffle_calls_of_unchanged_vessels(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    calls = tables.port_calls.join(tables.vessels, "vessel")
    imo = calls.agg(F.min("imo")).first()[0]
    filtered_tables = _filter_to_ships(
        tables, create_df(spark, "imo long", [(imo,), (None,)])
    )
    assert (
        count_downstream_shuffles(filtered_tables.port_calls, "port_calls.parquet") == 0
    )
    assert_same_rows(
        filtered_tables.port_calls,
        calls.where(F.col("imo") == imo).drop("imo").toArrow(),
    )
    assert_same_rows(
        filtered_tables.agent_reports,
        tables.agent_reports.where(f"imo = {imo} OR imo IS NULL").toArrow(),
    )


def test_cargo_chains_are_traversed_by_numeric_id(
    spark, publication, places, odd_folder, monkeypatch
):
    edge_dtypes = []
    original_fn = movements.follow_to_end
    monkeypatch.setattr(
        movements,
        "follow_to_end",
        lambda edges: edge_dtypes.append(edges.dtypes) or original_fn(edges),
    )
    with configured(spark, {HOT_KEY_ROWS_SETTING: "20"}):
        origins = movements.trace_origins(
            movements.build_movements(publication.read("voyages"), places), places
        )
    assert edge_dtypes == [[("source", "bigint"), ("target", "bigint")]]
    assert_same_rows(origins, stated(odd_folder, "trace_cargo_origins"))


def test_party_lists_are_shuffled_once_when_joined_to_movements(
    spark, publication, odd_folder, monkeypatch
):
    captured_args = []
    original_fn = queries.company_flows
    monkeypatch.setattr(
        queries,
        "company_flows",
        lambda *args: captured_args.extend(args) or original_fn(*args),
    )
    result = queries.company_trade_flows(
        spark, odd_folder, publication.location.removesuffix("/commodity-R")
    )
    assert (
        count_downstream_shuffles(
            spark.range(9).toDF("rec_id").join(captured_args[1], "rec_id"),
            "data/voyages-",
        )
        == 1
    )
    assert_same_rows(result, stated(odd_folder, "company_trade_flows"))


def test_port_balance_reconciles_voyages_once_for_departures_and_arrivals(
    publication, places, odd_folder
):
    balance = port_balance(publication, places)
    assert (
        sum(
            "FileScan" in line and "charterer" in line
            for line in get_executed_plan(balance).splitlines()
        )
        == 1
    )
    assert_same_rows(balance, stated(odd_folder, "published_port_balance"))


def test_calls_of_other_vessels_are_not_shuffled_for_imo_lookup(
    spark, odd_folder, monkeypatch
):
    join_inputs = []
    original_fn = port_calls.with_ship
    monkeypatch.setattr(
        port_calls,
        "with_ship",
        lambda calls, tables: join_inputs.append(calls) or original_fn(calls, tables),
    )
    tables = Tables(spark, odd_folder)
    result = port_calls.cargo_calls(
        tables.replace(vessels=tables.vessels.where("imo % 2 = 0")), Settings()
    )
    expected_count = (
        tables.port_calls.join(tables.vessels, "vessel").where("imo % 2 = 0").count()
    )
    assert (
        0
        < expected_count
        == result.count()
        == join_inputs[0].count()
        < tables.port_calls.count()
    )
    assert count_downstream_shuffles(join_inputs[0], "port_calls.parquet") == 0


@pytest.mark.parametrize("name", STATEMENT_BY_TABLE.values())
def test_published_tables_use_zstd_compression(spark, odd_folder, name):
    footers = map(
        pq.read_metadata, getattr(job_queries, name)(spark, odd_folder).inputFiles()
    )
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
