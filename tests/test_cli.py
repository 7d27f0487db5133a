"""Tests for the command-line interface."""

from datetime import datetime
from uuid import uuid4

import pytest

from draughtline import cli, published
from draughtline.plans.publish import COVERAGE_LOG, VOYAGES
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    stated,
    collect_tuples,
    write_rows,
    write_tables,
)


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


def test_list_describes_every_query_in_one_line(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_output_path(spark, odd_folder, tmp_path):
    cli.main(
        [
            "query",
            "commodity_catalog",
            odd_folder,
            "--output",
            str(tmp_path / "catalog"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "catalog")),
        stated(odd_folder, "commodity_catalog"),
    )


def test_build_publishes_empty_tables_and_null_coverage_for_empty_input(
    spark, tmp_path
):
    location = str(tmp_path / "out")
    cli.main(
        [
            "build",
            write_tables(tmp_path / "in"),
            location,
            "--run-time",
            "2025-03-01T02:00+02:00",
        ]
    )
    assert collect_tuples(published(spark, location).read(COVERAGE_LOG)) == [
        (datetime(2025, 3, 1), 0, 0, None)
    ]
    assert published(spark, location).read(VOYAGES).isEmpty()


def test_invalid_input_exits_with_error_message(tmp_path):
    folder = write_tables(tmp_path, places=[{"poi": 1}] * 2)
    with pytest.raises(
        SystemExit, match="input refused: places holds poi '1' more than once"
    ):
        cli.main(["query", "validate_inputs", folder])


def test_sql_and_statistics_read_tables_published_with_custom_commodity_and_run_time(
    spark, odd_folder, tmp_path
):
    def run_cli(*command):
        cli.main(
            [
                *command,
                "--commodity",
                "C",
                "--output",
                output_path := str(tmp_path / uuid4().hex),
            ]
        )
        return spark.read.parquet(output_path)

    location = str(tmp_path / "out")
    params = {"commodity": "C", "run_time": "2024-12-01"}
    expected = stated(odd_folder, "build_voyages", **params)
    voyages_df = run_cli(
        "query",
        "build_voyages",
        odd_folder,
        "--location",
        location,
        "--run-time",
        params["run_time"],
    )
    assert_same_rows(voyages_df, expected)
    assert_same_rows(run_cli("sql", location, "SELECT * FROM voyages"), expected)

    write_rows(
        tmp_path / "lookups" / "places.parquet",
        "places",
        generate_edge_case_tables()["places"],
    )
    for name in ("trade_flows", "published_port_balance"):
        result_df = run_cli(
            "query", name, str(tmp_path / "lookups"), "--location", location
        )
        assert result_df.count() > 0
        assert_same_rows(result_df, stated(odd_folder, name, **params))
