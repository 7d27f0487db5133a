"""Published tables are readable from an independent Spark session under stable catalog names."""

from contextlib import suppress
from datetime import datetime
from itertools import count
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from draughtline import CRUDE, Settings, Tables, cli, publish_voyages
from draughtline.plans.publish import OUTPUTS
from draughtline.sources.names import Namespace, NamespaceTaken
from draughtline.sources.store import Draft, open_version
from tests.support import assert_same_rows, stated, collect_tuples
from tests.test_publishing import STATEMENT_BY_TABLE


@pytest.fixture
def names(spark):
    return Namespace(spark, f"space_{uuid4().hex}")


def publish_test_tables(spark, location, num_rows):
    draft = Draft(open_version(spark, str(location)))
    for table in ("first", "second"):
        draft.replace(table, spark.range(num_rows, numPartitions=1))
    return draft.publish()


def get_row_counts(reader, namespace):
    counts_sql = ", ".join(
        f"(SELECT count(*) FROM {namespace.name}.{table})"
        for table in ("first", "second")
    )
    return tuple(reader.sql(f"SELECT {counts_sql}").first())


def test_job_exposes_all_output_tables_to_other_sessions(
    spark, odd_folder, tmp_path, names, monkeypatch
):
    reader = spark.newSession()
    location = str(tmp_path)
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    cli.main(
        [
            "build",
            odd_folder,
            location,
            "--run-time",
            "2025-01-01",
            "--namespace",
            names.name,
        ]
    )
    assert tuple(STATEMENT_BY_TABLE) == OUTPUTS
    for table, name in STATEMENT_BY_TABLE.items():
        assert_same_rows(
            reader.table(f"{names.name}.{table}"), stated(odd_folder, name)
        )
    assert collect_tuples(reader.table(f"{names.name}.publication")) == [
        (1, datetime(2025, 1, 1), f"{location}/commodity-R")
    ]

    cli.main(["name", location, f"{names.name}_again", "--version", "1"])
    assert_same_rows(
        reader.table(f"{names.name}_again.voyages"), stated(odd_folder, "build_voyages")
    )
    with pytest.raises(NamespaceTaken, match="commodity-R"):
        publish_voyages(
            Tables(spark, odd_folder), location, Settings(CRUDE), namespace=names.name
        )
    assert not (tmp_path / "commodity-C").exists()


def test_views_track_registered_version_and_support_rollback(spark, tmp_path, names):
    reader = spark.newSession()
    location = tmp_path / "the agents' tables"
    old_version = publish_test_tables(spark, location, 3)
    names.show(old_version)
    assert get_row_counts(reader, names) == (3, 3)
    new_version = publish_test_tables(spark, location, 5)
    assert get_row_counts(reader, names) == (3, 3)
    names.show(new_version)
    assert get_row_counts(reader, names) == (5, 5)
    assert len(reader.table(f"{names.name}.first").inputFiles()) == 1

    history = reader.sql(
        f"SELECT version, count(*) FROM {names.name}.first_versions GROUP BY version"
    )
    assert sorted(collect_tuples(history)) == [(1, 3), (2, 5)]
    names.show(old_version)
    assert get_row_counts(reader, names) == (3, 3)
    names.show(publish_test_tables(spark, location, 0))
    assert get_row_counts(reader, names) == (0, 0)


def test_version_switch_is_atomic_when_any_statement_fails(
    spark, tmp_path, names, monkeypatch
):
    reader, observed_counts = spark.newSession(), []
    names.show(publish_test_tables(spark, tmp_path, 3))
    new_version = publish_test_tables(spark, tmp_path, 5)
    finished = False
    while not finished:
        statement_counter = count()

        def run_sql_or_fail(
            session,
            *args,
            original_fn=SparkSession.sql,
            statement_counter=statement_counter,
        ):
            if next(statement_counter) == len(observed_counts):
                raise OSError("stopped")
            return original_fn(session, *args)

        with monkeypatch.context() as patch, suppress(OSError):
            patch.setattr(SparkSession, "sql", run_sql_or_fail)
            names.show(new_version)
            finished = True
        observed_counts.append(get_row_counts(reader, names))
    assert set(observed_counts) == {(3, 3), (5, 5)}
    assert observed_counts == sorted(observed_counts)


def test_does_not_overwrite_unrelated_views(spark, tmp_path, names):
    spark.sql(f"CREATE NAMESPACE {names.name}")
    spark.sql(f"CREATE VIEW {names.name}.second AS SELECT 'mine' AS owner")
    with pytest.raises(NamespaceTaken, match="already holds second"):
        names.show(publish_test_tables(spark, tmp_path, 3))
    assert collect_tuples(spark.table(f"{names.name}.second")) == [("mine",)]


def test_rejects_schema_mismatch_empty_location_and_invalid_name(
    spark, tmp_path, names
):
    with pytest.raises(LookupError, match="nothing is published"):
        names.show(open_version(spark, str(tmp_path)))
    names.show(old_version := publish_test_tables(spark, tmp_path, 3))
    draft = Draft(old_version)
    draft.replace("second", spark.range(5).toDF("renamed"))
    with pytest.raises(NamespaceTaken, match="other columns"):
        names.show(draft.publish())
    assert get_row_counts(spark, names) == (3, 3)
    with pytest.raises(ValueError, match="letters, digits"):
        Namespace(spark, "grain`; --")
