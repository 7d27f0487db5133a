"""Tests for atomic publishing, failure recovery, incremental refresh and input validation."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from draughtline import CRUDE, Settings, Tables, publish_voyages, published
from draughtline.cli import all_queries
from draughtline.plans import publish
from draughtline.plans.changes import (
    refresh_ship_voyages,
    read_ship_voyages,
    store_ship_voyages,
)
from draughtline.session import run_concurrently
from draughtline.sources import store
from draughtline.sources.schemas import SCHEMAS, InvalidInput
from draughtline.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)
from draughtline.sources.store import ConcurrentWriteError, Draft, open_version
from tests.support import (
    assert_same_rows,
    create_df,
    sql,
    stated,
    collect_tuples,
    write_tables,
)

DECEMBER = datetime(2024, 12, 1)
STATEMENT_BY_TABLE = {
    publish.VOYAGES: "build_voyages",
    publish.DISCARDS: "discarded_voyages",
    publish.UNMATCHED_LOADS: "unmatched_loads",
    publish.UNMATCHED_DISCHARGES: "unmatched_discharges",
    publish.COVERAGE_LOG: "coverage_stats",
}


def test_failed_run_publishes_nothing_and_can_be_restarted(
    spark, odd_folder, tmp_path, monkeypatch
):
    tables = Tables(spark, odd_folder)
    location = str(tmp_path)
    publish_voyages(
        tables.known_before(DECEMBER), location, Settings(run_time=DECEMBER)
    )

    def fail_on_discards(draft, table, df, replace=Draft.replace):
        if table == publish.DISCARDS:
            raise OSError("stopped")
        return replace(draft, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Draft, "replace", fail_on_discards)
        publish_voyages(tables, location)
    december_params = {"run_time": str(DECEMBER), "known_before": str(DECEMBER)}
    for table, name in STATEMENT_BY_TABLE.items():
        assert_same_rows(
            published(spark, location).read(table),
            stated(odd_folder, name, **december_params),
        )

    publish_voyages(tables, location)
    for table, name in STATEMENT_BY_TABLE.items():
        earlier_entries = (
            [stated(odd_folder, name, **december_params)]
            if table == publish.COVERAGE_LOG
            else []
        )
        expected = pa.concat_tables([*earlier_entries, stated(odd_folder, name)])
        assert_same_rows(published(spark, location).read(table), expected)
    assert published(spark, location, version=1).read(publish.COVERAGE_LOG).count() == 1
    assert published(spark, location, CRUDE).tables == {}


def test_coverage_log_upserts_by_run_time(spark, tmp_path):
    def make_log_df(*entries):
        return create_df(
            spark, "date_run timestamp_ntz, count_total long", list(entries)
        )

    draft = Draft(open_version(spark, str(tmp_path)))
    now = Settings().run_time
    draft.replace(publish.COVERAGE_LOG, make_log_df((DECEMBER, 1), (now, 2)))
    upserted_df = publish.upsert_coverage_log(
        draft.publish(), make_log_df((now, 3)), now
    )
    assert sorted(collect_tuples(upserted_df)) == [(DECEMBER, 1), (now, 3)]


def test_incremental_refresh_matches_full_run_and_is_idempotent(
    spark, odd_folder, tmp_path
):
    tables = Tables(spark, odd_folder)
    location = str(tmp_path)
    since = datetime(2024, 12, 30)
    store_ship_voyages(tables.known_before(since), location)
    seen_files = set(tmp_path.rglob("*.parquet"))
    changed_imos = sql(
        odd_folder,
        f"""
        SELECT imo FROM number_grain_reports WHERE archive_time >= '{since}'
        UNION SELECT imo FROM enrich_port_calls WHERE date_arrive >= '{since}'
        """,
    )
    for _ in range(2):
        stored_df = read_ship_voyages(refresh_ship_voyages(tables, location, since))
        new_files = set(tmp_path.rglob("*.parquet")) - seen_files
        seen_files |= new_files
        rows_written = sum(pq.read_metadata(file).num_rows for file in new_files)
        assert rows_written == stored_df.where("refreshed").count() + len(changed_imos)
        assert_same_rows(
            stored_df.drop("refreshed"),
            stated(odd_folder, "build_voyages").drop_columns("rec_id"),
        )
        refresh_flags = set(collect_tuples(stored_df.select("imo", "refreshed")))
        assert all(
            refreshed == ((imo,) in changed_imos) for imo, refreshed in refresh_flags
        )
        assert {refreshed for _, refreshed in refresh_flags} == {True, False}

    later = datetime(2025, 1, 25)
    later_df = read_ship_voyages(
        refresh_ship_voyages(tables, location, later, Settings(run_time=later))
    )
    expected = stated(odd_folder, "build_voyages", run_time=str(later)).drop_columns(
        ["rec_id", "update_time"]
    )
    assert expected.num_rows < stored_df.count()
    assert_same_rows(later_df.drop("refreshed", "update_time"), expected)


def test_repeated_appends_to_partition_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 2)
    for batch in range(5):
        draft = Draft(open_version(spark, str(tmp_path)))
        appended_df = draft.append(
            "numbers", spark.range(2 * batch, 2 * batch + 2), F.col("id") % 2
        )
        assert appended_df.count() == 2
        version = draft.publish()
    assert sorted(collect_tuples(version.read("numbers", ["1"]))) == [
        (1,),
        (3,),
        (5,),
        (7,),
        (9,),
    ]
    assert len(version.read("numbers").inputFiles()) == 4
    assert open_version(spark, str(tmp_path), 2).read("numbers").count() == 4


def test_rejects_second_concurrent_writer(spark, tmp_path):
    first, second = (Draft(open_version(spark, str(tmp_path))) for _ in range(2))
    first.replace("numbers", spark.range(1))
    second.replace("numbers", spark.range(2))
    first.publish()
    with pytest.raises(ConcurrentWriteError):
        second.publish()
    assert collect_tuples(open_version(spark, str(tmp_path)).read("numbers")) == [(0,)]
    [orphaned_dir] = open_version(spark, str(tmp_path)).unused_folders()
    assert spark.read.parquet(orphaned_dir).count() == 2


@pytest.mark.parametrize(
    "columns",
    [
        {"vessel": ["A"], "imo": pa.array([1], pa.int32())},
        {"vessel": ["A"]},
        {"vessel": ["A"], "imo": [1], "flag": ["AA"]},
    ],
)
def test_rejects_table_with_schema_mismatch(spark, tmp_path, columns):
    folder = write_tables(tmp_path / "tables")
    pq.write_table(pa.table(columns), f"{folder}/vessels.parquet")
    with pytest.raises(InvalidInput, match="vessels differs"):
        publish_voyages(Tables(spark, folder), str(tmp_path / "out"))
    with pytest.raises(InvalidInput, match="vessels differs"):
        Tables(spark, vessels=spark.createDataFrame(pa.table(columns)))


INPUT_CORRUPTIONS = {
    "lacks": lambda reports: reports.drop_columns("quantity"),
    "renames": lambda reports: reports.rename_columns({"quantity": "tonnes"}),
    "retypes": lambda reports: reports.drop_columns("quantity").append_column(
        "quantity", pa.array([], pa.float64())
    ),
}


@pytest.mark.parametrize("sound_files", [1, 12])
@pytest.mark.parametrize("fault", INPUT_CORRUPTIONS)
def test_rejects_single_invalid_file_among_valid_files(
    spark, tmp_path, fault, sound_files
):
    (reports_dir := tmp_path / "agent_reports.parquet").mkdir()
    for table, schema in SCHEMAS.items():
        if table != "agent_reports":
            pq.write_table(
                to_arrow_schema(schema).empty_table(), tmp_path / f"{table}.parquet"
            )
    reports = to_arrow_schema(SCHEMAS["agent_reports"]).empty_table()
    for i in range(sound_files):
        pq.write_table(reports, reports_dir / f"early {i}.parquet")
    Tables(spark, str(tmp_path)).require_valid("agent_reports")

    pq.write_table(INPUT_CORRUPTIONS[fault](reports), reports_dir / "late.parquet")
    for name in ("validate_inputs", "prepare_reports", "build_voyages"):
        with pytest.raises(
            InvalidInput, match="agent_reports differs.*quantity.*late.parquet"
        ):
            all_queries()[name](spark, str(tmp_path))


@pytest.mark.parametrize(
    ("table", "row"),
    [
        ("vessels", {"vessel": "A"}),
        ("vessel_tonnage", {"imo": 1}),
        ("places", {"poi": 1}),
        ("countries", {"un_code": "AA"}),
    ],
)
def test_rejects_duplicate_lookup_key(spark, tmp_path, table, row):
    with pytest.raises(InvalidInput, match=f"{table} holds"):
        Tables(spark, write_tables(tmp_path, **{table: [row, row]})).require_valid()


def test_materialize_writes_to_checkpoint_dir(spark):
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        base_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(
            materialize(spark.range(3), "numbers").inputFiles()[0].removeprefix("file:")
        )

    outer_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(path.exists() for path in scoped_files)
    assert [
        path.exists() for path in (outer_file, *scoped_files, write_scratch_file())
    ] == [True, False, False, True]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "numbers")
