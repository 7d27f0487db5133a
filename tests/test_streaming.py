"""Tests that streaming jobs converge to the batch result regardless of micro-batch boundaries and restarts."""

import shutil
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from draughtline import Tables
from draughtline.cli import all_queries
from draughtline.session import configured
from draughtline.sources import store
from draughtline.sources.schemas import SCHEMAS
from draughtline.sources.store import Draft, Version, open_version
from draughtline.sources.tables import BATCH_BYTES_SETTING
from draughtline.streaming import queries
from draughtline.streaming.calls import BEST_CALLS, keep_best_calls
from draughtline.streaming.live import BUCKETS_SETTING
from draughtline.streaming.reports import REJECTED_REPORTS
from draughtline.streaming.sink import KEPT_VERSIONS_SETTING
from draughtline.voyages.reports import OPERATION_KEY
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, day, sql, stated, collect_tuples, write_rows

STREAMING_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}
EVENT_TIME_COLUMNS = {"port_calls": "date_arrive", "agent_reports": "archive_time"}


def split_into_batches(rows, time_col):
    """Split rows into three batches by event time, assigning about 20% of those after day 150 at random."""
    rng, batches = Random(1), [[], [], []]
    for row in rows:
        on_time_batch = (row[time_col] > day(200)) + (row[time_col] > day(310))
        batches[
            (
                rng.randrange(3)
                if rng.random() < 0.2 and row[time_col] > day(150)
                else on_time_batch
            )
        ].append(row)
    return batches


def deliver(input_dir, batch_id, table, rows):
    write_rows(
        input_dir / f"{table}.parquet" / f"delivery-{batch_id}.parquet", table, rows
    )


def count_stored_rows(store_dir):
    return sum(
        pq.read_metadata(file).num_rows for file in store_dir.glob("data/**/*.parquet")
    )


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_batch_result_and_late_data_writes_few_rows(
    spark, odd_folder, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 2)
    tables = generate_edge_case_tables()
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "stored")
    for table in tables.keys() - EVENT_TIME_COLUMNS.keys():
        write_rows(input_dir / f"{table}.parquet", table, tables[table])
    for batch_id in range(3):
        for table, time_col in EVENT_TIME_COLUMNS.items():
            deliver(
                input_dir,
                batch_id,
                table,
                split_into_batches(tables[table], time_col)[batch_id],
            )
        result_df = STREAMING_QUERIES[name](spark, str(input_dir), location)
    assert_same_rows(result_df, stated(odd_folder, name))

    version = open_version(spark, location)
    assert version.number == 3
    if REJECTED_REPORTS.name in version.tables:
        incomplete = [
            row
            for row in tables["agent_reports"]
            if any(row[column] is None for column in OPERATION_KEY)
        ]
        assert REJECTED_REPORTS.read(version).count() == len(incomplete) > 0

    monkeypatch.undo()
    count_before = count_stored_rows(tmp_path / "stored")
    for table, time_col in EVENT_TIME_COLUMNS.items():
        deliver(input_dir, 3, table, [{**tables[table][0], time_col: day(-30)}])
    STREAMING_QUERIES[name](spark, str(input_dir), location)
    assert (
        count_stored_rows(tmp_path / "stored") - count_before <= 5 < count_before / 20
    )


@pytest.mark.parametrize(
    "name", ["stream_daily_cargo_calls", "stream_port_stays", "stream_track_voyages"]
)
def test_late_row_reads_small_fraction_of_stored_rows(
    spark, sample_folder, tmp_path, monkeypatch, name
):
    input_dir = tmp_path / "inbox"
    location = tmp_path / "stored"
    for table in SCHEMAS:
        (input_dir / f"{table}.parquet").mkdir(parents=True)
        shutil.copyfile(
            f"{sample_folder}/{table}.parquet",
            input_dir / f"{table}.parquet" / "history.parquet",
        )
    STREAMING_QUERIES[name](spark, str(input_dir), str(location))
    stored_count = count_stored_rows(location)
    files_read = set()

    def read_and_capture_files(version, *args, read=Version.read):
        df = read(version, *args)
        files_read.update(df.inputFiles() if version.number == 1 else [])
        return df

    columns = SCHEMAS["port_calls"].names
    old_discharges = "classify_cargo_calls WHERE unloads_grain AND draught_drop AND imo > 0 AND month(date_arrive) = 4"
    [row] = sql(
        sample_folder,
        f"SELECT {', '.join(columns)} FROM {old_discharges} ORDER BY date_arrive LIMIT 1",
    )
    late_call = dict(zip(columns, row, strict=True))
    deliver(
        input_dir,
        1,
        "port_calls",
        [{**late_call, "date_arrive": late_call["date_arrive"] - timedelta(hours=1)}],
    )
    monkeypatch.setattr(Version, "read", read_and_capture_files)
    STREAMING_QUERIES[name](spark, str(input_dir), str(location))
    assert (
        0
        < sum(pq.read_metadata(file).num_rows for file in files_read)
        < 0.02 * stored_count
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_failed_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, after_publishing
):
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "stored")
    open_call = {"vessel": "SHIP", "poi": 1, "date_arrive": day(5)}
    deliver(
        input_dir,
        0,
        "port_calls",
        [{**open_call, "date_depart": day(6)}, {**open_call, "date_arrive": day(40)}],
    )
    queries.stream_upsert_port_calls(spark, str(input_dir), location)
    february_files = BEST_CALLS.read(
        open_version(spark, location), ["2024-02"]
    ).inputFiles()

    def fail_on_publish(draft, publish=Draft.publish, **properties):
        if after_publishing:
            publish(draft, **properties)
        raise OSError("stopped")

    deliver(input_dir, 1, "port_calls", [open_call])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Draft, "publish", fail_on_publish)
        queries.stream_upsert_port_calls(spark, str(input_dir), location)

    resumed_df = queries.stream_upsert_port_calls(spark, str(input_dir), location)
    stored_rows = set(
        collect_tuples(resumed_df.select("date_arrive", "date_depart", "versions"))
    )
    assert stored_rows == {(day(5), day(6), 2), (day(40), None, 1)}
    assert (
        BEST_CALLS.read(open_version(spark, location), ["2024-02"]).inputFiles()
        == february_files
    )


def test_single_run_processes_multiple_batches_including_empty_ones(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "stored")
    for batch_id, num_rows in enumerate([0, 2, 0, 3]):
        deliver(
            input_dir,
            batch_id,
            "port_calls",
            [{"vessel": "SHIP", "poi": 1, "date_arrive": day(5)}] * num_rows,
        )
    stream_df = Tables(spark, str(input_dir)).stream(
        "port_calls", maxFilesPerTrigger="1"
    )
    keep_best_calls(Tables(spark, port_calls=stream_df), location).awaitTermination()
    version = open_version(spark, location)
    assert (
        version.number,
        collect_tuples(BEST_CALLS.read(version).select("versions")),
    ) == (4, [(5,)])


def test_schema_mismatch_fails_running_stream_and_corrected_file_is_processed(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "stored")
    calls_dir = input_dir / "port_calls.parquet"
    open_call = {"vessel": "SHIP", "poi": 1, "date_arrive": day(5)}
    deliver(input_dir, 0, "port_calls", [open_call])
    # Build a synthetic input file with one misnamed column.
    invalid_table = pq.read_table(calls_dir / "delivery-0.parquet").rename_columns(
        {"date_depart": "departure"}
    )
    pq.write_table(invalid_table, tmp_path / "misnamed.parquet")

    query = keep_best_calls(
        Tables(spark, str(input_dir)), location, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "misnamed.parquet").rename(calls_dir / "delivery-1.parquet")
        with pytest.raises(
            StreamingQueryException, match="date_depart.*delivery-1.parquet"
        ):
            query.awaitTermination(60)
    finally:
        query.stop()
    assert open_version(spark, location).number == 1

    deliver(input_dir, 1, "port_calls", [{**open_call, "date_depart": day(6)}])
    resumed_df = queries.stream_upsert_port_calls(spark, str(input_dir), location)
    assert collect_tuples(resumed_df.select("date_depart", "versions")) == [(day(6), 2)]


def test_backlog_is_processed_in_bounded_batches_and_old_versions_are_vacuumed(
    spark, tmp_path, monkeypatch
):
    listings = []
    validate = Tables.require_valid_deliveries
    monkeypatch.setattr(
        Tables,
        "require_valid_deliveries",
        lambda tables: listings.append(validate(tables)),
    )
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 2)
    for batch_id in range(4):
        deliver(
            tmp_path / "inbox",
            batch_id,
            "port_calls",
            [{"vessel": "SHIP", "poi": 1, "date_arrive": day(5)}],
        )
    with configured(spark, {BATCH_BYTES_SETTING: "1", KEPT_VERSIONS_SETTING: "1"}):
        best_calls_df = queries.stream_upsert_port_calls(
            spark, str(tmp_path / "inbox"), str(tmp_path / "stored")
        )
    assert open_version(spark, str(tmp_path / "stored")).number == 4
    assert collect_tuples(best_calls_df.select("versions")) == [(4,)]
    assert count_stored_rows(tmp_path / "stored") == 1
    assert len(listings) == 1


def test_late_call_merges_two_stays_across_month_boundary(spark, tmp_path):
    def make_call(poi, arrival_day, departure_day):
        return {
            "vessel": "SHIP",
            "poi": poi,
            "date_arrive": day(arrival_day),
            "date_depart": day(departure_day),
        }

    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "stored")
    berths = [
        {"poi": poi, "lo_country_code": "AA", "lo_city_code": "X"} for poi in (1, 2)
    ]
    write_rows(input_dir / "places.parquet", "places", berths)
    deliver(input_dir, 0, "port_calls", [make_call(1, 29, 30.5), make_call(1, 34, 35)])
    assert queries.stream_port_stays(spark, str(input_dir), location).count() == 2
    deliver(input_dir, 1, "port_calls", [make_call(2, 31.5, 33), make_call(1, 34, 36)])
    assert collect_tuples(
        queries.stream_port_stays(spark, str(input_dir), location)
    ) == [("SHIP", "AA", "X", day(29), day(36), 3)]


def test_late_call_merges_into_multi_month_stay_after_bucket_setting_changes(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "stored")
    ship = {"vessel": "SHIP", "poi": 1}
    write_rows(
        input_dir / "places.parquet",
        "places",
        [{"poi": 1, "lo_country_code": "AA", "lo_city_code": "X"}],
    )
    stays = [(10, 200), (273.5, 304.5)]
    deliver(
        input_dir,
        0,
        "port_calls",
        [{**ship, "date_arrive": day(a), "date_depart": day(b)} for a, b in stays],
    )
    queries.stream_port_stays(spark, str(input_dir), location)
    deliver(
        input_dir,
        1,
        "port_calls",
        [{**ship, "date_arrive": day(arrival)} for arrival in (9, 272.5)],
    )
    with configured(spark, {BUCKETS_SETTING: "1009"}):
        merged_df = queries.stream_port_stays(spark, str(input_dir), location).select(
            "stay_start", "stay_end", "calls"
        )
    assert sorted(collect_tuples(merged_df)) == [
        (day(9), day(200), 2),
        (day(272.5), day(304.5), 2),
    ]
