"""Incremental updates of the stored calls match a full rebuild and rewrite only the affected monthly partitions."""

import os
from collections import Counter
from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from draughtline import Settings, Tables, cli, store_calls, stored_calls, update_calls
from draughtline.operators.timeline import HOT_KEY_ROWS_SETTING
from draughtline.plans.workings import Workings
from draughtline.session import configured
from draughtline.sources.names import NamespaceTaken
from draughtline.sources.store import Draft, open_version
from draughtline.voyages.calls import enrich_calls
from draughtline.voyages.layout import TRACK_COLUMN, ByShip
from tests.support import (
    day,
    count_downstream_shuffles,
    collect_tuples,
    write_rows,
    write_tables,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
SHIPS = [{"vessel": "ONE", "imo": 1}, {"vessel": "TWO", "imo": 2}]
PLACES = [
    {"poi": poi, "lo_country_code": "AA", "lo_city_code": f"C{poi}"} for poi in (1, 2)
]


def make_call_row(vessel, arrival_day, poi=1):
    return {
        "vessel": vessel,
        "poi": poi,
        "date_arrive": day(arrival_day),
        "date_depart": day(arrival_day + 1),
    }


class IncrementalLoadFixture:
    """Input tables with one port calls file per month, and the output location of the stored calls."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / "in put"
        self.location = str(folder / "it's stored")
        self.lookup("vessels", SHIPS)
        self.lookup("places", PLACES)
        self.deliver(
            "january",
            [make_call_row("ONE", 3), make_call_row("TWO", 4), make_call_row("TWO", 4)],
        )
        self.deliver(
            "february", [make_call_row("ONE", 40, poi=2), make_call_row("NEW", 41)]
        )
        self.deliver(
            "march", [make_call_row("ONE", 70), make_call_row("TWO", 71, poi=3)]
        )

    def file(self, name):
        return self.folder / "port_calls.parquet" / f"{name}.parquet"

    def deliver(self, name, rows):
        write_rows(self.file(name), "port_calls", rows)

    def lookup(self, table, rows):
        write_rows(self.folder / f"{table}.parquet", table, rows)

    def tables(self):
        return Tables(self.spark, str(self.folder))

    def updated(self):
        history = update_calls(self.tables(), self.location)
        assert Counter(collect_tuples(history.enriched)) == Counter(
            collect_tuples(enrich_calls(self.tables()))
        )
        return history


@pytest.fixture
def deliveries(spark, tmp_path):
    deliveries = IncrementalLoadFixture(spark, tmp_path)
    with configured(spark, {HOT_KEY_ROWS_SETTING: "10"}):
        store_calls(deliveries.tables(), deliveries.location, buckets=2)
        yield deliveries


def test_new_and_late_arriving_calls_do_not_scan_other_months(
    spark, deliveries, monkeypatch
):
    deliveries.deliver("april", [make_call_row("ONE", 100), make_call_row("TWO", 75)])
    expected = Counter(collect_tuples(enrich_calls(deliveries.tables())))
    for file in map(deliveries.file, ("january", "february")):
        # Zero out the row data so that a scan would fail. Preserve the Parquet footer, file size and timestamps.
        original_stat = file.stat()
        content = file.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        file.write_bytes(footer.rjust(len(content), b"\0"))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    cli.main(["update-calls", str(deliveries.folder), deliveries.location])

    spark.sql(f"DROP TABLE {stored_calls(spark, deliveries.location).name}")
    history = stored_calls(spark, deliveries.location)
    assert (Counter(collect_tuples(history.enriched)), history.carried) == (
        expected,
        (JANUARY, FEBRUARY),
    )
    assert sorted(
        collect_tuples(history.of_ship(2, end=day(74)).select("date_arrive"))
    ) == [(day(4),), (day(4),), (day(71),)]
    assert (
        count_downstream_shuffles(
            history.layout.per_visit(history.rows, F.count("*")), history.name
        )
        == 0
    )
    assert stored_calls(spark, deliveries.location, version=1).rows.count() == 7


def test_modified_and_deleted_files_invalidate_their_months(deliveries):
    deliveries.deliver("march", [make_call_row("ONE", 95)])
    assert deliveries.updated().carried == (JANUARY, FEBRUARY)
    deliveries.file("january").unlink()
    assert deliveries.updated().carried == (FEBRUARY, APRIL)


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_change_invalidates_months_with_affected_calls(deliveries):
    deliveries.lookup("vessels", [*SHIPS, {"vessel": "NEW", "imo": 3}])
    assert deliveries.updated().carried == (JANUARY, MARCH)
    deliveries.lookup("places", [PLACES[0], {"poi": 3, "lo_country_code": "BB"}])
    assert deliveries.updated().carried == (JANUARY,)


def test_newly_skewed_vessel_is_split_in_all_its_months(deliveries):
    deliveries.deliver(
        "april", [make_call_row("TWO", arrival_day) for arrival_day in range(100, 108)]
    )
    history = deliveries.updated()
    assert (len(history.busy.hashes), history.carried) == (1, (FEBRUARY,))
    assert history.rows.where(F.col(TRACK_COLUMN) != history.layout.track()).isEmpty()


def test_extreme_skew_disables_bucketed_layout_until_rows_are_removed(deliveries):
    deliveries.deliver("flood", [make_call_row("TWO", 5)] * 30)
    assert not isinstance(deliveries.updated().layout, ByShip)
    deliveries.deliver("april", [make_call_row("ONE", 100)])
    assert not isinstance(deliveries.updated().layout, ByShip)
    deliveries.file("flood").unlink()
    assert isinstance(deliveries.updated().layout, ByShip)


def test_failed_or_noop_update_keeps_current_version(spark, deliveries, monkeypatch):
    table_name = stored_calls(spark, deliveries.location).name
    deliveries.deliver("empty", [])
    deliveries.lookup("vessels", [*SHIPS, {"vessel": "IDLE", "imo": 4}])
    assert (
        deliveries.updated().name,
        open_version(spark, deliveries.location).number,
    ) == (table_name, 1)

    def fail_publish(*_, **__):
        raise OSError("stopped")

    deliveries.deliver("april", [make_call_row("ONE", 100)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Draft, "publish", fail_publish)
        deliveries.updated()
    assert stored_calls(spark, deliveries.location).name == table_name
    assert deliveries.updated().carried == (JANUARY, FEBRUARY, MARCH)


def test_calls_without_source_files_trigger_full_rewrite(deliveries):
    tables = deliveries.tables()
    filtered_tables = tables.replace(
        port_calls=tables.port_calls.where("vessel = 'TWO'")
    )
    assert update_calls(filtered_tables, deliveries.location).rows.count() == 3
    assert deliveries.updated().carried == ()


def test_stage_cache_is_valid_until_stored_calls_change(spark, deliveries, tmp_path):
    other_tables = Tables(spark, write_tables(tmp_path / "others"))

    def compute_digest():
        history = deliveries.updated()
        tables = other_tables.replace(port_calls=history.port_calls)
        return Workings.of(tables, Settings(), "anywhere", history).digests[
            "tracked_calls"
        ]

    initial_digest = compute_digest()
    assert compute_digest() == initial_digest
    deliveries.deliver("april", [make_call_row("ONE", 100)])
    assert compute_digest() != initial_digest


def test_lists_vessels_changed_between_versions(deliveries):
    deliveries.deliver("january", [make_call_row("ONE", 3), make_call_row("TWO", 4)])
    assert collect_tuples(deliveries.updated().ships_changed_since(1)) == [(2,)]
    deliveries.lookup("vessels", [*SHIPS, {"vessel": "NEW", "imo": 3}])
    history = deliveries.updated()
    changed_imos = [
        {imo for (imo,) in collect_tuples(history.ships_changed_since(version))}
        for version in (1, 2, 3)
    ]
    assert changed_imos == [{2, 3, None}, {3, None}, set()]


def test_other_session_reads_latest_calls_from_catalog(
    spark, deliveries, tmp_path, monkeypatch
):
    reader = spark.newSession()
    namespace = f"ais_{uuid4().hex}"
    stored_calls(spark, deliveries.location).show_in(namespace)
    assert reader.table(f"{namespace}.calls").count() == 7
    deliveries.deliver("flood", [make_call_row("TWO", 5)] * 30)
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    cli.main(
        [
            "update-calls",
            str(deliveries.folder),
            deliveries.location,
            "--namespace",
            namespace,
        ]
    )
    count_by_vessel_sql = f"SELECT imo, count(*) FROM {namespace}.calls GROUP BY imo"
    assert dict(collect_tuples(reader.sql(count_by_vessel_sql))) == {
        1: 3,
        2: 33,
        None: 1,
    }
    with pytest.raises(NamespaceTaken, match="elsewhere"):
        store_calls(deliveries.tables(), str(tmp_path / "elsewhere")).show_in(namespace)
