"""Storage for enriched port calls, optimized for reads by vessel and time range.

Calls are stored in one Spark table, partitioned by arrival month, bucketed by the ``track`` column of
``ByShip``, and sorted by vessel and time. A vessel's calls therefore occupy one file per month, and
computations per visit or over a vessel's history need no shuffle.

Tables are immutable. Each full write or update creates a new table that becomes visible once complete. After an update,
unchanged partitions point to the files of earlier versions. Three small metadata tables identify the months affected by
a change: the months in each input file, call counts by vessel and month, and a snapshot of the places table.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draughtline.functions.times import TICK, moment, month_start
from draughtline.operators.joins import lookup
from draughtline.operators.timeline import BusyKeys
from draughtline.sources.files import HadoopFolder
from draughtline.sources.names import Namespace, sql_string_literal
from draughtline.sources.schemas import SCHEMAS
from draughtline.sources.scratch import materialize
from draughtline.sources.store import Draft, Version, open_version
from draughtline.sources.tables import FILE, Tables
from draughtline.voyages.calls import enrich_calls
from draughtline.voyages.layout import CALL_KEY, TRACK_COLUMN, ByShip, Layout

# A single task sorts and groups a whole bucket in memory, where rows are many times larger than on disk.
ROWS_PER_BUCKET = 500_000
CALLS_TABLE = "calls"

_PERIOD_COLUMN = "period"
_SORT_COLUMNS = ("imo", "date_arrive", "poi")
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
_FILE_MONTHS = "file_months"
_SHIP_MONTHS = "ship_months"
_PLACES = "places"


@dataclass(frozen=True)
class CallHistory:
    """The stored ``rows``, including ``track`` and ``period``, and the ``layout`` that downstream steps can rely on."""

    rows: DataFrame
    layout: Layout
    busy: BusyKeys
    version: Version

    @property
    def name(self) -> str:
        """The table name in the catalog. It is never reused for different data."""
        return self.version.properties["name"]

    @property
    def carried(self) -> tuple[date, ...]:
        """The months whose partitions were carried over from an earlier version without being rewritten."""
        return tuple(
            map(date.fromisoformat, sorted(_get_carried_partitions(self.version)))
        )

    @property
    def enriched(self) -> DataFrame:
        """All calls with their IMO number, country and city."""
        return self.rows.drop(TRACK_COLUMN, _PERIOD_COLUMN)

    @property
    def port_calls(self) -> DataFrame:
        """The calls projected to the ``port_calls`` input schema."""
        return self.rows.select(*SCHEMAS["port_calls"].names)

    def of_ship(
        self, imo: int, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return one vessel's enriched calls with an arrival time in ``[start, end)``.

        Reads only the matching month partitions, and only one file per partition unless the vessel is a hot key.
        """
        calls = self.rows.where(F.col("imo") == imo)
        arrival = F.col("date_arrive")
        period = F.col(_PERIOD_COLUMN)
        if (
            self.rows.sparkSession.range(imo, imo + 1, 1, 1)
            .toDF("imo")
            .where(self.busy.holds_row())
            .isEmpty()
        ):
            calls = calls.where(F.col(TRACK_COLUMN) == imo)
        if start:
            calls = calls.where(
                (period >= start.date().replace(day=1)) & (arrival >= moment(start))
            )
        if end:
            calls = calls.where(
                (period <= (end - TICK).date()) & (arrival < moment(end))
            )
        return calls.drop(TRACK_COLUMN, _PERIOD_COLUMN)

    def of_ships(self, vessels: DataFrame) -> CallHistory:
        """Return the history filtered to the ``imo`` values in ``vessels``, materialized in a single scan."""
        filtered_calls = materialize(
            lookup(self.rows, vessels, ["imo"], "left_semi"), "chosen-calls"
        )
        return replace(self, rows=filtered_calls, layout=Layout())

    def ships_changed_since(self, version: int) -> DataFrame:
        """Return the ``imo`` values with a call of any age that was inserted, deleted or updated since ``version``.

        Reads only the partitions written since then. All unknown vessels are represented by a single null.
        """
        previous = stored_calls(self.version.spark, self.version.location, version)
        changed_partitions = (
            _get_month_folders(self.version).items()
            ^ _get_month_folders(previous.version).items()
        )
        partition_filter = F.col(_PERIOD_COLUMN).isin(
            {date.fromisoformat(month) for month, _ in changed_partitions}
        )
        signed_rows = self.rows.withColumn("sign", F.lit(1)).unionByName(
            previous.rows.withColumn("sign", F.lit(-1))
        )
        net_changes = (
            signed_rows.where(partition_filter)
            .groupBy(*self.enriched.columns)
            .agg(F.sum("sign").alias("gained"))
        )
        return net_changes.where("gained <> 0").select("imo").distinct()

    def show_in(self, namespace: str) -> None:
        """Expose these calls to all sessions as ``<namespace>.calls``, replacing any earlier version.

        Filtering on ``period`` (the first day of the arrival month) enables partition pruning, and a filter such as
        ``imo = 9000001`` enables bucket pruning.
        """
        # This predicate is true for every row. Given an imo value, Spark reduces it to a filter on the bucket column.
        bucket_predicate = f"{TRACK_COLUMN} = CASE WHEN imo IS NULL OR {self.busy.condition()} THEN {TRACK_COLUMN} ELSE imo END"
        statement = f"SELECT * EXCEPT ({TRACK_COLUMN}) FROM {self.name} WHERE {bucket_predicate}"
        Namespace(self.version.spark, namespace).show_query(
            CALLS_TABLE, statement, self.version.location
        )


def store_calls(
    tables: Tables, location: str, buckets: int | None = None
) -> CallHistory:
    """Write all enriched calls to ``location``, replacing the current version. An interrupted write has no effect.

    By default, ``buckets`` is derived from the row count, with at least one bucket per core.
    """
    tables.require_valid("port_calls", "vessels", "places")
    draft = Draft(open_version(tables.spark, location))
    source_calls = _read_source_calls(tables)
    draft.replace(_FILE_MONTHS, source_calls.select(FILE, _PERIOD_COLUMN).distinct())
    hot_keys = _write_vessel_counts(
        draft, tables, source_calls.groupBy("vessel", _PERIOD_COLUMN).count()
    )
    return _publish(
        draft, tables, hot_keys, buckets or _bucket_count(tables.port_calls), carried={}
    )


def update_calls(tables: Tables, location: str) -> CallHistory:
    """Incrementally update the stored calls to match ``store_calls``, rewriting only the affected month partitions.

    A month is affected if it appears in a new, modified or deleted ``port_calls`` file (detected by name, size and
    modification time), or has a call whose vessel lookup, place lookup or vessel hot-key status changed. Only the
    footer is read from input files with no affected months. If nothing changed, the current table is returned.

    The bucket count is preserved, so do a full rewrite once the row count has doubled. Calls supplied as a DataFrame
    have no file metadata and are always written in full. An interrupted update has no effect.
    """
    base = open_version(tables.spark, location)
    if (
        _FILE_MONTHS not in base.tables
        or (current_files := tables.file_stamps("port_calls")) is None
    ):
        return store_calls(tables, location, base.properties.get("buckets"))
    tables.require_valid("port_calls", "vessels", "places")
    previous = _history(base)
    source_calls = _read_source_calls(tables)
    stored_file_months = base.read(_FILE_MONTHS)
    vessel_counts = base.read(_SHIP_MONTHS)
    stored_files = _values(stored_file_months, FILE)
    is_stale_file = _build_in_predicate(FILE, stored_files - current_files)
    new_file_months = (
        source_calls.where(_build_in_predicate(FILE, current_files - stored_files))
        .select(FILE, _PERIOD_COLUMN)
        .distinct()
    )
    changed_source_months = _values(
        new_file_months.union(stored_file_months.where(is_stale_file)), _PERIOD_COLUMN
    )
    imo_changes = lookup(
        vessel_counts, tables.vessels.toDF("vessel", "now"), ["vessel"]
    ).where("NOT imo <=> now")
    affected_months = (
        changed_source_months
        | _values(imo_changes, _PERIOD_COLUMN)
        | _find_months_with_changed_places(previous, base.read(_PLACES), tables)
    )
    if not affected_months:
        return previous

    draft = Draft(base)
    file_months = draft.replace(
        _FILE_MONTHS,
        stored_file_months.where(~is_stale_file)
        .union(new_file_months)
        .hint("rebalance"),
    )

    def read_calls_for_months(months: set[date]) -> DataFrame:
        month_filter = F.col(_PERIOD_COLUMN).isin(months)
        return source_calls.where(
            _build_in_predicate(FILE, _values(file_months.where(month_filter), FILE))
            & month_filter
        )

    unchanged_counts = vessel_counts.where(
        ~F.col(_PERIOD_COLUMN).isin(changed_source_months)
    ).drop("imo")
    hot_keys = _write_vessel_counts(
        draft,
        tables,
        unchanged_counts.unionByName(
            read_calls_for_months(changed_source_months)
            .groupBy("vessel", _PERIOD_COLUMN)
            .count()
        ),
    )
    affected_months |= _values(
        vessel_counts.where(hot_keys.holds_row() != previous.busy.holds_row()),
        _PERIOD_COLUMN,
    )
    carried = {
        month: table_name
        for month, table_name in _get_month_folders(base).items()
        if date.fromisoformat(month) not in affected_months
    }
    incremental_tables = tables.replace(
        port_calls=read_calls_for_months(affected_months).drop(FILE, _PERIOD_COLUMN)
    )
    return _publish(
        draft, incremental_tables, hot_keys, base.properties["buckets"], carried
    )


def stored_calls(
    spark: SparkSession, location: str, version: int | None = None
) -> CallHistory:
    """Load the calls stored at ``location``, using the latest version unless ``version`` is given.

    Registers the table in the catalog if it is missing.
    """
    stored_version = open_version(spark, location, version)
    if "buckets" not in stored_version.properties:
        raise LookupError(f"no calls are stored at {location}")
    return _history(stored_version)


def _read_source_calls(tables: Tables) -> DataFrame:
    return tables.stamped("port_calls").withColumn(
        _PERIOD_COLUMN, month_start("date_arrive")
    )


def _write_vessel_counts(draft: Draft, tables: Tables, counts: DataFrame) -> BusyKeys:
    """Write the call ``count`` per vessel and month with its IMO number, and return the hot ``imo`` keys."""
    counts_with_imo = draft.replace(
        _SHIP_MONTHS, lookup(counts, tables.vessels, ["vessel"]).hint("rebalance")
    )
    return BusyKeys.measure(counts_with_imo, ["imo"], weight="count")


def _find_months_with_changed_places(
    previous: CallHistory, previous_places: DataFrame, tables: Tables
) -> set[date]:
    """Return the months with a call at a changed place. Skips scanning the calls if no place changed."""
    changed_pois = (
        previous_places.exceptAll(tables.places)
        .union(tables.places.exceptAll(previous_places))
        .select("poi")
        .distinct()
    )
    return (
        set()
        if changed_pois.isEmpty()
        else _values(
            lookup(previous.rows, changed_pois, ["poi"], "left_semi"), _PERIOD_COLUMN
        )
    )


def _publish(
    draft: Draft,
    tables: Tables,
    hot_keys: BusyKeys,
    buckets: int,
    carried: Mapping[str, str],
) -> CallHistory:
    """Write the calls in ``tables`` as a new table whose ``carried`` partitions point to earlier tables' folders."""
    location = draft.base.location
    table_name = f"calls_{uuid4().hex}"
    draft.replace(_PLACES, tables.places)

    # Calls of unknown vessels are never grouped, so they can go in any bucket. Salt oversized visits too to avoid skew.
    salted_track = F.xxhash64(*CALL_KEY, F.spark_partition_id())
    calls = enrich_calls(tables).withColumns(
        {
            TRACK_COLUMN: ByShip(hot_keys).track(),
            _PERIOD_COLUMN: month_start("date_arrive"),
        }
    )
    hot_vessel_calls = calls.where(hot_keys.holds_row() & F.col("imo").isNotNull())
    hot_tracks = BusyKeys.measure(hot_vessel_calls, [TRACK_COLUMN])
    skewed_months = [
        str(month)
        for month in _values(
            hot_vessel_calls.where(hot_tracks.holds_row()), _PERIOD_COLUMN
        )
    ]
    skewed_months += [
        month for month in carried if month in draft.base.properties["flooded"]
    ]
    needs_salt = F.col("imo").isNull() | hot_tracks.holds_row()
    calls = calls.withColumn(
        TRACK_COLUMN, F.when(needs_salt, salted_track).otherwise(F.col(TRACK_COLUMN))
    )

    writer = (
        calls.repartition(buckets, TRACK_COLUMN)
        .write.partitionBy(_PERIOD_COLUMN)
        .bucketBy(buckets, TRACK_COLUMN)
        .sortBy(*_SORT_COLUMNS)
    )
    writer.saveAsTable(table_name, "parquet", path=f"{location}/{table_name}")
    _add_month_partitions(tables.spark, table_name, location, carried)
    layout_properties = {
        "columns": calls.schema.toDDL(),
        "buckets": buckets,
        "busy": hot_keys.hashes,
        "flooded": sorted(skewed_months),
    }
    return _history(
        draft.publish(name=table_name, carried=carried, **layout_properties)
    )


def _history(version: Version) -> CallHistory:
    spark = version.spark
    properties = version.properties
    table_name = properties["name"]
    if not spark.catalog.tableExists(table_name):
        # Use a staging name until the partitions are registered, so readers never see an empty table.
        staging_table = f"entering_{uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {staging_table} ({properties['columns']}) USING parquet PARTITIONED BY ({_PERIOD_COLUMN}) "
            f"CLUSTERED BY ({TRACK_COLUMN}) SORTED BY ({', '.join(_SORT_COLUMNS)}) INTO {properties['buckets']} BUCKETS LOCATION :path",
            {"path": f"{version.location}/{table_name}"},
        )
        spark.catalog.recoverPartitions(staging_table)
        _add_month_partitions(
            spark, staging_table, version.location, _get_carried_partitions(version)
        )
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table_name}")
    hot_keys = BusyKeys(
        ("imo",), None if properties["busy"] is None else tuple(properties["busy"])
    )
    return CallHistory(
        spark.table(table_name),
        Layout() if properties["flooded"] else ByShip(hot_keys),
        hot_keys,
        version,
    )


def _add_month_partitions(
    spark: SparkSession,
    table_name: str,
    location: str,
    month_folders: Mapping[str, str],
) -> None:
    paths = {
        month: sql_string_literal(f"{location}/{folder}/{_PERIOD_COLUMN}={month}")
        for month, folder in month_folders.items()
    }
    if partitions := [
        f"PARTITION ({_PERIOD_COLUMN} = '{month}') LOCATION {path}"
        for month, path in paths.items()
    ]:
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partitions)}")


def _get_month_folders(version: Version) -> dict[str, str]:
    """Map each stored month to the name of the table whose folder contains its partition."""
    table_name = version.properties["name"]
    partition_folders = HadoopFolder(
        version.spark, f"{version.location}/{table_name}"
    ).names(f"{_PERIOD_COLUMN}=*")
    return _get_carried_partitions(version) | {
        folder.partition("=")[2]: table_name for folder in partition_folders
    }


def _get_carried_partitions(version: Version) -> dict[str, str]:
    return version.properties.get("carried", {})


def _values(df: DataFrame, column: str) -> set[Any]:
    """Collect a column's distinct values. Intended for months, and for files, which the driver lists anyway."""
    return {row[0] for row in df.select(column).distinct().collect()}


def _build_in_predicate(column: str, values: Collection[int]) -> Column:
    """Build an IN predicate from a single SQL string, which is much faster than creating a literal per value."""
    return (
        F.expr(f"{column} IN ({', '.join(f'{value}L' for value in values)})")
        if values
        else F.lit(False)
    )


def _bucket_count(calls: DataFrame) -> int:
    spark = calls.sparkSession
    target_buckets = max(
        -(-calls.count() // ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    return min(target_buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING)))
