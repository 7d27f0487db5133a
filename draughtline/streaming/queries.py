"""Entry points that run the streaming jobs on the input tables in a folder.

Each job processes any new files, stops once it has caught up, and returns its output table. Reusing a ``location``
resumes from its checkpoint; without one, the job starts from the beginning in the scratch folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from draughtline.settings import Settings
from draughtline.sources.scratch import scratch_path
from draughtline.sources.store import Version, open_version
from draughtline.sources.tables import Tables
from draughtline.streaming import calls, reports, tracking


def stream_upsert_port_calls(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert open, closed and corrected AIS records, and return the most complete version of each port call."""
    start_query = partial(calls.keep_best_calls, Tables(spark, folder))
    return _run_stream_and_read(spark, start_query, location, calls.BEST_CALLS.read)


def stream_latest_reports(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return the latest statement for each cargo operation from the agent report stream."""
    start_query = partial(reports.keep_latest_reports, Tables(spark, folder))
    return _run_stream_and_read(spark, start_query, location, reports.OPERATIONS.read)


def stream_daily_cargo_calls(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Count arrivals, grain loadings and grain discharges per country and day from the AIS stream."""
    start_query = partial(
        calls.count_daily_calls, Tables(spark, folder), settings=Settings.of(spark)
    )
    return _run_stream_and_read(spark, start_query, location, calls.DAILY_CALLS.read)


def stream_infer_direction(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Infer the direction of grain reports marked X, whether the report or its AIS call arrives first."""
    start_query = partial(
        reports.resolve_unstated,
        Tables(spark, folder),
        commodity=Settings.of(spark).commodity,
    )
    return _run_stream_and_read(spark, start_query, location, reports.read_directions)


def stream_track_voyages(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Track voyages, opening each on its loading report and closing it when AIS shows the discharge."""
    start_query = partial(
        tracking.track_voyages, Tables(spark, folder), settings=Settings.of(spark)
    )
    return _run_stream_and_read(
        spark, start_query, location, tracking.TRACKED_VOYAGES.read
    )


def stream_port_stays(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Sessionize each ship's streamed anchorage and berth calls in the same city into port stays."""
    start_query = partial(calls.merge_port_stays, Tables(spark, folder))
    return _run_stream_and_read(spark, start_query, location, calls.PORT_STAYS.read)


def _run_stream_and_read(
    spark: SparkSession,
    start_query: Callable[[str], StreamingQuery],
    location: str | None,
    read_output: Callable[[Version], DataFrame],
) -> DataFrame:
    location = location or scratch_path(spark, "live")
    start_query(location).awaitTermination()
    return read_output(open_version(spark, location))
