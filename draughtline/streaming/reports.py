"""Tables maintained from the agent report stream: the latest statement per operation, and inferred directions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from draughtline.functions.draught import (
    draught_changed,
    draught_decreased,
    draught_rise,
)
from draughtline.functions.text import UNSTATED, normalize_name
from draughtline.functions.times import month_label
from draughtline.operators.joins import all_not_null, filter_not_null
from draughtline.settings import GRAIN
from draughtline.sources.store import Draft, Version
from draughtline.sources.tables import Tables
from draughtline.streaming.live import LiveTable
from draughtline.streaming.sink import interleave, start_updates
from draughtline.voyages.calls import tracked_calls
from draughtline.voyages.catalog import filter_by_commodity
from draughtline.voyages.layout import VISIT_KEY
from draughtline.voyages.reports import (
    OPERATION_KEY,
    is_direction_missing,
    inferred_direction,
)


def _get_latest_statements(statements: DataFrame) -> DataFrame:
    aggregated = statements.groupBy(*OPERATION_KEY).agg(
        F.max(F.struct("archive_time", "quantity", "source_file")).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.sum("statements").alias("statements"),
    )
    latest_columns = ("latest.quantity", "latest.source_file", "latest.archive_time")
    return aggregated.select(
        *OPERATION_KEY, *latest_columns, "first_seen", "statements"
    )


def _merge_evidence(evidence: DataFrame) -> DataFrame:
    draught_flags = (F.bool_or(name).alias(name) for name in ("rose", "fell"))
    return evidence.groupBy(*VISIT_KEY).agg(
        F.sum("reports").alias("reports"), *draught_flags
    )


OPERATIONS = LiveTable(
    "operations", partial(month_label, "operation_date"), _get_latest_statements
)
REJECTED_REPORTS = LiveTable("rejected_reports", partial(month_label, "archive_time"))
_EVIDENCE = LiveTable(
    "direction_evidence", partial(month_label, "date_arrive"), _merge_evidence
)


def keep_latest_reports(
    tables: Tables, location: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest statements into ``OPERATIONS``, routing rows with incomplete keys to ``REJECTED_REPORTS``."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        has_complete_key = all_not_null(*OPERATION_KEY)
        statements = batch.where(has_complete_key).withColumns(
            {
                "port": normalize_name("port"),
                "first_seen": F.col("archive_time"),
                "statements": F.lit(1),
            }
        )
        OPERATIONS.add(draft, statements)
        REJECTED_REPORTS.add(draft, batch.where(~has_complete_key))

    return start_updates(
        tables.stream("agent_reports"), tables, location, process_batch, every
    )


def resolve_unstated(
    tables: Tables, location: str, commodity: str = GRAIN, every: str | None = None
) -> StreamingQuery:
    """Maintain the evidence table that ``read_directions`` uses to infer the direction of reports marked X.

    A report and its AIS call can arrive in either order, so both are aggregated into one evidence row per visit.
    """
    reports = tables.stream("agent_reports")
    calls = tables.stream("port_calls")
    missing_direction = filter_not_null(
        filter_by_commodity(reports.where(is_direction_missing()), tables, commodity),
        *VISIT_KEY,
    )
    draught_changes = tracked_calls(calls.where(draught_changed()), tables)
    evidence = interleave(
        missing_direction.select(*VISIT_KEY, F.lit(1).alias("reports")),
        draught_changes.select(
            *VISIT_KEY, draught_rise().alias("rose"), draught_decreased().alias("fell")
        ),
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        _EVIDENCE.add(draft, batch)

    return start_updates(evidence, tables, location, process_batch, every)


def read_directions(version: Version) -> DataFrame:
    """Return each visit that has a report marked X, with the ``direction`` inferred from its draughts so far."""
    direction = inferred_direction().otherwise(UNSTATED).alias("direction")
    return filter_not_null(_EVIDENCE.read(version), "reports").select(
        *VISIT_KEY, direction, "reports"
    )
