"""A persistent cache of intermediate tables, stored alongside the published outputs.

Each table is keyed by a digest of the input files and settings it depends on, and is built only on a cache miss.
This lets an interrupted run resume, skips rule matching when only the overrides have changed, and keeps a published
run available for inspection long after its inputs have changed.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from draughtline.settings import Settings
from draughtline.sources.buckets import Buckets
from draughtline.sources.schemas import SCHEMAS
from draughtline.sources.store import ConcurrentWriteError, Draft, Version, open_version
from draughtline.sources.tables import Tables
from draughtline.voyages.history import CallHistory

_REPORTS = "agent_reports"
_CALLS = "port_calls"
_OVERRIDES = "voyage_overrides"
_RUN_TIME = "run_time"

# Maps each cached stage to the inputs it does not depend on. All other tables and settings are part of its cache key.
STAGES = {
    "numbered": (_CALLS, _OVERRIDES, _RUN_TIME),
    "tracked_calls": (_REPORTS, _OVERRIDES, _RUN_TIME),
    "unloading_visits": (_REPORTS, _OVERRIDES, _RUN_TIME),
    "loading_calls": (_REPORTS, _OVERRIDES, _RUN_TIME),
    "briefs": (_OVERRIDES, _RUN_TIME),
    "best_discharge_anchors": (_OVERRIDES, _RUN_TIME),
    "matched_loadings": (_OVERRIDES, _RUN_TIME),
    "manual": (_RUN_TIME,),
    "screened": (_RUN_TIME,),
    "marked": (_RUN_TIME,),
    "shared": (),
    "set_aside": (),
}
LOOKUP_TABLES = tuple(
    name for name in SCHEMAS if name not in (_REPORTS, _CALLS, _OVERRIDES)
)

# Increment this whenever a stage's logic changes, to invalidate tables cached by older code.
_FORMAT_VERSION = 1

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workings:
    """A cache of one run's stages and lookup tables under ``location``, keyed by the ``digests`` of their inputs."""

    spark: SparkSession
    location: str
    digests: Mapping[str, str]
    buckets: Buckets | None = None

    @classmethod
    def of(
        cls,
        tables: Tables,
        settings: Settings,
        location: str,
        history: CallHistory | None = None,
    ) -> Workings:
        """Return the cache for a run over these tables and optional call history. Its entries need not exist yet."""
        fingerprints = tables.fingerprints() | (
            {_CALLS: history.name} if history else {}
        )
        inputs = {**fingerprints, **settings.described(), "edition": _FORMAT_VERSION}
        digests = {
            stage: _compute_digest(
                {name: value for name, value in inputs.items() if name not in excluded}
            )
            for stage, excluded in STAGES.items()
        }
        return cls(
            tables.spark,
            location,
            digests
            | {name: _compute_digest(fingerprints[name]) for name in LOOKUP_TABLES},
        )

    def of_part(self, vessel_filter: str, buckets: Buckets | None) -> Workings:
        """Return the stage cache for the vessels that match a SQL predicate, optionally bucketed."""
        digests = {
            stage: _compute_digest(
                [self.digests[stage], vessel_filter, buckets and buckets.count]
            )
            for stage in STAGES
        }
        return replace(self, digests=digests, buckets=buckets)

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a cached stage or lookup table, calling ``build`` only if no run has committed it yet."""
        version = self._stored(name)
        if version.number:
            _log.info("found %s", name)
            return _read_cached_table(version, name)
        draft, layout = Draft(version), {}
        if buckets := self.buckets:
            folder = f"buckets-{uuid4().hex}"
            df = buckets.write(build(), f"{version.location}/{folder}")
            layout = {
                "folder": folder,
                "columns": df.schema.toDDL(),
                "buckets": [buckets.column, buckets.count],
            }
        else:
            df = draft.replace(name, build())
        # A write conflict is safe to ignore because the concurrent writer committed the same rows.
        with suppress(ConcurrentWriteError):
            draft.publish(**layout)
        _log.info("kept %s", name)
        return df

    def figure(self, name: str, compute: Callable[[], Any], *limits: int) -> Any:
        """Return a small, JSON-serializable input statistic, computed once per set of input files and ``limits``."""
        # This stage's digest covers all input files but not the run time.
        digest = _compute_digest([self.digests["marked"], *limits])
        version = replace(self, digests={name: digest})._stored(name)
        if version.number:
            return version.properties["value"]
        value = compute()
        with suppress(ConcurrentWriteError):
            Draft(version).publish(value=value)
        return value

    def read(self, name: str) -> DataFrame:
        """Read a stage or lookup table that must already be cached."""
        return _read_cached_table(self._stored(name), name)

    def _stored(self, name: str) -> Version:
        return open_version(
            self.spark, f"{self.location}/workings/{name}-{self.digests[name]}"
        )


def _read_cached_table(version: Version, name: str) -> DataFrame:
    layout = version.properties
    if "buckets" not in layout:
        return version.read(name)
    return Buckets(*layout["buckets"]).read(
        version.spark, f"{version.location}/{layout['folder']}", layout["columns"]
    )


def _compute_digest(inputs: Any) -> str:
    return hashlib.sha256(json.dumps(inputs, sort_keys=True).encode()).hexdigest()[:32]
