"""Intermediate tables in the cluster's shared checkpoint directory.

A result used by several downstream steps is materialized once as Parquet. Unlike a cache, it survives executor loss,
and its readers get column pruning, filter pushdown and accurate size statistics for join planning.
"""

from __future__ import annotations

import logging
import tempfile
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from draughtline.sources.files import HadoopFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_application_folders: dict[tuple[str, str], str] = {}
_application_folders_lock = Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating lineage. ``name`` is the directory prefix."""
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    start_time = time.monotonic()
    rows.write.parquet(path)
    _log.info("built %s in %.1f s", name, time.monotonic() - start_time)
    return spark.read.schema(rows.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path accessible to all executors, deleted when the ``scratch_scope`` or application exits."""
    return f"{_scope.get() or application_folder(spark)}/{name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit, so they don't accumulate in a long-running application."""
    with HadoopFolder(spark, application_folder(spark)).temporary("scope") as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def application_folder(spark: SparkSession) -> str:
    """Get or create this application's subdirectory of the checkpoint directory. It is deleted on application exit."""
    with _application_folders_lock:
        checkpoint_dir = _checkpoint_folder(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = HadoopFolder(
                spark, checkpoint_dir
            ).create_until_exit("draughtline")
        return _application_folders[cache_key]


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
