"""Exactly-once updates of stored tables from a stream.

Records can arrive weeks late and must not be dropped, so no watermark could safely evict rows from Spark's state store.
The stored tables hold the state instead. All of a job's tables are committed atomically with the batch ID, which makes
replays idempotent: after a restart, a batch is either applied for the first time or skipped as already committed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from draughtline.sources.files import HadoopFolder
from draughtline.sources.scratch import scratch_scope
from draughtline.sources.store import Draft, Version, open_version
from draughtline.sources.tables import Tables
from draughtline.streaming.live import bucket_count

KEPT_VERSIONS_SETTING = "spark.draughtline.keptVersions"
DEFAULT_KEPT_VERSIONS = 100

Update = Callable[[DataFrame, Draft], None]


def start_updates(
    stream: DataFrame,
    inputs: Tables,
    location: str,
    process_batch: Update,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a draft of the tables at ``location``, then commit the draft.

    ``every`` is the trigger interval, such as "10 minutes". Without it, the query stops after processing all available
    data. Restarting with the same location resumes from the checkpoint. A new file in ``inputs`` that doesn't match the
    declared schema fails the query before any of its rows are committed, and is read on restart once it is fixed.

    A folder written by this query is deleted once none of the latest ``spark.draughtline.keptVersions`` versions
    references it. Folders written by earlier runs are not deleted.
    """
    spark = stream.sparkSession
    versions_to_retain = max(
        int(spark.conf.get(KEPT_VERSIONS_SETTING, str(DEFAULT_KEPT_VERSIONS))), 1
    )
    expiry_by_path: dict[str, int] = {}
    # An availableNow query ignores files that arrive after it starts, so one file listing covers all its batches.
    validate_new_files = (
        inputs.require_valid_deliveries
        if every
        else cache(inputs.require_valid_deliveries)
    )

    def delete_expired_folders(version: Version, written_paths: list[str]) -> None:
        expiry_by_path.update(dict.fromkeys(written_paths, version.number))
        referenced = {
            path
            for name in version.tables
            for part in version.parts(name)
            for path in version.folders(name, part)
        }
        for path, expiry_version in list(expiry_by_path.items()):
            if path in referenced:
                expiry_by_path[path] = version.number + versions_to_retain
            elif expiry_version <= version.number:
                HadoopFolder(spark, path).remove()
                del expiry_by_path[path]

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = Draft(open_version(spark, location))
        last_batch_id = draft.base.properties.get("batch", -1)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"the tables at {location} hold batch {last_batch_id}, but their checkpoint is at {batch_id}"
            )
        validate_new_files()
        with scratch_scope(spark):
            process_batch(batch, draft)
        delete_expired_folders(
            draft.publish(batch=batch_id, buckets=bucket_count(draft.base)),
            draft.appended,
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{location}/checkpoint"
    )
    return writer.trigger(**trigger).start()


def interleave(*streams: DataFrame) -> DataFrame:
    """Union streams by column name so that they share one checkpoint. Missing columns are filled with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
    )
