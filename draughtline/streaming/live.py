"""Merge-on-read tables that are updated incrementally.

Each batch appends its pre-aggregated rows. Readers merge the few folders in each partition and the store compacts them
periodically, so late rows and small batches don't force a rewrite of existing data. Tables that are read as state are
partitioned by period and bucketed by key hash, so a batch reads only the partitions that its rows affect.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.sources.store import Draft, Version

BUCKETS_SETTING = "spark.draughtline.stateBuckets"
DEFAULT_BUCKETS = 8

_SIGN_COLUMN = "sign"


@dataclass(frozen=True)
class LiveTable:
    """A table whose rows are aggregated by ``merge``, which must be associative and commutative.

    Rows are partitioned by ``period`` (such as the month) and, if ``key`` is set, by its hash bucket. Rows that merge
    together must have the same period and bucket.
    """

    name: str
    period: Callable[[], Column]
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    key: tuple[str, ...] = ()

    def add(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Pre-aggregate ``rows`` with ``merge``, append them to the table and return the written rows."""
        return draft.append(
            self.name, self.merge(rows), self._part(draft, self.period()), self.merge
        )

    def read(self, version: Version, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table or the given partitions, merging only the partitions that span multiple folders."""
        selected_parts = [
            part for part in version.parts(self.name) if parts is None or part in parts
        ]
        fragmented = [
            part for part in selected_parts if len(version.folders(self.name, part)) > 1
        ]
        compacted_df = version.read(self.name, set(selected_parts) - set(fragmented))
        return (
            compacted_df.union(self.merge(version.read(self.name, fragmented)))
            if fragmented
            else compacted_df
        )

    def before(
        self, draft: Draft, template: DataFrame, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table or the given partitions as of the previous batch, selecting the columns of ``template``."""
        return (
            self.read(draft.base, parts).select(*template.columns)
            if draft.base.parts(self.name)
            else template.limit(0)
        )

    def parts_reached(
        self, draft: Draft, rows: DataFrame, periods: Column | None = None
    ) -> list[str]:
        """Return the partitions for the keys in ``rows``, using each row's period or the ``periods`` array.

        The collected result is small regardless of row count: at most the number of periods times the bucket count.
        """
        if not draft.base.parts(self.name):
            return []
        if "buckets" not in draft.base.properties:
            raise RuntimeError(
                f"the tables at {draft.base.location} have no buckets; start again at a new location"
            )
        key_periods = rows.select(
            *self.key,
            (self.period() if periods is None else F.explode(periods)).alias("period"),
        )
        return [
            part
            for (part,) in key_periods.select(self._part(draft, F.col("period")))
            .distinct()
            .collect()
        ]

    def _part(self, draft: Draft, period: Column) -> Column:
        return (
            F.concat_ws(
                "_", period, F.pmod(F.xxhash64(*self.key), bucket_count(draft.base))
            )
            if self.key
            else period
        )


class RetractableTable(LiveTable):
    """A table of distinct rows that supports retractions. A row and its retraction cancel out when merged."""

    def __init__(
        self, name: str, period: Callable[[], Column], key: tuple[str, ...]
    ) -> None:
        super().__init__(name, period, _apply_retractions, key)

    def revise(self, draft: Draft, old_df: DataFrame, new_df: DataFrame) -> None:
        """Retract the stored rows in ``old_df`` and insert ``new_df``. Rows present in both aren't written."""
        self.add(
            draft,
            new_df.withColumn(_SIGN_COLUMN, F.lit(1)).unionByName(
                old_df.withColumn(_SIGN_COLUMN, F.lit(-1))
            ),
        )

    def read(self, version: Version, parts: Collection[str] | None = None) -> DataFrame:
        """Read the rows that haven't been retracted."""
        return super().read(version, parts).drop(_SIGN_COLUMN)


def bucket_count(version: Version) -> int:
    """Return the bucket count for a location. The first batch fixes it, and later config changes are ignored."""
    return version.properties.get("buckets") or int(
        version.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
    )


def _apply_retractions(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*rows.drop(_SIGN_COLUMN).columns)
        .agg(F.sum(_SIGN_COLUMN).alias(_SIGN_COLUMN))
        .where(F.col(_SIGN_COLUMN) != 0)
    )
