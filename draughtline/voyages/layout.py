"""Per-visit operations on port calls that avoid a shuffle when the calls are bucketed by vessel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.operators.joins import filter_not_null, lookup
from draughtline.operators.timeline import BusyKeys

# AIS can report the same visit several times, as duplicates or corrections. These keys group those rows, by reported
# vessel name and by IMO number respectively.
CALL_KEY = ("vessel", "poi", "date_arrive")
VISIT_KEY = ("imo", "poi", "date_arrive")

TRACK_COLUMN = "track"


class Layout:
    """Layout with no partitioning or ordering guarantees. Each step shuffles the calls it needs."""

    def per_visit(
        self, calls: DataFrame, *aggregates: Column, also: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate calls by the visit key and any extra grouping columns in ``also``."""
        return calls.groupBy(*VISIT_KEY, *also).agg(*aggregates)

    def of_visits(self, calls: DataFrame, visits: DataFrame) -> DataFrame:
        """Semi-join ``calls`` to ``visits`` on the visit key. ``calls`` must include ``imo``."""
        return lookup(
            calls, visits.select(*VISIT_KEY).distinct(), VISIT_KEY, "left_semi"
        )

    def with_tonnage(self, calls: DataFrame, tonnage: DataFrame) -> DataFrame:
        """Add the vessel's ``dwt``, or null if unknown."""
        return lookup(calls, tonnage, ["imo"])


@dataclass(frozen=True)
class ByShip(Layout):
    """Layout for calls bucketed by ``track``, which is the same for all rows of a visit.

    The track is normally the IMO number, so a vessel's entire history is in one bucket. Hot-key vessels (``busy``)
    get one track per visit, which spreads them across all buckets.

    Spark avoids shuffling the bucketed side of a join only if the bucket column is the entire join key, so these
    joins use the track as their only key.
    """

    busy: BusyKeys

    def track(self) -> Column:
        """Return the ``track`` expression for rows with a non-null ``imo``."""
        return F.when(self.busy.holds_row(), F.xxhash64(*VISIT_KEY)).otherwise(
            F.col("imo")
        )

    def per_visit(
        self, calls: DataFrame, *aggregates: Column, also: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate calls by the visit key, the track and any extra grouping columns in ``also``."""
        return super().per_visit(calls, *aggregates, also=(TRACK_COLUMN, *also))

    def of_visits(self, calls: DataFrame, visits: DataFrame) -> DataFrame:
        """Semi-join ``calls`` to ``visits``, shuffling only ``visits``."""
        visit_key = F.struct(*VISIT_KEY)
        target_key = F.col("wanted")
        target_visits = (
            filter_not_null(visits, *VISIT_KEY)
            .select(self.track(), visit_key)
            .toDF("wanted_track", "wanted")
            .distinct()
        )
        # Use between() because Spark would add an equality condition to the join key.
        return calls.join(
            target_visits,
            (F.col(TRACK_COLUMN) == F.col("wanted_track"))
            & visit_key.between(target_key, target_key),
            "left_semi",
        )

    def with_tonnage(self, calls: DataFrame, tonnage: DataFrame) -> DataFrame:
        """Add the vessel's ``dwt``, or null if unknown. Broadcasts tonnage for the hot keys if few enough to list."""
        if self.busy.hashes is None:
            return super().with_tonnage(calls, tonnage)
        calls_with_dwt = calls.join(
            tonnage.select("imo", "dwt").toDF(TRACK_COLUMN, "dwt"), TRACK_COLUMN, "left"
        )
        if not self.busy.exist:
            return calls_with_dwt
        hot_vessel_tonnage = tonnage.where(self.busy.holds_row()).select(
            "imo", F.col("dwt").alias("busy_dwt")
        )
        dwt = F.when(self.busy.holds_row(), F.col("busy_dwt")).otherwise(F.col("dwt"))
        return (
            calls_with_dwt.join(F.broadcast(hot_vessel_tonnage), "imo", "left")
            .withColumn("dwt", dwt)
            .drop("busy_dwt")
        )
