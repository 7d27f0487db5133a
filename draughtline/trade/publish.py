"""Derive trade statistics from a voyage publication, without its raw inputs, and publish them as one version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draughtline.plans.publish import VOYAGES, published
from draughtline.session import run_concurrently
from draughtline.settings import GRAIN
from draughtline.sources.names import Namespace
from draughtline.sources.scratch import materialize, scratch_scope
from draughtline.sources.store import COMPACT_CODEC, Draft, Version, open_version
from draughtline.trade.afloat import afloat_by_day
from draughtline.trade.ledger import BOOKED_COLUMNS, monthly_ledger
from draughtline.trade.movements import build_movements_from_stored, trace_origins
from draughtline.trade.statistics import monthly_flows
from draughtline.voyages.links import OPEN_NOTE

MOVEMENTS = "cargo_movements"
FLOWS = "trade_flows"
AFLOAT = "afloat_daily"
ORIGINS = "cargo_origins"
LEDGER = "ledger"


def publish_statistics(
    publication: Version, places: DataFrame, namespace: str | None = None
) -> Version:
    """Overwrite the movements, flows, daily cargo afloat, origins and ledger tables stored alongside a publication.

    Reads only its voyages and ``places``. The five tables are committed atomically with the source ``voyages_version``.
    If a ``namespace`` is given, any session can query them by name; it must differ from the namespace of the voyages.
    """
    spark = publication.spark
    draft = Draft(_open_statistics(publication), COMPACT_CODEC)
    movements = draft.replace(
        MOVEMENTS, build_movements_from_stored(publication.read(VOYAGES), places)
    )

    def write_origins_and_ledger() -> None:
        traced = materialize(
            trace_origins(movements, places, also=BOOKED_COLUMNS), "traced"
        )
        draft.replace(ORIGINS, traced.drop(*BOOKED_COLUMNS))
        draft.replace(LEDGER, monthly_ledger(traced))

    with scratch_scope(spark):
        run_concurrently(
            spark,
            write_origins_and_ledger,
            lambda: draft.replace(FLOWS, monthly_flows(movements)),
            lambda: draft.replace(
                AFLOAT, build_afloat_from_publication(publication, movements)
            ),
        )
    version = draft.publish(
        run_time=publication.properties["run_time"], voyages_version=publication.number
    )
    if namespace:
        Namespace(spark, namespace).show(version)
    return version


def published_statistics(
    spark: SparkSession, location: str, commodity: str = GRAIN
) -> Version:
    """Return the latest version of the statistics published alongside the voyages at ``location``."""
    return _open_statistics(published(spark, location, commodity))


def build_afloat_from_publication(
    publication: Version, movements: DataFrame
) -> DataFrame:
    """Run ``afloat_by_day`` on a publication's movements and open voyages, as of its run time."""
    open_voyages = publication.read(VOYAGES).where(F.col("note") == OPEN_NOTE)
    return afloat_by_day(
        movements,
        open_voyages,
        datetime.fromisoformat(publication.properties["run_time"]),
    )


def _open_statistics(publication: Version) -> Version:
    return open_version(publication.spark, f"{publication.location}/statistics")
