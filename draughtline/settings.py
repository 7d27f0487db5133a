"""Configuration for a voyage run."""

from __future__ import annotations

from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Any

from pyspark.sql import SparkSession

# Commodity codes, as used in the commodities and place_cargo tables.
GRAIN = "R"
CRUDE = "C"

# Used when the caller specifies no run time. It is fixed so that results are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 1, 1)

COMMODITY_SETTING = "spark.draughtline.commodity"
RUN_TIME_SETTING = "spark.draughtline.runTime"


@dataclass(frozen=True)
class DraughtRule:
    """Draught decrease thresholds for classifying a call as a discharge.

    Ships below ``shuttle_dwt`` tonnes need a decrease of ``shuttle_fall`` metres. All others, including ships of
    unknown size, need a decrease of more than ``fall_ratio`` of their arrival draught.
    """

    shuttle_dwt: int = 10_000
    shuttle_fall: Decimal = Decimal("0.1")
    fall_ratio: Decimal = Decimal("0.08")


@dataclass(frozen=True)
class Settings:
    """Run parameters and matching rule thresholds.

    Attributes:
        commodity: Code of the commodity whose reports are matched.
        run_time: Naive UTC timestamp written to the outputs; open voyages are evaluated as of its date.
        horizon: Maximum passage time between a loading and its discharge.
        multi_call_window: Calls within this interval of a rule's best match belong to the same cargo.
        shortest_passage: Minimum time at sea for a call to qualify without a supporting declared port.
        open_lookback: How long an unmatched loading is listed as an open voyage.
        shuttle_rows: A report with more voyage rows than this is checked for arrivals of the next voyage.
        first_rec_id: ID assigned to the first report.
        draught: Thresholds for classifying a call as a discharge.
        quantity_per_report: Repair each quantity from its own value instead of the ship's minimum suspect quantity.
        blank_placeholders: Treat placeholder port names such as ``TBN`` as undeclared.
    """

    commodity: str = GRAIN
    run_time: datetime = DEFAULT_RUN_TIME
    horizon: timedelta = timedelta(days=80)
    multi_call_window: timedelta = timedelta(days=10)
    shortest_passage: timedelta = timedelta(days=1)
    open_lookback: timedelta = timedelta(days=45)
    shuttle_rows: int = 3
    first_rec_id: int = 10_001
    draught: DraughtRule = DraughtRule()
    quantity_per_report: bool = False
    blank_placeholders: bool = False

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        """Build query settings from the commodity and ISO run time in the session config, falling back to defaults."""
        run_time = datetime.fromisoformat(
            spark.conf.get(RUN_TIME_SETTING, DEFAULT_RUN_TIME.isoformat())
        )
        return cls(spark.conf.get(COMMODITY_SETTING, GRAIN), run_time)

    @classmethod
    def from_description(cls, serialized: dict[str, Any]) -> Settings:
        """Deserialize settings from the output of ``described``. Missing fields use their defaults."""
        return _deserialize_value(cls(), serialized)

    def described(self) -> dict[str, Any]:
        """Return all settings as a JSON-serializable dict."""
        return _serialize_value(self)

    @property
    def open_since(self) -> datetime:
        """The earliest departure time of an open voyage: the start of the run date minus ``open_lookback``."""
        return (
            datetime.combine(self.run_time.date(), datetime.min.time())
            - self.open_lookback
        )

    def __post_init__(self) -> None:
        if not self.commodity.isalnum():
            raise ValueError(f"commodity must be a letter code, not {self.commodity!r}")
        if self.run_time.tzinfo is not None:
            raise ValueError(
                "run_time must be a UTC clock time without a time zone, like the times in the tables"
            )


def _serialize_value(value: Any) -> Any:
    if is_dataclass(value):
        return {
            field.name: _serialize_value(getattr(value, field.name))
            for field in fields(value)
        }
    if isinstance(value, timedelta):
        return value.total_seconds()
    return str(value) if isinstance(value, datetime | Decimal) else value


def _deserialize_value(default: Any, serialized: Any) -> Any:
    if is_dataclass(default):
        return replace(
            default,
            **{
                name: _deserialize_value(getattr(default, name), value)
                for name, value in serialized.items()
            },
        )
    if isinstance(default, timedelta):
        return timedelta(seconds=serialized)
    return (
        datetime.fromisoformat(serialized)
        if isinstance(default, datetime)
        else type(default)(serialized)
    )
