"""Declared schemas of the twelve input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
ID = LongType()
DATE = DateType()
TIME = TimestampNTZType()
METRES = DecimalType(6, 2)
TONNES = DecimalType(18, 3)
TOTAL_TONNES = DecimalType(28, 3)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "agent_reports": _build_schema(
        vessel=TEXT,
        imo=ID,
        vessel_id=ID,
        operation=TEXT,
        operation_date=DATE,
        quantity=TONNES,
        grade=TEXT,
        unit=TEXT,
        direction=TEXT,
        port=TEXT,
        lo_country_code=TEXT,
        lo_city_code=TEXT,
        next_port=TEXT,
        previous_port=TEXT,
        poi=ID,
        date_arrive=TIME,
        date_depart=TIME,
        charterer=TEXT,
        supplier=TEXT,
        receiver=TEXT,
        source_file=TEXT,
        source_sheet=TEXT,
        report_date=DATE,
        archive_time=TIME,
    ),
    "port_calls": _build_schema(
        vessel=TEXT,
        poi=ID,
        date_arrive=TIME,
        date_depart=TIME,
        draught_arrive=METRES,
        draught_depart=METRES,
    ),
    "voyage_overrides": _build_schema(
        imo=ID,
        operation_date=DATE,
        port=TEXT,
        poi=ID,
        date_arrive=TIME,
        date_depart=TIME,
    ),
    "vessels": _build_schema(vessel=TEXT, imo=ID),
    "vessel_tonnage": _build_schema(imo=ID, dwt=TONNES),
    "places": _build_schema(poi=ID, lo_country_code=TEXT, lo_city_code=TEXT),
    "place_cargo": _build_schema(poi=ID, cmdty=TEXT, loadunl=TEXT),
    "countries": _build_schema(un_code=TEXT, region=TEXT),
    "port_aliases": _build_schema(name=TEXT, country_un=TEXT, code_un=TEXT),
    "products": _build_schema(product_code=TEXT, cd_report=TEXT),
    "crude_grades": _build_schema(crude_code=TEXT),
    "commodities": _build_schema(cd_report=TEXT, cmdty=TEXT),
}

# The unique key of each lookup table. Duplicate keys would cause join fan-out.
UNIQUE_KEYS = {
    "vessels": "vessel",
    "vessel_tonnage": "imo",
    "places": "poi",
    "countries": "un_code",
}


class InvalidInput(ValueError):
    """Raised when an input table fails validation."""


def validate_schema(table: str, schema: StructType) -> None:
    """Raise ``InvalidInput`` if the columns or types differ from the declared schema, ignoring column order."""
    expected = {field.simpleString() for field in SCHEMAS[table]}
    actual = {field.simpleString() for field in schema}
    if expected != actual:
        raise InvalidInput(
            f"{table} differs from its declared schema: "
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
