"""A small set of fictional ports, with port call and report builders for hand-computed test cases."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from tests.support import day, write_tables

HOME, BERTH, NEXT_BERTH, SAME_COUNTRY, SAME_REGION, FAR, NO_GRAIN, NEAR_HOME = range(
    1, 9
)
PLACES = {
    HOME: ("HH", "HOM"),
    NEAR_HOME: ("HH", "NEA"),
    BERTH: ("AA", "DES"),
    NEXT_BERTH: ("AA", "DES"),
    NO_GRAIN: ("AA", "DES"),
    SAME_COUNTRY: ("AA", "OTH"),
    SAME_REGION: ("BB", "DES"),
    FAR: ("CC", "FAR"),
}
REGIONS = {"HH": "WEST", "AA": "EAST", "BB": "EAST", "CC": "SOUTH"}
DROP = ("10", "6")
RISE = ("6", "10")
LEVEL = ("8", "8")


def call(
    poi: int, arrival_day: float, draughts: tuple[str, str], stay: float | None = 1
) -> dict:
    times = {
        "date_arrive": day(arrival_day),
        "date_depart": None if stay is None else day(arrival_day + stay),
    }
    return {
        "poi": poi,
        **times,
        "draught_arrive": Decimal(draughts[0]),
        "draught_depart": Decimal(draughts[1]),
    }


def make_report(
    direction: str,
    at: float = 100,
    quantity: int = 30_000,
    declared: str | None = " destination",
) -> dict:
    """Build an agent report for the home port, with arrival and departure on the same day."""
    place = {
        "port": "Home",
        "poi": HOME,
        "lo_country_code": "HH",
        "lo_city_code": "HOM",
    }
    times = {
        "operation_date": day(at).date(),
        "date_arrive": day(at),
        "date_depart": day(at),
        "archive_time": day(at),
    }
    cargo = {"direction": direction, "quantity": Decimal(quantity), "grade": "WHEAT"}
    return {
        **place,
        **times,
        **cargo,
        "next_port": declared,
        "previous_port": declared,
        "source_file": "cases",
    }


def write_fixture_tables(folder: Path, **vessel_tables: list[dict]) -> str:
    """Write the given vessel tables along with the shared lookup tables."""
    return write_tables(
        folder,
        **vessel_tables,
        places=[
            {"poi": poi, "lo_country_code": country, "lo_city_code": city}
            for poi, (country, city) in PLACES.items()
        ],
        place_cargo=[
            {"poi": poi, "cmdty": "R", "loadunl": "l/u"}
            for poi in PLACES
            if poi != NO_GRAIN
        ],
        countries=[
            {"un_code": code, "region": region} for code, region in REGIONS.items()
        ],
        port_aliases=[
            {"name": "DESTINATION", "country_un": "AA", "code_un": "DES"},
            {"name": "TBN", "country_un": "CC", "code_un": "FAR"},
        ],
        products=[{"product_code": "WHEAT", "cd_report": "CEREAL"}],
        commodities=[{"cd_report": "CEREAL", "cmdty": "R"}],
    )
