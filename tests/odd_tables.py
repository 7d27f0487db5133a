"""Synthetic input tables with a high density of edge cases. All names and values are fictional.

Timestamps fall on half-day intervals, occasionally offset by one microsecond, and draughts and quantities sit on the
rule thresholds, so ties and exact boundary values are frequent. The data is skewed: one vessel name accounts for over
a third of the port calls.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import day

_LARGE_INT = 2**40
_COUNTRIES = {"AA": "NORTH", "BB": "NORTH", "CC": "SOUTH", "DD": "SOUTH", "EE": None}
_DWTS = [
    "3200",
    "9999.999",
    "10000",
    "35000",
    "60000",
    "80000",
    "50000",
    "900",
    "0",
    None,
]
_DRAUGHTS = [
    *[("10.00", "6.00"), ("6.00", "10.00"), ("8.00", "8.00")] * 4,
    *[
        ("10.00", "9.20"),
        ("10.00", "9.19"),
        ("4.00", "3.90"),
        ("4.00", "3.91"),
        ("4.00", "4.01"),
        ("-1.00", "-1.00"),
    ],
    *[
        ("10.00", "9.60"),
        ("10.00", "8.80"),
        ("0.00", "0.00"),
        ("25.50", "0.00"),
        (None, "5.00"),
        ("5.00", None),
    ],
]
_QUANTITIES = [
    *[
        "-5",
        "0",
        "1",
        "3.2",
        "5",
        "40",
        "225",
        "800",
        "801",
        "999.999",
        "1000",
        "2500.5",
        "3200",
        "3201",
        "3520",
    ],
    *["9001", "9500", "30001", "48000", "55000", "55000.001", "999999999999999.999"],
]
_DIRECTIONS = [
    *["LOAD", "DISCHARGE"] * 5,
    " load ",
    "Discharge",
    "X",
    " x",
    "X",
    "LOAD\t",
    "BUNKERS",
    "",
]
_GRADES = [
    *["WHEAT", "MAIZE"] * 6,
    "RAPE",
    "wheat",
    "COAL",
    "LIGHT",
    "LIGHT",
    "NAPHTHA",
    "NOWHERE",
]
_DECLARED_PORTS = [
    "TBN",
    " tba",
    "n/a",
    "TBC",
    "",
    "AA",
    "CC",
    "TWIN",
    "twin ",
    "é",
    "PORT AAX\t",
    "PORT BB",
    "PÖRT CCY",
]
_PARTIES = [
    "Acme Grain Trading",
    "ACME GRAIN TRADING. ",
    "Élan Céréales",
    "ÉLAN CÉRÉALES S",
    "AB",
    " ",
    *"CDEFGH",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = Random(seed)
    places = [
        {
            "poi": _LARGE_INT + 10 * index + berth,
            "lo_country_code": country,
            "lo_city_code": city,
        }
        for index, country in enumerate([*_COUNTRIES, "ZZ", None])
        for berth, city in enumerate(["X", "X", "Y", None])
    ]
    pois = [place["poi"] for place in places] + [-7, 99]
    vessels = [
        {"vessel": f"SHIP {index}", "imo": _LARGE_INT + index} for index in range(24)
    ]
    vessels += [
        {"vessel": "SHIP 1 RENAMED", "imo": _LARGE_INT + 1},
        {"vessel": "NUMBERLESS", "imo": None},
    ]
    calls = _generate_calls(
        rng,
        [vessel["vessel"] for vessel in vessels if vessel["vessel"] != "SHIP 23"]
        + ["STRANGER"],
        pois,
    )
    reports = _generate_reports(rng, calls, vessels, places)
    return {
        "port_calls": calls,
        "agent_reports": reports,
        "voyage_overrides": _generate_overrides(rng, reports, calls),
        "vessels": vessels,
        "vessel_tonnage": [
            {"imo": _LARGE_INT + index, "dwt": _to_decimal(_DWTS[index % 10])}
            for index in range(22)
        ],
        "places": places,
        "place_cargo": [
            {
                "poi": poi,
                "cmdty": rng.choice("RRRRCCr"),
                "loadunl": rng.choice(["L", "u", "Unload", "", None]),
            }
            for poi in [*pois, None] * 3
        ],
        "countries": [
            {"un_code": code, "region": region} for code, region in _COUNTRIES.items()
        ],
        "port_aliases": _generate_aliases(places),
        "products": [
            {"product_code": code, "cd_report": family}
            for code, family in [
                ("WHEAT", "W"),
                ("WHEAT", "W"),
                ("MAIZE", "W"),
                ("MAIZE", "S"),
                ("RAPE", "S"),
            ]
            + [("COAL", "K"), ("NAPHTHA", None)]
        ],
        "crude_grades": [
            {"crude_code": code} for code in ["LIGHT", "LIGHT", "NAPHTHA", None]
        ],
        "commodities": [
            {"cd_report": family, "cmdty": commodity}
            for family, commodity in [
                ("W", "R"),
                ("W", "R"),
                ("S", "R"),
                ("S", "V"),
                ("K", None),
                (None, "R"),
            ]
        ],
    }


def _generate_calls(
    rng: Random, vessel_names: list[str], pois: list[int]
) -> list[dict]:
    calls: list[dict] = []
    for name in vessel_names:
        vessel_pois = rng.sample(pois, rng.choice([3, 8, 20]))
        first_day = rng.choice([60, 150, 150, 280])
        for _ in range(900 if name == "SHIP 0" else rng.choice([8, 30, 110])):
            arrival = _add_jitter(rng, day(rng.randrange(2 * first_day, 2 * 366) / 2))
            poi = rng.choice(pois if name == "SHIP 0" else vessel_pois)
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                stay_days = rng.choice(
                    [
                        None,
                        -15,
                        0,
                        0.5,
                        0.5,
                        1,
                        1,
                        1,
                        2,
                        2,
                        3,
                        12,
                        *([95] * (rng.random() < 0.1)),
                    ]
                )
                draught_in, draught_out = map(_to_decimal, rng.choice(_DRAUGHTS))
                departure = (
                    None
                    if stay_days is None
                    else _add_jitter(rng, arrival + timedelta(days=stay_days))
                )
                call = {
                    "vessel": name,
                    "poi": poi,
                    "date_arrive": arrival,
                    "date_depart": departure,
                }
                calls += [
                    {
                        **call,
                        "draught_arrive": draught_in,
                        "draught_depart": draught_out,
                    }
                ] * rng.choice([1] * 9 + [2])
    rng.shuffle(calls)
    return calls


def _generate_reports(
    rng: Random, calls: list[dict], vessels: list[dict], places: list[dict]
) -> list[dict]:
    imo_by_vessel = {vessel["vessel"]: vessel["imo"] for vessel in vessels}
    place_by_poi = {place["poi"]: place for place in places}
    port_names = [_port_name(place) for place in places]
    reports: list[dict] = []
    # The hot-key vessel always has a call matching a strict rule, so sample other vessels to cover the fallback rules.
    other_vessel_calls = [call for call in calls if call["vessel"] != "SHIP 0"]
    for call in rng.sample(calls, 600) + rng.sample(other_vessel_calls, 900):
        place = place_by_poi.get(
            call["poi"], {"lo_country_code": "YY", "lo_city_code": "X"}
        )
        imo = imo_by_vessel.get(call["vessel"])
        report = {
            "vessel": rng.choice(["{}"] * 6 + [" {} ", "mv {}", "M/V {}"]).format(
                call["vessel"]
            ),
            "imo": (
                imo
                if rng.random() < 0.98
                else rng.choice([_LARGE_INT + 23, rng.randrange(99)])
            ),
            "vessel_id": imo and imo % 100,
            "operation": "CARGO",
            "operation_date": call["date_arrive"].date(),
            "quantity": Decimal(rng.choice(_QUANTITIES[(imo or 0) % 12 :])),
            "grade": rng.choice(_GRADES),
            "unit": "MT",
            "direction": rng.choice(_DIRECTIONS),
            "port": rng.choice([str, str, str.lower])(_port_name(place)),
            "lo_country_code": place["lo_country_code"],
            "lo_city_code": place["lo_city_code"],
            "next_port": rng.choice(port_names + _DECLARED_PORTS),
            "previous_port": rng.choice(port_names + _DECLARED_PORTS),
            "poi": call["poi"],
            "date_arrive": call["date_arrive"]
            + timedelta(days=rng.choice([0] * 8 + [-3, 0.5, 3])),
            "date_depart": call["date_depart"],
            **{
                party: rng.choice(_PARTIES)
                for party in ("charterer", "supplier", "receiver")
            },
            "source_sheet": "Sheet1",
            "report_date": call["date_arrive"].date(),
        }
        if rng.random() < 0.5:
            report |= _consistent_report_fields(call, calls, place_by_poi)
        for _ in range(rng.choice([1, 1, 1, 2])):
            archive_time = min(
                call["date_arrive"] + timedelta(days=rng.randrange(-1, 30)), day(365.5)
            )
            source_file = rng.choice(["big", "big", f"file {rng.randrange(90)}"])
            ingestion_metadata = {
                "source_file": source_file,
                "archive_time": archive_time,
            }
            reports += [
                {**_inject_nulls(rng, report), **ingestion_metadata}
            ] * rng.choice([1] * 12 + [2, 3])
    rng.shuffle(reports)
    return reports


def _consistent_report_fields(
    call: dict, calls: list[dict], place_by_poi: dict[int, dict]
) -> dict:
    """Return report fields matching the call's draughts and the actual next port, so that some cargoes reconcile."""
    vessel_calls = (other for other in calls if other["vessel"] == call["vessel"])
    cutoff = call["date_arrive"] + timedelta(days=3)
    _, next_poi = min(
        (
            (c["date_arrive"], c["poi"])
            for c in vessel_calls
            if c["date_arrive"] > cutoff
        ),
        default=(0, 0),
    )
    draught_decreased = (call["draught_depart"] or 0) < (call["draught_arrive"] or 0)
    return {
        "direction": "DISCHARGE" if draught_decreased else "LOAD",
        "grade": "WHEAT",
        "next_port": (
            _port_name(place_by_poi[next_poi]) if next_poi in place_by_poi else None
        ),
    }


def _generate_overrides(
    rng: Random, reports: list[dict], calls: list[dict]
) -> list[dict]:
    overrides: list[dict] = []
    for report in rng.sample(reports, 150):
        vessel_calls = [
            call
            for call in calls
            if (report["vessel"] or "").strip().endswith(call["vessel"])
        ]
        for _ in range(rng.choice([1, 1, 1, 2, 5])):
            call = rng.choice(vessel_calls or calls)
            join_key = {
                "imo": report["imo"],
                "operation_date": report["operation_date"],
                "port": f" {report['port']}",
            }
            call_fields = {
                column: call[column] for column in ("poi", "date_arrive", "date_depart")
            }
            overrides += [
                _inject_nulls(rng, join_key | call_fields, 0.08)
            ] * rng.choice([1, 1, 1, 2])
    return overrides


def _generate_aliases(places: list[dict]) -> list[dict]:
    aliases = [
        (_port_name(place), place["lo_country_code"], place["lo_city_code"])
        for place in places
    ]
    aliases += [
        ("AA", "AA", None),
        ("CC", "CC", None),
        ("TBN", "BB", "X"),
        ("N/A", None, None),
        (None, "AA", "X"),
    ]
    aliases += [
        ("TWIN", "AA", "X"),
        ("TWIN", "AA", "Y"),
        ("TWIN", "BB", "X"),
        ("TWIN", "CC", "X"),
    ]
    aliases += [("twin ", "DD", "X")]
    return [
        {"name": name, "country_un": country, "code_un": city}
        for name, country, city in aliases
    ]


def _port_name(place: dict) -> str:
    return f"PORT {place['lo_country_code'] or ''}{place['lo_city_code'] or ''}"


def _add_jitter(rng: Random, timestamp: datetime) -> datetime:
    return timestamp + timedelta(microseconds=rng.choice([0] * 12 + [-1, 1]))


def _inject_nulls(rng: Random, row: dict, null_rate: float = 0.03) -> dict:
    return {
        column: None if rng.random() < null_rate else value
        for column, value in row.items()
    }


def _to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)
