"""Test voyage rules against hand-calculated results. Each case is one synthetic vessel; all share one pipeline run."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from decimal import Decimal

import pytest

from draughtline import Settings, Tables, VoyageRun
from draughtline.voyages.catalog import build_catalog
from draughtline.voyages.discharges import discharge_anchors, build_discharge_links
from draughtline.voyages.links import INTERMEDIATE_NOTE, MANUAL_NOTE, OPEN_NOTE
from draughtline.voyages.rules import DISCHARGE_RULES
from tests.small_world import (
    BERTH,
    DROP,
    FAR,
    HOME,
    LEVEL,
    NEAR_HOME,
    NEXT_BERTH,
    NO_GRAIN,
    RISE,
    SAME_COUNTRY,
    SAME_REGION,
    call,
    make_report,
    write_fixture_tables,
)
from tests.support import day, collect_tuples, write_tables

SECOND = 1 / 86_400

CITY = "FIND DISCHARGE BY CITY WITH DRAFT"
CITY_ONLY_NOTE = "FIND DISCHARGE BY CITY WITHOUT DRAFT"
FIRST_ARRIVAL_NOTE = "FIND DISCHARGE BY 1ST ARRIVAL WITH DRAFT"
LAST_RISE_NOTE = "FIND LOAD BY 1ST POS DRAUGHT CHANGE DEPART"


@dataclass
class VoyageCase:
    """Inputs and expected results for one vessel. ``voyages`` lists (counterpart POI, note, quantity) per output row."""

    calls: list[dict]
    voyages: list[tuple]
    reports: list[dict] = field(default_factory=lambda: [make_report("LOAD")])
    overrides: list[dict] = field(default_factory=list)
    dwt: int | None = 50_000
    discards: list[str] = field(default_factory=list)


CASES = {
    "the declared city beats an earlier call elsewhere, which becomes a discharge on the way": VoyageCase(
        [call(FAR, 105, DROP), call(BERTH, 120, DROP)],
        [(BERTH, CITY, 15_000), (FAR, INTERMEDIATE_NOTE, 15_000)],
    ),
    "a drop in the loading country is no discharge on the way": VoyageCase(
        [call(NEAR_HOME, 105, DROP), call(BERTH, 120, DROP)], [(BERTH, CITY, 30_000)]
    ),
    "a cargo spans calls up to exactly ten days after the first": VoyageCase(
        [
            call(BERTH, 120, DROP),
            call(NEXT_BERTH, 130, DROP),
            call(BERTH, 130 + SECOND, DROP),
        ],
        [(BERTH, CITY, 15_000), (NEXT_BERTH, CITY, 15_000)],
    ),
    "the city without a drop beats the country with one": VoyageCase(
        [call(BERTH, 120, LEVEL), call(SAME_COUNTRY, 125, DROP)],
        [(BERTH, CITY_ONLY_NOTE, 30_000)],
    ),
    "the same city code in another country is only the region": VoyageCase(
        [call(SAME_REGION, 120, DROP)],
        [(SAME_REGION, "FIND DISCHARGE BY REGION WITH DRAFT", 30_000)],
    ),
    "a place that doesn't unload grain is no candidate": VoyageCase(
        [call(NO_GRAIN, 120, DROP)], []
    ),
    "a declared port counts from the moment of departure": VoyageCase(
        [call(BERTH, 100, DROP)], [(BERTH, CITY, 30_000)]
    ),
    "the horizon includes day 80": VoyageCase(
        [call(BERTH, 180, DROP)], [(BERTH, CITY, 30_000)]
    ),
    "the horizon ends after day 80": VoyageCase([call(BERTH, 180 + SECOND, DROP)], []),
    "an undeclared call needs a full day at sea": VoyageCase(
        [call(NEAR_HOME, 101 - SECOND, DROP), call(FAR, 101, DROP)],
        [(FAR, FIRST_ARRIVAL_NOTE, 30_000)],
    ),
    "a shuttle needs a fall of 0.1 metres": VoyageCase(
        [call(BERTH, 120, ("4.00", "3.90"))],
        [(BERTH, CITY, 5_000)],
        [make_report("LOAD", quantity=5_000)],
        dwt=9_999,
    ),
    "a larger ship needs more than 8 percent": VoyageCase(
        [call(BERTH, 120, ("10", "9.2"))],
        [(BERTH, CITY_ONLY_NOTE, 5_000)],
        [make_report("LOAD", quantity=5_000)],
        dwt=10_000,
    ),
    "a ship of unknown size follows the rule for larger ones": VoyageCase(
        [call(BERTH, 120, ("10", "9.5"))], [(BERTH, CITY_ONLY_NOTE, 30_000)], dwt=None
    ),
    "an unchanged draught is a false discharge if the ship grew lighter elsewhere": VoyageCase(
        [call(FAR, 110, DROP), call(BERTH, 120, LEVEL), call(BERTH, 120, LEVEL)],
        [(FAR, INTERMEDIATE_NOTE, 30_000)],
        discards=["FAKE MULTI DISCH"] * 2,
    ),
    "a repeated call weighs once for each of its voyage rows in the net draught change": VoyageCase(
        [
            *[call(FAR, 110, ("10", "9"))] * 2,
            call(BERTH, 120, ("5", "8")),
            call(BERTH, 120, LEVEL),
        ],
        [(FAR, INTERMEDIATE_NOTE, 15_000)] * 2,
        discards=["FAKE MULTI DISCH"],
    ),
    "a manual voyage silences the weaker rules": VoyageCase(
        [call(SAME_COUNTRY, 130, DROP)],
        [(FAR, MANUAL_NOTE, 30_000)],
        overrides=[call(FAR, 120, DROP)],
    ),
    "a manual voyage doesn't silence the strictest rule": VoyageCase(
        [call(BERTH, 130, DROP)],
        [(FAR, MANUAL_NOTE, 15_000), (BERTH, CITY, 15_000)],
        overrides=[call(FAR, 120, DROP)],
    ),
    "a manual voyage of a report without a side has no ends": VoyageCase(
        [],
        [(None, MANUAL_NOTE, 30_000)],
        [make_report("X")],
        overrides=[call(FAR, 120, DROP)],
    ),
    "where versions of a call disagree, X is a discharge": VoyageCase(
        [call(FAR, 80, RISE), call(HOME, 100, RISE), call(HOME, 100, DROP)],
        [(FAR, LAST_RISE_NOTE, 30_000)],
        [make_report(" x")],
    ),
    "a loading may begin exactly 80 days before, but not at, the discharge": VoyageCase(
        [call(BERTH, 20, RISE), call(NEXT_BERTH, 100, RISE)],
        [(BERTH, "FIND LOAD BY CITY", 30_000)],
        [make_report("DISCHARGE")],
    ),
    "without a departure the latest loading fails the declared rules": VoyageCase(
        [call(BERTH, 70, RISE), call(NEXT_BERTH, 75, RISE, stay=None)],
        [(NEXT_BERTH, LAST_RISE_NOTE, 30_000)],
        [make_report("DISCHARGE")],
    ),
    "a long stay belongs to the cargo if it ended near the last loading": VoyageCase(
        [
            call(BERTH, 25, RISE, stay=46),
            call(NEXT_BERTH, 80, RISE),
            call(BERTH, 69, RISE),
        ],
        [
            (BERTH, "FIND LOAD BY CITY", 15_000),
            (NEXT_BERTH, "FIND LOAD BY CITY", 15_000),
        ],
        [make_report("DISCHARGE")],
    ),
    "a repeated report is a duplicate": VoyageCase(
        [call(BERTH, 120, DROP)],
        [(BERTH, CITY, 30_000)],
        [make_report("LOAD")] * 2,
        discards=["DUPLICATED VOYAGE"],
    ),
    "a loading is open for 45 days": VoyageCase(
        [call(HOME, 320, RISE)],
        [(None, OPEN_NOTE, 30_000)],
        [make_report("LOAD", 321), make_report("LOAD", 321 - SECOND)],
    ),
    "a second departure ends an open voyage": VoyageCase(
        [call(HOME, 329, RISE), call(NO_GRAIN, 340, LEVEL)],
        [],
        [make_report("LOAD", 330)],
    ),
    "a duplicate can come back as an open voyage": VoyageCase(
        [call(BERTH, 350, DROP, stay=None)],
        [(BERTH, CITY, 30_000), (None, OPEN_NOTE, 30_000)],
        [make_report("LOAD", 330)] * 2,
        discards=["DUPLICATED VOYAGE"],
    ),
    "three rows are never cut": VoyageCase(
        [
            call(BERTH, 120, DROP),
            call(HOME, 121, RISE),
            call(BERTH, 122, DROP),
            call(BERTH, 124, DROP),
        ],
        [(BERTH, CITY, 10_000)] * 3,
    ),
    "four rows are cut at the next loading": VoyageCase(
        [
            *(call(BERTH, arrival, DROP) for arrival in (120, 122, 124, 126)),
            call(NO_GRAIN, 123, RISE),
        ],
        [(BERTH, CITY + "--REVISED", 15_000)] * 2,
    ),
    "repeats of a call count as rows, and halves of a tonne go up": VoyageCase(
        [call(BERTH, 120, DROP)] * 4,
        [(BERTH, CITY + "--REVISED", 7_501)] * 4,
        [make_report("LOAD", quantity=30_002)],
    ),
    "a ship's lowest suspect quantity, read as kilotonnes, replaces all its implausible ones": VoyageCase(
        [call(BERTH, 120, DROP)],
        [(BERTH, CITY, 40_000), (BERTH, CITY, 40_000), (BERTH, CITY, 1_000)],
        [
            make_report("LOAD", 100, 40),
            make_report("LOAD", 101, 52_000),
            make_report("LOAD", 102, 1_000),
        ],
    ),
    "a slight overload stands if the ship has no suspect report": VoyageCase(
        [call(BERTH, 120, DROP)],
        [(BERTH, CITY, 55_000)],
        [make_report("LOAD", quantity=55_000)],
    ),
    "a quarter of the deadweight is too little for a part load": VoyageCase(
        [call(BERTH, 120, DROP)],
        [(BERTH, CITY, 2_000)],
        [make_report("LOAD", quantity=500)],
        dwt=2_000,
    ),
    "a small quantity becomes unknown with the ship's size": VoyageCase(
        [call(BERTH, 120, DROP)],
        [(BERTH, CITY, None)],
        [make_report("LOAD", quantity=0)],
        dwt=None,
    ),
    "a placeholder is looked up like any port": VoyageCase(
        [call(FAR, 120, DROP)],
        [(FAR, CITY, 30_000)],
        [make_report("LOAD", declared="tbn")],
    ),
}
IMO = {name: imo for imo, name in enumerate(CASES)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    def build_case_rows(field_name: str, **defaults) -> list[dict]:
        return [
            {**defaults, **row, "vessel": name, "imo": IMO[name]}
            for name, case in CASES.items()
            for row in getattr(case, field_name)
        ]

    input_dir = write_fixture_tables(
        tmp_path_factory.mktemp("cases"),
        agent_reports=build_case_rows("reports"),
        port_calls=build_case_rows("calls"),
        voyage_overrides=build_case_rows(
            "overrides", operation_date=day(100).date(), port=" HOME "
        ),
        vessels=[{"vessel": name, "imo": imo} for name, imo in IMO.items()],
        vessel_tonnage=[
            {"imo": IMO[name], "dwt": Decimal(case.dwt)}
            for name, case in CASES.items()
            if case.dwt
        ],
    )
    return Tables(spark, input_dir)


@pytest.fixture(scope="module")
def run(tables):
    return VoyageRun(tables)


@pytest.fixture(scope="module")
def results(run):
    return {
        name: getattr(run, name).collect()
        for name in ("voyages", "discards", "unmatched_loads")
    }


@pytest.mark.parametrize("name", CASES)
def test_voyage_case_matches_expected_output(results, name):
    def get_counterpart_poi(row):
        return row.poi_depart if row.direction == "DISCHARGE" else row.poi_arrive

    voyages, discards, unmatched = (
        [row for row in rows if row.vessel == name] for rows in results.values()
    )
    assert Counter(
        (get_counterpart_poi(row), row.note, row.quantity) for row in voyages
    ) == Counter(CASES[name].voyages)
    assert [row.discard_reason for row in discards] == CASES[name].discards
    assert len({row.rec_id for row in voyages + discards + unmatched}) == len(
        CASES[name].reports
    )
    assert not {row.rec_id for row in voyages} & {row.rec_id for row in unmatched}


def test_intermediate_discharge_uses_its_own_port(results):
    ports = {
        (row.note == INTERMEDIATE_NOTE, row.port_country, row.port_city)
        for row in results["voyages"]
    }
    assert ports == {(True, "CC", "FAR"), (False, "HH", "HOM")}


def test_single_discharge_rule_runs_in_isolation(run):
    rule = next(rule for rule in DISCHARGE_RULES if rule.note == FIRST_ARRIVAL_NOTE)
    anchors_df = discharge_anchors(
        run.declared, run.unloading_visits, run.busy, run.settings, [rule]
    )
    links = collect_tuples(
        build_discharge_links(anchors_df, run.unloading_visits, run.settings).select(
            "imo", "poi_arrive", "note"
        )
    )
    assert {note for _, _, note in links} == {FIRST_ARRIVAL_NOTE}
    assert [poi for imo, poi, _ in links if imo == 0] == [FAR]


def test_report_preparation_respects_quantity_and_placeholder_settings(tables):
    prepared_rows = VoyageRun(
        tables, Settings(quantity_per_report=True, blank_placeholders=True)
    ).prepared.collect()
    assert sorted(
        row.quantity for row in prepared_rows if "kilotonnes" in row.vessel
    ) == [1_000, 40_000, 52_000]
    assert [row.next_port for row in prepared_rows if "placeholder" in row.vessel] == [
        None
    ]


def test_null_product_code_excludes_all_crude_grades_from_catalog(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        products=[{"cd_report": "CEREAL"}],
        crude_grades=[{"crude_code": "LIGHT"}],
    )
    assert collect_tuples(build_catalog(Tables(spark, input_dir))) == [
        (None, "CEREAL", None)
    ]
