"""Test time series and origin tracing on synthetic movements with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

from draughtline.trade.afloat import afloat_by_day
from draughtline.trade.movements import trace_origins
from draughtline.trade.statistics import cumulative_exports
from tests.small_world import BERTH, FAR, HOME, NEXT_BERTH, PLACES, SAME_REGION
from tests.support import day, create_df, collect_tuples

PASSAGE_TIMES_SCHEMA = "date_depart timestamp_ntz, date_arrive timestamp_ntz"


def test_afloat_by_day_counts_cargoes_and_distinct_vessels_at_midnight(spark):
    cargoes = [
        (1, 100, 0.5, 3),
        (1, 20, 2, 3.5),
        (2, 3, 1.5, 2.5),
        (3, 999, 1.25, 1.75),
    ]
    movements_df = create_df(
        spark,
        f"destination string, imo long, tonnes decimal(28, 3), {PASSAGE_TIMES_SCHEMA}",
        [
            ("AA", imo, Decimal(tonnes), day(departure), day(arrival))
            for imo, tonnes, departure, arrival in cargoes
        ],
    )
    open_voyages_df = create_df(
        spark,
        f"imo long, quantity decimal(18, 3), {PASSAGE_TIMES_SCHEMA}",
        [(4, Decimal(7), day(8.5), None)],
    )
    assert sorted(
        collect_tuples(afloat_by_day(movements_df, open_voyages_df, run_time=day(10)))
    ) == [
        (day(1).date(), "AA", 1, 1, 100),
        (day(2).date(), "AA", 3, 2, 123),
        (day(3).date(), "AA", 1, 1, 20),
        (day(9).date(), "UNKNOWN", 1, 1, 7),
        (day(10).date(), "UNKNOWN", 1, 1, 7),
    ]


def test_cumulative_exports_fills_missing_months_resets_yearly_and_excludes_domestic_trade(
    spark,
):
    cargoes = [
        ("AA", 2023, 1, 10),
        ("CC", 2023, 3, 5),
        ("HH", 2023, 3, 999),
        ("AA", 2024, 3, 40),
    ]
    movements_df = create_df(
        spark,
        "origin string, destination string, date_depart timestamp_ntz, tonnes decimal(28, 3)",
        [
            ("HH", destination, datetime(year, month, 15), Decimal(tonnes))
            for destination, year, month, tonnes in cargoes
        ],
    )
    exports_df = cumulative_exports(movements_df).select(
        "depart_month", "tonnes", "ytd_tonnes", "prior_ytd_tonnes"
    )
    assert sorted(collect_tuples(exports_df)) == [
        (date(2023, 1, 1), 10, 10, None),
        (date(2023, 2, 1), 0, 10, None),
        (date(2023, 3, 1), 5, 15, None),
        *((date(2023, month, 1), 0, 15, None) for month in range(4, 13)),
        (date(2024, 1, 1), 0, 0, 10),
        (date(2024, 2, 1), 0, 0, 10),
        (date(2024, 3, 1), 40, 40, 15),
    ]


def test_trace_origins_links_same_grade_reshipped_from_same_city_within_thirty_days(
    spark,
):
    movement_rows = [
        (1, "WHEAT", HOME, BERTH, day(0), day(10)),
        (2, "WHEAT", NEXT_BERTH, FAR, day(40), day(50)),
        (3, "WHEAT", FAR, HOME, day(50), day(60)),
        (4, "WHEAT", BERTH, HOME, day(41), day(70)),
        (5, "BARLEY", BERTH, FAR, day(20), day(30)),
        (6, "WHEAT", SAME_REGION, HOME, day(20), day(30)),
    ]
    movements_df = create_df(
        spark,
        f"imo long, grade string, poi_depart long, poi_arrive long, {PASSAGE_TIMES_SCHEMA}",
        movement_rows,
    )
    place_rows = [(poi, *city) for poi, city in PLACES.items()]
    traced_df = trace_origins(
        movements_df,
        create_df(
            spark, "poi long, lo_country_code string, lo_city_code string", place_rows
        ),
    )
    assert sorted(
        collect_tuples(traced_df.select("imo", "hops", "first_origin", "first_depart"))
    ) == [
        (1, 0, "HH", day(0)),
        (2, 1, "HH", day(0)),
        (3, 2, "HH", day(0)),
        (4, 0, "AA", day(41)),
        (5, 0, "AA", day(20)),
        (6, 0, "BB", day(20)),
    ]
