"""Check approximate, fuzzy-matching and fitting queries against exact results or their defining constraints."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from draughtline.quality import queries as quality
from draughtline.trade import queries as trade
from draughtline.trade.balancing import fit_margins
from draughtline.traffic import queries as traffic
from tests.brute_force import edit_distance, trigrams
from tests.support import sql, collect_tuples


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def spellings(folder, *columns):
    raw_values = sql(
        folder, f"SELECT unnest([{', '.join(columns)}]) FROM agent_reports"
    )
    return Counter(
        text.strip(" ").upper() for (text,) in raw_values if text is not None
    )


def test_approx_distinct_vessels_is_within_tolerance(spark, folder):
    exact = sql(
        folder,
        """
        SELECT lo_country_code, period, count(*), count(DISTINCT imo)
        FROM (SELECT *, unnest([strftime(date_arrive, '%Y-%m'), 'ALL']) AS period FROM enrich_port_calls)
        WHERE imo IS NOT NULL AND lo_country_code IS NOT NULL
        GROUP BY ALL
        """,
    )
    actual = collect_tuples(traffic.approx_distinct_vessels(spark, folder))
    assert {row[:3]: row[3] for row in actual} == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.03, abs=1
    )


def test_stay_quantiles_are_within_one_percent_rank_error(spark, folder):
    query = "SELECT poi, list(epoch(date_depart - date_arrive) / 3600) FROM port_calls WHERE date_depart > date_arrive"
    stay_hours_by_poi = {
        poi: sorted(hours) for poi, hours in sql(folder, query + " GROUP BY poi")
    }
    for poi, call_count, *estimates in collect_tuples(
        traffic.approx_stay_quantiles(spark, folder)
    ):
        hours = stay_hours_by_poi.pop(poi)
        assert call_count == len(hours)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low = math.floor((quantile - 0.01) * call_count)
            high = math.ceil((quantile + 0.01) * call_count + 1)
            assert (
                hours[max(low, 1) - 1] - 1e-9
                <= estimate
                <= hours[min(high, call_count) - 1] + 1e-9
            )
    assert not stay_hours_by_poi


def test_suggested_aliases_minimise_edit_distance(spark, folder):
    aliases = {
        name
        for (name,) in sql(
            folder, "SELECT name FROM port_aliases WHERE name IS NOT NULL"
        )
    }
    alias_chars = {alias: set(alias) for alias in aliases}
    expected = []
    for name, mentions in spellings(folder, "next_port", "previous_port").items():
        if name and name not in aliases:
            name_chars = set(name)
            candidates = (
                alias
                for alias in aliases
                if abs(len(alias) - len(name)) <= 2
                and len(name_chars - alias_chars[alias]) <= 2
            )
            distance, alias = min(
                ((edit_distance(name, alias), alias) for alias in candidates),
                default=(3, None),
            )
            expected.append(
                (name, mentions, alias, distance)
                if distance <= 2
                else (name, mentions, None, None)
            )
    assert sorted(
        collect_tuples(quality.suggest_port_aliases(spark, folder))
    ) == sorted(expected)


def test_similar_party_names_has_no_false_positives_and_high_recall(spark, folder):
    names = sorted(
        name
        for name in spellings(folder, "charterer", "supplier", "receiver")
        if len(name) >= 3
    )
    ngrams = {name: trigrams(name) for name in names}
    jaccard_scores = (
        (a, b, len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b]))
        for a, b in combinations(names, 2)
    )
    expected = {pair for pair in jaccard_scores if pair[2] >= 0.8}
    actual = collect_tuples(quality.similar_party_names(spark, folder))
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected) > 0


def test_balanced_matrix_matches_margins_and_preserves_odds_ratios(spark, folder):
    totals = sql(
        folder,
        """
        SELECT side, port_country, sum(quantity)::DOUBLE
        FROM prepare_reports
        ANTI JOIN (SELECT rec_id FROM mark_duplicate_voyages WHERE duplicate) USING (rec_id)
        WHERE port_country IS NOT NULL AND quantity > 0
        GROUP BY ALL
        ORDER BY ALL
        """,
    )
    supply = {country: tonnes for side, country, tonnes in totals if side == "LOAD"}
    demand = {
        country: tonnes for side, country, tonnes in totals if side == "DISCHARGE"
    }
    flows = sql(
        folder,
        "SELECT origin, destination, sum(tonnes) FROM cargo_movements WHERE tonnes > 0 GROUP BY ALL",
    )
    matched_tonnes = {row[:2]: row[2] for row in flows}

    actual = sorted(collect_tuples(trade.balance_trade_matrix(spark, folder)))
    assert [row[:3] for row in actual] == [
        (a, b, matched_tonnes.get((a, b), 0)) for a in supply for b in demand
    ]
    tonnes = np.array([row[3] for row in actual]).reshape(len(supply), len(demand))
    scale = sum(supply.values()) / sum(demand.values())
    assert tonnes.sum(axis=1) == pytest.approx([*supply.values()], rel=1e-9)
    assert tonnes.sum(axis=0) == pytest.approx(
        [scale * demand_tonnes for demand_tonnes in demand.values()], rel=1e-9
    )
    factors = tonnes / np.array([float(row[2]) + 1 for row in actual]).reshape(
        tonnes.shape
    )
    assert factors == pytest.approx(
        np.outer(factors[:, 0], factors[0]) / factors[0, 0], rel=1e-9
    )


@pytest.mark.parametrize("seed", range(40))
def test_fit_margins_converges_on_nearly_decomposable_matrix(seed):
    rng = np.random.default_rng(seed)
    size = rng.integers(1, 30)
    flows = (
        np.diag(10 ** rng.uniform(0, 11, size))
        + (rng.random((size, size)) < 0.03) * 1e8
        + 1
    )
    noise_std = rng.choice([0, 1e-6, 1, 5])
    supply, demand = (
        flows.sum(axis=axis) * np.exp(rng.normal(0, noise_std, size)) for axis in (1, 0)
    )
    demand *= supply.sum() / demand.sum()
    fitted = fit_margins(flows, supply, demand)
    assert fitted.sum(axis=1) == pytest.approx(supply, rel=1e-10)
    assert fitted.sum(axis=0) == pytest.approx(demand, rel=1e-10)
