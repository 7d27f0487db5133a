"""Test the graph algorithms on difficult topologies, and check the network queries against brute-force results."""

from itertools import combinations, pairwise
from random import Random

import pytest

from draughtline.operators.communities import find_communities
from draughtline.operators.graphs import (
    connected_components,
    follow_to_end,
    page_rank,
    shortest_paths,
)
from draughtline.traffic import queries
from tests.brute_force import (
    compute_shortest_distances,
    max_modularity_gain,
    modularity,
    compute_pagerank,
)
from tests.support import create_df, sql, collect_tuples

LEG_COUNTS_SQL = "SELECT poi_depart, poi_arrive, count(*) FROM vessel_legs WHERE poi_depart <> poi_arrive GROUP BY ALL"


def test_connected_components_handles_long_chain_and_star(spark):
    chain = Random(1).sample(range(100, 140), 40)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(500, 560)),
        (7, 7),
        (900, 500),
    ]
    actual = dict(
        collect_tuples(
            connected_components(create_df(spark, "source long, target long", edges))
        )
    )
    assert actual == dict.fromkeys(range(101, 140), 100) | dict.fromkeys(
        [*range(501, 560), 900], 500
    )


def test_follow_to_end_resolves_deep_chains(spark):
    edges = [(node, node - 1) for node in range(1, 70)] + [(200, 3), (300, 301)]
    expected = [(node, 0, node) for node in range(1, 70)] + [(200, 0, 4), (300, 301, 1)]
    assert (
        sorted(
            collect_tuples(
                follow_to_end(create_df(spark, "source long, target long", edges))
            )
        )
        == expected
    )


def test_shortest_paths_prefers_shorter_multi_hop_path_over_direct_edge(spark):
    edges = [(node, node + 1, 1.5) for node in range(9)] + [
        (0, 9, 14.0),
        (9, 0, 1.0),
        (20, 21, 2.0),
        (4, 30, 1.0),
    ]
    paths_df = shortest_paths(
        create_df(spark, "source long, target long, length double", edges)
    )
    assert {
        (source, target): length for source, target, length in collect_tuples(paths_df)
    } == compute_shortest_distances(edges)


def test_page_rank_handles_cycles_and_dangling_and_unreachable_nodes(spark):
    edges = [
        (1, 2, 5),
        (2, 3, 1),
        (3, 1, 1),
        (3, 4, 2),
        (5, 1, 1),
        (6, 7, 3),
        (7, 6, 1),
    ]
    scores = dict(
        collect_tuples(
            page_rank(create_df(spark, "source long, target long, weight long", edges))
        )
    )
    assert scores == pytest.approx(compute_pagerank(edges), rel=1e-7)


def test_find_communities_detects_cliques_regardless_of_edge_order(spark):
    edges = [
        (a, b, 3)
        for start in (10, 20, 30)
        for a, b in combinations(range(start, start + 5), 2)
    ]
    edges += [(14, 20, 1), (24, 30, 1)]
    expected = {node: node // 10 * 10 for edge in edges for node in edge[:2]}
    reversed_edges = [
        (target, source, weight) for source, target, weight in reversed(edges)
    ]
    edges_df = create_df(
        spark, "source long, target long, weight long", reversed_edges
    ).repartition(3)
    assert dict(collect_tuples(find_communities(edges_df))) == expected


def test_port_network_rank(spark, odd_folder):
    edges = sql(odd_folder, LEG_COUNTS_SQL)
    ranked_ports = collect_tuples(queries.port_network_rank(spark, odd_folder))
    assert {poi: score for poi, _, _, score in ranked_ports} == pytest.approx(
        compute_pagerank(edges), rel=1e-7
    )
    for poi, legs_in, legs_out, _ in ranked_ports:
        assert legs_in == sum(legs for _, target, legs in edges if target == poi)
        assert legs_out == sum(legs for source, _, legs in edges if source == poi)


def test_shortest_sailing_times(spark, odd_folder):
    routes = sql(
        odd_folder,
        """
        SELECT a.lo_country_code || a.lo_city_code AS here, b.lo_country_code || b.lo_city_code AS there,
            median(sea_hours)
        FROM vessel_legs
        JOIN places a ON a.poi = poi_depart
        JOIN places b ON b.poi = poi_arrive
        WHERE sea_hours > 0 AND here <> there
        GROUP BY ALL
        HAVING count(DISTINCT imo) >= 2
        """,
    )
    actual = collect_tuples(queries.shortest_sailing_times(spark, odd_folder))
    times = {(row[0] + row[1], row[2] + row[3]): row[4:] for row in actual}
    assert len(times) == len(actual)
    assert {pair: hours for pair, (hours, _) in times.items()} == pytest.approx(
        compute_shortest_distances(routes)
    )
    direct_hours = {
        pair: hours for pair, (_, hours) in times.items() if hours is not None
    }
    assert direct_hours == pytest.approx(
        {(origin, destination): hours for origin, destination, hours in routes}
    )


def test_port_community_modularity_exceeds_country_baseline_and_is_locally_optimal(
    spark, sample_folder
):
    edges = sql(sample_folder, LEG_COUNTS_SQL)
    actual = collect_tuples(queries.port_communities(spark, sample_folder))
    community_by_poi = {poi: label for poi, _, label in actual}
    assert sorted(poi for poi, _, _ in actual) == sorted(
        {poi for edge in edges for poi in edge[:2]}
    )
    assert all(
        label <= poi and community_by_poi[label] == label
        for poi, label in community_by_poi.items()
    )
    assert modularity(edges, community_by_poi) > 1.5 * modularity(
        edges, {poi: country for poi, country, _ in actual}
    )
    assert max_modularity_gain(edges, community_by_poi) <= 0
    community_edges = [
        (community_by_poi[source], community_by_poi[target], legs)
        for source, target, legs in edges
    ]
    assert max_modularity_gain(community_edges, community_by_poi) <= 0
