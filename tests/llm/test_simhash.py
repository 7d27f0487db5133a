"""Test SimHash fingerprints, close pairs and near-duplicate groups against brute-force references."""

import re

import numpy as np
import pytest
import xxhash

from draughtline.llm import queries, vantage
from draughtline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from draughtline.llm.vantage import VantageTree, find_close_pairs, find_spanning_edges
from draughtline.operators.graphs import connected_components
from tests.llm.support import by_id, documents, generate_text, stored
from tests.support import create_df, collect_tuples


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(values, max_distance):
    bits = values.view(np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    )


def reference_connected_components(n_nodes, pairs):
    labels, previous_labels = np.arange(n_nodes), None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        np.minimum.at(labels, pairs, labels[pairs[:, ::-1]])
    return labels


@pytest.fixture(scope="module")
def points():
    """Return sorted fingerprints: random with neighbours, a long chain, a dense cluster and many sharing high bits."""
    rng = np.random.default_rng(0)

    def random_flip_masks(count, n_flips, bit_width=64):
        return np.bitwise_xor.reduce(
            np.uint64(1)
            << rng.integers(bit_width, size=(n_flips, count), dtype=np.uint64)
        )

    random_points = rng.integers(2**64, size=1500, dtype=np.uint64)
    neighbours = [
        random_points[:300] ^ random_flip_masks(300, n_flips)
        for n_flips in (1, 2, 3, 4, 6)
    ]
    chain = np.bitwise_xor.accumulate(random_flip_masks(300, 3))
    cluster = random_points[0] ^ random_flip_masks(900, 5, bit_width=14)
    return np.unique(
        np.concatenate(
            [random_points, *neighbours, chain, cluster, random_points[:600] >> 44]
        ).view(np.int64)
    )


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_sharded_close_pairs_match_brute_force(spark, points, max_distance):
    fingerprints_df = create_df(
        spark,
        "fingerprint long",
        [(value,) for value in [*points.tolist(), int(points[0]), None]],
    )
    expected = points[brute_force_close_pairs(points, max_distance)].tolist()
    assert (
        sorted(
            map(
                list,
                collect_tuples(
                    find_close_pairs(fingerprints_df, max_distance, shard_size=256)
                ),
            )
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_shards_exceeding_max_sample_are_split_without_losing_pairs(
    spark, points, monkeypatch
):
    split_calls = []
    original_split = vantage._divided_again
    monkeypatch.setattr(
        vantage,
        "_divided_again",
        lambda *args: split_calls.append(args) or original_split(*args),
    )
    monkeypatch.setattr(vantage, "_ROUTED_AT_ONCE", 300)
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in points.tolist()]
    )
    pairs_df = find_close_pairs(fingerprints_df, 3, shard_size=128, max_sample=300)
    assert (
        sorted(map(list, collect_tuples(pairs_df)))
        == points[brute_force_close_pairs(points, 3)].tolist()
    )
    assert len(split_calls) == 2
    with pytest.raises(ValueError, match="two shards"):
        find_close_pairs(fingerprints_df, 3, max_sample=100)


def test_splitting_oversized_shard_bounds_size_and_preserves_id_parity(spark):
    sharded_df = spark.range(40_000).selectExpr(
        "IF(id < 100, 2L, 7L) AS shard", "xxhash64(id) AS fingerprint"
    )
    sizes = dict(
        collect_tuples(
            vantage._divided_again(sharded_df, 3, 1024, 4096).groupBy("shard").count()
        )
    )
    assert sizes.pop(2) == 100
    assert max(sizes.values()) < 2 * 1024 and all(shard % 2 for shard in sizes)


def test_spanning_edges_preserve_components_with_fewer_rows(spark, points):
    edges_df = find_spanning_edges(
        create_df(spark, "fingerprint long", [(value,) for value in points.tolist()]),
        3,
        shard_size=512,
    )
    pairs = brute_force_close_pairs(points, 3)
    roots = points[reference_connected_components(len(points), pairs)]
    expected = {
        node: root
        for node, root in zip(points.tolist(), roots.tolist(), strict=True)
        if node != root
    }
    assert dict(collect_tuples(connected_components(edges_df))) == expected
    assert edges_df.count() < len(pairs) / 3


def test_vantage_tree_prunes_most_comparisons():
    random_points = np.random.default_rng(1).integers(
        2**64, size=50_000, dtype=np.uint64
    )
    _, leaves = VantageTree(random_points, np.uint64(2**32 - 1), 3, 256).route(
        random_points
    )
    assert np.bincount(leaves).max() <= 256
    assert (np.bincount(leaves) ** 2).sum() < 0.02 * len(random_points) ** 2


def test_fingerprints_of_short_and_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        "One  two",
        "one\ttwo three",
        "É é\xa0x\x1cy z",
        "a b c d",
        "a a a a a b",
    ]
    rows = by_id(near_duplicate_groups(documents(spark, texts)))
    assert [row["fingerprint"] % 2**64 for row in rows] == list(map(fingerprint, texts))
    assert [row["component_id"] for row in rows] == [0, 0, 0, 3, 4, 5, 6, 7, 8]


@pytest.mark.usefixtures("as_if_huge")
def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third, fourth = (generate_text(seed, 3000) for seed in range(4))
    assert (fingerprint(first) ^ fingerprint(first + " end")).bit_count() <= 3
    rows = [
        (5, first, "a"),
        (2, first + " end", "b"),
        (None, first.upper(), "c"),
        (2, second, "d"),
    ]
    rows += [(7, third, "e")] * 50 + [
        (None, fourth, "f"),
        (None, fourth, "f"),
        (8, None, "g"),
        (9, "", "h"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, "doc_id long, text string, _spare string", rows)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "_spare"]
    assert sorted(name for _, _, name in collect_tuples(deduplicated_df)) == [
        "b",
        "d",
        "e",
        "f",
        "g",
    ]


def test_query_matches_brute_force(spark, sample_folder):
    docs = stored(sample_folder, "documents")
    fingerprints = np.array([fingerprint(doc["text"]) for doc in docs], np.uint64)
    roots = reference_connected_components(
        len(docs), brute_force_close_pairs(fingerprints, 3)
    )
    assert by_id(queries.simhash_groups(spark, sample_folder)) == [
        {
            "doc_id": doc["doc_id"],
            "fingerprint": f"{value:016x}",
            "component_id": docs[root]["doc_id"],
        }
        for doc, value, root in zip(docs, fingerprints.tolist(), roots, strict=True)
    ]
