"""Compare the generic operators with brute-force results on small random datasets with ties, nulls and a hot key."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from draughtline.operators import timeline
from draughtline.operators.joins import lookup, overlap_join
from draughtline.operators.numbering import number_rows, repeat_rows
from draughtline.operators.quantiles import exact_quantiles
from draughtline.operators.similarity import (
    _split_into_tiles,
    find_similar_pairs,
    edit_distance_join,
)
from draughtline.operators.spans import merge_spans, sweep_spans
from draughtline.operators.timeline import (
    HOT_KEY_ROWS_SETTING,
    BusyKeys,
    highest,
    lowest,
    scan,
    total,
    with_group_totals,
    asof_join,
)
from draughtline.session import configured
from tests.brute_force import edit_distance, trigram_similarity
from tests.support import day, create_df, collect_tuples


def generate_random_rows(seed, count, nulls=False):
    """Return random (id, key, time, value) rows. Timestamps start before 1970 to cover negative period indexes."""
    rng = Random(seed)
    keys = [1, 1, 1, 2, 3] + [None] * nulls
    null_times = [None] * nulls
    times = [
        day(-19_724) + timedelta(minutes=20 * step) for step in range(200)
    ] + null_times * 9
    return [
        (n, rng.choice(keys), rng.choice(times), rng.choice([None, *range(9)]))
        for n in range(count)
    ]


def generate_random_intervals(seed, count):
    rng = Random(seed)
    durations = [
        timedelta(minutes=minutes) for minutes in (20, 20, 20, 40, 60, 100, 400)
    ]
    return [
        (n, key, time, time + rng.choice(durations))
        for n, key, time, _ in generate_random_rows(seed, count)
    ]


ROW_SCHEMA = "id long, key long, time timestamp_ntz, value long"
INTERVAL_SCHEMA = "id long, key long, start timestamp_ntz, end timestamp_ntz"


@pytest.fixture(params=["no key", "one key", "all keys"])
def busy(request, spark):
    """Mark no keys, one key or all keys as hot. Results must be identical in each case."""
    key_hash = spark.range(1, 2).select(F.xxhash64("id")).first()[0]
    return BusyKeys(
        ("key",),
        {"no key": (), "one key": (key_hash,), "all keys": None}[request.param],
    )


def test_hot_keys_exceed_threshold_or_fall_back_to_all_when_too_many(
    spark, monkeypatch
):
    df = create_df(
        spark, "key long", [(1,)] * 5 + [(2,)] * 4 + [(3,)] * 3 + [(None,)] * 9
    )
    with configured(spark, {HOT_KEY_ROWS_SETTING: "3"}):
        assert set(
            collect_tuples(df.where(BusyKeys.measure(df, ["key"]).holds_row()))
        ) == {(1,), (2,)}
        monkeypatch.setattr(timeline, "MAX_LISTED_KEYS", 1)
        assert BusyKeys.measure(df, ["key"]).hashes is None
    assert not BusyKeys.measure(df, ["key"]).exist


def test_scan(spark, busy):
    rows = generate_random_rows(1, 300)
    before = {"sum": total("value"), "max": highest("value")}
    after = {"min": lowest("value")}
    result = scan(
        create_df(spark, ROW_SCHEMA, rows),
        ["key"],
        ["time", "id"],
        busy,
        before=before,
        after=after,
    )

    expected = []
    for row in rows:
        group_rows = [
            (time, n, value)
            for n, key, time, value in rows
            if key == row[1] and value is not None
        ]
        preceding = [
            value for time, n, value in group_rows if (time, n) < (row[2], row[0])
        ]
        following = [
            value for time, n, value in group_rows if (time, n) > (row[2], row[0])
        ]
        expected.append(
            (
                *row,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert sorted(collect_tuples(result)) == expected


def test_with_group_totals(spark, busy):
    rows = generate_random_rows(11, 100)
    result = with_group_totals(
        create_df(spark, ROW_SCHEMA, rows), ["key", "value"], busy, ids=F.sum("id")
    )
    expected = [
        (*row, sum(n for n, key, _, value in rows if (key, value) == (row[1], row[3])))
        for row in rows
    ]
    assert sorted(collect_tuples(result)) == expected


def test_asof_join(spark, busy):
    rows = generate_random_rows(2, 150, nulls=True)
    events = generate_random_rows(3, 150, nulls=True)
    valid_event_time = F.when(F.col("value").isNotNull(), F.col("time"))
    events_df = create_df(spark, ROW_SCHEMA, events).withColumns(
        {"last": valid_event_time, "next": valid_event_time}
    )
    result = asof_join(
        create_df(spark, ROW_SCHEMA, rows),
        events_df,
        ["key"],
        "time",
        busy,
        earlier=["last"],
        later=["next"],
        keep_incomplete=True,
    )

    expected = []
    for row in rows:
        times = [
            event[2]
            for event in events
            if None not in event and event[1] == row[1] and row[2]
        ]
        previous_time = max((time for time in times if time < row[2]), default=None)
        expected.append(
            (
                *row,
                previous_time,
                min((time for time in times if time >= row[2]), default=None),
            )
        )
    assert sorted(collect_tuples(result)) == expected


@pytest.mark.parametrize("minutes", [[30], [10_000], [1, 45, 120]])
def test_overlap_join(spark, minutes):
    invalid_rows = [
        (900, None, day(0), day(1)),
        (901, 1, None, day(1)),
        (902, 1, day(-19_722), day(-19_723)),
    ]
    left = generate_random_intervals(4, 80) + invalid_rows
    right = generate_random_intervals(5, 80) + invalid_rows
    pairs = overlap_join(
        create_df(spark, INTERVAL_SCHEMA, left),
        create_df(spark, INTERVAL_SCHEMA, right).toDF("other", "key", "from", "until"),
        ["key"],
        (F.col("start"), F.col("end")),
        (F.col("from"), F.col("until")),
        [timedelta(minutes=width) for width in minutes],
    )
    expected = [
        (a[0], b[0])
        for a in left[:80]
        for b in right[:80]
        if a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3]
    ]
    assert sorted(collect_tuples(pairs.select("id", "other"))) == expected


def test_sweep_spans(spark, busy):
    spans = generate_random_intervals(6, 120)
    boundaries = collect_tuples(
        sweep_spans(
            create_df(spark, INTERVAL_SCHEMA, spans), ["key"], "start", "end", busy
        ).select("key", "instant", "open")
    )
    assert {row[:2] for row in boundaries} == {
        (span[1], time) for span in spans for time in span[2:]
    }
    for key, instant, open_count in boundaries:
        assert open_count == sum(
            1
            for _, span_key, start, end in spans
            if span_key == key and start <= instant < end
        )


def test_merge_spans(spark, busy):
    spans = generate_random_intervals(7, 90)
    gap = timedelta(minutes=20)
    merged = merge_spans(
        create_df(spark, INTERVAL_SCHEMA, spans),
        ["key"],
        "start",
        "end",
        gap,
        busy,
        id=F.sum,
    )

    expected = []
    for key, start, end, id_sum in sorted((*span[1:], span[0]) for span in spans):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, start, previous_end, previous_id_sum = expected.pop()
            end = max(end, previous_end)
            id_sum = id_sum + previous_id_sum
        expected.append((key, start, end, id_sum))
    assert sorted(collect_tuples(merged)) == expected


def test_exact_quantiles(spark, busy):
    rows = [
        (key, value and (value - 4) * 2_500 + n % 3)
        for n, key, _, value in generate_random_rows(8, 200)
    ] + [(4, 7)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key] += [] if value is None else [value]
    result = exact_quantiles(
        create_df(spark, "key long, value long", rows),
        ["key"],
        "value",
        busy,
        a=0.0,
        b=0.5,
        c=0.93,
    )
    for key, *summary in collect_tuples(result):
        values = groups.pop(key)
        assert summary == pytest.approx(
            [len(values), np.mean(values), *np.quantile(values, [0, 0.5, 0.93])]
        )
    assert not groups


def test_lookup_is_null_safe_only_when_requested(spark):
    df = create_df(spark, "key long", [(0,), (None,)])
    lookup_df = create_df(spark, "key long, value string", [(None, "null")])
    assert set(collect_tuples(lookup(df, lookup_df, ["key"]))) == {
        (0, None),
        (None, None),
    }
    assert set(collect_tuples(lookup(df, lookup_df, ["key"], nulls_match=True))) == {
        (0, None),
        (None, "null"),
    }


def test_number_rows_is_consecutive_across_range_partitions_and_distributes_duplicates(
    spark,
):
    texts = ["b"] * 400 + ["a", "B", "é", "z", "", None, None] * 20
    df = create_df(spark, "text string", [(text,) for text in texts]).repartition(9)
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "6", "spark.sql.adaptive.enabled": "false"},
    ):
        numbered = number_rows(df, ["text"], "number", first=11)
    sorted_texts = sorted(texts, key=lambda text: (text is None, (text or "").encode()))
    assert sorted(collect_tuples(numbered)) == list(enumerate(sorted_texts, 11))
    assert (
        numbered.where("text = 'b'").select(F.input_file_name()).distinct().count() >= 4
    )


def test_repeat_rows_across_block_boundaries(spark):
    counts = {1: 1, 2: 3, 3: 10_000, 4: 10_001, 5: 25_000}
    repeated = repeat_rows(
        create_df(spark, "id long, copies long", list(counts.items()))
    )
    assert Counter(row_id for (row_id,) in collect_tuples(repeated)) == counts


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_returns_exactly_the_pairs_within_max_edits(
    spark, max_edits
):
    rng = Random(9)
    texts, reference_texts = (
        {"".join(rng.choices("abÉ😀", k=rng.randrange(9))) for _ in range(120)}
        for _ in range(2)
    )
    result = edit_distance_join(
        create_df(spark, "text string", [(text,) for text in [*texts, None]]),
        create_df(
            spark, "known string", [(text,) for text in [*reference_texts, None]]
        ),
        max_edits,
    )
    pairs = (
        (text, other, edit_distance(text, other))
        for text in texts
        for other in reference_texts
    )
    assert set(collect_tuples(result)) == {
        pair for pair in pairs if pair[2] <= max_edits
    }


def test_similar_pairs_have_no_false_positives_and_are_unchanged_by_bucket_splitting(
    spark,
):
    rng = Random(10)
    stems = [
        "".join(rng.choices("ABCDÉ😀 \n", k=rng.choice([4, 12, 20, 300])))
        for _ in range(40)
    ]
    texts = sorted(
        {stem + suffix for stem in stems for suffix in ("", ".", " SA", " TRADING")}
        | {"", "AB", "ABC"}
    )
    similarities = {
        (a, b): trigram_similarity(a, b)
        for a, b in combinations(texts, 2)
        if min(len(a), len(b)) >= 3
    }
    true_pairs = {
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }

    df = create_df(spark, "text string", [(text,) for text in [*texts, None]])
    result = collect_tuples(find_similar_pairs(df))
    assert set(result) <= true_pairs
    assert len(set(result)) == len(result) >= 0.95 * len(true_pairs) > 50
    assert sorted(collect_tuples(find_similar_pairs(df, crowded_bucket=1))) == sorted(
        result
    )


def test_oversized_bucket_is_split_into_small_tiles_covering_all_pairs(spark):
    members = create_df(
        spark,
        "bucket long, id long, count long",
        [(7, member_id, 400) for member_id in range(400)],
    )
    left_tiles, right_tiles = (
        dict(collect_tuples(side.groupBy("tile").agg({"id": "collect_list"})))
        for side in _split_into_tiles(members, 20)
    )
    assert max(map(len, [*left_tiles.values(), *right_tiles.values()])) <= 40
    compared_pairs = {
        (min(a, b), max(a, b))
        for tile, ids in left_tiles.items()
        for a in ids
        for b in right_tiles[tile]
        if a != b
    }
    assert compared_pairs == set(combinations(range(400), 2))
