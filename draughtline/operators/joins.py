"""Skew-tolerant joins.

A side is broadcast only after its size is checked against ``spark.sql.autoBroadcastJoinThreshold``. Above that
threshold, Spark shuffles both sides and splits skewed partitions. Co-bucketed tables without hot keys are joined
without a shuffle inside ``clustered_by``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.functions.times import time_bucket

Span = tuple[Column, Column]

# Maximum Bloom filter size in 64-bit words, regardless of key cardinality.
_SIEVE_WORDS = 1 << 18
# Number of hash buckets for approximate key counts, regardless of key cardinality.
_COUNT_CELLS = 1 << 15

_cluster_column: ContextVar[str | None] = ContextVar("cluster", default=None)


@contextmanager
def clustered_by(column: str | None) -> Iterator[None]:
    """Plan joins and aggregations in this context for tables bucketed by ``column``; ``None`` assumes no bucketing.

    Spark avoids shuffling a bucketed side only if the bucket column is the entire join key. Additional keys are
    therefore compared across all row pairs that share a value of the column, so it must have no nulls or hot keys.
    """
    token = _cluster_column.set(column)
    try:
        yield
    finally:
        _cluster_column.reset(token)


def cluster_key(*keys: str) -> list[str]:
    """Return ``keys`` plus any ``clustered_by`` column. The keys must determine it so that grouping is unchanged."""
    column = _cluster_column.get()
    return [column, *keys] if column and column not in keys else list(keys)


def repartition_by_cluster_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows with the same ``cluster_key``, repartitioning only outside ``clustered_by``."""
    return rows if _cluster_column.get() else rows.repartition(*keys)


def join_on(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared column names, without shuffling clustered tables."""
    if _cluster_column.get() not in keys:
        return rows.join(table, list(keys), how)
    key_aliases = {key: f"_joined_{key}" for key in keys}
    return rows.join(
        table.withColumnsRenamed(key_aliases), equi_join_conditions(key_aliases), how
    ).drop(*key_aliases.values())


def equi_join_conditions(column_pairs: dict[str, str]) -> list[Column]:
    """Build an equality condition per column pair. The clustering column, if included, is the only join key."""
    join_keys = (
        [_cluster_column.get()]
        if _cluster_column.get() in column_pairs
        else column_pairs
    )
    return [
        (
            F.col(left) == F.col(right)
            if left in join_keys
            else F.col(left).between(F.col(right), F.col(right))
        )
        for left, right in column_pairs.items()
    ]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``table`` to ``rows`` on shared column names, keeping the plan eligible for skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and no later step
    relies on the join's partitioning. A plain join next to an aggregation on the same key doesn't qualify, as the two
    share one shuffle. Null-safe equality is partitioned differently, which gives the join its own shuffle.
    """
    if not nulls_match:
        if _cluster_column.get() in keys:
            return join_on(rows, table, keys, how)
        table = filter_not_null(table, *keys)
        if how in ("inner", "left_semi"):
            rows = filter_not_null(rows, *keys)
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def flag_present(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the row's keys exist in ``table``. Null keys never match."""
    existing_keys = table.select(*keys).distinct().withColumn(flag, F.lit(True))
    return lookup(rows, existing_keys, keys).withColumn(flag, F.col(flag).isNotNull())


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, *keys: str, also: Column | None = None
) -> DataFrame:
    """Keep the rows whose ``keys``, including nulls, may be in ``table``, without shuffling ``rows``.

    Use this before an exact join with a table that is too large to broadcast. Only a single-hash Bloom filter is
    broadcast, so key types must match on both sides. The false positive rate climbs beyond a few million keys.
    Rows that satisfy ``also`` are kept regardless of their keys.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word_matches = word_index == F.col("_word")
    is_bit_set = bit_mask.bitwiseAND(F.col("_bits")) != 0
    if also is None:
        return rows.join(
            F.broadcast(bloom_filter), word_matches & is_bit_set, "left_semi"
        )
    return (
        rows.join(F.broadcast(bloom_filter), word_matches, "left")
        .where(also | is_bit_set)
        .drop("_word", "_bits")
    )


def with_count_upper_bound(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` may be in ``table`` and add ``count``, an upper bound on its frequency there.

    An exact count shuffles one row per key per task, which approaches the whole table for high-cardinality keys.
    Instead, keys are hashed into a fixed number of counters, so key types must match on both sides.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_COUNT_CELLS))
    counts = table.groupBy(bucket.alias("_cell")).count()
    return rows.join(F.broadcast(counts), bucket == F.col("_cell")).drop("_cell")


def broadcast_if_small(table: DataFrame, *sources: DataFrame) -> DataFrame:
    """Mark ``table`` for broadcast if its ``sources``, which together bound its size, fit Spark's threshold.

    Spark estimates a join's size as the product of its inputs, so it wouldn't broadcast a join of two small lookups.
    """
    return F.broadcast(table) if fits_broadcast(*sources) else table


def fits_broadcast(*tables: DataFrame) -> bool:
    """Return whether the combined estimated size of ``tables`` is within Spark's broadcast threshold."""
    threshold = (
        tables[0]
        .sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        sum(
            table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            for table in tables
        )
        <= threshold
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before compute-heavy work, fixing the partition count so Spark won't coalesce it."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.where(all_not_null(*columns))


def all_not_null(*columns: str) -> Column:
    """Build a predicate that is true when all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    cell_widths: Sequence[timedelta],
    dense: Column | bool = True,
) -> DataFrame:
    """Join rows with equal keys and overlapping time spans, with inclusive bounds.

    Time is binned into cells, and rows are compared only in cells that both spans overlap. This spreads a hot key
    across many tasks, and the cost scales with the output size rather than the key's cross product. Null or inverted
    spans never match.

    Each left row uses the narrowest of ``cell_widths`` that fits its span, falling back to the widest. Right rows are
    replicated per width, which only pays off for keys with many rows, so keys that aren't ``dense`` use the widest.
    Clustered tables have no hot keys and are joined within their buckets without binning.
    """
    overlaps = (F.col("_left_start") <= F.col("_right_end")) & (
        F.col("_right_start") <= F.col("_left_end")
    )
    temp_cols = [
        f"{side}_{name}"
        for side in ("_left", "_right")
        for name in ("start", "end", "cell")
    ]
    if _cluster_column.get() in keys:
        pairs = join_on(
            _with_span_bounds(left, left_span, "_left"),
            _with_span_bounds(right, right_span, "_right"),
            keys,
        )
        return pairs.where(overlaps).drop(*temp_cols)

    *smaller_widths, max_width = sorted(
        int(width.total_seconds()) for width in cell_widths
    )
    duration, dense = (left_span[1] - left_span[0]).cast("long"), F.lit(dense)
    left_width = F.coalesce(
        *(F.when(dense & (duration <= width), width) for width in smaller_widths),
        F.lit(max_width),
    )
    right_widths = F.when(dense, F.lit([*smaller_widths, max_width])).otherwise(
        F.lit([max_width])
    )
    left = _explode_to_cells(left.withColumn("_width", left_width), left_span, "_left")
    right = _explode_to_cells(
        right.withColumn("_width", F.explode(right_widths)), right_span, "_right"
    )

    is_first_shared_cell = F.col("_cell") == F.greatest("_left_cell", "_right_cell")
    pairs = left.join(right, [*keys, "_width", "_cell"]).where(
        overlaps & is_first_shared_cell
    )
    return pairs.drop("_width", "_cell", *temp_cols)


def _with_span_bounds(rows: DataFrame, span: Span, prefix: str) -> DataFrame:
    start, end = span
    return rows.where(start <= end).withColumns(
        {f"{prefix}_start": start, f"{prefix}_end": end}
    )


def _explode_to_cells(rows: DataFrame, span: Span, prefix: str) -> DataFrame:
    first_cell, last_cell = (time_bucket(time, F.col("_width")) for time in span)
    with_bounds = _with_span_bounds(rows, span, prefix).withColumn(
        f"{prefix}_cell", first_cell
    )
    return with_bounds.withColumn(
        "_cell", F.explode(F.sequence(f"{prefix}_cell", last_cell))
    )
