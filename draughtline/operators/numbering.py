"""Distributed row numbering, ID assignment and row replication."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draughtline.operators.joins import cluster_key, join_on, repartition_for_compute
from draughtline.sources.scratch import materialize

# monotonically_increasing_id stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33
_REPEAT_BLOCK_SIZE = 10_000


def number_rows(
    df: DataFrame, order_by: Sequence[str], id_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers as ``id_col``, starting at ``first`` and sorted by ``order_by`` with nulls last.

    A global ``row_number`` would sort everything in one task. Instead, each range partition is numbered independently,
    and only the partition counts are collected to compute offsets. Ties are broken by source partition ID, which
    spreads even a huge group of equal rows across many partitions and is deterministic under task retries.
    """
    sorted_df = df.withColumn("_source", F.spark_partition_id()).orderBy(
        *map(F.asc_nulls_last, order_by), "_source"
    )
    indexed_df = materialize(
        sorted_df.select(*df.columns, F.monotonically_increasing_id().alias("_place")),
        "numbered",
    )

    partition_id = F.shiftright("_place", _POSITION_BITS).cast("int")
    counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (counts.get(index, 0) for index in range(max(counts, default=0))),
            initial=first,
        )
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    position = F.col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    return indexed_df.select((offset + position).alias(id_col), *df.columns)


def assign_ids(
    df: DataFrame, order_by: Sequence[str], ids: DataFrame, id_col: str
) -> DataFrame:
    """Assign the ``id_col`` values of ``ids``, in ascending order, to the rows sorted by ``order_by`` with nulls last.

    There must be exactly one ID per row. Inside ``clustered_by``, this must hold for each cluster value.
    """
    cluster_cols = cluster_key()

    def with_row_number(table: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
        if not cluster_cols:
            return number_rows(table, sort_cols, "_turn")
        window = Window.partitionBy(*cluster_cols).orderBy(
            *map(F.asc_nulls_last, sort_cols)
        )
        return table.withColumn("_turn", F.row_number().over(window))

    return join_on(
        with_row_number(df, order_by),
        with_row_number(ids.select(*cluster_cols, id_col), [id_col]),
        [*cluster_cols, "_turn"],
    ).drop("_turn")


def repeat_rows(df: DataFrame) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, which must be at least 1.

    Very large counts are first split into blocks, which are exploded by different tasks.
    """
    copies = F.col("copies")
    block_starts = F.explode(
        F.sequence(F.lit(0), copies - 1, F.lit(_REPEAT_BLOCK_SIZE))
    )
    blocks = repartition_for_compute(
        df.where(copies > _REPEAT_BLOCK_SIZE).withColumn("_done", block_starts),
        "_done",
        *df.columns,
    )
    split_df = blocks.withColumn(
        "copies", F.least(copies - F.col("_done"), F.lit(_REPEAT_BLOCK_SIZE))
    ).drop("_done")
    combined_df = df.where(copies <= _REPEAT_BLOCK_SIZE).union(split_df)
    return combined_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), copies))
    ).drop("_copy", "copies")
