"""Bloom filter join for lookup tables that match few documents, without shuffling the rest.

A Bloom filter of the table's keys is broadcast and splits the documents during the scan. Only possible matches are
shuffled. The filter's size is capped: too many keys raise the false positive rate but don't change the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.llm.columns import left_join_lookup, unique_column_name
from draughtline.operators.joins import fits_broadcast
from draughtline.sources.scratch import materialize

MAX_CELLS_SETTING = "spark.draughtline.sieveCells"
DEFAULT_MAX_CELLS = 1 << 22

# Four keys per 64-bit cell give a false positive rate of about 1 in 200.
_KEYS_PER_CELL = 4
# Each 6-bit hash field at these offsets selects one bit to set in the cell. The higher bits select the cell.
BIT_FIELDS, CELL_SHIFT = (0, 6, 12, 18), 24


def build_bloom_filter(hashes: DataFrame, num_cells: int) -> DataFrame:
    """Build a blocked Bloom filter of ``num_cells`` cells, as ``cell`` and ``bits``, from a single column of hashes."""
    key_hash = F.col(hashes.columns[0])
    return hashes.groupBy(_cell(key_hash, num_cells).alias("cell")).agg(
        F.bit_or(_bits(key_hash)).alias("bits")
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for the materialized table's ``key`` and the rest. Each result scans ``df``."""
    max_cells = int(df.sparkSession.conf.get(MAX_CELLS_SETTING, str(DEFAULT_MAX_CELLS)))
    num_cells = min(lookup_df.count() // _KEYS_PER_CELL + 1, max_cells)
    hash_col, cell_col, bits_col = (
        f"{unique_column_name(df)}_{name}" for name in ("hash", "cell", "bits")
    )
    bloom_filter = materialize(
        build_bloom_filter(
            lookup_df.select(F.xxhash64("key").alias("hash")), num_cells
        ),
        "sieve",
    ).toDF(cell_col, bits_col)
    hashed = df.withColumn(hash_col, F.xxhash64(key))
    probed = hashed.join(
        F.broadcast(bloom_filter),
        _cell(F.col(hash_col), num_cells) == F.col(cell_col),
        "left",
    )
    might_match = (
        F.col(bits_col)
        .bitwiseAND(_bits(F.col(hash_col)))
        .eqNullSafe(_bits(F.col(hash_col)))
    )
    return probed.where(might_match).drop(hash_col, cell_col, bits_col), probed.where(
        ~might_match
    ).drop(hash_col, cell_col, bits_col)


def bloom_left_join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Join like ``left_join_lookup``, optimized for a materialized lookup table that matches few rows."""
    if fits_broadcast(lookup_df):
        return left_join_lookup(df, key, lookup_df)
    candidates, unmatched = split_by_bloom_filter(df, key, lookup_df)
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in lookup_df.schema
        if field.name != "key"
    }
    return left_join_lookup(candidates, key, lookup_df).union(
        unmatched.drop(*null_columns).withColumns(null_columns)
    )


def _cell(key_hash: Column, num_cells: int) -> Column:
    return F.shiftrightunsigned(key_hash, CELL_SHIFT) % num_cells


def _bits(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in BIT_FIELDS
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
