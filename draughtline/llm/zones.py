"""An index of labelled integer vectors, stored in Hilbert-ordered Parquet blocks with a zone map per block.

The Hilbert curve preserves locality, so a block's *zone* (the bounding box of its per-dimension minima and maxima) is
small wherever the vectors cluster. Interval arithmetic on that box bounds the inner product of a query vector with
every vector in the block, without reading the block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draughtline.llm.arrays import to_binary_array
from draughtline.llm.hilbert import hilbert_keys
from draughtline.llm.tasks import apply_kernel
from draughtline.llm.vectors import is_valid_vector, to_matrix
from draughtline.sources.scratch import scratch_path

BLOCK_ROWS = 1024

_KEY_BITS, _MOST_LEVELS = 256, 16
_COVERED_STDDEVS = 3
# monotonically_increasing_id stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over the bounding box given by ``centres`` and ``radii``. Points outside are clamped to it."""

    centres: np.ndarray
    radii: np.ndarray

    def placed(self, df: DataFrame) -> DataFrame:
        """Select valid vectors, truncate or zero-pad them to the curve's dimensions, and add their Hilbert ``key``."""
        n_dims = len(self.centres)
        resized = select_valid_vectors(df).withColumn(
            "vector",
            F.slice(F.concat("vector", F.array_repeat(F.lit(0), n_dims)), 1, n_dims),
        )
        return resized.withColumn(
            "key",
            apply_kernel(df.sparkSession, self._keys, "key binary", F.col("vector"))[
                "key"
            ],
        )

    def _keys(self, vectors: pa.Array) -> list:
        levels = min(max(_KEY_BITS // len(self.centres), 1), _MOST_LEVELS)
        cells = ((to_matrix(vectors) - self.centres) / self.radii + 1) * 2 ** (
            levels - 1
        )
        keys = hilbert_keys(cells.clip(0, 2**levels - 1), levels)
        return [to_binary_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])]


@dataclass(frozen=True)
class BlockIndex:
    """A vector index: ``candidates`` tagged by ``block``, and ``zones`` with each block's ``lows`` and ``highs``."""

    curve: HilbertCurve
    candidates: DataFrame
    zones: DataFrame


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id``, a 64-bit hash of ``label``, and ``vector``, dropping rows with a null anywhere in them."""
    non_null_df = df.where(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_valid_vector("vector")
    )
    valid_df = non_null_df.select(
        F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), "vector"
    )
    if not valid_df.dtypes[2][1].endswith("int>"):
        raise ValueError(
            "scores are exact, so vector must hold whole numbers; see quantized"
        )
    return valid_df.withColumn("vector", F.col("vector").cast("array<long>"))


def index_candidates(
    df: DataFrame, location: str | None = None, block_rows: int = BLOCK_ROWS
) -> BlockIndex:
    """Index the valid vectors in a new directory (under the scratch directory by default), one row group per block.

    Short or empty vectors are zero-padded. Rows are not deduplicated, and a group of duplicates can span any number of
    blocks and tasks. Extra columns are ignored.
    """
    spark = df.sparkSession
    location = location or scratch_path(spark, "candidates")
    by_dimension = (
        select_valid_vectors(df)
        .select(F.posexplode("vector").alias("dimension", "value"))
        .groupBy("dimension")
    )
    bounds = by_dimension.agg(
        F.avg("value").alias("centre"),
        (_COVERED_STDDEVS * F.stddev_pop("value")).alias("radius"),
    )
    bounds.write.parquet(f"{location}/curve")

    keyed = (
        _load_curve(spark, location)
        .placed(df)
        .withColumn("source", F.spark_partition_id())
    )
    ordered = keyed.orderBy("key", "vec_id", "source").withColumn(
        "place", F.monotonically_increasing_id()
    )
    position = F.col("place").bitwiseAND((1 << _POSITION_BITS) - 1)
    block_id = F.col("place") - position + F.floor(position / block_rows)
    blocks = ordered.select(block_id.alias("block"), "vec_id", "label", "vector")
    blocks.write.option("parquet.block.row.count.limit", block_rows).parquet(
        f"{location}/blocks"
    )

    stored_blocks = spark.read.parquet(f"{location}/blocks")
    values = stored_blocks.select(
        "block", F.posexplode("vector").alias("dimension", "value")
    )
    extent = F.struct(
        "dimension", F.min("value").alias("low"), F.max("value").alias("high")
    ).alias("extent")
    extents = values.groupBy("block", "dimension").agg(extent)
    zones = extents.groupBy("block").agg(
        F.sort_array(F.collect_list("extent")).alias("zone")
    )
    zones.select("block", "zone.low", "zone.high").toDF(
        "block", "lows", "highs"
    ).write.parquet(f"{location}/zones")
    return open_index(spark, location)


def open_index(spark: SparkSession, location: str) -> BlockIndex:
    """Load an index written by ``index_candidates``."""
    candidates, zones = (
        spark.read.parquet(f"{location}/{subdir}") for subdir in ("blocks", "zones")
    )
    return BlockIndex(_load_curve(spark, location), candidates, zones)


def score_bounds(
    vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product of each vector (row) with any point in each zone (column)."""
    by_sign = np.hstack([vectors.clip(min=0), vectors.clip(max=0)])
    return inner_products(by_sign, np.hstack([lows, highs])), inner_products(
        by_sign, np.hstack([highs, lows])
    )


def inner_products(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using much faster float64 arithmetic when it loses no precision."""
    left = vectors.astype(np.float64)
    right = others.astype(np.float64)
    max_magnitude = (np.abs(left) @ np.abs(right).max(axis=0)).max()
    if max_magnitude >= 2.0**62:
        raise OverflowError(
            "the inner products may not fit 64 bits; quantize with a smaller scale"
        )
    return (
        (left @ right.T).astype(np.int64)
        if max_magnitude < 2.0**52
        else vectors @ others.T
    )


def _load_curve(spark: SparkSession, location: str) -> HilbertCurve:
    """Load the index's Hilbert curve, defaulting to one dimension if the input had no vector components."""
    bounds = (
        spark.read.parquet(f"{location}/curve")
        .select("dimension", "centre", "radius")
        .collect()
    )
    _, centres, radii = np.array(sorted(bounds) or [(0, 0, 0)], np.float64).T
    return HilbertCurve(centres, radii.clip(min=1))
