"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

Vectors are deduplicated first. Each distinct vector contributes to the covariance once, weighted by its count or by 1,
and is whitened once; the results are then joined back to the rows. Duplicates therefore add no matrix computation and
need not bias the axes. Only sums are collected to the driver: about ``d`` for the mean and ``d ** 2`` for the
covariance, given ``d`` dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draughtline.llm.columns import left_join_lookup
from draughtline.llm.tasks import flat_map_kernel, prepare_workers
from draughtline.llm.vectors import is_valid_vector, to_list_array, to_matrix
from draughtline.sources.scratch import materialize

# An axis with less than this fraction of the largest variance contains only rounding error.
_MIN_VARIANCE = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform: the vectors' total ``weight``, ``mean`` and principal ``axes`` (matrix columns).

    Axes are sorted by descending ``variances`` and signed so that their largest-magnitude entry is positive.
    """

    weight: float
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WhiteningModel:
        """Load a model written by ``save``. The round trip is lossless."""
        table = spark.read.parquet(folder).toArrow()
        (weight,), mean, axes, variances, (total,) = (
            table[field.name][0].values.to_numpy() for field in fields(cls)
        )
        return cls(
            float(weight),
            mean,
            axes.reshape(len(mean), len(variances)),
            variances,
            float(total),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder as one Parquet row, so the same transform can be applied to new vectors."""
        row = pa.table(
            {
                field.name: [np.ravel(getattr(self, field.name))]
                for field in fields(self)
            }
        )
        spark.createDataFrame(row).write.parquet(folder)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of a matrix."""
        return (vectors - self.mean) @ (self.axes / np.sqrt(self.variances))


@dataclass(frozen=True)
class WhiteningResult:
    """The output ``rows``, the ``model`` and the whitened covariance's maximum absolute deviation from the identity."""

    rows: DataFrame
    model: WhiteningModel
    identity_error: float


def whiten_embeddings(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    count_copies: bool = True,
    model: WhiteningModel | None = None,
) -> WhiteningResult:
    """Add a ``whitened`` vector column, using ``model`` if given and otherwise fitting one on all rows.

    The output uses the first ``components`` axes (all by default), excluding those with zero variance, so it is empty
    if all vectors are identical. The choice among axes of equal variance is arbitrary but consistent across rows.
    Duplicate vectors get the same result, and each one counts in the fit unless ``count_copies`` is false.

    A vector is excluded and gets a null result if it is null, empty, has a null or non-finite component, or has the
    wrong dimension. The expected dimension is that of the given model, or else the most common among distinct vectors
    (the larger on ties). Empty input gives a model with no axes. Other columns pass through, except that an existing
    ``whitened`` column is overwritten.
    """
    prepare_workers(df.sparkSession)
    vector = F.col(column).cast("array<double>")
    valid_df = df.where(is_valid_vector(column) & (F.size(column) > 0))
    distinct_df = materialize(
        valid_df.groupBy(vector.alias("vector")).agg(F.count("*").alias("weight")),
        "distinct_vectors",
    )
    dim = len(model.mean) if model else _most_common_dimension(distinct_df)
    distinct_df = distinct_df.where(F.size("vector") == dim)
    if not count_copies:
        distinct_df = distinct_df.withColumn("weight", F.lit(1).cast("long"))
    model = model or _compute_principal_axes(
        *_compute_moments(distinct_df, dim), components
    )
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def whiten(vectors: pa.Array, weights: pa.Array, keys: pa.Array) -> list:
        return [
            to_list_array(broadcast_model.value.apply(to_matrix(vectors))),
            weights,
            keys,
        ]

    keyed_df = distinct_df.withColumn("key", _vector_join_key(F.col("vector")))
    whitened_df = materialize(
        flat_map_kernel(
            keyed_df, whiten, "vector array<double>, weight long, key binary"
        ),
        "whitened",
    )
    num_axes = len(model.variances)
    error = np.abs(_compute_moments(whitened_df, num_axes)[2] - np.eye(num_axes)).max(
        initial=0
    )
    lookup_df = whitened_df.select("key", F.col("vector").alias("whitened"))
    return WhiteningResult(
        left_join_lookup(
            df, F.when(is_valid_vector(column), _vector_join_key(vector)), lookup_df
        ),
        model,
        float(error),
    )


def _vector_join_key(vector: Column) -> Column:
    """Hash a vector to a 128-bit join key."""
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0")
                for seed in range(2)
            )
        )
    )


def _most_common_dimension(distinct_df: DataFrame) -> int:
    dim_counts = distinct_df.groupBy(F.size("vector").alias("size")).count()
    return dim_counts.agg(F.max_by("size", F.struct("count", "size"))).first()[0] or 0


def _compute_moments(
    distinct_df: DataFrame, dim: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total weight, mean and covariance. Vectors are centred first, so a large offset loses no precision."""
    if not dim or not (first_row := distinct_df.select("vector").first()):
        return 0.0, np.zeros(dim), np.zeros((dim, dim))
    # Shift by one of the vectors so that the mean of a constant dimension is exact.
    origin = np.array(first_row.vector)
    sums = _sum_over_batches(
        distinct_df,
        lambda vectors, weights: np.append(weights @ (vectors - origin), weights.sum()),
    )
    weight = sums[-1]
    mean = origin + sums[:-1] / sums[-1]

    def compute_scatter_matrix(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = vectors - mean
        return (centred.T * weights) @ centred

    return (
        float(weight),
        mean,
        _sum_over_batches(distinct_df, compute_scatter_matrix).reshape(dim, dim)
        / weight,
    )


def _sum_over_batches(
    distinct_df: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``batch_fn(vectors, weights)`` over all batches. Each task emits one partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch_fn(
                to_matrix(batch["vector"]),
                batch["weight"].to_numpy().astype(np.float64),
            )
            for batch in batches
        )
        yield pa.record_batch(
            {
                "cell": np.arange(np.size(total)),
                "part": np.ravel(total).astype(np.float64),
            }
        )

    partial_sums = distinct_df.select("vector", "weight").mapInArrow(
        sum_partition, "cell long, part double"
    )
    return (
        partial_sums.groupBy("cell").sum("part").toArrow().sort_by("cell")[1].to_numpy()
    )


def _compute_principal_axes(
    weight: float, mean: np.ndarray, covariance: np.ndarray, components: int | None
) -> WhiteningModel:
    variances, axes = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(variances > _MIN_VARIANCE * variances.max(initial=0))[
        ::-1
    ][:components]
    signs = [np.sign(max(axis, key=abs)) for axis in axes.T[top_indices]]
    return WhiteningModel(
        weight,
        mean,
        axes[:, top_indices] * signs,
        variances[top_indices],
        float(covariance.trace()),
    )
