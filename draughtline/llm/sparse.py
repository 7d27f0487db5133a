"""Sparse document feature vectors and labeled samples for model training."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from draughtline.sources.scratch import materialize

VECTOR_SCHEMA = "features array<int>, values array<float>"
MAX_LABELS = 1000
MAX_SAMPLE_BYTES = 256 << 20

_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix, storing each entry's column in ``features`` and value in ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, packed_indices: np.ndarray, rows: int, feature_bits: int
    ) -> SparseRows:
        """Build a count matrix from packed indices, with the feature in the low bits and the row in the high bits."""
        packed_indices.sort()
        run_starts = np.flatnonzero(
            np.append(
                len(packed_indices) > 0, packed_indices[1:] != packed_indices[:-1]
            )
        )
        unique_indices = packed_indices[run_starts]
        counts = np.diff(run_starts, append=len(packed_indices)).astype(np.float32)
        offsets = np.searchsorted(
            unique_indices >> feature_bits,
            np.arange(rows + 1, dtype=packed_indices.dtype),
        )
        return cls(
            offsets,
            (unique_indices & (1 << feature_bits) - 1).view(
                f"i{packed_indices.itemsize}"
            ),
            counts,
        )

    @classmethod
    def from_arrow(cls, vectors: pa.Table) -> SparseRows:
        """Build a matrix from an Arrow table with the ``VECTOR_SCHEMA`` columns."""
        features, values = (
            pc.list_flatten(vectors[name]).to_numpy() for name in ("features", "values")
        )
        return cls(
            lengths_to_offsets(pc.list_value_length(vectors["features"]).to_numpy()),
            features,
            values,
        )

    def to_arrow(self) -> list[pa.Array]:
        """Convert to Arrow arrays matching ``VECTOR_SCHEMA``."""
        return [
            pa.ListArray.from_arrays(self.offsets, array)
            for array in (self.features, self.values)
        ]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def row_of(self) -> np.ndarray:
        """The row index of each entry."""
        return offsets_to_parent_indices(self.offsets)

    def with_values(self, values: np.ndarray) -> SparseRows:
        """Return a matrix with the same sparsity pattern and new values."""
        return replace(self, values=values.astype(np.float32, copy=False))

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entry_indices = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def with_features(self, feature_mask: np.ndarray) -> SparseRows:
        """Select the features in ``feature_mask`` and reindex them consecutively."""
        entry_mask = feature_mask[self.features]
        new_indices = feature_mask.cumsum() - 1
        return SparseRows(
            lengths_to_offsets(entry_mask)[self.offsets],
            new_indices[self.features[entry_mask]],
            self.values[entry_mask],
        )

    def feature_sums(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the weighted sum of the rows."""
        return np.bincount(
            self.features,
            self.values * row_weights.repeat(np.diff(self.offsets)),
            num_features,
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, one scalar or vector per entry, within each row."""
        sums = np.zeros((len(self), *terms.shape[1:]), terms.dtype)
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(terms, self.offsets[nonempty_rows])
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector, or by a matrix with one row per feature."""
        return self.row_sums((weights.take(self.features, axis=0).T * self.values).T)


def label_counts(rows: DataFrame) -> dict[Any, int]:
    """Count rows per ``label``, sorted by label. Raise ``ValueError`` if there are over ``MAX_LABELS`` labels."""
    counts = dict(sorted(rows.groupBy("label").count().limit(MAX_LABELS + 1).collect()))
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are over {MAX_LABELS} different labels")
    return counts


def balanced_sample(
    rows: DataFrame, content: str, max_rows: int, max_bytes: int = MAX_SAMPLE_BYTES
) -> DataFrame:
    """Sample up to ``max_rows`` rows with distinct ``content``, balanced across labels as far as their counts allow.

    The rows with the lowest content hashes are selected for each label, and the hash is returned as ``draw``. The
    sample is therefore independent of row order, partitioning and duplicates. Each label is capped at its share of
    ``max_bytes``, but always contributes at least one row.
    """
    hashed = rows.withColumn("draw", F.pmod(F.xxhash64(content), F.lit(_HASH_RANGE)))
    distinct_hashes = materialize(
        hashed.groupBy("label", "draw").agg(
            F.max(F.octet_length(content)).alias("bytes")
        ),
        "draws",
    )
    counts = label_counts(distinct_hashes)
    quotas = {}
    remaining = max_rows
    for index, label in enumerate(sorted(counts, key=counts.get)):
        quotas[label] = min(counts[label], max(remaining // (len(counts) - index), 1))
        remaining -= quotas[label]

    # Collect only the hashes below these limits, which is about twice each label's quota.
    limits = {
        label: min(_HASH_RANGE * (2 * quotas[label] + 100) // count, _HASH_RANGE)
        for label, count in counts.items()
    }
    candidates = (
        distinct_hashes.where(F.col("draw") < lookup_by_label(limits))
        .toArrow()
        .sort_by("draw")
    )
    cutoffs = {}
    for label, quota in quotas.items():
        label_candidates = candidates.filter(pc.equal(candidates["label"], label))[
            :quota
        ]
        within_budget = lengths_to_offsets(label_candidates["bytes"].to_numpy())[
            :-1
        ] <= max_bytes * quota / (max_rows - remaining)
        cutoffs[label] = int(label_candidates["draw"].to_numpy()[within_budget].max())
    return hashed.where(F.col("draw") <= lookup_by_label(cutoffs)).distinct()


def lookup_by_label(values: dict[Any, int | float]) -> Column:
    """Map each row's ``label`` to its entry in ``values``."""
    entries = [F.lit(part) for entry in values.items() for part in entry]
    return F.create_map(*entries)[F.col("label")] if values else F.lit(0)


def collect_vectors(sample: DataFrame, vector: Column) -> tuple[SparseRows, list]:
    """Collect the vectors and labels of a ``balanced_sample`` in a deterministic, content-based order."""
    featurized = sample.select(
        F.xxhash64("draw").alias("turn"), "label", vector.alias("vector")
    )
    table = featurized.select("turn", "label", "vector.*").toArrow()
    table = table.sort_by([("turn", "ascending"), ("label", "ascending")])
    return SparseRows.from_arrow(table), table["label"].to_pylist()
