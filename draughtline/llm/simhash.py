"""Near-duplicate detection and removal using SimHash fingerprints of word shingles."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draughtline.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from draughtline.llm.columns import digest, text_bytes, unique_column_name
from draughtline.llm.sieve import split_by_bloom_filter
from draughtline.llm.tasks import apply_kernel
from draughtline.llm.vantage import find_spanning_edges
from draughtline.operators.graphs import connected_components
from draughtline.operators.joins import lookup
from draughtline.sources.scratch import materialize

SEED = 42

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a signed long) and ``component_id`` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in over half of the shingles'
    XXH64 hashes, so a tie gives 0. A text with fewer than ``shingle_words`` words is a single shingle, and a null or
    blank text has fingerprint 0. Fingerprints within Hamming distance ``max_distance`` are connected, and
    ``component_id`` is the minimum ``doc_id`` in the connected component, or null if all its ids are null. Duplicate
    rows are preserved. Other columns are ignored.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup(grouped, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``: the lowest ``doc_id``, with all its columns.

    Null ids sort last. Content hashes break ties between rows with the same id, and identical rows are deduplicated.
    Selection runs on the fingerprints, so only texts that are dropped or duplicated are shuffled.
    """
    doc_key = digest(
        F.concat(F.to_json(F.array("doc_id")).cast("binary"), text_bytes())
    )
    key_col, row_number_col, drop_col = (
        f"{unique_column_name(docs)}_{name}" for name in ("key", "place", "lost")
    )
    canonical_key = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "identity"))[
        "identity"
    ]
    grouped = _assign_groups(
        docs, shingle_words, max_distance, doc_key.alias("identity")
    )
    canonical_docs = (
        grouped.groupBy("group")
        .agg(canonical_key.alias("winner"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    duplicates_by_key = lookup(grouped, canonical_docs, ["group"], "inner").groupBy(
        F.col("identity").alias("key")
    )
    decisions = duplicates_by_key.agg(
        F.bool_and(F.col("identity") != F.col("winner")).alias(drop_col),
        F.count("*").alias("rows"),
    )
    decisions = materialize(
        decisions.where(F.col(drop_col) | (F.col("rows") > 1)).drop("rows"),
        "near_duplicates",
    )
    candidates, unaffected = split_by_bloom_filter(docs, doc_key, decisions)

    # Spark also applies the top-1 filter per key before the shuffle, so heavily duplicated rows don't cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.xxhash64(F.struct("*").cast("string")))
    )
    deduplicated = (
        candidates.withColumn(key_col, doc_key)
        .withColumn(row_number_col, row_number)
        .where(F.col(row_number_col) == 1)
    )
    retained = deduplicated.join(
        decisions.where(drop_col).toDF(f"{key_col}_lost", drop_col),
        F.col(key_col) == F.col(f"{key_col}_lost"),
        "left_anti",
    )
    return retained.drop(key_col, row_number_col).union(unaffected)


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, *extra_columns: Column
) -> DataFrame:
    """Compute each row's ``fingerprint`` and ``group``, the minimum fingerprint in its connected component."""
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 64"
        )
    simhash = apply_kernel(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
        text_bytes(),
    )
    fingerprints = materialize(
        docs.select(
            "doc_id", simhash["fingerprint"].alias("fingerprint"), *extra_columns
        ),
        "fingerprints",
    )
    components = connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "group")
    grouped = lookup(fingerprints, components, ["fingerprint"]).withColumn(
        "group", F.coalesce("group", "fingerprint")
    )
    return materialize(grouped, "fingerprint_groups")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list:
    hashes = [_shingle_hashes(text, shingle_words) for text in texts.to_pylist()]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    bin_offsets = offsets_to_parent_indices(lengths_to_offsets(shingle_counts)) * 256
    hash_bytes = np.concatenate(hashes).view(np.uint8).reshape(-1, 8)
    # A histogram of byte values takes an eighth of the work of counting individual bits.
    histograms = (
        np.bincount(bin_offsets + values, minlength=256 * len(texts))
        for values in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return [
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    ]


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
