"""Text similarity joins that use equi-joins on signatures to avoid an all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draughtline.operators.joins import lookup, repartition_for_compute
from draughtline.sources.scratch import materialize

# Two texts with Jaccard similarity s share a bucket with probability 1 - (1 - s^10)^40: 98.9% at 0.8, 0.4% at 0.4.
BANDS = 40
HASHES_PER_BAND = 10
MIN_SIMILARITY = Fraction(4, 5)


def edit_distance_join(
    texts: DataFrame, known_texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return all (``text``, ``known``) pairs within ``max_edits`` edits, with their Levenshtein ``distance``.

    Each known text is split into ``max_edits + 1`` segments, so at least one segment is unchanged in any match and
    shifted by at most ``max_edits`` positions. Only the corresponding substrings of each text are used as join keys.
    The result is exact but may contain duplicate pairs.
    """
    num_segments = max_edits + 1

    def extract_segment(column: str, shift: Column | int) -> Column:
        start, end = (
            F.floor((F.col("piece") + i) * F.col("length") / num_segments).cast("int")
            for i in (0, 1)
        )
        return F.when(
            start + shift >= 0, F.substring(column, start + shift + 1, end - start)
        )

    # Some unchanged segment always has no more edits than segments on each side of it, which bounds the shifts to try.
    alignments = [
        F.struct(
            (F.length("text") - length_diff).alias("length"),
            F.lit(i).alias("piece"),
            F.lit(shift).alias("shift"),
        )
        for length_diff in range(-max_edits, max_edits + 1)
        for i in range(num_segments)
        for shift in range(-i, i + 1)
        if abs(length_diff - shift) <= max_edits - i
    ]
    probes = texts.select("text", F.inline(F.array(*alignments))).withColumn(
        "stretch", extract_segment("text", F.col("shift"))
    )
    segments = known_texts.withColumn("length", F.length("known")).withColumn(
        "piece", F.explode(F.lit(list(range(num_segments))))
    )
    candidates = probes.join(
        segments.withColumn("stretch", extract_segment("known", 0)),
        ["length", "piece", "stretch"],
    )
    distances = candidates.select(
        "text", "known", F.levenshtein("text", "known", max_edits).alias("distance")
    )
    return distances.where(F.col("distance") >= 0)


def find_similar_pairs(texts: DataFrame, crowded_bucket: int = 50) -> DataFrame:
    """Return pairs ``text_a`` < ``text_b`` of distinct ``text`` values with trigram Jaccard similarity of at least 0.8.

    Candidates come from MinHash LSH, which misses about 1% of the pairs at exactly 0.8 and fewer above it. The
    ``similarity`` of every returned pair is computed exactly.
    """
    trigram_sets = materialize(_trigram_sets(texts), "trigrams")
    left, right = _split_into_tiles(
        _bucket_members(trigram_sets, crowded_bucket), crowded_bucket
    )
    pairs = repartition_for_compute(left.toDF("tile", "id_a"), "tile").join(
        right.toDF("tile", "id_b"), "tile"
    )
    ordered_pairs = pairs.select(
        F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b")
    )
    candidates = ordered_pairs.where(F.col("id_a") < F.col("id_b")).distinct()
    for side in ("a", "b"):
        side_df = trigram_sets.select("id", "text", "trigrams").toDF(
            f"id_{side}", f"text_{side}", f"trigrams_{side}"
        )
        candidates = lookup(candidates, side_df, [f"id_{side}"], "inner")

    intersection_size = F.size(F.array_intersect("trigrams_a", "trigrams_b"))
    union_size = F.size("trigrams_a") + F.size("trigrams_b") - intersection_size
    return candidates.where(
        _meets_min_similarity(intersection_size, union_size)
    ).select(
        F.least("text_a", "text_b").alias("text_a"),
        F.greatest("text_a", "text_b").alias("text_b"),
        (intersection_size / union_size).alias("similarity"),
    )


def _trigram_sets(texts: DataFrame) -> DataFrame:
    """Return each text of at least three characters with a unique ``id`` and its distinct ``trigrams``."""
    trigrams = F.array_distinct(
        F.regexp_extract_all("text", F.lit("(?s)(?=(...))."), 1)
    )
    eligible_texts = texts.where(F.length("text") >= 3)
    return eligible_texts.select(
        F.monotonically_increasing_id().alias("id"), "text", trigrams.alias("trigrams")
    )


def _band_buckets(trigram_sets: DataFrame) -> DataFrame:
    """Compute one LSH ``bucket`` per band for each ``id``. Uses aggregates because array functions lack codegen."""
    hashes = (
        repartition_for_compute(trigram_sets.select("id", "trigrams"), "id")
        .select("id", F.explode("trigrams").alias("trigram"))
        .select("id", F.xxhash64("trigram").alias("hash"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
    )
    min_hashes = (
        F.min(F.xxhash64("hash", F.col("band") * HASHES_PER_BAND + i))
        for i in range(HASHES_PER_BAND)
    )
    return (
        hashes.groupBy("id", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .select("bucket", "id")
    )


def _bucket_members(trigram_sets: DataFrame, crowded_bucket: int) -> DataFrame:
    """Return the ``bucket``, ``id`` and bucket size (``count``) for each member of a non-singleton bucket.

    Texts that share only common words can skew a bucket. Buckets larger than ``crowded_bucket`` are subdivided by
    their members' rare trigrams, which preserves every similar pair.
    """
    members = _drop_singleton_buckets(_band_buckets(trigram_sets))
    small_buckets = members.where(F.col("count") <= crowded_bucket)
    large_buckets = members.where(F.col("count") > crowded_bucket)
    if large_buckets.isEmpty():
        return small_buckets
    rare_trigrams = _rarest_trigrams(
        trigram_sets.join(large_buckets, "id", "left_semi")
    )
    sub_buckets = large_buckets.join(rare_trigrams, "id").select(
        F.xxhash64("bucket", "trigram").alias("bucket"), "id"
    )
    return small_buckets.union(_drop_singleton_buckets(sub_buckets))


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    members = materialize(members, "members")
    bucket_sizes = members.groupBy("bucket").count().where(F.col("count") > 1)
    return materialize(lookup(members, bucket_sizes, ["bucket"], "inner"), "buckets")


def _split_into_tiles(
    members: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return two (``tile``, ``id``) DataFrames whose join on ``tile`` covers every pair within a bucket.

    Buckets that are still too large after subdividing by rare trigrams are split into blocks of about ``block_size``.
    Each pair of blocks is a separate tile, so no single task compares a whole bucket.
    """
    num_blocks = F.ceil(F.col("count") / block_size)
    block = F.pmod(F.xxhash64("id"), num_blocks)
    left = members.select(
        "bucket",
        block.alias("first"),
        F.explode(F.sequence(block, num_blocks - 1)).alias("second"),
        "id",
    )
    right = members.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), block)).alias("first"),
        block.alias("second"),
        "id",
    )
    return tuple(
        side.select(F.xxhash64("bucket", "first", "second").alias("tile"), "id")
        for side in (left, right)
    )


def _rarest_trigrams(trigram_sets: DataFrame) -> DataFrame:
    """Return enough of each text's rarest trigrams to guarantee that similar texts share one (prefix filtering)."""
    exploded = trigram_sets.select(
        "id", F.size("trigrams").alias("size"), F.explode("trigrams").alias("trigram")
    )
    counted = lookup(exploded, exploded.groupBy("trigram").count(), ["trigram"])
    ranked = counted.withColumn(
        "rarer",
        F.row_number().over(Window.partitionBy("id").orderBy("count", "trigram")) - 1,
    )
    return ranked.where(
        _meets_min_similarity(F.col("size") - F.col("rarer"), F.col("size"))
    ).select("id", "trigram")


def _meets_min_similarity(intersection_size: Column, union_size: Column) -> Column:
    return (
        intersection_size * MIN_SIMILARITY.denominator
        >= union_size * MIN_SIMILARITY.numerator
    )
