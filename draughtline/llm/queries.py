"""Queries that run each operator on its full input table with production parameters."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draughtline.llm.columns import text_bytes
from draughtline.llm.decontamination import mark_contaminated
from draughtline.llm.language import identify_language, train_language_model
from draughtline.llm.licenses import scan_licenses
from draughtline.llm.negatives import mine_hard_negatives
from draughtline.llm.packing import split_into_pieces, pack_pieces
from draughtline.llm.quality import judge_quality
from draughtline.llm.repeats import find_repeats_by_lengths, bytes_outside_spans
from draughtline.llm.simhash import near_duplicate_groups
from draughtline.llm.tables import has_table, read_table
from draughtline.llm.token_counts import count_tokens
from draughtline.llm.token_files import read_documents, write_token_files
from draughtline.llm.tokenizing import TextEncoder
from draughtline.llm.toxicity import (
    graded_documents,
    score_toxicity,
    train_severity_model,
)
from draughtline.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    train_url_model,
    build_weak_labels,
)
from draughtline.llm.vectors import is_valid_vector, quantize
from draughtline.llm.whitening import whiten_embeddings
from draughtline.llm.windows import WindowLength
from draughtline.llm.zones import index_candidates
from draughtline.sources.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Brute-force DuckDB equivalent of hard_negatives: scores every row against every anchor.
HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label::BIGINT + 1) % 10 ELSE label END AS label,
        [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, other.label = anchor.label AS alike,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM vectors anchor JOIN vectors other ON other.vec_id <> anchor.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    FROM scores WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INTEGER AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
"""


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = split_into_pieces(_texts(spark, folder))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(
        read_table(spark, folder, "documents").where(~is_held_out)
    )
    predictions = identify_language(_texts(spark, folder), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from its language's references, and quality filter decision."""
    return judge_quality(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the effect on each document of removing repeated substrings of at least 400 bytes.

    A passage of over 50 short words can be under 400 bytes. ``passage_bytes_removed`` and ``passage_spans`` report what
    is removed when such passages also count, and ``has_repeated_passage`` flags whether anything is.
    """
    spans = F.col("spans")
    passages = F.col("passages")

    def total_span_bytes(span_array: Column) -> Column:
        return F.aggregate(
            span_array,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.stop - span.start,
        )

    return find_repeats_by_lengths(
        _texts(spark, folder),
        {"spans": WindowLength(400), "passages": WindowLength(400, 51)},
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        total_span_bytes(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans(spans), 256).alias("kept_sha256"),
        total_span_bytes(passages).alias("passage_bytes_removed"),
        F.size(passages).cast("long").alias("passage_spans"),
        (F.size(passages) > 0).alias("has_repeated_passage"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected severity, training on the maximum ``toxic`` label per document."""
    texts = _texts(spark, folder)
    labels = read_table(spark, folder, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return score_toxicity(
        texts, train_severity_model(graded_documents(texts, labels))
    ).drop("text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(_texts(spark, folder)).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on reviewed or weak labels."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = (
        read_table(spark, folder, "url_labels")
        if has_table(spark, folder, "url_labels")
        else build_weak_labels(pages)
    )
    verdicts = filter_urls(pages, URL_RULES, train_url_model(labels))
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "block_score")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component (Hamming distance <= 3)."""
    groups = near_duplicate_groups(_texts(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the matched item ids and word count."""
    flagged = mark_contaminated(
        _texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    matched_words = F.aggregate(
        "overlaps.matched_words", F.lit(0), lambda total, words: total + words
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        matched_words.alias("matched_words"),
        F.col("overlaps.item_id").alias("item_ids"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 1024 tokens."""
    counts = count_tokens(_texts(spark, folder))
    return counts.select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        "over_limit",
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine five negatives, at 80-100% of the positive's score, per top-five positive of every hundredth embedding.

    Every seventh row is reassigned to the next of the ten labels, so that some negatives lie among the positives.
    """
    vec_id, label = F.col("vec_id"), F.col("label")
    noisy_label = F.when(vec_id % 7 == 0, (label.cast("long") + 1) % 10).otherwise(
        label
    )
    valid_embeddings = read_table(spark, folder, "embeddings").where(
        is_valid_vector("embedding")
    )
    rows = valid_embeddings.select(
        vec_id, noisy_label.alias("label"), quantize("embedding", 256).alias("vector")
    )
    return mine_hard_negatives(rows.where(vec_id % 100 == 0), index_candidates(rows))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write token ids to binary files, then read back each document's position, length and checksum."""
    output_path = scratch_path(spark, "token_files")
    write_token_files(
        _texts(spark, folder),
        output_path,
        TextEncoder.load(WORD_TOKENIZER, by_words=True),
        end_id=2,
    )
    return (
        read_documents(spark, output_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding, taken as whole numbers far from the origin.

    ``deviation`` is null where it outgrows 64 bits, as from a few million rows on. ``wide_deviation`` has 38 digits.
    """
    valid_embeddings = read_table(spark, folder, "embeddings").where(
        is_valid_vector("embedding")
    )
    rows = valid_embeddings.select(
        "vec_id", quantize("embedding", 1024, offset=100_000).alias("x")
    )
    result = whiten_embeddings(rows, "x", components=8)
    count = int(result.model.weight)
    training_rows = rows.where(F.size("x") == len(result.model.mean))
    with_deviation = result.rows.select(
        "vec_id", _scaled_deviation(training_rows, count).alias("deviation"), "whitened"
    )
    return with_deviation.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(
            F.lit(result.model.explained.tolist()).cast("array<double>"), "axis"
        ).alias("explained"),
        F.lit(result.identity_error).alias("identity_error"),
        F.col("deviation").alias("wide_deviation"),
    )


def _scaled_deviation(rows: DataFrame, count: int) -> Column:
    """Compute the squared distance of ``x`` from the mean, scaled by the squared row count n, as an exact decimal.

    If a dimension's sum is n * m + r, and y is x - m, its term is n * y * (n * y - 2 * r) + r * r. With the leading n
    factored out, the sum of the terms fits in 64 bits for trillions of rows. On overflow the result is null.
    """
    dimension_sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.try_sum("col"))
    sums = [total for _, total in sorted(dimension_sums.collect())]
    if None in sums:
        return F.lit(None).cast("decimal(38)")
    means = [total // count for total in sums]
    remainders = [total % count for total in sums]

    def dimension_term(delta: Column, remainder: Column) -> Column:
        return F.try_multiply(
            delta, F.try_subtract(F.try_multiply(delta, F.lit(count)), 2 * remainder)
        )

    deltas = F.zip_with(
        "x",
        F.lit(means).cast("array<long>"),
        lambda value, mean: F.try_subtract(value, mean),
    )
    terms = F.zip_with(deltas, F.lit(remainders).cast("array<long>"), dimension_term)
    term_sum = F.aggregate(
        terms, F.lit(0).cast("long"), lambda acc, value: F.try_add(acc, value)
    )
    return (
        term_sum.cast("decimal(19)") * count
        + Decimal(sum(remainder**2 for remainder in remainders))
    ).cast("decimal(38)")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
