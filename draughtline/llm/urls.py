"""URL filtering with host and path rules, falling back to gradient-boosted trees on lexical features.

Besides the URL's structure, the features include the blocked rates of the words and character n-grams in its host.
Hosts are assigned to folds, and training URLs use out-of-fold rates only. This avoids target leakage, so the trees
learn how the rates generalise to unseen hosts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draughtline.llm.columns import (
    left_join_lookup,
    let,
    unique_column_name,
    sanitize_utf8,
)
from draughtline.llm.sparse import balanced_sample, lookup_by_label, label_counts
from draughtline.operators.joins import lookup
from draughtline.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Common words in the host names of gambling, adult, pharmacy, advertising and piracy sites.
BLOCKED_HOST_WORDS = (
    *("bet", "bets", "betting", "casino", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
    *("torrent", "warez"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# The name of a site is the first label of its host, after the usual prefixes.
_HOST_NAME_PATTERN = r"(?is)^(.*?://(?:(?:www|m|blog)\.)?)([^./?#]*)(.*)"
_SUFFIX_PRIOR_URLS = 20
_TOKEN_PRIOR_HOSTS = 5
_TOKEN_BITS = 24
_CHAR_NGRAM_SIZE = 6
_NUM_FOLDS = 5
_ROWS_PER_TRAINING_TASK = 10_000


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs that match a lower-case host (including its subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """The fitted trees, with labelled URL counts per suffix and labelled host counts per hashed token and fold.

    If the training data lacks either class, ``trees`` is None and scoring falls back to the overall blocked rate.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    tokens: DataFrame
    blocked_rate: float
    blocked_host_rate: float


def host() -> Column:
    """Extract the ASCII-lowercased host of ``url``, from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return F.translate(
        F.regexp_extract(sanitize_utf8("url"), _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def path() -> Column:
    """Extract the path of ``url``, from the end of the host to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(sanitize_utf8("url"), _HOST_AND_PATH_PATTERN, 2)


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Weakly label an unreviewed crawl: each ``url`` with a host is ``blocked`` if the host has one of ``words``."""
    has_blocked_word = host().rlike(
        f"(?<![a-z])(?:{'|'.join(map(re.escape, words))})(?![a-z])"
    )
    return pages.where(host() != "").select("url", has_blocked_word.alias("blocked"))


def build_weak_labels(
    pages: DataFrame,
    words: Sequence[str] = BLOCKED_HOST_WORDS,
    max_augmented_hosts: int = 200,
) -> DataFrame:
    """Augment ``label_by_host_words`` with synthetic pairs, so that a model doesn't overfit to the few blocked hosts.

    For up to ``max_augmented_hosts`` allowed hosts, one URL is rewritten twice per word: with the word in its host
    (blocked) and with the word reversed (allowed). Both have the same structure, including hyphens and digits, so only
    the word distinguishes them.
    """
    labelled = label_by_host_words(pages, words)
    allowed_urls = (
        labelled.where(~F.col("blocked"))
        .groupBy(host().alias("host"))
        .agg(F.min("url").alias("url"))
    )
    sampled_urls = allowed_urls.orderBy(F.xxhash64("host"), "host").limit(
        max_augmented_hosts
    )
    variants = sampled_urls.withColumn("word", F.explode(F.lit(list(words))))
    variants = variants.withColumn("blocked", F.explode(F.lit([True, False])))

    word = F.when(F.col("blocked"), F.col("word")).otherwise(F.reverse("word"))
    url = sanitize_utf8("url")
    prefix, site_name, suffix = (
        F.regexp_extract(url, _HOST_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    # Short words occur inside others by chance, as in "alphabets", so only long ones use the last two templates.
    templates = F.lit(
        ["%1$s", "%1$s24", "%1$s-%2$s", "%2$s-%1$s", "%1$s%2$s", "%2$s%1$s"]
    )
    num_templates = F.size(templates) - F.when(
        F.length("word") < _CHAR_NGRAM_SIZE, 2
    ).otherwise(0)
    new_name = F.printf(
        F.get(templates, F.pmod(F.hash("host", "word"), num_templates)), word, site_name
    )
    synthetic_examples = variants.where(F.col("blocked") | (word != F.col("word")))
    return labelled.union(
        synthetic_examples.select(F.concat(prefix, new_name, suffix), "blocked")
    )


def split_by_host(
    labelled: DataFrame, num_buckets: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets, holding out one hash bucket. All URLs of a host go to the same set."""
    held_out = F.crc32(host()) % num_buckets == 0
    return labelled.where(~held_out), labelled.where(held_out)


def precision_and_recall(
    model: UrlModel, labelled: DataFrame
) -> tuple[float | None, float | None]:
    """Return the precision and recall of block verdicts against ``blocked``. Each is None if its denominator is 0."""
    flagged = F.col("verdict") == BLOCK
    blocked = F.col("blocked")
    predictions = filter_urls(labelled.select("url", "blocked").dropna(), [], model)
    metrics = (
        F.try_divide(F.count_if(flagged & blocked), F.count_if(condition))
        for condition in (flagged, blocked)
    )
    return tuple(predictions.agg(*metrics).first())


def train_url_model(
    labelled: DataFrame, max_rows: int = 20_000, trees: int = 15, depth: int = 4
) -> UrlModel:
    """Train on the rows with both a ``url`` and a boolean ``blocked``.

    Suffix and token statistics are aggregated over all those rows, counting each token once per host. The trees are
    fitted on a stratified sample of at most ``max_rows`` distinct URLs with an equal quota per class, reweighted to the
    true class distribution.
    """
    examples = materialize(
        labelled.select("url", F.col("blocked").cast("int").alias("label")).dropna(),
        "url_labels",
    )
    counts = label_counts(examples)
    by_suffix = examples.select(
        F.explode(F.array(*_suffix_keys())).alias("key"), "label"
    ).groupBy("key")
    suffixes = by_suffix.agg(
        F.struct(F.count("*").alias("all"), F.sum("label").alias("blocked")).alias(
            "urls"
        )
    )
    hosts = materialize(
        examples.groupBy(host().alias("host")).agg(F.avg("label").alias("blocked")),
        "hosts",
    )
    by_token = _host_tokens(hosts).groupBy("token", _fold_id().alias("fold"))
    model = UrlModel(
        trees=None,
        suffixes=materialize(suffixes, "url_suffixes"),
        tokens=materialize(
            by_token.agg(
                F.count("*").alias("hosts"), F.sum("blocked").alias("blocked")
            ),
            "host_tokens",
        ),
        blocked_rate=counts.get(1, 0) / max(sum(counts.values()), 1),
        blocked_host_rate=hosts.agg(F.avg("blocked")).first()[0] or 0.0,
    )

    sample = materialize(balanced_sample(examples, "url", max_rows), "url_sample")
    sample = materialize(
        _with_features(sample, model, "features", out_of_fold=True), "url_features"
    )
    sample_counts = label_counts(sample)
    if len(sample_counts) < 2:
        return model
    weight = lookup_by_label(
        {label: counts[label] / count for label, count in sample_counts.items()}
    )
    num_partitions = -(-sum(sample_counts.values()) // _ROWS_PER_TRAINING_TASK)
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, weightCol="weight", seed=0
    )
    train_df = (
        sample.withColumn("weight", weight)
        .repartition(num_partitions, "draw")
        .sortWithinPartitions("draw", "label")
    )
    return replace(model, trees=classifier.fit(train_df))


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, max_score: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (its host and path), ``verdict`` and the model's ``block_score``.

    The longest matching rule takes precedence; ties go to a blocking rule, then to the longer host. If no rule matches,
    a URL is blocked when its score exceeds ``max_score``. A null URL, or one without ``://``, has an empty host and
    path, matches no rule and is scored like any other. Duplicate rows get the same result, and existing columns with
    the same names as the outputs are overwritten.
    """
    features_col = unique_column_name(pages)
    if model.trees is None:
        scored = pages.withColumn("block_score", F.lit(model.blocked_rate))
    else:
        trees = (
            model.trees.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(f"{features_col}_chances")
        )
        predictions = (
            trees.setPredictionCol("")
            .setRawPredictionCol("")
            .transform(_with_features(pages, model, features_col))
        )
        scored = predictions.withColumn(
            "block_score", vector_to_array(F.col(f"{features_col}_chances"))[1]
        )

    def match_rule(rule: UrlRule) -> Column:
        matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(matches, F.lit([rule.host + rule.path, rule.verdict]))

    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            -len(rule.host),
        ),
    )
    model_decision = F.array(
        F.lit(None), F.when(F.col("block_score") > max_score, BLOCK).otherwise(ALLOW)
    )
    decision = F.coalesce(*map(match_rule, sorted_rules), model_decision)
    parsed = scored.drop(features_col, f"{features_col}_chances").withColumns(
        {"host": host(), "path": path()}
    )
    return parsed.withColumns({"rule": decision[0], "verdict": decision[1]})


def lexical_features() -> dict[str, Column]:
    """Return the lexical feature columns for ``url``, excluding the suffix and token statistics."""
    url = sanitize_utf8("url")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))

    return {
        "length": F.length(url),
        "host_length": F.length(host()),
        "path_length": F.length(path()),
        "host_depth": count_matches(host(), r"[^.]+"),
        "path_depth": count_matches(path(), r"[^/]+"),
        "host_hyphens": count_matches(host(), "-"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host(), "[0-9]"),
        "host_vowel_ratio": match_ratio(host(), "[aeiou]"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host()),
        "parameters": count_matches(query, "[^&;]+"),
        "tracking_parameters": count_matches(
            query, r"(?:^|[&;])(?:utm_\w+|ref|aff\w*|gclid|fbclid)="
        ),
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of ``text`` in bits per character."""

    def from_sorted_chars(characters: Column) -> Column:
        size = F.size(characters)
        run_ends = F.transform(
            characters,
            lambda char, i: F.when(~char.eqNullSafe(F.get(characters, i + 1)), i + 1),
        )

        def from_run_ends(ends: Column) -> Column:
            probabilities = F.transform(
                ends,
                lambda end, i: (end - F.coalesce(F.get(ends, i - 1), F.lit(0))) / size,
            )
            return F.aggregate(
                probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
            )

        return let(F.array_compact(run_ends), from_run_ends)

    return let(F.sort_array(F.split(text, "")), from_sorted_chars)


def _suffix_keys() -> list[Column]:
    """Return join keys for the host's top-level domain and the path's file extension, prefixed to avoid collisions."""
    suffixes = {
        "host ": F.substring_index(host(), ".", -1),
        "path ": F.regexp_extract(path(), r"\.(\w{1,8})$", 1),
    }
    return [F.concat(F.lit(kind), F.lower(suffix)) for kind, suffix in suffixes.items()]


def _fold_id() -> Column:
    return F.pmod(F.xxhash64("host"), F.lit(_NUM_FOLDS))


def _host_tokens(hosts: DataFrame) -> DataFrame:
    """Explode each ``host`` into one hashed ``token`` per distinct word or letter 6-gram; ``whole`` marks the words."""
    words = F.regexp_extract_all("host", F.lit(r"\p{L}+"), 0)
    ngrams = F.regexp_extract_all(
        "host", F.lit(rf"(?=(\p{{L}}{{{_CHAR_NGRAM_SIZE}}}))"), 1
    )
    token_lists = hosts.select(
        "*",
        F.explode(F.create_map(F.lit(True), words, F.lit(False), ngrams)).alias(
            "whole", "texts"
        ),
    )
    tokens = token_lists.select(
        *hosts.columns, "whole", F.explode(F.array_distinct("texts")).alias("text")
    )
    return tokens.withColumn(
        "token", F.shiftrightunsigned(F.xxhash64("whole", "text"), 64 - _TOKEN_BITS)
    ).drop("text")


def _compute_host_risks(
    pages: DataFrame, model: UrlModel, out_of_fold: bool
) -> DataFrame:
    """Return each host's highest word and n-gram blocked rates, smoothed towards the rate across all hosts."""
    matched_tokens = lookup(
        _host_tokens(pages.select(host().alias("host")).distinct()),
        model.tokens,
        ["token"],
        "inner",
    )
    token_stats = (
        matched_tokens.where(F.col("fold") != _fold_id())
        if out_of_fold
        else matched_tokens
    )
    rate = (F.sum("blocked") + _TOKEN_PRIOR_HOSTS * model.blocked_host_rate) / (
        F.sum("hosts") + _TOKEN_PRIOR_HOSTS
    )
    rates = token_stats.groupBy("host", "whole", "token").agg(rate.alias("rate"))
    max_rates = (
        F.max(F.when(F.col("whole") == is_word, F.col("rate")))
        for is_word in (True, False)
    )
    return materialize(
        rates.groupBy("host").agg(F.array(*max_rates).alias("risks")), "host_risks"
    )


def _with_features(
    pages: DataFrame, model: UrlModel, output_col: str, out_of_fold: bool = False
) -> DataFrame:
    """Add the feature vector. Each suffix adds its log count and its blocked rate, smoothed towards the global rate."""
    temp_cols = [risks_col := f"{output_col}_risks"]
    pages = left_join_lookup(
        pages,
        host(),
        _compute_host_risks(pages, model, out_of_fold).toDF("key", risks_col),
    )
    # Floor at the base rate: blocked hosts use benign words too, so these are no more informative than unknown words.
    features = [
        F.greatest(F.get(risks_col, kind), F.lit(model.blocked_host_rate))
        for kind in range(2)
    ]
    features += lexical_features().values()
    for i, suffix in enumerate(_suffix_keys()):
        temp_cols.append(stats_col := f"{output_col}_{i}")
        pages = left_join_lookup(pages, suffix, model.suffixes.toDF("key", stats_col))
        total, blocked = (
            F.coalesce(F.col(stats_col)[field], F.lit(0))
            for field in ("all", "blocked")
        )
        features += [
            F.log1p(total),
            (blocked + _SUFFIX_PRIOR_URLS * model.blocked_rate)
            / (total + _SUFFIX_PRIOR_URLS),
        ]
    return pages.withColumn(
        output_col, array_to_vector(F.array(*features).cast("array<double>"))
    ).drop(*temp_cols)
