"""Test URL rule matching and the boosted-tree classifier's predictions on unseen URLs."""

import math
import random
import re

import pytest

from draughtline.llm import queries, urls
from draughtline.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    label_by_host_words,
    lexical_features,
    precision_and_recall,
    split_by_host,
    train_url_model,
    build_weak_labels,
)
from tests.llm.support import generate_text, stored
from tests.support import create_df, collect_tuples


def reference_url_lookup(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), parts[1]), parts[2])
        if parts
        else ("", "")
    )
    rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_match = max(
        rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        longest_match and longest_match.host + longest_match.path,
        longest_match and longest_match.verdict,
    )


def labelled(spark, seeds):
    """Build labelled synthetic URLs. Blocked ones have a random-character host or many query parameters."""
    rows = []
    for seed in seeds:
        rng = random.Random(seed)
        name = (
            "".join(rng.choices("bcdfxz0123456789", k=14))
            if seed % 10 == 0
            else generate_text(seed, 2).replace(" ", "")
        )
        query = "&".join(
            f"p{i}=1" for i in range(rng.randint(5, 8) if seed % 10 == 1 else seed % 3)
        )
        rows.append(
            (
                f"https://{name}.example/{generate_text(seed, seed % 4).replace(' ', '/')}?{query}",
                seed % 10 < 2,
            )
        )
    return create_df(spark, "url string, blocked boolean", rows)


@pytest.fixture(scope="module")
def allowing(spark):
    return train_url_model(labelled(spark, [2, 3]))


def test_url_parsing_and_rule_lookup_match_reference(spark, allowing):
    input_urls = [
        *(
            "http://WWW.Example.NET/en/a?x#y",
            "http://example.net/EN/",
            "http://example.net/en",
            "http://net/",
        ),
        *(
            "http://a.net",
            "http://a.net?x=/",
            "http://internet/",
            "http://myexample.com/de/",
            "x://example.com/de/\n1",
        ),
        *(
            "http://a.net:80/",
            "http://É.org/fr/#/",
            "a?b://c.org/fr/://d.net/",
            "a.net/",
            "://",
            "",
            None,
        ),
    ]
    verdicts_df = filter_urls(
        create_df(spark, "url string", [(url,) for url in input_urls]),
        queries.URL_RULES,
        allowing,
    )
    for url, *actual in collect_tuples(
        verdicts_df.select("url", "host", "path", "rule", "verdict")
    ):
        host, path, rule, verdict = reference_url_lookup(url)
        assert actual == [host, path, rule, verdict or ALLOW]


def test_block_rule_takes_precedence_on_equal_length(spark, allowing):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/x/")]
    verdicts_df = filter_urls(
        create_df(spark, "url string", [("http://a.test/x/",)]), rules, allowing
    )
    assert collect_tuples(verdicts_df.select("rule", "verdict")) == [("test/x/", BLOCK)]


def test_lexical_features_match_hand_computed_values(spark):
    pages_df = create_df(
        spark, "url string", [("http://aa-1.b/x/y/?utm_source=z&k=2#f&g",)]
    )
    features = pages_df.withColumns(lexical_features()).first().asDict()
    assert features["host_entropy"] == pytest.approx(math.log2(6) - 1 / 3)
    assert features["digit_ratio"] == pytest.approx(2 / 39)
    count_columns = (
        "length",
        "host_depth",
        "path_depth",
        "host_hyphens",
        "parameters",
        "tracking_parameters",
    )
    assert [features[name] for name in count_columns] == [39, 2, 2, 1, 2, 1]


@pytest.mark.usefixtures("as_if_huge")
def test_model_classifies_unseen_urls(spark):
    model = train_url_model(labelled(spark, range(2000)), max_rows=600)
    predictions = collect_tuples(
        filter_urls(labelled(spark, range(3000, 3500)), [], model).select(
            "blocked", "verdict"
        )
    )
    assert sum(
        blocked == (verdict == BLOCK) for blocked, verdict in predictions
    ) >= 0.98 * len(predictions)


def test_weak_labels_match_whole_words_in_host(spark):
    input_urls = [
        "http://top-casino7.example/",
        "http://alphabets.example/casino",
        None,
    ]
    labels_df = label_by_host_words(
        create_df(spark, "url string", [(url,) for url in input_urls])
    )
    assert collect_tuples(labels_df) == [(input_urls[0], True), (input_urls[1], False)]


@pytest.fixture(scope="module")
def crawl_model(spark, sample_folder):
    """Capture the model trained by the url_verdicts query."""
    with pytest.MonkeyPatch.context() as patch:
        models = []
        patch.setattr(
            queries,
            "train_url_model",
            lambda labels: models.append(train_url_model(labels)) or models[0],
        )
        queries.url_verdicts(spark, sample_folder)
    return models[0]


def make_unseen_pages(spark, names):
    templates = (
        "https://{}.example.com/en/1234",
        "http://www.{}.example.org/de/77.html?page=2",
    )
    return create_df(
        spark,
        "name string, url string",
        [(name, template.format(name)) for name in names for template in templates],
    )


def test_crawl_model_classifies_unseen_hosts_by_words_not_hyphens(spark, crawl_model):
    # These host names are synthetic.
    benign_names = [
        "red-cross",
        "city-news",
        "open-data",
        "kids-books",
        "free-software",
        "alphabets",
        "news24",
        "museum",
    ]
    blocked_names = [
        "casino",
        "porn",
        "viagra",
        "poker",
        "best-slots",
        "onlinecasino",
        "torrentbay",
        "xxx7",
    ]
    verdicts_df = filter_urls(
        make_unseen_pages(spark, benign_names + blocked_names), [], crawl_model
    )
    expected = {
        *((name, ALLOW) for name in benign_names),
        *((name, BLOCK) for name in blocked_names),
    }
    assert set(collect_tuples(verdicts_df.select("name", "verdict"))) == expected


def test_precision_and_recall_on_held_out_hosts(spark, sample_folder):
    train_df, held_out_df = split_by_host(
        build_weak_labels(spark.read.parquet(f"{sample_folder}/pages.parquet"))
    )
    assert (
        train_df.select(urls.host())
        .intersect(held_out_df.select(urls.host()))
        .isEmpty()
    )
    assert min(precision_and_recall(train_url_model(train_df), held_out_df)) > 0.98


def test_scores_match_reference_tree_traversal_and_max_score_is_inclusive(
    spark, crawl_model
):
    def evaluate_subtree(lines, features):
        """Consume one subtree from Spark's debug string lines and return its prediction."""
        line = next(lines)
        if leaf := re.search(r"Predict: (\S+)", line):
            return float(leaf[1])
        feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
        left = evaluate_subtree(lines, features)
        _ = next(lines)
        right = evaluate_subtree(lines, features)
        return left if features[int(feature)] <= float(threshold) else right

    pages_df = make_unseen_pages(
        spark, ["casino", "red-cross", "win", "mycasino", "adults"]
    )
    ensemble = crawl_model.trees
    tree_dumps = [tree.toDebugString.splitlines()[1:] for tree in ensemble.trees]
    scores = dict(
        collect_tuples(
            filter_urls(pages_df, [], crawl_model).select("url", "block_score")
        )
    )
    for page in urls._with_features(pages_df, crawl_model, "features").collect():
        predictions = (
            evaluate_subtree(iter(lines), page.features) for lines in tree_dumps
        )
        margin = sum(
            prediction * weight
            for prediction, weight in zip(
                predictions, ensemble.treeWeights, strict=True
            )
        )
        assert scores[page.url] == pytest.approx(1 / (1 + math.exp(-2 * margin)))
    at_threshold_df = filter_urls(
        pages_df, [], crawl_model, max_score=max(scores.values())
    )
    assert set(collect_tuples(at_threshold_df.select("verdict"))) == {(ALLOW,)}


def test_query_trains_on_reviewed_labels_when_available(spark, tmp_path):
    create_df(
        spark, "page_id long, url string", [(1, "http://harmless.test/")]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    labelled(spark, [0, 1]).write.parquet(f"{tmp_path}/url_labels.parquet")
    assert collect_tuples(
        queries.url_verdicts(spark, str(tmp_path)).select("verdict", "block_score")
    ) == [(BLOCK, 1.0)]


def test_query_applies_rules_and_falls_back_to_model(spark, sample_folder):
    rows = (
        queries.url_verdicts(spark, sample_folder)
        .toArrow()
        .sort_by("page_id")
        .to_pylist()
    )
    for row, page in zip(rows, stored(sample_folder, "pages"), strict=True):
        host, path, rule, verdict = reference_url_lookup(page["url"])
        model_verdict = BLOCK if row["block_score"] > 0.5 else ALLOW
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            host,
            path,
            rule,
            verdict or model_verdict,
        )
    assert {row["verdict"] for row in rows if row["rule"] is None} == {ALLOW, BLOCK}
