"""Test URL rules against reference SQL and boosted trees for accuracy. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arrivalcast.llm.boosting import BoostedTrees, BoostingParams, bin_features
from arrivalcast.llm.queries import URL_RULES, url_verdicts
from arrivalcast.llm.queries_sql import URL_RULE_MATCHES
from arrivalcast.llm.url_filter import (
    UrlFilter,
    lexical_features,
    url_parts,
    weak_labels,
)
from arrivalcast.sources.tables import create_stats_table
from tests.compare import assert_same_rows
from tests.llm.corpus import query_duckdb, with_conflicting_columns, words


def make_labelled_urls_df(spark, seeds: range):
    """Build labelled URLs. Blocked URLs have either a random host and many parameters, or just a .invalid suffix."""

    def make_labelled_url(seed: int) -> tuple[str, bool]:
        rng, (site, *path) = random.Random(seed), words(seed, 4)
        if seed % 4 == 0:
            return (
                f"http://{rng.randbytes(7).hex()}.test/{path[0]}?a={seed}&b=2&c={rng.random()}",
                True,
            )
        return (
            f"https://www.{site}{path[1]}.{'invalid' if seed % 4 == 1 else 'test'}/{'/'.join(path)}",
            seed % 4 == 1,
        )

    return create_stats_table(
        spark,
        [(seed, *make_labelled_url(seed)) for seed in seeds],
        "page_id bigint, url string, blocked boolean",
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_verdict_uses_longest_matching_rule_and_falls_back_to_model(
    spark, text_dirs, kind
):
    rows = url_verdicts(spark, text_dirs[kind]).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        query_duckdb(URL_RULE_MATCHES, text_dirs[kind], "pages"),
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.block_score > 0.5 else "allow")
        for row in rows
    )


def test_weak_labels_prefer_host_keywords_over_rules(spark):
    labels = [
        ("http://casino7.example.org/fr/", True),
        ("http://alphabet.example.com/casino", False),
        (None, False),
    ]
    labels += [("http://a.net/", True), ("http://example.net/en/", False)]
    assert_same_rows(
        weak_labels(
            create_stats_table(spark, labels, "url string, other boolean"), URL_RULES
        ),
        labels,
    )


@pytest.mark.side_by_side
def test_classifies_held_out_urls_accurately_without_python_udfs(spark):
    url_filter = UrlFilter.fit(
        make_labelled_urls_df(spark, range(600)), BoostingParams(rounds=3)
    )
    pages_df = with_conflicting_columns(
        make_labelled_urls_df(spark, range(1000, 1400)),
        "host",
        "bins",
        "fold",
        "suffix",
    )
    verdicts_df = url_filter.decide(pages_df.union(pages_df), keep=pages_df.columns)
    rows = verdicts_df.collect()
    assert (
        len(rows) == 800
        and sum((row.verdict == "block") == row.blocked for row in rows) >= 792
    )
    assert {row.bins for row in rows} == {"extra"} and verdicts_df.columns.count(
        "host"
    ) == 1
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_extracts_lexical_features_from_url(spark):
    url = "http://a-1.b.test/x/y.html?p=1&q#f"
    features = lexical_features(F.lit(url), *url_parts(F.lit(url)))
    actual = (
        spark.range(1)
        .select(*(value.alias(name) for name, value in features.items()))
        .first()
    )
    char_frequencies = [count / len(url) for count in Counter(url).values()]
    assert actual.entropy == pytest.approx(
        -sum(p * math.log2(p) for p in char_frequencies)
    )
    assert (actual.length, actual.host_depth, actual.path_depth, actual.parameters) == (
        34,
        3,
        2,
        2,
    )
    assert (actual.digit_ratio, actual.suffix_length, actual.extension_length) == (
        2 / 34,
        4,
        5,
    )


def test_single_stump_applies_newton_step_at_best_split(spark):
    bins = bin_features([F.col("id") % 2, F.col("id") % 4])
    df = spark.range(40).select(bins.alias("bins"), F.expr("id % 4 > 1 AS label"))
    model = BoostedTrees.fit(df, BoostingParams(rounds=1, depth=1, learning_rate=1.0))
    newton_step = 20 * 0.5 / (20 * 0.25 + 1)
    expected = [
        (False, 1 / (1 + math.exp(newton_step))),
        (True, 1 / (1 + math.exp(-newton_step))),
    ]
    assert_same_rows(df.select("label", model.probability()).distinct(), expected)
