"""URL filtering with allow/block rules, falling back to boosted trees on lexical URL features.

Training and inference use only DataFrame functions. Suffix statistics are pre-aggregated and materialized, so Spark
broadcasts them when they are small, and otherwise splits partitions skewed by hosts with many pages.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import quoted
from arrivalcast.llm.boosting import BoostedTrees, BoostingParams, bin_features
from arrivalcast.llm.tables import saved

ALLOW, BLOCK = "allow", "block"

# Keywords common in the hostnames of gambling, adult, counterfeit, spam and advertising sites.
ABUSE_WORDS = (
    "bet bets betting casino jackpot poker slots adult escort porn xxx "
    "pills replica viagra warez clickbait phishing spam ads adserver"
).split()

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIX_LABELS = (1, 2)
_NUM_FOLDS = 5


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Extract the ASCII-lowercased host, the path and the query. All are empty if the URL is null or lacks ``://``."""
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return (
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path,
        query,
    )


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule listed."""
    rule_exprs = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def weak_labels(
    pages: DataFrame,
    rules: Sequence[Rule],
    keywords: Sequence[str] = ABUSE_WORDS,
    url: str = "url",
) -> DataFrame:
    """Return each ``url`` with a heuristic ``blocked`` label, for use when no manual labels are available.

    A URL is blocked if its hostname contains a keyword as a whole word. Otherwise the matching rule applies, and
    unmatched URLs are allowed. Trees trained on these labels generalize to lexically similar URLs.
    """
    url_expr = F.col(quoted(url)).cast("string")
    host, path, _ = url_parts(url_expr)
    has_keyword = F.arrays_overlap(
        F.split(host, "[^a-z]+"), F.lit(list(keywords)).cast("array<string>")
    )
    blocked_by_rule = longest_matching_rule(host, path, rules)["verdict"].eqNullSafe(
        BLOCK
    )
    return pages.select(
        url_expr.alias("url"), (has_keyword | blocked_by_rule).alias("blocked")
    )


def lexical_features(
    url: Column, host: Column, path: Column, query: Column
) -> dict[str, Column]:
    """Return the non-negative lexical features of a URL, keyed by name."""

    def char_ratio(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / F.greatest(
            F.length(text), F.lit(1)
        )

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "digit_ratio": char_ratio(url, "[0-9]"),
        "host_digit_ratio": char_ratio(host, "[0-9]"),
        "symbol_ratio": char_ratio(url, "[^A-Za-z0-9./:]"),
        "entropy": character_entropy(url),
        "host_entropy": character_entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&;]+")),
        "suffix_length": F.length(F.substring_index(host, ".", -1)),
        "extension_length": F.length(F.regexp_extract(path, r"\.[^./]*+\z", 0)),
    }


def character_entropy(text: Column) -> Column:
    """Return the Shannon entropy of a string in bits per character, or 0 if it is empty."""

    def add_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(text, char)) / F.length(text)
        return acc - probability * F.log2(probability)

    return F.when(
        text != "",
        F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add_term),
    ).otherwise(0.0)


@dataclass(frozen=True)
class UrlFilter:
    """A boosted-tree URL classifier with labelled and blocked URL counts per host suffix, keyed by suffix depth."""

    trees: BoostedTrees
    suffixes: Mapping[int, DataFrame]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, params: BoostingParams = BoostingParams()
    ) -> "UrlFilter":
        """Train on ``url`` and a boolean ``blocked`` label. Duplicates are kept and rows with null labels are dropped.

        Suffix statistics are computed out of fold to prevent target leakage.
        A model trained without any labelled URLs blocks nothing.
        """
        df = _parse_urls(labelled_df.filter("blocked IS NOT NULL"), "url", ["blocked"])
        df = df.select(
            "*",
            "kept.blocked",
            F.pmod(F.xxhash64("url"), F.lit(_NUM_FOLDS)).cast("int").alias("fold"),
        )
        fold_conditions = [F.col("fold") == fold for fold in range(_NUM_FOLDS)]
        fold_counts = (
            F.array(*map(F.count_if, fold_conditions)).alias("urls"),
            F.array(
                *(F.count_if(in_fold & F.col("blocked")) for in_fold in fold_conditions)
            ).alias("blocks"),
        )
        suffix_stats = {
            depth: saved(df.groupBy(_suffix(depth)).agg(*fold_counts))
            for depth in _SUFFIX_LABELS
        }
        train_df = _with_binned_features(df, suffix_stats).select(
            "bins", F.col("blocked").alias("label")
        )
        return cls(BoostedTrees.fit(train_df, params), suffix_stats)

    def decide(
        self,
        pages: DataFrame,
        rules: Sequence[Rule] = (),
        *,
        url: str = "url",
        keep: Sequence[str] = ("page_id",),
    ) -> DataFrame:
        """Return the ``keep`` columns, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row.

        A matching rule takes precedence; otherwise a URL is blocked if its score exceeds 0.5. Null URLs are scored as
        empty strings, and long URLs are not truncated. Output columns replace ``keep`` columns of the same name.
        """
        rule = longest_matching_rule(F.col("host"), F.col("path"), rules)
        score = self.trees.probability()
        output_columns = {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": rule["name"],
            "verdict": F.coalesce(
                rule["verdict"], F.when(score > 0.5, BLOCK).otherwise(ALLOW)
            ),
            "block_score": score,
        }
        parsed_df = _parse_urls(
            pages, url, [name for name in keep if name.lower() not in output_columns]
        )
        features_df = _with_binned_features(
            parsed_df.withColumn("fold", F.lit(None).cast("int")), self.suffixes
        )
        return features_df.select(
            "kept.*", *(column.alias(name) for name, column in output_columns.items())
        )


def _parse_urls(df: DataFrame, url: str, keep: Sequence[str]) -> DataFrame:
    url_expr = F.coalesce(F.col(quoted(url)).cast("string"), F.lit(""))
    parsed_df = df.select(F.struct(*map(quoted, keep)), url_expr, *url_parts(url_expr))
    return parsed_df.toDF("kept", "url", "host", "path", "query")


def _suffix(depth: int) -> Column:
    return F.substring_index("host", ".", -depth).alias("suffix")


def _with_binned_features(
    df: DataFrame, suffix_stats: Mapping[int, DataFrame]
) -> DataFrame:
    def out_of_fold_count(counts_col: str) -> Column:
        total = sum(F.col(counts_col)[fold] for fold in range(_NUM_FOLDS))
        return F.zeroifnull(total) - F.zeroifnull(F.get(counts_col, "fold"))

    features = list(
        lexical_features(*map(F.col, ("url", "host", "path", "query"))).values()
    )
    for depth, stats_df in suffix_stats.items():
        suffix_features = {
            f"urls_{depth}": out_of_fold_count("urls"),
            f"block_rate_{depth}": (out_of_fold_count("blocks") + 1)
            / (out_of_fold_count("urls") + 2),
        }
        df = df.select("*", _suffix(depth)).join(stats_df, "suffix", "left")
        df = df.withColumns(suffix_features).drop(*stats_df.columns)
        features += map(F.col, suffix_features)
    return df.withColumn("bins", bin_features(features))
