"""Test SpotSigs signatures and matching against a pure-Python reference implementation."""

from itertools import combinations, islice

import pytest
import regex
from pyspark.sql import functions as F

from arrivalcast.llm.spot_signatures import (
    STOP_WORDS,
    SpotSigs,
    fingerprint_to_hex,
    jaccard_similarity,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_documents_df_with_ids,
    prose,
    with_conflicting_columns,
)


def reference_signatures(
    text: str | None, chain_length: int = 2, distance: int = 1
) -> frozenset:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_chain(start: int, skip_words=()) -> tuple:
        remaining_words = (
            words[i] for i in range(start, len(words)) if words[i] not in skip_words
        )
        return *words[max(start - 1, 0) : start], *islice(
            remaining_words, distance - 1, distance * chain_length, distance
        )

    chain_starts = [
        i
        for i in range(1, len(words))
        if words[i - 1] in STOP_WORDS and words[i] not in STOP_WORDS
    ]
    return frozenset(
        [build_chain(i, STOP_WORDS) for i in chain_starts]
        or map(build_chain, range(len(words)))
    )


def make_corpus() -> list[str | None]:
    variants = [
        replace_random_words(prose(seed % 6, 40 + 30 * (seed % 6)), seed, seed % 9)
        for seed in range(90)
    ]
    prefixes = [" ".join(prose(7, 150).split()[:count]) for count in range(1, 150, 3)]
    return [*variants, *prefixes, "the of and", *EDGE_CASE_TEXTS * 2]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "threshold, length, distance", [(0.8, 2, 1), (0.5, 3, 2), (1.0, 2, 1)]
)
def test_pruning_preserves_all_matches(spark, threshold, length, distance):
    signature_sets = {
        doc_id: reference_signatures(text, length, distance)
        for doc_id, text in enumerate(make_corpus())
    }
    class_ids = {
        signatures: doc_id
        for doc_id, signatures in reversed(signature_sets.items())
        if signatures
    }
    pairs = combinations(sorted(class_ids.values()), 2)
    scored_pairs = [
        (
            a,
            b,
            len(signature_sets[a] & signature_sets[b])
            / len(signature_sets[a] | signature_sets[b]),
        )
        for a, b in pairs
    ]
    docs = with_conflicting_columns(
        make_documents_df_with_ids(
            spark,
            [
                *enumerate(make_corpus()),
                (0, make_corpus()[0]),
                (None, make_corpus()[0]),
            ],
        )
    )
    matches = SpotSigs(
        chain_length=length, distance=distance, threshold=threshold
    ).matches(docs)
    assert_same_rows(
        matches.members,
        [
            (doc_id, class_ids.get(signatures, doc_id))
            for doc_id, signatures in signature_sets.items()
        ],
    )
    assert_same_rows(
        matches.pairs, [pair for pair in scored_pairs if pair[2] >= threshold]
    )


def test_fingerprint_ignores_boilerplate_case_and_punctuation(spark):
    article = f"The {prose(1)} end here"
    texts = [
        article,
        f"Home | News | Login\n{article.upper().replace(' ', ', ')}\nImprint Contact",
        prose(2),
    ]
    fingerprints_df = (
        SpotSigs()
        .fingerprint(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .select(fingerprint_to_hex(F.col("fingerprint")))
    )
    original, with_boilerplate, unrelated = (
        row[0] for row in fingerprints_df.collect()
    )
    assert original == with_boilerplate != unrelated and len(original) == 16 * len(
        reference_signatures(article)
    )


def test_jaccard_similarity_with_and_without_length_filter(spark):
    pairs = "(array(1, 2, 3), array(2, 3, 4)), (array(), array()), (array(1), array(1, 2, 3))"
    pairs_df = spark.sql(f"VALUES {pairs} AS pairs(a, b)")
    a, b = F.col("a"), F.col("b")
    actual = pairs_df.select(
        jaccard_similarity(a, b),
        jaccard_similarity(a, b, 0.5),
        SpotSigs(threshold=0.5).alike(a, b),
    )
    assert_same_rows(actual, [(0.5, 0.5, True), (1.0, 1.0, True), (1 / 3, None, False)])


def test_long_text_is_not_truncated_and_empty_input_has_no_matches(spark):
    long_text = prose(3, 200_000)
    fingerprints_df = SpotSigs().fingerprint(
        make_documents_df(spark, [f"{long_text} x y", f"{long_text} x y the very end"])
    )
    assert (
        len({row[0] for row in fingerprints_df.select(F.size("fingerprint")).collect()})
        == 2
    )
    assert all(df.isEmpty() for df in SpotSigs().matches(make_documents_df(spark, [])))
