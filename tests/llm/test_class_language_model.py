"""Tests for the class-based n-gram model against Python and SQL references and synthetic grammars."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from arrivalcast.llm.class_language_model import (
    END_TOKEN,
    ClassLanguageModel,
    LanguageModelConfig,
)
from arrivalcast.llm.queries import language_model_scores
from arrivalcast.llm.queries_sql import UNIGRAM_SCORES
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    prose,
    query_duckdb,
    with_conflicting_columns,
)

WORD_CLASSES = [
    ["the", "a", "some"],
    ["red", "old", "wet", "shy"],
    ["cat", "dog", "fox", "owl"],
    ["sees", "bites", "likes"],
]
SMALL_SETTINGS = LanguageModelConfig(classes=5, ending_units=16, min_count=5)


def sentences(seed: int) -> str:
    """Generate text from a synthetic grammar that cycles through the four word classes."""
    rng = random.Random(seed)
    return " ".join(rng.choice(word_class) for word_class in WORD_CLASSES * 6)


def tokenize(text: str | None) -> list[str]:
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
        END_TOKEN,
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_counts_and_unigram_scores_match_sql(spark, text_dirs, kind):
    rows = language_model_scores(spark, text_dirs[kind]).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        query_duckdb(UNIGRAM_SCORES, text_dirs[kind], "documents"),
    )
    assert all(
        row.score < 0
        and row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) >= 0


@pytest.mark.side_by_side
def test_exchange_clustering_recovers_word_classes_and_prefers_grammatical_text(spark):
    model = ClassLanguageModel.fit(
        make_documents_df(spark, map(sentences, range(100))), settings=SMALL_SETTINGS
    )
    word_to_class = {row.word: row.word_class for row in model.word_classes().collect()}
    clusters = [
        sorted(word for word in word_to_class if word_to_class[word] == class_id)
        for class_id in range(1, 5)
    ]
    assert sorted(clusters) == sorted(map(sorted, WORD_CLASSES))
    held_out_text = sentences(1000)
    docs_df = make_documents_df(
        spark, [held_out_text, " ".join(held_out_text.split()[::-1])]
    )
    grammatical_row, reversed_row = model.score(docs_df).sort("doc_id").collect()
    assert grammatical_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert grammatical_row.perplexity < 4 and reversed_row.perplexity > 1000


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "order, broadcast_words", [(2, 0), (2, 2**18), (3, 2**18), (4, 0)]
)
def test_score_sums_transition_and_emission_log_probabilities(
    spark, order, broadcast_words
):
    texts = [*map(prose, range(40)), *EDGE_CASE_TEXTS, prose(50, 100_000)]
    settings = replace(
        SMALL_SETTINGS,
        order=order,
        passes=1,
        clustered_words=30,
        broadcast_words=broadcast_words,
    )
    model = ClassLanguageModel.fit(make_documents_df(spark, texts), settings=settings)
    word_to_class = {row.word: row.word_class for row in model.word_classes().collect()}
    word_counts = Counter(token for text in texts for token in tokenize(text))
    class_counts = Counter(map(word_to_class.get, word_counts.elements()))
    class_vocab_sizes = Counter(word_to_class.values())

    def get_class_ngrams(text: str | None) -> list[tuple[int, ...]]:
        padded = [
            word_to_class[token] for token in [END_TOKEN] * (order - 1) + tokenize(text)
        ]
        return list(zip(*(padded[offset:] for offset in range(order))))

    ngram_counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in get_class_ngrams(text)
        for start in range(order - 1)
    )
    num_successors = Counter(ngram[:-1] for ngram in ngram_counts)
    history_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())

    def transition_probability(ngram: tuple[int, ...]) -> float:
        if not (history := ngram[:-1]):
            return (class_counts[ngram[0]] + 1) / (
                class_counts.total() + settings.classes
            )
        return (
            ngram_counts[ngram]
            + num_successors[history] * transition_probability(ngram[1:])
        ) / (history_counts[history] + num_successors[history])

    def log_probability(ngram: tuple[int, ...], word: str) -> float:
        return math.log10(
            transition_probability(ngram)
            * (word_counts[word] + 0.1)
            / (class_counts[ngram[-1]] + 0.1 * (class_vocab_sizes[ngram[-1]] + 1))
        )

    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs_df = with_conflicting_columns(make_documents_df_with_ids(spark, rows), "rare")
    scored_df = model.score(docs_df, keep=docs_df.columns).select(
        "doc_id", "rare", "n_known", "score"
    )
    expected_scores = [
        sum(map(log_probability, get_class_ngrams(text), tokenize(text)))
        for _, text in rows
    ]
    assert_same_rows(
        scored_df,
        [
            (doc_id, "extra", len(tokenize(text)), score)
            for (doc_id, text), score in zip(rows, expected_scores)
        ],
    )


@pytest.mark.side_by_side
def test_frequent_words_are_clustered_individually_in_large_vocabulary(spark):
    # In this synthetic grammar all nouns and verbs share a suffix, so only their context distinguishes them.
    nouns, verbs = ([f"{i}{pos_tag}ing" for i in range(33_000)] for pos_tag in "nv")
    texts = [
        " ".join(
            f"the {noun} will {verb}" for noun, verb in zip(nouns[n::50], verbs[n::50])
        )
        for n in range(50)
    ]
    model = ClassLanguageModel.fit(
        make_documents_df(spark, texts * 2),
        settings=LanguageModelConfig(classes=12, passes=3, min_count=2),
    )
    word_to_class = {row.word: row.word_class for row in model.word_classes().collect()}
    assert model.lexicon.value.own_units == len(word_to_class) == 66_003
    assert set(map(word_to_class.get, nouns)).isdisjoint(map(word_to_class.get, verbs))


@pytest.mark.side_by_side
def test_model_fitted_on_empty_corpus_still_scores_text(spark):
    model = ClassLanguageModel.fit(
        make_documents_df(spark, []), settings=SMALL_SETTINGS
    )
    assert_same_rows(
        model.score(make_documents_df(spark, ["new words"])),
        [(0, 3, 0, 3 * math.log10(1 / 5), 5.0, 0.0)],
    )
