"""Test the subword quality classifier's held-out accuracy and which inputs affect its scores."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from arrivalcast.llm.quality import QualityClassifier, ClassifierConfig, _Features
from arrivalcast.llm.queries import fold, fit_production_classifier, quality_scores
from arrivalcast.sources.tables import load_tables, create_stats_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

SMALL_SETTINGS = ClassifierConfig(
    buckets=2**12, examples_per_task=25, epochs=2, steps=300
)


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return prose(seed, 40).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def examples(spark):
    docs = make_documents_df(
        spark,
        [
            prose(seed, 40) if seed % 2 else make_low_quality_text(seed)
            for seed in range(60)
        ],
    )
    return docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")


@pytest.fixture(scope="module")
def classifier(examples):
    return QualityClassifier.fit(*examples, settings=SMALL_SETTINGS)


@pytest.mark.side_by_side
def test_held_out_recall_exceeds_minimum_per_class(spark, larger_data_dir):
    scores = {
        row.doc_id: row for row in quality_scores(spark, larger_data_dir).collect()
    }
    assert scores.keys() == {
        row["doc_id"] for row in read_table_rows(larger_data_dir, "documents")
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    held_out = [
        row
        for row in read_table_rows(larger_data_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        predicted = [
            scores[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == label
        ]
        assert predicted.count(label) > min_recall * len(predicted)


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_every_document_gets_a_probability(spark, text_dirs, kind):
    scores = quality_scores(spark, text_dirs[kind]).collect()
    assert len(scores) == len(read_table_rows(text_dirs[kind], "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )


@pytest.mark.side_by_side
def test_held_out_labels_are_excluded_from_training(spark, data_dir):
    docs, labels = load_tables(spark, data_dir, "documents", "labels")
    untrained_classifier = fit_production_classifier(docs, labels.filter(fold(3) == 1))
    assert_same_rows(untrained_classifier.score(docs, keep=()).distinct(), [(0.5, 1)])


def test_scoring_and_training_use_the_same_features():
    embeddings = np.random.default_rng(0).normal(size=(SMALL_SETTINGS.buckets, 2))
    features = _Features.of(
        pa.array([text or "" for text in EDGE_CASE_TEXTS]), SMALL_SETTINGS
    )
    expected = [weights @ embeddings[buckets] for buckets, weights in features.bags()]
    np.testing.assert_allclose(features.averages(embeddings), expected, atol=1e-6)


def test_word_features_include_unigram_bigram_and_character_ngrams():
    ((buckets, _),) = _Features.of(pa.array(["é😀c"]), ClassifierConfig()).bags()
    assert len(buckets) == 1 + 1 + 4 + 3 + 2


def test_partitioning_duplicates_and_invalid_labels_do_not_change_the_model(
    spark, examples, classifier
):
    docs, labels = examples
    invalid_labels = create_stats_table(
        spark, [(None, 1), (3, None), (4, 7), (999, 0)], "doc_id bigint, quality bigint"
    )
    shuffled_df = with_conflicting_columns(docs.union(docs).repartition(7), "quality")
    retrained_classifier = QualityClassifier.fit(
        shuffled_df, labels.union(labels).union(invalid_labels), settings=SMALL_SETTINGS
    )
    np.testing.assert_allclose(
        retrained_classifier.parameters, classifier.parameters, atol=1e-6
    )


def test_scoring_uses_full_text_and_preserves_columns(spark, classifier):
    high_quality = prose(100, 20_000)
    mostly_low_quality = prose(101, 2000) + " " + make_low_quality_text(102) * 500
    docs = with_conflicting_columns(
        make_documents_df_with_ids(
            spark,
            [
                (1, high_quality),
                (1, high_quality),
                (None, high_quality),
                (2, mostly_low_quality),
            ],
        )
    )
    assert_same_rows(
        classifier.accepted(docs), docs.filter("doc_id IS DISTINCT FROM 2")
    )
    scored_df = classifier.score(docs, keep=docs.columns)
    assert (
        scored_df.columns.count("score") == 1
        and scored_df.select("score").distinct().count() == 2
    )
