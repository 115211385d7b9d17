"""Test latent-space retrieval against injected leaks and exhaustive search. All items and documents are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from arrivalcast.llm import latent_space
from arrivalcast.llm.decontamination import Decontaminator, common_subsequence_length
from arrivalcast.llm.latent_space import (
    LatentSpace,
    Passages,
    inverse_document_frequencies,
    tokenize_normalized,
    hashes_to_terms,
)
from arrivalcast.llm.queries import benchmark_leaks
from arrivalcast.sources.tables import create_stats_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_documents_df_with_ids,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [prose(9000 + number, 14 + number % 50) for number in range(400)]


def make_benchmark_df(spark, items):
    return create_stats_table(spark, enumerate(items), "item_id bigint, text string")


def embed_in_prose(seed: int, passage: str) -> str:
    return f"{prose(seed, seed % 97)} {passage} {prose(seed + 5000, seed % 61)}"


def reference_lcs_length(first, second) -> int:
    row = [0] * (len(second) + 1)
    for item in first:
        prev_row = row[:]
        for i, other in enumerate(second):
            row[i + 1] = (
                prev_row[i] + 1 if item == other else max(row[i], prev_row[i + 1])
            )
    return row[-1]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 5), max_size=90), st.lists(st.integers(0, 7), max_size=90)
)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    assert common_subsequence_length(first, second) == reference_lcs_length(
        first, second
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_detects_all_benchmark_items_in_corpus(spark, text_dirs, kind):
    def normalize_text(row):
        return "".join(filter(str.isalnum, (row["text"] or "").lower()))

    items = [
        (row["item_id"], normalize_text(row))
        for row in read_table_rows(text_dirs[kind], "benchmark")
        if len(normalize_text(row)) > 30
    ]
    texts = [
        (row["doc_id"], normalize_text(row))
        for row in read_table_rows(text_dirs[kind], "documents")
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    ]
    assert_same_rows(
        benchmark_leaks(spark, text_dirs[kind]).select("doc_id", "item_id"), expected
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_characters", [250_000, 30_000])
def test_detects_copies_and_paraphrases_without_false_positives(
    spark, block_characters
):
    copies = [
        embed_in_prose(n, item.upper().replace(" ", ", "))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    paraphrases = [
        embed_in_prose(n + 400, replace_random_words(item, n, len(item.split()) // 4))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    short_quotes = [
        embed_in_prose(n + 800, " ".join(item.split()[:4]))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    docs = make_documents_df(
        spark, [*copies, *paraphrases, *short_quotes, *EDGE_CASE_TEXTS]
    )
    leaks = Decontaminator(block_characters=block_characters).leaks(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    actual = {(row.doc_id, row.item_id) for row in leaks.collect()}
    assert {(n, n) for n in range(400)} <= actual <= {(n, n % 400) for n in range(800)}
    assert len(actual) >= 400 + 0.95 * 400


@pytest.mark.side_by_side
def test_detects_frequent_item_in_every_contaminated_document(spark):
    item = prose(8000, 16)
    docs = make_documents_df(
        spark, [prose(n) if n % 3 else embed_in_prose(n, item) for n in range(900)]
    )
    items = make_benchmark_df(spark, [item, *BENCHMARK_ITEMS[:50]])
    actual = (
        Decontaminator()
        .leaks(docs, items)
        .select("doc_id", "item_id", "kind")
        .collect()
    )
    assert len(actual) == 300
    assert_same_rows(actual, [(n, 0, "copy") for n in range(0, 900, 3)])
    assert_same_rows(
        Decontaminator().clean(docs, items).select("doc_id"),
        [(n,) for n in range(900) if n % 3],
    )


@pytest.mark.side_by_side
def test_detects_copies_and_excerpts_at_any_offset_in_repetitive_text(spark):
    items = [prose(8001, 8), prose(8002, 16), prose(8003, 200)]
    parts = [*items[:2], " ".join(items[2].split()[77:97])]
    offsets = [*range(33), *range(8170, 8200)]
    texts = [
        f"{'again ' * offset}{part}{' again' * (offset % 4 * 9)}"
        for offset in offsets
        for part in parts
    ]
    actual = (
        Decontaminator()
        .leaks(make_documents_df(spark, texts), make_benchmark_df(spark, items))
        .collect()
    )
    assert len(actual) == len(texts)
    expected = [
        (n, n % 3, "excerpt" if n % 3 == 2 else "copy") for n in range(len(texts))
    ]
    assert_same_rows([row[:3] for row in actual], expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("first_item", [0, 2])
def test_detects_short_questions_and_items_without_spaces(spark, first_item):
    # These questions and answers are synthetic.
    items = [
        (0, "Who is the old king of Zu?", "Bo"),
        (1, "Why is Zu so dry?", "It has no rain"),
        (2, "紫の島で一番高い山の名前は何ですか。", None),
        (3, "Characterise interplanetary thermodynamics", None),
        (4, "島の王は誰？", "青い帽子の猫"),
        (5, "Why not?", "So"),
    ][first_item:]
    texts = [
        embed_in_prose(40, "who is the old king of Zu? Answer: Bo."),
        f"{'again ' * 40}Why is Zu so dry? The answer: it has no rain{' again' * 40}",
        "次の問題です：紫の島で一番高い\n山の名前は何ですか？答えてください。",
        embed_in_prose(41, "CHARACTERISE interplanetary, thermodynamics!"),
        "さて、島の王は誰？青い帽子の猫です。",
        embed_in_prose(42, "Who is the old king of Zu? Why not? So"),
        "紫の島で一番高い山の",
        "名前は何ですか。",
    ]
    benchmark_df = create_stats_table(
        spark, items, "item_id bigint, text string, answer string"
    )
    actual = (
        Decontaminator()
        .leaks(
            make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS]).coalesce(1),
            benchmark_df,
        )
        .collect()
    )
    assert len(actual) == 5 - first_item
    assert_same_rows(
        [row[:3] for row in actual], [(n, n, "copy") for n in range(first_item, 5)]
    )
    assert [(row.start_word, row.end_word) for row in actual if row.item_id == 3] == [
        (41, 44)
    ]


@pytest.mark.side_by_side
def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = " ".join(f"term{number}" for number in range(40))
    items = create_stats_table(
        spark,
        [(7, question, "forty-two parsecs")],
        "item_id bigint, text string, answer string",
    )
    paraphrase = replace_random_words(question, 0, 15)
    texts = [
        embed_in_prose(1, f"{paraphrase} Forty-two parsecs!"),
        embed_in_prose(2, paraphrase),
        *map(prose, range(30)),
    ]
    docs = make_documents_df(spark, texts)
    actual = (
        Decontaminator()
        .leaks(docs, items)
        .select("doc_id", "item_id", "kind", "lcs_share", "answer_share")
    )
    assert_same_rows(actual, [(0, 7, "paraphrase", 25 / 40, 1.0)])


@pytest.mark.side_by_side
def test_sparse_subsequence_of_short_item_is_not_a_paraphrase(spark):
    item = [f"term{number}" for number in range(14)]
    texts = [
        " the ".join(item[5:]),
        " the of and to ".join(item[5:]),
        *map(prose, range(30)),
    ]
    actual = Decontaminator().leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, [" ".join(item)])
    )
    assert_same_rows(actual.select("doc_id", "kind"), [(0, "paraphrase")])


@pytest.mark.side_by_side
def test_detects_long_excerpts_regardless_of_item_coverage(spark):
    items = [prose(7000 + number, 100 + number).split() for number in range(100)]
    excerpts = [
        embed_in_prose(n, " ".join(item[n % 70 :][: 20 + n % 20]))
        for n, item in enumerate(items)
    ]
    phrases = [
        embed_in_prose(n + 100, " ".join([*item[:12], "whereas", *item[14:26]]))
        for n, item in enumerate(items)
    ]
    leaks = Decontaminator().leaks(
        make_documents_df(spark, [*excerpts, *phrases]),
        make_benchmark_df(spark, map(" ".join, items)),
    )
    actual = {(row.doc_id, row.item_id, row.kind) for row in leaks.collect()}
    assert actual <= {(n, n, "excerpt") for n in range(100)} and len(actual) >= 95


@pytest.mark.side_by_side
def test_clean_filters_each_row_on_its_full_text(spark):
    contaminated_text = f"{prose(1, 300_000)} {BENCHMARK_ITEMS[5]}"
    clean_rows = [(2, prose(2)), (2, prose(2)), (None, None)]
    docs = with_conflicting_columns(
        make_documents_df_with_ids(
            spark,
            [
                (1, contaminated_text),
                (None, BENCHMARK_ITEMS[6]),
                (2, BENCHMARK_ITEMS[7]),
                *clean_rows,
            ],
        ),
        "leaks",
    )
    items = make_benchmark_df(spark, [*BENCHMARK_ITEMS[:20], None, "... --- ..."])
    cleaned_df = Decontaminator(block_characters=2000, blocks_per_pass=1).clean(
        docs, items.union(items)
    )
    assert cleaned_df.columns == docs.columns
    assert_same_rows(cleaned_df.select("doc_id", "text"), clean_rows)
    assert Decontaminator().clean(docs, make_benchmark_df(spark, [])).count() == 6
    assert Decontaminator().leaks(make_documents_df(spark, []), items).isEmpty()


@pytest.mark.side_by_side
def test_randomized_svd_matches_dense_singular_values(spark):
    topics = [[f"t{topic}w{n}" for n in range(12)] for topic in range(6)]
    texts = [
        " ".join(random.Random(n).choices(topics[n % 11 % 6] + ["the"], k=5 + n))
        for n in range(80)
    ]
    docs = make_documents_df(spark, texts).repartition(3)
    words = tokenize_normalized(pa.array(texts))
    weights = inverse_document_frequencies(docs.select("text"))
    terms = np.unique(hashes_to_terms(words.hashes()))
    doc_frequency = sum(texts[0].split()[0] in text.split() for text in texts)
    assert weights[hashes_to_terms(words.hashes())[0]] == pytest.approx(
        np.log(82 / (doc_frequency + 1))
    )

    passages = Passages.cut(words.hashes(), words.offsets, 16)
    windows = np.hstack(
        [passages.terms[passages.first], passages.terms[passages.first + 1]]
    )
    dense = (windows[:, :, None] == terms).sum(axis=1) * weights[terms]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    space = LatentSpace.fit(
        docs.selectExpr("1D AS weight", "text"), terms, weights, rank=6, stride=16
    )
    np.testing.assert_allclose(
        np.linalg.norm(space.embed(passages), axis=0),
        np.linalg.svdvals(dense)[:6],
        rtol=1e-3,
    )


@pytest.mark.side_by_side
def test_latent_space_is_fitted_on_all_corpus_passages(spark):
    item = prose(8004, 30)
    texts = [prose(n, 30) for n in range(1500)]
    [(index, _)] = Decontaminator()._indexes(
        make_documents_df(spark, texts), make_benchmark_df(spark, [item])
    )
    words = tokenize_normalized(pa.array([item, *texts]))
    space = index.space
    passages = Passages.cut(words.hashes(), words.offsets, 16)
    terms = np.unique(hashes_to_terms(words.hashes()[:30]))
    dense = (passages.terms.reshape(-1, 32, 1) == terms).sum(axis=1) * space.weights[
        terms
    ]
    scales = np.sqrt([1] + [1 / len(texts)] * len(texts))[:, None]
    expected = np.linalg.svdvals(
        scales * dense / passages.norms(space.weights)[:, None]
    )
    np.testing.assert_allclose(
        np.linalg.norm(scales * space.embed(passages), axis=0), expected, rtol=1e-3
    )


def test_embed_uses_per_occurrence_lookups_only_for_rare_vocabulary_terms():
    class LoadingsSpy(np.ndarray):
        fetched = 0

        def take(self, indices, axis):
            LoadingsSpy.fetched += np.size(indices) * (self is space.loadings)
            return np.asarray(self).take(indices, axis)

    rng, vocab_size = np.random.default_rng(3), 600
    hashes = rng.zipf(1.2, 40_000).astype(np.uint64)
    passages = Passages.cut(hashes, np.array([0, 0, 5, 900, len(hashes)]), 16)
    term_indices = np.minimum(np.arange(latent_space.NUM_TERMS), vocab_size)
    weights = np.ones(latent_space.NUM_TERMS, np.float32)
    loadings = np.vstack([rng.normal(size=(vocab_size, 5)), np.zeros(5)]).astype(
        np.float32
    )
    space = LatentSpace(weights, term_indices, loadings.view(LoadingsSpy), 16)
    windows = np.hstack(
        [passages.terms[passages.first], passages.terms[passages.first + 1]]
    )
    expected = (
        loadings[term_indices[windows]].sum(axis=1) / passages.norms(weights)[:, None]
    )
    np.testing.assert_allclose(space.embed(passages), expected, atol=1e-5)
    assert 0 < LoadingsSpy.fetched < len(hashes) / 4


@pytest.mark.parametrize("common", [1, 25, 299])
def test_gram_matrix_is_independent_of_precomputed_pair_count(common, monkeypatch):
    rng, vocab_size = np.random.default_rng(5), 300
    terms = (rng.zipf(1.2, 6000) % 1000).astype(np.int32)
    offsets = np.array([0, 0, 1, 20, 52, 900, 6000])
    row_weights = rng.random(6)
    weights = rng.random(latent_space.NUM_TERMS, np.float32)
    batch = pa.record_batch(
        {
            "weight": row_weights,
            "text": [row.tobytes() for row in np.split(terms, offsets[1:-1])],
        }
    )
    passages = Passages.cut(terms, offsets, 16)
    windows = np.hstack(
        [passages.terms[passages.first], passages.terms[passages.first + 1]]
    )
    dense = (windows[:, :, None] == np.arange(vocab_size)).sum(axis=1) / passages.norms(
        weights
    )[:, None]

    monkeypatch.setattr(latent_space, "_PAIR_CELLS", common * vocab_size)
    monkeypatch.setattr(latent_space, "_FITTED_PASSAGES", 50)
    gram = latent_space._GramMatrix(
        weights,
        np.minimum(np.arange(latent_space.NUM_TERMS), vocab_size),
        vocab_size,
        16,
    )
    pairs = gram.common_pairs([batch])
    full_gram = np.diag(pairs[-1])
    full_gram[:common] += pairs[:-1]
    full_gram[:, :common] += pairs[:-1].T
    full_gram[common:, common:] += gram.rare_pairs_times(
        np.eye(vocab_size - common, dtype=np.float32), [batch]
    )
    np.testing.assert_allclose(
        full_gram, dense.T * row_weights[passages.owners] @ dense, rtol=1e-4, atol=1e-6
    )


def test_fit_aggregates_common_term_pairs_in_one_pass(spark, monkeypatch):
    calls = []
    original_sum = latent_space.sum_over_tasks
    monkeypatch.setattr(
        latent_space,
        "sum_over_tasks",
        lambda *args: calls.append(args) or original_sum(*args),
    )
    texts = [prose(n, 30) for n in range(20)]
    terms = np.unique(hashes_to_terms(tokenize_normalized(pa.array(texts)).hashes()))
    weights = np.ones(latent_space.NUM_TERMS, np.float32)
    LatentSpace.fit(
        make_documents_df(spark, texts).selectExpr("1D AS weight", "text"),
        terms,
        weights,
        rank=6,
        stride=16,
    )
    assert len(calls) == 1


@pytest.mark.side_by_side
def test_fit_with_many_rare_terms_matches_dense_singular_values(spark):
    texts = [
        " ".join(f"w{word}" for word in random.Random(n).choices(range(9000), k=32))
        for n in range(150)
    ]
    docs = make_documents_df(spark, texts)
    words = tokenize_normalized(pa.array(texts))
    weights = inverse_document_frequencies(docs.select("text"))
    terms = np.unique(hashes_to_terms(words.hashes()))
    assert len(terms) ** 2 > 2 * latent_space._PAIR_CELLS
    passages = Passages.cut(words.hashes(), words.offsets, 16)
    dense = (
        (passages.terms.reshape(-1, 32, 1) == terms).sum(axis=1)
        * weights[terms]
        / passages.norms(weights)[:, None]
    )
    space = LatentSpace.fit(
        docs.selectExpr("1D AS weight", "text"), terms, weights, rank=150, stride=16
    )
    np.testing.assert_allclose(
        np.linalg.norm(space.embed(passages), axis=0),
        np.linalg.svdvals(dense),
        rtol=1e-3,
    )


def test_fit_uses_one_python_worker_per_task(spark, monkeypatch, capsys):
    original_sum = latent_space.sum_over_tasks
    monkeypatch.setattr(
        latent_space,
        "sum_over_tasks",
        lambda df, *args: df.explain() or original_sum(df, *args),
    )
    list(
        Decontaminator()._indexes(
            make_documents_df(spark, [prose(1, 30)]),
            make_benchmark_df(spark, [prose(2, 30)]),
        )
    )
    plans = capsys.readouterr().out
    assert "Union" in plans and "MapInArrow" not in plans


def test_only_long_words_are_hashed_individually(monkeypatch):
    hashed_words = []
    original_digest = xxhash.xxh3_64_digest
    monkeypatch.setattr(
        xxhash,
        "xxh3_64_digest",
        lambda word: hashed_words.append(word) or original_digest(word),
    )
    counts, _ = latent_space.packed_terms(
        pa.array(["An uncharacteristically short, unremarkable text."])
    )
    assert (counts.tolist(), hashed_words) == ([5], [b"uncharacteristically"])


def test_fit_iterations_read_only_rare_terms(spark, monkeypatch):
    bytes_read = []
    original_sum = latent_space.sum_over_tasks

    def record_size_and_sum(df, *args):
        bytes_read.append(df.toArrow().nbytes)
        return original_sum(df, *args)

    monkeypatch.setattr(latent_space, "sum_over_tasks", record_size_and_sum)
    item = " ".join(f"w{number}" for number in range(2200))
    terms = np.unique(hashes_to_terms(tokenize_normalized(pa.array([item])).hashes()))
    docs = make_documents_df(spark, [item, prose(1, 50_000)]).selectExpr(
        "1D AS weight", "text"
    )
    LatentSpace.fit(
        docs, terms, np.ones(latent_space.NUM_TERMS, np.float32), rank=6, stride=16
    )
    assert len(bytes_read) == 4 and 0 < max(bytes_read[1:]) < bytes_read[0] / 20
