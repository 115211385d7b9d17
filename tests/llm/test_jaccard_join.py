"""Test the Jaccard join, its R-tree and connected components against brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from arrivalcast.llm.components import connected_components
from arrivalcast.llm.count_tree import CountTree, count_vectors, meets_jaccard_threshold
from arrivalcast.llm.jaccard_join import JaccardJoin
from arrivalcast.llm.queries import near_duplicate_components
from arrivalcast.llm.ragged import lengths_to_offsets
from arrivalcast.llm.tables import saved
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


def get_shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_percent: int
) -> list[tuple[int, int]]:
    non_empty = [
        (doc_id, shingles)
        for doc_id, shingles in sorted(shingle_sets.items())
        if shingles
    ]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(non_empty, 2)
        if 100 * len(x & y) >= threshold_percent * len(x | y)
    ]


def label_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def expected_components(
    texts: dict[int, str | None], width: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in label_connected_components(
            shingle_sets, brute_force_similar_pairs(shingle_sets, threshold_percent)
        ).items()
    ]


def make_near_duplicate_corpus() -> list[str | None]:
    """Return near-threshold variants, duplicates, an edit chain, texts sharing a passage, and prefixes of many lengths."""
    base = prose(1, 150)
    passage = prose(2, 100)
    chain = [prose(3, 200)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 3))
    variants = [replace_random_words(base, seed, seed % 6) for seed in range(150)]
    overlapping = [
        f"{prose(seed, 4 + seed % 40)} {passage}" for seed in range(1000, 1060)
    ]
    prefixes = [" ".join(prose(4, 60).split()[:count]) for count in range(1, 60)]
    texts = [
        *variants,
        *chain,
        *overlapping,
        *prefixes,
        *map(prose, range(10, 40)),
        base.upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_corpus_components_match_brute_force(spark, text_dirs, kind):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(text_dirs[kind], "documents")
    }
    actual = near_duplicate_components(spark, text_dirs[kind]).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_same_rows(actual, expected_components(texts, 4, 85))


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "width, percent, block",
    [(5, 80, 500_000), (4, 85, 1500), (5, 80, 300), (1, 30, 9000)],
)
def test_components_are_exact_for_any_block_size(spark, width, percent, block):
    texts = make_near_duplicate_corpus()
    actual = JaccardJoin(width, percent / 100, block_shingles=block).components(
        make_documents_df(spark, texts)
    )
    assert_same_rows(
        actual.drop("class_id"),
        expected_components(dict(enumerate(texts)), width, percent),
    )


@pytest.mark.side_by_side
def test_links_returns_all_class_pairs_and_per_document_counts(spark):
    texts = make_near_duplicate_corpus()
    shingle_sets = {doc_id: get_shingles(text, 5) for doc_id, text in enumerate(texts)}
    links = brute_force_similar_pairs(shingle_sets, 80)
    actual = JaccardJoin(block_shingles=4000).links(make_documents_df(spark, texts))
    class_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    pairs = [
        (a, b)
        for a, b in links
        if class_ids[shingle_sets[a]] == a and class_ids[shingle_sets[b]] == b
    ]
    assert_same_rows(
        actual.pairs,
        [
            (
                a,
                b,
                len(shingle_sets[a] & shingle_sets[b])
                / len(shingle_sets[a] | shingle_sets[b]),
            )
            for a, b in pairs
        ],
    )
    counts = [
        (
            doc_id,
            len(shingles),
            class_ids.get(shingles, doc_id),
            sum(doc_id in link for link in links),
        )
        for doc_id, shingles in shingle_sets.items()
    ]
    assert_same_rows(actual.counts(), counts)


@pytest.mark.side_by_side
@pytest.mark.parametrize("shape", ["chain", "crowd"])
def test_work_is_linear_for_long_chains_and_dense_clusters(spark, shape):
    vocabulary = [f"w{number}" for number in range(7000)]
    tile_sizes = []
    texts = {
        "chain": [
            " ".join(vocabulary[5 * number : 5 * number + 60]) for number in range(1200)
        ],
        "crowd": [" ".join([*vocabulary[:59], word]) for word in vocabulary[100:1300]],
    }

    class JaccardJoinSpy(JaccardJoin):
        def _links(self, tiles, sets, spanning):
            tile_sizes.extend(
                row["count"]
                for row in tiles.groupBy("cluster", "row", "column").count().collect()
            )
            return super()._links(tiles, sets, spanning)

    actual = JaccardJoinSpy(block_shingles=4000).components(
        make_documents_df(spark, texts[shape])
    )
    assert_same_rows(actual.groupBy("component_id").count(), [(0, 1200)])
    assert max(tile_sizes) < 60 and sum(tile_sizes) <= 3 * 1200


@pytest.mark.side_by_side
def test_pairs_are_unique_across_overlapping_candidate_groups(spark):
    texts = [" ".join(f"w{2 * number + i}" for i in range(60)) for number in range(400)]
    actual = (
        JaccardJoin(block_shingles=2000).links(make_documents_df(spark, texts)).pairs
    )
    assert_same_rows(
        actual.drop("similarity"),
        brute_force_similar_pairs(
            {n: get_shingles(text, 5) for n, text in enumerate(texts)}, 80
        ),
    )


@pytest.mark.side_by_side
def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in (("a", 20), ("a", 17), ("b", 19), ("b", 16))
    ]
    actual = JaccardJoin(1, 0.85).components(make_documents_df(spark, texts))
    assert_same_rows(
        actual.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


@pytest.mark.side_by_side
def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    base, other = prose(1), prose(2)
    expected = [(1, base), (4, other), (5, None), (6, None), (None, base)]
    rows = [
        *expected,
        (1, base),
        (2, replace_random_words(base, 0, 1)),
        (3, base),
        (4, "shorter"),
    ]
    docs = with_conflicting_columns(
        make_documents_df_with_ids(spark, rows), "component_id", "listed", "chosen"
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_tree_search_returns_exactly_the_points_within_jaccard_bound():
    rng = np.random.default_rng(0)
    threshold = Fraction(4, 5)
    pools = [rng.integers(-(2**62), 2**62, size) for size in rng.integers(5, 300, 40)]
    shingle_sets = [
        pool[rng.random(len(pool)) < 0.9] for pool in pools for _ in range(20)
    ]
    points = count_vectors(
        np.concatenate(shingle_sets),
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
    )
    tree = CountTree(points)
    sizes = points.sum(axis=1)
    for point in points[::7]:
        expected = np.flatnonzero(
            meets_jaccard_threshold(
                np.minimum(points, point).sum(axis=1), point.sum(), sizes, threshold
            )
        )
        assert (
            sorted(tree.search(point, threshold, np.ones(len(points), bool)))
            == expected.tolist()
        )
        assert len(expected) <= 20


@pytest.mark.side_by_side
@pytest.mark.parametrize("edges_per_task", [5, 10_000])
def test_connected_components_handles_path_star_and_random_graphs(
    spark, edges_per_task
):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(900, 700 + n) for n in range(200)]
        + [(5, 5), (1, 0)]
    )
    edges += [(-rng.randrange(1, 100), -rng.randrange(100, 200)) for _ in range(120)]
    actual = connected_components(
        create_stats_table(spark, edges, "x bigint, y bigint"), saved, edges_per_task
    )
    assert_same_rows(
        actual,
        label_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )
