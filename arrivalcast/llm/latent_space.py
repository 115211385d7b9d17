"""Latent semantic analysis (LSA): TF-IDF passage vectors and their top singular vectors via randomised SVD."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arrivalcast.llm.batches import (
    Batches,
    map_batches,
    release_memory,
    slice_batches,
    sum_over_tasks,
)
from arrivalcast.llm.plain_text import tokenize_normalized
from arrivalcast.llm.ragged import from_strings, lengths_to_offsets, concat_ranges
from arrivalcast.llm.tables import workspace

# Feature hashing keeps the statistics the same size for every corpus. The last term ID is reserved for padding.
NUM_TERMS = 2**20
_BLANK_TERM = NUM_TERMS - 1

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_FITTED_PASSAGES = 2**15
_NORMS_PER_BATCH = 2048
_ROWS_PER_BATCH = 256
_DENSE_TERMS = 96
_PAIR_CELLS = 2**22
_RARE_WORDS_SCHEMA = "scales binary, counts binary, words binary"


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term IDs."""
    # In NumPy, integer division by a constant is several times faster than modulo.
    return (hashes - hashes // _BLANK_TERM * _BLANK_TERM).astype(np.int32)


def packed_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each text's word count and its term IDs packed as bytes, so later passes can skip tokenization."""
    words = tokenize_normalized(texts)
    terms = hashes_to_terms(words.hashes())
    buffers = [
        None,
        pa.py_buffer((words.offsets * terms.itemsize).astype(np.int32)),
        pa.py_buffer(terms),
    ]
    return words.lengths, pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def _terms_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = from_strings(
        texts
        if texts.type in (pa.binary(), pa.large_binary())
        else packed_terms(texts)[1]
    )
    terms = content.view(np.int32)
    return terms, offsets // terms.itemsize


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every term from a single-column DataFrame of texts or packed term IDs."""

    def count_document_frequencies(batches: Batches) -> np.ndarray:
        counts = np.zeros(NUM_TERMS)
        for batch in slice_batches(batches):
            terms, offsets = _terms_and_offsets(batch.columns[0])
            doc_term_keys = np.sort(
                np.repeat(np.arange(len(batch)) * NUM_TERMS, np.diff(offsets)) + terms
            )
            np.add.at(
                counts,
                doc_term_keys.compress(np.diff(doc_term_keys, prepend=-1) > 0)
                & (NUM_TERMS - 1),
                1.0,
            )
            counts[_BLANK_TERM] += len(batch)
        return counts

    counts = sum_over_tasks(texts, count_document_frequencies, (NUM_TERMS,))
    weights = np.log((counts[_BLANK_TERM] + 2) / (counts + 1))
    weights[_BLANK_TERM] = 0
    return weights.astype(np.float32)


@dataclass(frozen=True)
class Passages:
    """Texts split into overlapping passages. Each passage spans rows ``first`` and ``first + 1`` of ``terms``."""

    terms: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def cut(cls, hashes: np.ndarray, offsets: np.ndarray, stride: int) -> "Passages":
        """Split each text into one or more sliding windows of ``2 * stride`` words, starting every ``stride`` words."""
        lengths = np.diff(offsets)
        counts = np.maximum(-(-lengths // stride) - 1, 1)
        row_offsets = lengths_to_offsets(counts + 1)
        terms = np.full(row_offsets[-1] * stride, _BLANK_TERM, np.int32)
        run_lengths = np.column_stack(
            [lengths, (counts + 1) * stride - lengths]
        ).ravel()
        terms[np.repeat(np.tile([True, False], len(lengths)), run_lengths)] = (
            hashes_to_terms(hashes)
        )
        first = concat_ranges(row_offsets[:-1], counts)
        text_indices = np.repeat(np.arange(len(lengths)), counts)
        return cls(
            terms.reshape(-1, stride),
            first,
            text_indices,
            (first - row_offsets[text_indices]) * stride,
        )

    def part(self, start: int, count: int) -> "Passages":
        """Return up to ``count`` consecutive passages, beginning at index ``start``."""
        first, owners, starts = (
            values[start : start + count]
            for values in (self.first, self.owners, self.starts)
        )
        return Passages(
            self.terms[first[0] : first[-1] + 2], first - first[0], owners, starts
        )

    def take(self, indices: np.ndarray) -> "Passages":
        """Return the passages at the given indices."""
        return Passages(
            self.terms, self.first[indices], self.owners[indices], self.starts[indices]
        )

    def norms(self, weights: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each TF-IDF vector. The n-th occurrence of a term adds 2n - 1 to its squared count."""
        squares = np.empty(len(self.first), weights.dtype)
        for start in range(0, len(squares), _NORMS_PER_BATCH):
            terms = _pair_adjacent_rows(
                self.terms, self.first[start : start + _NORMS_PER_BATCH]
            )
            terms.sort()
            is_duplicate = terms == np.roll(terms, 1)
            factors = np.ones(terms.shape, np.float32)
            is_duplicate[:, 0] = False
            duplicate_indices = np.flatnonzero(is_duplicate)
            run_starts = np.maximum.accumulate(
                (duplicate_indices - 1) * ~is_duplicate.take(duplicate_indices - 1)
            )
            factors.ravel()[duplicate_indices] = (
                2 * (duplicate_indices - run_starts) + 1
            )
            squares[start : start + _NORMS_PER_BATCH] = np.einsum(
                "ij,ij->i", weights.take(terms) ** 2, factors
            )
        return np.sqrt(np.maximum(squares, 1e-12))


class _TermCounts:
    """Term frequency matrix for the rows of ``term_indices``. Indices of ``size`` or above are ignored.

    A few frequent terms account for much of any text, so their counts are stored in a dense matrix for fast
    multiplication. The remaining terms are stored sparsely and accumulated per occurrence.
    """

    def __init__(self, term_indices: np.ndarray, size: int):
        flat_indices = np.flatnonzero(term_indices < size)
        rows = flat_indices // term_indices.shape[1]
        terms = term_indices.take(flat_indices)
        self.frequent = np.argsort(np.bincount(terms, minlength=size))[-_DENSE_TERMS:]
        columns = np.full(size, -1)
        columns[self.frequent] = np.arange(len(self.frequent))
        columns = columns.take(terms)
        dense_indices = np.flatnonzero(columns >= 0)
        sparse_indices = np.flatnonzero(columns < 0)
        self.dense = np.zeros((len(term_indices), len(self.frequent)), np.float32)
        np.add.at(
            self.dense.ravel(),
            (rows * len(self.frequent) + columns).take(dense_indices),
            np.float32(1),
        )
        self.rows = rows.take(sparse_indices)
        self.terms = terms.take(sparse_indices)

    def times(self, table: np.ndarray) -> np.ndarray:
        """Multiply this matrix by ``table``, which has one row per term."""
        sums = self.dense @ table[self.frequent]
        _add_segment_sums(sums, np.bincount(self.rows), table, self.terms)
        return sums


@dataclass(frozen=True)
class _GramMatrix:
    """Term co-occurrence matrix, with each passage scaled by its weight divided by its squared norm.

    ``ranks`` orders the ``size`` vocabulary terms from common to rare and maps all other terms to ``size``. Nearly all
    pairs include a common term and are aggregated once into a matrix of bounded size. Pairs of two rare terms would
    exceed that bound, so each multiplication recomputes them from the rare terms extracted from the passages.
    """

    weights: np.ndarray
    ranks: np.ndarray
    size: int
    stride: int

    @property
    def common(self) -> int:
        return min(_PAIR_CELLS // self.size, self.size)

    def common_pairs(self, batches: Batches) -> np.ndarray:
        """Sum weighted co-occurrences by (lower rank, higher rank). An extra last row holds each word's self-pair."""
        sums = np.zeros((self.common + 1, self.size))
        self_pair_sums = np.zeros(self.size)
        for passages, row_weights in self._passages(batches):
            ranks = self.ranks.take(passages.terms)
            indices = np.flatnonzero(ranks < self.size)
            rows, word_ranks = indices // self.stride, ranks.take(indices)
            scales = np.zeros(len(ranks))
            scales[passages.first] = row_weights / passages.norms(self.weights) ** 2
            # Pairs in adjacent rows share one passage; pairs in the same row also share the passage ending there.
            cross_row, same_row = scales.take(rows), (scales + np.roll(scales, 1)).take(
                rows
            )
            self_pair_sums += np.bincount(word_ranks, same_row, self.size)
            row_ends, positions = np.cumsum(
                np.bincount(rows, minlength=len(ranks) + 1)
            ), np.arange(1, len(rows) + 1)
            row_span, passage_span = (
                row_ends.take(rows + step) - positions for step in (0, 1)
            )
            # Sort by words remaining in the passage, so those with a pair at a given distance form a contiguous slice.
            order = np.argsort(
                passage_span.astype(np.min_scalar_type(2 * self.stride)), kind="stable"
            )
            anchors, row_span, cross_row, same_row = (
                x.take(order) for x in (word_ranks, row_span, cross_row, same_row)
            )
            for distance, start in enumerate(
                np.cumsum(np.bincount(passage_span))[:-1].tolist(), 1
            ):
                left = anchors[start:]
                right = word_ranks[distance:].take(order[start:])
                indices = np.minimum(
                    np.minimum(left, right), self.common
                ) * self.size + np.maximum(left, right)
                np.add.at(
                    sums.ravel(),
                    indices,
                    np.where(
                        row_span[start:] >= distance,
                        same_row[start:],
                        cross_row[start:],
                    ),
                )
        sums[-1] = self_pair_sums
        return sums.astype(np.float32)

    def rare_words(self, batches: Batches) -> Batches:
        """Extract the scale factor, rare word count and rare term indices of passages with two or more rare words."""
        for passages, row_weights in self._passages(batches):
            ranks = self.ranks.take(passages.terms) - self.common
            num_rare = self.size - self.common
            counts = np.count_nonzero((ranks >= 0) & (ranks < num_rare), axis=1)
            counts = (counts[:-1] + counts[1:]).take(passages.first).astype(np.int32)
            passages = passages.take(indices := np.flatnonzero(counts > 1))
            scales = (
                row_weights[indices].astype(np.float64)
                / passages.norms(self.weights) ** 2
            )
            ranks = _pair_adjacent_rows(ranks, passages.first).ravel()
            words = ranks.compress((ranks >= 0) & (ranks < num_rare)).astype(np.int32)
            columns = {"scales": scales, "counts": counts[indices], "words": words}
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in columns.items()}
            )

    def rare_pairs_times(self, table: np.ndarray, batches: Batches) -> np.ndarray:
        """Multiply rare-term co-occurrences, from texts or ``rare_words`` output, by a matrix with a row per rare term."""
        total = np.zeros(table.shape)
        self_pair_sums = np.zeros(len(table))
        for scales, counts, words in self._extracts(batches):
            rows = np.repeat(np.arange(len(counts)), counts)
            sums = np.zeros((len(counts), table.shape[1]), np.float32)
            subtotal = np.zeros_like(table)
            _add_segment_sums(sums, counts, table, words)
            sums *= scales.astype(np.float32)[:, None]
            _add_segment_sums(
                subtotal,
                np.bincount(words),
                sums,
                np.sort(words.astype(np.int64) << 32 | rows) & 0xFFFFFFFF,
            )
            total += subtotal
            self_pair_sums += np.bincount(words, scales.take(rows), len(table))
        return (total - self_pair_sums[:, None] * table).astype(np.float32)

    def _extracts(self, batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
        dtypes = np.float64, np.int32, np.int32
        for batch in batches:
            for rare_batch in (
                self.rare_words([batch]) if "text" in batch.schema.names else [batch]
            ):
                for row in zip(*rare_batch.columns):
                    yield tuple(
                        np.frombuffer(value.as_py(), dtype)
                        for value, dtype in zip(row, dtypes)
                    )

    def _passages(self, batches: Batches) -> Iterator[tuple[Passages, np.ndarray]]:
        for batch in slice_batches(batches):
            all_passages = Passages.cut(*_terms_and_offsets(batch["text"]), self.stride)
            row_weights = batch["weight"].to_numpy()
            for start in range(0, len(all_passages.first), _FITTED_PASSAGES):
                passages = all_passages.part(start, _FITTED_PASSAGES)
                yield passages, row_weights[passages.owners]


@dataclass(frozen=True)
class LatentSpace:
    """A linear projection of TF-IDF vectors into a low-dimensional space.

    ``places`` maps each term to a row of ``loadings``, which holds its components scaled by its weight.
    Out-of-vocabulary terms map to the last row, which is all zeros, so they only affect a passage's norm.
    """

    weights: np.ndarray
    places: np.ndarray
    loadings: np.ndarray
    stride: int

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        terms: np.ndarray,
        weights: np.ndarray,
        rank: int,
        stride: int,
    ) -> "LatentSpace":
        """Compute the top right singular vectors of the passage-term matrix A (Halko, Martinsson and Tropp, 2011).

        Each row of ``texts`` has a weight and a text or its packed term IDs. ``terms`` selects the columns of A, which
        is never materialised. One Spark job aggregates the common-term rows of A^T A and another extracts the rare
        words. Each iteration then runs a job over those rare words to multiply the rest of A^T A by a thin matrix Q.
        """
        sc = texts.sparkSession.sparkContext
        rank_order = np.argsort(weights[terms], kind="stable")

        def build_term_index(vocabulary: np.ndarray) -> np.ndarray:
            term_index = np.full(NUM_TERMS, len(vocabulary), np.int32)
            term_index[vocabulary] = np.arange(len(vocabulary))
            return term_index

        gram_bc = sc.broadcast(
            gram := _GramMatrix(
                weights, build_term_index(terms[rank_order]), len(terms), stride
            )
        )
        num_common = gram.common
        pair_sums = sum_over_tasks(
            texts,
            lambda batches: gram_bc.value.common_pairs(batches),
            (num_common + 1, len(terms)),
        )

        def multiply_gram(basis: np.ndarray, df: DataFrame | None) -> np.ndarray:
            weighted_basis = (basis * weights[terms, None])[rank_order]
            product = (
                pair_sums[:-1].T @ weighted_basis[:num_common]
                + pair_sums[-1, :, None] * weighted_basis
            )
            product[:num_common] += pair_sums[:-1] @ weighted_basis
            if len(rare_rows := product[num_common:]):
                basis_bc = sc.broadcast(weighted_basis[num_common:].astype(np.float32))
                release_memory()
                rare_rows += sum_over_tasks(
                    df,
                    lambda batches: gram_bc.value.rare_pairs_times(
                        basis_bc.value, batches
                    ),
                    rare_rows.shape,
                )
                basis_bc.destroy()
            return product[np.argsort(rank_order)] * weights[terms, None]

        product = np.random.default_rng(0).normal(
            size=(len(terms), min(rank + _OVERSAMPLING, len(terms)))
        )
        with workspace(texts.sparkSession) as save:
            rare_words_df = map_batches(
                texts,
                lambda batches: gram_bc.value.rare_words(batches),
                _RARE_WORDS_SCHEMA,
            )
            rare_words_df = save(rare_words_df) if num_common < len(terms) else None
            for _ in range(_POWER_ITERATIONS + 1):
                basis = np.linalg.qr(product).Q
                product = multiply_gram(basis, rare_words_df)
        gram_bc.destroy()
        components = (
            basis @ np.linalg.eigh(basis.T @ product).eigenvectors[:, ::-1][:, :rank]
        )
        loadings = np.zeros((len(terms) + 1, components.shape[1]), np.float32)
        np.multiply(components, weights[terms, None], out=loadings[:-1])
        return cls(weights, build_term_index(terms), loadings, stride)

    def embed(self, passages: Passages) -> np.ndarray:
        """Project each passage's L2-normalized TF-IDF vector into the latent space."""
        sums = _TermCounts(
            self.places.take(passages.terms), len(self.loadings) - 1
        ).times(self.loadings)
        vectors = (sums[:-1] + sums[1:]).take(passages.first, axis=0)
        vectors /= passages.norms(self.weights)[:, None]
        return vectors


def _pair_adjacent_rows(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Concatenate each row indexed by ``first`` with the row that follows it."""
    return rows.take(np.column_stack([first, first + 1]), axis=0).reshape(
        -1, 2 * rows.shape[1]
    )


def _add_segment_sums(
    total: np.ndarray, lengths: np.ndarray, table: np.ndarray, rows: np.ndarray
) -> None:
    """Split ``table[rows]`` into segments of the given lengths and add the sum of segment n to ``total[n]`` in place.

    Segments of equal length are summed together, in vectorised batches that fit the CPU cache.
    """
    offsets = lengths_to_offsets(lengths)
    for length in np.flatnonzero(np.bincount(lengths)[1:]) + 1:
        segments = np.flatnonzero(lengths == length)
        step = max(_ROWS_PER_BATCH // length, 1)
        indices = rows.take(np.arange(length)[:, None] + offsets.take(segments))
        for start in range(0, len(segments), step):
            total[segments[start : start + step]] += table.take(
                indices[:, start : start + step], axis=0
            ).sum(axis=0)
