"""Detect copied, paraphrased or partially quoted benchmark items in a corpus using latent semantic retrieval.

1. Compute document frequencies in one pass over the corpus.
2. Fit a latent space with a randomised SVD of the TF-IDF passages from the benchmark and the whole corpus.
3. Embed every document passage and select those with a high cosine similarity to an item passage as candidates.
   A shared n-gram also yields a candidate regardless of cosine, since a widely leaked item has near-zero IDF weights.
4. Verify each candidate by its word-level longest common subsequence (LCS) with the whole item. If that is below
   the copy threshold, also check whether the item's answer or a long n-gram from the item is present.
5. Match items with too few words, such as those in scripts without spaces, at the character level.

The benchmark is split into blocks of bounded size, each with its own latent space. A bounded number of blocks is
broadcast for each pass over the corpus, which is never shuffled.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import quoted
from arrivalcast.llm.batches import (
    Batches,
    filter_texts,
    map_batches,
    map_texts,
    to_valid_utf8,
)
from arrivalcast.llm.latent_space import (
    LatentSpace,
    Passages,
    inverse_document_frequencies,
    packed_terms,
    hashes_to_terms,
)
from arrivalcast.llm.plain_text import NormalizedWords, tokenize_normalized
from arrivalcast.llm.ragged import from_strings, concat_ranges
from arrivalcast.llm.runs import NgramIndex
from arrivalcast.llm.tables import saved, workspace

_LEAK_SCHEMA = (
    "item_id bigint, kind string, cosine double, lcs_share double, answer_share double, "
    "start_word bigint, end_word bigint"
)
_PASSAGES_PER_BATCH = 2048
_LETTERS_PER_BATCH = 2**14


@dataclass(frozen=True)
class Decontaminator:
    """Detects and removes documents that leak benchmark items.

    A document leaks an item if one span contains ``copy_share`` of the item's words in order (a copy), or
    ``paraphrase_share`` of them and ``answer_share`` of the answer's words by TF-IDF weight (a paraphrase), or
    ``excerpt_words`` consecutive words regardless of item length (an excerpt). A paraphrase must fit in a window of
    twice the item's length, because in a wider window common words can match a short item's order by chance.

    The benchmark requires ``item_id`` and ``text`` columns; ``answer`` is optional and defaults to the last third of
    the item. Case and punctuation are ignored. An overlap of fewer than ``min_words`` words is treated as
    coincidental, so a shorter item is concatenated with its answer for searching. A short item also counts as copied
    if its alphanumeric characters, alone or followed by the answer's, form an exact match of at least ``min_letters``
    characters. A wide East Asian character counts as three. Items below both minimums never match, nor do null or
    empty items and texts. Items are deduplicated. If either input is empty, no leaks are reported.

    Texts are searched in full and rows independently: duplicate rows get the same result, and only the text column
    is read. The latent space is fitted on all benchmark and corpus passages, using the benchmark's vocabulary.
    Each space covers about ``block_characters`` of the benchmark, and a task holds ``blocks_per_pass`` spaces.
    """

    text: str = "text"
    stride: int = 16
    rank: int = 192
    min_cosine: float = 0.33
    copy_share: float = 0.75
    paraphrase_share: float = 0.45
    answer_share: float = 0.5
    excerpt_words: int = 20
    min_words: int = 8
    min_letters: int = 24
    block_characters: int = 250_000
    blocks_per_pass: int = 8

    def leaks(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        keep_cols: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return one row per input row and leaked item.

        The output has ``keep_cols``, ``item_id``, ``kind`` (copy, paraphrase or excerpt), ``cosine``, ``lcs_share``,
        ``answer_share``, and the searched span from ``start_word`` to ``end_word``. ``cosine`` is null for
        character-level matches.
        """
        reserved_cols = {field.split()[0] for field in _LEAK_SCHEMA.split(", ")} | {
            "leaks"
        }
        keep_cols = [name for name in keep_cols if name.lower() not in reserved_cols]

        def search_corpus(indexes: Broadcast) -> DataFrame:
            schema = f"leaks array<struct<{_LEAK_SCHEMA}>>"
            return map_texts(
                docs,
                self.text,
                keep_cols,
                schema,
                lambda texts: [_find_leaks(indexes.value, texts)],
            )

        empty_df = docs.limit(0).select(
            *map(quoted, keep_cols),
            F.lit(None).cast(f"array<struct<{_LEAK_SCHEMA}>>").alias("leaks"),
        )
        leaks_df = reduce(
            DataFrame.union, map(search_corpus, self._passes(docs, benchmark)), empty_df
        )
        return leaks_df.select(*map(quoted, keep_cols), F.inline("leaks"))

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that leak no benchmark item, preserving all columns."""

        def drop_contaminated(df: DataFrame, indexes: Broadcast) -> DataFrame:
            df = df if df is docs else saved(df)
            return filter_texts(
                df,
                self.text,
                lambda texts: [
                    not leaks for leaks in _find_leaks(indexes.value, texts)
                ],
            )

        return reduce(drop_contaminated, self._passes(docs, benchmark), docs)

    def _passes(self, docs: DataFrame, benchmark: DataFrame) -> Iterator[Broadcast]:
        index_batches = batched(self._indexes(docs, benchmark), self.blocks_per_pass)
        return map(docs.sparkSession.sparkContext.broadcast, index_batches)

    def _indexes(self, docs: DataFrame, benchmark: DataFrame) -> Iterator["_Block"]:
        answer = to_valid_utf8("answer") if "answer" in benchmark.columns else F.lit("")
        items = benchmark.select(
            F.col("item_id").cast("long"), to_valid_utf8("text"), answer
        )
        items = items.toDF("item_id", "text", "answer")
        texts = docs.select(to_valid_utf8(self.text).alias("text"))
        with workspace(docs.sparkSession) as save:
            items = save(items.filter(F.concat("text", "answer") != "").distinct())
            if not (
                num_blocks := math.ceil(
                    _count_characters(items, "text", "answer") / self.block_characters
                )
            ):
                return
            corpus = save(
                map_texts(texts, "text", [], "words bigint, text binary", packed_terms)
            )
            idf_weights = inverse_document_frequencies(corpus.select("text"))
            corpus_word_count = corpus.agg(F.sum("words")).first()[0] or 1
            for block_id in range(num_blocks):
                block_items = items.filter(
                    F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
                )
                table = block_items.toArrow().sort_by(
                    [(name, "ascending") for name in block_items.columns]
                )
                words, space = _tokenize_queries(table, self.min_words), None
                if words.lengths.max(initial=0) >= self.min_words:
                    # Cap the corpus's total weight at that of the items so the space can represent every item.
                    corpus_weight = min(len(words.sizes) / corpus_word_count, 1.0)
                    # Materialise first, or a task would chain two Python workers and its executor would keep the extra one.
                    training_df = save(
                        map_batches(
                            block_items, self._weighted, "weight double, text binary"
                        )
                    )
                    training_df = training_df.union(
                        corpus.select(F.lit(corpus_weight), "text")
                    )
                    terms = np.unique(hashes_to_terms(words.hashes()))
                    space = LatentSpace.fit(
                        training_df, terms, idf_weights, self.rank, self.stride
                    )
                yield _Block(
                    _ItemIndex(self, space, table) if space else None,
                    _LetterIndex(self, table),
                )

    def _weighted(self, batches: Batches) -> Batches:
        for batch in batches:
            texts = _build_query_texts(batch["text"], batch["answer"], self.min_words)
            yield pa.record_batch(
                {"weight": np.ones(len(texts)), "text": packed_terms(texts)[1]}
            )


class _Block(NamedTuple):
    """Indexes for one benchmark block. The word-level index is None if the block has only short items."""

    by_words: "_ItemIndex | None"
    by_letters: "_LetterIndex"


class _LetterIndex:
    """Character-level index of a block's short items, stored as alphanumeric strings.

    An item's first and last words are excluded from its word count, since without spaces they merge with the
    surrounding text.
    """

    def __init__(self, settings: Decontaminator, items: pa.Table):
        words, answers = (
            tokenize_normalized(items[column].combine_chunks())
            for column in ("text", "answer")
        )
        self.ids = items["item_id"].to_pylist()
        self.answers = _concat_words(answers)
        self.spellings = []
        for item_idx, (word_count, text, answer) in enumerate(
            zip(words.lengths, _concat_words(words), self.answers)
        ):
            if word_count - 2 < settings.min_words:
                patterns = [
                    pattern
                    for pattern in (text, text + answer)
                    if _weighted_char_count(pattern) >= settings.min_letters
                ]
                self.spellings += [(item_idx, pattern) for pattern in patterns[:1]]
        if self.spellings:
            chars, offsets = from_strings(
                pa.array([pattern for _, pattern in self.spellings])
            )
            prefix_length = min(int(np.diff(offsets).min()), settings.min_letters)
            self.openings = NgramIndex(
                chars, offsets[:-1], np.arange(len(self.spellings)), prefix_length
            )

    def search(self, words: NormalizedWords) -> dict[tuple[int, int], dict]:
        """Return the first exact match per (text, item). The answer counts if it is in the match or directly follows it."""
        if not self.spellings:
            return {}
        chars, word_offsets = words.letters()
        content = chars.tobytes()
        text_offsets = word_offsets[words.offsets]
        leaks = {}
        for batch_start in range(0, len(chars), _LETTERS_PER_BATCH):
            positions, labels = self.openings.find(
                chars[
                    batch_start : batch_start
                    + _LETTERS_PER_BATCH
                    + self.openings.length
                    - 1
                ]
            )
            text_indices = (
                np.searchsorted(text_offsets, batch_start + positions, "right") - 1
            )
            for text_idx, pos, label in zip(
                text_indices.tolist(),
                (batch_start + positions).tolist(),
                labels.tolist(),
            ):
                (item_idx, pattern), end = (
                    self.spellings[label],
                    text_offsets[text_idx + 1],
                )
                if (text_idx, item_idx) not in leaks and content.startswith(
                    pattern, pos, end
                ):
                    answer = self.answers[item_idx]
                    first_word_idx = words.offsets[text_idx]
                    leaks[text_idx, item_idx] = {
                        "item_id": self.ids[item_idx],
                        "kind": "copy",
                        "cosine": None,
                        "lcs_share": 1.0,
                        "answer_share": float(
                            answer in pattern
                            or content.startswith(pattern + answer, pos, end)
                        ),
                        "start_word": int(
                            np.searchsorted(word_offsets, pos, "right")
                            - 1
                            - first_word_idx
                        ),
                        "end_word": int(
                            np.searchsorted(word_offsets, pos + len(pattern))
                            - first_word_idx
                        ),
                    }
        return leaks


class _ItemIndex:
    """Word-level index of one benchmark block, with its passages embedded in the latent space."""

    def __init__(self, settings: Decontaminator, space: LatentSpace, items: pa.Table):
        self.settings = settings
        self.space = space
        self.ids = items["item_id"].to_pylist()
        questions, answers = (
            tokenize_normalized(items[column].combine_chunks())
            for column in ("text", "answer")
        )
        words = _tokenize_queries(items, settings.min_words)
        self.words, answer_hashes = (
            np.split(tokens.hashes(), tokens.offsets[1:-1])
            for tokens in (words, answers)
        )
        self.answers = [
            np.unique(answer if len(answer) else item[len(item) * 2 // 3 :])
            for item, answer in zip(self.words, answer_hashes)
        ]
        self.extents = questions.lengths + answers.lengths
        passages = Passages.cut(words.hashes(), words.offsets, space.stride)
        has_min_words = words.lengths[passages.owners] >= settings.min_words
        self.owners = passages.owners[has_min_words]
        self.starts = passages.starts[has_min_words]
        vectors = space.embed(passages)[has_min_words]
        self.lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
        self.directions = (vectors / self.lengths[:, None]).T.copy()
        # Lower the threshold for items that only partly fill a passage, since they cannot reach the same cosine.
        fill_ratios = np.minimum(
            (words.lengths[self.owners] - self.starts) / (2 * space.stride), 1
        )
        self.floors = (settings.min_cosine * np.sqrt(fill_ratios)).astype(np.float32)
        # Other words may separate a short question from its answer, so an n-gram must fit within one of the two.
        ngram_sizes = np.minimum(
            np.maximum(questions.lengths, answers.lengths), settings.min_words
        )
        self.runs = []
        for ngram_size in np.unique(ngram_sizes[self.owners]).tolist():
            item_indices = np.unique(
                self.owners[ngram_sizes[self.owners] == ngram_size]
            )
            positions = concat_ranges(
                words.offsets[item_indices],
                words.lengths[item_indices] - ngram_size + 1,
            )
            passage_indices = (
                np.searchsorted(
                    words.offsets[self.owners] + self.starts, positions, "right"
                )
                - 1
            )
            self.runs.append(
                NgramIndex(words.hashes(), positions, passage_indices, ngram_size)
            )

    def search(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], dict]:
        """Return the leak with the highest ``lcs_share`` per (text, item), given the texts' word hashes."""
        best_leaks = {}
        candidates = self._candidates(hashes, offsets)
        for (text_idx, item_idx, start), cosine in sorted(
            candidates.items(), key=lambda entry: (-entry[1], entry[0])
        ):
            leak = self._verified(
                hashes[offsets[text_idx] : offsets[text_idx + 1]],
                item_idx,
                start,
                cosine,
            )
            if leak and leak["lcs_share"] > best_leaks.get(
                (text_idx, item_idx), {}
            ).get("lcs_share", 0):
                best_leaks[text_idx, item_idx] = leak
        return best_leaks

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int, int], float]:
        """Return the highest cosine similarity per (text, item, estimated start word of the item)."""
        all_passages = Passages.cut(hashes, offsets, self.space.stride)
        candidates = {}
        for batch_start in range(0, len(all_passages.first), _PASSAGES_PER_BATCH):
            passages = all_passages.part(batch_start, _PASSAGES_PER_BATCH)
            ngram_pairs = np.hstack(
                [
                    self._sharing_a_run(index, passages, hashes, offsets)
                    for index in self.runs
                ]
            )
            sources, targets, cosines = self._pairs(passages, ngram_pairs)
            keys = (
                passages.owners[sources],
                self.owners[targets],
                passages.starts[sources] - self.starts[targets],
            )
            for *key, cosine in zip(*(values.tolist() for values in (*keys, cosines))):
                candidates[*key] = max(cosine, candidates.get(tuple(key), -1))
        return candidates

    def _sharing_a_run(
        self,
        index: NgramIndex,
        passages: Passages,
        hashes: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return a two-row array of the text and item passage indices where a shared n-gram starts."""
        starts = offsets[passages.owners] + passages.starts
        ends = offsets[passages.owners + 1]
        end = min(starts[-1] + 2 * self.space.stride + index.length - 1, ends[-1])
        positions, targets = index.find(hashes[starts[0] : end])
        sources = np.searchsorted(starts, starts[0] + positions, "right") - 1
        return np.stack([sources, targets])[
            :, starts[0] + positions + index.length <= ends[sources]
        ]

    def _pairs(
        self, passages: Passages, ngram_pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text passage indices, item passage indices and cosines of pairs that are similar or in ``ngram_pairs``.

        A passage that lies mostly outside the latent space has an unreliable direction, so its norm is clamped to at
        least that of the item passage.
        """
        vectors = self.space.embed(passages)
        norms = np.linalg.norm(vectors, axis=1)
        min_products = self.floors * self.lengths
        candidate_rows = np.union1d(
            np.flatnonzero(norms >= min_products.min()), ngram_pairs[0]
        )
        dot_products = vectors[candidate_rows] @ self.directions
        ngram_indices = np.unique(
            np.searchsorted(candidate_rows, ngram_pairs[0]) * len(min_products)
            + ngram_pairs[1]
        )
        flat_indices = np.union1d(
            np.flatnonzero(dot_products >= min_products), ngram_indices
        )
        rows, targets = np.divmod(flat_indices, len(min_products))
        sources = candidate_rows[rows]
        cosines = dot_products[rows, targets] / np.maximum(
            norms[sources], self.lengths[targets]
        )
        is_candidate = (cosines >= self.floors[targets]) | np.isin(
            flat_indices, ngram_indices
        )
        return sources[is_candidate], targets[is_candidate], cosines[is_candidate]

    def _verified(
        self, text_hashes: np.ndarray, item_idx: int, start: int, cosine: float
    ) -> dict | None:
        settings = self.settings
        words = self.words[item_idx]
        answer = self.answers[item_idx]
        margin = 2 * self.space.stride + len(words) // 4
        start, end = max(start - margin, 0), min(
            start + int(self.extents[item_idx]) + margin, len(text_hashes)
        )
        span = text_hashes[start:end]
        lcs_length = common_subsequence_length(words.tolist(), span.tolist())
        if lcs_length < max(
            settings.min_words,
            min(settings.paraphrase_share * len(words), settings.excerpt_words),
        ):
            return None
        weights = self.space.weights[hashes_to_terms(answer)]
        answer_share = float(weights[np.isin(answer, span)].sum() / weights.sum())
        if lcs_length >= settings.copy_share * len(words):
            kind = "copy"
        elif answer_share >= settings.answer_share and self._reworded(
            words.tolist(), span.tolist()
        ):
            kind = "paraphrase"
        elif lcs_length >= settings.excerpt_words and _has_common_ngram(
            words, span, settings.excerpt_words
        ):
            kind = "excerpt"
        else:
            return None
        return {
            "item_id": self.ids[item_idx],
            "kind": kind,
            "cosine": min(cosine, 1.0),
            "lcs_share": lcs_length / len(words),
            "answer_share": answer_share,
            "start_word": start,
            "end_word": end,
        }

    def _reworded(self, words: list[int], span: list[int]) -> bool:
        min_lcs = max(
            self.settings.min_words, self.settings.paraphrase_share * len(words)
        )
        window_size = 2 * len(words)
        starts = range(max(len(span) - window_size, 0) + 1)
        return any(
            common_subsequence_length(words, span[start : start + window_size])
            >= min_lcs
            for start in starts
        )


def _find_leaks(indexes: Sequence[_Block], texts: pa.Array) -> list[list[dict]]:
    """Return the list of leaks found in each text."""
    words = tokenize_normalized(texts)
    leaks_by_text = [[] for _ in range(len(texts))]
    hashes = words.hashes()
    for word_index, letter_index in indexes:
        word_leaks = word_index.search(hashes, words.offsets) if word_index else {}
        full_matches = {
            key: leak for key, leak in word_leaks.items() if leak["lcs_share"] == 1
        }
        for (text_idx, _), leak in (
            word_leaks | letter_index.search(words) | full_matches
        ).items():
            leaks_by_text[text_idx].append(leak)
    return leaks_by_text


def _build_query_texts(texts: pa.Array, answers: pa.Array, min_words: int) -> pa.Array:
    """Return each item's text, appending its answer if the text has fewer than ``min_words`` words."""
    with_answers = pc.binary_join_element_wise(
        texts, answers, pa.scalar(" ", texts.type)
    )
    return pc.if_else(
        tokenize_normalized(texts).lengths < min_words, with_answers, texts
    )


def _tokenize_queries(items: pa.Table, min_words: int) -> NormalizedWords:
    return tokenize_normalized(
        _build_query_texts(
            items["text"].combine_chunks(), items["answer"].combine_chunks(), min_words
        )
    )


def _concat_words(words: NormalizedWords) -> list[bytes]:
    """Concatenate each text's words without separators."""
    chars, offsets = words.letters()
    return [
        chars[start:end].tobytes() for start, end in pairwise(offsets[words.offsets])
    ]


def _weighted_char_count(text: bytes) -> int:
    return sum(
        3 if unicodedata.east_asian_width(char) == "W" else 1 for char in text.decode()
    )


def common_subsequence_length(first: Sequence, second: Sequence) -> int:
    """Return the longest common subsequence length, storing each DP row as a bit vector (Crochemore et al., 2001)."""
    match_masks = {}
    for pos, word in enumerate(first):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    row = full_mask = (1 << len(first)) - 1
    for matches in filter(None, map(match_masks.get, second)):
        row = (row + (row & matches) | row & ~matches) & full_mask
    return len(first) - row.bit_count()


def _has_common_ngram(first: np.ndarray, second: np.ndarray, ngram_size: int) -> bool:
    first_ngrams, second_ngrams = (
        map(np.ndarray.tobytes, sliding_window_view(words, ngram_size))
        for words in (first, second)
    )
    return not set(first_ngrams).isdisjoint(second_ngrams)


def _count_characters(df: DataFrame, *columns: str) -> int:
    return df.agg(F.sum(F.length(F.concat(*columns)))).first()[0] or 0
