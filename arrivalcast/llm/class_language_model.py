"""Score texts with a class-based n-gram language model (Brown et al., 1992).

    P(word | previous words) = P(class | previous classes) · P(word | class)

Every word in the corpus has an exact count and its own emission probability, regardless of vocabulary size.
Frequent words are clustered individually. Rare and unseen words have too little context for that, so they are grouped
by suffix and each group is clustered as one unit; see ``word_classes``.

Counts of frequent words are broadcast, so those words are never used as shuffle keys.
Counts of the remaining words come from a join with the vocabulary table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import quoted
from arrivalcast.llm.batches import (
    BATCH_BYTES,
    Batches,
    map_batches,
    map_texts,
    slice_batches,
    sum_over_tasks,
    to_valid_utf8,
)
from arrivalcast.llm.ragged import (
    Words,
    lengths_to_offsets,
    row_sums,
    string_hashes,
    to_lists,
)
from arrivalcast.llm.tables import saved, workspace
from arrivalcast.llm.word_classes import (
    UNIT_TYPE,
    cluster_words,
    ngram_indices,
    count_ngrams,
)

# End-of-text token. It is whitespace, so it cannot collide with a word.
END_TOKEN = " "

# Every task holds a dense table of all class n-grams, at eight bytes per entry.
_MAX_NGRAMS = 2**23


@dataclass(frozen=True)
class LanguageModelConfig:
    """Configuration for a model that predicts each word's class from the previous ``order - 1`` classes.

    Words with at least ``min_count`` occurrences get their own clustering unit, optionally capped at
    ``clustered_words``. The rest are hashed into ``ending_units`` buckets by their last ``ending_length`` characters.
    Each task runs exchange clustering on ``group_units`` units at a time. ``smoothing`` is added to every word count.
    Counts are broadcast for all words with their own unit, plus further words up to a total of ``broadcast_words``;
    this limit does not affect the scores.
    """

    classes: int = 48
    order: int = 3
    passes: int = 6
    clustered_words: int | None = None
    min_count: int = 20
    ending_units: int = 4096
    ending_length: int = 3
    smoothing: float = 0.1
    broadcast_words: int = 2**18
    group_units: int = 2**14

    def __post_init__(self):
        if self.classes < 2 or self.group_units < 1:
            raise ValueError(
                "a model needs two classes or more, and a unit or more in each group"
            )
        if self.order < 2 or self.classes**self.order > _MAX_NGRAMS:
            raise ValueError(
                f"the order must be 2 or more, and give at most {_MAX_NGRAMS:,} runs of classes"
            )


@dataclass(frozen=True)
class _Lexicon:
    """A lookup table of the end token followed by the most frequent words, with their counts.

    The first ``own_units`` entries have their own unit. ``by_hash`` maps the sorted ``hashes`` to word indices.
    """

    settings: LanguageModelConfig
    words: pa.Array
    counts: np.ndarray
    own_units: int
    hashes: np.ndarray
    by_hash: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index (-1 if absent) and unit ID. Unit order is end token, suffix buckets, then words."""
        hashes, codes = np.unique(string_hashes(words), return_inverse=True)
        indices = self.by_hash.take(np.searchsorted(self.hashes, hashes), mode="clip")[
            codes
        ]
        indices[
            pc.not_equal(self.words.take(indices), words.cast(pa.string())).to_numpy(
                False
            )
        ] = -1
        unit_ids = indices + self.settings.ending_units * (indices > 0)
        is_rare = (indices < 0) | (indices >= self.own_units)
        suffixes = pc.utf8_slice_codeunits(
            words.filter(is_rare), -self.settings.ending_length
        ).dictionary_encode()
        suffix_buckets = (
            string_hashes(suffixes.dictionary) % self.settings.ending_units
        ).astype(np.int32)
        unit_ids[is_rare] = 1 + suffix_buckets[suffixes.indices.to_numpy()]
        return indices, unit_ids


@dataclass(frozen=True)
class ClassLanguageModel:
    """A class-based n-gram model. Texts are ASCII-lowercased, split on ASCII whitespace and given one end token.

    ``vocabulary`` holds the ``count`` of each ``word``. For each class n-gram, ``log_steps`` holds
    log10(P(last class | preceding classes) / smoothed token count of the last class).
    """

    vocabulary: DataFrame
    lexicon: Broadcast
    classes: np.ndarray
    log_steps: np.ndarray
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        settings: LanguageModelConfig = LanguageModelConfig(),
    ) -> "ClassLanguageModel":
        """Train on all rows, including duplicates. Null texts count as empty, and empty input gives a uniform model."""
        texts_df = docs.select(to_valid_utf8(text).alias("text"))
        counts_df = map_batches(texts_df, _count_tokens, "word string, count bigint")
        vocab_df = saved(counts_df.groupBy("word").agg(F.sum("count").alias("count")))
        lexicon = docs.sparkSession.sparkContext.broadcast(
            _build_lexicon(vocab_df, settings)
        )
        num_units = lexicon.value.own_units + settings.ending_units

        def encode_units(batch: pa.Array) -> list:
            tokens = _tokenize(batch)
            unit_ids = lexicon.value.look_up(tokens.vocabulary)[1].astype(UNIT_TYPE)[
                tokens.codes
            ]
            return [[row.tobytes() for row in np.split(unit_ids, tokens.offsets[1:-1])]]

        def count_words_per_class(batches: Batches) -> np.ndarray:
            class_ids = (
                classes[lexicon.value.look_up(batch["word"])[1]] for batch in batches
            )
            return sum(
                (np.bincount(ids, minlength=settings.classes) for ids in class_ids),
                np.zeros(settings.classes),
            )

        with workspace(docs.sparkSession) as save:
            sequences_df = save(
                map_texts(texts_df, "text", [], "units binary", encode_units)
            )
            classes = cluster_words(
                sequences_df,
                num_units,
                settings.classes,
                settings.passes,
                settings.group_units,
            ).classes
            ngram_counts = count_ngrams(
                sequences_df, classes, settings.classes, settings.order
            )
        words_per_class = sum_over_tasks(
            vocab_df.select("word"), count_words_per_class, (settings.classes,)
        )
        log_probs = _transition_log_probs(
            ngram_counts, words_per_class, settings.smoothing
        )
        return cls(
            vocab_df,
            lexicon,
            classes,
            log_probs,
            int(ngram_counts.sum()),
            int(words_per_class.sum()),
        )

    def word_classes(self) -> DataFrame:
        """Return the vocabulary with an added ``word_class`` column."""
        lexicon, classes = self.lexicon, self.classes

        def look_up_classes(words: pa.Array) -> list:
            return [classes[lexicon.value.look_up(words)[1]]]

        return map_texts(
            self.vocabulary,
            "word",
            ["word", "count"],
            "word_class int",
            look_up_classes,
        )

    def score(
        self, docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Score each row, returning the ``keep`` columns, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``score`` (log10 probability of the text), per-token ``perplexity`` and ``unigram_score`` (a baseline without
        classes or context). Computed columns replace passthrough columns with the same name.
        """
        lexicon = self.lexicon
        classes = self.classes
        log_probs = self.log_steps
        smoothing = lexicon.value.settings.smoothing

        def score_batch(batch: pa.Array) -> list:
            tokens = _tokenize(batch)
            indices, unit_ids = lexicon.value.look_up(tokens.vocabulary)
            counts = np.where(indices >= 0, lexicon.value.counts[indices], 0)
            class_ids = classes[unit_ids][tokens.codes]
            is_rare = (indices < 0)[tokens.codes]
            return [
                tokens.lengths,
                row_sums((counts > 0)[tokens.codes], tokens.offsets),
                row_sums(
                    np.log10(counts / smoothing + 1)[tokens.codes], tokens.offsets
                ),
                row_sums(
                    log_probs.take(
                        ngram_indices(class_ids, len(log_probs), log_probs.ndim)
                    ),
                    tokens.offsets,
                ),
                to_lists(
                    tokens.vocabulary.take(tokens.codes[is_rare]),
                    lengths_to_offsets(is_rare)[tokens.offsets],
                ),
            ]

        # A word's lift is the log ratio of its smoothed count to that of an unseen word.
        emission_score = F.expr("lift + coalesce(rare_lift, 0)") + F.col(
            "n_tokens"
        ) * math.log10(smoothing)
        log_corpus_size = math.log10(
            self.train_tokens + smoothing * (self.distinct_tokens + 1)
        )
        score_cols = {
            "n_tokens": F.col("n_tokens"),
            "n_known": F.expr("known + coalesce(rare_known, 0)"),
            "score": emission_score + F.col("steps"),
            "perplexity": F.pow(
                10, -(emission_score + F.col("steps")) / F.col("n_tokens")
            ),
            "unigram_score": emission_score - F.col("n_tokens") * log_corpus_size,
        }
        keep_cols = {
            f"kept_{i}": name
            for i, name in enumerate(keep)
            if name.lower() not in score_cols
        }
        texts_df = docs.select(*map(quoted, keep_cols.values()), quoted(text)).toDF(
            *keep_cols, "text"
        )
        schema = "n_tokens bigint, known bigint, lift double, steps double, rare array<string>"
        partial_df = map_texts(texts_df, "text", keep_cols, schema, score_batch)
        partial_df = saved(
            partial_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_df = (
            partial_df.select("row", F.explode("rare").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
        )
        lift = F.log10(F.col("count") / smoothing + 1)
        rare_df = rare_df.agg(
            F.count("*").alias("rare_known"), F.sum(lift).alias("rare_lift")
        )
        return (
            partial_df.join(rare_df, "row", "left")
            .select(*keep_cols, *score_cols.values())
            .toDF(*keep_cols.values(), *score_cols)
        )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.split(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.vocabulary.cast(pa.string()), pa.array([END_TOKEN])]),
        np.insert(words.codes, words.offsets[1:], len(words.vocabulary)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_tokens(batches: Batches) -> Batches:
    for batch in slice_batches(batches, BATCH_BYTES):
        tokens = _tokenize(batch.columns[0])
        counts = np.bincount(tokens.codes)
        yield pa.record_batch({"word": tokens.vocabulary, "count": counts}).filter(
            counts > 0
        )


def _build_lexicon(vocab_df: DataFrame, settings: LanguageModelConfig) -> _Lexicon:
    """Build the lexicon using a minimum count threshold, so no task receives more words than needed.

    The threshold comes from a histogram of word counts, which has at most √(2n) entries for n tokens.
    """
    histogram = (
        vocab_df.filter(F.col("word") != END_TOKEN)
        .groupBy("count")
        .agg(F.count("*"))
        .toArrow()
    )
    counts, words_per_count = (
        column.to_numpy()
        for column in histogram.sort_by([("count", "descending")]).columns
    )

    def get_min_count(max_words: int) -> int:
        return int(counts[np.cumsum(words_per_count) > max_words].max(initial=0)) + 1

    min_unit_count = settings.min_count
    if settings.clustered_words is not None:
        min_unit_count = max(get_min_count(settings.clustered_words), min_unit_count)
    is_end = F.col("word") == END_TOKEN
    is_frequent = F.col("count") >= min(
        min_unit_count, get_min_count(settings.broadcast_words)
    )
    top_words = (
        vocab_df.filter(is_end | is_frequent)
        .select("word", "count", is_end.alias("end"))
        .toArrow()
    )
    top_words = top_words.sort_by(
        [("end", "descending"), ("count", "descending"), ("word", "ascending")]
    )
    if not top_words.num_rows:
        top_words = pa.table({"word": [END_TOKEN], "count": [0]})
    own_units = 1 + int(
        np.count_nonzero(top_words["count"].to_numpy()[1:] >= min_unit_count)
    )
    words = top_words["word"].combine_chunks().cast(pa.string())
    hashes = string_hashes(words)
    hash_order = np.argsort(hashes, kind="stable").astype(np.int32)
    return _Lexicon(
        settings,
        words,
        top_words["count"].to_numpy(),
        own_units,
        hashes[hash_order],
        hash_order,
    )


def _transition_log_probs(
    ngram_counts: np.ndarray, words_per_class: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute ``log_steps`` with Witten-Bell interpolation. Each class reserves probability mass for unseen words."""
    tokens_per_class = ngram_counts.reshape(-1, len(words_per_class)).sum(axis=0)
    transitions = (tokens_per_class + 1) / (tokens_per_class + 1).sum()
    for num_dropped_axes in reversed(range(ngram_counts.ndim - 1)):
        counts = ngram_counts.sum(axis=tuple(range(num_dropped_axes)))
        interpolated = (
            counts
            + np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
            * transitions
        )
        transitions = interpolated / interpolated.sum(axis=-1, keepdims=True)
    return np.log10(
        transitions / (tokens_per_class + smoothing * (words_per_class + 1))
    )
