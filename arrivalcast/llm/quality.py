"""A supervised text classifier on subword embeddings, based on Joulin et al., "Bag of Tricks" (2017).

Words, word bigrams and character n-grams are hashed into an embedding table. A text is represented by the mean of
its embeddings, and a softmax layer turns that into label probabilities. Training uses stochastic gradient descent
(SGD) in NumPy: each task trains on one partition of the examples, and the models are averaged after every epoch.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import quoted
from arrivalcast.llm.batches import (
    Batches,
    filter_texts,
    map_texts,
    slice_batches,
    sum_over_tasks,
    to_valid_utf8,
)
from arrivalcast.llm.ragged import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    mix_hashes,
    string_hashes,
)
from arrivalcast.llm.tables import hash_sample, workspace

_NUM_LABELS = 2

# Bigram buckets shared by all words: one for an immediately repeated word, and one for the last word of a text.
_REPEAT, _END = 0, 1


@dataclass(frozen=True)
class ClassifierConfig:
    """Model and training hyperparameters.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id. In each epoch, a task
    runs ``steps`` SGD steps over its ``examples_per_task`` examples, so a smaller training set gets more passes.
    """

    buckets: int = 2**18
    dimensions: int = 8
    gram_lengths: Sequence[int] = (2, 3, 4)
    max_examples: int = 10_000
    examples_per_task: int = 2_500
    epochs: int = 3
    steps: int = 5_000
    learning_rate: float = 0.2
    seed: int = 7


@dataclass(frozen=True)
class _Features:
    """Hashed features of a batch: subword buckets and offsets per vocabulary entry, and a bigram bucket per word."""

    words: Words
    subwords: np.ndarray
    offsets: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: ClassifierConfig) -> "_Features":
        words = Words.split(texts)
        vocab_hashes = string_hashes(words.vocabulary)
        padded = "".join(
            pc.binary_join_element_wise(
                " ", words.vocabulary.cast(pa.string()), " ", ""
            ).to_numpy(False)
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        starts = lengths_to_offsets(pc.utf8_length(words.vocabulary).to_numpy() + 2)
        chars_left = np.repeat(starts[1:], np.diff(starts)) - np.arange(
            len(code_points)
        )
        # One row per character: buckets for the word starting there, if any, and the n-grams that fit from there.
        table = np.full(
            (len(code_points), 1 + len(settings.gram_lengths)), -1, np.int32
        )
        table[starts[:-1], 0] = vocab_hashes % settings.buckets
        ngram_hashes = np.zeros_like(code_points)
        for length in range(1, max(settings.gram_lengths) + 1):
            ngram_hashes = mix_hashes(ngram_hashes + np.roll(code_points, 1 - length))
            if length in settings.gram_lengths:
                buckets = (ngram_hashes % settings.buckets).astype(np.int32)
                table[:, 1 + settings.gram_lengths.index(length)] = np.where(
                    chars_left >= length, buckets, -1
                )

        hashes = vocab_hashes[words.codes]
        next_hashes = np.roll(hashes, -1)
        bigrams = np.where(
            hashes == next_hashes,
            _REPEAT,
            mix_hashes(mix_hashes(hashes) + next_hashes) % settings.buckets,
        )
        bigrams[words.offsets[1:][words.lengths > 0] - 1] = _END
        used = table >= 0
        return cls(
            words,
            table[used],
            lengths_to_offsets(used.sum(axis=1))[starts],
            bigrams.astype(np.int32),
        )

    def averages(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the word and bigram vectors of each text. A word vector is the mean of its subword vectors."""
        vocab_vectors = (
            row_sums(table.take(self.subwords, axis=0), self.offsets)
            / np.diff(self.offsets)[:, None]
        )
        vectors = vocab_vectors.take(self.words.codes, axis=0) + table.take(
            self.pairs, axis=0
        )
        return (
            row_sums(vectors, self.words.offsets)
            / np.maximum(2 * self.words.lengths, 1)[:, None]
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their weights in its mean embedding."""
        lengths = np.diff(self.offsets)
        for start, end in zip(self.words.offsets, self.words.offsets[1:]):
            codes = self.words.codes[start:end]
            features = np.concatenate(
                [
                    self.subwords[concat_ranges(self.offsets[codes], lengths[codes])],
                    self.pairs[start:end],
                ]
            )
            weights = np.concatenate(
                [np.repeat(1 / lengths[codes], lengths[codes]), np.ones(len(codes))]
            )
            buckets, inverse = np.unique(features, return_inverse=True)
            yield buckets, (
                np.bincount(inverse, weights) / max(2 * len(codes), 1)
            ).astype(np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    """A binary text classifier for labels 0 and 1. Scores depend only on the text.

    Null texts are treated as empty, and empty texts are scored by the output bias alone. Texts are never truncated.
    The model has a fixed size, about 8 MB by default. Scoring broadcasts only the precomputed per-bucket logits.
    """

    settings: ClassifierConfig
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        settings: ClassifierConfig = ClassifierConfig(),
    ) -> "QualityClassifier":
        """Train on the documents whose ``key`` is labelled 0 or 1; other labels and null keys are ignored.

        Examples are deduplicated by key, taking the minimum label and the last text in sort order. With no
        examples, every score is 0.5. The model is independent of input partitioning and task retries.
        """
        text_df = docs.select(
            F.col(quoted(key)).alias("key"), to_valid_utf8(text).alias("text")
        )
        label_df = labels.select(
            F.col(quoted(key)).alias("key"),
            F.col(quoted(label)).cast("int").alias("label"),
        )
        label_df = (
            label_df.filter("label IN (0, 1)")
            .groupBy("key")
            .agg(F.min("label").alias("label"))
        )
        model = cls._untrained(settings)
        with workspace(docs.sparkSession) as save:
            matched_labels = save(
                label_df.join(text_df.select("key").distinct(), "key")
            )
            sampled_labels = hash_sample(
                matched_labels, F.col("key"), settings.max_examples
            )
            examples = text_df.join(F.broadcast(sampled_labels), "key").groupBy(
                "position", "label"
            )
            examples = save(examples.agg(F.max("text").alias("text")))
            if num_tasks := math.ceil(examples.count() / settings.examples_per_task):
                partitioned = examples.repartitionById(
                    num_tasks, F.col("position") % num_tasks
                )
                for epoch in range(settings.epochs):
                    model = model._after_epoch(partitioned, num_tasks, epoch)
        return model

    def score(
        self, docs: DataFrame, *, text: str = "text", keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns, ``score`` (the probability of label 1) and ``predicted`` for each row."""
        scorer = self._scorer(docs)

        def score_batch(texts: pa.Array) -> list:
            scores = scorer(texts)
            return [scores, (scores >= 0.5).astype(np.int32)]

        return map_texts(docs, text, keep, "score double, predicted int", score_batch)

    def accepted(
        self, docs: DataFrame, *, text: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, preserving all columns and duplicates."""
        scorer = self._scorer(docs)
        return filter_texts(docs, text, lambda texts: scorer(texts) >= min_score)

    def _scorer(self, docs: DataFrame):
        embeddings, output_weights, bias = self._layers(self.parameters)
        logits = docs.sparkSession.sparkContext.broadcast(embeddings @ output_weights)
        bias, settings = bias.copy(), self.settings
        return lambda texts: _softmax(
            _Features.of(texts, settings).averages(logits.value) + bias
        )[:, 1]

    @classmethod
    def _untrained(cls, settings: ClassifierConfig) -> "QualityClassifier":
        """Initialize a model with zero embeddings, so that features unseen in training contribute nothing."""
        size = (
            settings.buckets * settings.dimensions
            + (settings.dimensions + 1) * _NUM_LABELS
        )
        model = cls(settings, np.zeros(size, np.float32))
        _, output_weights, _ = model._layers(model.parameters)
        output_weights[:] = np.random.default_rng(settings.seed).normal(
            0, settings.dimensions**-0.5, output_weights.shape
        )
        return model

    def _layers(
        self, parameters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the embeddings, the output weights and the bias."""
        dim = self.settings.dimensions
        embeddings, output_weights, bias = np.split(
            parameters, [self.settings.buckets * dim, -_NUM_LABELS]
        )
        return (
            embeddings.reshape(-1, dim),
            output_weights.reshape(dim, _NUM_LABELS),
            bias,
        )

    def _after_epoch(
        self, examples: DataFrame, num_tasks: int, epoch: int
    ) -> "QualityClassifier":
        model_bc = examples.sparkSession.sparkContext.broadcast(self)
        delta = sum_over_tasks(
            examples,
            lambda batches: model_bc.value._descend(batches, epoch),
            self.parameters.shape,
        )
        model_bc.destroy()
        return QualityClassifier(
            self.settings, (self.parameters + delta / num_tasks).astype(np.float32)
        )

    def _descend(self, batches: Batches, epoch: int) -> np.ndarray:
        """Return one task's SGD parameter delta. The learning rate decays linearly to zero over all epochs."""
        settings, examples = self.settings, []
        for batch in slice_batches(batches):
            bags = _Features.of(batch["text"], settings).bags()
            examples += zip(
                batch["position"].to_pylist(), batch["label"].to_pylist(), bags
            )
        examples.sort(key=lambda example: example[0])
        parameters = self.parameters.copy()
        embeddings, output_weights, bias = self._layers(parameters)
        order = np.random.default_rng([settings.seed, epoch]).permutation(
            settings.steps if examples else 0
        )
        for step, index in enumerate(order.tolist()):
            _, label, (buckets, weights) = examples[index % len(examples)]
            lr = settings.learning_rate * (
                1 - (epoch + step / settings.steps) / settings.epochs
            )
            vectors = embeddings.take(buckets, axis=0)
            hidden = weights @ vectors
            error = _softmax(hidden @ output_weights + bias)
            error[label] -= 1
            # Divide by the squared norm so that a step moves the mean embedding equally for long and short texts.
            embeddings[buckets] = vectors - np.outer(
                weights / (weights @ weights or 1), lr * (output_weights @ error)
            )
            output_weights -= lr * np.outer(hidden, error)
            bias -= lr * error
        return parameters - self.parameters


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
