"""Detect licence notices with a trained paragraph classifier.

A multinomial logistic regression on word unigrams and bigrams labels each paragraph with a licence family,
``unknown`` for any other licence, or ``none``. The temperature and the ``unknown`` logit bias are calibrated on
held-out examples that include licences unseen in training. Each prediction is then confirmed by comparing the
paragraph with the predicted family's templates.

The scan is a single column expression with the weights inlined as a literal, so it needs no shuffle. Model size is
bounded by the notice vocabulary: n-grams that appear in no notice, or contain only stop words, have no weights.
"""

import json
import random
import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from textwrap import wrap

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import quoted
from arrivalcast.llm.arrays import let, tokenize_lowercase, with_column_no_pushdown
from arrivalcast.llm.license_notices import (
    LICENSE_FAMILIES,
    HARD_NEGATIVES,
    OTHER_LICENSES,
    NOTICE_TEMPLATES,
    LicenseFamily,
)
from arrivalcast.llm.tables import hash_sample, literal_table, workspace

NONE, UNKNOWN = "none", "unknown"

STOP_WORDS = frozenset(
    "a and are at by in is it of or that the this to was with".split()
)

_LICENSE_NAME_PATTERN = re.compile("[Ll]icen|[A-Z]{2}")
_NUM_VARIANTS = 8
_MIN_COMPARED_NGRAMS = 12
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
_UNKNOWN_SHIFTS = tuple(step / 2 for step in range(-4, 13))
_NUM_BUCKETS = 512


@dataclass(frozen=True)
class LicenseScanner:
    """A fitted licence classifier. Each weight vector and ``intercepts`` hold one value per label, in ``labels`` order."""

    families: Mapping[str, LicenseFamily]
    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    separator: str = r"[\r\n]+"
    min_similarity: float = 0.75

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text: str = "text",
        families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
        max_prose: int = 1000,
    ) -> "LicenseScanner":
        """Train on each family's notices, with up to ``max_prose`` paragraphs from ``docs`` as negative examples.

        Notices are augmented by dropping a word or prepending a sampled paragraph. Paragraphs are sampled by hash,
        and those that match a licence template are excluded. ``docs`` may be empty.
        """
        unfitted = cls(families, {}, [])
        notices = unfitted._notices()
        ngrams = {
            ngram
            for label, notice, _ in notices
            if label != NONE
            for ngram in _extract_ngrams_local(notice)
        }
        vocabulary = sorted(
            ngram for ngram in ngrams if not STOP_WORDS.issuperset(ngram.split())
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        with workspace(docs.sparkSession) as save:
            prose_df = save(unfitted._prose(docs, text, max_prose))
            examples_df = save(unfitted._examples(notices, prose_df).coalesce(1))
            estimator = LogisticRegression(
                family="multinomial", regParam=1e-4, standardization=False, maxIter=60
            )
            model = estimator.fit(
                vectorizer.transform(examples_df.filter("NOT held_out"))
            )
            weights = dict(
                zip(vocabulary, model.coefficientMatrix.toArray().T.tolist())
            )
            scanner = cls(families, weights, model.interceptVector.toArray().tolist())
            return scanner._calibrated(examples_df.filter("held_out"))

    @property
    def labels(self) -> list[str]:
        return [NONE, UNKNOWN, *self.families]

    def scan(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``notices`` column, an array with one struct per paragraph classified as a licence notice.

        Each struct has the zero-based ``paragraph`` index, the predicted ``family`` and its ``probability``, the
        ``similarity`` to the family's closest template, and ``confirmed``, set if that meets ``min_similarity``. All
        rows are preserved, including duplicates. Null and empty texts yield no notices; long texts are not truncated.
        """
        keywords = sorted(
            {word for ngram in self.weights for word in ngram.split()} - STOP_WORDS
        )
        paragraphs = F.transform(
            self._paragraphs(text),
            lambda p, i: F.struct(
                i.alias("number"), tokenize_lowercase(p).alias("words")
            ),
        )
        # Skip paragraphs with no keywords: their logits equal the intercepts, which predict "none".
        candidates = F.filter(
            paragraphs, lambda p: F.exists(p.words, lambda word: word.isin(keywords))
        )
        predictions = F.transform(
            candidates,
            lambda p: let(
                _extract_ngrams(p.words), partial(self._classified, p.number)
            ),
        )
        notices = F.filter(predictions, lambda prediction: prediction.family != NONE)
        return with_column_no_pushdown(docs, "notices", notices)

    def _classified(self, paragraph_index: Column, ngrams: Column) -> Column:
        def build_prediction(logits: Column) -> Column:
            family = F.lit(self.labels)[
                F.array_position(logits, F.array_max(logits)).cast("int") - 1
            ]
            return let(
                self._similarity(ngrams, family),
                lambda similarity: F.struct(
                    paragraph_index.alias("paragraph"),
                    family.alias("family"),
                    F.exp(F.array_max(logits) - _log_sum_exp(logits)).alias(
                        "probability"
                    ),
                    similarity.alias("similarity"),
                    (similarity >= self.min_similarity).alias("confirmed"),
                ),
            )

        return let(self._logits(ngrams), build_prediction)

    def _logits(self, ngrams: Column) -> Column:
        """Compute the logits. Map literal lookups are linear scans, so weights are hash-bucketed into small maps."""
        buckets = [{} for _ in range(_NUM_BUCKETS)]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % _NUM_BUCKETS][ngram] = weights
        lookup = _typed_literal(buckets, "array<map<string, array<double>>>")
        matched_weights = F.array_compact(
            F.transform(
                ngrams,
                lambda ngram: lookup[(F.crc32(ngram) % _NUM_BUCKETS).cast("int")][
                    ngram
                ],
            )
        )
        return F.aggregate(
            matched_weights,
            _typed_literal(self.intercepts, "array<double>"),
            _add_arrays,
        )

    def _similarity(self, ngrams: Column, family: Column) -> Column:
        """Return the best n-gram overlap ratio with the family's templates. One line of a long template can match."""
        templates = {
            name: [
                _extract_ngrams_local(re.sub("^(the|a) ", "", template))
                for template in (*spec.names, *spec.sentences)
            ]
            for name, spec in self.families.items()
        }
        max_denominator = F.greatest(F.size(ngrams), F.lit(_MIN_COMPARED_NGRAMS))
        overlap_ratios = F.transform(
            _typed_literal(templates, "map<string, array<array<string>>>")[family],
            lambda template: F.size(F.array_intersect(ngrams, template))
            / F.least(F.size(template), max_denominator),
        )
        return F.coalesce(F.array_max(overlap_ratios), F.lit(0.0))

    def _paragraphs(self, text: str) -> Column:
        return F.split(
            F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")), self.separator
        )

    def _notices(self) -> list[tuple[str, str, bool | None]]:
        """Build ``(label, sentence, held_out)`` tuples. If ``held_out`` is None, the split is assigned per variant."""
        notices = [(NONE, sentence, None) for sentence in HARD_NEGATIVES]
        for (i, name), template in product(enumerate(OTHER_LICENSES), NOTICE_TEMPLATES):
            notices.append((UNKNOWN, template.format(name), i % 3 == 0))
        for label, family in self.families.items():
            notices += [
                (label, template.format(name), None)
                for name, template in product(family.names, NOTICE_TEMPLATES)
            ]
            lines = [
                line
                for sentence in family.sentences
                for line in wrap(sentence)
                if line.count(" ") >= 7
            ]
            notices += [(label, text, None) for text in (*family.sentences, *lines)] * (
                len(NOTICE_TEMPLATES) // 2
            )
        # Add random notice words as negatives, so isolated keywords are rejected even if the corpus never uses them.
        words = [
            word
            for _, notice, _ in notices
            for word in notice.split()
            if not _LICENSE_NAME_PATTERN.search(word)
        ]
        rng = random.Random(0)
        synthetic_negatives = (
            " and the ".join(rng.sample(words, 1 + i % 3))
            for i in range(len(notices) // 2)
        )
        return notices + [(NONE, text, None) for text in synthetic_negatives]

    def _prose(self, docs: DataFrame, text: str, sample_size: int) -> DataFrame:
        """Sample and index one paragraph from each of the lowest-hash documents, excluding licence template matches."""
        paragraphs_df = docs.select(
            self._paragraphs(text).alias("all"), F.xxhash64(quoted(text)).alias("hash")
        )
        candidates_df = paragraphs_df.selectExpr(
            "hash", "all[int(pmod(hash, size(all)))] AS paragraph"
        )
        sampled_df = hash_sample(candidates_df, F.col("hash"), sample_size)
        tokenized_df = sampled_df.select(
            "position", tokenize_lowercase(F.col("paragraph")).alias("prose")
        )

        def get_max_similarity(ngrams: Column) -> Column:
            return F.array_max(
                F.transform(
                    F.lit(list(self.families)),
                    lambda name: self._similarity(ngrams, name),
                )
            )

        return tokenized_df.filter(
            let(_extract_ngrams(F.col("prose")), get_max_similarity)
            < self.min_similarity
        )

    def _examples(self, notices: Sequence[tuple], prose_df: DataFrame) -> DataFrame:
        records = [
            (i, self.labels.index(label), *rest)
            for i, (label, *rest) in enumerate(notices)
        ]
        notices_df = literal_table(
            prose_df.sparkSession,
            records,
            "number int, label int, notice string, held_out boolean",
        )
        variants_df = notices_df.select(
            "*", tokenize_lowercase(F.col("notice")).alias("words")
        ).selectExpr("*", f"explode(sequence(0, {_NUM_VARIANTS - 1})) AS variant")
        keyed_df = variants_df.selectExpr(
            "*",
            f"1 + pmod(hash(number, variant), {max(prose_df.count(), 1)}) AS position",
        )
        word_dropout_sql = "filter(words, (word, at) -> variant < 6 OR at != pmod(hash(variant, number), size(words)))"
        augmented_df = keyed_df.join(prose_df, "position", "left").selectExpr(
            "label",
            "coalesce(held_out, pmod(hash(number, variant, label), 4) = 0) AS held_out",
            f"concat(if(variant % 2 = 1 AND prose IS NOT NULL, prose, array()), {word_dropout_sql}) AS words",
        )
        negatives_df = prose_df.selectExpr(
            str(self.labels.index(NONE)), "position % 4 = 0", "prose"
        )
        return augmented_df.union(negatives_df).select(
            "label", "held_out", _extract_ngrams(F.col("words")).alias("grams")
        )

    def _calibrated(self, held_out_df: DataFrame) -> "LicenseScanner":
        """Grid-search the temperature and ``unknown`` logit shift for the lowest log loss and return a calibrated copy."""
        unknown_index = self.labels.index(UNKNOWN)
        grid_df = with_column_no_pushdown(
            held_out_df, "raw", self._logits(F.col("grams"))
        )
        for name, values in (
            ("temperature", _TEMPERATURES),
            ("shift", _UNKNOWN_SHIFTS),
        ):
            grid_df = grid_df.withColumn(name, F.explode(F.lit(list(values))))
        logits = F.expr(
            f"transform(raw, (logit, at) -> logit / temperature + if(at = {unknown_index}, shift, 0))"
        )
        loss = F.round(
            F.avg(
                let(
                    logits, lambda values: _log_sum_exp(values) - values[F.col("label")]
                )
            ),
            9,
        )
        losses_df = grid_df.groupBy("temperature", "shift").agg(loss.alias("loss"))
        temperature, shift, _ = losses_df.orderBy(
            "loss", "temperature", "shift"
        ).first()
        weights = {
            ngram: [weight / temperature for weight in row]
            for ngram, row in self.weights.items()
        }
        intercepts = [
            value / temperature + shift * (i == unknown_index)
            for i, value in enumerate(self.intercepts)
        ]
        return replace(self, weights=weights, intercepts=intercepts)


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams."""

    def add_bigrams(tokens: Column) -> Column:
        return F.array_union(
            tokens,
            F.transform(
                tokens, lambda word, i: F.concat_ws(" ", word, F.get(tokens, i + 1))
            ),
        )

    return let(words, add_bigrams)


def _extract_ngrams_local(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({*words, *map(" ".join, zip(words, words[1:]))})


def _add_arrays(first: Column, second: Column) -> Column:
    return F.zip_with(first, second, lambda x, y: x + y)


def _log_sum_exp(logits: Column) -> Column:
    def compute_with_shift(max_logit: Column) -> Column:
        return max_logit + F.log(
            F.aggregate(
                logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
            )
        )

    return let(F.array_max(logits), compute_with_shift)


def _typed_literal(value, sql_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), sql_type)
