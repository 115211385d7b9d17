"""Queries that run each text operator, with its production settings, on a full table from a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcast.llm import sentence_pieces
from arrivalcast.llm.class_language_model import ClassLanguageModel
from arrivalcast.llm.decontamination import Decontaminator
from arrivalcast.llm.jaccard_join import JaccardJoin
from arrivalcast.llm.license_scan import NONE, UNKNOWN, LicenseScanner
from arrivalcast.llm.piece_model import PieceModel
from arrivalcast.llm.quality import QualityClassifier
from arrivalcast.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from arrivalcast.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter, weak_labels
from arrivalcast.sources.tables import load_table, load_tables

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def load_production_tokenizer(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the corpus tokenizer from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    return PieceModel.load(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
        )
    )


def fold(num_folds: int) -> Column:
    """Assign a zero-based fold from the CRC-32 of ``doc_id`` as a string, which is stable across engines and runs."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def fit_production_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit the quality classifier, holding out the second of three folds for evaluation."""
    return QualityClassifier.fit(docs, labels.filter(fold(3) != 1))


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = sentence_pieces.encode(
        load_table(spark, sf_dir, "documents"),
        load_production_tokenizer(),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of good quality, and whether its label was held out of training."""
    docs, labels = load_tables(spark, sf_dir, "documents", "labels")
    scored = fit_production_classifier(docs, labels).score(docs)
    return scored.select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model trained on the weak labels of all URLs."""
    pages = load_table(spark, sf_dir, "pages")
    return UrlFilter.fit(weak_labels(pages, URL_RULES)).decide(pages, URL_RULES)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's most probable confirmed licence, else unknown if it has any notice, else none."""
    docs = load_table(spark, sf_dir, "documents")
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    ranked = F.transform(
        "notices",
        lambda notice: F.struct(
            notice.confirmed, notice.probability, notice.alias("it")
        ),
    )
    best = F.array_max(ranked).it
    return (
        LicenseScanner.fit(docs)
        .scan(docs)
        .select(
            "doc_id",
            F.when(best.confirmed, best.family)
            .when(best.isNotNull(), UNKNOWN)
            .otherwise(NONE)
            .alias("license"),
            best.paragraph.alias("paragraph"),
            best.probability.alias("probability"),
            best.similarity.alias("template_similarity"),
            F.size("notices").alias("n_notices"),
            F.array_join(
                F.sort_array(F.array_distinct(confirmed["family"])), ","
            ).alias("confirmed_families"),
        )
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at an 85% Jaccard similarity threshold on four-word shingles."""
    return JaccardJoin(width=4, threshold=0.85).components(
        load_table(spark, sf_dir, "documents")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, a digest of those spans, and all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    scanned = SecretScanner().scan(load_table(spark, sf_dir, "documents"))
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(filter_by_kind(*kinds)))
        .cast("long")
        .alias("n_entropy"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under class n-gram and unigram models fitted on nine of ten folds."""
    docs = load_table(spark, sf_dir, "documents")
    model = ClassLanguageModel.fit(docs.filter(fold(10) != 0))
    return model.score(docs).select(
        "doc_id",
        (fold(10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per document and benchmark item that it copies, paraphrases or quotes at length."""
    return Decontaminator().leaks(*load_tables(spark, sf_dir, "documents", "benchmark"))
