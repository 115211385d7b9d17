"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT

Every stage takes the session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All but the last preserve their input columns, including extra ones. Each
result is materialized to shared storage, so losing an executor never recomputes an earlier stage.
Null text is treated as empty, text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcast.llm import sentence_pieces
from arrivalcast.llm.decontamination import Decontaminator
from arrivalcast.llm.jaccard_join import JaccardJoin
from arrivalcast.llm.queries import fit_production_classifier, load_production_tokenizer
from arrivalcast.llm.secret_scan import REDACTION_MARKER, SecretScanner
from arrivalcast.llm.tables import saved
from arrivalcast.session import start_session
from arrivalcast.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled subset of ``docs`` and drop the rows it rejects."""
    return fit_production_classifier(
        docs, load_table(spark, sf_dir, "labels")
    ).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Rows with no words or no id never match another row and are always kept.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that copies or paraphrases a benchmark item."""
    return Decontaminator().clean(docs, load_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with the redaction marker and recompute ``n_chars`` for those rows. No row is dropped."""
    n_chars = F.when(
        F.col("text").contains(REDACTION_MARKER), F.length("text")
    ).otherwise(F.col("n_chars"))
    return SecretScanner().redact(docs).withColumn("n_chars", n_chars)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids`` (wrapped in BOS and EOS ids) and ``n_tokens``."""
    return sentence_pieces.encode(docs, load_production_tokenizer())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. The result is readable until the application exits."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="where to write the token ids; it must not exist yet"
    )
    arguments = parser.parse_args()
    run(start_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
