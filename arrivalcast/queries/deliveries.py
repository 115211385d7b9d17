"""Schema inference, validation and parsing of raw CSV files stored as tables of lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcast.jobs import ingest
from arrivalcast.schema import INTEGER_COLUMNS
from arrivalcast.session import run_concurrently
from arrivalcast.sources.csv_checks import (
    audit_integers,
    infer_types,
    with_inferred_types,
)
from arrivalcast.sources.csv_files import CsvFiles
from arrivalcast.sources.tables import load_table


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and null count of each column in the history and lookup files."""

    def infer_source_types(source: str) -> DataFrame:
        return infer_types(_load_csv_files(spark, data_dir, source)).select(
            F.lit(source).alias("source"), "*"
        )

    history_types, lookup_types = run_concurrently(
        spark,
        [
            partial(infer_source_types, source)
            for source in ("history_csv", "lookup_csv")
        ],
    )
    return history_types.union(lookup_types)


def history_csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly files into one DataFrame, matching columns by header and inferring their types."""
    return with_inferred_types(_load_csv_files(spark, data_dir, "history_csv"))


def incoming_csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incoming records with the declared schema, rejecting files with missing columns."""
    return ingest.read_deliveries(_load_csv_files(spark, data_dir))


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming file against the declared schema and report all violations."""
    return ingest.check_deliveries(_load_csv_files(spark, data_dir))


def value_conformance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values a typed read would silently set to null, per incoming file and integer column."""
    return audit_integers(_load_csv_files(spark, data_dir), INTEGER_COLUMNS)


def sanitize_and_recast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all incoming values, replace placeholders with null and cast to the declared types."""
    return ingest.rescue_deliveries(_load_csv_files(spark, data_dir))


def _load_csv_files(
    spark: SparkSession, data_dir: str, table: str = "incoming_csv"
) -> CsvFiles:
    return CsvFiles.from_lines(load_table(spark, data_dir, table))
