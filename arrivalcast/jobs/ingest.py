"""Ingest yearly history files and delivered files as typed flight records."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.functions.sql import to_aliased_columns
from arrivalcast.reporting import Tally
from arrivalcast.schema import FLIGHT_COLUMNS, FLIGHT_TYPES
from arrivalcast.sources.csv_checks import check_schema
from arrivalcast.sources.csv_files import CsvFiles, read_by_position
from arrivalcast.sources.inputs import is_parquet
from arrivalcast.sources.scratch import materialize, temporary_folder
from arrivalcast.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def load_history(
    spark: SparkSession, paths: Sequence[str], output_path: str
) -> DataFrame:
    """Load yearly CSV files, optionally compressed, into one typed Parquet table at ``output_path``."""
    with temporary_folder(spark) as temp_dir:
        metrics = Tally(
            read_by_position(spark, paths, FLIGHT_TYPES, temp_dir), {"rows": "count(*)"}
        )
        flights = write_table(metrics.rows, output_path)
    log.info(
        "loaded %s flights as %s",
        f"{metrics.result()['rows']:,}",
        flights.schema.simpleString(),
    )
    return flights


@contextmanager
def stored_flights(spark: SparkSession, paths: Sequence[str]) -> Iterator[DataFrame]:
    """Yield Parquet-backed flights for repeated reads. CSV input is parsed once into a temporary table."""
    if is_parquet(spark, paths):
        yield read_table(spark, *paths)
    else:
        with temporary_folder(spark) as temp_dir:
            yield load_history(spark, paths, temp_dir)


def read_deliveries(files: CsvFiles, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """Return typed records from files that have all flight columns, logging a warning for each rejected file."""
    reason_expr = "if(readable, concat('lacks the columns ', array_join(missing, ', ')), 'is unreadable')"
    rejected_files = (
        files.with_missing(FLIGHT_COLUMNS)
        .filter("size(missing) > 0")
        .selectExpr("file_path", reason_expr)
    )
    for path, reason in rejected_files.toLocalIterator():
        log.warning("refused %s, which %s", path, reason)
    return files.having(FLIGHT_COLUMNS).typed(FLIGHT_TYPES, keep)


def rescue_deliveries(files: CsvFiles) -> DataFrame:
    """Return all records from all files, removing padding and null placeholders before casting.

    Missing columns and unparseable numbers become null.
    """
    return files.typed(FLIGHT_TYPES, tidy=True)


def check_deliveries(files: CsvFiles) -> DataFrame:
    """Validate files against the flight schema, logging one warning per invalid file with all its violations."""
    status_df = materialize(check_schema(files, FLIGHT_TYPES))
    violation_exprs = {
        status: f"array_join(sort_array(collect_set(column_name) FILTER (WHERE status = '{status}')), ', ')"
        for status in ("missing", "mismatch")
    }
    invalid_files = (
        status_df.filter("NOT file_passes")
        .groupBy("file_name")
        .agg(*to_aliased_columns(violation_exprs))
    )
    for file_name, missing, mismatched in invalid_files.toLocalIterator():
        log.warning(
            "%s fails the schema check; missing: %s; not integers: %s",
            file_name,
            missing or "none",
            mismatched or "none",
        )
    return status_df
