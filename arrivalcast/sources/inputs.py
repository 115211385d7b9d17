"""Readers for flights, aircraft, airports and carriers from user-supplied CSV or Parquet paths."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.errors import SchemaError
from arrivalcast.operators.validation import require_columns
from arrivalcast.schema import FLIGHT_TYPES
from arrivalcast.sources.csv_files import CsvFiles, read_by_position, require_files
from arrivalcast.sources.scratch import materialize
from arrivalcast.sources.storage import Location
from arrivalcast.sources.tables import read_table

# Required columns and their types for each lookup table.
PLANE_TYPES = {"tailnum": "string", "manufacturer": "string", "year": "string"}
AIRPORT_TYPES = {
    "iata": "string",
    "city": "string",
    "state": "string",
    "lat": "double",
    "long": "double",
}
CARRIER_TYPES = {"Code": "string", "Description": "string"}


def is_parquet(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Return whether every path is a Parquet file or directory. Anything else is treated as CSV."""
    return all(
        (Location(spark, path).first_file_name() or path).endswith(".parquet")
        for path in paths
    )


def read_flights(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read flight records from Parquet tables, or from yearly CSV files with the 29 columns in order."""
    if is_parquet(spark, paths):
        return read_table(spark, *paths)
    return read_by_position(spark, paths, FLIGHT_TYPES)


def read_planes(spark: SparkSession, path: str) -> DataFrame:
    """Read the aircraft lookup table."""
    return _read_lookup(spark, path, PLANE_TYPES)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup table of airports and their locations."""
    return _read_lookup(spark, path, AIRPORT_TYPES)


def read_carriers(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup table of carrier codes and names."""
    return _read_lookup(spark, path, CARRIER_TYPES)


def _read_lookup(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    require_files(spark, [path])
    if is_parquet(spark, [path]):
        lookup_df = read_table(spark, path)
        require_columns(lookup_df, column_types, path)
        return lookup_df
    csv_files = CsvFiles.read(spark, [path])
    if (
        invalid_file := csv_files.with_missing(list(column_types))
        .filter("size(missing) > 0")
        .first()
    ):
        raise SchemaError(
            f"{invalid_file.file_path} lacks the columns {', '.join(invalid_file.missing)}"
        )
    # Materialize so the CSV is parsed only once and has size statistics for choosing a join strategy.
    return materialize(csv_files.typed(column_types, keep=()))
