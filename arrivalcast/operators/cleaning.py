"""Cleaning operators for string columns, each applied in a single projection."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from arrivalcast.functions.sql import quoted, with_columns
from arrivalcast.functions.text import sanitize_text


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces in the given columns."""
    return with_columns(df, {column: f"trim({quoted(column)})" for column in columns})


def sanitize(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim strings and replace the ``None`` placeholder with null. Defaults to all string columns."""
    if columns is None:
        columns = [column for column, sql_type in df.dtypes if sql_type == "string"]
    return with_columns(
        df, {column: sanitize_text(quoted(column)) for column in columns}
    )
