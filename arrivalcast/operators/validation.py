"""Schema validation that runs before any data is read."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from arrivalcast.errors import SchemaError, VerificationError
from arrivalcast.functions.sql import quoted

# These types are interchangeable during schema validation.
INTEGER_TYPES = {"int", "bigint"}


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], table_name: str
) -> None:
    """Validate the schema, raising a single ``SchemaError`` that lists all missing columns and type mismatches.

    Extra columns are allowed, and integer columns may be either int or bigint.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for column, sql_type in expected_types.items():
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif actual_types[column] not in (
            INTEGER_TYPES if sql_type in INTEGER_TYPES else {sql_type}
        ):
            errors.append(f"{column} is {actual_types[column]} instead of {sql_type}")
    if errors:
        raise SchemaError(
            f"{table_name} does not have the declared schema: {'; '.join(errors)}"
        )


def conform_to_schema(
    df: DataFrame,
    expected_types: Mapping[str, str],
    table_name: str,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Validate the schema, then select the ``keep`` columns and the expected columns cast to their types.

    A bigint value that overflows when cast to int becomes null.
    """
    require_columns(df, expected_types, table_name)
    actual_types = dict(df.dtypes)
    select_exprs = [
        (
            quoted(column)
            if actual_types[column] == sql_type
            else f"try_cast({quoted(column)} AS {sql_type}) AS {quoted(column)}"
        )
        for column, sql_type in expected_types.items()
    ]
    return df.selectExpr(*map(quoted, keep), *select_exprs)


def drop_and_verify_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the given columns and verify that exactly those columns were removed.

    Columns that are not in the DataFrame are ignored.
    """
    columns_to_drop = set(columns)
    result_df = df.drop(*columns_to_drop)
    if undropped_columns := columns_to_drop.intersection(result_df.columns):
        raise VerificationError(
            f"columns survived being dropped: {', '.join(sorted(undropped_columns))}"
        )
    expected_count = sum(column not in columns_to_drop for column in df.columns)
    if len(result_df.columns) != expected_count:
        raise VerificationError(
            f"{len(result_df.columns)} of {len(df.columns)} columns remain instead of {expected_count}"
        )
    return result_df
