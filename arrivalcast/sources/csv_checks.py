"""CSV column checks: type inference, schema validation and invalid value counts.

Each check inspects every field in a single scan, aggregating a few counts per file and column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import to_aliased_columns, text
from arrivalcast.functions.text import (
    is_decimal,
    parse_plain_integer,
    parse_strict_integer,
)
from arrivalcast.sources.csv_files import NULL_MARKERS, CsvFiles

_VALUE_KINDS = ("int", "bigint", "decimal", "padded", "text")
_NARROWEST_TYPE = """
    CASE WHEN value_count = 0 OR padded_count + text_count > 0 THEN 'string'
         WHEN decimal_count > 0 THEN 'double'
         WHEN bigint_count > 0 THEN 'bigint'
         ELSE 'int' END"""


def profile_columns(files: CsvFiles) -> DataFrame:
    """Return one row per file and header column, counting its values by their narrowest matching kind.

    The kinds are ``int``, ``bigint``, ``decimal``, ``padded`` (a space-padded int) and ``text``.
    ``repeated`` flags a column whose name duplicates an earlier one in the header.
    """
    count_exprs = {
        f"{kind}_count": f"count_if(kind = {index})"
        for index, kind in enumerate(_VALUE_KINDS)
    }
    counts_df = (
        files.records.selectExpr(
            "file_no", "plain", "posexplode_outer(fields) AS (place, value)"
        )
        .selectExpr("file_no", "place", f"{_kind_index_expr('value')} AS kind")
        .groupBy("file_no", "place")
        .agg(*to_aliased_columns({"field_count": "count(*)", **count_exprs}))
    )
    columns_df = files.headers.selectExpr(
        "*", "posexplode(header) AS (place, column_name)"
    )
    return columns_df.join(counts_df, ["file_no", "place"], "left").selectExpr(
        "file_no",
        "file_name",
        "place + 1 AS position",
        "column_name",
        "array_position(header, column_name) <= place AS repeated",
        # Every record has a first field, so the maximum field count equals the file's record count.
        "coalesce(max(field_count) OVER (PARTITION BY file_no), 0) AS record_count",
        f"coalesce({' + '.join(count_exprs)}, 0) AS value_count",
        *(
            f"coalesce({count_column}, 0) AS {count_column}"
            for count_column in count_exprs
        ),
    )


def infer_types(files: CsvFiles) -> DataFrame:
    """Infer the narrowest type (int, bigint, double or string) that fits all values, per file and column."""
    return profile_columns(files).selectExpr(
        "file_name",
        "position",
        "column_name",
        f"{_NARROWEST_TYPE} AS inferred_type",
        "record_count",
        "record_count - value_count AS null_count",
    )


def with_inferred_types(files: CsvFiles) -> DataFrame:
    """Return all records as one DataFrame, casting each column to the narrowest type that fits every file."""
    profile_df = profile_columns(files).filter("NOT repeated")
    sum_exprs = {
        name: f"sum({name})" for name in profile_df.columns if name.endswith("_count")
    }
    merged_df = profile_df.groupBy("column_name").agg(
        *to_aliased_columns({"position": "min(position)", **sum_exprs})
    )
    schema = sorted(
        merged_df.selectExpr("position", "column_name", _NARROWEST_TYPE).collect()
    )
    return files.typed({name: sql_type for _, name, sql_type in schema}, keep=())


def audit_integers(files: CsvFiles, columns: Sequence[str]) -> DataFrame:
    """Count the values that fail to parse as int, and those that trimming would fix, per file and integer column."""
    profile_df = profile_columns(files).filter(
        ~F.col("repeated") & F.col("column_name").isin(*columns)
    )
    return profile_df.selectExpr(
        "file_name",
        "column_name",
        "record_count",
        "record_count - value_count AS null_count",
        "value_count - int_count AS bad_count",
        "padded_count",
    )


def check_schema(files: CsvFiles, expected_schema: Mapping[str, str]) -> DataFrame:
    """Report the ``status`` of each expected or actual column per file, and whether the file passes validation.

    A column is ``ok``, ``widened`` (needs 64 bits), ``mismatch``, ``missing`` or ``extra``. A file
    passes if no column is missing or mismatched. ``expected_schema`` supports the types int and string.
    """
    int_columns = [
        column for column, sql_type in expected_schema.items() if sql_type == "int"
    ]
    status = (
        F.when(~F.col("column_name").isin(*expected_schema), "extra")
        .when(
            ~F.col("column_name").isin(*int_columns)
            | F.expr("value_count = int_count"),
            "ok",
        )
        .when(F.expr("value_count = int_count + bigint_count"), "widened")
        .otherwise("mismatch")
    )
    present_df = (
        profile_columns(files)
        .filter("NOT repeated")
        .select("file_no", "file_name", "column_name", status)
    )
    missing_df = files.with_missing(list(expected_schema)).selectExpr(
        "file_no", "file_name", "explode(missing)", "'missing'"
    )
    return (
        present_df.union(missing_df)
        .toDF("file_no", "file_name", "column_name", "status")
        .selectExpr(
            "*",
            "every(status NOT IN ('missing', 'mismatch')) OVER (PARTITION BY file_no) AS file_passes",
        )
        .drop("file_no")
    )


def _kind_index_expr(value: str) -> str:
    """Build a SQL expression for a value's index in ``_VALUE_KINDS``, or null for a null marker.

    The first two conditions are cheap and match most values.
    """
    rules = [
        (f"plain AND {parse_plain_integer(value)} IS NOT NULL", "int"),
        (f"{value} >= 'A'", "text"),
        (f"{parse_strict_integer(value)} IS NOT NULL", "int"),
        (f"{parse_strict_integer(value, 'bigint')} IS NOT NULL", "bigint"),
        (is_decimal(value), "decimal"),
        (f"{parse_strict_integer(f'trim({value})')} IS NOT NULL", "padded"),
        (f"{value} IS NOT NULL", "text"),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN {_VALUE_KINDS.index(kind)}" for condition, kind in rules
    )
    return f"CASE WHEN {value} IN ({', '.join(map(text, NULL_MARKERS))}) THEN NULL {when_clauses} END"
