"""Helpers for building Spark SQL expressions with escaped identifiers and literals."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"array({', '.join(map(text, values))})"


def double(value: float) -> str:
    """Return a SQL double literal that preserves the full precision of ``value``."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and their SQL types."""
    return ", ".join(
        f"{quoted(name)} {sql_type}" for name, sql_type in column_types.items()
    )


def all_not_null(columns: Iterable[str]) -> str:
    """Build a filter requiring all columns to be non-null. Unlike ``dropna``, it supports predicate pushdown."""
    return " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns) or "true"


def struct_array(items: Iterable[Mapping[str, str]]) -> str:
    """Build an array with one struct per mapping of field name to expression."""
    structs = (
        ", ".join(f"{text(field)}, {value}" for field, value in item.items())
        for item in items
    )
    return f"array({', '.join(f'named_struct({fields})' for fields in structs)})"


def records(items: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that explodes each input row into one row per mapping of column name to expression."""
    return f"inline({struct_array(items)})"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of output name to expression."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def split_codegen_methods(expressions: Mapping[str, str]) -> dict[str, str]:
    """Return equivalent expressions that exclude a wide projection from whole-stage code generation.

    The JVM does not JIT-compile methods over 8,000 bytes, a limit that two dozen conversions exceed.
    Adding a single lambda makes Spark generate the projection's code separately, as many small methods.
    """
    return {
        name: (
            expression if index else f"transform(array({expression}), same -> same)[0]"
        )
        for index, (name, expression) in enumerate(expressions.items())
    }
