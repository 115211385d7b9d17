"""Helpers for building column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Used directly in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_sums(values: Column) -> Column:
    """Compute prefix sums of an integer array with a Hillis-Steele scan: O(n log n), versus O(n^2) for appending."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            add_shifted,
        )

    return let(values, scan)


def tokenize_lowercase(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a column that is evaluated only once per row.

    Predicate pushdown would inline a plain projection into every downstream filter on it. A generator prevents that.
    """
    return df.withColumn(name, F.explode(F.array(value)))
