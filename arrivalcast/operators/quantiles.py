"""Order statistics for numeric columns. NaN is treated as null.

Exact statistics are computed from value counts. Delays, distances and ages have such low cardinality that
counting them is cheaper than building a quantile sketch, and the result does not depend on partitioning.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import to_aliased_columns, quoted
from arrivalcast.operators.ranking import with_running_total
from arrivalcast.operators.reshape import aggregate_values, add_missing_features

PERCENTS = (1, 25, 50, 75, 95, 99)

# Integers are bucketed by their upper 16 bits: at most 65,536 buckets of at most 65,536 values.
_BLOCK_BITS = 16

# Values of any magnitude are ranked in log-scale buckets, with this many buckets per factor of e.
_BLOCKS_PER_MAGNITUDE = 256

_INTEGER_TYPES = {"tinyint", "smallint", "int"}


def compute_lower_median(
    rows: DataFrame, column: str, weight: str = "1"
) -> int | float | None:
    """Return the smallest value with at least half of the non-null values at or below it, or None if there are none.

    Integers near zero are counted individually and the rest by bucket, which bounds the data collected
    to the driver. A second pass is needed only if the median falls in one of those buckets.
    """
    if _get_common_numeric_type(rows, [column]) != "int":
        counts_df = _with_cumulative_counts(_count_values(rows, [column], weight))
        return (
            counts_df.filter("2 * (preceding + copies) >= total")
            .agg(F.min("value"))
            .first()[0]
        )
    values_df = rows.selectExpr(
        f"int({quoted(column)}) AS value", f"{weight} AS weight"
    ).filter("value IS NOT NULL")
    bucket_size = 1 << _BLOCK_BITS
    near_zero = f"value BETWEEN {-bucket_size} AND {bucket_size - 1}"
    bucket_starts, cumulative_counts = _compute_cumulative_counts(
        values_df, f"if({near_zero}, value, value - pmod(value, {bucket_size}))"
    )
    if not bucket_starts:
        return None
    rank = (cumulative_counts[-1] + 1) // 2
    index = bisect_left(cumulative_counts, rank)
    start = bucket_starts[index]
    if -bucket_size <= start < bucket_size:
        return start
    rank -= cumulative_counts[index - 1] if index else 0
    bucket_values, cumulative_counts = _compute_cumulative_counts(
        values_df.filter(f"value BETWEEN {start} AND {start + bucket_size - 1}"),
        "value",
    )
    return bucket_values[bisect_left(cumulative_counts, rank)]


def _compute_cumulative_counts(
    values_df: DataFrame, bucket_expr: str
) -> tuple[list[int], list[int]]:
    counts = sorted(values_df.groupBy(F.expr(bucket_expr)).sum("weight").collect())
    return [start for start, _ in counts], list(
        accumulate(count for _, count in counts)
    )


def summarize_percentiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return ``value_count``, ``min_value``, the nearest-rank percentiles and ``max_value`` for each column."""
    agg_exprs = {
        "value_count": "sum(copies)",
        "min_value": "min(value)",
        **{
            f"p{p}": f"min(value) FILTER (WHERE 100 * (preceding + copies) >= {p} * total)"
            for p in percentiles
        },
        "max_value": "max(value)",
    }
    summary_df = (
        _with_cumulative_counts(_count_values(rows, columns))
        .groupBy("feature")
        .agg(*to_aliased_columns(agg_exprs))
    )
    return add_missing_features(summary_df, columns, zero=["value_count"])


def summarize_percentiles_by_group(
    rows: DataFrame,
    column: str,
    group_column: str,
    percentiles: Sequence[int] = PERCENTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the ``summarize_percentiles`` statistics per group, plus a grand total row flagged ``overall``.

    Percentiles are approximated with mergeable sketches, which suits high-cardinality columns. Each is an observed
    value, with a relative rank error of at most ``1 / accuracy`` within its group.
    """
    values_df = rows.selectExpr(
        quoted(group_column),
        f"{_value(column, _get_common_numeric_type(rows, [column]))} AS _value",
    )
    agg_exprs = {
        "overall": f"grouping({quoted(group_column)}) = 1",
        "value_count": "count(_value)",
        "min_value": "min(_value)",
        "max_value": "max(_value)",
        "_at": f"percentile_approx(_value, array({', '.join(f'{p / 100}D' for p in percentiles)}), {accuracy})",
    }
    summary_df = values_df.rollup(quoted(group_column)).agg(
        *to_aliased_columns(agg_exprs)
    )
    percentile_exprs = (f"_at[{index}] AS p{p}" for index, p in enumerate(percentiles))
    return summary_df.selectExpr(
        quoted(group_column),
        "overall",
        "value_count",
        "min_value",
        *percentile_exprs,
        "max_value",
    )


def box_statistics(
    rows: DataFrame, columns: Sequence[str], reach: float = 1.5
) -> DataFrame:
    """Return box plot statistics for each column: interpolated quartiles, whiskers and outlier counts.

    Outliers lie more than ``reach`` times the interquartile range below Q1 or above Q3.
    """
    counts_df = _count_values(rows, columns)
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles_df = (
        _with_cumulative_counts(counts_df)
        .groupBy("feature")
        .agg(
            *to_aliased_columns(
                {q: _interpolated_quantile_expr(p) for q, p in probabilities.items()}
            )
        )
    )
    lower_fence = f"q1 - {reach} * (q3 - q1)"
    upper_fence = f"q3 + {reach} * (q3 - q1)"
    agg_exprs = {
        "low_whisker": f"min(value) FILTER (WHERE value BETWEEN {lower_fence} AND {upper_fence})",
        "high_whisker": f"max(value) FILTER (WHERE value BETWEEN {lower_fence} AND {upper_fence})",
        "low_outliers": f"sum(copies) FILTER (WHERE value < {lower_fence})",
        "high_outliers": f"sum(copies) FILTER (WHERE value > {upper_fence})",
    }
    # Safe to broadcast: the quartiles have one row per column, regardless of the input size.
    box_stats_df = (
        counts_df.join(F.broadcast(quartiles_df), "feature")
        .groupBy("feature", *probabilities)
        .agg(*to_aliased_columns(agg_exprs))
    )
    return add_missing_features(
        box_stats_df, columns, zero=["low_outliers", "high_outliers"]
    )


def _get_common_numeric_type(rows: DataFrame, columns: Sequence[str]) -> str:
    """Return the narrowest of int, bigint and double that can hold the values of all the columns."""
    types = {sql_type for _, sql_type in rows.select(*map(quoted, columns)).dtypes}
    return (
        "int"
        if types <= _INTEGER_TYPES
        else "bigint" if types <= {*_INTEGER_TYPES, "bigint"} else "double"
    )


def _value(column: str, sql_type: str) -> str:
    cast_expr = f"{sql_type}({quoted(column)})"
    return f"nanvl({cast_expr}, NULL)" if sql_type == "double" else cast_expr


def _count_values(
    rows: DataFrame, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    sql_type = _get_common_numeric_type(rows, columns)
    counts_df = aggregate_values(
        rows,
        {c: _value(c, sql_type) for c in columns},
        {"copies": f"sum({weight})"},
        "value",
    )
    return counts_df.filter("value IS NOT NULL")


def _with_cumulative_counts(counts_df: DataFrame) -> DataFrame:
    # The natural log of a finite positive double lies between -750 and 750.
    bucket_expr = f"coalesce(rint(sign(value) * (750 + ln(abs(double(value)))) * {_BLOCKS_PER_MAGNITUDE}), 0D)"
    return with_running_total(counts_df, "feature", bucket_expr, "value", "copies")


def _interpolated_quantile_expr(probability: float) -> str:
    position = f"(double(total - 1) * {probability})"
    lower = f"double(min(value) FILTER (WHERE preceding + copies > floor({position})))"
    upper = f"double(min(value) FILTER (WHERE preceding + copies > ceil({position})))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
