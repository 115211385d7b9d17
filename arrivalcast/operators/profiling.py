"""Profiles of a table's gaps and categories. Each takes one scan, however many columns it covers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import to_aliased_columns, quoted, text
from arrivalcast.operators.reshape import (
    aggregate_levels,
    summarize_each,
    add_missing_features,
)

# The mean of a level with no more rows than this is too noisy to compare.
MIN_SUPPORT = 50


def null_profile(rows: DataFrame) -> DataFrame:
    """Per column: its position from 1, its type, the table's row count and its number of nulls."""
    types = dict(rows.dtypes)

    def statistics(column: str) -> dict[str, str]:
        return {
            "position": str(rows.columns.index(column) + 1),
            "data_type": text(types[column]),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({quoted(column)})",
        }

    return summarize_each(rows, rows.columns, statistics, name="column_name")


def count_nulls_by_cause(rows: DataFrame, column: str, cause: str) -> DataFrame:
    """Per value of ``cause``: its rows, those where ``column`` is null, and their share of all such."""
    measures = {
        "row_count": "count(*)",
        "missing_count": f"count_if({quoted(column)} IS NULL)",
    }
    causes = rows.groupBy(quoted(cause)).agg(*to_aliased_columns(measures))
    # Asking for both counts keeps the two uses of the aggregate alike, so the table is scanned once.
    missing = causes.filter("row_count > 0").agg(F.sum("missing_count")).scalar()
    return causes.withColumn("share_of_missing", F.try_divide("missing_count", missing))


def profile_cardinality(
    rows: DataFrame, columns: Sequence[str], relative_error: float = 0.05
) -> DataFrame:
    """Per column: a fixed-size sketch's estimate of its distinct values, and its exact number of nulls."""

    def statistics(column: str) -> dict[str, str]:
        return {
            "cardinality": f"approx_count_distinct({quoted(column)}, {relative_error})",
            "null_count": f"count(*) - count({quoted(column)})",
        }

    return summarize_each(rows, columns, statistics)


def compute_level_means(
    rows: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Per ``feature`` and ``level``, null included: its ``row_count`` and the target's ``mean``."""
    return aggregate_levels(
        rows, columns, {"row_count": "count(*)", "mean": f"avg({quoted(target)})"}
    )


def category_strength(
    rows: DataFrame, columns: Sequence[str], target: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Per column: its size, its gaps, and how far apart the target means of its levels lie.

    Only levels with more than ``min_support`` rows enter ``std_of_means`` and ``range_of_means``;
    both are 0 with fewer than two of them.
    """
    supported = f"if(row_count > {min_support}, mean, NULL)"
    statistics = {
        "cardinality": "count(level)",
        "null_count": "sum(row_count) FILTER (WHERE level IS NULL)",
        "supported_levels": f"count_if(row_count > {min_support})",
        "std_of_means": f"stddev_samp({supported})",
        "range_of_means": f"max({supported}) - min({supported})",
    }
    strength = (
        compute_level_means(rows, columns, target)
        .groupBy("feature")
        .agg(*to_aliased_columns(statistics))
    )
    return add_missing_features(strength, columns, zero=list(statistics))


def compute_numeric_drift(
    training: DataFrame, scoring: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Per column: null share, mean and deviation on both sides, and the shift in training deviations."""

    def side(rows: DataFrame, name: str) -> DataFrame:
        def statistics(column: str) -> dict[str, str]:
            return {
                "side": text(name),
                "null_share": f"try_divide(count(*) - count({quoted(column)}), count(*))",
                "mean": f"avg({quoted(column)})",
                "std": f"stddev_samp({quoted(column)}) * int(min({quoted(column)}) < max({quoted(column)}))",
            }

        return summarize_each(rows, columns, statistics)

    side_by_side = {
        f"{name}_{statistic}": f"max({statistic}) FILTER (WHERE side = '{name}')"
        for statistic in ("null_share", "mean", "std")
        for name in ("train", "score")
    }
    both = (
        side(training, "train")
        .union(side(scoring, "score"))
        .groupBy("feature")
        .agg(*to_aliased_columns(side_by_side))
    )
    return both.selectExpr(
        "*", "try_divide(score_mean - train_mean, train_std) AS mean_shift"
    )
