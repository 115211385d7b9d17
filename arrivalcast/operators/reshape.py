"""Aggregate many columns in a single scan instead of running one job per column."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import to_aliased_columns, quoted, struct_array, text
from arrivalcast.sources.tables import create_stats_table


def summarize_each(
    df: DataFrame,
    features: Sequence[str],
    build_agg_exprs: Callable[[str], Mapping[str, str]],
    name: str = "feature",
) -> DataFrame:
    """Return one row per feature, with the aggregates that ``build_agg_exprs`` defines for it.

    Uses a single global aggregation, so an empty input still produces a row for every feature.
    """
    summaries_expr = struct_array(
        {name: text(feature), **build_agg_exprs(feature)} for feature in features
    )
    return df.selectExpr(f"{summaries_expr} AS summaries").selectExpr(
        "inline(summaries)"
    )


def aggregate_values(
    df: DataFrame,
    feature_exprs: Mapping[str, str],
    agg_exprs: Mapping[str, str],
    name: str,
) -> DataFrame:
    """Unpivot the feature expressions and aggregate by ``feature`` and value, including null.

    The expressions must have the same type. Their values are returned in the column ``name``.
    """
    stack_args = ", ".join(
        f"{index}, {expr}" for index, expr in enumerate(feature_exprs.values())
    )
    stacked_df = df.selectExpr(
        "*", f"stack({len(feature_exprs)}, {stack_args}) AS (_slot, _value)"
    )
    cases = " ".join(
        f"WHEN {index} THEN {text(feature)}"
        for index, feature in enumerate(feature_exprs)
    )
    summary_df = stacked_df.groupBy("_slot", "_value").agg(
        *to_aliased_columns(agg_exprs)
    )
    return summary_df.selectExpr(
        f"CASE _slot {cases} ELSE '' END AS feature",
        f"_value AS {name}",
        *map(quoted, agg_exprs),
    )


def aggregate_levels(
    df: DataFrame, columns: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate by ``feature`` and ``level`` (the column value cast to string, including null)."""
    return aggregate_values(
        df,
        {column: f"string({quoted(column)})" for column in columns},
        agg_exprs,
        "level",
    )


def add_missing_features(
    summary_df: DataFrame, features: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Add missing features to a summary with at most one row per feature. Nulls in the ``zero`` columns become 0."""
    features_df = create_stats_table(
        summary_df.sparkSession, zip(features), "feature string"
    )
    joined_df = features_df.join(F.broadcast(summary_df), "feature", "left")
    return joined_df.fillna(0, list(zero)) if zero else joined_df
