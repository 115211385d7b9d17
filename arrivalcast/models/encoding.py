"""Feature encoding: standardisation for numeric features and lookup tables for categorical features."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from arrivalcast.functions.sql import (
    double,
    to_aliased_columns,
    quoted,
    text,
    with_columns,
)
from arrivalcast.operators.categories import build_level_indexes, with_one_hot_positions
from arrivalcast.operators.joins import Lookup, join_lookups
from arrivalcast.operators.moments import Moments, compute_complete_case_moments
from arrivalcast.operators.reshape import aggregate_levels
from arrivalcast.session import run_concurrently
from arrivalcast.sources.scratch import materialize
from arrivalcast.sources.tables import create_stats_table, write_table

LEVELS_SCHEMA = "feature string, level string, level_index int, value double"

# Target encoding smoothing: the number of zero-effect pseudo-observations added to each level.
_SMOOTHING_ROWS = 50


class Scale(NamedTuple):
    """The training mean and sample standard deviation of a numeric feature; 0 where undefined."""

    mean: float
    deviation: float

    def of(self, column: str) -> str:
        """Return a SQL expression for the column's z-score, or 0 if it was constant in training."""
        return (
            f"({quoted(column)} - {double(self.mean)}) / {double(self.deviation)}"
            if self.deviation
            else "0D"
        )


@dataclass(frozen=True, eq=False)
class Encoding:
    """Feature encoding fitted on ``row_count`` rows.

    ``levels`` maps each categorical level to a ``value``, and ``fallbacks`` holds each feature's value for null and
    unseen levels. ``sizes`` holds each feature's cardinality. Levels stay in a DataFrame and are applied with a join,
    so there is no limit on cardinality.
    """

    row_count: int
    scales: Mapping[str, Scale]
    sizes: Mapping[str, int]
    fallbacks: Mapping[str, float]
    levels: DataFrame

    @classmethod
    def by_effect(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        label: str,
    ) -> "Encoding":
        """Fit a target encoding that maps each level, including null, to its mean label minus the global mean.

        Under squared error, the optimal split of a set of levels is a threshold on this ordering. Rare levels are
        shrunk towards zero so that trees do not overfit them.
        """
        spark = df.sparkSession

        def compute_level_sums() -> DataFrame:
            if not categorical_cols:
                return create_stats_table(
                    spark,
                    [],
                    "feature string, level string, row_count bigint, total double",
                )
            agg_exprs = {
                "row_count": "count(*)",
                "total": f"sum(double({quoted(label)}))",
            }
            return materialize(aggregate_levels(df, categorical_cols, agg_exprs))

        moments, sums_df = run_concurrently(
            spark,
            [
                lambda: compute_complete_case_moments(df, [*numeric_cols, label]),
                compute_level_sums,
            ],
        )
        effect_expr = f"(total - row_count * {double(moments.mean[-1])}) / (row_count + {_SMOOTHING_ROWS})"
        levels_df = sums_df.selectExpr(
            "feature", "level", "int(NULL) AS level_index", f"{effect_expr} AS value"
        )
        sizes = dict.fromkeys(categorical_cols, 0)
        fallbacks = dict.fromkeys(categorical_cols, 0.0)
        summary_cols = to_aliased_columns(
            {"size": "count(level)", "fallback": "sum(if(level IS NULL, value, 0))"}
        )
        for feature, size, fallback in (
            levels_df.groupBy("feature").agg(*summary_cols).collect()
        ):
            sizes[feature], fallbacks[feature] = size, fallback
        return cls(
            moments.count,
            scales_from_moments(moments, numeric_cols),
            sizes,
            fallbacks,
            levels_df.filter("level IS NOT NULL"),
        )

    def standardized(self, column: str) -> str:
        """Return a SQL expression that standardises a numeric feature."""
        return self.scales[column].of(column)

    def with_level_values(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return ``df`` joined to the level lookups, and a SQL expression for each encoded categorical feature."""
        join_keys = {feature: f"_level_{i}" for i, feature in enumerate(self.sizes)}
        lookups = [
            Lookup(
                self.levels.filter(f"feature = {text(feature)}")
                .select("level", "value")
                .toDF(key, f"{key}_is"),
                key,
            )
            for feature, key in join_keys.items()
        ]
        keyed_df = with_columns(
            df,
            {key: f"string({quoted(feature)})" for feature, key in join_keys.items()},
        )
        value_exprs = [
            f"coalesce({key}_is, {double(self.fallbacks[feature])})"
            for feature, key in join_keys.items()
        ]
        return join_lookups(keyed_df, lookups), value_exprs


def fit_scales(df: DataFrame, numeric_cols: Sequence[str]) -> dict[str, Scale]:
    """Fit a ``Scale`` per column, using only rows where none of the columns is missing."""
    return scales_from_moments(
        compute_complete_case_moments(df, numeric_cols), numeric_cols
    )


def scales_from_moments(
    moments: Moments, numeric_cols: Iterable[str]
) -> dict[str, Scale]:
    """Build a ``Scale`` for each of the given columns from precomputed moments."""
    mean_std_pairs = zip(
        np.nan_to_num(moments.mean).tolist(), np.nan_to_num(moments.deviation).tolist()
    )
    scales = dict(zip(moments.columns, mean_std_pairs))
    return {column: Scale(*scales[column]) for column in numeric_cols}


def level_positions(
    levels_df: DataFrame, sizes: Mapping[str, int], start: int
) -> DataFrame:
    """Add each level's ``name`` and its ``position`` in a feature vector whose one-hot blocks begin at ``start``."""
    offsets = accumulate(sizes.values(), initial=start)
    when_clauses = (
        f"WHEN {text(feature)} THEN {offset}" for feature, offset in zip(sizes, offsets)
    )
    position_expr = (
        f"level_index + CASE feature {' '.join(when_clauses)} END"
        if sizes
        else "level_index"
    )
    return levels_df.selectExpr(
        "*", f"{position_expr} AS position", "concat(feature, '=', level) AS name"
    )


def with_feature_vectors(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    names_path: str,
) -> DataFrame:
    """Add standardised numeric features (``x0`` onwards), active one-hot indices (``ones``) and the vector ``width``.

    Also writes a table mapping each ``position`` to its ``name`` to ``names_path``, and records that path in the
    metadata of ``ones``.
    """
    spark = df.sparkSession
    scales, indexes_df = run_concurrently(
        spark,
        [
            lambda: fit_scales(df, numeric_cols),
            lambda: materialize(build_level_indexes(df, categorical_cols)),
        ],
    )
    cardinalities = dict(
        indexes_df.filter("level IS NULL").select("feature", "level_index").collect()
    )
    sizes = {feature: cardinalities[feature] for feature in categorical_cols}
    levels_df = level_positions(
        indexes_df.filter("level IS NOT NULL"), sizes, len(numeric_cols)
    )
    numeric_names_df = create_stats_table(
        spark, enumerate(numeric_cols), "position int, name string"
    )
    write_table(
        numeric_names_df.union(levels_df.select(numeric_names_df.columns)), names_path
    )
    scaled_df = df.selectExpr(
        "*",
        *(
            f"{scales[column].of(column)} AS x{i}"
            for i, column in enumerate(numeric_cols)
        ),
    )
    encoded_df = with_one_hot_positions(
        scaled_df,
        indexes_df,
        {column: quoted(column) for column in categorical_cols},
        len(numeric_cols),
    )
    return encoded_df.select(*scaled_df.columns, "ones", "width").withMetadata(
        "ones", {"names": names_path}
    )
