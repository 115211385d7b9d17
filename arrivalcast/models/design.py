"""Sufficient statistics for least squares, computed by aggregation.

No feature vectors are built. The dot products of a one-hot column with the numeric columns are sums over that level's
rows, and its dot products with other one-hot columns are co-occurrence counts. Only observed level pairs are stored,
so the statistics grow with cardinality rather than row count.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from arrivalcast.functions.sql import double, to_aliased_columns, quoted, records
from arrivalcast.models.data import Inputs
from arrivalcast.operators.moments import (
    Moments,
    find_shift_values,
    compute_grouped_moments,
)
from arrivalcast.session import run_concurrently


@dataclass(frozen=True, eq=False)
class Design:
    """Sparse Gram matrix: the sum of v v' over all rows, for v = (1, numeric features, label, one-hot levels).

    ``levels`` lists ``feature`` and ``level`` in code point order. Each row of ``totals`` sums the dense part of v for
    one level. ``pairs`` holds two rows of indices into ``levels``, and ``joint`` holds each pair's co-occurrence count.
    """

    numeric: Moments
    levels: pd.DataFrame
    totals: np.ndarray
    pairs: np.ndarray
    joint: np.ndarray

    def __add__(self, other: "Design") -> "Design":
        """Merge the statistics of two groups from the same aggregation."""
        sums = {
            name: getattr(self, name) + getattr(other, name)
            for name in ("numeric", "totals", "joint")
        }
        return replace(self, **sums)

    @property
    def count(self) -> int:
        return self.numeric.count

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the Gram matrix by a vector."""
        dense, sparse = np.split(vector, [len(self.numeric.sums)])
        level_products = self.totals @ dense + self.totals[:, 0] * sparse
        for row_idx, col_idx in (self.pairs, self.pairs[::-1]):
            level_products += np.bincount(
                row_idx, self.joint * sparse[col_idx], len(sparse)
            )
        return np.concatenate(
            [self.numeric.sums @ dense + sparse @ self.totals, level_products]
        )


def compute_designs(
    df: DataFrame, inputs: Inputs, group_expr: str | None = None
) -> dict[Hashable, Design]:
    """Compute a ``Design`` per group of usable rows, keyed as in ``compute_grouped_moments``.

    All groups share the same levels and pairs.
    """
    numeric_cols = (*inputs.numeric, inputs.label)
    shifts = find_shift_values(df, numeric_cols)

    def collect_level_sums() -> pd.DataFrame:
        if not inputs.categorical:
            return pd.DataFrame(
                columns=["part", "a", "a_value", "b", "b_value", "row_count", "totals"]
            )
        sums_df = _level_sums(
            inputs.usable(df),
            inputs.categorical,
            dict(zip(numeric_cols, shifts)),
            group_expr or "0",
        )
        return sums_df.toArrow().to_pandas()

    group_moments, pair_stats = run_concurrently(
        df.sparkSession,
        [
            lambda: compute_grouped_moments(df, numeric_cols, group_expr, shifts),
            collect_level_sums,
        ],
    )
    sides = [
        pd.MultiIndex.from_frame(pair_stats[[side, f"{side}_value"]]) for side in "ab"
    ]
    level_index = sides[0].unique().sort_values()
    levels = pd.DataFrame(
        [(inputs.categorical[i], value) for i, value in level_index],
        columns=["feature", "level"],
    )
    a_idx, b_idx = (level_index.get_indexer(side) for side in sides)
    pair_codes, pair_idx = np.unique(
        a_idx * len(level_index) + b_idx, return_inverse=True
    )
    pairs = np.array(np.divmod(pair_codes, max(len(level_index), 1)))

    def build_design(key: Hashable, moments: Moments) -> Design:
        in_group = (
            np.ones(len(pair_stats), bool)
            if group_expr is None
            else (pair_stats["part"] == key).to_numpy(bool)
        )
        diagonal = in_group & (a_idx == b_idx)
        off_diagonal = in_group & (a_idx != b_idx)
        totals = np.zeros((len(level_index), len(moments.sums)))
        joint_counts = np.zeros(len(pair_codes))
        totals[a_idx[diagonal]] = np.reshape(
            pair_stats["totals"][diagonal].tolist(), (-1, len(moments.sums))
        )
        joint_counts[pair_idx[off_diagonal]] = pair_stats["row_count"][off_diagonal]
        return Design(moments, levels, totals, pairs, joint_counts)

    return {key: build_design(key, moments) for key, moments in group_moments.items()}


def _level_sums(
    df: DataFrame,
    categorical_cols: Sequence[str],
    shifts: Mapping[str, float],
    group_expr: str,
) -> DataFrame:
    """Compute ``row_count`` per group and level pair (a, b), plus the level's ``totals`` where a equals b.

    Rows are pre-aggregated to one per combination of levels before being exploded into pairs.
    """
    sum_exprs = {"_count": "double(count(*))"} | {
        f"_sum_{i}": f"sum({quoted(column)} - {double(shift)})"
        for i, (column, shift) in enumerate(shifts.items())
    }
    aggregated_df = (
        df.selectExpr("*", f"{group_expr} AS _part")
        .groupBy("_part", *map(quoted, categorical_cols))
        .agg(*to_aliased_columns(sum_exprs))
    )
    level_exprs = [f"string({quoted(column)})" for column in categorical_cols]
    pairs_expr = records(
        {"a": str(a), "a_value": a_expr, "b": str(b), "b_value": b_expr}
        for (a, a_expr), (b, b_expr) in combinations_with_replacement(
            enumerate(level_exprs), 2
        )
    )
    totals_expr = f"array({', '.join(f'sum({name})' for name in sum_exprs)})"
    return (
        aggregated_df.selectExpr("_part AS part", *sum_exprs, pairs_expr)
        .where("a_value IS NOT NULL AND b_value IS NOT NULL")
        .groupBy("part", "a", "a_value", "b", "b_value")
        .agg(
            *to_aliased_columns(
                {
                    "row_count": "sum(_count)",
                    "totals": f"if(a = b, {totals_expr}, NULL)",
                }
            )
        )
    )
