"""Single-pass means, standard deviations, covariances and correlations of numeric columns.

NaN is treated as null throughout. Each column is shifted by one of its own values, so a large offset
causes no loss of precision and a constant column has a variance of exactly zero.
"""

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from arrivalcast.functions.sql import double, quoted
from arrivalcast.operators.reshape import summarize_each

# A variance this small relative to the mean square is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13

_SHIFT_CANDIDATES = 25


@dataclass(frozen=True, eq=False)
class Moments:
    """Cross-product sums over the rows with no nulls in ``columns``. Undefined statistics are NaN.

    ``anchor`` holds each column's shift value. ``sums`` is the sum of v v' for v = (1, row - anchor), so it
    contains the row count, the column sums and every cross product. Moments of disjoint sets of rows can be
    added if they share the same ``anchor``.
    """

    columns: tuple[Hashable, ...]
    anchor: np.ndarray
    sums: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return replace(self, sums=self.sums + other.sums)

    @property
    def count(self) -> int:
        return int(self.sums[0, 0])

    @property
    def mean(self) -> np.ndarray:
        return self.anchor + _safe_divide(self.sums[0, 1:], self.count)

    @cached_property
    def scatter(self) -> np.ndarray:
        """The scatter matrix: sums of products of deviations from the mean."""
        totals = self.sums[0, 1:]
        products = self.sums[1:, 1:]
        with np.errstate(invalid="ignore"):
            scatter = products - _safe_divide(np.outer(totals, totals), self.count)
        is_constant = np.diag(scatter) <= _ROUNDING_TOLERANCE * np.diag(products)
        scatter[is_constant, :] = scatter[:, is_constant] = 0.0
        return scatter

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance matrix."""
        return _safe_divide(self.scatter, self.count - 1)

    @property
    def deviation(self) -> np.ndarray:
        """The sample standard deviations."""
        return np.sqrt(_safe_divide(np.diag(self.scatter), self.count - 1))

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix."""
        sum_squares = np.diag(self.scatter)
        return np.clip(
            _safe_divide(self.scatter, np.sqrt(np.outer(sum_squares, sum_squares))),
            -1.0,
            1.0,
        )


@dataclass(frozen=True, eq=False)
class ColumnStats:
    """Each column's mean and standard deviation over its non-null values, plus the complete-case moments."""

    complete: Moments
    mean: np.ndarray
    deviation: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        """The complete-case correlation matrix, scaled by the per-column standard deviations."""
        return self.complete.correlation * np.outer(self.deviation, self.deviation)


def compute_complete_case_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments over the rows with no nulls in ``columns``."""
    return compute_grouped_moments(df, columns, group=None)[None]


def compute_grouped_moments(
    df: DataFrame,
    columns: Sequence[str],
    group: str | None,
    shifts: np.ndarray | None = None,
) -> dict[Hashable, Moments]:
    """Compute complete-case moments for each value of ``group``, a low-cardinality SQL expression.

    If ``group`` is None, the result has a single entry keyed by None.
    """
    complete_df = df.filter(is_complete_expr(df, columns))
    if shifts is None:
        shifts = find_shift_values(complete_df, columns)
    return {
        key: _build_moments(columns, shifts, row)
        for key, row in _summed(complete_df, columns, shifts, group).items()
    }


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> ColumnStats:
    """Compute means and standard deviations from all non-null values, and correlations from complete cases."""
    shifts = find_shift_values(df, columns)
    group_sums = _summed(df, columns, shifts, is_complete_expr(df, columns))
    means, stddevs = [], []
    for i, column in enumerate(columns):
        sums = np.zeros((2, 2))
        for row in group_sums.values():
            sums += [
                [row.counts[i], row.totals[i]],
                [row.totals[i], _build_cross_product_matrix(row)[i, i]],
            ]
        column_moments = Moments((column,), shifts[i : i + 1], sums)
        means.extend(column_moments.mean)
        stddevs.extend(column_moments.deviation)
    return ColumnStats(
        _build_moments(columns, shifts, group_sums.get(True)),
        np.array(means),
        np.array(stddevs),
    )


def profile_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_count``, ``mean``, sample ``std``, population ``skewness`` and excess ``kurtosis`` per column.

    All are derived from four power sums. Spark's built-in functions keep three times as many aggregation
    buffer values and divide for each one, which pushes a wide profile out of whole-stage codegen.
    """
    shifts = dict(zip(columns, find_shift_values(df, columns)))

    def build_moment_exprs(column: str) -> dict[str, str]:
        offset = quoted(column)
        raw_moments = {
            f"m{k}": f"try_divide(sum({' * '.join([offset] * k)}), count({offset}))"
            for k in (1, 2, 3, 4)
        }
        return {
            "value_count": f"count({offset})",
            "anchor": double(shifts[column]),
            **raw_moments,
        }

    shifted_df = df.selectExpr(
        *(
            f"{_numeric_expr(df, c)} - {double(shifts[c])} AS {quoted(c)}"
            for c in columns
        )
    )
    central_moments_df = summarize_each(
        shifted_df, columns, build_moment_exprs
    ).selectExpr(
        "*",
        "greatest(m2 - m1 * m1, 0) AS variance",
        "m3 - 3 * m1 * m2 + 2 * pow(m1, 3) AS third",
        "m4 - 4 * m1 * m3 + 6 * m1 * m1 * m2 - 3 * pow(m1, 4) AS fourth",
    )
    return central_moments_df.selectExpr(
        "feature",
        "value_count",
        "anchor + m1 AS mean",
        "if(value_count > 1, sqrt(variance * value_count / (value_count - 1)), NULL) AS std",
        "try_divide(third, pow(variance, 1.5)) AS skewness",
        "try_divide(fourth, variance * variance) - 3 AS kurtosis",
    )


def iter_matrix_cells(columns: Sequence[str], *matrices: np.ndarray) -> Iterator[tuple]:
    """Yield every ordered pair of columns, followed by its entry in each matrix."""
    for (i, first), (j, second) in product(enumerate(columns), repeat=2):
        yield first, second, *(matrix[i, j] for matrix in matrices)


def is_complete_expr(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true when none of the columns is null or NaN."""
    not_null_exprs = [f"{quoted(column)} IS NOT NULL" for column in columns]
    not_nan_exprs = [
        f"NOT isnan({quoted(column)})" for column in columns if _is_floating(df, column)
    ]
    return " AND ".join(not_null_exprs + not_nan_exprs)


def find_shift_values(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Pick an observed, non-outlier value to shift each column by. The choice only affects rounding error."""
    numeric_exprs = [_numeric_expr(df, column) for column in columns]
    sample_rows = (
        df.filter(is_complete_expr(df, columns))
        .selectExpr(*numeric_exprs)
        .take(_SHIFT_CANDIDATES)
    )
    if not sample_rows:
        sample_rows = df.selectExpr(*(f"min({expr})" for expr in numeric_exprs)).take(1)
    medians = np.sort(np.array(sample_rows, dtype=float), axis=0)[len(sample_rows) // 2]
    return np.nan_to_num(medians, posinf=0.0, neginf=0.0)


def _is_floating(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() in ("float", "double")


def _numeric_expr(df: DataFrame, column: str) -> str:
    expr = f"double({quoted(column)})"
    return f"nanvl({expr}, NULL)" if _is_floating(df, column) else expr


def _summed(
    df: DataFrame, columns: Sequence[str], shifts: np.ndarray, group: str | None
) -> dict[Hashable, Row]:
    """Aggregate the counts, sums and cross-product sums of the shifted columns per group."""
    names = [f"d{i}" for i in range(len(columns))]
    offsets = [
        f"{_numeric_expr(df, c)} - {double(shift)} AS {name}"
        for c, shift, name in zip(columns, shifts, names)
    ]
    agg_exprs = {
        "counts": [f"count({name})" for name in names],
        "totals": [f"coalesce(sum({name}), 0D)" for name in names],
        "products": [
            f"coalesce(sum({a} * {b}), 0D)"
            for a, b in combinations_with_replacement(names, 2)
        ],
    }
    aggs = [
        F.expr(f"array({', '.join(exprs)}) AS {name}")
        for name, exprs in agg_exprs.items()
    ]
    if group is None:
        return {None: df.selectExpr(*offsets).agg(*aggs).first()}
    sums_df = df.selectExpr(f"{group} AS part", *offsets).groupBy("part").agg(*aggs)
    return {row.part: row for row in sums_df.collect()}


def _build_cross_product_matrix(row: Row) -> np.ndarray:
    size = len(row.totals)
    matrix = np.zeros((size, size))
    upper = np.triu_indices(size)
    matrix[upper] = matrix.T[upper] = row.products
    return matrix


def _build_moments(
    columns: Sequence[str], shifts: np.ndarray, row: Row | None
) -> Moments:
    sums = np.zeros((len(columns) + 1,) * 2)
    if row is not None:
        sums[0, 0] = row.counts[0]
        sums[0, 1:] = sums[1:, 0] = row.totals
        sums[1:, 1:] = _build_cross_product_matrix(row)
    return Moments(tuple(columns), shifts, sums)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray | int) -> np.ndarray:
    """Divide element-wise, returning NaN where the denominator is not positive."""
    return np.divide(
        numerator,
        denominator,
        out=np.full(numerator.shape, np.nan),
        where=np.greater(denominator, 0),
    )
