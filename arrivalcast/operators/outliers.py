"""Multivariate outlier detection by Mahalanobis distance, evaluated as a native column expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from arrivalcast.errors import SingularCovarianceError
from arrivalcast.functions.distributions import chi_square_quantile
from arrivalcast.functions.sql import double, quoted, struct_array, records, text
from arrivalcast.operators.collinearity import check_linear_dependence
from arrivalcast.operators.moments import (
    ColumnStats,
    compute_complete_case_moments,
    compute_column_stats,
)

CONFIDENCE = 0.999


@dataclass(frozen=True, eq=False)
class OutlierModel:
    """An outlier detector defined by a mean vector, a whitening matrix and a squared-distance threshold."""

    columns: tuple[str, ...]
    center: np.ndarray
    deviation: np.ndarray
    whitening: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        confidence: float = CONFIDENCE,
        *,
        complete_only: bool = False,
    ) -> "OutlierModel":
        """Estimate the mean and covariance of the columns in one scan.

        Correlations are computed from complete cases. Means and standard deviations use all non-null
        values, unless ``complete_only`` restricts them to complete cases too. The threshold is the
        chi-square quantile at ``confidence``, rounded to six decimals.
        """
        if complete_only:
            moments = compute_complete_case_moments(df, columns)
            stats = ColumnStats(moments, moments.mean, moments.deviation)
        else:
            stats = compute_column_stats(df, columns)
        _require_invertible(stats)
        # Factor the correlation matrix rather than the covariance so column scales do not affect the decomposition.
        whitening = (
            np.linalg.inv(np.linalg.cholesky(stats.complete.correlation))
            / stats.deviation
        )
        threshold = round(chi_square_quantile(confidence, len(columns)), 6)
        return cls(tuple(columns), stats.mean, stats.deviation, whitening, threshold)

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``distance_sq`` and ``is_outlier``. Both are null if any model column is null or NaN."""
        # Replace null with NaN so the generated arithmetic needs no null checks.
        offsets = {
            f"_offset_{i}": f"coalesce(double({quoted(column)}), double('NaN')) - {double(mean)}"
            for i, (column, mean) in enumerate(zip(self.columns, self.center))
        }
        whitened_exprs = (
            " + ".join(
                f"{double(weight)} * {offset}"
                for weight, offset in zip(weights[: i + 1], offsets)
            )
            for i, weights in enumerate(self.whitening)
        )
        distance_expr = " + ".join(f"pow({expr}, 2D)" for expr in whitened_exprs)
        # A single-row generator stops predicate pushdown from inlining the offsets into every term.
        centered_df = df.selectExpr("*", records([offsets]))
        scored_df = centered_df.selectExpr(
            *map(quoted, df.columns), f"nanvl({distance_expr}, NULL) AS distance_sq"
        )
        return scored_df.selectExpr(
            "*", f"distance_sq > {double(self.threshold)} AS is_outlier"
        )

    def inliers(self, df: DataFrame) -> DataFrame:
        """Drop outliers and rows with a null or NaN in any model column."""
        return (
            self.tag(df)
            .filter("is_outlier <=> false")
            .drop("distance_sq", "is_outlier")
        )

    def with_most_extreme(self, df: DataFrame) -> DataFrame:
        """Add the name (``measure``) and ``value`` of the column with the largest absolute z-score in each row."""
        candidates = struct_array(
            {
                "deviations": f"abs({quoted(column)} - {double(mean)}) / {double(stddev)}",
                "measure": text(column),
                "value": f"double({quoted(column)})",
            }
            for column, mean, stddev in zip(self.columns, self.center, self.deviation)
        )
        tagged_df = df.selectExpr("*", f"array_max({candidates}) AS _extreme")
        return tagged_df.selectExpr(
            "* EXCEPT (_extreme)", "_extreme.measure", "_extreme.value"
        )


def _require_invertible(stats: ColumnStats) -> None:
    moments = stats.complete
    if moments.count < 2:
        raise SingularCovarianceError(
            f"the covariance is undefined: {moments.count} rows have all measures"
        )
    if infinite_cols := [
        c
        for c, stddev in zip(moments.columns, stats.deviation)
        if not np.isfinite(stddev)
    ]:
        raise SingularCovarianceError(
            f"the covariance is undefined: infinite values in {', '.join(infinite_cols)}"
        )
    if dependent_cols := [
        result.feature
        for result in check_linear_dependence(moments)
        if result.dependent
    ]:
        raise SingularCovarianceError(
            f"the covariance is singular; constant or a combination of earlier measures: {', '.join(dependent_cols)}"
        )
