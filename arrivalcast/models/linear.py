"""Linear regression: least squares, ridge and elastic net, all fitted from sufficient statistics by one solver."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from arrivalcast.errors import ModelError
from arrivalcast.functions.sql import double, quoted
from arrivalcast.models.data import PREDICTION, Inputs, TrainingSet
from arrivalcast.models.design import Design, compute_designs
from arrivalcast.models.encoding import (
    LEVELS_SCHEMA,
    Encoding,
    level_positions,
    scales_from_moments,
)
from arrivalcast.sources.tables import create_stats_table

TERMS_SCHEMA = (
    "feature string, position int, mean double, std double, coefficient double"
)
INTERCEPT = "intercept"


@dataclass(frozen=True, eq=False)
class LinearModel:
    """An intercept and one weight per standardised numeric feature. Level weights are stored in the encoding."""

    encoding: Encoding
    weights: np.ndarray
    intercept: float

    def __post_init__(self):
        if len(self.weights) != len(self.encoding.scales):
            raise ModelError(
                f"the model has {len(self.weights)} weights for {len(self.encoding.scales)} named inputs"
            )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, using column arithmetic and one lookup per categorical feature."""
        encoding = self.encoding
        joined_df, categorical_exprs = encoding.with_level_values(df)
        numeric_exprs = [
            f"{double(w)} * ({encoding.standardized(c)})"
            for c, w in zip(encoding.scales, self.weights)
        ]
        prediction_expr = " + ".join(
            [double(self.intercept), *numeric_exprs, *categorical_exprs]
        )
        return joined_df.selectExpr(
            *map(quoted, df.columns), f"{prediction_expr} AS {PREDICTION}"
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return each feature's ``position``, scaling (if numeric) and coefficient, plus a row for the intercept."""
        encoding = self.encoding
        numeric_terms = zip(encoding.scales.items(), self.weights, strict=True)
        records = [
            (column, position, *scale, weight)
            for position, ((column, scale), weight) in enumerate(numeric_terms)
        ]
        levels_df = level_positions(
            encoding.levels, encoding.sizes, len(encoding.scales)
        )
        terms_df = create_stats_table(
            spark,
            [*records, (INTERCEPT, None, None, None, self.intercept)],
            TERMS_SCHEMA,
        )
        return terms_df.union(
            levels_df.selectExpr("name", "position", "NULL", "NULL", "value")
        )


@dataclass(frozen=True, eq=False)
class Solution:
    """A fit to a design. ``slopes`` holds unscaled coefficients for numeric features, the label (0) and levels."""

    design: Design
    inputs: Inputs
    slopes: np.ndarray

    @property
    def input_count(self) -> int:
        """The number of numeric and one-hot features, including constant ones."""
        return len(self.inputs.numeric) + int(self._has_weight.sum())

    @property
    def _has_weight(self) -> np.ndarray:
        return (self.design.totals[:, 0] > 0) & self.design.levels["feature"].isin(
            self.inputs.categorical
        ).to_numpy()

    def rmse_on(self, holdout: Design) -> float | None:
        """Compute the RMSE on another group from the same aggregation, without rescanning its rows."""
        residual_coefs = np.concatenate([[0.0], self.slopes])
        residual_coefs[len(self.design.numeric.columns)] = -1.0
        residual_coefs[0] = -self.design.times(residual_coefs)[0] / self.design.count
        return (
            math.sqrt(
                max(residual_coefs @ holdout.times(residual_coefs), 0.0) / holdout.count
            )
            if holdout.count
            else None
        )

    def model(self, spark: SparkSession) -> LinearModel:
        """Build the model, indexing each feature's levels by descending frequency and then by code point."""
        design, moments = self.design, self.design.numeric
        scales = scales_from_moments(moments, self.inputs.numeric)
        level_weights = self.slopes[len(moments.columns) :]
        weights = [
            self.slopes[moments.columns.index(column)] * scale.deviation
            for column, scale in scales.items()
        ]
        levels = design.levels.assign(value=level_weights, rows=design.totals[:, 0])[
            self._has_weight
        ]
        levels = levels.sort_values("rows", ascending=False, kind="stable")
        records = zip(
            levels["feature"],
            levels["level"],
            levels.groupby("feature").cumcount(),
            levels["value"],
        )
        sizes = {
            column: int((levels["feature"] == column).sum())
            for column in self.inputs.categorical
        }
        encoding = Encoding(
            design.count,
            scales,
            sizes,
            dict.fromkeys(sizes, 0.0),
            create_stats_table(spark, records, LEVELS_SCHEMA),
        )
        intercept = (
            moments.mean[-1] - level_weights @ design.totals[:, 0] / design.count
        )
        return LinearModel(encoding, np.array(weights), float(intercept))


@dataclass(frozen=True)
class LinearLearner:
    """Minimises squared error plus a penalty on standardised weights, matching MLlib's objective.

    An ``l1_share`` of 0 gives ridge regression and 1 gives lasso. Constant features get a weight of 0. For any number
    of features, the fit converges when no standardised gradient exceeds ``tolerance``, and fails if that takes more
    than ``max_steps`` iterations.
    """

    penalty: float = 0.1
    l1_share: float = 0.0
    tolerance: float = 1e-12
    max_steps: int = 500_000

    def fit(self, data: TrainingSet) -> LinearModel:
        return self.solve(
            compute_designs(data.rows, data.inputs)[None], data.inputs
        ).model(data.rows.sparkSession)

    def solve(self, design: Design, inputs: Inputs) -> Solution:
        """Fit coefficients from the statistics in ``design``. ``inputs`` may select a subset of its columns."""
        if self.penalty < 0 or not 0 <= self.l1_share <= 1:
            raise ModelError(
                "the penalty cannot be negative, and the L1 share must lie between 0 and 1"
            )
        if not design.count:
            raise ModelError("there are no rows to fit a linear model on")
        moments = design.numeric
        level_freqs = design.totals[:, 0] / design.count
        label_idx = moments.columns.index(inputs.label)
        mean = np.concatenate([moments.mean - moments.anchor, level_freqs])
        std = np.sqrt(
            np.concatenate(
                [
                    np.diag(moments.scatter) / design.count,
                    level_freqs * (1 - level_freqs),
                ]
            )
        )
        names = np.concatenate(
            [moments.columns, design.levels["feature"].to_numpy(str)]
        )
        is_active = np.isin(names, inputs.numeric + inputs.categorical) & (std > 0)
        if not std[label_idx] or not is_active.any():
            return Solution(design, inputs, np.zeros(len(std)))
        inv_std = np.divide(1, std, out=np.zeros(len(std)), where=is_active)

        def compute_covariances(slopes: np.ndarray) -> np.ndarray:
            return (
                design.times(np.concatenate([[-mean @ slopes], slopes]))[1:]
                * inv_std
                / design.count
            )

        label_corr = compute_covariances(
            (np.arange(len(std)) == label_idx) / std[label_idx]
        )
        l2_penalty, l1_penalty = (
            self.penalty * ratio / std[label_idx]
            for ratio in (1 - self.l1_share, self.l1_share)
        )
        # The correlation matrix's eigenvalues are bounded by 1 per numeric feature plus 2 per categorical feature.
        lipschitz = len(inputs.numeric) + 2 * len(inputs.categorical) + l2_penalty
        weights = self._minimize(
            lambda w: compute_covariances(w * inv_std) + l2_penalty * w - label_corr,
            len(inv_std),
            l1_penalty,
            lipschitz,
        )
        return Solution(design, inputs, weights * inv_std * std[label_idx])

    def _minimize(
        self, gradient: Callable, num_weights: int, l1_penalty: float, lipschitz: float
    ) -> np.ndarray:
        """Run accelerated proximal gradient descent with gradient-based adaptive restart (O'Donoghue and Candès)."""
        weights = np.zeros(num_weights)
        lookahead = np.zeros(num_weights)
        momentum_steps = 0
        for _ in range(self.max_steps):
            new_weights = lookahead - gradient(lookahead) / lipschitz
            new_weights -= np.clip(
                new_weights, -l1_penalty / lipschitz, l1_penalty / lipschitz
            )
            if np.abs(new_weights - lookahead).max() * lipschitz <= self.tolerance:
                return new_weights
            momentum_steps = (
                momentum_steps + 1
                if (new_weights - lookahead) @ (new_weights - weights) > 0
                else 0
            )
            weights, lookahead = new_weights, new_weights + (new_weights - weights) * (
                momentum_steps / (momentum_steps + 3)
            )
        raise ModelError(
            f"the linear fit has not converged after {self.max_steps:,} steps"
        )
