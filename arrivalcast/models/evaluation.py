"""Regression evaluation metrics. All metrics for a DataFrame are computed in a single aggregation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from arrivalcast.functions.aggregates import bias, r_squared, rmse
from arrivalcast.functions.sql import to_aliased_columns, quoted
from arrivalcast.models.data import PREDICTION
from arrivalcast.operators.reshape import aggregate_levels, summarize_each
from arrivalcast.schema import LABEL

# By convention, a flight is late if its arrival delay is at least this many minutes.
LATE_THRESHOLD_MINUTES = 15


class RegressionMetrics(NamedTuple):
    """Row count, root mean squared error and R-squared for a set of predictions."""

    row_count: int
    rmse: float | None
    r2: float | None

    def __str__(self) -> str:
        rmse_str, r2_str = (
            "undefined" if value is None else f"{value:.4f}"
            for value in (self.rmse, self.r2)
        )
        return f"RMSE {rmse_str}, R-squared {r2_str} over {self.row_count:,} rows"


def regression_metric_exprs(
    prediction: str = PREDICTION, label: str = LABEL
) -> dict[str, str]:
    """Build the SQL aggregates for ``RegressionMetrics`` from prediction and label expressions."""
    return {
        "row_count": f"count({label})",
        "rmse": rmse(prediction, label),
        "r2": r_squared(prediction, label),
    }


def evaluate(predictions_df: DataFrame, label: str = LABEL) -> RegressionMetrics:
    """Compute regression metrics over all rows with a non-null label."""
    return RegressionMetrics(
        *predictions_df.agg(
            *to_aliased_columns(regression_metric_exprs(label=quoted(label)))
        ).first()
    )


def compare_predictors(
    df: DataFrame, predictors: Mapping[str, str], label: str = LABEL
) -> DataFrame:
    """Return one row of metrics per ``predictor``; ``predictors`` maps names to SQL expressions."""
    return summarize_each(
        df,
        list(predictors),
        lambda name: regression_metric_exprs(predictors[name], quoted(label)),
        name="predictor",
    )


def error_by_segment(
    predictions_df: DataFrame, segment_cols: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute bias and regression metrics per level of each segment column, plus an overall ``all`` row."""
    metric_exprs = {
        "bias": bias(PREDICTION, quoted(label)),
        **regression_metric_exprs(label=quoted(label)),
    }
    metrics_df = aggregate_levels(
        predictions_df.selectExpr("*", "'all' AS all"),
        [*segment_cols, "all"],
        metric_exprs,
    )
    return metrics_df.selectExpr(
        "feature AS segment", "level", "row_count", "bias", "rmse", "r2"
    )


def calibration(
    predictions_df: DataFrame,
    band_width: int = LATE_THRESHOLD_MINUTES,
    label: str = LABEL,
) -> DataFrame:
    """Bin rows by predicted delay and report predicted versus actual delay and the share of late flights.

    A model with low overall error can still underestimate delays at the high end of its predictions.
    """
    label_expr = quoted(label)
    metric_exprs = {
        "row_count": "count(*)",
        "mean_prediction": f"avg({PREDICTION})",
        "mean_delay": f"avg({label_expr})",
        "rmse": rmse(PREDICTION, label_expr),
        "late_share": f"avg(int({label_expr} >= {LATE_THRESHOLD_MINUTES}))",
    }
    group_cols = to_aliased_columns(
        {"band_start": f"floor({PREDICTION} / {band_width}) * {band_width}"}
    )
    return (
        predictions_df.filter(f"{label_expr} IS NOT NULL")
        .groupBy(*group_cols)
        .agg(*to_aliased_columns(metric_exprs))
    )
