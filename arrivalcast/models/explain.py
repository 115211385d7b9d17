"""Coefficients and feature importances by feature name, for fitted models and saved MLlib pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcast.models.linear import LinearModel
from arrivalcast.models.mllib import MllibPipeline
from arrivalcast.models.trees import TreeModel
from arrivalcast.operators.ranking import get_top_rows
from arrivalcast.sources.tables import create_stats_table

_UNSCALED_COEFFICIENT_EXPR = (
    "if(std IS NULL, coefficient, coalesce(try_divide(coefficient, std), 0))"
)


def coefficients(
    spark: SparkSession, model: LinearModel | MllibPipeline, *, per_unit: bool = False
) -> DataFrame:
    """Return the ``coefficient`` of every ``feature``, including the ``intercept``.

    With ``per_unit``, coefficients apply to the raw features instead of the standardised ones.
    """
    terms_df = model.terms(spark)
    if not per_unit:
        return terms_df.select("feature", "coefficient")
    intercept_offset = terms_df.agg(
        F.expr(f"coalesce(sum(mean * {_UNSCALED_COEFFICIENT_EXPR}), 0)")
    ).scalar()
    coefficient = F.expr(_UNSCALED_COEFFICIENT_EXPR) - F.when(
        F.col("position").isNull(), intercept_offset
    ).otherwise(0)
    return terms_df.select("feature", coefficient.alias("coefficient"))


def largest_coefficients(
    spark: SparkSession, model: LinearModel | MllibPipeline, limit: int = 20
) -> DataFrame:
    """Return the largest coefficients by absolute value, along with their unscaled ``per_unit`` values.

    Magnitudes are rounded to three decimals for ranking, so floating-point noise does not affect the order.
    """
    terms_df = model.terms(spark).filter("position IS NOT NULL")
    coefficients_df = terms_df.selectExpr(
        "feature", "coefficient", f"{_UNSCALED_COEFFICIENT_EXPR} AS per_unit"
    )
    return get_top_rows(
        coefficients_df,
        [F.expr("round(abs(coefficient), 3)").desc(), F.col("feature")],
        limit,
    )


def feature_importance(
    spark: SparkSession, model: TreeModel | MllibPipeline
) -> DataFrame:
    """Return each feature's ``importance`` and rank (``position``), breaking ties by name."""
    ranked = sorted(model.importances.items(), key=lambda item: (-item[1], item[0]))
    records = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, 1)
    ]
    return create_stats_table(
        spark, records, "feature string, importance double, position int"
    )


def top_features(
    spark: SparkSession, model: LinearModel | TreeModel | MllibPipeline
) -> DataFrame:
    """Return the largest coefficients for a linear model, or feature importances otherwise."""
    is_linear = (
        model.is_linear
        if isinstance(model, MllibPipeline)
        else isinstance(model, LinearModel)
    )
    return (
        largest_coefficients(spark, model)
        if is_linear
        else feature_importance(spark, model)
    )
