"""Queries for the training table's stages and exploratory reports on them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.jobs import exploration, training_table
from arrivalcast.operators.moments import is_complete_expr
from arrivalcast.operators.profiling import category_strength
from arrivalcast.plans.training import prepare_completed_flights
from arrivalcast.schema import (
    CANDIDATE_CATEGORIES,
    ENRICHED_COLUMNS,
    LABEL,
    OUTLIER_MEASURES,
)
from arrivalcast.sources.scratch import create_scratch_dir, temporary_folder
from arrivalcast.sources.tables import load_table, load_tables


def training_table_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the cleaned, outlier-free training table, write it to Parquet and read it back."""
    return training_table.build_training_table(
        *_load_inputs(spark, data_dir), output or create_scratch_dir(spark)
    )


@contextmanager
def temporary_training_table(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Yield a temporary training table that is only readable inside the ``with`` block."""
    with temporary_folder(spark) as temp_dir:
        yield training_table_job(spark, data_dir, temp_dir)


def completed_flights_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first checkpoint: completed flights as known at take-off, each with a scheduled duration."""
    return training_table.save_completed(
        load_table(spark, data_dir, "flights"), create_scratch_dir(spark)
    )


def enriched_flights_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the second checkpoint: flights enriched with aircraft data, airport data and derived features."""
    flights, planes, airports = _load_inputs(spark, data_dir)
    return training_table.save_enriched(
        prepare_completed_flights(flights), planes, airports, create_scratch_dir(spark)
    )


def refined_flights_table(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ENRICHED_COLUMNS
) -> DataFrame:
    """Refine the enriched flights: clean strings, deduplicate, drop invalid rows and impute aircraft ages."""
    return training_table.refine_flights(
        *_load_inputs(spark, data_dir), create_scratch_dir(spark), columns
    )


def outlier_tagged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag refined flights that have no missing measures with a squared Mahalanobis distance and outlier flag."""
    tagged_df = _tag_outliers(spark, data_dir, ENRICHED_COLUMNS)
    return tagged_df.filter(is_complete_expr(tagged_df, OUTLIER_MEASURES))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts and arrival delays for inliers, outliers and flights with missing measures."""
    return exploration.outlier_verdicts(
        _tag_outliers(spark, data_dir, OUTLIER_MEASURES)
    )


def outlier_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group outliers by their most extreme measure and summarize its values."""
    return exploration.outliers_by_cause(
        refined_flights_table(spark, data_dir, OUTLIER_MEASURES)
    )


def numeric_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and pairwise correlations of the refined flights' numeric measures."""
    return exploration.numeric_report(
        refined_flights_table(spark, data_dir, OUTLIER_MEASURES)
    )


def category_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate categorical feature's cardinality, null count and effect on delay among inliers."""
    refined_df = refined_flights_table(
        spark, data_dir, list(dict.fromkeys(CANDIDATE_CATEGORIES + OUTLIER_MEASURES))
    )
    inliers_df = training_table.fit_outlier_model(refined_df).inliers(refined_df)
    return category_strength(inliers_df, CANDIDATE_CATEGORIES, LABEL).drop(
        "supported_levels"
    )


def plane_age_outlier_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare aircraft ages before and after outlier removal, which should drop implausible values."""
    return exploration.age_before_and_after(
        _tag_outliers(spark, data_dir, OUTLIER_MEASURES)
    )


def collinear_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify numeric predictors to drop because they are highly correlated with an earlier one."""
    return exploration.redundant_predictors(
        refined_flights_table(spark, data_dir, OUTLIER_MEASURES)
    )


def training_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and its change at each stage from the raw flights to the training table."""
    return training_table.count_rows_by_stage(*_load_inputs(spark, data_dir))


def full_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full exploratory analysis as a long-format table of sections, subjects and statistics."""
    tables = load_tables(spark, data_dir, "flights", "planes", "airports", "carriers")
    return exploration.explore(*tables, create_scratch_dir(spark))


def _load_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "flights", "planes", "airports")


def _tag_outliers(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    refined_df = refined_flights_table(spark, data_dir, columns)
    return training_table.fit_outlier_model(refined_df).tag(refined_df)
