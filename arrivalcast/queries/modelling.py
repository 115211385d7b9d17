"""Queries that fit, tune and explain models on the training table."""

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.jobs import model_training, model_upkeep
from arrivalcast.jobs.model_training import CANDIDATE_LEARNERS, NUM_FOLDS
from arrivalcast.models import explain
from arrivalcast.models.data import DELAY_INPUTS, Inputs
from arrivalcast.models.encoding import with_feature_vectors
from arrivalcast.models.linear import LinearLearner
from arrivalcast.models.store import load_model
from arrivalcast.models.tuning import Folds, fit
from arrivalcast.plans.flights import completed, with_schedule_features
from arrivalcast.plans.scoring import build_scoring_table
from arrivalcast.queries.training import temporary_training_table, training_table_job
from arrivalcast.schema import LABEL, RECORD_INPUTS
from arrivalcast.sources.scratch import create_scratch_dir, temporary_folder
from arrivalcast.sources.tables import load_table, load_tables


def save_ridge_model(spark: SparkSession, data_dir: str) -> str:
    """Build the training table, fit and save the ridge model, and return the model directory."""
    model_dir = create_scratch_dir(spark)
    with temporary_folder(spark) as table_dir:
        training_table_job(spark, data_dir, table_dir)
        model_training.train_model(spark, table_dir, model_dir)
    return model_dir


def ridge_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ridge model used by the scoring job, and return its coefficients."""
    return explain.coefficients(
        spark, load_model(spark, save_ridge_model(spark, data_dir)).model
    )


def model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate linear, tree and boosted models and report the best model's holdout error."""
    with temporary_folder(spark) as table_dir:
        training_table_job(spark, data_dir, table_dir)
        return model_training.select_model(spark, table_dir, create_scratch_dir(spark))


def grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search linear and boosted models with folds grouped by month, then refit and save the best."""
    with temporary_folder(spark) as table_dir:
        training_table_job(spark, data_dir, table_dir)
        return model_training.search_grid(
            spark, table_dir, create_scratch_dir(spark), fold_by="Month"
        )


def yearly_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the new year's first nine months added and compare with the saved ridge model on the last three."""
    tables = load_tables(
        spark, data_dir, "flights", "new_flights", "planes", "airports"
    )
    model_dir = create_scratch_dir(spark)
    with temporary_folder(spark) as table_dir:
        training_table_job(spark, data_dir, table_dir)
        model_training.train_model(spark, table_dir, model_dir)
        return model_upkeep.retrain_and_promote(*tables, table_dir, model_dir)


def quarterly_backtest_job(
    spark: SparkSession, data_dir: str, year: int = 2007
) -> DataFrame:
    """Return the backtest error for each quarter of a year, rebuilding the training table and model before each."""
    return model_upkeep.backtest(
        *load_tables(spark, data_dir, "flights", "planes", "airports"), year
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the ridge model's error on new flights increases when each feature is removed."""
    scoring_table = build_scoring_table(
        *load_tables(spark, data_dir, "new_flights", "planes")
    )
    with temporary_training_table(spark, data_dir) as training_table:
        return model_upkeep.run_feature_ablation(training_table, scoring_table)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a feature vector to each usable training row: scaled numeric features, then one-hot positions."""
    usable_rows = DELAY_INPUTS.usable(training_table_job(spark, data_dir))
    return with_feature_vectors(
        usable_rows,
        DELAY_INPUTS.numeric,
        DELAY_INPUTS.categorical,
        create_scratch_dir(spark),
    )


def least_squares_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares on the features that need no lookup and return coefficients in minutes per unit."""
    flights = with_schedule_features(completed(load_table(spark, data_dir, "flights")))
    model = fit(
        LinearLearner(penalty=0),
        flights,
        Inputs(RECORD_INPUTS, categorical=(), label=LABEL),
    )
    return explain.coefficients(spark, model, per_unit=True)


def elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net and return its coefficients, with weak airport and carrier effects shrunk to zero."""
    with temporary_training_table(spark, data_dir) as training_table:
        return explain.coefficients(
            spark, fit(LinearLearner(0.1, l1_share=0.5), training_table)
        )


def ridge_penalty_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate ridge penalties, grouping folds by month so no month is in both training and validation."""
    with temporary_training_table(spark, data_dir) as training_table:
        folds = Folds(
            training_table.selectExpr("*", f"pmod(Month, {NUM_FOLDS}) AS fold"),
            NUM_FOLDS,
        )
        return model_training.tune_ridge_penalty(folds).drop(
            "total_rows", "baseline_rmse"
        )


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty largest ridge coefficients with readable feature names."""
    with temporary_training_table(spark, data_dir) as training_table:
        return explain.largest_coefficients(
            spark, fit(CANDIDATE_LEARNERS["ridge"], training_table)
        )


def tree_depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the per-fold errors of regression trees of depth 5 and 8 against a mean-prediction baseline."""
    with temporary_training_table(spark, data_dir) as training_table:
        return model_training.tune_tree_depth(training_table, create_scratch_dir(spark))


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression tree and return the feature importance of each input column."""
    with temporary_training_table(spark, data_dir) as training_table:
        return explain.feature_importance(
            spark, fit(CANDIDATE_LEARNERS["tree_8"], training_table)
        )
