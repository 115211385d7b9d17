"""Queries that prepare and score new flights and evaluate the predictions."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcast.functions.sql import all_not_null
from arrivalcast.jobs import scoring
from arrivalcast.jobs.model_training import CANDIDATE_LEARNERS, boosting_curve
from arrivalcast.models.data import PREDICTION, TrainingSet
from arrivalcast.models.evaluation import (
    calibration,
    compare_predictors,
    error_by_segment,
)
from arrivalcast.models.store import load_model
from arrivalcast.operators.categories import find_unseen_levels
from arrivalcast.operators.imputation import learn_fill_values, load_fill_values
from arrivalcast.operators.quantiles import summarize_percentiles_by_group
from arrivalcast.plans.flights import completed
from arrivalcast.plans.scoring import (
    FILL_STRATEGIES,
    build_scoring_table,
    validate_flights,
)
from arrivalcast.queries.modelling import save_ridge_model
from arrivalcast.queries.training import temporary_training_table, training_table_job
from arrivalcast.schema import CATEGORICAL_INPUTS, LABEL
from arrivalcast.session import run_concurrently
from arrivalcast.sources.scratch import create_scratch_dir, temporary_folder
from arrivalcast.sources.tables import (
    load_table,
    load_tables,
    get_table_path,
    write_table,
)

SEGMENTS = ("UniqueCarrier", "Origin", "Month", "DepHour")
EXPORTED_MODELS = ("ridge", "tree_8", "boosted")


def scoring_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed new flights joined to aircraft data, with missing values imputed from fixed defaults."""
    return scoring.prepare_scoring_table(*_load_inputs(spark, data_dir))


def scoring_row_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows after each scoring stage to detect an empty stage before the model runs."""
    return scoring.count_rows_by_stage(*_load_inputs(spark, data_dir))


def scoring_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored flights imputed with a fixed default, per predictor."""
    return scoring.count_imputed_values(*_load_inputs(spark, data_dir))


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay of each prepared new flight with the saved ridge model."""
    validate_flights(load_table(spark, data_dir, "new_flights"))
    paths = [get_table_path(data_dir, "new_flights")], get_table_path(
        data_dir, "planes"
    )
    return scoring.score_table(
        spark, *paths, save_ridge_model(spark, data_dir), create_scratch_dir(spark)
    ).drop("model")


def scoring_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's error on new flights by carrier, origin, month and departure hour."""
    return error_by_segment(_predict_with_ridge(spark, data_dir), SEGMENTS)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual delays of new flights with ridge predictions, in 15-minute bins of predicted delay."""
    return calibration(_predict_with_ridge(spark, data_dir))


def prediction_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and percentiles of signed ridge errors, per carrier and overall (null carrier)."""
    errors_df = _predict_with_ridge(spark, data_dir).selectExpr(
        "UniqueCarrier", f"{PREDICTION} - {LABEL} AS error"
    )
    renames = {
        "value_count": "row_count",
        "min_value": "min_error",
        "max_value": "max_error",
    }
    return (
        summarize_percentiles_by_group(errors_df, "error", "UniqueCarrier")
        .drop("overall")
        .withColumnsRenamed(renames)
    )


def model_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one model per family for plain Spark and compare its predictions with the reloaded export's."""
    scoring_df = build_scoring_table(*_load_inputs(spark, data_dir))

    def fit_and_export(training_set: TrainingSet, name: str) -> DataFrame:
        model = CANDIDATE_LEARNERS[name].fit(training_set)
        datasets = scoring.union_datasets(training_set.rows, scoring_df)
        comparison_df = scoring.export_and_compare(
            model, create_scratch_dir(spark), datasets
        )
        return comparison_df.select(F.lit(name).alias("model"), "*")

    with temporary_training_table(spark, data_dir) as training_df:
        export = partial(fit_and_export, TrainingSet(training_df))
        return reduce(
            DataFrame.union,
            run_concurrently(
                spark, [partial(export, name) for name in EXPORTED_MODELS]
            ),
        )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the carriers, airports and manufacturers in the scoring table that were not seen in training."""
    scoring_df = build_scoring_table(*_load_inputs(spark, data_dir))
    return find_unseen_levels(
        training_table_job(spark, data_dir), scoring_df, CATEGORICAL_INPUTS
    )


def fill_values_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn each predictor's fill value from the training table, save the values and read them back."""
    with temporary_training_table(spark, data_dir) as training_df:
        return write_table(
            learn_fill_values(training_df, FILL_STRATEGIES),
            output or create_scratch_dir(spark),
        )


def fill_values_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute new flights with the saved training fill values, so every imputed level was seen in training."""
    with temporary_folder(spark) as fill_values_dir:
        fill_values_fit(spark, data_dir, fill_values_dir)
        return build_scoring_table(
            *_load_inputs(spark, data_dir),
            learned=load_fill_values(spark, fill_values_dir),
        )


def baseline_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for two baselines: predicting the training mean and predicting the departure delay."""
    tables = load_tables(spark, data_dir, "flights", "new_flights")
    historical_df, new_df = (
        completed(df).filter(all_not_null([LABEL, "DepDelay"])) for df in tables
    )
    baselines_df = new_df.select(
        LABEL, "DepDelay", historical_df.agg(F.avg(LABEL)).scalar().alias("past_mean")
    )
    return compare_predictors(
        baselines_df, {"training_mean": "past_mean", "departure_delay": "DepDelay"}
    )


def decision_tree_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and new flights with a single regression tree."""
    return _fit_and_predict(spark, data_dir, "tree_8")


def boosted_trees_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and new flights with gradient-boosted trees."""
    return _fit_and_predict(spark, data_dir, "boosted")


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error after each boosting iteration, to show whether the last trees justify their cost."""
    scoring_df = build_scoring_table(*_load_inputs(spark, data_dir))
    with temporary_training_table(spark, data_dir) as training_df:
        return boosting_curve(CANDIDATE_LEARNERS["boosted"], training_df, scoring_df)


def _predict_with_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    scoring_df = build_scoring_table(*_load_inputs(spark, data_dir))
    return load_model(spark, save_ridge_model(spark, data_dir)).predict(scoring_df)


def _fit_and_predict(spark: SparkSession, data_dir: str, candidate: str) -> DataFrame:
    scoring_df = build_scoring_table(*_load_inputs(spark, data_dir))
    training_set = TrainingSet(training_table_job(spark, data_dir))
    return scoring.predict_datasets(
        CANDIDATE_LEARNERS[candidate].fit(training_set), training_set.rows, scoring_df
    )


def _load_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "new_flights", "planes")
