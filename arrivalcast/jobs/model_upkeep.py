"""Model maintenance jobs: retraining and promotion, backtesting, and feature ablation."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.errors import ModelError, SingularCovarianceError
from arrivalcast.functions.aggregates import bias, rmse
from arrivalcast.jobs.model_training import CANDIDATE_LEARNERS
from arrivalcast.jobs.training_table import build_training_table
from arrivalcast.models.data import DELAY_INPUTS, PREDICTION, Inputs
from arrivalcast.models.design import compute_designs
from arrivalcast.models.evaluation import evaluate
from arrivalcast.models.linear import LinearLearner
from arrivalcast.models.mllib import MllibPipeline
from arrivalcast.models.store import NamedModel, load_model, save_model
from arrivalcast.models.tuning import Learner, fit
from arrivalcast.plans.scoring import build_scoring_table, validate_flights
from arrivalcast.schema import LABEL
from arrivalcast.session import run_concurrently
from arrivalcast.sources.scratch import temporary_folder
from arrivalcast.sources.tables import create_stats_table, write_table

log = logging.getLogger(__name__)

HELD_OUT_MONTHS = (10, 11, 12)


def retrain_and_promote(
    past_flights: DataFrame,
    new_flights: DataFrame,
    planes: DataFrame,
    airports: DataFrame,
    table_path: str,
    model_folder: str,
    held_out_months: Sequence[int] = HELD_OUT_MONTHS,
    candidate: str = "ridge",
) -> DataFrame:
    """Retrain on past and new flights, and promote the result only if its RMSE is lower than the saved model's.

    Both models are evaluated on new flights from the held-out months, which neither was trained on. The training
    table at ``table_path`` is rebuilt from the raw records. Returns one row each for the ``current`` and
    ``retrained`` models; ``in_service`` marks the one stored in ``model_folder`` after the job.
    """
    spark = past_flights.sparkSession
    is_held_out = F.coalesce(F.col("Month").isin(*held_out_months), F.lit(False))
    current_model = load_model(spark, model_folder)
    train_df = build_training_table(
        validate_flights(past_flights).union(
            validate_flights(new_flights).filter(~is_held_out)
        ),
        planes,
        airports,
        table_path,
    )
    models = {
        "current": current_model,
        "retrained": NamedModel(
            candidate, fit(CANDIDATE_LEARNERS[candidate], train_df)
        ),
    }
    with temporary_folder(spark) as folder:
        test_df = write_table(
            build_scoring_table(new_flights.filter(is_held_out), planes), folder
        )
        results = {
            role: evaluate(model.predict(test_df)) for role, model in models.items()
        }
    for role, metrics in results.items():
        log.info("the %s model on the held-out months: %s", role, metrics)
    if (
        results["current"].row_count
        and results["retrained"].rmse < results["current"].rmse
    ):
        save_model(spark, models["retrained"], model_folder)
    serving_role = (
        "current"
        if load_model(spark, model_folder).version == current_model.version
        else "retrained"
    )
    log.info("the %s model is in service at %s", serving_role, model_folder)
    records = [
        (
            role,
            _get_training_row_count(models[role]),
            *results[role][:2],
            role == serving_role,
        )
        for role in models
    ]
    schema = "model string, train_rows bigint, test_rows bigint, rmse double, in_service boolean"
    return create_stats_table(spark, records, schema)


def backtest(
    flights: DataFrame,
    planes: DataFrame,
    airports: DataFrame,
    year: int,
    learner: Learner = CANDIDATE_LEARNERS["ridge"],
) -> DataFrame:
    """Return the bias and RMSE for each ``quarter`` of a year, using a model trained only on earlier flights.

    Records without a year or a valid month are excluded. ``train_rows`` is 0 if no model can be fitted for a quarter.
    """
    spark = flights.sparkSession
    dated_df = flights.filter("Month BETWEEN 1 AND 12")

    def backtest_quarter(quarter: int) -> tuple:
        start_month = 3 * quarter - 2
        test_df = build_scoring_table(
            dated_df.filter(
                f"Year = {year:d} AND Month BETWEEN {start_month} AND {start_month + 2}"
            ),
            planes,
        )
        past_flights = dated_df.filter(
            f"Year < {year:d} OR Year = {year:d} AND Month < {start_month}"
        )
        try:
            with temporary_folder(spark) as folder:
                model = fit(
                    learner,
                    build_training_table(past_flights, planes, airports, folder),
                )
        except (SingularCovarianceError, ModelError) as error:
            log.warning("there is no model for quarter %d: %s", quarter, error)
            return quarter, 0, test_df.count(), None, None
        metrics_df = model.predict(test_df).selectExpr(
            "count(*)", bias(PREDICTION, LABEL), rmse(PREDICTION, LABEL)
        )
        return quarter, model.encoding.row_count, *metrics_df.first()

    records = run_concurrently(
        spark, [partial(backtest_quarter, quarter) for quarter in range(1, 5)]
    )
    return create_stats_table(
        spark,
        records,
        "quarter int, train_rows bigint, test_rows bigint, bias double, rmse double",
    )


def run_feature_ablation(
    train_df: DataFrame,
    scoring_df: DataFrame,
    learner: LinearLearner = CANDIDATE_LEARNERS["ridge"],
    inputs: Inputs = DELAY_INPUTS,
) -> DataFrame:
    """Measure how dropping each feature changes the scoring RMSE, relative to a baseline fitted on all features.

    All fits and RMSE values are derived from a single aggregation over both tables.
    """
    features = *inputs.numeric, *inputs.categorical
    tagged_train_df = train_df.selectExpr(*features, inputs.label, "false AS new")
    designs = compute_designs(
        tagged_train_df.union(scoring_df.selectExpr(*features, inputs.label, "true")),
        inputs,
        "new",
    )
    if False not in designs:
        raise ModelError("there are no rows to fit a linear model on")
    train_design, results = designs[False], {}
    for dropped_feature in ("none", *features):
        solution = learner.solve(train_design, inputs.without(dropped_feature))
        score_rmse = solution.rmse_on(designs[True]) if True in designs else None
        results[dropped_feature] = (
            solution.input_count,
            solution.rmse_on(train_design),
            score_rmse,
        )
    baseline_rmse = results["none"][-1]
    records = [
        (name, *metrics, None if baseline_rmse is None else metrics[-1] - baseline_rmse)
        for name, metrics in results.items()
    ]
    schema = "left_out string, input_count int, train_rmse double, score_rmse double, rmse_increase double"
    return create_stats_table(train_df.sparkSession, records, schema)


def _get_training_row_count(artifact: NamedModel) -> int | None:
    """Return the training row count, or None for MLlib models, whose format does not store it."""
    return (
        None
        if isinstance(artifact.model, MllibPipeline)
        else artifact.model.encoding.row_count
    )
