"""Predict arrival delays for new flights with a saved model and report evaluation metrics."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcast.errors import EmptyStageError
from arrivalcast.functions.aggregates import rmse
from arrivalcast.functions.sql import double, to_aliased_columns, text
from arrivalcast.jobs.ingest import read_deliveries
from arrivalcast.jobs.model_training import DISPLAY_COLUMNS
from arrivalcast.models.data import PREDICTION, Model
from arrivalcast.models.evaluation import (
    RegressionMetrics,
    evaluate,
    regression_metric_exprs,
)
from arrivalcast.models.mllib import MllibPipeline
from arrivalcast.models.store import export_model, load_model
from arrivalcast.operators.imputation import FillValues
from arrivalcast.operators.joins import join_lookups
from arrivalcast.operators.profiling import null_profile
from arrivalcast.operators.reshape import summarize_each
from arrivalcast.plans.flights import IS_COMPLETED
from arrivalcast.plans.lookups import (
    counted,
    get_match_count_column,
    build_normalized_plane_lookup,
    with_normalized_tail_number,
    with_plane_age,
)
from arrivalcast.plans.scoring import (
    DEFAULT_FILL_VALUES,
    accepted,
    build_flagged_inputs,
    select_records_to_score,
    validate_flights,
    with_plane_features,
)
from arrivalcast.plans.training import IS_VALID, select_model_columns
from arrivalcast.reporting import Tally, format_table, format_count_with_percent
from arrivalcast.schema import FLIGHT_COLUMNS, LABEL, PREDICTORS
from arrivalcast.sources.csv_files import CsvFiles
from arrivalcast.sources.inputs import read_planes
from arrivalcast.sources.scratch import materialize, temporary_folder
from arrivalcast.sources.tables import read_table, create_stats_table, write_table

log = logging.getLogger(__name__)

_LOOKUP_METRICS = {
    "joined_rows": "count(*)",
    "without_plane": "count_if(NOT matched)",
    "scored_rows": "count_if(scorable)",
}


def count_rows_by_stage(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Return the ``row_count`` after each scoring ``step``, and whether any rows remain.

    Duplicate aircraft records are pre-aggregated and used as weights to avoid join fan-out.
    """
    match_count = f"coalesce({get_match_count_column('TailNum')}, 1)"
    count_exprs = {
        "read": "count(*)",
        "completed": f"count_if({IS_COMPLETED})",
        "looked_up": f"sum({match_count})",
        "scorable": f"sum({match_count}) FILTER (WHERE {IS_VALID})",
    }
    stages = list(count_exprs)

    def build_stage_exprs(stage: str) -> dict[str, str]:
        return {
            "step": str(stages.index(stage) + 1),
            "row_count": f"coalesce({count_exprs[stage]}, 0)",
        }

    plane_lookup = counted(build_normalized_plane_lookup(planes), "BuildYear")
    joined_df = with_plane_age(
        join_lookups(
            with_normalized_tail_number(select_records_to_score(flights)),
            [plane_lookup],
        )
    )
    pre_join_counts = summarize_each(
        flights, stages[:2], build_stage_exprs, name="stage"
    )
    post_join_counts = summarize_each(
        joined_df, stages[2:], build_stage_exprs, name="stage"
    )
    return pre_join_counts.union(post_join_counts).selectExpr(
        "step", "stage", "row_count", "row_count > 0 AS ok"
    )


def count_imputed_values(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Return each predictor's default value and the number of scored flights imputed with it."""
    features_df = accepted(
        with_plane_features(select_records_to_score(flights), planes)
    ).select(*PREDICTORS)
    defaults = ", ".join(
        f"{text(column)}, {text(str(value))}"
        for column, value in DEFAULT_FILL_VALUES.items()
    )
    return null_profile(features_df).selectExpr(
        "column_name",
        f"map({defaults})[column_name] AS default_value",
        "row_count",
        "null_count AS filled_count",
        "try_divide(null_count, row_count) AS filled_share",
    )


def prepare_scoring_table(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Validate and prepare flights for scoring, log lookup coverage, and raise if no flights remain."""
    coverage = Tally(build_flagged_inputs(flights, planes), _LOOKUP_METRICS)
    scoring_df = materialize(accepted(coverage.rows))
    _log_lookup_coverage(**coverage.result())
    return scoring_df


def score_table(
    spark: SparkSession,
    paths: Sequence[str],
    planes_path: str,
    model_folder: str,
    output_path: str,
    fill_values: FillValues | None = None,
) -> DataFrame:
    """Score a Parquet table of flights with the model in ``model_folder`` and save the predictions.

    Lookup coverage and regression metrics are collected during the write.
    If there are no scorable rows, the job fails before overwriting existing output.
    """
    flights = validate_flights(read_table(spark, *paths))
    planes = read_planes(spark, planes_path)
    model = load_model(spark, model_folder)
    flagged_df = build_flagged_inputs(flights, planes, learned=fill_values)
    if accepted(flagged_df).isEmpty():
        _log_lookup_coverage(
            **flagged_df.agg(*to_aliased_columns(_LOOKUP_METRICS)).first().asDict()
        )
    coverage = Tally(flagged_df, _LOOKUP_METRICS)
    metrics = Tally(model.predict(accepted(coverage.rows)), regression_metric_exprs())
    predictions = write_table(
        metrics.rows.withColumn("model", F.lit(model.name)), output_path
    )
    _log_lookup_coverage(**coverage.result())
    log.info(
        "%s model (%s) on the new flights: %s",
        model.name,
        model.form,
        RegressionMetrics(**metrics.result()),
    )
    log.info(
        "some predictions:\n%s", format_table(predictions.select(*DISPLAY_COLUMNS))
    )
    return predictions


class DeliveryResults(NamedTuple):
    """A ``report`` with one row per delivered file, and the ``predictions`` for all scorable rows."""

    report: DataFrame
    predictions: DataFrame


def score_deliveries(
    spark: SparkSession,
    paths: Sequence[str],
    planes_path: str,
    model_folder: str,
    output_path: str | None = None,
    fill_values: FillValues | None = None,
    *,
    parts_as_one: bool = False,
) -> DeliveryResults:
    """Score delivered CSV files in a single job and report each file's status and metrics.

    A file's ``status`` is ``unreadable`` if it is corrupt, ``bad_schema`` if columns are missing, ``no_rows``
    if it has no scorable rows, and ``ok`` otherwise. Failures are isolated per file and logged as errors.
    Predictions, if there are any, are written to ``output_path`` when it is set. With ``parts_as_one``,
    a folder of part files is treated as a single delivery.
    """
    planes = read_planes(spark, planes_path)
    model = load_model(spark, model_folder)
    file_columns = ["file_path", "file_name"]
    with temporary_folder(spark) as folder:
        files = CsvFiles.read(
            spark, paths, folder, parts_as_one=parts_as_one, skip_unreadable=True
        )
        inputs_df = build_flagged_inputs(
            read_deliveries(files, file_columns),
            planes,
            keep=file_columns,
            learned=fill_values,
        )
        # Materialize to avoid parsing the files twice, once for the report and once for the output.
        flagged_df = materialize(
            model.predict(inputs_df.withColumn("model", F.lit(model.name)))
        )
        report = materialize(_build_delivery_report(files, flagged_df))
    predictions = accepted(flagged_df)
    metrics = evaluate(predictions)
    if output_path is not None and metrics.row_count:
        predictions = write_table(predictions, output_path)
    log.info(
        "%s model (%s) on the delivered flights: %s", model.name, model.form, metrics
    )
    log.info(
        "some predictions:\n%s", format_table(predictions.select(*DISPLAY_COLUMNS))
    )
    for path, status in (
        report.filter("status != 'ok'").select("file_path", "status").toLocalIterator()
    ):
        log.error("delivery %s failed: %s", path, status)
    return DeliveryResults(report, predictions)


def _build_delivery_report(files: CsvFiles, predictions: DataFrame) -> DataFrame:
    metric_exprs = regression_metric_exprs(PREDICTION, f"if(scorable, {LABEL}, NULL)")
    metrics_df = predictions.groupBy("file_path").agg(
        *to_aliased_columns(_LOOKUP_METRICS | metric_exprs)
    )
    rejection_expr = "max(CASE WHEN NOT readable THEN 'unreadable' WHEN size(missing) > 0 THEN 'bad_schema' END) AS refusal"
    deliveries = (
        files.with_missing(FLIGHT_COLUMNS)
        .groupBy("file_path", "file_name")
        .agg(F.expr(rejection_expr))
    )
    return deliveries.join(metrics_df, "file_path", "left").selectExpr(
        "file_path",
        "file_name",
        "coalesce(refusal, if(scored_rows > 0, 'ok', 'no_rows')) AS status",
        *(
            f"if(refusal IS NULL, coalesce({metric}, 0), NULL) AS {metric}"
            for metric in _LOOKUP_METRICS
        ),
        *(
            f"if(refusal IS NULL, {metric}, NULL) AS {metric}"
            for metric in ("rmse", "r2")
        ),
    )


def union_datasets(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Union the training and scoring data, adding a ``dataset`` column that identifies the source."""
    tagged_train_df = select_model_columns(train_df).selectExpr(
        "'train' AS dataset", "*"
    )
    return tagged_train_df.union(
        select_model_columns(scoring_df).selectExpr("'score' AS dataset", "*")
    )


def predict_datasets(
    model: Model, train_df: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Return predictions for the training and scoring data, tagged by ``dataset``, and log metrics for each.

    Much better metrics on the training data than on the scoring data indicate overfitting.
    """
    predictions = materialize(model.predict(union_datasets(train_df, scoring_df)))
    for dataset, *metrics in (
        predictions.groupBy("dataset")
        .agg(*to_aliased_columns(regression_metric_exprs()))
        .collect()
    ):
        log.info("%s: %s", dataset, RegressionMetrics(*metrics))
    return predictions


def compare_with_saved(
    model: Model, model_folder: str, df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Load the saved model and count predictions that differ from those of ``model``, which it should match."""
    saved_model = load_model(df.sparkSession, model_folder)
    summary_exprs = {
        "form": text(saved_model.form),
        "scored_rows": "count(*)",
        "changed_rows": _mismatch_count_expr(tolerance),
        "rmse": rmse(PREDICTION, LABEL),
    }
    return _predict_with_both_models(model, saved_model, df).agg(
        *to_aliased_columns(summary_exprs)
    )


def export_and_compare(
    model: Model, folder: str, datasets: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Export a model, reload it as a ``PipelineModel`` and compare the two on each dataset from ``union_datasets``."""
    spark = datasets.sparkSession
    export_model(spark, model, folder)
    summary_exprs = {
        "row_count": f"count_if(abs({PREDICTION}) < double('inf'))",
        "changed_rows": _mismatch_count_expr(tolerance),
        "rmse": rmse(PREDICTION, LABEL),
    }
    comparison_df = _predict_with_both_models(
        model, MllibPipeline(PipelineModel.load(folder)), datasets
    )
    metrics = {
        name: values
        for name, *values in comparison_df.groupBy("dataset")
        .agg(*to_aliased_columns(summary_exprs))
        .collect()
    }
    records = [(name, *metrics.get(name, (0, 0, None))) for name in ("train", "score")]
    return create_stats_table(
        spark,
        records,
        "dataset string, row_count bigint, changed_rows bigint, rmse double",
    )


def _predict_with_both_models(
    model: Model, loaded_model: Model, df: DataFrame
) -> DataFrame:
    return loaded_model.predict(
        model.predict(df).withColumnRenamed(PREDICTION, "expected")
    )


def _mismatch_count_expr(tolerance: float) -> str:
    return (
        f"count_if((abs({PREDICTION} - expected) <= {double(tolerance)}) IS NOT TRUE)"
    )


def _log_lookup_coverage(
    joined_rows: int, without_plane: int, scored_rows: int
) -> None:
    if not joined_rows:
        raise EmptyStageError("no completed flight is left after the aircraft lookup")
    unmatched_summary = format_count_with_percent(without_plane, joined_rows)
    log.info(
        "%s rows after the lookup; without aircraft data: %s",
        f"{joined_rows:,}",
        unmatched_summary,
    )
    if not scored_rows:
        raise EmptyStageError(
            "no flight is left to score: all lack an arrival delay or have a negative aircraft age"
        )
    log.info("%s rows are ready for the model", f"{scored_rows:,}")
