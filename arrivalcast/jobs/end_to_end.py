"""End-to-end pipeline from historical flight files to predictions for new flights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.jobs.model_training import select_model
from arrivalcast.jobs.scoring import score_deliveries, score_table
from arrivalcast.jobs.training_table import build_from_files
from arrivalcast.plans.scoring import validate_flights
from arrivalcast.sources.csv_files import require_files
from arrivalcast.sources.inputs import is_parquet
from arrivalcast.sources.tables import read_table, write_table


def train_then_score(
    spark: SparkSession,
    flight_paths: Sequence[str],
    new_flight_paths: Sequence[str],
    planes_path: str,
    airports_path: str,
    output_dir: str,
    *,
    parts_as_one: bool = False,
) -> DataFrame:
    """Write ``table``, ``model`` and ``predictions`` under ``output_dir``, and return the predictions.

    The steps share only these paths, so each can be rerun independently. New flights can be a Parquet
    table or CSV deliveries, optionally compressed. Their paths, and the schema of Parquet input, are validated
    before training. CSV deliveries also produce a ``report``; failed ones are listed there and do not affect the rest.
    """
    table_path, model_path, predictions_path = (
        f"{output_dir}/{name}" for name in ("table", "model", "predictions")
    )
    require_files(spark, new_flight_paths)
    if is_parquet_input := is_parquet(spark, new_flight_paths):
        validate_flights(read_table(spark, *new_flight_paths))
    build_from_files(spark, flight_paths, planes_path, airports_path, table_path)
    select_model(spark, table_path, model_path)
    if is_parquet_input:
        return score_table(
            spark, new_flight_paths, planes_path, model_path, predictions_path
        )
    result = score_deliveries(
        spark,
        new_flight_paths,
        planes_path,
        model_path,
        predictions_path,
        parts_as_one=parts_as_one,
    )
    write_table(result.report, f"{output_dir}/report")
    return result.predictions
