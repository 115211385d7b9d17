"""Tests for scoring tables and delivered files with a saved model."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from arrivalcast.errors import (
    EmptyStageError,
    MissingInputError,
    ModelError,
    SchemaError,
)
from arrivalcast.jobs.scoring import (
    predict_datasets,
    prepare_scoring_table,
    score_deliveries,
    score_table,
)
from arrivalcast.models.data import DELAY_INPUTS
from arrivalcast.models.store import load_model
from arrivalcast.queries import scoring
from arrivalcast.queries.deliveries_sql import TYPED_DELIVERIES
from arrivalcast.queries.scoring_sql import SCORING_TABLE
from arrivalcast.schema import LABEL, STORED_FLIGHT_TYPES
from arrivalcast.sources.tables import (
    load_table,
    read_table,
    get_table_path,
    write_table,
)
from tests import awkward
from tests.brute_force import (
    DenseLinear,
    query_pandas,
    add_predictions,
    r_squared,
    rmse,
    scoring_rows,
    training_rows,
    to_tuples,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def planes(awkward_dir):
    return get_table_path(awkward_dir, "planes")


def compute_regression_metrics(predictions):
    return rmse(predictions["prediction"], predictions[LABEL]), r_squared(
        predictions["prediction"], predictions[LABEL]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["shared", "awkward"])
def test_batch_scoring_matches_reference_predictions(spark, data_dirs, kind):
    expected = add_predictions(
        DenseLinear(training_rows(data_dirs[kind])), scoring_rows(data_dirs[kind])
    )
    assert_same_rows(
        scoring.batch_scoring_job(spark, data_dirs[kind]),
        to_tuples(expected),
        tolerance=1e-7,
    )


def test_logs_regression_metrics(
    spark,
    awkward_dir,
    planes,
    table_folder,
    model_folder,
    dense_ridge,
    tmp_path,
    reports,
):
    scored_df = score_table(
        spark,
        [get_table_path(awkward_dir, "new_flights")],
        planes,
        model_folder,
        str(tmp_path),
    )
    predict_datasets(
        load_model(spark, model_folder),
        DELAY_INPUTS.usable(read_table(spark, table_folder)),
        scored_df,
    )
    for dataset, load_rows in (
        ("new flights", scoring_rows),
        ("score", scoring_rows),
        ("train", training_rows),
    ):
        expected_rmse, expected_r2 = compute_regression_metrics(
            add_predictions(dense_ridge, load_rows(awkward_dir))
        )
        assert (
            f"{dataset}: RMSE {expected_rmse:.4f}, R-squared {expected_r2:.4f}"
            in reports.text
        )


@pytest.mark.side_by_side
def test_segment_metrics_match_reference(spark, awkward_dir, dense_ridge):
    predictions = add_predictions(dense_ridge, scoring_rows(awkward_dir))
    expected = [
        (
            segment,
            str(level),
            len(rows),
            float((rows["prediction"] - rows[LABEL]).mean()),
            *compute_regression_metrics(rows),
        )
        for segment in (*scoring.SEGMENTS, "all")
        for level, rows in predictions.assign(all="all").groupby(segment)
    ]
    assert_same_rows(
        scoring.scoring_error_by_segment(spark, awkward_dir), expected, tolerance=1e-7
    )


@pytest.mark.side_by_side
def test_calibration_matches_reference(spark, awkward_dir, dense_ridge):
    predictions = add_predictions(dense_ridge, scoring_rows(awkward_dir))
    expected = [
        (
            int(bucket),
            len(rows),
            *rows[["prediction", LABEL]].mean(),
            compute_regression_metrics(rows)[0],
            float((rows[LABEL] >= 15).mean()),
        )
        for bucket, rows in predictions.groupby(
            (predictions["prediction"] // 15 * 15).to_numpy()
        )
    ]
    assert_same_rows(
        scoring.prediction_calibration(spark, awkward_dir), expected, tolerance=1e-7
    )


def test_deliveries_are_validated_and_scored_independently(
    spark, awkward_dir, planes, model_folder, dense_ridge, tmp_path, reports
):
    landing_dir = tmp_path / "landing"
    output_path = str(tmp_path / "predictions")
    landing_dir.mkdir()
    awkward.write_files(landing_dir, awkward.make_delivery_files())
    report_df = score_deliveries(
        spark, [str(landing_dir)], planes, model_folder, output_path
    ).report
    results_by_file = {row.file_name: row for row in report_df.collect()}

    assert results_by_file.keys() == awkward.make_delivery_files().keys()
    assert results_by_file.pop("lacking.csv")[2:] == (
        "bad_schema",
        None,
        None,
        None,
        None,
        None,
    )
    for name in ("cancelled.csv", "header_only.csv"):
        assert results_by_file.pop(name)[2:] == ("no_rows", 0, 0, 0, None, None)
    for name, result in results_by_file.items():
        delivery_sql = f"WITH new_flights AS (FROM ({TYPED_DELIVERIES}) WHERE file_name = '{name}') FROM ({SCORING_TABLE})"
        expected = add_predictions(dense_ridge, query_pandas(delivery_sql, awkward_dir))
        assert (result.status, result.scored_rows) == ("ok", len(expected))
        assert (result.rmse, result.r2) == pytest.approx(
            compute_regression_metrics(expected)
        )
    assert read_table(spark, output_path).count() == sum(
        result.scored_rows for result in results_by_file.values()
    )
    assert sum(record.levelname == "ERROR" for record in reports.records) == 3


def test_part_file_names_and_corrupt_files_do_not_affect_other_deliveries(
    spark, planes, model_folder, tmp_path
):
    files = awkward.make_delivery_files()
    part_files = {
        "part-20080101.csv": files["regular.csv"],
        "part-20080201.csv": files["lacking.csv"],
    }
    awkward.write_files(tmp_path, part_files)
    for name in ("cut.csv.bz2", "cut +1 é%. too.csv.bz2"):
        awkward.write_truncated_file(tmp_path / name)
    report_df, predictions_df = score_deliveries(
        spark, [str(tmp_path)], planes, model_folder
    )
    expected_statuses = [
        ("part-20080101.csv", "ok"),
        ("part-20080201.csv", "bad_schema"),
    ]
    expected_statuses += [
        ("cut.csv.bz2", "unreadable"),
        ("cut +1 é%. too.csv.bz2", "unreadable"),
    ]
    assert_same_rows(report_df.select("file_name", "status"), expected_statuses)
    assert_same_rows(
        predictions_df.select("file_name").distinct(), [("part-20080101.csv",)]
    )


@pytest.mark.side_by_side
def test_error_percentiles_match_reference(spark, awkward_dir, dense_ridge):
    predictions = add_predictions(dense_ridge, scoring_rows(awkward_dir))
    errors = predictions["prediction"] - predictions[LABEL]
    percentiles = [0, 1, 25, 50, 75, 95, 99, 100]
    expected = [
        (
            carrier,
            len(group_errors),
            *np.percentile(group_errors, percentiles, method="inverted_cdf").tolist(),
        )
        for carrier, group_errors in [
            (None, errors),
            *errors.groupby(predictions["UniqueCarrier"]),
        ]
    ]
    assert_same_rows(
        scoring.prediction_error_percentiles(spark, awkward_dir),
        expected,
        tolerance=1e-7,
    )


def test_schema_is_validated_before_loading_other_inputs(spark, tmp_path):
    types = {
        name: dtype for name, dtype in STORED_FLIGHT_TYPES.items() if name != "Dest"
    } | {"Month": "string"}
    pq.write_table(awkward.make_arrow_table([], types), tmp_path / "flights.parquet")
    with pytest.raises(
        SchemaError, match="Month is string instead of int; Dest is missing"
    ):
        score_table(
            spark,
            [str(tmp_path / "flights.parquet")],
            "no planes",
            "no model",
            str(tmp_path / "out"),
        )


def test_missing_planes_or_model_error_includes_path(
    spark, awkward_dir, planes, model_folder, tmp_path
):
    flight_paths = [get_table_path(awkward_dir, "new_flights")]
    missing_path = str(tmp_path / "nowhere")
    with pytest.raises(MissingInputError, match="nowhere"):
        score_table(
            spark, flight_paths, missing_path, model_folder, str(tmp_path / "out")
        )
    with pytest.raises(ModelError, match="nowhere"):
        score_table(spark, flight_paths, planes, missing_path, str(tmp_path / "out"))


@pytest.mark.parametrize(
    "changes, reason",
    [
        ({"Cancelled": 1}, "after the aircraft lookup"),
        ({"ArrDelay": None}, "to score"),
        ({"Year": 1900}, "to score"),
    ],
)
def test_empty_stage_fails_and_preserves_existing_output(
    spark, planes, model_folder, tmp_path, changes, reason
):
    pq.write_table(
        awkward.make_arrow_table([awkward.make_flight(**changes)]),
        tmp_path / "flights.parquet",
    )
    existing_df = write_table(spark.range(3), str(tmp_path / "out"))
    with pytest.raises(EmptyStageError, match=reason):
        prepare_scoring_table(
            load_table(spark, str(tmp_path), "flights"), read_table(spark, planes)
        )
    with pytest.raises(EmptyStageError, match=reason):
        score_table(
            spark,
            [str(tmp_path / "flights.parquet")],
            planes,
            model_folder,
            str(tmp_path / "out"),
        )
    awkward.write_files(
        tmp_path,
        {
            "flights.csv": [
                awkward.CSV_HEADER,
                awkward.csv_line(awkward.make_flight(**changes)),
            ]
        },
    )
    report_df, _ = score_deliveries(
        spark,
        [str(tmp_path / "flights.csv")],
        planes,
        model_folder,
        str(tmp_path / "out"),
    )
    assert report_df.first().status == "no_rows"
    assert existing_df.count() == 3
