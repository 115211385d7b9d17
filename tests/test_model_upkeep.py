"""Tests for retraining, backtesting and ablation against dense reference models fitted on DuckDB-prepared data."""

import shutil
from dataclasses import replace

import pytest

from arrivalcast.jobs.model_upkeep import retrain_and_promote
from arrivalcast.models.store import NamedModel, load_model, save_model
from arrivalcast.queries import modelling
from arrivalcast.queries.scoring_sql import SCORING_TABLE
from arrivalcast.queries.training_sql import TRAINING_TABLE
from arrivalcast.schema import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS
from arrivalcast.sources.tables import load_tables
from tests.brute_force import (
    DenseLinear,
    query_pandas,
    rmse,
    scoring_rows,
    training_rows,
)
from tests.compare import assert_same_rows


def query_training_rows(flights_sql: str, data_dir: str):
    return query_pandas(
        f"WITH flights AS ({flights_sql}) FROM ({TRAINING_TABLE})", data_dir
    ).dropna(subset=list(NUMERIC_INPUTS))


def query_scoring_rows(flights_sql: str, data_dir: str):
    return query_pandas(
        f"WITH new_flights AS ({flights_sql}) FROM ({SCORING_TABLE})", data_dir
    )


@pytest.mark.side_by_side
def test_current_and_retrained_models_are_compared_on_holdout_months(spark, data_dir):
    test = query_scoring_rows(
        "FROM main.new_flights WHERE Month IN (10, 11, 12)", data_dir
    )
    combined_sql = "FROM main.flights UNION ALL FROM new_flights WHERE (Month IN (10, 11, 12)) IS NOT TRUE"
    train_sets = {
        "current": training_rows(data_dir),
        "retrained": query_training_rows(combined_sql, data_dir),
    }
    test_rmses = {
        name: rmse(DenseLinear(train).predict(test), test[LABEL])
        for name, train in train_sets.items()
    }
    best = min(test_rmses, key=test_rmses.get)
    expected = [
        (name, len(train), len(test), test_rmses[name], name == best)
        for name, train in train_sets.items()
    ]
    assert_same_rows(
        modelling.yearly_retrain_job(spark, data_dir), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    "months, winner", [((10, 11, 12), "retrained"), ((99,), "current")]
)
def test_promotes_retrained_model_only_if_better_on_holdout(
    spark, awkward_dir, model_folder, tmp_path, months, winner
):
    model_path = str(shutil.copytree(model_folder, tmp_path / "model"))
    save_model(
        spark,
        NamedModel(
            "bad", replace(load_model(spark, model_path).model, intercept=500.0)
        ),
        model_path,
    )
    tables = load_tables(
        spark, awkward_dir, "flights", "new_flights", "planes", "airports"
    )
    result_df = retrain_and_promote(
        *tables, str(tmp_path / "table"), model_path, months
    )
    assert [row.model for row in result_df.collect() if row.in_service] == [winner]
    assert (
        load_model(spark, model_path).name
        == {"retrained": "ridge", "current": "bad"}[winner]
    )


@pytest.mark.side_by_side
def test_quarterly_backtest_trains_only_on_earlier_flights(spark, data_dir):
    expected = []
    for quarter, start_month in enumerate((1, 4, 7, 10), 1):
        test = query_scoring_rows(
            f"FROM flights WHERE Year = 2006 AND Month BETWEEN {start_month} AND {start_month + 2}",
            data_dir,
        )
        if quarter == 1:
            expected.append((quarter, 0, len(test), None, None))
            continue
        train = query_training_rows(
            f"FROM main.flights WHERE Year = 2006 AND Month BETWEEN 1 AND {start_month - 1}",
            data_dir,
        )
        errors = DenseLinear(train).predict(test) - test[LABEL]
        expected.append(
            (quarter, len(train), len(test), float(errors.mean()), rmse(errors, 0))
        )
    assert_same_rows(
        modelling.quarterly_backtest_job(spark, data_dir, 2006),
        expected,
        tolerance=1e-7,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["shared", "awkward"])
def test_ablation_drops_one_feature_at_a_time(spark, data_dirs, kind):
    datasets = (training_rows(data_dirs[kind]), scoring_rows(data_dirs[kind]))
    metrics_by_column = {}
    for column in ("none", *NUMERIC_INPUTS, *CATEGORICAL_INPUTS):
        model = DenseLinear(datasets[0], left_out=column)
        metrics_by_column[column] = len(model.names), *(
            rmse(model.predict(rows), rows[LABEL]) for rows in datasets
        )
    expected = [
        (column, *metrics, metrics[-1] - metrics_by_column["none"][-1])
        for column, metrics in metrics_by_column.items()
    ]
    assert_same_rows(
        modelling.feature_ablation(spark, data_dirs[kind]), expected, tolerance=1e-7
    )
