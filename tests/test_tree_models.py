"""Tests for tree models. Exact splits may vary, so these check invariants and accuracy."""

import math
from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from arrivalcast.errors import ModelError
from arrivalcast.models import trees
from arrivalcast.models.data import Inputs
from arrivalcast.models.trees import BoostedLearner, TreeLearner
from arrivalcast.models.tuning import fit
from arrivalcast.queries import modelling, scoring
from arrivalcast.schema import (
    CATEGORICAL_INPUTS,
    LABEL,
    MODEL_TABLE_COLUMNS,
    NUMERIC_INPUTS,
)
from tests.brute_force import (
    decile_baseline_rmse,
    rmse,
    scoring_rows,
    training_rows,
    to_tuples,
)
from tests.compare import assert_same_rows

INPUT_COLUMNS = [*NUMERIC_INPUTS, *CATEGORICAL_INPUTS]


def get_validated_predictions(predictions_df, data_dir):
    """Assert the invariants common to all models and return the training rows with their predictions."""
    predictions_pdf = predictions_df.toPandas()
    for dataset, expected in (
        ("train", training_rows(data_dir)),
        ("score", scoring_rows(data_dir)),
    ):
        actual = predictions_pdf.loc[
            predictions_pdf["dataset"] == dataset, list(MODEL_TABLE_COLUMNS)
        ]
        assert sorted(map(_repr_as_floats, to_tuples(actual))) == sorted(
            map(_repr_as_floats, to_tuples(expected))
        )
    assert np.isfinite(predictions_pdf["prediction"]).all()
    assert (
        predictions_pdf.groupby(INPUT_COLUMNS, dropna=False)["prediction"].nunique()
        == 1
    ).all()
    train = predictions_pdf[predictions_pdf["dataset"] == "train"]
    assert rmse(train["prediction"], train[LABEL]) <= decile_baseline_rmse(train)
    return train


def _repr_as_floats(row):
    return repr([float(value) if isinstance(value, int) else value for value in row])


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["shared", "awkward"])
def test_tree_predicts_leaf_means(spark, data_dirs, kind):
    train = get_validated_predictions(
        scoring.decision_tree_scoring(spark, data_dirs[kind]), data_dirs[kind]
    )
    leaf_means = train.groupby("prediction")[LABEL].mean()
    assert len(leaf_means) <= 256
    np.testing.assert_allclose(leaf_means.index, leaf_means, atol=1e-9)


@pytest.mark.side_by_side
def test_boosting_error_curve_decreases_to_final_model_rmse(spark, awkward_dir):
    train = get_validated_predictions(
        scoring.boosted_trees_scoring(spark, awkward_dir), awkward_dir
    )
    curve = scoring.boosting_error_curve(spark, awkward_dir).orderBy("trees").toPandas()
    assert curve["trees"].tolist() == list(range(1, 21))
    assert set(zip(curve["train_rows"], curve["score_rows"])) == {
        (len(train), len(scoring_rows(awkward_dir)))
    }
    assert curve["train_rmse"].is_monotonic_decreasing
    assert curve["train_rmse"].iloc[-1] == pytest.approx(
        rmse(train["prediction"], train[LABEL])
    )


@pytest.mark.side_by_side
def test_feature_importances_cover_all_inputs(spark, data_dir):
    ranked = (
        modelling.tree_feature_importance(spark, data_dir).orderBy("position").collect()
    )
    assert sorted(row.feature for row in ranked) == sorted(INPUT_COLUMNS)
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
    assert ranked[0].feature == "DepDelay" and ranked[-1].importance >= 0
    assert sum(row.importance for row in ranked) == pytest.approx(1)


@pytest.mark.side_by_side
def test_both_depths_outperform_mean_baseline_on_same_folds(spark, data_dir):
    scores = modelling.tree_depth_tuning(spark, data_dir).toPandas()
    total_rows = len(training_rows(data_dir))
    assert len(scores) == 6 and (scores["total_rows"] == total_rows).all()
    assert (scores.groupby("max_depth")["validation_rows"].sum() == total_rows).all()
    assert (
        abs(scores["validation_rows"] - total_rows / 3)
        < 5 * math.sqrt(total_rows * 2 / 9)
    ).all()
    assert (scores["rmse"] < scores["baseline_rmse"]).all()
    np.testing.assert_allclose(
        scores["mean_rmse"], scores.groupby("max_depth")["rmse"].transform("mean")
    )
    assert (
        scores["chosen"] == (scores["mean_rmse"] == scores["mean_rmse"].min())
    ).all()


def test_single_split_separates_any_category_subset(spark):
    df = spark.range(600).selectExpr(
        "1 AS flat", "string(id % 6) AS kind", "string(NULL) AS blank", "id % 2 AS y"
    )
    model = fit(TreeLearner(max_depth=1), df, Inputs(("flat",), ("blank", "kind"), "y"))
    assert model.importances == {"flat": 0, "blank": 0, "kind": 1}
    assert_same_rows(
        model.predict(df).select("y", "prediction").distinct(), [(0, 0.0), (1, 1.0)]
    )


def test_unseen_category_is_predicted_like_most_frequent_category(spark):
    train_df = spark.range(90).selectExpr(
        "1 AS flat", "if(id < 10, 'rare', 'usual') AS kind", "if(id < 10, 60, 2) AS y"
    )
    model = fit(TreeLearner(), train_df, Inputs(("flat",), ("kind",), "y"))
    unseen_df = spark.range(2).selectExpr(
        "1 AS flat", "if(id = 0, 'new', NULL) AS kind"
    )
    assert_same_rows(model.predict(unseen_df), [(1, "new", 2.0), (1, None, 2.0)])


def test_tree_distinguishes_null_from_most_frequent_category(spark):
    train_df = spark.range(80).selectExpr(
        "1 AS flat", "if(id < 20, NULL, 'usual') AS kind", "if(id < 20, 60, 2) AS y"
    )
    model = fit(TreeLearner(), train_df, Inputs(("flat",), ("kind",), "y"))
    scoring_df = spark.range(3).selectExpr(
        "1 AS flat", "array('usual', 'new', NULL)[id] AS kind"
    )
    assert_same_rows(
        model.predict(scoring_df),
        [(1, "usual", 2.0), (1, "new", 60.0), (1, None, 60.0)],
    )


def test_max_bins_is_independent_of_category_cardinality(spark):
    df = spark.range(500).selectExpr("id % 7 AS x", "string(id) AS kind", "id % 7 AS y")
    model = fit(TreeLearner(), df, Inputs(("x",), ("kind",), "y"))
    assert (
        model.regressor.getMaxBins()
        == TreeLearner().bins
        < model.encoding.sizes["kind"]
    )


def test_tree_rejects_empty_training_data(spark):
    with pytest.raises(ModelError, match="too few"):
        fit(
            TreeLearner(),
            spark.range(0).selectExpr("id", "id AS y"),
            Inputs(("id",), (), "y"),
        )


@pytest.mark.parametrize(
    "learner", [TreeLearner(max_depth=2), BoostedLearner(trees=2, max_depth=2)]
)
def test_trees_train_on_all_rows_with_bounded_partition_size(
    spark, monkeypatch, learner
):
    partition_sizes, original_fit = [], Estimator.fit

    def spy_fit(estimator, train_df):
        partition_sizes.extend(
            count
            for _, count in train_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 500, raising=False)
    df = spark.range(6000, numPartitions=1).selectExpr(
        "id", "id % 4 AS x", "id % 4 AS y"
    )
    model = fit(learner, df, Inputs(("id", "x"), (), "y"))
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 600
    assert model.predict(df).where("abs(prediction - y) > 1e-9").isEmpty()


def test_boosting_limits_cached_bytes_per_row_and_unpersists(spark):
    def get_cached_rdd_sizes():
        return {
            info.id(): info.memSize() + info.diskSize()
            for info in spark._jsc.sc().getRDDStorageInfo()
        }

    baseline, peak_bytes = get_cached_rdd_sizes(), 0
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "id", "id % 7 AS x", "id % 7 + id % 5 AS y"
    )
    with ThreadPoolExecutor(1) as pool:
        fit_future = pool.submit(
            fit, BoostedLearner(trees=7, max_depth=1), df, Inputs(("id", "x"), (), "y")
        )
        while wait([fit_future], timeout=0.02).not_done:
            peak_bytes = max(
                peak_bytes,
                sum(
                    size
                    for rdd_id, size in get_cached_rdd_sizes().items()
                    if rdd_id not in baseline
                ),
            )
    assert fit_future.result().regressor.getNumTrees == 7
    assert 0 < peak_bytes / 30_000 < 64
    assert get_cached_rdd_sizes().keys() <= baseline.keys()
