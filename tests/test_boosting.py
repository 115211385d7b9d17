"""Test gradient boosting on packed rows against MLlib's GBTRegressor."""

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor

from arrivalcast.errors import ModelError
from arrivalcast.models import boosting, trees
from arrivalcast.models.data import Inputs
from arrivalcast.models.trees import BoostedLearner
from arrivalcast.models.tuning import fit

INPUTS = Inputs(("wide", "narrow", "flat"), ("kind",), "y")


def make_noisy_df(spark, num_rows):
    feature_exprs = (
        "pmod(hash(id), 5000) AS wide",
        "id % 7 AS narrow",
        "1 AS flat",
        "string(nullif(id % 31, 0)) AS kind",
    )
    label_expr = "wide / 100 * (narrow - 2) + pmod(hash(kind), 40) + pmod(hash(id, 1), 1000) / 37 AS y"
    return (
        spark.range(num_rows, numPartitions=3)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", label_expr)
    )


def splits(model):
    return [line for line in model.toDebugString.splitlines() if "If (" in line]


@pytest.mark.parametrize(
    "count, learner",
    [
        (1, BoostedLearner(2, 2)),
        (90, BoostedLearner(2, 0)),
        (120, BoostedLearner(4, 5)),
        (3000, BoostedLearner(3, 3, step_size=0.3, bins=300)),
        (20_000, BoostedLearner(2, 4, seed=7)),
        (40_000, BoostedLearner(7, 2)),
    ],
)
def test_fitted_model_matches_mllib(spark, monkeypatch, count, learner):
    captured_dfs, original_fit = [], Estimator.fit
    monkeypatch.setattr(
        Estimator,
        "fit",
        lambda self, df: captured_dfs.append(df) or original_fit(self, df),
    )
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 30_000)
    monkeypatch.setattr(boosting, "_PAIRS_PER_PASS", 3)
    monkeypatch.setattr(boosting, "_TASKS_PER_SUM", 3)
    monkeypatch.setattr(boosting, "_SUMMED_ROWS", 5000)
    actual, (training_df,) = (
        fit(learner, make_noisy_df(spark, count), INPUTS).regressor,
        captured_dfs,
    )

    mllib_gbt = GBTRegressor(
        labelCol="y",
        maxIter=learner.trees,
        maxDepth=learner.max_depth,
        stepSize=learner.step_size,
    )
    expected = original_fit(
        mllib_gbt.setMaxBins(learner.bins).setSeed(learner.seed), training_df
    )
    assert (splits(actual), actual.treeWeights) == (
        splits(expected),
        expected.treeWeights,
    )
    np.testing.assert_allclose(
        actual.featureImportances.toArray(),
        expected.featureImportances.toArray(),
        atol=1e-9,
    )
    predictions_df = actual.transform(
        expected.transform(training_df).withColumnRenamed("prediction", "expected")
    )
    assert predictions_df.filter("abs(prediction - expected) < 1e-9").count() == count


@pytest.mark.parametrize(
    "wrong", [{"trees": 0}, {"max_depth": 31}, {"step_size": 0}, {"bins": 1}]
)
def test_rejects_invalid_hyperparameters(spark, wrong):
    with pytest.raises(ModelError, match="boosting needs"):
        fit(
            BoostedLearner(**wrong),
            make_noisy_df(spark, 10),
            Inputs(("wide",), (), "y"),
        )
