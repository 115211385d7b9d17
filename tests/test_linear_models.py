"""Test linear models against dense reference solutions that use neither Spark nor Gram matrices."""

from dataclasses import replace

import numpy as np
import pytest

from arrivalcast.errors import ModelError
from arrivalcast.jobs.model_training import tune_ridge_penalty
from arrivalcast.models.data import Inputs
from arrivalcast.models.explain import coefficients
from arrivalcast.models.linear import LinearLearner
from arrivalcast.models.tuning import Folds, fit
from arrivalcast.queries import modelling
from arrivalcast.schema import LABEL
from arrivalcast.sources.tables import read_table
from tests.brute_force import DenseLinear, rmse, training_rows
from tests.compare import assert_same_rows

SMALL_INPUTS = Inputs(numeric=("x", "flat"), categorical=("kind",), label="y")


def make_small_df(spark, label="3 * id + 1"):
    return spark.range(20).selectExpr(
        "id AS x", "5 AS flat", "'only' AS kind", f"double({label}) AS y"
    )


def get_named_weights(model: DenseLinear):
    return [
        *zip(model.names, model.weights.tolist()),
        ("intercept", float(model.intercept)),
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["shared", "awkward"])
def test_ridge_coefficients(spark, data_dirs, kind):
    expected = get_named_weights(DenseLinear(training_rows(data_dirs[kind])))
    assert_same_rows(
        modelling.ridge_model_job(spark, data_dirs[kind]), expected, tolerance=1e-7
    )


@pytest.mark.parametrize("l1_share", [0.0, 0.5])
def test_high_cardinality_fit_satisfies_optimality_conditions(
    spark, without_broadcast, l1_share
):
    feature_exprs = (
        "id % 13 AS x",
        "string(id % 6000) AS kind",
        "string(pmod(hash(id), 50)) AS other",
    )
    df = spark.range(30_000).selectExpr(
        *feature_exprs, "double(id % 13 + id % 6000 % 17 + pmod(hash(-id), 9)) AS y"
    )
    model = fit(
        LinearLearner(0.05, l1_share), df, Inputs(("x",), ("kind", "other"), "y")
    )
    weights = dict(coefficients(spark, model).collect())
    assert len(weights) == 6052

    scored_pdf = model.predict(df).toPandas()
    residuals = (scored_pdf["prediction"] - scored_pdf["y"]).groupby(scored_pdf["kind"])
    feature_std = np.sqrt(
        residuals.size() / len(scored_pdf) * (1 - residuals.size() / len(scored_pdf))
    )
    scaled_weights = feature_std * [
        weights[f"kind={level}"] for level in feature_std.index
    ]
    gradient = residuals.sum() / len(scored_pdf) / feature_std + 0.05 * (
        1 - l1_share
    ) * scaled_weights / scored_pdf["y"].std(ddof=0)
    assert residuals.sum().sum() == pytest.approx(0, abs=1e-6)
    np.testing.assert_allclose(
        gradient[scaled_weights != 0],
        -0.05 * l1_share * np.sign(scaled_weights[scaled_weights != 0]),
        atol=1e-9,
    )
    assert (gradient[scaled_weights == 0].abs() <= 0.05 * l1_share + 1e-9).all()


def test_fit_raises_when_not_converged(spark, table_folder):
    with pytest.raises(ModelError, match="not converged after 5 steps"):
        fit(LinearLearner(max_steps=5), read_table(spark, table_folder))


def test_single_populated_fold_returns_null_scores_and_selects_no_penalty(spark):
    scores = tune_ridge_penalty(
        Folds(make_small_df(spark).selectExpr("*", "1 AS fold"), 3, SMALL_INPUTS)
    ).collect()
    assert len(scores) == 9 and {
        (row.rmse, row.mean_rmse, row.chosen) for row in scores
    } == {(None, None, False)}


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["shared", "awkward"])
def test_elastic_net_minimizes_objective(spark, data_dirs, kind):
    reference = DenseLinear(training_rows(data_dirs[kind]))
    fitted_weights = dict(modelling.elastic_net_fit(spark, data_dirs[kind]).collect())
    assert set(fitted_weights) == {*reference.names, "intercept"}
    weights = np.array([fitted_weights[name] for name in reference.names])
    min_objective = reference.elastic_net_objective(
        *reference.elastic_net(0.1, 0.5), 0.1, 0.5
    )
    assert reference.elastic_net_objective(
        weights, fitted_weights["intercept"], 0.1, 0.5
    ) == pytest.approx(min_objective, rel=1e-6)
    assert (weights == 0).any()


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["shared", "awkward"])
def test_cross_validation_excludes_held_out_fold_from_training(spark, data_dirs, kind):
    pdf = training_rows(data_dirs[kind])
    fold_masks = [pdf["Month"] % 3 == fold for fold in range(3)]
    rmse_by_penalty = {
        penalty: [
            rmse(DenseLinear(pdf[~mask], penalty).predict(pdf[mask]), pdf[mask][LABEL])
            for mask in fold_masks
        ]
        for penalty in (0.01, 0.1, 1.0)
    }
    mean_rmses = {
        penalty: sum(fold_rmses) / 3 for penalty, fold_rmses in rmse_by_penalty.items()
    }
    expected = [
        (
            penalty,
            fold,
            int(mask.sum()),
            rmse_by_penalty[penalty][fold],
            mean,
            mean == min(mean_rmses.values()),
        )
        for penalty, mean in mean_rmses.items()
        for fold, mask in enumerate(fold_masks)
    ]
    assert_same_rows(
        modelling.ridge_penalty_tuning(spark, data_dirs[kind]), expected, tolerance=1e-7
    )


def test_empty_fold_has_null_rmse_and_out_of_range_fold_is_rejected(spark):
    df = make_small_df(spark).selectExpr("*", "int(x % 2) AS fold")
    scores = (
        tune_ridge_penalty(Folds(df, 3, SMALL_INPUTS), [0.1]).orderBy("fold").collect()
    )
    assert [(row.validation_rows, row.rmse is None) for row in scores] == [
        (10, False),
        (10, False),
        (0, True),
    ]
    assert scores[2].mean_rmse == pytest.approx((scores[0].rmse + scores[1].rmse) / 2)
    with pytest.raises(ModelError, match="numbered from 0 to 2"):
        Folds(df.withColumn("fold", df.fold + 2), 3, SMALL_INPUTS)


@pytest.mark.side_by_side
def test_top_coefficients_include_names_and_per_unit_weights(
    spark, awkward_dir, dense_ridge
):
    top_weights = sorted(
        get_named_weights(dense_ridge)[:-1],
        key=lambda item: (-round(abs(item[1]), 3), item[0]),
    )[:20]
    expected = [
        (rank, name, weight, weight / float(dense_ridge.deviation.get(name, 1)))
        for rank, (name, weight) in enumerate(top_weights, 1)
    ]
    assert_same_rows(
        modelling.top_coefficients(spark, awkward_dir), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    "label, slope, intercept", [("3 * id + 1", 3.0, 1.0), ("4", 0.0, 4.0)]
)
def test_constant_features_have_zero_weight(spark, label, slope, intercept):
    model = fit(LinearLearner(penalty=0), make_small_df(spark, label), SMALL_INPUTS)
    expected = [
        ("x", slope),
        ("flat", 0.0),
        ("kind=only", 0.0),
        ("intercept", intercept),
    ]
    assert_same_rows(coefficients(spark, model, per_unit=True), expected)


def test_fit_handles_collinear_features(spark):
    df = make_small_df(spark).selectExpr("x", "2 * x AS flat", "kind", "y")
    predictions_df = fit(LinearLearner(penalty=0), df, SMALL_INPUTS).predict(df)
    assert_same_rows(predictions_df.select("x", "prediction"), df.select("x", "y"))


def test_model_requires_labelled_rows_and_one_weight_per_feature(spark):
    with pytest.raises(ModelError, match="no rows"):
        fit(LinearLearner(), make_small_df(spark, label="NULL"), SMALL_INPUTS)
    with pytest.raises(ModelError, match="3 weights for 2 named inputs"):
        replace(
            fit(LinearLearner(), make_small_df(spark), SMALL_INPUTS),
            weights=np.zeros(3),
        )
