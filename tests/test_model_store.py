"""Tests that a saved model loads from its path alone and produces identical predictions."""

import shutil
from pathlib import Path

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator

from arrivalcast.errors import ModelError, StorageError
from arrivalcast.jobs.scoring import compare_with_saved
from arrivalcast.models.data import Inputs
from arrivalcast.models.explain import top_features
from arrivalcast.models.linear import LinearLearner
from arrivalcast.models.mllib import MllibPipeline
from arrivalcast.models.store import NamedModel, export_model, load_model, save_model
from arrivalcast.models.trees import BoostedLearner, TreeLearner
from arrivalcast.models.tuning import Validation, fit
from arrivalcast.plans.scoring import build_scoring_table
from arrivalcast.queries.scoring import EXPORTED_MODELS, model_export_job
from arrivalcast.schema import LABEL
from arrivalcast.sources.scratch import materialize
from arrivalcast.sources.storage import Location
from arrivalcast.sources.tables import load_tables, read_table
from tests import brute_force
from tests.brute_force import rmse, training_rows
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def new_rows(spark, awkward_dir):
    return materialize(
        build_scoring_table(*load_tables(spark, awkward_dir, "new_flights", "planes"))
    )


def test_each_model_type_overwrites_previous_save_and_round_trips(
    spark, table_folder, new_rows, tmp_path
):
    cv_results = {"tree": Validation((1.0, None, 2.0))}
    for learner, validations in [
        (BoostedLearner(trees=2), {}),
        (TreeLearner(3), cv_results),
        (LinearLearner(), {}),
    ]:
        model = fit(learner, read_table(spark, table_folder))
        save_model(spark, NamedModel("any", model, validations), str(tmp_path))
        (result,) = compare_with_saved(
            model, str(tmp_path), new_rows, tolerance=0
        ).collect()
        assert result[:3] == ("tuned" if validations else "plain", new_rows.count(), 0)
    assert not any(entry.is_dir() for entry in (tmp_path / "odd").iterdir())


def test_failed_save_preserves_previous_model(
    spark, model_folder, new_rows, tmp_path, monkeypatch
):
    model_path = str(shutil.copytree(model_folder, tmp_path / "model"))
    previous_model = load_model(spark, model_path).model

    def fail_after_partial_write(location, content):
        Path(location.path).write_text(content[:10])
        raise OSError("the disk is full")

    monkeypatch.setattr(Location, "write_text", fail_after_partial_write)
    for _ in range(2):
        with pytest.raises(OSError):
            save_model(
                spark,
                NamedModel("newer", fit(LinearLearner(penalty=50), new_rows)),
                model_path,
            )
    assert (
        compare_with_saved(previous_model, model_path, new_rows, tolerance=0)
        .first()
        .changed_rows
        == 0
    )


def test_save_and_export_do_not_overwrite_table(spark, model_folder, table_folder):
    artifact = load_model(spark, model_folder)
    with pytest.raises(StorageError):
        save_model(spark, artifact, table_folder)
    with pytest.raises(StorageError):
        export_model(spark, artifact.model, table_folder)


@pytest.mark.side_by_side
def test_mllib_exports_match_original_predictions(spark, awkward_dir, dense_ridge):
    results = {
        (row.model, row.dataset): row
        for row in model_export_job(spark, awkward_dir).collect()
    }
    assert len(results) == 6
    for dataset, rows in (
        ("train", training_rows(awkward_dir)),
        ("score", brute_force.scoring_rows(awkward_dir)),
    ):
        assert all(
            results[model, dataset][2:4] == (len(rows), 0) for model in EXPORTED_MODELS
        )
        assert results["ridge", dataset].rmse == pytest.approx(
            rmse(dense_ridge.predict(rows), rows[LABEL])
        )


def test_export_overwrites_previous_and_preserves_top_features_and_terms(
    spark, table_folder, tmp_path
):
    for learner in (TreeLearner(3), LinearLearner()):
        model = fit(learner, read_table(spark, table_folder))
        export_model(spark, model, str(tmp_path))
        exported = load_model(spark, str(tmp_path)).model
        assert_same_rows(top_features(spark, exported), top_features(spark, model))
    assert_same_rows(exported.terms(spark), model.terms(spark))
    assert not list(tmp_path.glob("stages/*Tree*"))


def test_extracts_terms_from_mllib_pipeline_stages(spark):
    df = spark.range(60).selectExpr(
        "id AS x", "array('a b', 'É', 'É')[id % 3] AS kind", "id + id % 3 + id % 7 AS y"
    )
    preprocessing = [
        VectorAssembler(inputCols=["x"], outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
        StringIndexer(inputCol="kind", outputCol="index", handleInvalid="keep"),
        OneHotEncoder(inputCol="index", outputCol="block"),
        VectorAssembler(inputCols=["scaled", "block"], outputCol="features"),
    ]
    mllib_model = Pipeline(
        stages=[
            Pipeline(stages=preprocessing),
            LinearRegression(labelCol="y", regParam=0.1),
        ]
    ).fit(df)
    native_model = fit(LinearLearner(), df, Inputs(("x",), ("kind",), "y"))
    assert_same_rows(
        MllibPipeline(mllib_model).terms(spark),
        native_model.terms(spark),
        tolerance=1e-7,
    )
    with pytest.raises(ModelError, match="3 weights for 1 named inputs"):
        MllibPipeline(PipelineModel(mllib_model.stages[1:])).terms(spark)


def test_compare_with_saved_detects_different_model(
    spark, table_folder, model_folder, new_rows
):
    other_model = fit(LinearLearner(penalty=50), read_table(spark, table_folder))
    assert (
        compare_with_saved(other_model, model_folder, new_rows).first().changed_rows
        == new_rows.count()
    )


def test_loads_mllib_pipeline_and_cross_validator_models(spark, new_rows, tmp_path):
    regression = LinearRegression(labelCol=LABEL)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["DepDelay"], outputCol="features"),
            regression,
        ]
    )
    cv_model = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=[{regression.regParam: 0.1}],
        evaluator=RegressionEvaluator(labelCol=LABEL),
        numFolds=2,
    ).fit(new_rows)
    for form, model in (("tuned", cv_model), ("plain", cv_model.bestModel)):
        model.save(str(tmp_path / form))
        loaded = load_model(spark, str(tmp_path / form))
        assert loaded.form == form
        assert_same_rows(
            loaded.predict(new_rows), model.transform(new_rows).drop("features")
        )


def test_missing_model_raises_descriptive_error(spark, table_folder, tmp_path):
    with pytest.raises(ModelError, match="there is no model"):
        load_model(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ModelError, match="not a model folder"):
        load_model(spark, table_folder)


@pytest.mark.parametrize("pattern", ["part-*", "*.json"])
def test_corrupt_model_raises_descriptive_error(spark, model_folder, tmp_path, pattern):
    shutil.copytree(
        model_folder, tmp_path / "incomplete", ignore=shutil.ignore_patterns(pattern)
    )
    shutil.copytree(model_folder, tmp_path / "garbled")
    # Simulate corruption by overwriting one file with arbitrary text.
    next((tmp_path / "garbled").rglob(pattern)).write_text("garbled")
    with pytest.raises(ModelError, match="damaged|not saved to the end"):
        load_model(spark, str(tmp_path / "incomplete"))
    with pytest.raises(ModelError, match="damaged"):
        load_model(spark, str(tmp_path / "garbled"))
