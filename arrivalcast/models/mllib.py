"""MLlib interoperability: convert models to standard MLlib pipelines and wrap pipelines saved by MLlib."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StandardScalerModel,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcast.errors import ModelError
from arrivalcast.functions.sql import quoted, text
from arrivalcast.models.data import PREDICTION
from arrivalcast.models.linear import INTERCEPT, TERMS_SCHEMA, LinearModel
from arrivalcast.models.trees import (
    FEATURES_COL,
    TreeModel,
    build_numeric_feature_exprs,
)
from arrivalcast.sources.tables import create_stats_table

# Matches column copies in a SQL statement. Copying strips the level name metadata, as MLlib rejects empty names.
_COLUMN_COPY_PATTERN = r", `([^`]+)` \+ 0 AS `([^`]+)`"


def to_pipeline(spark: SparkSession, model: LinearModel | TreeModel) -> PipelineModel:
    """Convert the model to a pipeline of built-in MLlib stages that reads the raw input columns.

    Preprocessing is nested as the first stage. Levels are collected to the driver because MLlib holds them in memory.
    """
    encoding = model.encoding
    level_rows = encoding.levels.orderBy("level_index", "level").collect()
    levels = {
        column: [row for row in level_rows if row.feature == column]
        for column in encoding.sizes
    }
    indexers = [
        StringIndexerModel.from_labels(
            [row.level for row in rows], column, f"{column}_index", "keep"
        )
        for column, rows in levels.items()
    ]
    level_values = {
        column: [row.value for row in rows] for column, rows in levels.items()
    }
    is_linear = isinstance(model, LinearModel)
    *stages, regressor = (
        _linear_stages(spark, model, level_values)
        if is_linear
        else _tree_stages(model, level_values)
    )
    return PipelineModel([PipelineModel([*indexers, *stages]), regressor])


def _linear_stages(
    spark: SparkSession, model: LinearModel, level_values: dict[str, list[float]]
) -> Iterator[Transformer]:
    scales = model.encoding.scales
    categorical_cols = [column for column, weights in level_values.items() if weights]
    means, stds = map(Vectors.dense, zip(*scales.values()))
    yield VectorAssembler(
        inputCols=list(scales), outputCol="numbers", handleInvalid="keep"
    )
    scaler = _create_fitted_model(StandardScalerModel, "feature", stds, means)
    yield scaler.copy({scaler.withMean: True}).setInputCol("numbers").setOutputCol(
        "scaled"
    )
    copy_cols, one_hot_cols = (
        [f"{column}_{suffix}" for column in categorical_cols]
        for suffix in ("number", "block")
    )
    if categorical_cols:
        copy_sql = "".join(
            f", {quoted(f'{column}_index')} + 0 AS {quoted(alias)}"
            for column, alias in zip(categorical_cols, copy_cols)
        )
        yield SQLTransformer(statement=f"SELECT *{copy_sql} FROM __THIS__")
        # The last index represents null or unseen values. Dropping it encodes them as all zeros.
        max_index_df = spark.range(1).select(
            *(
                F.lit(len(level_values[column])).alias(alias)
                for column, alias in zip(categorical_cols, copy_cols)
            )
        )
        yield OneHotEncoder(
            inputCols=copy_cols, outputCols=one_hot_cols, dropLast=True
        ).fit(max_index_df)
    yield VectorAssembler(inputCols=["scaled", *one_hot_cols], outputCol=FEATURES_COL)
    weights = Vectors.dense(
        [
            *model.weights,
            *(weight for column in categorical_cols for weight in level_values[column]),
        ]
    )
    yield _create_fitted_model(
        LinearRegressionModel, "regression", weights, model.intercept
    )


def _tree_stages(
    model: TreeModel, level_values: dict[str, list[float]]
) -> Iterator[Transformer]:
    encoding = model.encoding
    feature_exprs = dict(zip(encoding.scales, build_numeric_feature_exprs(encoding)))
    for column, values in level_values.items():
        lookup_expr = f"from_json({text(json.dumps([*values, encoding.fallbacks[column]]))}, 'array<double>')"
        feature_exprs[column] = f"{lookup_expr}[int({quoted(f'{column}_index')})]"
    projection = ", ".join(
        f"{expr} AS {quoted(f'{column}_entry')}"
        for column, expr in feature_exprs.items()
    )
    yield SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")
    yield VectorAssembler(
        inputCols=[f"{column}_entry" for column in feature_exprs],
        outputCol=FEATURES_COL,
    )
    yield model.regressor


def _create_fitted_model(model_cls: type, package: str, *args):
    """Create a fitted MLlib model from known parameters via its JVM constructor, which PySpark does not expose."""
    uid = f"{model_cls.__name__}_{uuid.uuid4().hex[:12]}"
    stage = model_cls(
        JavaWrapper._new_java_obj(
            f"org.apache.spark.ml.{package}.{model_cls.__name__}", uid, *args
        )
    )
    stage._transfer_params_from_java()
    return stage


class _Entry(NamedTuple):
    """The name and scaling of one element of a feature vector."""

    name: str
    mean: float | None = None
    std: float | None = None


@dataclass(frozen=True)
class MllibPipeline:
    """Wrapper for a fitted MLlib pipeline, which handles its own feature encoding."""

    pipeline: PipelineModel

    @property
    def stages(self) -> list[Transformer]:
        """All stages, with nested pipelines flattened."""
        stages = []
        for stage in self.pipeline.stages:
            stages += (
                MllibPipeline(stage).stages
                if isinstance(stage, PipelineModel)
                else [stage]
            )
        return stages

    @property
    def is_linear(self) -> bool:
        return isinstance(self.stages[-1], LinearRegressionModel)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self.pipeline.transform(df).select(*map(quoted, df.columns), PREDICTION)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the same table as ``LinearModel.terms``, derived from the pipeline stages."""
        if not self.is_linear:
            raise ModelError("the pipeline does not end in a linear regression")
        regressor = self.stages[-1]
        slot_weights = self._named(regressor.coefficients.toArray().tolist())
        records = [
            (name, position, mean, std, weight)
            for position, ((name, mean, std), weight) in enumerate(slot_weights)
        ]
        return create_stats_table(
            spark,
            [*records, (INTERCEPT, None, None, None, regressor.intercept)],
            TERMS_SCHEMA,
        )

    @property
    def importances(self) -> dict[str, float]:
        """Feature importances as in ``TreeModel.importances``, summed over each categorical feature's levels."""
        if not hasattr(self.stages[-1], "featureImportances"):
            raise ModelError(
                "the pipeline ends neither in a linear regression nor in trees"
            )
        importances = {}
        for slot, importance in self._named(
            self.stages[-1].featureImportances.toArray().tolist()
        ):
            column = slot.name.partition("=")[0].removesuffix("_entry")
            importances[column] = importances.get(column, 0.0) + importance
        return importances

    def _named(self, weights: Sequence[float]) -> list[tuple[_Entry, float]]:
        """Pair each weight with its feature vector slot by tracing column lineage through the stages."""
        *preprocessing, regressor = self.stages
        vector_slots, level_slots = {}, {}

        def get_slots(column: str) -> list[_Entry]:
            return vector_slots.get(column, [_Entry(column)])

        for stage in preprocessing:
            match stage:
                case VectorAssembler():
                    vector_slots[stage.getOutputCol()] = [
                        slot
                        for column in stage.getInputCols()
                        for slot in get_slots(column)
                    ]
                case StandardScalerModel():
                    vector_slots[stage.getOutputCol()] = [
                        _Entry(
                            slot.name,
                            mean if stage.getWithMean() else 0.0,
                            std if stage.getWithStd() else 1.0,
                        )
                        for slot, mean, std in zip(
                            get_slots(stage.getInputCol()), stage.mean, stage.std
                        )
                    ]
                case StringIndexerModel():
                    for (column, output_col), levels in zip(
                        _column_pairs(stage), stage.labelsArray
                    ):
                        level_slots[output_col] = [
                            _Entry(f"{column}={level}") for level in levels
                        ]
                case OneHotEncoderModel():
                    for (column, output_col), size in zip(
                        _column_pairs(stage), stage.categorySizes
                    ):
                        known_slots = level_slots.get(column, [])
                        width = (
                            size
                            + (stage.getHandleInvalid() == "keep")
                            - stage.getDropLast()
                        )
                        vector_slots[output_col] = [
                            *known_slots,
                            *(
                                _Entry(f"{column}={n}")
                                for n in range(len(known_slots), width)
                            ),
                        ][:width]
                case SQLTransformer():
                    level_slots |= {
                        alias: level_slots.get(column, [])
                        for column, alias in re.findall(
                            _COLUMN_COPY_PATTERN, stage.getStatement()
                        )
                    }
                case _:
                    raise ModelError(
                        f"the inputs cannot be followed through a {type(stage).__name__}"
                    )
        if len(slots := get_slots(regressor.getFeaturesCol())) != len(weights):
            raise ModelError(
                f"the model has {len(weights)} weights for {len(slots)} named inputs"
            )
        return list(zip(slots, weights))


def _column_pairs(
    stage: StringIndexerModel | OneHotEncoderModel,
) -> list[tuple[str, str]]:
    if stage.isSet(stage.inputCols):
        return list(zip(stage.getInputCols(), stage.getOutputCols()))
    return [(stage.getInputCol(), stage.getOutputCol())]
