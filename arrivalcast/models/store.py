"""Model persistence: save a model with everything needed for inference, and load it from its path alone.

A model directory has two slots and one versioned manifest per save. Each slot holds a Parquet table of levels and, for
tree models, the MLlib model files. The highest version is the active model. A new model is written to the inactive
slot and its manifest is published last, atomically, so a save that fails at any point leaves the previous model active.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from arrivalcast.errors import JobError, ModelError, summarize_error
from arrivalcast.models.data import Model
from arrivalcast.models.encoding import LEVELS_SCHEMA, Encoding, Scale
from arrivalcast.models.linear import LinearModel
from arrivalcast.models.mllib import MllibPipeline, to_pipeline
from arrivalcast.models.trees import TreeModel
from arrivalcast.models.tuning import Validation
from arrivalcast.reporting import Tally
from arrivalcast.sources.scratch import materialize
from arrivalcast.sources.storage import Location
from arrivalcast.sources.tables import (
    SIDECAR_FILE_PREFIX,
    read_with_schema,
    require_replaceable,
    write_table,
)

_SLOTS = ("even", "odd")
_MANIFEST_TEMPLATE = "model-{}.json"
_STAGING_TEMPLATE = "draft-{}"
_TREES_DIR = f"{SIDECAR_FILE_PREFIX}trees"
_MLLIB_ENTRIES = ("metadata", "stages")
_REGRESSORS = {
    cls.__name__: cls for cls in (DecisionTreeRegressionModel, GBTRegressionModel)
}


@dataclass(frozen=True)
class NamedModel:
    """A named model and, if it was selected by cross-validation, the results of all candidates.

    For a loaded model, ``version`` is the number of saves to its directory. Otherwise it is 0.
    """

    name: str
    model: Model
    validations: Mapping[str, Validation] = field(default_factory=dict)
    version: int = 0

    @property
    def form(self) -> str:
        return "tuned" if self.validations else "plain"

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self.model.predict(df)


def save_model(spark: SparkSession, artifact: NamedModel, path: str) -> None:
    """Save a linear or tree model. It replaces the active model once fully written and reuses none of its files."""
    root = Location(spark, path)
    model = artifact.model
    encoding = artifact.model.encoding
    require_replaceable(
        root, [*_SLOTS, _MANIFEST_TEMPLATE.format("*"), _STAGING_TEMPLATE.format("*")]
    )
    version = _get_current_version(root) + 1
    slot = root / _SLOTS[version % 2]
    write_table(encoding.levels, slot.path)
    manifest = {
        "name": artifact.name,
        **{
            attr: getattr(encoding, attr)
            for attr in ("row_count", "scales", "sizes", "fallbacks")
        },
        "validations": {
            name: asdict(validation)
            for name, validation in artifact.validations.items()
        },
    }
    if isinstance(model, LinearModel):
        manifest |= {"weights": model.weights.tolist(), "intercept": model.intercept}
    else:
        manifest["regressor"] = type(model.regressor).__name__
        model.regressor.save((slot / _TREES_DIR).path)
    staging_file = root / _STAGING_TEMPLATE.format(uuid.uuid4().hex)
    staging_file.write_text(json.dumps(manifest, indent=2))
    staging_file.publish_as(root / _MANIFEST_TEMPLATE.format(version))


def export_model(spark: SparkSession, model: Model, path: str) -> None:
    """Export the model so ``PipelineModel.load`` can read it without this library, overwriting any previous export."""
    require_replaceable(Location(spark, path), _MLLIB_ENTRIES)
    pipeline = (
        model.pipeline
        if isinstance(model, MllibPipeline)
        else to_pipeline(spark, model)
    )
    pipeline.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> NamedModel:
    """Load a model written by ``save_model`` or a saved MLlib pipeline.

    For a saved MLlib cross-validator, the best model is loaded. The result no longer depends on the files at ``path``.
    """
    root = Location(spark, path)
    if not root.exists():
        raise ModelError(f"there is no model at {path}")
    if root.entry_count(_MANIFEST_TEMPLATE.format("*")):
        loader = _load_own
    elif (root / "metadata").exists():
        loader = _load_mllib
    else:
        raise ModelError(
            f"{path} is not a model folder, or the model was not saved to the end"
        )
    try:
        return loader(root)
    except (
        JobError,
        AttributeError,
        LookupError,
        TypeError,
        ValueError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        raise ModelError(
            f"the model at {path} is damaged: {summarize_error(error)}"
        ) from error


def _get_current_version(root: Location) -> int:
    prefix, suffix = _MANIFEST_TEMPLATE.split("{}")
    names = root.entry_names(_MANIFEST_TEMPLATE.format("[0-9]*"))
    return max(
        (int(name.removeprefix(prefix).removesuffix(suffix)) for name in names),
        default=0,
    )


def _load_own(root: Location) -> NamedModel:
    version = _get_current_version(root)
    manifest = json.loads((root / _MANIFEST_TEMPLATE.format(version)).read_text())
    slot = root / _SLOTS[version % 2]
    observed = Tally(
        read_with_schema(root.spark, slot.path, LEVELS_SCHEMA),
        {"levels": "count(level)", "values": "count(value)"},
    )
    levels_df = materialize(observed.rows)
    expected_count = sum(manifest["sizes"].values())
    if set((counts := observed.result()).values()) != {expected_count}:
        raise ModelError(
            f"{counts['levels']} levels with {counts['values']} values were found instead of {expected_count}"
        )
    scales = {column: Scale(*scale) for column, scale in manifest["scales"].items()}
    encoding = Encoding(
        manifest["row_count"],
        scales,
        manifest["sizes"],
        manifest["fallbacks"],
        levels_df,
    )
    if "regressor" in manifest:
        model = TreeModel(
            encoding, _REGRESSORS[manifest["regressor"]].load((slot / _TREES_DIR).path)
        )
    else:
        model = LinearModel(
            encoding, np.array(manifest["weights"]), manifest["intercept"]
        )
    validations = {
        name: Validation(tuple(result["fold_rmse"]), result["failure"])
        for name, result in manifest["validations"].items()
    }
    return NamedModel(manifest["name"], model, validations, version)


def _load_mllib(root: Location) -> NamedModel:
    metadata = json.loads(root.spark.read.text((root / "metadata").path).first().value)
    is_tuned = "avgMetrics" in metadata
    pipeline = PipelineModel.load((root / "bestModel" if is_tuned else root).path)
    validations = {
        f"grid_{i}": Validation((metric,))
        for i, metric in enumerate(metadata.get("avgMetrics", ()))
    }
    return NamedModel(
        type(pipeline.stages[-1]).__name__, MllibPipeline(pipeline), validations
    )
