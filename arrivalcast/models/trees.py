"""Decision tree and gradient-boosted tree regression, backed by MLlib models."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.errors import ModelError
from arrivalcast.functions.sql import quoted
from arrivalcast.models.boosting import PackedBoosting
from arrivalcast.models.data import PREDICTION, TrainingSet
from arrivalcast.models.encoding import Encoding
from arrivalcast.operators.sampling import SEED

FEATURES_COL = "features"

# Candidate split thresholds per feature. Fewer bins would be too coarse for the long tail of delays.
MAX_BINS = 128

# MLlib caches up to 400 bytes per row, and each task scans its whole partition once per tree level.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A decision tree or boosted ensemble, with its feature encoding."""

    encoding: Encoding
    regressor: DecisionTreeRegressionModel | GBTRegressionModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self.regressor.transform(_with_feature_vector(self.encoding, rows)).drop(
            FEATURES_COL
        )

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's share of the total reduction in squared error across all splits."""
        importances = self.regressor.featureImportances.toArray().tolist()
        return dict(
            zip([*self.encoding.scales, *self.encoding.sizes], importances, strict=True)
        )

    def rmse_by_tree_count(self, rows: DataFrame) -> list[float]:
        """Compute a boosted model's RMSE after each boosting iteration, in a single pass."""
        features_df = _with_feature_vector(self.encoding, rows)
        return [
            math.sqrt(mse)
            for mse in self.regressor.evaluateEachIteration(features_df, "squared")
        ]

    def rmse_by_depth(self, rows: DataFrame) -> list[float]:
        """Compute the RMSE of a decision tree truncated at each depth, starting at the root, in a single pass.

        Splits are chosen greedily, so truncating a tree at a given depth is equivalent to training it to that depth.
        """
        tree = self.regressor
        label = quoted(self.regressor.getLabelCol())
        predictions_df = tree.transform(
            _with_feature_vector(self.encoding, rows), {tree.leafCol: "_leaf"}
        )
        leaf_stats = (
            predictions_df.groupBy("_leaf")
            .agg(F.count(label), F.avg(label), F.var_pop(label))
            .collect()
        )
        paths = list(_iter_leaf_path_predictions(tree._call_java("rootNode")))
        row_count = sum(leaf[1] for leaf in leaf_stats)
        sse_by_depth = [0.0] * (tree.getMaxDepth() + 1)
        for leaf, count, mean, variance in sorted(leaf_stats):
            for depth in range(len(sse_by_depth)):
                sse_by_depth[depth] += count * (
                    variance + (mean - paths[int(leaf)][: depth + 1][-1]) ** 2
                )
        return [math.sqrt(sse / row_count) for sse in sse_by_depth]


@dataclass(frozen=True)
class TreeLearner:
    """Trains a single regression tree with squared-error loss."""

    max_depth: int = 8
    seed: int = SEED
    bins: int = MAX_BINS

    def fit(self, data: TrainingSet) -> TreeModel:
        estimator = DecisionTreeRegressor(
            maxDepth=self.max_depth, maxBins=self.bins, seed=self.seed
        )
        return _fit_tree_model(
            estimator.setParams(featuresCol=FEATURES_COL, labelCol=data.inputs.label),
            data,
        )


@dataclass(frozen=True)
class BoostedLearner:
    """Trains gradient-boosted trees with squared-error loss, fitting each to the residuals of the previous trees."""

    trees: int = 20
    max_depth: int = 5
    step_size: float = 0.1
    seed: int = SEED
    bins: int = MAX_BINS

    def fit(self, data: TrainingSet) -> TreeModel:
        row_count = data.encoding.row_count
        return _fit_tree_model(
            PackedBoosting(
                row_count,
                self.trees,
                self.max_depth,
                self.step_size,
                self.bins,
                self.seed,
            ),
            data,
        )


def build_numeric_feature_exprs(encoding: Encoding) -> list[str]:
    """Build SQL expressions that standardise the numeric features and impute nulls with the mean."""
    return [
        f"coalesce({encoding.standardized(column)}, 0D)" for column in encoding.scales
    ]


def _with_feature_vector(encoding: Encoding, rows: DataFrame) -> DataFrame:
    """Add a vector with one element per feature. Tree training stores rows densely, ruling out one-hot encoding."""
    joined_df, categorical_exprs = encoding.with_level_values(rows)
    vector = array_to_vector(
        F.expr(
            f"array({', '.join([*build_numeric_feature_exprs(encoding), *categorical_exprs])})"
        )
    )
    metadata = {"ml_attr": {"num_attrs": len(encoding.scales) + len(categorical_exprs)}}
    return joined_df.select(
        *map(quoted, rows.columns), vector.alias(FEATURES_COL, metadata=metadata)
    )


def _iter_leaf_path_predictions(
    node, parent_path: tuple[float, ...] = ()
) -> Iterator[tuple[float, ...]]:
    """Yield the node predictions along each root-to-leaf path, left to right to match MLlib's leaf indices."""
    path = (*parent_path, node.prediction())
    if node.numDescendants():
        yield from _iter_leaf_path_predictions(node.leftChild(), path)
        yield from _iter_leaf_path_predictions(node.rightChild(), path)
    else:
        yield path


def _repartition_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition large inputs by row count. The data compresses so well that one file split holds millions of rows.

    The shuffle also materialises the feature vectors, which a fit reads up to three times. Sampling for split
    thresholds depends on row position, so partitions are sorted to keep their order deterministic on recomputation.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(row_count / (parallelism * ROWS_PER_TASK))
    keyed_df = df.selectExpr(
        "*", "xxhash64(*) AS _lot", "spark_partition_id() AS _source"
    )
    return (
        keyed_df.repartition(num_partitions, "_lot", "_source")
        .sortWithinPartitions("_lot")
        .drop("_lot", "_source")
    )


def _fit_tree_model(estimator: Estimator, data: TrainingSet) -> TreeModel:
    if not data.encoding.row_count:
        raise ModelError("0 rows are too few to grow a tree on")
    train_df = _with_feature_vector(data.encoding, data.rows).select(
        FEATURES_COL, quoted(data.inputs.label)
    )
    regressor = estimator.fit(
        _repartition_by_row_count(train_df, data.encoding.row_count)
    )
    return TreeModel(data.encoding, regressor.setPredictionCol(PREDICTION))
