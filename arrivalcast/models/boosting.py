"""Histogram-based gradient boosting with squared error loss, aggregated over packed blocks of rows.

Boosting scans all rows once per level of every tree. ``GBTRegressor`` caches several objects per row and processes
them one at a time. This implementation caches only one byte per feature, the label and the running prediction.

The resulting model matches MLlib's. In a small node, several splits can tie and floating-point rounding breaks the
tie, so sums and gains are computed in the same order as in MLlib.
"""

import json
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from arrivalcast.errors import ModelError
from arrivalcast.sources.scratch import temporary_folder
from arrivalcast.sources.storage import Location
from arrivalcast.sources.tables import create_stats_table, write_table

# Pickle this module's functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block of rows: bin indices with shape (features, rows), labels and running predictions.
Block = tuple[np.ndarray, np.ndarray, np.ndarray | float]
# A tree flattened for traversal on executors: its depth, then each node's split feature, last left bin and left child.
RoutingTable = tuple[int, np.ndarray, np.ndarray, np.ndarray]

_BATCHES_PER_BLOCK = 5
_PAIRS_PER_PASS = 16
_TASKS_PER_SUM = 64
# Above this row count, the larger sibling's histogram is derived by subtraction: parent minus smaller sibling.
_SUMMED_ROWS = 250_000
# Recompute predictions from scratch every this many trees to limit the lineage needed to recover a lost block.
_CHECKPOINT_INTERVAL = 5

_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass
class _Node:
    """A tree node. ``sums`` holds the targets' count, sum and sum of squares. The right child is at ``left + 1``."""

    depth: int
    sums: np.ndarray
    left: int | None = None
    feature: int = 0
    last_bin: int = sys.maxsize
    gain: float = 0.0

    @property
    def mean(self) -> float:
        return float(self.sums[1] / self.sums[0])


class PackedBoosting(Estimator):
    """Fits boosted trees on ``row_count`` rows with two columns: a dense feature vector and the label."""

    def __init__(
        self,
        row_count: int,
        trees: int,
        max_depth: int,
        step_size: float,
        bins: int,
        seed: int,
    ):
        super().__init__()
        if trees < 1 or not 0 <= max_depth <= 30 or not 0 < step_size <= 1 or bins < 2:
            raise ModelError(
                "boosting needs a tree or more, a depth of 0 to 30, a step in (0, 1] and two bins or more"
            )
        self.row_count = row_count
        self.trees = trees
        self.max_depth = max_depth
        self.step_size = step_size
        self.bins = bins
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        bins = min(self.bins, self.row_count)
        fraction = min(max(bins**2, 10_000) / self.row_count, 1.0)
        rows, sample_df = _with_sample(dataset, fraction, self.seed)
        sample = _to_feature_major(sample_df.toArrow()["inputs"].combine_chunks())
        thresholds = [
            _find_bin_thresholds(values, fraction * self.row_count, bins)
            for values in sample
        ]
        trees = self._boost(
            _build_binned_blocks(rows, thresholds),
            np.array([len(edges) + 1 for edges in thresholds]),
        )
        return self._model(dataset.sparkSession, trees, thresholds, *dataset.columns)

    def _weight(self, tree_id: int) -> float:
        return float(self.step_size) if tree_id else 1.0

    def _boost(self, train_rdd: RDD, bin_counts: np.ndarray) -> list[list[_Node]]:
        """Fit the first tree to the labels and later trees to the negative gradient (twice the residuals)."""
        trees, steps, cached = [], [], [train_rdd]
        try:
            for tree_id in range(self.trees):
                if tree_id:
                    base_rdd, pending = (
                        (cached[-1], steps[-1:])
                        if tree_id % _CHECKPOINT_INTERVAL
                        else (train_rdd, steps[:])
                    )
                    cached.append(base_rdd.map(partial(_update_predictions, pending)))
                cached[-1].persist(StorageLevel.MEMORY_AND_DISK_DESER)
                nodes = _grow_tree(
                    cached[-1], 2.0 if tree_id else 1.0, bin_counts, self.max_depth
                )
                if len(cached) > 2:
                    cached.pop(1).unpersist()
                trees.append(nodes)
                steps.append(
                    (
                        _build_routing_table(nodes),
                        self._weight(tree_id) * np.array([node.mean for node in nodes]),
                    )
                )
        finally:
            for blocks in cached:
                blocks.unpersist()
        return trees

    def _model(
        self,
        spark: SparkSession,
        trees: Sequence[list[_Node]],
        thresholds: list[np.ndarray],
        features: str,
        label: str,
    ) -> GBTRegressionModel:
        """Write the trees in MLlib's persistence format and load them, since MLlib has no public tree constructor."""

        def build_metadata(class_name: str, params: dict, **extra) -> str:
            header = {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "timestamp": 0,
                "sparkVersion": spark.version,
            }
            return json.dumps(
                {
                    **header,
                    "uid": self.uid,
                    "paramMap": params,
                    "defaultParamMap": {},
                    **extra,
                }
            )

        tree_params = {
            "impurity": "variance",
            "maxDepth": self.max_depth,
            "maxBins": self.bins,
            "seed": self.seed,
        }
        gbt_params = {
            "maxIter": self.trees,
            "stepSize": float(self.step_size),
            "featuresCol": features,
            "labelCol": label,
        }
        nodes, tree_metadata = [], []
        for tree_id, tree in enumerate(trees):
            nodes += [
                (tree_id, _serialize_node(node_id, node, thresholds))
                for node_id, node in enumerate(tree)
            ]
            tree_metadata.append(
                (
                    tree_id,
                    build_metadata("DecisionTreeRegressionModel", tree_params),
                    self._weight(tree_id),
                )
            )
        tables = {
            "data": (nodes, _NODES_SCHEMA),
            "treesMetadata": (
                tree_metadata,
                "treeID int, metadata string, weights double",
            ),
        }
        with temporary_folder(spark) as temp_dir:
            metadata = build_metadata(
                "GBTRegressionModel",
                tree_params | gbt_params,
                numFeatures=len(thresholds),
                numTrees=len(trees),
            )
            (Location(spark, temp_dir) / "metadata" / "part-00000").write_text(metadata)
            for name, (records, schema) in tables.items():
                write_table(
                    create_stats_table(spark, records, schema).coalesce(1),
                    f"{temp_dir}/{name}",
                )
            return GBTRegressionModel.load(temp_dir)


def _with_sample(dataset: DataFrame, fraction: float, seed: int) -> Iterator[DataFrame]:
    """Yield the full dataset, then a sample for finding bin thresholds, both with ``inputs`` and ``label`` columns.

    Both reuse any upstream shuffle. The sample matches MLlib's, so single and boosted trees with the same seed are
    compared on identical thresholds.
    """
    spark = dataset.sparkSession
    java_rdd = dataset._jdf.javaRDD()
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    for rdd in (java_rdd, java_rdd.sample(False, fraction, sample_seed)):
        df = DataFrame(
            spark._jsparkSession.createDataFrame(rdd, dataset._jdf.schema()), spark
        )
        yield df.select(F.unwrap_udt(df[0])["values"], df[1].cast("double")).toDF(
            "inputs", "label"
        )


def _to_feature_major(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).T


def _find_bin_thresholds(
    sample: np.ndarray, expected_size: float, bins: int
) -> np.ndarray:
    """Return midpoints that split one feature into approximately equal-frequency bins.

    If the sample is smaller than ``expected_size``, the shortfall is counted as zeros.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if round(zero_count := expected_size - counts.sum()) > 0:
        index = np.searchsorted(values, 0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts.astype(float), index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    split_indices = []
    target = expected_size / bins
    cumulative_counts = np.cumsum(counts).tolist()
    for index in range(len(midpoints)):
        if abs(cumulative_counts[index] - target) < abs(
            cumulative_counts[index + 1] - target
        ):
            split_indices.append(index)
            target += expected_size / bins
    return midpoints[split_indices]


def _build_binned_blocks(rows: DataFrame, thresholds: list[np.ndarray]) -> RDD:
    num_features = len(thresholds)
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(batches, _BATCHES_PER_BLOCK):
            features = np.hstack(
                [_to_feature_major(batch["inputs"]) for batch in group]
            )
            labels = np.hstack([batch["label"].to_numpy() for batch in group])
            if not (np.isfinite(features).all() and np.isfinite(labels).all()):
                raise ValueError("boosting needs finite inputs and labels")
            bins = np.array(list(map(np.searchsorted, thresholds, features)), bin_dtype)
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    def unpack(row: Row) -> Block:
        return (
            np.frombuffer(row.bins, bin_dtype).reshape(num_features, -1),
            np.frombuffer(row.labels),
            0.0,
        )

    return rows.mapInArrow(pack, "bins binary, labels binary").rdd.map(unpack)


def _grow_tree(
    blocks: RDD, scale: float, bin_counts: np.ndarray, max_depth: int
) -> list[_Node]:
    """Fit a tree to the scaled residuals and return its nodes, parents first. Only histograms reach the driver."""
    reduce_depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), _TASKS_PER_SUM)), 1
    )
    nodes = [_Node(0, np.zeros(3))]
    pending = []
    shape = (len(bin_counts), bin_counts.max())

    def aggregate_histograms(places: Sequence[int]) -> dict[int, np.ndarray]:
        partials = blocks.mapPartitions(
            partial(
                _compute_histograms, _build_routing_table(nodes), places, scale, shape
            )
        )
        return dict(zip(places, partials.treeReduce(add, reduce_depth)))

    def split_node(node: _Node, histogram: np.ndarray) -> None:
        is_pure = node.depth and abs(_variance(node.sums)) < sys.float_info.epsilon
        if (
            node.depth < max_depth
            and not is_pure
            and (best_split := _find_best_split(histogram, _variance(node.sums)))
        ):
            node.left, (node.feature, node.last_bin, node.gain, *child_sums) = (
                len(nodes),
                best_split,
            )
            nodes.extend(_Node(node.depth + 1, sums) for sums in child_sums)
            if node.depth + 1 < max_depth:
                pending.append(
                    (
                        *sorted(
                            (node.left, node.left + 1), key=lambda i: nodes[i].sums[0]
                        ),
                        histogram,
                    )
                )

    root_histogram = aggregate_histograms([0])[0]
    cumulative_sums = root_histogram[:, np.argmax(bin_counts > 1)].cumsum(axis=1)
    nodes[0].sums = cumulative_sums[:, 0] + (
        cumulative_sums[:, -1] - cumulative_sums[:, 0]
    )
    split_node(nodes[0], root_histogram)
    while pending:
        sibling_pairs = [pending.pop() for _ in pending[:_PAIRS_PER_PASS]]
        larger_to_aggregate = [
            larger
            for _, larger, _ in sibling_pairs
            if nodes[larger].sums[0] <= _SUMMED_ROWS
        ]
        histograms = aggregate_histograms(
            [smaller for smaller, _, _ in sibling_pairs] + larger_to_aggregate
        )
        for smaller, larger, parent_histogram in sibling_pairs:
            split_node(nodes[smaller], histograms[smaller])
            split_node(
                nodes[larger],
                (
                    histograms[larger]
                    if larger in histograms
                    else parent_histogram - histograms[smaller]
                ),
            )
    return nodes


def _variance(sums: np.ndarray) -> np.ndarray:
    count = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / count) / count


def _find_best_split(histogram: np.ndarray, variance: float) -> tuple | None:
    """Return the best split's feature, last left bin, variance reduction, and left and right sums.

    Ties go to the first split. Returns None if no split has a positive gain.
    """
    left = np.cumsum(histogram * (histogram[0] > 0), axis=2)
    right = left[:, :, -1:] - left
    count = left[0, 0, -1]
    gains = (
        variance
        - left[0] / count * _variance(left)
        - right[0] / count * _variance(right)
    )
    gains[left[0] * right[0] == 0] = 0
    if not gains.max() > 0:
        return None
    feature, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    return (
        feature,
        last_bin,
        float(gains.max()),
        left[:, feature, last_bin].copy(),
        right[:, feature, last_bin].copy(),
    )


def _build_routing_table(nodes: Sequence[_Node]) -> RoutingTable:
    """Flatten a tree into arrays for vectorized traversal. Leaves point to themselves."""
    entries = [
        (node.feature, node.last_bin, node.left or node_id)
        for node_id, node in enumerate(nodes)
    ]
    return max(node.depth for node in nodes), *np.array(entries).T.copy()


def _find_leaf_indices(routes: RoutingTable, bins: np.ndarray) -> np.ndarray:
    depth, features, last_bins, left_children = routes
    row_indices = np.arange(bins.shape[1])
    offsets = features * len(row_indices)
    node_ids = np.zeros_like(row_indices)
    for _ in range(depth):
        node_ids = left_children[node_ids] + (
            bins.take(offsets[node_ids] + row_indices) > last_bins[node_ids]
        )
    return node_ids


def _update_predictions(
    steps: Sequence[tuple[RoutingTable, np.ndarray]], block: Block
) -> Block:
    bins, labels, predictions = block
    for routes, values in steps:
        predictions = predictions + values[_find_leaf_indices(routes, bins)]
    return bins, labels, predictions


def _compute_histograms(
    routes: RoutingTable,
    places: Sequence[int],
    scale: float,
    shape: tuple[int, int],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Compute the targets' count, sum and sum of squares per feature and bin for each leaf id in ``places``."""
    num_features, num_bins = shape
    node_offsets = np.full(len(routes[1]), -1)
    node_offsets[places] = np.arange(len(places)) * num_bins
    # Pack each target and its square into a complex number to accumulate both in a single addition.
    counts, moments = (
        np.zeros((num_features, len(places) * num_bins), dtype)
        for dtype in (np.int64, complex)
    )
    for bins, labels, predictions in blocks:
        offsets = node_offsets[_find_leaf_indices(routes, bins)]
        row_indices = np.flatnonzero(offsets >= 0)
        offsets = offsets[row_indices]
        targets = scale * (labels - predictions)[row_indices]
        powers = np.column_stack([targets, targets * targets]).view(complex).ravel()
        for feature, feature_bins in enumerate(bins):
            flat_indices = offsets + feature_bins.take(row_indices)
            counts[feature] += np.bincount(flat_indices, minlength=counts.shape[1])
            np.add.at(moments[feature], flat_indices, powers)
    sums = np.array([counts, moments.real, moments.imag])
    yield np.moveaxis(sums.reshape(3, num_features, len(places), num_bins), 2, 0)


def _serialize_node(node_id: int, node: _Node, thresholds: list[np.ndarray]) -> tuple:
    common_fields = (
        node_id,
        node.mean,
        float(_variance(node.sums)),
        node.sums.tolist(),
        int(node.sums[0]),
    )
    if node.left is None:
        return *common_fields, -1.0, -1, -1, (-1, [], -1)
    threshold = float(thresholds[node.feature][node.last_bin])
    return (
        *common_fields,
        node.gain,
        node.left,
        node.left + 1,
        (node.feature, [threshold], -1),
    )
