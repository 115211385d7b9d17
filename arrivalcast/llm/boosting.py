"""Gradient-boosted trees for a yes-or-no label, grown from DataFrame aggregates and applied as an expression.

Trees are grown level by level with Newton steps on the logistic loss. One aggregate per level sums gradients and
curvatures by node, feature and bin. Only these sums, whose number is bounded, are collected.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import double
from arrivalcast.llm.tables import workspace


@dataclass(frozen=True)
class BoostingParams:
    """How many trees are grown at most, how deep, and how cautiously."""

    rounds: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    leaf_penalty: float = 1.0
    min_gain: float = 0.01


@dataclass
class Tree:
    """Node 1 is the root, and the children of node n are 2n and 2n + 1. A split is a feature and its last left bin."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, at_leaf, node: int = 1) -> str:
        """An expression over the column ``bins`` that gives ``at_leaf(n)`` for rows which end at node n."""
        if node not in self.splits:
            return at_leaf(node)
        feature, last = self.splits[node]
        return f"if(bins[{feature}] <= {last}, {self.sql(at_leaf, 2 * node)}, {self.sql(at_leaf, 2 * node + 1)})"


def bin_features(features: Sequence[Column]) -> Column:
    """Non-negative features on one fixed logarithmic grid, some 6% apart: no pass is needed to choose thresholds."""
    return F.array(
        *(F.floor(16 * F.log1p(4.0 * feature)).cast("int") for feature in features)
    )


@dataclass(frozen=True)
class BoostedTrees:
    """The log-odds of the label are ``prior`` plus the value of each tree's leaf."""

    prior: float
    trees: tuple[Tree, ...] = ()

    @classmethod
    def fit(
        cls, examples: DataFrame, growth: BoostingParams = BoostingParams()
    ) -> "BoostedTrees":
        """Learn the boolean ``label`` of all rows from their ``bins``. Without rows the probability is one half."""
        with workspace(examples.sparkSession) as save:
            cells = save(
                examples.groupBy("bins").agg(
                    F.count("*").alias("rows"), F.count_if("label").alias("hits")
                )
            )
            rows, hits = (
                total or 0 for total in cells.agg(F.sum("rows"), F.sum("hits")).first()
            )
            model = cls(math.log((hits + 1) / (rows - hits + 1)))
            while (
                len(model.trees) < growth.rounds
                and (tree := model._next_tree(cells, growth)).splits
            ):
                model = replace(model, trees=(*model.trees, tree))
        return model

    def probability(self) -> Column:
        """The probability of the label, from the column ``bins``."""
        leaves = (
            tree.sql(lambda node, tree=tree: double(tree.values[node]))
            for tree in self.trees
        )
        return 1 / (1 + F.exp(-F.expr(" + ".join([double(self.prior), *leaves]))))

    def _next_tree(self, cells: DataFrame, growth: BoostingParams) -> Tree:
        slopes = cells.withColumn("p", self.probability())
        slopes = slopes.selectExpr(
            "bins", "rows * p - hits AS gradient", "rows * p * (1 - p) AS curvature"
        )
        tree, open_nodes = Tree(), [1]
        for _ in range(growth.depth):
            placed = slopes.withColumn("node", F.expr(tree.sql(str))).filter(
                F.col("node").isin(open_nodes)
            )
            spread = placed.select(
                "node", F.posexplode("bins"), "gradient", "curvature"
            )
            histograms = defaultdict(lambda: defaultdict(list))
            summed = spread.groupBy("node", "pos", "col").sum("gradient", "curvature")
            for node, feature, *sums in sorted(summed.collect()):
                histograms[node][feature].append(sums)
            split = [
                node
                for node, by_feature in histograms.items()
                if _split_node(tree, node, by_feature, growth)
            ]
            if not (
                open_nodes := [2 * node + side for node in split for side in (0, 1)]
            ):
                break
        return tree


def _split_node(
    tree: Tree, node: int, histograms: Mapping[int, list], growth: BoostingParams
) -> bool:
    """Give the node its best split, if any gains enough. Gains are rounded, so that ties go to the first feature."""

    def step(gradient: float, curvature: float) -> float:
        return -gradient / (curvature + growth.leaf_penalty)

    best = growth.min_gain
    for feature, histogram in histograms.items():
        bins, gradients, curvatures = zip(*histogram)
        whole = sum(gradients), sum(curvatures)
        for last, *left in zip(
            bins[:-1], accumulate(gradients), accumulate(curvatures)
        ):
            right = whole[0] - left[0], whole[1] - left[1]
            gain = float(
                f"{whole[0] * step(*whole) - left[0] * step(*left) - right[0] * step(*right):.6g}"
            )
            if gain > best:
                best, tree.splits[node] = gain, (feature, last)
                tree.values[2 * node] = growth.learning_rate * step(*left)
                tree.values[2 * node + 1] = growth.learning_rate * step(*right)
    return node in tree.splits
