"""Distributed connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.llm.batches import map_groups
from arrivalcast.llm.tables import SaveFn

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, save: SaveFn, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest node ID reachable from it.

    ``edges`` must have two integer columns. Each iteration rehashes the nodes and merges each one into the node with
    the lowest hash among itself and its neighbours, which contracts chains as fast as stars. Once at most
    ``edges_per_task`` edges remain, the graph is resolved in memory. Every iteration is materialized and joins read
    only materialized tables, so adaptive query execution can split partitions skewed by high-degree nodes.
    """
    edges = save(_deduplicate_edges(edges.toDF("a", "b")))
    contractions = []
    while edges.count() > edges_per_task:
        endpoints = F.explode(F.array("a", "b"))
        candidates_df = edges.select("*", endpoints.alias("node")).select(
            "node", endpoints.alias("choice")
        )
        rank = F.xxhash64("choice", F.lit(len(contractions)))
        contractions.append(
            leaders_df := save(
                candidates_df.groupBy("node").agg(
                    F.min_by("choice", rank).alias("leader")
                )
            )
        )
        joined_df = edges.join(leaders_df.toDF("a", "first"), "a")
        edges = save(
            _deduplicate_edges(
                joined_df.join(leaders_df.toDF("b", "second"), "b")
                .select("first", "second")
                .toDF("a", "b")
            )
        )

    labels_df = map_groups(
        edges.withColumn("rest", F.lit(0)),
        ["rest"],
        _find_local_components,
        "node bigint, component bigint",
    )
    labels_df = save(labels_df)
    if not contractions:
        return labels_df
    for leaders_df in reversed(contractions):
        propagated_df = leaders_df.join(
            labels_df.toDF("leader", "component"), "leader", "left"
        )
        labels_df = save(
            propagated_df.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    min_nodes_df = save(
        labels_df.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return save(
        labels_df.join(min_nodes_df, "component").select(
            "node", F.col("smallest").alias("component")
        )
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.filter("a != b").selectExpr(
        "bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b"
    )
    return canonical_df.distinct()


def _find_local_components(edges: pa.Table) -> pa.Table:
    """Run union-find in memory: link each root to its smallest neighbour and compress paths until convergence."""
    nodes, indices = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    endpoints = indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "component": nodes[roots]})
