"""Connected components by iterative graph contraction.

Each iteration partitions the edges evenly across tasks. A task contracts each local component into
one representative, chosen by random priority. Nodes shared by several tasks create edges between
those tasks' representatives, which form the smaller graph for the next iteration. Random priorities
shrink even a long chain by a constant factor, so the iteration count is logarithmic (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020). The first iteration always uses
the whole cluster. The last runs once the remaining edge count fits in a single task.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulview.functions.shipping import shipped_with_tasks
from haulview.operators.joins import join_many_to_one
from haulview.sources.scratch import Workspace, materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for each non-isolated node; ``component`` is a member node's id.

    ``edges_df`` has two integer columns. Direction, duplicates, self-loops and nulls are ignored.
    """
    spark = edges_df.sparkSession
    with Workspace(spark) as workspace:
        edges_df = edges_df.toDF("a", "b")
        min_partitions = spark.sparkContext.defaultParallelism
        level_dfs = []
        for seed in itertools.count():
            edges_df = workspace.materialize(edges_df.where("a <> b").distinct())
            num_partitions = max(
                min_partitions, math.ceil(edges_df.count() / edges_per_task)
            )
            contracted_df = workspace.materialize(
                _contract(edges_df, num_partitions, seed)
            )
            level_dfs.append(contracted_df.select("node", "component"))
            if num_partitions == 1:
                break
            edges_df = contracted_df.selectExpr(
                "explode(representatives) AS a", "component AS b"
            )
            min_partitions = 1

        labels_df = level_dfs.pop()
        for level_df in reversed(level_dfs):
            merges_df = labels_df.toDF("component", "merged_into")
            joined_df = join_many_to_one(
                level_df, merges_df, "component", row_id="node"
            )
            labels_df = joined_df.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        return materialize(labels_df)


def with_component_totals(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each node id with its component's aggregates. An isolated node is its own component."""
    labels_df = connected_components(edges_df).withColumnRenamed("node", node_col)
    labelled_df = nodes_df.join(labels_df, node_col, "left")
    assigned_df = materialize(
        labelled_df.withColumn("component", F.coalesce("component", node_col))
    )
    totals_df = assigned_df.groupBy("component").agg(*aggregates)
    joined_df = join_many_to_one(
        assigned_df.select(node_col, "component"),
        totals_df,
        "component",
        row_id=node_col,
    )
    return joined_df.drop("component")


def _contract(edges_df: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Return each node's ``representatives`` across partitions and their minimum as ``component``."""
    symmetric_df = edges_df.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    # Range partitioning on both columns co-locates a node's edges but splits high-degree nodes.
    partitioned_df = (
        symmetric_df.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges_df.coalesce(1)
    )
    merged_df = partitioned_df.mapInArrow(
        partial(_merge_block, seed), "node long, representative long"
    )
    per_node_df = merged_df.groupBy("node").agg(
        F.collect_set("representative").alias("representatives")
    )
    return per_node_df.withColumn("component", F.array_min("representatives"))


@shipped_with_tasks
def _merge_block(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).astype(np.int64).ravel()
    _, first_index, inverse = np.unique(
        _hash_priority(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes, (left, right) = endpoints[first_index], inverse.reshape(2, -1)

    parent = np.arange(len(nodes))
    while left.size:
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    yield pa.record_batch({"node": nodes, "representative": nodes[parent]})


def _hash_priority(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash nodes to pseudorandom priorities, consistent across tasks. Every step is bijective."""
    hashes = nodes.view(np.uint64)
    for factor in np.random.default_rng(seed).integers(2**64, size=2, dtype=np.uint64):
        hashes = (hashes + factor) * (factor | np.uint64(1))
        hashes ^= hashes >> np.uint64(32)
    return hashes
