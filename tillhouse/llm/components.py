"""Distributed connected components for graphs too large for one machine.

Each pass contracts the edges in each task into stars, then reattaches every star to its root's
parent (pointer jumping). The number of passes to converge is polylogarithmic in the component size
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.llm.frames import join_lookup
from tillhouse.llm.tasks import ship_library
from tillhouse.operators.joins import Batch
from tillhouse.runtime.scratch import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges`` has the same two columns and is treated as undirected. Every step is materialized to
    shared storage, so losing an executor only requires recomputing the current step.
    """
    ship_library(edges.sparkSession)

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, links_per_task):
            yield build_star_edges(table["node"].to_numpy(), table["root"].to_numpy())

    current = Batch.hold(edges)
    while True:
        n_partitions = max(math.ceil(current.count / links_per_task), 1)
        partitioned = current.rows.repartition(
            n_partitions, "node"
        ).sortWithinPartitions("node")
        contracted = materialize(partitioned.mapInArrow(contract_edges, EDGE_SCHEMA))
        parents = Batch.hold(
            contracted.groupBy("node").agg(
                F.min("root").alias("root"), F.max("root").alias("top")
            ),
            forks="count_if(root != top)",
        )
        roots = parents.rows.drop("top")
        current = Batch.hold(
            join_lookup(
                contracted, col("root"), roots, "above", col("node")
            ).selectExpr(
                "node", "coalesce(above, root) AS root", "above IS NOT NULL AS moved"
            ),
            moves="count_if(moved)",
        )
        if not parents.tallies["forks"] and not current.tallies["moves"]:
            return roots


def union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place. ``parents`` maps each index to the smallest index in its set."""
    while (disjoint := parents[left] != parents[right]).any():
        left = parents[left[disjoint]]
        right = parents[right[disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to a minimal set linking each node to the smallest in its component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    union_pairs(parents, indices[: len(left)], indices[len(left) :])
    is_child = nodes[parents] != nodes
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parents[is_child]]})


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
