"""Connected components over the edges between duplicate documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwright.operators.components import connected_components
from stockwright.session import Setting
from stockwright.sources.scratch import materialize, row_count

# Maximum number of edges that a single task contracts in memory.
LINKS_PER_TASK = Setting("spark.stockwright.taskLinks", 1_000_000)


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node in its connected component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def spanning_edge_flags(left: np.ndarray, right: np.ndarray) -> Iterator[bool]:
    """Yield whether each edge, in order, connects two previously separate components."""
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for edge in zip(left.tolist(), right.tolist()):
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
        yield min_root != max_root


def find_components(edges: DataFrame) -> DataFrame:
    """Return (member, component) for every id in the two-column `edges` DataFrame.

    A component is identified by its smallest id. Edges are split into partitions of bounded size,
    and each partition is contracted to star graphs. If there are multiple partitions, their stars
    are then merged by distributed star contraction.
    """
    edges = materialize(edges.toDF("one", "other").where("one != other"))
    num_partitions = -(-row_count(edges) // LINKS_PER_TASK.get(edges.sparkSession))
    schema = "member long, component long"
    if num_partitions <= 1:
        return materialize(edges.coalesce(1).mapInArrow(_contract_to_stars, schema))
    stars = edges.repartitionByRange(num_partitions, "other", "one").mapInArrow(
        _contract_to_stars, schema
    )
    return connected_components(stars).toDF("member", "component")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["one"], batch["other"]], axis=1) for batch in batches
    ]
    if edge_arrays:
        members, endpoints = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        labels = label_components(len(members), endpoints[0::2], endpoints[1::2])
        yield pa.record_batch({"member": members, "component": members[labels]})
