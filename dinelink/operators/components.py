"""Connected components by iterative graph contraction.

Each task merges its edges into local components. A node that appears in multiple tasks creates edges between its
local roots, and those edges form the next, much smaller graph. Roots are chosen by hash, so the graph shrinks by a
constant factor per pass, even for a chain whose edges are all in different partitions.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from dinelink.operators.salting import HotKeyStats, lookup_join
from dinelink.session import register_module_by_value
from dinelink.sources.scratch import materialized

register_module_by_value(__name__)

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame,
    first: Column | str,
    second: Column | str,
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Return each `node` in `edges` with its `component` label, which is one of the nodes in that component.

    Nodes must be non-null integers or strings. A task holds at most about `edges_per_chunk` edges in memory,
    regardless of component size or node degree.
    """
    edges = edges.select(first, second).toDF("node", "other")
    labels_by_pass = []
    while True:
        local_roots = materialized(
            _find_local_roots(materialized(edges), edges_per_chunk)
        )
        roots = local_roots.groupBy("node").agg(
            F.min("root").alias("component"), F.max("root").alias("last_root")
        )
        roots = materialized(roots)
        labels_by_pass.append(roots.select("node", "component"))
        multi_root_nodes = roots.where(col("component") != col("last_root"))
        if multi_root_nodes.isEmpty():
            break
        roots_to_merge = lookup_join(local_roots, multi_root_nodes, ["node"]).where(
            col("root") != col("component")
        )
        edges = (
            roots_to_merge.select("component", "root").distinct().toDF("node", "other")
        )

    labels = labels_by_pass.pop()
    for previous_labels in reversed(labels_by_pass):
        merged = lookup_join(
            previous_labels,
            labels.toDF("component", "merged_into"),
            ["component"],
            "left",
        )
        labels = materialized(
            merged.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def label_local_components(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node in its component.

    Runs in memory within a task. `endpoints` has one column per edge.
    """
    parent = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parent


def _find_local_roots(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    node_type = edges.schema["node"].dataType.simpleString()

    def merge_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(_find_component_roots, _iter_chunks(batches, edges_per_chunk))

    return _repartition_by_node(edges).mapInPandas(
        merge_locally, f"node {node_type}, root {node_type}"
    )


def _repartition_by_node(edges: DataFrame) -> DataFrame:
    """Partition edges by node, spreading the edges of high-degree nodes across partitions to avoid skew."""
    degree_stats = HotKeyStats([edges], ["node"])
    if not degree_stats.has_hot_keys:
        return edges.hint("rebalance", "node")
    regular_edges, hot_edges = degree_stats.split(edges, own_side=0)
    return regular_edges.hint("rebalance", "node").union(
        hot_edges.select(*edges.columns)
    )


def _iter_chunks(
    batches: Iterator[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch.iloc[start : start + chunk_size])
            if sum(map(len, buffer)) >= chunk_size:
                yield pd.concat(buffer)
                buffer = []
    if buffer:
        yield pd.concat(buffer)


def _find_component_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node in `edges` to its root, the node with the smallest hash in its component."""
    endpoints, nodes = pd.factorize(
        np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    )
    hash_order = np.argsort(pd.util.hash_array(nodes))
    nodes = nodes[hash_order]
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
    return pd.DataFrame(
        {"node": nodes, "root": nodes[label_local_components(len(nodes), endpoints)]}
    )
