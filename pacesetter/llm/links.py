"""Group linked documents into connected components without enumerating all pairs in a component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pacesetter.llm.arrays import rebatch_by_weight
from pacesetter.operators.groups import find_component_roots
from pacesetter.storage.scratch import materialize

LINK = "child BIGINT, parent BIGINT"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_child = nodes != nodes[roots]
    return pa.record_batch({"child": nodes[is_child], "parent": nodes[roots[is_child]]})


def find_connected_components(
    edges: DataFrame, links_per_task: int = 2_000_000
) -> DataFrame:
    """Map each node (`child`) to the smallest node in its connected component (`parent`).

    Edges are treated as undirected, and component roots have no row of their own. Each task first contracts its
    edges into star graphs, which reduces the work left for the distributed search.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_weight(batches, "weight", links_per_task):
            yield to_star_edges(batch["child"].to_numpy(), batch["parent"].to_numpy())

    edges = materialize(edges.select("child", "parent"), "links")
    num_partitions = edges.count() // links_per_task + 1
    return find_component_roots(
        edges.withColumn("weight", lit(1))
        .coalesce(num_partitions)
        .mapInArrow(contract_edges, LINK)
    )
