"""Connected components of a graph with integer node IDs, using iterative per-partition contraction."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from posmart.llm.characters import mix64
from posmart.llm.workers import Batches, map_batches
from posmart.operators.joins import lookup
from posmart.session import ScratchSpace

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node (``member``) to the representative node of its component (``group``).

    Expects a materialised edge list (``a``, ``b``). In each iteration, every task finds the local
    components of a bounded partition of the edges, and each node merges into the lowest-hash node
    that any task connected it to. This shrinks the graph by a constant factor regardless of its
    shape, and spreads the edges of high-degree nodes across tasks.
    """
    mappings = []
    while edge_count := edges.count():
        num_partitions = math.ceil(edge_count / edges_per_task)
        find_components = partial(_find_local_components, seed=len(mappings))
        labels = map_batches(
            edges.repartition(num_partitions),
            find_components,
            "member long, group long, rank long",
        )
        mappings.append(
            scratch.store(
                labels.groupBy("member").agg(min_by("group", "rank").alias("group")),
                "merges",
            )
        )
        if num_partitions == 1:
            break
        merged = relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1]).filter(
            "a != b"
        )
        edges = scratch.store(
            merged.select(least("a", "b"), greatest("a", "b"))
            .toDF("a", "b")
            .distinct(),
            "links",
        )
    components = mappings.pop() if mappings else edges.toDF("member", "group")
    for mapping in reversed(mappings):
        components = scratch.store(relabel(mapping, "group", components), "groups")
    return components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in a column with their component IDs. Isolated nodes keep their own ID."""
    joined_df = lookup(df, components.toDF(column, "new_label"), column)
    return joined_df.withColumn(column, coalesce("new_label", column)).select(
        df.columns
    )


def _find_local_components(batches: Batches, seed: int) -> Batches:
    edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes = np.concatenate(edge_arrays, axis=1).ravel()
    ranks, first_idx, inverse_idx = np.unique(
        mix64(mix64(nodes.view(np.uint64)) + seed).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    left, right = inverse_idx.reshape(2, -1)
    parent = np.arange(len(ranks))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    yield pa.record_batch(
        {
            "member": nodes[first_idx],
            "group": nodes[first_idx][parent],
            "rank": ranks[parent],
        }
    )
