"""Graph algorithms over card ID changes: chain resolution and connected components.

Both take a number of iterations that is logarithmic in the length of the longest chain. Each
iteration is materialized to scratch storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from posmart.operators.identity import get_id_links
from posmart.operators.joins import lookup
from posmart.session import materialize

_JUMPS_PER_PASS = 3


def resolve_id_chains(changes: DataFrame) -> DataFrame:
    """Follow each old ID's links and classify it as ``settles``, ``in_cycle`` or ``into_cycle``.

    IDs whose chain terminates also get ``final_id``, ``hops`` and ``refreshes_needed``, at two
    hops per nightly refresh. A self-loop counts as no link.
    """
    walks = _walk_links(changes)
    # After convergence, the IDs reached by non-terminating walks are exactly those in cycles.
    cycle_ids = (
        walks.filter(~col("ended")).select(col("reached").alias("old_id")).distinct()
    )
    has_ended = col("ended")
    hops = when(has_ended, col("hops"))
    outcome = (
        when(has_ended, "settles")
        .when(col("in_cycle"), "in_cycle")
        .otherwise("into_cycle")
    )
    return walks.join(
        cycle_ids.withColumn("in_cycle", lit(True)), "old_id", "left"
    ).select(
        "old_id",
        outcome.alias("outcome"),
        when(has_ended, col("reached")).alias("final_id"),
        hops.cast("int").alias("hops"),
        ceil(hops / 2).cast("int").alias("refreshes_needed"),
    )


def build_resolved_id_map(changes: DataFrame) -> DataFrame:
    """Map each old ID to the final ID in its chain, excluding chains that reach a cycle."""
    return (
        _walk_links(changes)
        .filter("ended")
        .select("old_id", col("reached").alias("new_id"))
    )


def find_identity_groups(changes: DataFrame) -> DataFrame:
    """Label each ``member_id`` with the ``group_key`` of its connected component.

    Each iteration merges every ID into a nearby one with a low hash, which shrinks the graph by a
    constant factor regardless of topology (randomised contraction; Bögeholz et al., 2020).
    """
    merges = []
    edges = changes.select(col("old_id").alias("a"), col("new_id").alias("b"))
    while not edges.isEmpty():
        merges.append(
            materialize(_merge_neighbours(edges, seed=len(merges)), "id-merges")
        )
        contracted = _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
        remaining_edges = contracted.filter("a != b").select(
            least("a", "b"), greatest("a", "b")
        )
        edges = materialize(remaining_edges.toDF("a", "b").distinct(), "id-edges")
    components = merges.pop() if merges else edges.toDF("node", "leader")
    for previous_merge in reversed(merges):
        components = _relabel(previous_merge, "leader", components)
    return components.toDF("member_id", "group_key")


def _walk_links(changes: DataFrame) -> DataFrame:
    """Traverse links from every old ID by pointer jumping, until all acyclic walks terminate."""
    is_self_loop = col("old_id") == col("new_id")
    initial_walks = get_id_links(changes).select(
        "old_id",
        col("new_id").alias("reached"),
        (~is_self_loop).cast("long").alias("hops"),
        is_self_loop.alias("ended"),
    )
    walks = materialize(initial_walks, "id-walks")
    progress = None
    while True:
        active_walks = walks.filter(~col("ended"))
        for _ in range(_JUMPS_PER_PASS):
            active_walks = _extend_walks(active_walks, walks)
        walks = materialize(walks.filter("ended").unionByName(active_walks), "id-walks")
        # If no walks terminated or merged in this iteration, all remaining walks are in cycles.
        counts = walks.filter(~col("ended")).agg(count("*"), count_distinct("reached"))
        previous_progress = progress
        progress = tuple(counts.first())
        if progress in (previous_progress, (0, 0)):
            return walks


def _extend_walks(walks: DataFrame, next_walks: DataFrame) -> DataFrame:
    """Extend each walk with the walk that starts at its ``reached`` ID."""
    next_walks = next_walks.toDF("reached", "next_reached", "next_hops", "next_ended")
    return lookup(walks, next_walks, "reached").select(
        "old_id",
        coalesce("next_reached", "reached").alias("reached"),
        (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
        coalesce("next_ended", lit(True)).alias("ended"),
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``leader``: the min-hash ID at or adjacent to its min-hash neighbour.

    The extra hop lets an ID linked to any number of old cards merge with all of them in one iteration.
    """

    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("id")
        )

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min(build_sort_key("neighbour")).alias("nearest")
    )
    local_minima = min_neighbours.select(
        "node", least("nearest", build_sort_key("node"))["id"]
    )
    return _relabel(
        min_neighbours.select("node", col("nearest.id").alias("leader")),
        "leader",
        local_minima,
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = lookup(df, leaders.toDF(column, "_leader"), column)
    return joined.withColumn(column, coalesce("_leader", column)).select(df.columns)
