"""Maintain the ID map and replace outdated card IDs in staged sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from posmart.operators.identity import build_id_map, find_applicable_mappings, restate
from posmart.operators.slices import DaySlices
from posmart.session import materialize
from posmart.sources.feeds import ID_CHANGES, SALES
from posmart.sources.tables import ID_MAP, STAGED_SALES
from posmart.sources.warehouse import PartitionRewrite, Table, Warehouse

# About 100 MB as a hash table.
MAX_BROADCAST_MAPPINGS = 1_000_000


def rebuild_id_map(warehouse: Warehouse) -> Table:
    """Rebuild the stored ID map from the latest ID changes."""
    return warehouse.table(ID_MAP).replace(
        build_id_map(warehouse.read(ID_CHANGES.table))
    )


def advance_id_map_one_hop(warehouse: Warehouse) -> Table:
    """Self-join the stored ID map to resolve one more hop, without reading the ID changes."""
    return warehouse.table(ID_MAP).update(build_id_map)


def restate_staged_sales(
    warehouse: Warehouse,
    id_map: DataFrame | None = None,
    max_broadcast: int = MAX_BROADCAST_MAPPINGS,
) -> Table:
    """Restate staged sales in place using ``id_map``, which defaults to the stored ID map.

    The map grows without bound, but most of it was applied by earlier runs. A scan of the member
    column finds the applicable mappings and the affected partitions, and only those partitions are
    rewritten. If the applicable mappings fit the broadcast threshold, sales are not shuffled.
    Otherwise sales are shuffled once, by delivery date, and the mappings are co-partitioned with them.
    """
    id_map = warehouse.read(ID_MAP) if id_map is None else id_map

    def plan_rewrite(staging: Table, partitions: list[str]) -> PartitionRewrite:
        mappings = find_applicable_mappings(
            staging.read(partitions), id_map, by_day=staging.partition_by is not None
        )
        applicable_mappings = materialize(mappings, "moves-in-use")
        affected_partitions = staging.parts_of(applicable_mappings)
        if applicable_mappings.select("old_id").distinct().count() <= max_broadcast:
            return PartitionRewrite(
                affected_partitions,
                restate(
                    staging.read_through(affected_partitions),
                    applicable_mappings,
                    broadcast=True,
                ),
                clustered=True,
            )
        slices = DaySlices(staging.read(affected_partitions), day=SALES.partition_by)
        return PartitionRewrite(
            affected_partitions,
            slices.by_day(
                restate(slices.rows, applicable_mappings, join=slices.lookup)
            ),
            clustered=True,
        )

    return warehouse.table(STAGED_SALES).rewrite(plan_rewrite)
