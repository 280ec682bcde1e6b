"""Build old-to-new card ID mappings and use them to restate sales."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from posmart.operators.joins import lookup


def get_id_links(changes: DataFrame) -> DataFrame:
    """Link each old ID to its greatest new ID. IDs compare as strings, so '9' > '10'."""
    return changes.groupBy("old_id").agg(F.max("new_id").alias("new_id"))


def resolve_conflicting_changes(changes: DataFrame) -> DataFrame:
    """Keep the distinct rows with each old ID's greatest new ID, even if they differ only in filler."""
    return changes.distinct().join(get_id_links(changes), ["old_id", "new_id"], "semi")


def build_id_map(changes: DataFrame) -> DataFrame:
    """Resolve conflicts and advance each mapping one hop: 1-2, 2-3, 3-4 becomes 1-3, 2-4, 3-4.

    This is not a transitive closure. Restated sales are persisted, so longer chains resolve over
    subsequent nightly runs.
    """
    return restate(resolve_conflicting_changes(changes), changes, "new_id")


def build_two_hop_map(changes: DataFrame) -> DataFrame:
    """Return the same mapping as :func:`build_id_map`, with one row per old ID and no filler."""
    return restate(get_id_links(changes), changes, "new_id")


def restate(
    rows: DataFrame,
    id_map: DataFrame,
    column: str = "member",
    *,
    broadcast: bool = False,
    join: Callable[[DataFrame, DataFrame, str], DataFrame] = lookup,
) -> DataFrame:
    """Replace each ID in ``column`` with its mapped ID, if any, without dropping or duplicating rows.

    Spark chooses the join strategy by default. Callers that know the map's size can set
    ``broadcast``, and callers that control the data layout can pass a custom left ``join``.
    """
    successors = get_id_links(id_map).toDF(column, "_successor")
    joined = join(rows, F.broadcast(successors) if broadcast else successors, column)
    return joined.withColumn(column, coalesce("_successor", column)).select(
        rows.columns
    )


def find_applicable_mappings(
    staged: DataFrame, id_map: DataFrame, *, by_day: bool = True
) -> DataFrame:
    """Return the mappings that would change a staged line, per ``delivery_date`` if ``by_day`` is set.

    Card IDs are deduplicated before the join to avoid shuffling the sales lines.
    """
    changed_ids = get_id_links(id_map).filter(col("old_id") != col("new_id"))
    card_ids = staged.select(
        col("member").alias("old_id"), *(["delivery_date"] if by_day else [])
    ).distinct()
    return card_ids.join(changed_ids, "old_id")
