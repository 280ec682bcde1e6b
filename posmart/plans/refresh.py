"""Nightly refresh orchestration, with fallback and retry.

Each step reads stored tables and publishes complete tables. An interrupted run leaves every
table readable, and the next run needs no state outside the warehouse.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from posmart.operators.runs import get_previous_run
from posmart.plans.fact import rebuild_fact, rebuild_summary
from posmart.plans.masters import merge_staged
from posmart.plans.restate import (
    advance_id_map_one_hop,
    rebuild_id_map,
    restate_staged_sales,
)
from posmart.plans.setup import stamp_refresh
from posmart.sources.feeds import MEMBERS, PRODUCTS
from posmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS: dict[str, Callable[[Warehouse, datetime], object]] = {
    "products": lambda warehouse, _: merge_staged(warehouse, PRODUCTS),
    "members": lambda warehouse, _: merge_staged(warehouse, MEMBERS),
    "id_map": lambda warehouse, _: rebuild_id_map(warehouse),
    "id_map_hop": lambda warehouse, _: advance_id_map_one_hop(warehouse),
    "restate": lambda warehouse, _: restate_staged_sales(warehouse),
    "fact": lambda warehouse, _: rebuild_fact(warehouse),
    "summary": rebuild_summary,
    "stamp": stamp_refresh,
}
SALES_REFRESH_STEPS = ("id_map", "restate", "fact", "summary", "stamp")
FULL_REFRESH_STEPS = ("products", "members", *SALES_REFRESH_STEPS)
FALLBACK_STEPS = ("id_map_hop", "restate", "fact", "summary", "stamp")


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh. ``error`` is the exception that triggered the fallback, if any."""

    error: Exception | None = None

    @property
    def degraded(self) -> bool:
        return self.error is not None

    def raise_if_degraded(self) -> None:
        if self.error is not None:
            raise self.error


@dataclass(frozen=True)
class RetryResult:
    """Status of the previous script run and the result of the rerun, if one was triggered."""

    previous_run_id: int | None = None
    error_reason: str | None = None
    state: str | None = None
    rerun: bool = False
    outcome: RefreshResult | None = None


def refresh(
    spark: SparkSession, warehouse_folder: str, clock: datetime
) -> RefreshResult:
    """Merge masters, rebuild the ID map, restate sales, rebuild fact and summary, and log the refresh.

    Sales freshness takes priority over master freshness. If a step fails, sales are still refreshed
    using the stored ID map and the error is returned. Errors in the fallback itself are raised.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    try:
        run_steps(warehouse, clock, FULL_REFRESH_STEPS)
    except Exception as error:
        log.error("The refresh failed and falls back to the stored ID map: %s", error)
        run_steps(warehouse, clock, FALLBACK_STEPS)
        return RefreshResult(error)
    return RefreshResult()


def retry(
    run_history: DataFrame, warehouse_folder: str, clock: datetime
) -> RetryResult:
    """Rerun the refresh if the previous script run failed or has not finished."""
    previous_run = get_previous_run(run_history).first()
    if previous_run is None:
        return RetryResult()
    refresh_result = (
        refresh(run_history.sparkSession, warehouse_folder, clock)
        if previous_run.rerun
        else None
    )
    return RetryResult(**previous_run.asDict(), outcome=refresh_result)


def run_steps(warehouse: Warehouse, clock: datetime, steps: Iterable[str]) -> None:
    """Run the given steps in order, without the fallback."""
    for step in steps:
        log.info("Refresh step: %s", step)
        STEPS[step](warehouse, clock)
