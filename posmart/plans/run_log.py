"""Record job runs in the warehouse's run history, which the retry reads to check their status."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from posmart.operators.joins import upsert
from posmart.operators.runs import DONE
from posmart.session import create_small_df
from posmart.sources.extract import RUN_HISTORY, SCHEMAS
from posmart.sources.warehouse import Warehouse

# The job type and statement type of each kind of run.
SCRIPT = ("QUERY", "SCRIPT")
DELETE = ("QUERY", "DELETE")
LOAD = ("LOAD", None)
COPY = ("COPY", None)


@contextmanager
def recorded_run(warehouse: Warehouse, kind: tuple[str, str | None]) -> Iterator[None]:
    """Record the wrapped job as running on entry and as done on exit, with any error it raised.

    If the process crashes, the job stays marked as running, which the retry also treats as a failure.
    """
    schema = SCHEMAS[RUN_HISTORY]
    history_table = warehouse.table(RUN_HISTORY).create(schema)
    run_id = uuid.uuid4().int >> 65
    start_time = _utc_now()

    def record_state(
        state: str, end_time: datetime | None = None, error: dict | None = None
    ) -> None:
        run = create_small_df(
            warehouse.spark,
            [(run_id, start_time, end_time, *kind, state, error)],
            schema.toDDL(),
        )
        history_table.update(
            lambda runs: upsert(runs, run, ["run_id"]).hint("rebalance")
        )

    record_state("RUNNING")
    try:
        yield
    except Exception as error:
        record_state(DONE, _utc_now(), {"reason": type(error).__name__})
        raise
    record_state(DONE, _utc_now())


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
