"""Run job steps and record the outcome of each in ``ops.load_audit``."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.operators.snapshots import temporary_snapshots
from starloom.sources.records import from_records
from starloom.sources.warehouse import OPS, Warehouse

logger = logging.getLogger(__name__)

AUDIT_TABLE = "load_audit"
AUDIT_SCHEMA = (
    "run_id string, layer string, table_name string, status string, started_at timestamp_ntz, "
    "seconds double, source_rows bigint, row_count bigint, rejected_count bigint, error string"
)

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "kept"
"""Status of a table that a resumed run skipped because it was already loaded."""

ALL_TABLES = "(all)"
"""Placeholder table name for the audit record that holds a layer's total duration."""

ENTRY_COLUMN = "dwh_entry"
"""Partition column. Each write gets its own partition, so concurrent jobs don't conflict."""


@dataclass(frozen=True)
class Loaded:
    """Row counts reported by a step: written and, if known, read and rejected."""

    row_count: int | None
    source_rows: int | None = None
    rejected_count: int | None = None


@dataclass(frozen=True)
class StepRecord:
    """One row of the audit table."""

    run_id: str
    layer: str
    table_name: str
    status: str
    started_at: datetime
    seconds: float
    source_rows: int | None
    row_count: int | None
    rejected_count: int | None
    error: str | None


Step = Callable[[], Loaded]
StepRunner = Callable[[Mapping[str, Step]], list[StepRecord]]


class LoadFailed(RuntimeError):
    """One or more tables could not be loaded. ``failures`` holds their audit records."""

    def __init__(self, failures: list[StepRecord]) -> None:
        super().__init__(
            "; ".join(f"{f.layer}.{f.table_name}: {f.error}" for f in failures)
        )
        self.failures = failures


class Run:
    """One execution of a job on a warehouse.

    ``inputs`` is a fingerprint of everything that the job's output depends on. If the warehouse's
    latest run had the same fingerprint and did not finish, this run resumes it and skips the
    completed steps. Without a fingerprint, every step runs.
    """

    def __init__(self, warehouse: Warehouse, inputs: str = "") -> None:
        self.warehouse = warehouse
        self.started_at = _utc_now()
        self._marker = f"{warehouse.location}/_latest_run"
        marker_text = warehouse.files.read_marker(self._marker) or ""
        latest_id, _, latest_inputs = marker_text.partition(" ")
        is_resumed = bool(inputs) and inputs == latest_inputs
        self.id = latest_id if is_resumed else uuid.uuid4().hex
        self._completed = self._completed_steps() if is_resumed else {}
        warehouse.files.write_marker(self._marker, f"{self.id} {inputs}")

    def finish(self) -> None:
        """Mark the run as complete so that the next run does not resume it."""
        self.warehouse.files.write_marker(self._marker, self.id)

    @contextmanager
    def layer(self, layer: str) -> Iterator[StepRunner]:
        """Yield a function that takes steps keyed by table name and runs them concurrently.

        A failing step doesn't cancel concurrent steps; :class:`LoadFailed` is raised once
        they have all finished. On exit, whether or not the block succeeded, the audit records
        are written and any snapshots created in the block are released.
        """
        records: list[StepRecord] = []

        def run_steps(steps: Mapping[str, Step]) -> list[StepRecord]:
            attempts = [
                partial(self._attempt, layer, name, step)
                for name, step in steps.items()
            ]
            outcomes = run_concurrently(self.warehouse.spark, attempts)
            records.extend(record for record, _ in outcomes)
            failures = [
                (record, error) for record, error in outcomes if error is not None
            ]
            if failures:
                raise LoadFailed([record for record, _ in failures]) from failures[0][1]
            return [record for record, _ in outcomes]

        close_record = self._open_record(layer, ALL_TABLES)
        try:
            with temporary_snapshots(self.warehouse.spark):
                yield run_steps
            records.append(
                close_record(Loaded(sum(record.row_count for record in records)))
            )
        except Exception as error:
            records.append(close_record(Loaded(None), FAILED, error))
            raise
        finally:
            audit_df = from_records(
                self.warehouse.spark, map(astuple, records), AUDIT_SCHEMA
            )
            audit_table = self.warehouse.table(OPS, AUDIT_TABLE)
            audit_table.append_partition(
                audit_df.coalesce(1), ENTRY_COLUMN, time.time_ns()
            )

    def _attempt(
        self, layer: str, name: str, step: Step
    ) -> tuple[StepRecord, Exception | None]:
        close_record = self._open_record(layer, name)
        previous_result = self._completed.get((layer, name))
        if previous_result is not None and self.warehouse.table(layer, name).exists():
            return close_record(previous_result, status=SKIPPED), None
        try:
            return close_record(step()), None
        except Exception as error:
            return close_record(Loaded(None), FAILED, error), error

    def _open_record(self, layer: str, name: str) -> Callable[..., StepRecord]:
        started_at = _utc_now()
        timer_start = time.monotonic()

        def close_record(
            result: Loaded, status: str = SUCCEEDED, error: Exception | None = None
        ) -> StepRecord:
            seconds = time.monotonic() - timer_start
            logger.info("%s.%s: %s after %.1f s", layer, name, status, seconds)
            return StepRecord(
                run_id=self.id,
                layer=layer,
                table_name=name,
                status=status,
                started_at=started_at,
                seconds=seconds,
                source_rows=result.source_rows,
                row_count=result.row_count,
                rejected_count=result.rejected_count,
                error=None if error is None else f"{type(error).__name__}: {error}",
            )

        return close_record

    def _completed_steps(self) -> dict[tuple[str, str], Loaded]:
        if not self.warehouse.table(OPS, AUDIT_TABLE).exists():
            return {}
        run_audit_df = read_audit(self.warehouse).where(F.col("run_id") == self.id)
        return {
            (row.layer, row.table_name): Loaded(
                row.row_count, row.source_rows, row.rejected_count
            )
            for row in run_audit_df.where(F.col("status") == SUCCEEDED).collect()
        }


def read_audit(warehouse: Warehouse) -> DataFrame:
    """Read the audit records of all runs: one per table and attempt, plus a total per layer."""
    return warehouse.table(OPS, AUDIT_TABLE).read().drop(ENTRY_COLUMN)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
