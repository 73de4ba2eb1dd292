"""Materialize DataFrames in the shared directory, where they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom import jvm
from starloom.session import PARQUET_OPTIONS, new_scratch_path, shared_folder
from starloom.sources.filesystem import FileSystem


class _SnapshotScope(NamedTuple):
    folder: str
    cleanup: ExitStack


_current_scope: ContextVar[_SnapshotScope | None] = ContextVar(
    "snapshot_scope", default=None
)


@contextmanager
def temporary_snapshots(spark: SparkSession) -> Iterator[None]:
    """Release every snapshot taken in the block on exit. Write out any results before then."""
    with ExitStack() as cleanup:
        temp_dir = cleanup.enter_context(
            FileSystem(spark).temporary_folder(shared_folder(spark))
        )
        cleanup.callback(
            _current_scope.reset, _current_scope.set(_SnapshotScope(temp_dir, cleanup))
        )
        yield


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and release its intermediate snapshots."""
    path = _new_snapshot_path(spark)
    with temporary_snapshots(spark):
        return _materialize_to_parquet(compute(), path)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the named metrics during the next action on ``rows``."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


def snapshot(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame so that its values and partitioning stay fixed."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if scope := _current_scope.get():
        scope.cleanup.callback(jvm.release_checkpoint, checkpointed_df)
    return checkpointed_df


def stored_snapshot(rows: DataFrame) -> DataFrame:
    """Write the DataFrame as Parquet and read it back.

    This has more overhead than a checkpoint, but suits two cases. Large datasets that are read
    repeatedly benefit from compression and columnar reads. And in a loop, a checkpoint inherits
    the size estimate of its source plan, which compounds with every join of every iteration,
    whereas files report their actual size.
    """
    return _materialize_to_parquet(rows, _new_snapshot_path(rows.sparkSession))


def snapshot_with_metrics(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = snapshot,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Snapshot the DataFrame and compute the named aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def _new_snapshot_path(spark: SparkSession) -> str:
    scope = _current_scope.get()
    return (
        f"{scope.folder}/{uuid.uuid4().hex}"
        if scope
        else new_scratch_path(spark, "snapshot")
    )


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
