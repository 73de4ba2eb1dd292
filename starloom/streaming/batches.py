"""Shared streaming utilities: file sources and idempotent micro-batch writes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.snapshots import observe_metrics, temporary_snapshots
from starloom.sources.filesystem import FileSystem
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

BATCH_COLUMN = "dwh_batch"
"""The partition column of tables that streams append to. It holds the micro-batch ID."""

DAY_COLUMN = "dwh_day"

Trigger = Mapping[str, Any]
"""Arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``."""

AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Cap the micro-batch size so that a failure while processing a backlog repeats little work.
DEFAULT_SOURCE_OPTIONS = {"maxBytesPerTrigger": str(64 * 1024**3)}

# Unbounded state eventually outgrows the executor heap, so store it in RocksDB.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new Parquet files in a directory."""
    path = str(path)
    if FileSystem(spark).is_file(path):
        # The file source requires a directory or a glob, so match the single file with a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    reader = spark.readStream.options(**(options or DEFAULT_SOURCE_OPTIONS))
    return reader.schema(schema).parquet(path)


def get_state_dir(warehouse: Warehouse, name: str) -> str:
    """Return the directory for a stream's checkpoint or other persistent state."""
    return f"{warehouse.location}/_streams/{name}"


def start(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that checkpoints to the warehouse, so it resumes where it stopped.

    Spark replays an interrupted batch on restart, so ``write_batch`` must be idempotent.
    """

    def write_and_release_snapshots(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_snapshots(warehouse.spark):
            write_batch(batch_df, batch_id)

    writer = (
        rows.writeStream.queryName(warehouse.prefix + name)
        .option("checkpointLocation", get_state_dir(warehouse, name))
        .outputMode("update")
        .foreachBatch(write_and_release_snapshots)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, _apply_state_defaults(rows.sparkSession):
        return writer.start()


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch as its own partition, which is overwritten if the batch is replayed."""
    if table.exists() and BATCH_COLUMN not in table.read().columns:
        raise ValueError(
            f"{table.name} belongs to the full load. Stream into another warehouse."
        )
    table.append_partition(rows, BATCH_COLUMN, batch_id)


def mark_first_seen(
    folder: str,
    rows: DataFrame,
    key_columns: Sequence[str],
    timestamp_column: str,
    batch_id: int,
) -> DataFrame:
    """Store a batch's rows and add ``first_seen``, which is true if no earlier batch had the key.

    The rows must be unique on ``key_columns``, which must include the non-null
    ``timestamp_column``. They are stored in ``folder``, partitioned by day. Duplicates are detected
    however late they arrive, yet only the day partitions in this batch are listed and read.
    """
    batch_df = rows.withColumns(
        {DAY_COLUMN: F.to_date(timestamp_column), BATCH_COLUMN: F.lit(batch_id)}
    )
    observed_df, observation = observe_metrics(
        batch_df, days=F.collect_set(F.col(DAY_COLUMN).cast("string"))
    )
    writer = observed_df.write.partitionBy(DAY_COLUMN, BATCH_COLUMN).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(folder, mode="overwrite")

    days = list(observation.get["days"])
    reader = rows.sparkSession.read.schema(batch_df.schema).option("basePath", folder)
    state_df = reader.parquet(*(f"{folder}/{DAY_COLUMN}={day}" for day in days))
    state_df = state_df.where(F.col(DAY_COLUMN).isin(days)).withColumn(
        "_identity", F.struct(*key_columns)
    )
    previous_df = state_df.where(F.col(BATCH_COLUMN) < batch_id)
    seen_keys_df = (
        previous_df.select("_identity")
        .distinct()
        .withColumn("first_seen", F.lit(False))
    )
    flagged_df = state_df.where(F.col(BATCH_COLUMN) == batch_id).join(
        seen_keys_df, "_identity", "left"
    )
    return flagged_df.select(*rows.columns, "first_seen").fillna(True, "first_seen")


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
