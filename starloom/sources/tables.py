"""A Parquet table: a directory of files registered under a name in the Spark catalog."""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Mapping
from contextlib import suppress
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.snapshots import observe_metrics
from starloom.session import PARQUET_OPTIONS
from starloom.sources.filesystem import FileSystem
from starloom.sources.open_files import files_side_by_side

SLOT_COLUMN = "dwh_slot"
UNPARTITIONED = "whole"

CommitMetadata = Mapping[str, Any]
"""Small JSON values committed atomically with a table's data, such as its lineage."""

# Concurrent steps often look up the same table, and only one may register it.
_CATALOG_LOCK = threading.RLock()


class TableUnavailable(RuntimeError):
    """The table was never fully written, or is inconsistent with the tables it is read with."""


class _TableDefinition(NamedTuple):
    """Metadata for one table version. ``slots`` is None if it owns all files in ``location``."""

    schema: str
    partition_by: str | None = None
    slots: Mapping[str, int] | None = None
    location: str | None = None
    notes: CommitMetadata = {}
    version: int = 0


class Table:
    """An external table with at most one partition column, which holds non-null integers.

    The table, or each of its partitions, has two directories (slots). New data is written once, to
    the inactive slot, and committed by updating a small definition file next to the data. Readers
    see the old data until the commit, and a failed write leaves it intact. A session with a stale
    catalog registers the table from its definition, so no metastore is needed. Only one job may
    write to a table at a time.
    """

    def __init__(self, spark: SparkSession, name: str, path: str) -> None:
        self.spark = spark
        self.name = name
        self.path = path
        self._files = FileSystem(spark)

    def exists(self) -> bool:
        """Return whether the table exists in storage, registering it in the catalog if needed."""
        with _CATALOG_LOCK:
            definition = self._definition()
            if definition.version and not self._is_registered(definition):
                self._register(definition)
            return bool(definition.version)

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._definition().version

    def notes(self) -> CommitMetadata:
        """Return the commit metadata accumulated since the table was last replaced."""
        return self._definition().notes

    def read(self) -> DataFrame:
        """Read the table. Raises :class:`TableUnavailable` if it was never written."""
        with _CATALOG_LOCK:
            if not self.exists():
                raise TableUnavailable(
                    f"{self.name} has not been loaded at {self.path}."
                )
            return self.spark.table(self.name)

    def define(
        self, schema: str, partition_by: str | None = None, location: str | None = None
    ) -> None:
        """Define the table over all files in its directory, or in ``location`` if given."""
        self._switch_to(_TableDefinition(schema, partition_by, location=location))

    def replace(
        self, df: DataFrame, partition_by: str | None = None, notes: CommitMetadata = {}
    ) -> int:
        """Overwrite the table's data and commit metadata, and return the number of rows written."""
        row_count, slots = self._write_spare(df, partition_by)
        self._switch_to(
            _TableDefinition(_get_schema_ddl(df), partition_by, slots, notes=notes)
        )
        return row_count

    def rewrite_partitions(
        self,
        df: DataFrame,
        partition_values: Collection[int],
        notes: CommitMetadata = {},
    ) -> None:
        """Atomically overwrite the given partitions. ``df`` may be derived from this table."""
        current = self._definition()
        if current.slots is None or current.partition_by is None:
            raise ValueError(f"{self.name} was not stored by a partitioned full load.")
        _, new_slots = self._write_spare(df, current.partition_by)
        replaced = set(map(str, partition_values))
        unchanged_slots = {
            value: slot
            for value, slot in current.slots.items()
            if value not in replaced
        }
        self._switch_to(
            current._replace(
                slots=unchanged_slots | new_slots, notes={**current.notes, **notes}
            )
        )

    def append_partition(self, df: DataFrame, column: str, value: int) -> None:
        """Add a partition to an append-only table, overwriting the partition if it exists."""
        writer = df.drop(column).write.options(**PARQUET_OPTIONS)
        writer.parquet(f"{self.path}/{column}={value}", mode="overwrite")
        with _CATALOG_LOCK:
            if self.exists():
                self._add_partitions([f"PARTITION (`{column}` = {value})"])
                self.spark.catalog.refreshTable(self.name)
            else:
                self.define(
                    _get_schema_ddl(df.withColumn(column, F.lit(value))), column
                )

    def _write_spare(
        self, df: DataFrame, column: str | None
    ) -> tuple[int, dict[str, int]]:
        """Write to the inactive slots, and return the row count and the slot of each partition."""
        in_first_slot = {
            key for key, slot in (self._definition().slots or {}).items() if not slot
        }
        partitions = F.collect_set(column) if column else F.array(F.lit(UNPARTITIONED))
        df, observation = observe_metrics(
            df, stored=F.count("*"), partitions=partitions
        )
        if column:
            slot = F.col(column).isin(
                [int(value) for value in in_first_slot - {UNPARTITIONED}]
            )
            writer = df.withColumn(SLOT_COLUMN, slot.cast("int")).write.partitionBy(
                SLOT_COLUMN, column
            )
            writer = writer.options(partitionOverwriteMode="dynamic", **PARQUET_OPTIONS)
            with files_side_by_side(df.sparkSession):
                writer.parquet(self.path, mode="overwrite")
        else:
            writer = df.write.options(**PARQUET_OPTIONS)
            writer.parquet(
                self._whole_folder(int(UNPARTITIONED in in_first_slot)),
                mode="overwrite",
            )
        metrics = observation.get
        slots = {
            key: int(key in in_first_slot) for key in map(str, metrics["partitions"])
        }
        return metrics["stored"], slots

    def _whole_folder(self, slot: int) -> str:
        return f"{self.path}/{UNPARTITIONED}-{slot}"

    def _definition_file(self, version: int) -> str:
        """Alternate between two files, so a partial write leaves the previous version intact."""
        return f"{self.path}/_definition-{version % 2}.json"

    def _definition(self) -> _TableDefinition:
        definitions = [_TableDefinition(schema="")]
        with _CATALOG_LOCK:
            for path in map(self._definition_file, (0, 1)):
                with suppress(json.JSONDecodeError):
                    definitions.append(
                        _TableDefinition(
                            **json.loads(self._files.read_marker(path) or "")
                        )
                    )
        return max(definitions, key=lambda definition: definition.version)

    def _switch_to(self, definition: _TableDefinition) -> None:
        with _CATALOG_LOCK:
            definition = definition._replace(version=self.version() + 1)
            path = self._definition_file(definition.version)
            self._files.write_marker(path, json.dumps(definition._asdict()))
            self._register(definition)

    def _is_registered(self, definition: _TableDefinition) -> bool:
        catalog = self.spark.catalog
        comment = f"version {definition.version}"
        return (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).description == comment
        )

    def _register(self, definition: _TableDefinition) -> None:
        column = definition.partition_by
        slots = definition.slots
        location = (
            self._whole_folder(slots[UNPARTITIONED])
            if slots and not column
            else definition.location
        )
        partition_clause = f"PARTITIONED BY (`{column}`)" if column else ""
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({definition.schema}) USING parquet {partition_clause} "
            f"LOCATION {quote_sql_string(location or self.path)} COMMENT 'version {definition.version}'"
        )
        if column and slots is None:
            self.spark.catalog.recoverPartitions(self.name)
        elif column and slots:
            self._add_partitions(
                [self._partition(column, *entry) for entry in slots.items()]
            )

    def _partition(self, column: str, value: str, slot: int) -> str:
        partition_path = f"{self.path}/{SLOT_COLUMN}={slot}/{column}={value}"
        return f"PARTITION (`{column}` = {value}) LOCATION {quote_sql_string(partition_path)}"

    def _add_partitions(self, clauses: list[str]) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}")


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def quote_sql_string(text: str) -> str:
    """Quote text as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
