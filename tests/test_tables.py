from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starloom.concurrency import run_concurrently
from starloom.operators.merging import merge_into
from starloom.sources.filesystem import FileSystem
from starloom.sources.partitioning import PERIOD_COLUMN, PeriodPartitioning
from starloom.sources.records import from_records
from starloom.sources.warehouse import SILVER, Warehouse
from tests.support import assert_rows_equal, reopen_warehouse, settings

SCHEMA = "id int, name string, part int"
INITIAL_ROWS = [(1, "a", 1), (2, "b", 2), (None, "c", 2), (4, "d", 4)]
UPSERT_ROWS = [(1, "moved", 3), (None, "changed", 2), (5, "new", 2)]
MERGED_ROWS = [(2, "b", 2), (4, "d", 4), *UPSERT_ROWS]
YEARLY_PARTITIONING = PeriodPartitioning("make_date(part, 1, 1)")


@pytest.fixture
def table(spark, warehouse):
    stored_table = warehouse.table(SILVER, "things")
    assert stored_table.replace(
        from_records(spark, INITIAL_ROWS, SCHEMA), "part"
    ) == len(INITIAL_ROWS)
    return stored_table


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, table):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(from_records(spark, [(9, "z", 9)], SCHEMA), "part")
    assert_rows_equal(spark.sql(f"SELECT * FROM {table.name}"), [(9, "z", 9)])


@pytest.mark.parametrize("rows", [INITIAL_ROWS, []])
def test_new_session_registers_stored_tables(spark, warehouse, table, rows):
    table.replace(from_records(spark, rows, SCHEMA), "part")
    reopened = reopen_warehouse(warehouse)
    reopened.register_stored_tables()
    assert_rows_equal(
        spark.sql(f"SELECT id, name, part FROM {reopened.prefix}silver.things"), rows
    )


def test_concurrent_first_reads_of_table_succeed(spark, warehouse, table):
    reopened = reopen_warehouse(warehouse)
    counts = run_concurrently(
        spark, [lambda: reopened.table(SILVER, "things").read().count()] * 8
    )
    assert counts == [len(INITIAL_ROWS)] * 8


@pytest.mark.parametrize("partition_by", ["part", None])
def test_failed_replace_preserves_existing_rows(spark, warehouse, table, partition_by):
    table.replace(from_records(spark, INITIAL_ROWS, SCHEMA), partition_by)
    failing_df = spark.range(1).selectExpr(
        "id", "string(raise_error('broken')) AS name", "1 AS part"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, partition_by)
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert_rows_equal(instance.table(SILVER, "things").read(), INITIAL_ROWS)


def test_read_reflects_writes_from_another_session(spark, warehouse, table):
    reopen_warehouse(warehouse).table(SILVER, "things").replace(
        from_records(spark, UPSERT_ROWS, SCHEMA)
    )
    assert_rows_equal(table.read(), UPSERT_ROWS)


def test_merge_moves_rows_and_rewrites_only_affected_partitions_once(spark, warehouse):
    table = warehouse.table(SILVER, "dated")
    YEARLY_PARTITIONING.replace(table, from_records(spark, INITIAL_ROWS, SCHEMA))
    initial_files = set(table.read().inputFiles())
    merge_into(
        table, from_records(spark, UPSERT_ROWS, SCHEMA), ["id"], YEARLY_PARTITIONING
    )
    active_files = set(table.read().inputFiles())
    assert (
        initial_files & active_files
        == {path for path in initial_files if f"{PERIOD_COLUMN}=4" in path}
        != set()
    )
    files_on_disk = list(Path(table.path.removeprefix("file:")).rglob("*.parquet"))
    assert len(files_on_disk) == len(initial_files | active_files)
    for _ in range(2):
        assert_rows_equal(table.read().drop(PERIOD_COLUMN), MERGED_ROWS)
        merge_into(
            table, from_records(spark, UPSERT_ROWS, SCHEMA), ["id"], YEARLY_PARTITIONING
        )


def test_merge_failure_during_commit_leaves_table_unchanged(
    spark, warehouse, table, monkeypatch
):
    YEARLY_PARTITIONING.replace(table, from_records(spark, INITIAL_ROWS, SCHEMA))

    def write_partial_marker_then_fail(fs, path, text):
        fs.write_bytes(path, text[: len(text) // 2].encode())
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "write_marker", write_partial_marker_then_fail)
        merge_into(
            table, from_records(spark, UPSERT_ROWS, SCHEMA), ["id"], YEARLY_PARTITIONING
        )

    reopened_table = reopen_warehouse(warehouse).table(SILVER, "things")
    assert_rows_equal(reopened_table.read().drop(PERIOD_COLUMN), INITIAL_ROWS)
    merge_into(
        reopened_table,
        from_records(spark, UPSERT_ROWS, SCHEMA),
        ["id"],
        YEARLY_PARTITIONING,
    )
    assert_rows_equal(reopened_table.read().drop(PERIOD_COLUMN), MERGED_ROWS)


def test_warehouses_cannot_share_prefix(spark, warehouse, table, tmp_path):
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).table(SILVER, "things")


def test_warehouse_location_supports_spaces_and_quotes(spark, tmp_path):
    location = tmp_path / "it's a warehouse"
    stored_table = Warehouse(spark, str(location), "spaced_").table(SILVER, "things")
    stored_table.replace(from_records(spark, INITIAL_ROWS, SCHEMA), "part")
    assert_rows_equal(stored_table.read(), INITIAL_ROWS)
    assert list(Path(location, "silver", "things").glob("*/part=1/*.parquet"))
