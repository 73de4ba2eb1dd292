from __future__ import annotations

from starloom.sources.open_files import (
    MAX_OPEN_FILES,
    MAX_OPEN_FILES_CONF,
    files_side_by_side,
)
from starloom.sources.warehouse import SILVER
from tests.support import assert_rows_equal, collect_rows, settings


def test_partitioned_write_avoids_sort(spark, warehouse, monkeypatch):
    df = spark.range(100).selectExpr("id", "int(id % 3) AS part")
    probe_table = warehouse.table(SILVER, "probe")
    probe_table.replace(df, "part")
    explain_sql = (
        f"EXPLAIN INSERT INTO {probe_table.name} SELECT id, int(id % 3) FROM range(100)"
    )
    plans, original_write = [], type(df.write).parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.extend(collect_rows(spark.sql(explain_sql))[0])
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(type(df.write), "parquet", explain_and_write)
    warehouse.table(SILVER, "things").replace(df, "part")
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort" not in plans[0]
    assert "Sort" in spark.sql(explain_sql).first()[0]


def test_task_can_write_more_partitions_than_max_open_files(spark, warehouse):
    num_partitions = 2 * MAX_OPEN_FILES
    table = warehouse.table(SILVER, "things")
    table.replace(
        spark.range(0, 200, 1, 1).selectExpr(
            "id", f"int(id % {num_partitions}) AS part"
        ),
        "part",
    )
    assert_rows_equal(table.read(), [(i, i % num_partitions) for i in range(200)])


def test_max_open_files_conf_resets_after_last_write_and_respects_session_override(
    spark,
):
    with files_side_by_side(spark):
        with files_side_by_side(spark):
            pass
        assert spark.conf.get(MAX_OPEN_FILES_CONF) == str(MAX_OPEN_FILES)
    assert spark.conf.get(MAX_OPEN_FILES_CONF, None) is None
    with settings(spark, {MAX_OPEN_FILES_CONF: "2"}):
        with files_side_by_side(spark):
            assert spark.conf.get(MAX_OPEN_FILES_CONF) == "2"
        assert spark.conf.get(MAX_OPEN_FILES_CONF) == "2"
