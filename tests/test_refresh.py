"""End-to-end tests from CSV files to reports. All data, including malformed lines, is synthetic."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.cli import main
from starloom.jobs import bronze, gold
from starloom.jobs.audit import ALL_TABLES, LoadFailed, read_audit
from starloom.jobs.layouts import StoredSilver
from starloom.jobs.refresh import refresh_warehouse
from starloom.plans import silver
from starloom.queries.layers import load_audit
from starloom.queries.specification import build_sql_spec
from starloom.sources.feeds import FEEDS, LOCATIONS, SALES, read_raw_layer
from starloom.sources.warehouse import BRONZE, GOLD, QUALITY, QUARANTINE
from tests.odd_feeds import generate_edge_case_rows, write_table
from tests.support import AS_OF, assert_matches_sql, assert_rows_equal, fetch_sql_rows

MALFORMED_CSV_LINE = "no commas here"
SILVER_TABLE_NAMES = (
    "customers",
    "products",
    "sales",
    "demographics",
    "locations",
    "categories",
)


def write_source_and_expected(base_dir: Path, seed: int) -> tuple[str, Path]:
    """Write CSV files named after each feed's file pattern, plus the expected raw tables."""
    for feed in FEEDS:
        rows = [row for row in generate_edge_case_rows(feed, seed) if "F\n" not in row]
        lines = [
            ",".join("" if value is None else str(value) for value in row)
            for row in rows
        ]
        for file_index, file_lines in enumerate(
            (lines[::2], [MALFORMED_CSV_LINE, *lines[1::2]])
        ):
            path = (
                base_dir / "csv" / feed.file_pattern.replace("*", f"_{file_index}.csv")
            )
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(
                "\n".join([",".join(feed.column_names), *file_lines]), encoding="utf-8"
            )
        expected_rows = [
            [None if value == "" else value for value in row] for row in rows
        ]
        write_table(
            base_dir / "expected" / f"{feed.name}.parquet", feed.schema, expected_rows
        )
    return str(base_dir / "csv"), base_dir / "expected"


def assert_layers_match(warehouse, expected_dir):
    """Assert that bronze, silver and gold match the reference SQL over the expected raw tables."""
    for feed, name in zip(FEEDS, SILVER_TABLE_NAMES):
        assert_matches_sql(
            warehouse.table(BRONZE, feed.name).read(), expected_dir, f"FROM {feed.name}"
        )
        silver_df = StoredSilver(warehouse)(feed)
        assert_matches_sql(silver_df, expected_dir, build_sql_spec(f"silver_{name}"))
    for name in gold.RELATIONS:
        gold_df = warehouse.spark.sql(f"SELECT * FROM {name}")
        assert_matches_sql(gold_df, expected_dir, build_sql_spec(name))


def run_refresh_with_silver_failure(warehouse, source_dir, monkeypatch):
    """Run a refresh with an error injected into the silver sales write and return its run ID."""
    cleanse_sales = silver.sales
    error_expr = F.raise_error("made-up fault").cast("long")
    with monkeypatch.context() as patch, pytest.raises(
        LoadFailed, match="made-up fault"
    ) as exc_info:
        patch.setattr(
            silver,
            "sales",
            lambda raw_df: cleanse_sales(raw_df).withColumn("sls_price", error_expr),
        )
        refresh_warehouse(warehouse, source_dir, AS_OF)
    [failure] = exc_info.value.failures
    assert (failure.layer, failure.table_name) == ("silver", SALES.name)
    return failure.run_id


def test_failed_refresh_is_audited_and_resumes_from_failed_step(
    warehouse, tmp_path, monkeypatch
):
    refresh_warehouse(
        warehouse, write_source_and_expected(tmp_path / "earlier", seed=1)[0], AS_OF
    )
    source_dir, expected_dir = write_source_and_expected(tmp_path / "later", seed=2)
    failed_run_id = run_refresh_with_silver_failure(warehouse, source_dir, monkeypatch)

    assert refresh_warehouse(warehouse, source_dir, AS_OF) == failed_run_id
    assert_layers_match(warehouse, expected_dir)
    assert warehouse.table(QUALITY, "summary").read().count() == 23

    audit_df = (
        read_audit(warehouse)
        .where(F.col("run_id") == failed_run_id)
        .orderBy("started_at")
    )
    status_history = {}
    for record in audit_df.collect():
        status_history.setdefault((record.layer, record.table_name), []).append(
            record.status
        )
        assert (record.status == "failed") == ("made-up fault" in (record.error or ""))
    assert status_history["bronze", SALES.name] == ["succeeded", "kept"]
    assert status_history["silver", LOCATIONS.name] == ["succeeded", "kept"]
    assert status_history["silver", SALES.name] == ["failed", "succeeded"]
    assert status_history["silver", ALL_TABLES] == ["failed", "succeeded"]
    assert status_history["gold", "report_products"] == ["succeeded"]


def test_retry_starts_new_run_when_source_files_change(
    warehouse, tmp_path, monkeypatch
):
    failed_run_id = run_refresh_with_silver_failure(
        warehouse, write_source_and_expected(tmp_path, seed=1)[0], monkeypatch
    )
    assert not warehouse.table(GOLD, "fact_sales").exists()
    source_dir, expected_dir = write_source_and_expected(tmp_path, seed=3)
    assert refresh_warehouse(warehouse, source_dir, AS_OF) != failed_run_id
    assert_layers_match(warehouse, expected_dir)


def test_bronze_validation_profiles_valid_load_and_rejects_corrupt_load(
    warehouse, tmp_path
):
    source_dir, expected_dir = write_source_and_expected(tmp_path, seed=1)
    bronze.load_bronze(warehouse, source_dir)
    summary_df = bronze.load_bronze(warehouse, source_dir)
    rejects_df = bronze.read_rejects(warehouse)
    file_by_feed = {
        feed.name: feed.file_pattern.replace("*", "_1.csv") for feed in FEEDS
    }
    assert_rows_equal(
        rejects_df,
        [
            (*feed_and_file, MALFORMED_CSV_LINE, "field_count")
            for feed_and_file in file_by_feed.items()
        ],
    )
    reject_summary_df = bronze.summarise_rejects(warehouse)
    assert_rows_equal(
        reject_summary_df,
        [(*feed_and_file, "field_count", 1) for feed_and_file in file_by_feed.items()],
    )

    profile_df = bronze.validate_bronze(warehouse, summary_df)
    assert profile_df.count() == 32
    assert_rows_equal(
        profile_df.where("column_name = 'cst_id'"),
        fetch_sql_rows(
            expected_dir,
            """SELECT 'crm_cust_info', 'cst_id', 1, count(*), count(*) - count(cst_id),
                      min(cst_id)::VARCHAR, max(cst_id)::VARCHAR, sum(length(cst_id::VARCHAR))
               FROM crm_cust_info""",
        ),
    )

    corrupt_df = warehouse.spark.range(1).selectExpr("id AS cid", "'DE' AS cntry")
    warehouse.table(BRONZE, LOCATIONS.name).replace(corrupt_df)
    with pytest.raises(bronze.LoadInvalid, match="has the columns.*accounts for 2 of"):
        bronze.validate_bronze(warehouse, summary_df)


def test_missing_feed_fails_load_without_modifying_tables(warehouse, tmp_path):
    (tmp_path / SALES.name).mkdir()
    with pytest.raises(FileNotFoundError, match="crm_cust_info"):
        bronze.load_bronze(warehouse, str(tmp_path))
    assert not warehouse.table(BRONZE, SALES.name).exists()
    [record] = read_audit(warehouse).collect()
    assert (record.table_name, record.status) == (ALL_TABLES, "failed")


def test_exceeding_max_rejects_quarantines_rejects_without_loading_feed(
    warehouse, tmp_path
):
    csv_path = tmp_path / LOCATIONS.name / "locations.csv"
    csv_path.parent.mkdir()
    load = partial(
        bronze.load_bronze, warehouse, str(tmp_path), [LOCATIONS], max_rejects=1
    )
    csv_path.write_text(f"header\nK1,DE\n{MALFORMED_CSV_LINE}")
    assert_rows_equal(load(), [(LOCATIONS.name, 2, 1, 1)])

    csv_path.write_text(f"header\nK2,US\n{MALFORMED_CSV_LINE}\n{MALFORMED_CSV_LINE}")
    with pytest.raises(LoadFailed, match="2 lines were rejected"):
        load()
    assert_rows_equal(warehouse.table(BRONZE, LOCATIONS.name).read(), [("K1", "DE")])
    assert warehouse.table(QUARANTINE, LOCATIONS.name).read().count() == 2


def test_typed_extracts_overwrite_previous_csv_load(
    spark, warehouse, tmp_path, odd_folder
):
    bronze.load_bronze(
        warehouse, write_source_and_expected(tmp_path, seed=1)[0], [SALES]
    )
    bronze.copy_to_bronze(warehouse, read_raw_layer(spark, odd_folder))
    assert_matches_sql(
        bronze.read_bronze(warehouse)(SALES), odd_folder, f"FROM {SALES.name}"
    )
    assert bronze.summarise_rejects(warehouse).isEmpty()


def test_audit_records_row_count_duration_and_status_per_table_and_in_total(
    spark, odd_folder
):
    records = {
        record.table_name: record for record in load_audit(spark, odd_folder).collect()
    }
    total_record = records.pop(ALL_TABLES)
    expected_counts = fetch_sql_rows(
        odd_folder,
        f"SELECT table_name, row_count FROM ({build_sql_spec('silver_load')})",
    )
    assert {name: record.row_count for name, record in records.items()} == dict(
        expected_counts
    )
    assert total_record.row_count == sum(count for _, count in expected_counts)
    for record in records.values():
        assert (record.layer, record.status, record.error) == (
            "silver",
            "succeeded",
            None,
        )
        assert 0 < record.seconds <= total_record.seconds


def test_cli_runs_each_layer_separately(warehouse, tmp_path, capsys):
    source_dir, expected_dir = write_source_and_expected(tmp_path, seed=1)
    common_args = [
        "--warehouse",
        warehouse.location,
        "--prefix",
        warehouse.prefix,
        f"--as-of={AS_OF}",
    ]

    assert main(["publish", *common_args]) == 1
    assert "has not been loaded" in capsys.readouterr().err

    changes_path = tmp_path / "changes.parquet"
    new_row = ("new", None, None, 0, 0, 0, 1_000_000, 1, None, None)
    write_table(changes_path, SALES.changes_schema, [new_row])
    for command in (
        ["load-bronze", source_dir],
        ["load-silver"],
        ["publish"],
        ["restate", str(changes_path)],
        ["merge", "orders", str(changes_path), "--delivery", "first"],
    ):
        assert main([*command, *common_args]) == 0
    capsys.readouterr()

    total_sales_sql = f"SELECT sum(sales_amount) FROM {warehouse.prefix}gold.fact_sales"
    assert main(["sql", total_sales_sql, *common_args]) == 0
    [(initial_total,)] = fetch_sql_rows(expected_dir, build_sql_spec("total_sales"))
    assert str(initial_total + 1_000_000) in capsys.readouterr().out
