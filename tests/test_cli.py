"""Run the CLI commands in sequence against a shared warehouse. All test data is synthetic."""

from __future__ import annotations

import pytest

from starloom.cli import main
from starloom.jobs.audit import read_audit
from starloom.jobs.insights import INSIGHTS
from starloom.queries.specification import has_sql_spec, build_sql_spec
from starloom.session import new_scratch_prefix
from starloom.sources.feeds import LOCATIONS, SALES, parquet_path
from starloom.sources.warehouse import BRONZE, QUALITY, RESULTS, Warehouse
from starloom.streaming import summaries
from tests.support import (
    AS_OF,
    assert_matches_sql,
    assert_rows_equal,
    reopen_warehouse,
    fetch_sql_rows,
)


def run(warehouse, *command):
    """Run a CLI command with no tables registered in its catalog, simulating a new process."""
    common_args = [
        "--warehouse",
        warehouse.location,
        "--prefix",
        new_scratch_prefix(),
        f"--as-of={AS_OF}",
    ]
    assert main([*map(str, command), *common_args]) == 0


@pytest.fixture(scope="module")
def loaded(spark, odd_folder):
    warehouse = Warehouse.scratch(spark)
    run(warehouse, "copy-bronze", odd_folder)
    run(warehouse, "load-silver")
    run(warehouse, "publish")
    return warehouse


def test_quality_checks_run_on_stored_layers(loaded, odd_folder):
    run(loaded, "check")
    summary_df = loaded.table(QUALITY, "summary").read()
    assert_matches_sql(summary_df, odd_folder, build_sql_spec("quality_check_suite"))


def test_audit_log_covers_all_layers(loaded):
    layers = {record.layer for record in read_audit(reopen_warehouse(loaded)).collect()}
    assert {"bronze", "silver", "gold"} <= layers


def test_insights_from_stored_layers_match_sql_specs_on_extracts(loaded, odd_folder):
    run(loaded, "insights")
    for name in INSIGHTS:
        stored_df = loaded.table(RESULTS, name).read()
        if has_sql_spec(name):
            assert_matches_sql(stored_df, odd_folder, build_sql_spec(name))
        else:
            assert not stored_df.isEmpty(), name


def test_assigns_surrogate_keys_to_raw_customers(loaded, odd_folder, capsys):
    run(loaded, "assign-keys")
    [(customer_count,)] = fetch_sql_rows(
        odd_folder, "SELECT count(DISTINCT cst_id) FROM crm_cust_info"
    )
    assert f"|{customer_count} " in capsys.readouterr().out


def test_stream_rerun_is_idempotent(loaded, odd_folder):
    for _ in range(2):
        run(
            loaded,
            "stream",
            summaries.MONTHLY_SALES,
            parquet_path(odd_folder, SALES.name),
        )
    summary_df = summaries.read_summary(loaded, summaries.MONTHLY_SALES)
    assert_matches_sql(summary_df, odd_folder, build_sql_spec("stream_monthly_sales"))


def test_landed_files_are_ingested(warehouse, tmp_path):
    (tmp_path / "locations.csv").write_text("cid,cntry\nK1,DE\n")
    run(warehouse, "ingest", LOCATIONS.name, tmp_path)
    assert_rows_equal(warehouse.table(BRONZE, LOCATIONS.name).read(), [("K1", "DE", 0)])
