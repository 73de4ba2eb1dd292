"""Streaming tests: run several micro-batches, fail between a write and its commit, and restart.

Spark replays the uncommitted batch, so the final table is correct only if writes are idempotent.
"""

from __future__ import annotations

import re

import pytest
from pyspark.errors import StreamingQueryException

from starloom.jobs.bronze import read_bronze
from starloom.plans.gold import FACT_TABLE
from starloom.queries.extracts import get_star_schema
from starloom.queries.specification import build_sql_spec
from starloom.sources.csv_files import UnreadableFilesError, to_landing_path
from starloom.sources.feeds import LOCATIONS, SALES
from starloom.sources.records import from_records
from starloom.sources.warehouse import BRONZE, GOLD, QUARANTINE
from starloom.streaming import batches, ingest, summaries
from tests.odd_feeds import DELIVERY_TIMESTAMPS, generate_edge_case_rows, write_table
from tests.support import assert_matches_sql, assert_rows_equal, get_query_plan

SINGLE_FILE_TRIGGER_OPTIONS = {"maxFilesPerTrigger": "1"}


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Land two files, fail before the second batch is committed, then land a third and restart."""
    original_start = batches.start

    def start_with_failure(warehouse, name, rows, write_batch, trigger):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("made-up stop")

        return original_start(warehouse, name, rows, write_then_fail, trigger)

    def run(land_file, start_query):
        land_file(0)
        land_file(1)
        with monkeypatch.context() as patch:
            patch.setattr(batches, "start", start_with_failure)
            with pytest.raises(StreamingQueryException, match="made-up stop"):
                start_query().awaitTermination()
        land_file(2)
        start_query().awaitTermination()

    return run


@pytest.fixture
def replay(spark, tmp_path, run_with_a_stop):
    """Stream edge-case order lines, or their change records, into a job across three files."""

    def run(job, delivered=False):
        rows = generate_edge_case_rows(SALES, delivered=delivered)
        schema = SALES.changes_schema if delivered else SALES.schema
        run_with_a_stop(
            lambda index: write_table(
                tmp_path / f"{index}.parquet", schema, rows[index::3]
            ),
            lambda: job(
                batches.read_parquet_stream(
                    spark, tmp_path, schema, SINGLE_FILE_TRIGGER_OPTIONS
                )
            ),
        )

    return run


def test_append_to_fact(spark, warehouse, odd_folder, replay):
    star = get_star_schema(spark, odd_folder)
    replay(lambda sales_df: ingest.append_to_fact(warehouse, sales_df, star))
    fact_df = warehouse.table(GOLD, FACT_TABLE).read().drop(batches.BATCH_COLUMN)
    assert_matches_sql(fact_df, odd_folder, build_sql_spec("fact_sales"))


def test_monthly_sales(spark, warehouse, odd_folder, replay):
    star = get_star_schema(spark, odd_folder)
    replay(lambda sales_df: summaries.track_monthly_sales(warehouse, sales_df, star))
    summary_df = summaries.read_summary(warehouse, summaries.MONTHLY_SALES)
    assert_matches_sql(summary_df, odd_folder, build_sql_spec("stream_monthly_sales"))


def test_customer_segments(spark, warehouse, odd_folder, replay):
    replay(lambda sales_df: summaries.track_customer_segments(warehouse, sales_df))
    summary_df = summaries.read_summary(warehouse, summaries.CUSTOMER_SEGMENTS)
    assert_matches_sql(
        summary_df, odd_folder, build_sql_spec("stream_customer_segments")
    )
    assert all(spark.conf.get(name, None) is None for name in batches.STATE_DEFAULTS)


def test_latest_orders(warehouse, odd_folder, replay):
    replay(
        lambda changes_df: summaries.track_latest_orders(warehouse, changes_df),
        delivered=True,
    )
    summary_df = summaries.read_summary(warehouse, summaries.LATEST_ORDERS)
    assert_matches_sql(summary_df, odd_folder, build_sql_spec("stream_latest_orders"))


def test_quality_monitor(warehouse, odd_folder, replay):
    replay(
        lambda changes_df: summaries.monitor_feed_quality(warehouse, changes_df),
        delivered=True,
    )
    summary_df = summaries.read_summary(warehouse, summaries.FEED_QUALITY)
    assert_matches_sql(summary_df, odd_folder, build_sql_spec("stream_quality_monitor"))


def test_duplicate_detection_reads_only_matching_date_partitions(spark, tmp_path):
    state_path = str(tmp_path)
    key_columns = ["id", "sent_at"]
    early_ts = DELIVERY_TIMESTAMPS[0]
    late_ts = DELIVERY_TIMESTAMPS[-1]

    def mark_batch(batch_id, *records):
        batch_df = from_records(spark, records, "id int, sent_at timestamp_ntz")
        return batches.mark_first_seen(
            state_path, batch_df, key_columns, "sent_at", batch_id
        )

    assert_rows_equal(
        mark_batch(0, (None, early_ts), (1, late_ts)),
        [(None, early_ts, True), (1, late_ts, True)],
    )
    assert mark_batch(1).isEmpty()
    marked_df = mark_batch(2, (None, early_ts), (1, early_ts))
    assert_rows_equal(marked_df, [(None, early_ts, False), (1, early_ts, True)])
    assert re.search(
        r"PartitionFilters: .*dwh_day.*2026-01-01", get_query_plan(marked_df)
    )
    assert all("dwh_day=2026-01-01" in path for path in marked_df.inputFiles())


def test_file_ingest(warehouse, tmp_path, run_with_a_stop):
    file_names = "a.csv", ".c.csv", "_late/d.csv"

    def land_file(index):
        # The last line is intentionally malformed.
        csv_text = f"cid,cntry\nK{index}, DE\n\nK9,\nbad {index}\n"
        (tmp_path / to_landing_path(file_names[index])).write_text(csv_text)

    run_with_a_stop(
        land_file,
        lambda: ingest.ingest_files(
            warehouse, tmp_path, LOCATIONS, source_options=SINGLE_FILE_TRIGGER_OPTIONS
        ),
    )
    expected_rows = [(f"K{index}", " DE") for index in range(3)] + [("K9", None)] * 3
    assert_rows_equal(read_bronze(warehouse)(LOCATIONS), expected_rows)
    assert_rows_equal(
        warehouse.table(QUARANTINE, LOCATIONS.name).read().drop(batches.BATCH_COLUMN),
        [(file_names[index], f"bad {index}", "field_count") for index in range(3)],
    )


def test_file_ingest_without_files_creates_empty_table(warehouse, tmp_path):
    ingest.ingest_files(warehouse, tmp_path, SALES).awaitTermination()
    assert read_bronze(warehouse)(SALES).isEmpty()


def test_file_ingest_rejects_directory_with_hidden_file(warehouse, tmp_path):
    (tmp_path / "_b.csv").write_text("cid,cntry\nK1,DE\n")
    with pytest.raises(UnreadableFilesError, match="_b.csv"):
        ingest.ingest_files(warehouse, tmp_path, LOCATIONS)


def test_summary_starts_empty_and_batch_rewrites_only_affected_partitions(
    spark, warehouse, tmp_path
):
    def refresh_summary():
        sales_df = batches.read_parquet_stream(spark, tmp_path, SALES.schema)
        summaries.track_customer_segments(warehouse, sales_df).awaitTermination()
        return summaries.read_summary(warehouse, summaries.CUSTOMER_SEGMENTS)

    assert refresh_summary().isEmpty()
    order_lines = [
        ("O1", "P1", customer_id, 20250101, 0, 0, 5, 1, 5) for customer_id in range(100)
    ]
    write_table(tmp_path / "many.parquet", SALES.schema, order_lines)
    initial_files = set(refresh_summary().inputFiles())
    write_table(tmp_path / "one.parquet", SALES.schema, order_lines[:1])
    assert (
        len(initial_files - set(refresh_summary().inputFiles()))
        == 1
        < len(initial_files)
    )


def test_append_batch_rejects_table_written_by_full_load(spark, warehouse):
    table = warehouse.table(BRONZE, "things")
    table.replace(spark.range(3))
    with pytest.raises(ValueError, match="full load"):
        batches.append_batch(table, spark.range(1), 0)
