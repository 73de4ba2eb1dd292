"""Run a streaming job over all available sales in a folder and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.gold import FACT_TABLE
from starloom.queries.extracts import get_star_schema
from starloom.sources.feeds import SALES, parquet_path
from starloom.sources.warehouse import GOLD, Warehouse
from starloom.streaming import ingest, summaries
from starloom.streaming.batches import BATCH_COLUMN, read_parquet_stream


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact table by appending order lines as they arrive."""
    warehouse = Warehouse.scratch(spark)
    sales_df = _read_sales_stream(spark, folder)
    ingest.append_to_fact(
        warehouse, sales_df, get_star_schema(spark, folder)
    ).awaitTermination()
    return warehouse.table(GOLD, FACT_TABLE).read().drop(BATCH_COLUMN)


def stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Update monthly sales per category as order lines arrive."""
    warehouse = Warehouse.scratch(spark)
    sales_df = _read_sales_stream(spark, folder)
    summaries.track_monthly_sales(
        warehouse, sales_df, get_star_schema(spark, folder)
    ).awaitTermination()
    return summaries.read_summary(warehouse, summaries.MONTHLY_SALES)


def stream_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Update each customer's spending, lifespan and segment as order lines arrive."""
    warehouse = Warehouse.scratch(spark)
    summaries.track_customer_segments(
        warehouse, _read_sales_stream(spark, folder)
    ).awaitTermination()
    return summaries.read_summary(warehouse, summaries.CUSTOMER_SEGMENTS)


def stream_latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each order's latest state from new, corrected and late-arriving messages."""
    warehouse = Warehouse.scratch(spark)
    summaries.track_latest_orders(
        warehouse, _read_sales_changes_stream(spark, folder)
    ).awaitTermination()
    return summaries.read_summary(warehouse, summaries.LATEST_ORDERS)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sales feed's invalid dates, inconsistent amounts and duplicates by delivery day."""
    warehouse = Warehouse.scratch(spark)
    summaries.monitor_feed_quality(
        warehouse, _read_sales_changes_stream(spark, folder)
    ).awaitTermination()
    return summaries.read_summary(warehouse, summaries.FEED_QUALITY)


def _read_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_stream(spark, parquet_path(folder, SALES.name), SALES.schema)


def _read_sales_changes_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_stream(
        spark, parquet_path(folder, SALES.changes), SALES.changes_schema
    )
