"""The command line: one command per job, and one to query the warehouse in SQL."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.jobs import bronze, customer_keys, gold, merges, results, silver
from starloom.jobs.audit import LoadFailed, read_audit
from starloom.jobs.insights import INSIGHTS, run_insights
from starloom.jobs.layouts import StoredSilver
from starloom.jobs.quality import run_quality_suite
from starloom.jobs.refresh import refresh_warehouse
from starloom.plans.gold import Matching
from starloom.plans.quality import Layers
from starloom.plans.star import DerivedStar
from starloom.session import build_session
from starloom.sources import feeds
from starloom.sources.records import from_records
from starloom.sources.tables import TableUnavailable
from starloom.sources.warehouse import Warehouse
from starloom.streaming import batches, summaries
from starloom.streaming.ingest import append_to_fact, ingest_files

FEEDS = {feed.name: feed for feed in feeds.FEEDS}
MERGED_FEEDS = {
    "customers": feeds.CUSTOMERS,
    "products": feeds.PRODUCTS,
    "orders": feeds.SALES,
    "demographics": feeds.DEMOGRAPHICS,
    "locations": feeds.LOCATIONS,
}

# Each table that a stream can keep current, with the schema of the files that it follows.
STREAMED_TABLES = {
    "fact_sales": feeds.SALES.schema,
    summaries.MONTHLY_SALES: feeds.SALES.schema,
    summaries.CUSTOMER_SEGMENTS: feeds.SALES.schema,
    summaries.LATEST_ORDERS: feeds.SALES.changes_schema,
    summaries.FEED_QUALITY: feeds.SALES.changes_schema,
}


def refresh(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Rebuild all layers from a folder of CSV files, or finish a refresh that failed."""
    run_id = refresh_warehouse(
        warehouse, arguments.source, arguments.as_of, arguments.max_rejects
    )
    return _get_run_audit(warehouse, run_id)


def load_bronze(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Replace the raw layer by a folder of CSV files, and verify the load."""
    summary = bronze.load_bronze(
        warehouse, arguments.source, max_rejects=arguments.max_rejects
    )
    return bronze.validate_bronze(warehouse, summary)


def copy_bronze(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Replace the raw layer by a folder of Parquet extracts."""
    return bronze.copy_to_bronze(
        warehouse, feeds.read_raw_layer(warehouse.spark, arguments.extracts)
    )


def load_silver(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Cleanse the raw layer into the silver layer."""
    raw = bronze.read_bronze(warehouse)
    silver.load_silver(warehouse, raw, arguments.as_of)
    return silver.summarise_silver(warehouse, raw)


def check(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Run the quality checks on the raw and silver layers."""
    raw = bronze.read_bronze(warehouse)
    cleansed = StoredSilver(warehouse)
    return run_quality_suite(warehouse, Layers(raw, cleansed, arguments.as_of))


def publish(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Publish the star schema and both reports from the silver layer, and have them follow it."""
    if arguments.stable_keys:
        gold.publish_stable_gold(warehouse, arguments.as_of)
    else:
        matching = Matching.LENIENT if arguments.lenient_keys else Matching.EXACT
        gold.publish_gold(
            warehouse, StoredSilver(warehouse), arguments.as_of, matching=matching
        )
    return gold.summarise_gold(warehouse)


def explore(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Store the exploration results of the published star."""
    return results.run_exploration(warehouse, arguments.as_of)


def analyse(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Store the trend, share and segment analyses of the published star."""
    return results.run_analysis(warehouse)


def insights(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Store deeper analyses, reconciliations and the output of models."""
    return run_insights(warehouse, arguments.as_of, arguments.only)


def merge(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Apply Parquet files of changes to a silver table."""
    feed = MERGED_FEEDS[arguments.feed]
    changes = warehouse.spark.read.schema(feed.changes_schema).parquet(
        arguments.changes
    )
    run_id = merges.merge_changes(
        warehouse, {feed: changes}, arguments.delivery, arguments.as_of
    )
    return _get_run_audit(warehouse, run_id)


def restate(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Show how Parquet files of changed orders would restate monthly sales. Merges nothing."""
    changes = warehouse.spark.read.schema(feeds.SALES.changes_schema).parquet(
        arguments.changes
    )
    return merges.restate_sales(warehouse, changes).orderBy("order_month")


def assign_keys(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Give lasting keys to the new customers of the raw layer, or of a delivery of changes."""
    if arguments.changes is None:
        records = bronze.read_bronze(warehouse)(feeds.CUSTOMERS)
    else:
        reader = warehouse.spark.read.schema(feeds.CUSTOMERS.changes_schema)
        records = reader.parquet(arguments.changes)
    customer_keys.assign_customer_keys(warehouse, records)
    return customer_keys.read_customer_keys(warehouse).selectExpr(
        "count(*) AS keys_in_use"
    )


def ingest(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Append the CSV files that land in a folder to a raw table."""
    feed = FEEDS[arguments.feed]
    return _run_stream(
        warehouse, partial(ingest_files, warehouse, arguments.folder, feed), arguments
    )


def stream(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Keep a table current from the Parquet order lines that land in a folder."""
    star = DerivedStar(warehouse.spark, StoredSilver(warehouse))
    job = {
        "fact_sales": partial(append_to_fact, star=star),
        summaries.MONTHLY_SALES: partial(summaries.track_monthly_sales, star=star),
        summaries.CUSTOMER_SEGMENTS: summaries.track_customer_segments,
        summaries.LATEST_ORDERS: summaries.track_latest_orders,
        summaries.FEED_QUALITY: summaries.monitor_feed_quality,
    }[arguments.table]
    schema = STREAMED_TABLES[arguments.table]
    lines = batches.read_parquet_stream(warehouse.spark, arguments.folder, schema)
    return _run_stream(warehouse, partial(job, warehouse, lines), arguments)


def sql(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Run a Spark SQL statement on the warehouse's tables."""
    gold.sync_gold_with_silver(warehouse)
    warehouse.register_stored_tables()
    return warehouse.spark.sql(arguments.statement)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), arguments.warehouse, arguments.prefix)
    try:
        arguments.run(warehouse, arguments).show(arguments.rows, truncate=False)
    except (LoadFailed, bronze.LoadInvalid, TableUnavailable, OSError) as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 1
    return 0


def _get_run_audit(warehouse: Warehouse, run_id: str) -> DataFrame:
    records = (
        read_audit(warehouse).where(F.col("run_id") == run_id).orderBy("started_at")
    )
    seconds = F.round("seconds", 1).alias("seconds")
    return records.select(
        "layer", "table_name", "status", "row_count", "rejected_count", seconds
    )


def _run_stream(
    warehouse: Warehouse, start: Callable[..., StreamingQuery], arguments: Namespace
) -> DataFrame:
    """Run a stream until it has caught up, or for good at an interval. Lists its last batches."""
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else batches.AVAILABLE_NOW_TRIGGER
    )
    query = start(trigger=trigger)
    query.awaitTermination()
    done = [
        (p.batchId, p.batchDuration / 1000)
        for p in query.recentProgress
        if p.numInputRows
    ]
    return from_records(warehouse.spark, done, "batch bigint, seconds double")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse", required=True, help="the folder that holds the warehouse"
    )
    common.add_argument(
        "--prefix", default="", help="put before each layer's name in SQL"
    )
    common.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day taken for today",
    )
    common.add_argument("--rows", type=int, default=100, help="how many rows to print")

    parser = argparse.ArgumentParser(
        prog="starloom", description="A sales warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Warehouse, Namespace], DataFrame],
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, parents=[common], help=run.__doc__)
        added.set_defaults(run=run)
        return added

    for loading in map(command, (refresh, load_bronze)):
        loading.add_argument("source", help="the folder of delivered CSV files")
        loading.add_argument(
            "--max-rejects", type=int, help="fail a feed with more bad lines"
        )
    command(copy_bronze).add_argument(
        "extracts", help="the folder with <table>.parquet per feed"
    )
    for job in (load_silver, check, explore, analyse):
        command(job)
    keys = command(publish).add_mutually_exclusive_group()
    keys.add_argument(
        "--stable-keys",
        action="store_true",
        help="keep keys, and update only what changes affect",
    )
    keys.add_argument(
        "--lenient-keys",
        action="store_true",
        help="match regardless of case and trailing spaces",
    )
    command(insights).add_argument(
        "--only",
        nargs="+",
        choices=INSIGHTS,
        default=INSIGHTS,
        metavar="NAME",
        help="%(choices)s",
    )

    merging = command(merge)
    merging.add_argument("feed", choices=MERGED_FEEDS)
    merging.add_argument(
        "changes", help="Parquet with the raw feed's columns and delivered_at"
    )
    merging.add_argument(
        "--delivery", required=True, help="a name unique to this batch of changes"
    )
    command(restate).add_argument(
        "changes", help="Parquet order lines with delivered_at"
    )
    command(assign_keys).add_argument(
        "changes", nargs="?", help="Parquet customer changes"
    )

    ingesting = command(ingest)
    streaming = command(stream)
    ingesting.add_argument("feed", choices=FEEDS)
    streaming.add_argument("table", choices=STREAMED_TABLES)
    for following in (ingesting, streaming):
        following.add_argument("folder", help="the folder in which complete files land")
        following.add_argument(
            "--every", help='keep running, at an interval such as "1 minute"'
        )

    command(sql).add_argument("statement")
    return parser
