"""Streaming ingestion into the bronze layer and the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.plans import silver
from starloom.plans.gold import FACT_TABLE, FACT_COLUMNS, FACT_SCHEMA
from starloom.plans.star import DerivedStar
from starloom.sources.csv_files import REJECTS_SCHEMA, FeedFiles, parse_lines
from starloom.sources.feeds import Feed
from starloom.sources.warehouse import BRONZE, GOLD, QUARANTINE, Warehouse
from starloom.streaming import batches
from starloom.streaming.batches import AVAILABLE_NOW_TRIGGER, Trigger


def ingest_files(
    warehouse: Warehouse,
    landing_folder: str,
    feed: Feed,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Load each CSV file that arrives in ``landing_folder`` into ``bronze.<feed>`` exactly once.

    Lines are parsed as in the full load, and rejected ones go to ``quarantine.<feed>``. Files must
    be complete when they appear, so write them elsewhere and move them in. A file that Spark treats
    as hidden fails the stream at startup or on its next batch.
    """
    landing_path = warehouse.files.qualify(str(landing_folder))
    files = FeedFiles(feed, root=landing_path, pattern=landing_path)
    files.require_readable(warehouse.spark)
    bronze_table = warehouse.table(BRONZE, feed.name)
    quarantine_table = warehouse.table(QUARANTINE, feed.name)
    for table, schema in (
        (bronze_table, feed.schema),
        (quarantine_table, REJECTS_SCHEMA),
    ):
        if not table.exists():
            table.define(f"{schema}, {batches.BATCH_COLUMN} int", batches.BATCH_COLUMN)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        files.require_readable(warehouse.spark)
        parsed = parse_lines(batch_df, files)
        batches.append_batch(bronze_table, parsed.rows, batch_id)
        batches.append_batch(quarantine_table, parsed.rejects, batch_id)

    options = source_options or batches.DEFAULT_SOURCE_OPTIONS
    lines_df = files.lines(warehouse.spark.readStream.options(**options))
    return batches.start(
        warehouse, f"ingest_{feed.name}", lines_df, write_batch, trigger
    )


def append_to_fact(
    warehouse: Warehouse,
    raw_lines: DataFrame,
    star: DerivedStar,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Cleanse incoming order lines, look up their surrogate keys and append them to the fact table.

    The dimensions are prepared once, when the query starts. A restart must use the same
    dimensions, or the surrogate keys of earlier and later rows would be inconsistent.
    """
    to_fact_rows = star.matcher(*FACT_COLUMNS)
    fact_table = warehouse.table(GOLD, FACT_TABLE)
    lines_df = silver.sales(raw_lines)
    if not fact_table.exists():
        fact_table.define(
            f"{FACT_SCHEMA}, {batches.BATCH_COLUMN} int", batches.BATCH_COLUMN
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batches.append_batch(fact_table, to_fact_rows(batch_df), batch_id)

    return batches.start(warehouse, FACT_TABLE, lines_df, write_batch, trigger)
