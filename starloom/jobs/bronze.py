"""Load the six source feeds into typed bronze tables and quarantine malformed lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.jobs.audit import Loaded, Run, StepRecord
from starloom.operators.checks import labelled_union
from starloom.operators.profiling import profile_ranges
from starloom.operators.snapshots import snapshot
from starloom.sources.csv_files import REJECTS_SCHEMA, FeedFiles, parse_lines
from starloom.sources.feeds import FEEDS, Feed, Layer, parquet_path
from starloom.sources.records import from_records
from starloom.sources.warehouse import BRONZE, QUARANTINE, Warehouse


class LoadInvalid(RuntimeError):
    """A load exceeded the reject limit, or failed schema validation or row count reconciliation."""


def load_bronze(
    warehouse: Warehouse,
    source_folder: str,
    tables: Sequence[Feed] = FEEDS,
    max_rejects: int | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Overwrite the bronze and quarantine tables from the CSV files in ``source_folder``.

    No data is loaded unless all feeds exist and are readable. A feed with over ``max_rejects``
    malformed lines fails: its rejects are quarantined, but its bronze table is left unchanged.
    Returns one row per table with the counts of data lines read, rows written and lines rejected.
    """

    def load_feed(files: FeedFiles) -> Loaded:
        name = files.feed.name
        parsed = parse_lines(files.lines(warehouse.spark.read), files)
        rejected_count = warehouse.table(QUARANTINE, name).replace(parsed.rejects)
        if max_rejects is not None and rejected_count > max_rejects:
            raise LoadInvalid(
                f"{rejected_count} lines were rejected, and {max_rejects} are allowed."
            )
        row_count = warehouse.table(BRONZE, name).replace(parsed.rows)
        return Loaded(
            row_count, source_rows=parsed.data_lines, rejected_count=rejected_count
        )

    with (run or Run(warehouse)).layer(BRONZE) as run_steps:
        feed_files = [
            FeedFiles.locate(warehouse.spark, source_folder, feed) for feed in tables
        ]
        records = run_steps(
            {files.feed.name: partial(load_feed, files) for files in feed_files}
        )
    return _build_load_summary(warehouse, records)


def copy_to_bronze(
    warehouse: Warehouse, raw_layer: Layer, run: Run | None = None
) -> DataFrame:
    """Overwrite the six bronze tables from feeds that are already typed, such as Parquet extracts.

    Typed feeds produce no rejects, so the quarantine tables are truncated. Returns the same
    summary as :func:`load_bronze`.
    """

    def load_feed(feed: Feed) -> Loaded:
        empty_rejects_df = from_records(warehouse.spark, [], REJECTS_SCHEMA)
        warehouse.table(QUARANTINE, feed.name).replace(empty_rejects_df)
        typed_df = raw_layer(feed).select(
            *(F.col(name).cast(dtype) for name, dtype in feed.columns)
        )
        row_count = warehouse.table(BRONZE, feed.name).replace(typed_df)
        return Loaded(row_count, source_rows=row_count, rejected_count=0)

    with (run or Run(warehouse)).layer(BRONZE) as run_steps:
        records = run_steps({feed.name: partial(load_feed, feed) for feed in FEEDS})
    return _build_load_summary(warehouse, records)


def link_bronze(warehouse: Warehouse, parquet_folder: str) -> None:
    """Register Parquet extracts as external bronze tables without copying the data."""
    for feed in FEEDS:
        location = warehouse.files.qualify(parquet_path(parquet_folder, feed.name))
        warehouse.table(BRONZE, feed.name).define(feed.schema, location=location)


def read_bronze(warehouse: Warehouse) -> Layer:
    """Return a function that reads the bronze table for a feed."""
    return (
        lambda feed: warehouse.table(BRONZE, feed.name)
        .read()
        .select(*feed.column_names)
    )


def read_rejects(warehouse: Warehouse) -> DataFrame:
    """Read the lines rejected by the latest load, with their feed, file name and reason."""
    rejects_by_feed = {
        feed.name: warehouse.table(QUARANTINE, feed.name)
        .read()
        .select("file_name", "line_text", "reason")
        for feed in FEEDS
    }
    return labelled_union(rejects_by_feed, "feed")


def summarise_rejects(warehouse: Warehouse) -> DataFrame:
    """Count the rejected lines per feed, file and reason, to report back to the source systems."""
    grouped_rejects = read_rejects(warehouse).groupBy("feed", "file_name", "reason")
    return grouped_rejects.agg(F.count("*").alias("rejected_count"))


def validate_bronze(warehouse: Warehouse, load_summary_df: DataFrame) -> DataFrame:
    """Validate the bronze tables against a load summary and return a profile of every column.

    Raises :class:`LoadInvalid` if a table doesn't match its declared schema, or if its
    stored rows and quarantined lines don't add up to the data lines read. The profile includes
    each column's min, max and total length to help spot misaligned fields.
    """
    tables = {feed.name: warehouse.table(BRONZE, feed.name).read() for feed in FEEDS}
    errors = [
        f"{feed.name} has the columns {tables[feed.name].dtypes}"
        for feed in FEEDS
        if tables[feed.name].dtypes != feed.columns
    ]
    profiles = {
        name: profile_ranges(df).drop("data_type") for name, df in tables.items()
    }
    profile_df = snapshot(labelled_union(profiles, "table_name"))

    row_counts = dict(profile_df.select("table_name", "row_count").collect())
    rejected_counts = dict(read_rejects(warehouse).groupBy("feed").count().collect())
    for name, data_lines in load_summary_df.select(
        "table_name", "data_lines"
    ).collect():
        total_count = row_counts[name] + rejected_counts.get(name, 0)
        if total_count != data_lines:
            errors.append(
                f"{name} accounts for {total_count} of {data_lines} data lines"
            )
    if errors:
        raise LoadInvalid("; ".join(errors))
    return profile_df


def _build_load_summary(
    warehouse: Warehouse, records: Sequence[StepRecord]
) -> DataFrame:
    return from_records(
        warehouse.spark,
        [(r.table_name, r.source_rows, r.row_count, r.rejected_count) for r in records],
        "table_name string, data_lines bigint, row_count bigint, rejected_count bigint",
    )
