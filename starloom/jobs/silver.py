"""Load the silver layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starloom.jobs.audit import Loaded, Run, StepRecord
from starloom.jobs.gold import sync_gold_with_silver
from starloom.jobs.layouts import LAYOUTS
from starloom.operators.checks import labelled_union
from starloom.operators.cleansing import LOAD_TIMESTAMP_COLUMN
from starloom.plans import silver
from starloom.sources.feeds import FEEDS, Feed, Layer
from starloom.sources.warehouse import SILVER, Warehouse


def load_silver(
    warehouse: Warehouse,
    bronze: Layer,
    as_of: date,
    tables: Sequence[Feed] = FEEDS,
    run: Run | None = None,
) -> list[StepRecord]:
    """Cleanse the bronze data and overwrite the given silver tables (default: all).

    Any published gold layer is then synced, unless the load is part of a larger ``run``.
    """
    is_standalone, run = run is None, run or Run(warehouse)
    silver_view = silver.build_silver_view(bronze, as_of, with_source_key=True)

    def load_table(feed: Feed) -> Loaded:
        layout = LAYOUTS[feed]
        table = warehouse.table(SILVER, feed.name)
        notes = {"run_id": run.id}
        df = layout.arrange(silver_view(feed), run.started_at)
        if layout.partitioning is None:
            return Loaded(table.replace(df, notes=notes))
        return Loaded(layout.partitioning.replace(table, df, notes))

    with run.layer(SILVER) as run_steps:
        step_records = run_steps(
            {feed.name: partial(load_table, feed) for feed in tables}
        )
    if is_standalone:
        sync_gold_with_silver(warehouse, as_of)
    return step_records


def summarise_silver(warehouse: Warehouse, bronze: Layer) -> DataFrame:
    """Count each table's source rows and silver rows (total, with nulls, with a load timestamp).

    The null check covers the cleansed columns and the load timestamp.
    """

    def count_rows(feed: Feed) -> DataFrame:
        has_null = " OR ".join(
            f"{name} IS NULL"
            for name in [*LAYOUTS[feed].columns, LOAD_TIMESTAMP_COLUMN]
        )
        silver_df = warehouse.table(SILVER, feed.name).read()
        flags_df = silver_df.selectExpr(
            "true AS stored", f"{has_null} AS has_null", LOAD_TIMESTAMP_COLUMN
        )
        combined_df = flags_df.unionByName(
            bronze(feed).selectExpr("false AS stored"), allowMissingColumns=True
        )
        return combined_df.selectExpr(
            "count_if(NOT stored) AS source_rows",
            "count_if(stored) AS row_count",
            "count_if(has_null) AS rows_with_null",
            f"count({LOAD_TIMESTAMP_COLUMN}) AS stamped_rows",
        )

    return labelled_union({feed.name: count_rows(feed) for feed in FEEDS}, "table_name")
