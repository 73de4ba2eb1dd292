"""Schemas and partitioning of the silver tables.

Each table has the cleansed columns, followed by metadata columns prefixed with ``dwh_``. All tables
have a load timestamp. The five tables that receive incremental changes are also partitioned, and
carry the lineage columns that later merges need.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom.operators.cleansing import LOAD_TIMESTAMP_COLUMN, add_load_timestamp
from starloom.plans.silver import SOURCE_KEY
from starloom.sources import feeds
from starloom.sources.feeds import FEEDS, Feed
from starloom.sources.partitioning import (
    HashPartitioning,
    PeriodPartitioning,
    Partitioning,
)
from starloom.sources.tables import Table
from starloom.sources.warehouse import SILVER, Warehouse

DELIVERY_COLUMN = "dwh_delivery"
"""Name of the incremental delivery that the row came from. Null after a full load."""

DELIVERED_AT_COLUMN = "dwh_delivered_at"
"""Time at which the source sent the change record. Null after a full load."""

MESSAGE_LINEAGE_SCHEMA = (
    f"{DELIVERED_AT_COLUMN} timestamp_ntz, {DELIVERY_COLUMN} string"
)


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of a silver table.

    Attributes:
        schema: The cleansed columns, as Spark DDL.
        lineage: Lineage columns used by merges, as Spark DDL. Filled with nulls if not in the input.
        partitioning: The partitioning scheme, if the table receives incremental changes.
    """

    schema: str
    lineage: str | None = None
    partitioning: Partitioning | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the cleansed columns."""
        return [column_ddl.split()[0] for column_ddl in self.schema.split(",")]

    def arrange(self, df: DataFrame, loaded_at: datetime) -> DataFrame:
        """Add the load timestamp and conform to the table schema, failing if it is incompatible."""
        ddl_parts = filter(
            None, [self.schema, f"{LOAD_TIMESTAMP_COLUMN} timestamp_ntz", self.lineage]
        )
        return add_load_timestamp(df, loaded_at).to(
            StructType.fromDDL(", ".join(ddl_parts))
        )


LAYOUTS = {
    feeds.CUSTOMERS: TableLayout(
        feeds.CUSTOMERS.schema, f"{DELIVERY_COLUMN} string", HashPartitioning("cst_id")
    ),
    feeds.PRODUCTS: TableLayout(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost bigint, "
        "prd_line string, prd_start_dt date, prd_end_dt date",
        f"{SOURCE_KEY} string, {DELIVERY_COLUMN} string",
        HashPartitioning(SOURCE_KEY),
    ),
    feeds.SALES: TableLayout(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales bigint, sls_quantity bigint, "
        "sls_price bigint",
        MESSAGE_LINEAGE_SCHEMA,
        PeriodPartitioning("sls_order_dt", counts_first=True),
    ),
    feeds.DEMOGRAPHICS: TableLayout(
        feeds.DEMOGRAPHICS.schema, MESSAGE_LINEAGE_SCHEMA, HashPartitioning("cid")
    ),
    feeds.LOCATIONS: TableLayout(
        feeds.LOCATIONS.schema, MESSAGE_LINEAGE_SCHEMA, HashPartitioning("cid")
    ),
    feeds.CATEGORIES: TableLayout(feeds.CATEGORIES.schema),
}


@dataclass(frozen=True)
class StoredSilver:
    """Accessor for a warehouse's stored silver tables."""

    warehouse: Warehouse

    def __call__(self, feed: Feed) -> DataFrame:
        """Read a feed's silver table without the metadata columns."""
        return self.table(feed).read().select(*LAYOUTS[feed].columns)

    def table(self, feed: Feed) -> Table:
        """Return the silver table for a feed."""
        return self.warehouse.table(SILVER, feed.name)

    def state(self) -> dict[str, list[str]]:
        """Map each table to the run ID of its full load, followed by the deliveries merged since."""
        notes_by_table = {feed.name: self.table(feed).notes() for feed in FEEDS}
        return {
            name: [notes.get("run_id"), *notes.get("deliveries", {})]
            for name, notes in notes_by_table.items()
        }
