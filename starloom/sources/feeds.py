"""Definitions and Parquet readers for the six CRM and ERP feeds.

The source systems enforce no constraints: any column may be null, any row may be duplicated and
any foreign key may be orphaned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DELIVERED_AT = "delivered_at"


@dataclass(frozen=True)
class Feed:
    """The definition of a source table.

    Attributes:
        name: The table's name in the bronze and silver layers.
        schema: Its columns in file order, as Spark DDL.
        file_pattern: The glob pattern for its CSV files, relative to the delivery directory.
        changes: The name of its incremental change feed, if the source provides one.
    """

    name: str
    schema: str
    file_pattern: str
    changes: str | None = None

    @property
    def columns(self) -> list[tuple[str, str]]:
        """The name and type of each column, in the form of ``DataFrame.dtypes``."""
        return [(name, dtype) for name, dtype in map(str.split, self.schema.split(","))]

    @property
    def column_names(self) -> list[str]:
        """The names of the columns, in file order."""
        return [name for name, _ in self.columns]

    @property
    def changes_schema(self) -> str:
        """The schema of a change record: the feed's columns plus the delivery timestamp."""
        return f"{self.schema}, {DELIVERED_AT} timestamp_ntz"


# Table, column and file names match those of the source systems.
CUSTOMERS = Feed(
    name="crm_cust_info",
    schema="cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date",
    file_pattern="source_crm/cust_info*",
    changes="crm_cust_delta",
)
PRODUCTS = Feed(
    name="crm_prd_info",
    schema="prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt date, prd_end_dt date",
    file_pattern="source_crm/prd_info*",
    changes="crm_prd_delta",
)
SALES = Feed(
    name="crm_sales_details",
    schema="sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
    "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    file_pattern="source_crm/sales_details*",
    changes="crm_sales_delta",
)
DEMOGRAPHICS = Feed(
    name="erp_cust_az12",
    schema="cid string, bdate date, gen string",
    file_pattern="source_erp/CUST_AZ12*",
    changes="erp_cust_delta",
)
LOCATIONS = Feed(
    name="erp_loc_a101",
    schema="cid string, cntry string",
    file_pattern="source_erp/LOC_A101*",
    changes="erp_loc_delta",
)
CATEGORIES = Feed(
    name="erp_px_cat_g1v2",
    schema="id string, cat string, subcat string, maintenance string",
    file_pattern="source_erp/PX_CAT_G1V2*",
)

FEEDS = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)
INCREMENTAL_FEEDS = tuple(feed for feed in FEEDS if feed.changes)

Layer = Callable[[Feed], DataFrame]
"""Maps each feed to its DataFrame in one warehouse layer, whether stored or derived on the fly."""


def parquet_path(folder: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or dataset in a directory of extracts."""
    return f"{str(folder).rstrip('/')}/{table_name}.parquet"


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read one raw table from a directory of Parquet extracts."""
    return spark.read.schema(feed.schema).parquet(parquet_path(folder, feed.name))


def read_changes(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's incremental changes from a directory of Parquet extracts."""
    if feed.changes is None:
        raise ValueError(f"{feed.name} is only delivered in full.")
    return spark.read.schema(feed.changes_schema).parquet(
        parquet_path(folder, feed.changes)
    )


def read_raw_layer(spark: SparkSession, folder: str) -> Layer:
    """Return a raw layer backed by a directory of Parquet extracts."""
    return lambda feed: read_feed(spark, folder, feed)
