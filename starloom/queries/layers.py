"""Load and publish the warehouse layers, and return the stored results."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import audit, gold, inventory, results
from starloom.jobs.bronze import copy_to_bronze, link_bronze, read_bronze
from starloom.jobs.layouts import StoredSilver
from starloom.jobs.silver import load_silver, summarise_silver
from starloom.plans.gold import (
    DIM_CUSTOMER,
    FACT_TABLE,
    FACT_COLUMNS,
    DIM_PRODUCT,
    Matching,
)
from starloom.plans.reports import CUSTOMER_REPORT, PRODUCT_REPORT
from starloom.queries.extracts import as_of, get_silver_layer
from starloom.session import new_scratch_prefix
from starloom.sources import feeds
from starloom.sources.feeds import Feed, read_raw_layer
from starloom.sources.warehouse import GOLD, Warehouse


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the six bronze tables with the extracts and return their row counts."""
    load_summary_df = copy_to_bronze(
        Warehouse.scratch(spark), read_raw_layer(spark, folder)
    )
    return load_summary_df.select("table_name", "row_count")


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the cleansed customers, deduplicated to the latest record per ID."""
    return _build_silver_table(spark, folder, feeds.CUSTOMERS)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the cleansed product versions with their derived end dates."""
    return _build_silver_table(spark, folder, feeds.PRODUCTS)


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the cleansed order lines with parsed dates and repaired amounts."""
    return _build_silver_table(spark, folder, feeds.SALES)


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the cleansed ERP birth dates and genders."""
    return _build_silver_table(spark, folder, feeds.DEMOGRAPHICS)


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the cleansed ERP countries."""
    return _build_silver_table(spark, folder, feeds.LOCATIONS)


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the ERP category list, which needs no cleansing."""
    return _build_silver_table(spark, folder, feeds.CATEGORIES)


def silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six silver tables and count the input, output, incomplete and timestamped rows."""
    warehouse = Warehouse.scratch(spark)
    raw_layer = read_raw_layer(spark, folder)
    load_silver(warehouse, raw_layer, as_of(spark))
    return summarise_silver(warehouse, raw_layer)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver layer and return its audit log: row count, duration and status per table."""
    warehouse = Warehouse.scratch(spark)
    load_silver(warehouse, read_raw_layer(spark, folder), as_of(spark))
    audit_df = audit.read_audit(warehouse)
    return audit_df.select(
        "layer", "table_name", "row_count", "seconds", "status", "error"
    )


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the customer dimension, which integrates CRM and ERP data."""
    return _build_gold_relation(spark, folder, DIM_CUSTOMER.name)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the dimension of current products with their categories."""
    return _build_gold_relation(spark, folder, DIM_PRODUCT.name)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the sales fact table with the surrogate keys of both dimensions."""
    return _build_gold_relation(spark, folder, FACT_TABLE)


def report_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return each buyer's totals, age group, recency, segment and spending."""
    return _build_gold_relation(spark, folder, CUSTOMER_REPORT)


def report_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return each sold product's totals, recency, tier and revenue ratios."""
    return _build_gold_relation(spark, folder, PRODUCT_REPORT)


def gold_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver, publish all five gold relations from it and return their control totals."""
    return gold.summarise_gold(_build_warehouse(spark, folder)).drop("key_sum")


def gold_collated_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Publish gold, ignoring case and trailing spaces in join keys, and return the fact rows."""
    star = gold.read_published_star(_build_warehouse(spark, folder, Matching.LENIENT))
    return star.sales(
        *FACT_COLUMNS, "product_number", "category", "country", "birthdate"
    )


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five gold relations as views over the extracts and return control totals."""
    prefix = new_scratch_prefix()
    gold.publish_views(spark, get_silver_layer(spark, folder), as_of(spark), prefix)
    return gold.compute_control_totals(spark, prefix).drop("key_sum")


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Build all three layers and list their relations with row counts."""
    return inventory.table_inventory(_build_warehouse(spark, folder))


def exploration_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build all three layers, write the 20 exploration results and return their row counts."""
    return results.run_exploration(_build_warehouse(spark, folder), as_of(spark))


def analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema, write seven analyses and return row counts and control totals."""
    return results.run_analysis(_publish_relations(spark, folder, gold.STAR_RELATIONS))


def _build_silver_table(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_silver(warehouse, read_raw_layer(spark, folder), as_of(spark), tables=[feed])
    return StoredSilver(warehouse)(feed)


def _publish_relations(
    spark: SparkSession, folder: str, relations: Collection[str]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    gold.publish_gold(
        warehouse, get_silver_layer(spark, folder), as_of(spark), relations
    )
    return warehouse


def _build_gold_relation(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _publish_relations(spark, folder, [name]).table(GOLD, name).read()


def _build_warehouse(
    spark: SparkSession, folder: str, matching: Matching = Matching.EXACT
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    as_of_date = as_of(spark)
    link_bronze(warehouse, folder)
    load_silver(warehouse, read_bronze(warehouse), as_of_date)
    gold.publish_gold(warehouse, StoredSilver(warehouse), as_of_date, matching=matching)
    return warehouse
