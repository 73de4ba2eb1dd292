"""Run the data quality checks individually or as a suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.layouts import StoredSilver
from starloom.jobs.quality import run_quality_suite
from starloom.jobs.silver import load_silver
from starloom.plans import quality, reconciliation
from starloom.queries.extracts import (
    as_of,
    get_check_context,
    get_silver_layer,
    get_star_schema,
)
from starloom.sources import feeds
from starloom.sources.warehouse import Warehouse


def quality_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver layer, run all 23 checks and summarise the results."""
    warehouse = Warehouse.scratch(spark)
    raw_layer = feeds.read_raw_layer(spark, folder)
    as_of_date = as_of(spark)
    load_silver(warehouse, raw_layer, as_of_date)
    return run_quality_suite(
        warehouse, quality.Layers(raw_layer, StoredSilver(warehouse), as_of_date)
    )


def dq_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate or null customer and product IDs."""
    return quality.primary_key(get_check_context(spark, folder))


def dq_untrimmed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Find text values with leading or trailing spaces."""
    return quality.untrimmed_text(get_check_context(spark, folder))


def dq_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct values of coded columns before and after cleansing."""
    return quality.value_domains(get_check_context(spark, folder))


def dq_invalid_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Find product versions with a null or negative cost."""
    return quality.invalid_cost(get_check_context(spark, folder))


def dq_inverted_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Find product versions whose end date precedes their start date."""
    return quality.inverted_validity(get_check_context(spark, folder))


def dq_orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines that reference unknown customers or products."""
    return quality.orphan_sales(get_check_context(spark, folder))


def dq_invalid_sales_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines with an invalid due date or out-of-order dates."""
    return quality.invalid_sales_dates(get_check_context(spark, folder))


def dq_sales_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """List inconsistent amounts, quantities and prices alongside their repaired values."""
    return quality.sales_consistency(get_check_context(spark, folder))


def dq_unmatched_erp_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find ERP demographic rows with no matching CRM customer."""
    return quality.unmatched_erp_customers(get_check_context(spark, folder))


def dq_birthdate_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find birth dates that are implausibly old or in the future."""
    return quality.birthdate_range(get_check_context(spark, folder))


def dq_country_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the country names that cleansing would produce."""
    return quality.country_preview(get_check_context(spark, folder))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly line counts and revenue from raw feed to fact, itemising differences."""
    raw_sales_df = feeds.read_feed(spark, folder, feeds.SALES)
    return reconciliation.layer_reconciliation(
        raw_sales_df, get_star_schema(spark, folder)
    )


def dimension_fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate natural keys in the dimensions and the sales affected by join fan-out."""
    sales_df = get_silver_layer(spark, folder)(feeds.SALES)
    return reconciliation.dimension_fanout(sales_df, get_star_schema(spark, folder))
