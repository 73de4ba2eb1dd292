"""Advanced customer, product and sales analytics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.results import store_result
from starloom.plans import customer_insights, product_insights, sales_insights
from starloom.queries.extracts import get_silver_layer, get_star_schema
from starloom.sources.feeds import CUSTOMERS, PRODUCTS, SALES, read_feed
from starloom.sources.warehouse import Warehouse


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and spend for each monthly cohort of first-time buyers."""
    return customer_insights.cohort_retention(get_star_schema(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value."""
    return customer_insights.rfm_scores(get_star_schema(spark, folder))


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer transitions among New, Regular and VIP between consecutive year ends."""
    return customer_insights.segment_migration(get_star_schema(spark, folder))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer ids by shared customer numbers to identify reopened accounts."""
    return customer_insights.identity_groups(read_feed(spark, folder, CUSTOMERS))


def margin_at_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly gross margin per product line, using the cost effective on each order date."""
    silver = get_silver_layer(spark, folder)
    return product_insights.margin_at_order_date(silver(SALES), silver(PRODUCTS))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank revenue-generating products and assign ABC classes by cumulative revenue share."""
    return product_insights.abc_classes(get_star_schema(spark, folder))


def basket_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of products ordered together, with support and lift, for cross-selling."""
    return product_insights.basket_pairs(read_feed(spark, folder, SALES))


def frequent_subcategory_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of subcategories ordered together, as candidates for bundles."""
    sales = read_feed(spark, folder, SALES)
    return product_insights.frequent_subcategory_sets(
        sales, get_star_schema(spark, folder)
    )


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the sales cube by year, country and category, including all subtotals."""
    build_cube = partial(sales_insights.sales_cube, get_star_schema(spark, folder))
    return store_result(Warehouse.scratch(spark), "sales_cube", build_cube)


def rolling_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales with trailing 30-day revenue and active customers."""
    return sales_insights.rolling_daily_sales(get_silver_layer(spark, folder)(SALES))


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily backlog of unshipped orders, lines and value, with the overdue portion."""
    return sales_insights.daily_order_backlog(get_silver_layer(spark, folder)(SALES))


def price_volume_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each category's yearly revenue change to price, volume, new and lost products."""
    return product_insights.price_volume_bridge(get_star_schema(spark, folder))


def shipping_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return days to ship and late shipments per order month and country."""
    return sales_insights.shipping_performance(get_star_schema(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate order value percentiles per country."""
    return sales_insights.order_value_quantiles(get_star_schema(spark, folder))


def approx_distinct_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct customers and orders per period."""
    build_sketches = partial(
        sales_insights.monthly_sketches, get_silver_layer(spark, folder)(SALES)
    )
    sketches = store_result(
        Warehouse.scratch(spark), "monthly_sketches", build_sketches
    )
    return sales_insights.estimate_distinct_by_period(sketches)
