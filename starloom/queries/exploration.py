"""Exploratory queries for dimensions, date ranges, KPIs, breakdowns and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.checks import labelled_union
from starloom.operators.profiling import profile_approximate
from starloom.plans import exploration
from starloom.queries.extracts import as_of, get_star_schema
from starloom.sources.feeds import FEEDS, read_feed


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column with exact row and null counts and an approximate distinct count."""
    profiles = {
        feed.name: profile_approximate(read_feed(spark, folder, feed)) for feed in FEEDS
    }
    return labelled_union(profiles, "table_name").drop("ordinal", "data_type")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each customer dimension column: position, type, null count and distinct count."""
    return exploration.column_profile(get_star_schema(spark, folder))


def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct customer countries."""
    return exploration.distinct_countries(get_star_schema(spark, folder))


def product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hierarchy of category, subcategory and product name."""
    return exploration.product_hierarchy(get_star_schema(spark, folder))


def order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last order dates and the number of years between them."""
    return exploration.order_date_range(get_star_schema(spark, folder))


def customer_age_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the birth dates and ages of the oldest and youngest customers."""
    return exploration.customer_age_range(get_star_schema(spark, folder), as_of(spark))


def total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales revenue."""
    return exploration.total_sales(get_star_schema(spark, folder))


def total_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return total units sold."""
    return exploration.total_quantity(get_star_schema(spark, folder))


def average_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average unit price across order lines."""
    return exploration.average_price(get_star_schema(spark, folder))


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of orders."""
    return exploration.total_orders(get_star_schema(spark, folder))


def total_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of current products."""
    return exploration.total_products(get_star_schema(spark, folder))


def total_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of customers."""
    return exploration.total_customers(get_star_schema(spark, folder))


def ordering_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of customers who have placed an order."""
    return exploration.ordering_customers(get_star_schema(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven KPIs in one table."""
    return exploration.kpi_summary(get_star_schema(spark, folder))


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per country."""
    return exploration.customers_by_country(get_star_schema(spark, folder))


def customers_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per gender, after reconciling the CRM and ERP values."""
    return exploration.customers_by_gender(get_star_schema(spark, folder))


def products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count current products per category."""
    return exploration.products_by_category(get_star_schema(spark, folder))


def avg_cost_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average cost of current products per category."""
    return exploration.avg_cost_by_category(get_star_schema(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per product category."""
    return exploration.revenue_by_category(get_star_schema(spark, folder))


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per customer."""
    return exploration.revenue_by_customer(get_star_schema(spark, folder))


def items_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold per customer country."""
    return exploration.items_by_country(get_star_schema(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five product names with the highest revenue."""
    return exploration.top_products(get_star_schema(spark, folder))


def ranked_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product names ranked one to five by revenue, lowest first."""
    return exploration.ranked_products(get_star_schema(spark, folder))


def bottom_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five product names with the lowest revenue, excluding unsold products."""
    return exploration.bottom_products(get_star_schema(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten customers with the highest revenue."""
    return exploration.top_customers(get_star_schema(spark, folder))


def fewest_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three purchasing customers with the fewest orders."""
    return exploration.fewest_order_customers(get_star_schema(spark, folder))
