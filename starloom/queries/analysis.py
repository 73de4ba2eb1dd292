"""Queries for trends, running totals, year-over-year performance, sales share and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import analysis
from starloom.queries.extracts import get_star_schema


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, purchasing customers and units sold per year."""
    return analysis.sales_by_year(get_star_schema(spark, folder))


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, purchasing customers and units sold per month, to show seasonality."""
    return analysis.sales_by_month(get_star_schema(spark, folder))


def running_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales and average price with their year-to-date values."""
    return analysis.running_sales(get_star_schema(spark, folder))


def product_yoy_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product name's yearly sales with its average and its previous year."""
    return analysis.product_yoy_performance(get_star_schema(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's share of total sales."""
    return analysis.category_share(get_star_schema(spark, folder))


def product_cost_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Count current products per cost range."""
    return analysis.product_cost_segments(get_star_schema(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers in the VIP, Regular and New segments."""
    return analysis.customer_segments(get_star_schema(spark, folder))
