"""Machine learning queries: segmentation, predictions, recommendations and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.models import clusters, forecast, recommendations, repurchase
from starloom.queries.extracts import (
    as_of,
    get_last_full_year_start,
    get_silver_layer,
    get_star_schema,
)
from starloom.sources.feeds import SALES


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spending."""
    return clusters.customer_clusters(get_star_schema(spark, folder), as_of(spark))


def repurchase_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each prior buyer's repurchase probability and outcome for the last full year."""
    return repurchase.repurchase_prediction(
        get_star_schema(spark, folder), get_last_full_year_start(spark)
    )


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five products per customer, training on sales before the last full year."""
    sales_df = get_silver_layer(spark, folder)(SALES)
    return recommendations.product_recommendations(
        sales_df, get_last_full_year_start(spark)
    )


def subcategory_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next twelve months of sales per subcategory from trend and seasonality."""
    return forecast.subcategory_sales_forecast(
        get_star_schema(spark, folder), as_of(spark)
    )
