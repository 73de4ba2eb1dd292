"""Behavioural customer segmentation with k-means, as an alternative to fixed thresholds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_month_diff
from starloom.models.kmeans import nearest_cluster
from starloom.operators.snapshots import snapshot_with_metrics
from starloom.plans.reports import aggregate_buyer_activity
from starloom.plans.star import StarSchema


def customer_clusters(star: StarSchema, as_of: date, n_clusters: int = 5) -> DataFrame:
    """Cluster all buyers by recency in months, order count and total sales (RFM).

    Orders and sales are log-transformed so that a few very large accounts don't dominate the
    clusters, and all three features are standardised. The result is deterministic.
    """
    features = {
        "_recency": F.col("recency"),
        "_orders": F.log1p("total_orders"),
        "_sales": F.log1p("total_sales"),
    }
    buyers, stats = snapshot_with_metrics(
        aggregate_buyer_activity(star).select(
            "customer_key",
            calendar_month_diff("last_order_date", as_of).alias("recency"),
            "total_orders",
            F.greatest("total_sales", F.lit(0)).alias("total_sales"),
        ),
        **{
            name: F.struct(
                F.avg(feature).alias("mean"), F.stddev_pop(feature).alias("deviation")
            )
            for name, feature in features.items()
        },
    )
    scaled_df = buyers.withColumns(
        {name: _standardise(feature, stats[name]) for name, feature in features.items()}
    )
    cluster_id = nearest_cluster(scaled_df, list(features), n_clusters)
    return scaled_df.select(*buyers.columns, cluster_id.alias("cluster_id"))


def _standardise(feature: Column, stats: Row) -> Column:
    """Return the z-score, or 0 if constant. Statistics are rounded to drop floating-point noise."""
    stddev = round(stats.deviation or 0.0, 10)
    return (feature - round(stats.mean, 10)) / stddev if stddev else F.lit(0.0)
