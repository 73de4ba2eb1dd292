"""Compute and store advanced analytics, reconciliations and model outputs for a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starloom.jobs.bronze import read_bronze
from starloom.jobs.gold import read_published_star
from starloom.jobs.layouts import StoredSilver
from starloom.jobs.results import store_results
from starloom.models.clusters import customer_clusters
from starloom.models.forecast import subcategory_sales_forecast
from starloom.models.recommendations import product_recommendations
from starloom.models.repurchase import repurchase_prediction
from starloom.plans import (
    customer_insights,
    product_insights,
    reconciliation,
    sales_insights,
)
from starloom.plans.quality import Layers
from starloom.plans.star import StarSchema
from starloom.sources.feeds import CUSTOMERS, PRODUCTS, SALES
from starloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class InsightContext(Layers):
    """The bronze, silver and gold layers of a warehouse, plus the as-of date."""

    star: StarSchema


def _predict_repurchase(load: InsightContext) -> DataFrame:
    """Predict repurchases for the coming year, dropping the label since it isn't known yet."""
    return repurchase_prediction(load.star, load.as_of).drop("bought_again")


INSIGHTS: dict[str, Callable[[InsightContext], DataFrame]] = {
    "cohort_retention": lambda load: customer_insights.cohort_retention(load.star),
    "customer_rfm_scores": lambda load: customer_insights.rfm_scores(load.star),
    "segment_migration": lambda load: customer_insights.segment_migration(load.star),
    "customer_identity_groups": lambda load: customer_insights.identity_groups(
        load.bronze(CUSTOMERS)
    ),
    "margin_at_order_date": lambda load: product_insights.margin_at_order_date(
        load.silver(SALES), load.silver(PRODUCTS)
    ),
    "product_abc_classes": lambda load: product_insights.abc_classes(load.star),
    "basket_product_pairs": lambda load: product_insights.basket_pairs(
        load.silver(SALES)
    ),
    "frequent_subcategory_sets": lambda load: product_insights.frequent_subcategory_sets(
        load.silver(SALES), load.star
    ),
    "sales_cube": lambda load: sales_insights.sales_cube(load.star),
    "rolling_daily_sales": lambda load: sales_insights.rolling_daily_sales(
        load.silver(SALES)
    ),
    "daily_order_backlog": lambda load: sales_insights.daily_order_backlog(
        load.silver(SALES)
    ),
    "price_volume_bridge": lambda load: product_insights.price_volume_bridge(load.star),
    "shipping_performance": lambda load: sales_insights.shipping_performance(load.star),
    "approx_order_value_quantiles": lambda load: sales_insights.order_value_quantiles(
        load.star
    ),
    "monthly_sketches": lambda load: sales_insights.monthly_sketches(
        load.silver(SALES)
    ),
    "layer_reconciliation": lambda load: reconciliation.layer_reconciliation(
        load.bronze(SALES), load.star
    ),
    "dimension_fanout_check": lambda load: reconciliation.dimension_fanout(
        load.silver(SALES), load.star
    ),
    "customer_clusters": lambda load: customer_clusters(load.star, load.as_of),
    "repurchase_prediction": _predict_repurchase,
    "product_recommendations": lambda load: product_recommendations(
        load.silver(SALES), load.as_of
    ),
    "subcategory_sales_forecast": lambda load: subcategory_sales_forecast(
        load.star, load.as_of
    ),
}


def run_insights(
    warehouse: Warehouse, as_of: date, names: Collection[str] = INSIGHTS
) -> DataFrame:
    """Overwrite ``results.<name>`` for the given insights (default: all) and return row counts.

    Models are trained on all data before ``as_of`` and predict from that date onward.
    """
    if unknown_names := set(names) - set(INSIGHTS):
        raise ValueError(
            f"There is no insight called {', '.join(sorted(unknown_names))}."
        )
    bronze = read_bronze(warehouse)
    silver = StoredSilver(warehouse)
    context = InsightContext(bronze, silver, as_of, read_published_star(warehouse))
    return store_results(
        warehouse, {name: partial(INSIGHTS[name], context) for name in names}
    )
