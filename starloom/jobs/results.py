"""Compute result sets from one version of the star schema and write them to the results layer."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starloom.jobs.audit import Loaded, Run
from starloom.jobs.gold import read_published_star
from starloom.jobs.inventory import table_inventory
from starloom.operators.checks import labelled_union
from starloom.operators.snapshots import temporary_snapshots
from starloom.plans import analysis, exploration
from starloom.sources.records import from_records
from starloom.sources.warehouse import RESULTS, Warehouse

EXPLORATIONS = (
    exploration.column_profile,
    exploration.distinct_countries,
    exploration.product_hierarchy,
    exploration.order_date_range,
    exploration.ordering_customers,
    exploration.kpi_summary,
    exploration.customers_by_country,
    exploration.customers_by_gender,
    exploration.products_by_category,
    exploration.avg_cost_by_category,
    exploration.revenue_by_category,
    exploration.revenue_by_customer,
    exploration.items_by_country,
    exploration.top_products,
    exploration.ranked_products,
    exploration.bottom_products,
    exploration.top_customers,
    exploration.fewest_order_customers,
)

# Maps each analysis to the column that is summed for its control total.
ANALYSES = {
    analysis.sales_by_year: "total_sales",
    analysis.sales_by_month: "total_sales",
    analysis.running_sales: "total_sales",
    analysis.product_yoy_performance: "current_sales",
    analysis.category_share: "total_sales",
    analysis.product_cost_segments: "total_products",
    analysis.customer_segments: "total_customers",
}


def store_results(
    warehouse: Warehouse, builders: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Compute results concurrently, overwrite each ``results.<name>``, and return row counts."""

    def write_result(name: str) -> Loaded:
        return Loaded(warehouse.table(RESULTS, name).replace(builders[name]()))

    with Run(warehouse).layer(RESULTS) as run_steps:
        step_records = run_steps(
            {name: partial(write_result, name) for name in builders}
        )
    row_counts = [(record.table_name, record.row_count) for record in step_records]
    return from_records(
        warehouse.spark, row_counts, "result_name string, row_count bigint"
    )


def store_result(
    warehouse: Warehouse, name: str, builder: Callable[[], DataFrame]
) -> DataFrame:
    """Overwrite ``results.<name>`` with a single result and return the stored table."""
    store_results(warehouse, {name: builder})
    return warehouse.table(RESULTS, name).read()


def run_exploration(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Store all exploration results for the published star schema and return their row counts."""
    with temporary_snapshots(warehouse.spark):
        star = read_published_star(warehouse, with_subtotals=True)
        builders = {
            "table_inventory": partial(table_inventory, warehouse),
            "customer_age_range": partial(exploration.customer_age_range, star, as_of),
            **{query.__name__: partial(query, star) for query in EXPLORATIONS},
        }
        return store_results(warehouse, builders)


def run_analysis(warehouse: Warehouse) -> DataFrame:
    """Store all analyses of the published star schema and return row counts and control totals.

    The control totals of the four analyses over dated sales must match.
    """
    star = read_published_star(warehouse)
    store_results(
        warehouse, {query.__name__: partial(query, star) for query in ANALYSES}
    )
    control_total_dfs = {
        query.__name__: warehouse.table(RESULTS, query.__name__)
        .read()
        .selectExpr("count(*) AS row_count", f"sum({column}) AS control_total")
        for query, column in ANALYSES.items()
    }
    return labelled_union(control_total_dfs, "result_name")
