"""Check the scans, shuffles and joins in the physical plans of the analysis queries."""

from __future__ import annotations

from functools import partial

import pytest

from starloom.jobs.results import ANALYSES, EXPLORATIONS
from starloom.plans import (
    analysis,
    customer_insights,
    exploration,
    product_insights,
    sales_insights,
)
from starloom.plans.gold import FACT_COLUMNS
from starloom.plans.measures import UNITS
from starloom.plans.reports import REPORTS
from starloom.plans.star import DerivedStar
from starloom.queries.extracts import get_silver_layer, get_star_schema
from starloom.sources.feeds import SALES
from tests.support import AS_OF, max_partition_fraction, get_query_plan

INSIGHTS = (
    customer_insights.cohort_retention,
    sales_insights.sales_cube,
    sales_insights.shipping_performance,
    sales_insights.order_value_quantiles,
)
STAR_SCHEMA_QUERIES = {
    **{query.__name__: query for query in (*EXPLORATIONS, *ANALYSES, *INSIGHTS)},
    **{name: partial(report, as_of=AS_OF) for name, report in REPORTS.items()},
}


@pytest.mark.parametrize("name", STAR_SCHEMA_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_single_partition_window(
    stored_star, as_if_large, name
):
    plan = get_query_plan(STAR_SCHEMA_QUERIES[name](stored_star))
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoop", "Python")
        if operator in plan
    ]
    assert not ("Window" in plan and "SinglePartition" in plan)


def test_fact_is_aggregated_before_joining_large_dimension(stored_star, as_if_large):
    plan_tree = get_query_plan(stored_star.totals("country", units=UNITS)).partition(
        "\n\n"
    )[0]
    _, join_node, join_inputs = plan_tree.partition("SortMergeJoin")
    assert join_node and "HashAggregate" in join_inputs
    assert join_inputs.count("Exchange") == 2


def test_skewed_customer_key_is_spread_across_partitions(
    spark, sample_folder, as_if_large
):
    silver = get_silver_layer(spark, sample_folder)
    skewed_sales_df = silver(SALES).selectExpr(
        "* EXCEPT (sls_cust_id)",
        "if(hash(sls_ord_num) > 0, 1000, sls_cust_id) AS sls_cust_id",
    )
    star = DerivedStar(
        spark, lambda feed: skewed_sales_df if feed is SALES else silver(feed)
    )
    assert max_partition_fraction(star.sales(*FACT_COLUMNS)) < 0.3


@pytest.mark.parametrize(
    "rank", [exploration.top_customers, exploration.fewest_order_customers]
)
def test_top_n_name_lookup_does_not_shuffle_dimension(stored_star, as_if_large, rank):
    plan = get_query_plan(rank(stored_star))
    assert "dim_customers" in plan and "hashpartitioning" not in plan


def test_basket_pairs_are_materialized_before_item_lookup(
    spark, sample_folder, as_if_large
):
    plan = get_query_plan(
        product_insights.basket_pairs(get_silver_layer(spark, sample_folder)(SALES))
    )
    assert "posexplode" not in plan and "collect_list" not in plan


def test_distinct_count_and_min_max_skip_dimension_joins(spark, sample_folder):
    star = get_star_schema(spark, sample_folder)
    assert "Join" not in get_query_plan(exploration.total_orders(star))
    assert "Join" not in get_query_plan(exploration.order_date_range(star))


def test_sales_scan_prunes_unused_columns(spark, sample_folder):
    plan = get_query_plan(
        exploration.revenue_by_category(get_star_schema(spark, sample_folder))
    )
    assert (
        "ReadSchema: struct<sls_prd_key:string,sls_cust_id:bigint,sls_sales:int,"
        in plan
    )
    assert "sls_order_dt" not in plan


def test_published_fact_columns_require_no_join(stored_star):
    assert "Join" not in get_query_plan(analysis.sales_by_month(stored_star))


def test_fact_is_shuffled_before_joining_wide_attributes(stored_star, as_if_large):
    plan = get_query_plan(
        stored_star.sales("quantity", "product_number", "category", "birthdate")
    )
    shuffles = [
        node for node in plan.split("\n\n") if "hashpartitioning(customer_key" in node
    ]
    assert shuffles and not [node for node in shuffles if "product_number" in node]
