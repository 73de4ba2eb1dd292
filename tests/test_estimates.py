"""Check approximate aggregates against exact results, and frequent itemsets against brute force."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from starloom.plans.sales_insights import ORDER_VALUE_PERCENTILES
from starloom.queries import exploration, insights
from starloom.queries.specification import build_sql_spec
from starloom.sources.feeds import FEEDS
from tests.support import assert_rows_equal, fetch_sql_rows


@pytest.fixture(params=["larger_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_counts_per_period(spark, folder):
    exact_rows = fetch_sql_rows(
        folder,
        f"""SELECT grain, period_start::DATE, count(*), count(DISTINCT sls_cust_id),
                   count(DISTINCT sls_ord_num)
            FROM (
                SELECT *, unnest(['month', 'year', 'all']) AS grain,
                    unnest([date_trunc('month', sls_order_dt), date_trunc('year', sls_order_dt),
                            NULL]) AS period_start
                FROM ({build_sql_spec("silver_sales")}) WHERE sls_order_dt IS NOT NULL
            ) GROUP BY ALL""",
    )
    estimates = insights.approx_distinct_by_period(spark, folder).collect()
    assert len(estimates) == len(exact_rows)
    assert {row[:2]: row[2:] for row in estimates} == {
        (grain, period_start): (
            line_count,
            approx_estimate(customer_count),
            approx_estimate(order_count),
        )
        for grain, period_start, line_count, customer_count, order_count in exact_rows
    }


def test_feed_profile(spark, folder):
    query = " UNION ALL ".join(
        f"""SELECT '{feed.name}', '{name}', count(*), count(*) - count({name}),
                   count(DISTINCT {name}) FROM {feed.name}"""
        for feed in FEEDS
        for name in feed.column_names
    )
    profile = exploration.approx_feed_profile(spark, folder).collect()
    assert len(profile) == 32
    assert {row[:2]: row[2:] for row in profile} == {
        (table, column): (
            row_count,
            null_count,
            approx_estimate(distinct_count) if distinct_count else 0,
        )
        for table, column, row_count, null_count, distinct_count in fetch_sql_rows(
            folder, query
        )
    }


def test_order_value_quantiles_are_within_one_percent_rank_error(spark, folder):
    query = f"""
        SELECT country, list(value ORDER BY value) FROM (
            SELECT country, order_number, sum(sales_amount) AS value
            FROM ({build_sql_spec("described_sales")})
            WHERE order_number IS NOT NULL AND sales_amount IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL"""
    values_by_country = dict(fetch_sql_rows(folder, query))
    estimates = insights.approx_order_value_quantiles(spark, folder).collect()
    assert_rows_equal(
        [row[:3] for row in estimates],
        [
            (c, percentile, len(v))
            for c, v in values_by_country.items()
            for percentile in ORDER_VALUE_PERCENTILES
        ],
    )
    for country, percentile, order_count, value in estimates:
        assert value in values_by_country[country]
        assert (
            100 * bisect_right(values_by_country[country], value)
            >= (percentile - 1) * order_count
        )
        assert (
            100 * bisect_left(values_by_country[country], value)
            <= (percentile + 1) * order_count
        )


def test_frequent_subcategory_sets(spark, folder):
    query = f"""
        SELECT subcategory, list(DISTINCT sls_ord_num)
        FROM crm_sales_details
        JOIN ({build_sql_spec("dim_products")}) ON product_number = sls_prd_key
        WHERE sls_ord_num IS NOT NULL AND subcategory IS NOT NULL GROUP BY ALL"""
    orders_by_subcategory = {
        name: set(orders) for name, orders in fetch_sql_rows(folder, query)
    }
    baskets = set().union(*orders_by_subcategory.values())

    def find_frequent_itemsets(itemset, orders):
        for name in orders_by_subcategory:
            shared_orders = orders & orders_by_subcategory[name]
            if all(name > item for item in itemset) and len(shared_orders) >= max(
                5, len(baskets) / 1000
            ):
                yield (*itemset, name), len(itemset) + 1, len(shared_orders), len(
                    shared_orders
                ) / len(baskets)
                yield from find_frequent_itemsets((*itemset, name), shared_orders)

    actual_rows = insights.frequent_subcategory_sets(spark, folder).collect()
    assert_rows_equal(
        [(tuple(row[0]), *row[1:]) for row in actual_rows],
        find_frequent_itemsets((), baskets),
    )
