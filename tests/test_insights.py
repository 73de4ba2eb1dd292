"""Boundary-condition tests for the insight queries, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

from starloom.plans import (
    customer_insights,
    product_insights,
    reconciliation,
    sales_insights,
)
from starloom.plans.silver import build_silver_view
from starloom.sources.feeds import CUSTOMERS, LOCATIONS, PRODUCTS, SALES
from tests.support import (
    AS_OF,
    assert_rows_equal,
    make_raw_layer,
    make_raw_df,
    make_star,
)


def make_order_line(order_date, amount, customer=1, product="P1", **overrides):
    """Build a raw order line. Price is omitted by default so cleansing leaves the amount as is."""
    keys = {"sls_ord_num": "O1", "sls_prd_key": product, "sls_cust_id": customer}
    values = {"sls_order_dt": order_date, "sls_sales": amount, "sls_quantity": 1}
    return keys | values | {f"sls_{name}": value for name, value in overrides.items()}


def make_raw_records(*lines):
    return {
        CUSTOMERS: [
            {"cst_id": number, "cst_key": f"K{number}"} for number in range(1, 6)
        ],
        PRODUCTS: [{"prd_key": f"AA-AA-P{number}"} for number in range(1, 5)],
        SALES: lines,
    }


def build_star_schema(spark, *lines):
    return make_star(spark, make_raw_records(*lines))


def build_cleansed_table(spark, feed, rows):
    return build_silver_view(make_raw_layer(spark, {feed: rows}), AS_OF)(feed)


def test_cohort_retention_spans_year_boundary(spark):
    lines = (
        make_order_line(20241231, 5),
        make_order_line(20241201, 7, 2),
        make_order_line(20250101, 1),
        make_order_line(20250131, 2),
    )
    december = date(2024, 12, 1)
    assert_rows_equal(
        customer_insights.cohort_retention(
            build_star_schema(
                spark, *lines, make_order_line(20241201, 9, 99), make_order_line(0, 9)
            )
        ),
        [(december, 0, 2, 2, 1.0, 12), (december, 1, 2, 1, 0.5, 3)],
    )


def test_rfm_scores_use_minimum_rank_for_tied_customers(spark):
    lines = (
        make_order_line(20250101, amount, customer_id)
        for customer_id, amount in enumerate((1, 5, 5, 5, 9), 1)
    )
    scores_df = customer_insights.rfm_scores(build_star_schema(spark, *lines))
    assert_rows_equal(
        scores_df.select("customer_key", "r_score", "f_score", "m_score"),
        [(1, 1, 1, 1), (2, 1, 1, 2), (3, 1, 1, 2), (4, 1, 1, 2), (5, 1, 1, 5)],
    )


def test_segment_is_new_at_twelve_months_and_carries_over_inactive_years(spark):
    first_orders = (
        make_order_line(20210115, 5000, customer_id) for customer_id in (1, 2, 3)
    )
    repeat_orders = (
        make_order_line(20220131, 1),
        make_order_line(20220201, 1, 2),
        make_order_line(20230101, 0, 3),
    )
    assert_rows_equal(
        customer_insights.segment_migration(
            build_star_schema(spark, *first_orders, *repeat_orders)
        ),
        [
            (2021, None, "New", 3),
            *((2022, "New", "New", 2), (2022, "New", "VIP", 1)),
            *(
                (2023, "New", "New", 1),
                (2023, "VIP", "VIP", 1),
                (2023, "New", "Regular", 1),
            ),
        ],
    )


def test_abc_class_ends_exactly_at_cumulative_share_threshold(spark):
    lines = (
        make_order_line(20250101, amount, 1, f"P{n}")
        for n, amount in enumerate((60, 20, 15, 5), 1)
    )
    classes_df = product_insights.abc_classes(build_star_schema(spark, *lines))
    assert_rows_equal(
        classes_df.select("product_key", "cumulative_sales", "abc_class"),
        [(1, 60, "A"), (2, 80, "A"), (3, 95, "B"), (4, 100, "C")],
    )


def test_rolling_window_includes_sale_after_29_days_but_not_30(spark):
    sales_df = build_cleansed_table(
        spark,
        SALES,
        [
            make_order_line(20250101, 5),
            make_order_line(20250102, 2),
            make_order_line(20250201, 70, 2),
        ],
    )
    metrics_by_day = {
        day: metrics
        for day, *metrics in sales_insights.rolling_daily_sales(sales_df).collect()
    }
    assert len(metrics_by_day) == 32
    assert metrics_by_day[date(2025, 1, 30)] == [0, 7, 1]
    assert metrics_by_day[date(2025, 1, 31)] == [0, 2, 1]
    assert metrics_by_day[date(2025, 2, 1)] == [70, 70, 1]


def test_shipping_on_due_date_is_on_time_and_before_order_date_is_unshipped(spark):
    ship_dates = (20250110, 20250112, 20250113, 20250120, 20250109, 0)
    lines = (
        make_order_line(20250110, 1, ship_dt=ship_date, due_dt=20250112)
        for ship_date in ship_dates
    )
    assert_rows_equal(
        sales_insights.shipping_performance(build_star_schema(spark, *lines)),
        [(date(2025, 1, 1), None, 6, 4, 2, 2, 10)],
    )


def test_margin_applies_new_cost_from_effective_date(spark):
    product = {"prd_key": "AA-AA-P1", "prd_line": "R"}
    versions = [
        product | {"prd_cost": day, "prd_start_dt": date(2025, 1, day)}
        for day in (10, 20)
    ]
    sales_df = build_cleansed_table(
        spark, SALES, [make_order_line(20250100 + day, 100) for day in (9, 10, 19, 20)]
    )
    january = date(2025, 1, 1)
    assert_rows_equal(
        product_insights.margin_at_order_date(
            sales_df, build_cleansed_table(spark, PRODUCTS, versions)
        ),
        [(january, None, 1, 100, None, None), (january, "Road", 3, 300, 40, 260)],
    )


def test_reconciliation_accounts_for_corrections_fanout_and_orphans(spark):
    lines = (
        make_order_line(20250101, 1, price=10),
        make_order_line(20250102, 5, 2, price=5),
        make_order_line(0, 7, 99, price=7),
    )
    star = make_star(spark, make_raw_records(*lines) | {LOCATIONS: [{"cid": "K1"}] * 3})
    assert_rows_equal(
        reconciliation.layer_reconciliation(make_raw_df(spark, SALES, lines), star),
        [(date(2025, 1, 1), 2, 6, 1, 15, 4, 35, 0), (None, 1, 7, 0, 7, 1, 7, 1)],
    )
    assert_rows_equal(
        reconciliation.dimension_fanout(
            build_cleansed_table(spark, SALES, lines), star
        ),
        [("dim_customers", "1", 3, 1, 10, 20)],
    )


def test_price_volume_bridge_truncates_volume_effects_and_spans_years_without_sales(
    spark,
):
    continuing_product_lines = make_order_line(
        20210101, 10, quantity=3
    ), make_order_line(20220101, 9)
    other_lines = (
        make_order_line(20210101, 50, 1, "P2"),
        make_order_line(20220101, 7, 1, "P3"),
        make_order_line(20240101, 2),
    )
    assert_rows_equal(
        product_insights.price_volume_bridge(
            build_star_schema(spark, *continuing_product_lines, *other_lines)
        ),
        [
            (2022, None, 60, 7, 50, -6, 5, 16),
            (2023, None, 16, 0, 16, 0, 0, 0),
            (2024, None, 0, 2, 0, 0, 0, 2),
        ],
    )


def test_backlog_counts_order_once_while_any_line_is_open(spark):
    lines = [
        make_order_line(20250101, 1, ship_dt=20250104, due_dt=20250102),
        make_order_line(20250102, 10, ship_dt=20250103),
        make_order_line(20250104, 100, ship_dt=20250104),
        make_order_line(20250105, -5, due_dt=20240101),
        make_order_line(20250105, None, ord_num=None),
    ]
    expected_metrics = [
        (1, 1, 1, 0, 0),
        (1, 2, 11, 0, 0),
        (1, 1, 1, 1, 1),
        (0,) * 5,
        (1, 2, -5, 1, -5),
    ]
    assert_rows_equal(
        sales_insights.daily_order_backlog(build_cleansed_table(spark, SALES, lines)),
        [
            (date(2025, 1, day), *row)
            for day, row in enumerate(expected_metrics, start=1)
        ],
    )


def test_restatement_uses_multiset_difference_for_duplicate_lines(spark):
    before_df = build_cleansed_table(
        spark, SALES, [make_order_line(20250101, 5)] * 3 + [make_order_line(0, None)]
    )
    after_df = build_cleansed_table(
        spark,
        SALES,
        [
            make_order_line(20250101, 5),
            make_order_line(20250201, 8),
            make_order_line(0, None),
        ],
    )
    assert_rows_equal(
        reconciliation.sales_restatement(
            before_df, reconciliation.diff_order_lines(before_df, after_df)
        ),
        [
            (date(2025, 1, 1), 3, 2, 0, 1, 15, 10, 0, 5, 1),
            (date(2025, 2, 1), 0, 0, 1, 1, 0, 0, 8, 8, 1),
            (None, 1, 0, 0, 1, 0, 0, 0, 0, 0),
        ],
    )
