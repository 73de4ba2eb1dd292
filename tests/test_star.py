"""Tests for the star schema and its analytical queries, using hand-computed expected results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.jobs.gold import STAR_RELATIONS, publish_gold, read_published_star
from starloom.operators import copies
from starloom.plans import (
    analysis,
    customer_insights,
    exploration,
    reports,
    sales_insights,
)
from starloom.plans.gold import FACT_COLUMNS, Matching
from starloom.plans.measures import LAST_ORDER_DATE, LINE_COUNT, UNITS
from starloom.plans.segments import AGE_GROUPS, COST_RANGES, LOYALTY, PERFORMANCE_TIERS
from starloom.plans.silver import build_silver_view
from starloom.plans.star import DerivedStar
from starloom.queries.extracts import get_silver_layer, get_star_schema
from starloom.queries.specification import build_sql_spec
from starloom.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starloom.sources.records import from_records
from starloom.sources.tables import TableUnavailable
from tests.support import (
    AS_OF,
    assert_matches_sql,
    assert_rows_equal,
    max_partition_fraction,
    get_query_plan,
    make_raw_layer,
    collect_rows,
    settings,
    make_star,
)


def make_order_line(
    order_date, amount, customer=1, product="P1", order="O1", quantity=1
):
    """Build a raw order line, omitting the price so that the amount is not recalculated."""
    return {
        "sls_ord_num": order,
        "sls_prd_key": product,
        "sls_cust_id": customer,
        "sls_order_dt": order_date,
        "sls_sales": amount,
        "sls_quantity": quantity,
    }


def build_star_schema(spark, *order_lines):
    """Build a star schema with one customer, one product and the given order lines."""
    return make_star(
        spark,
        {
            CUSTOMERS: [{"cst_id": 1, "cst_key": "K1", "cst_firstname": "Ann"}],
            DEMOGRAPHICS: [{"cid": "K1", "bdate": date(2006, 12, 31)}],
            PRODUCTS: [{"prd_key": "AA-AA-P1", "prd_nm": "Tent", "prd_cost": 4}],
            CATEGORIES: [{"id": "AA_AA", "cat": "Camp", "subcat": "Tents"}],
            SALES: order_lines,
        },
    )


def test_gender_prefers_crm_and_falls_back_to_erp(spark):
    star = make_star(
        spark,
        {
            CUSTOMERS: [
                {"cst_id": 30, "cst_key": "K3"},
                {"cst_id": 10, "cst_key": "K1", "cst_gndr": "M"},
                {"cst_id": 20, "cst_key": "K2"},
            ],
            DEMOGRAPHICS: [{"cid": "NASK1", "gen": "F"}, {"cid": "K2", "gen": "F"}],
            LOCATIONS: [{"cid": "K-1", "cntry": "DE"}, {"cid": "K-2"}],
        },
    )
    assert_rows_equal(
        star.customers("customer_key", "customer_id", "gender", "country"),
        [(1, 10, "Male", "Germany"), (2, 20, "Female", "n/a"), (3, 30, "n/a", None)],
    )


def test_fact_fans_out_on_duplicate_natural_keys_and_keeps_orphans(spark):
    star = make_star(
        spark,
        {
            CUSTOMERS: [{"cst_id": 1, "cst_key": "K1"}],
            LOCATIONS: [{"cid": "K1", "cntry": "Peru"}] * 2,
            PRODUCTS: [{"prd_key": "AA-AA-P1"}, {"prd_key": "BB-BB-P1"}],
            SALES: [
                make_order_line(0, 10),
                make_order_line(0, 20, customer=9, product="p1"),
            ],
        },
    )
    assert collect_rows(exploration.total_sales(star)) == [(60,)]
    assert_rows_equal(
        star.sales("customer_key", "product_key", "customer_id", "sales_amount"),
        [
            (1, 1, 1, 10),
            (1, 2, 1, 10),
            (2, 1, 1, 10),
            (2, 2, 1, 10),
            (None, None, None, 20),
        ],
    )


def test_lenient_key_matching_ignores_case_and_trailing_spaces(spark):
    records = {
        PRODUCTS: [{"prd_key": "AA-AA-P1"}],
        CATEGORIES: [{"id": "aa_aa", "cat": "Camp"}],
        SALES: [
            make_order_line(0, 1, product="p1 "),
            make_order_line(0, 10),
            make_order_line(0, 100, product=" P1"),
        ],
    }
    silver = build_silver_view(make_raw_layer(spark, records), AS_OF)
    exact = DerivedStar(spark, silver)
    lenient = DerivedStar(spark, silver, Matching.LENIENT)
    assert_rows_equal(exploration.revenue_by_category(exact), [(None, 111)])
    assert_rows_equal(
        exploration.revenue_by_category(lenient), [(None, 100), ("Camp", 11)]
    )


@pytest.mark.parametrize(
    ("bands", "labels"),
    [
        (AGE_GROUPS, {19: "Under 20", 20: "20 -29", 49: "40 -49"}),
        (AGE_GROUPS, {50: "Above 50", None: "Above 50"}),
        (replace(AGE_GROUPS, missing="Unknown"), {50: "Above 50", None: "Unknown"}),
        (
            COST_RANGES,
            {-1: "Below 100", 100: "100 - 500", 500: "100 - 500", 1001: "Above 1000"},
        ),
        (
            PERFORMANCE_TIERS,
            {9999: "Low Performer", 50000: "Mid Performer", None: "Low Performer"},
        ),
        (PERFORMANCE_TIERS, {10000: "Mid Performer", 50001: "High Performer"}),
    ],
)
def test_band_boundaries(spark, bands, labels):
    values_df = from_records(spark, [(value,) for value in labels], "value bigint")
    assert dict(values_df.select("value", bands.label("value")).collect()) == labels


def test_loyalty_segment_boundaries(spark):
    cases = [
        (12, 9000, "New"),
        (13, 5000, "Regular"),
        (13, 5001, "VIP"),
        (13, None, "New"),
    ]
    df = from_records(
        spark, [*cases, (None, 9000, "New")], "months int, spent int, is string"
    )
    assert all(
        a == b for a, b in df.select("is", LOYALTY.label("months", "spent")).collect()
    )


def test_customer_report(spark):
    star = build_star_schema(
        spark,
        make_order_line(20250131, 100),
        make_order_line(20250201, -7, order="O2", quantity=2),
        make_order_line(0, 999),
        make_order_line(20251231, 5, customer=9, order=None),
    )
    matched_row = (
        1,
        "K1",
        "Ann ",
        20,
        "20 -29",
        2,
        93,
        3,
        1,
        date(2025, 2, 1),
        11,
        1,
        "New",
        46,
        93,
    )
    orphan_row = (
        None,
        None,
        " ",
        None,
        "Above 50",
        0,
        5,
        1,
        1,
        date(2025, 12, 31),
        1,
        0,
        "New",
        0,
        5,
    )
    assert_rows_equal(reports.report_customers(star, AS_OF), [matched_row, orphan_row])


def test_product_report_averages_unit_revenue_across_order_lines(spark):
    star = build_star_schema(
        spark,
        make_order_line(20240101, 10),
        make_order_line(20240401, 61, quantity=3),
        make_order_line(20240401, None),
    )
    product_attrs = (
        1,
        "Tent",
        "Camp",
        "Tents",
        4,
        date(2024, 4, 1),
        21,
        "Low Performer",
    )
    assert_rows_equal(
        reports.report_products(star, AS_OF),
        [(*product_attrs, 3, 1, 1, 71, 5, 15.2, 71, 23)],
    )


def test_running_aggregates_reset_each_year(spark):
    star = build_star_schema(
        spark,
        make_order_line(20241105, 10),
        make_order_line(20241205, 21),
        make_order_line(20250105, 5),
    )
    running_df = analysis.running_sales(star).orderBy("order_date")
    assert [row[-2:] for row in collect_rows(running_df)] == [
        (10, 10),
        (31, 15),
        (5, 5),
    ]


def test_year_over_year_supports_labeling_by_difference(spark):
    star = build_star_schema(
        spark, make_order_line(20190101, 100), make_order_line(20210101, 51)
    )
    first_year = (2019, "Tent", 100, 75, 25, "Above Avg", None, None, "No change")
    second_year = (2021, "Tent", 51, 75, -24, "Below Avg", 100, -49)
    assert_rows_equal(
        analysis.product_yoy_performance(star), [first_year, (*second_year, "Increase")]
    )
    by_difference_df = analysis.product_yoy_performance(star, label_by_difference=True)
    assert_rows_equal(by_difference_df, [first_year, (*second_year, "Decrease")])


def test_kpi_summary_supports_distinct_customer_count(spark):
    star = build_star_schema(
        spark, *[make_order_line(0, 1)] * 3, make_order_line(0, 1, customer=9)
    )
    for distinct, expected in ((False, 3), (True, 1)):
        measures = dict(
            exploration.kpi_summary(star, distinct_customers=distinct).collect()
        )
        assert measures["TotalCustomersPlaceOrder"] == expected


def test_ranked_products_supports_descending_order(spark):
    star = build_star_schema(
        spark, make_order_line(0, 10), make_order_line(0, 3, product="unknown")
    )
    assert_rows_equal(
        exploration.ranked_products(star), [(None, 3, 1), ("Tent", 10, 2)]
    )
    assert_rows_equal(
        exploration.ranked_products(star, count=1, ascending=False), [("Tent", 10, 1)]
    )


@pytest.mark.parametrize(
    "analyse",
    [
        exploration.kpi_summary,
        exploration.order_date_range,
        exploration.total_sales,
        exploration.revenue_by_category,
        exploration.revenue_by_customer,
        exploration.items_by_country,
        analysis.product_yoy_performance,
        customer_insights.cohort_retention,
        sales_insights.sales_cube,
    ],
)
def test_queries_on_published_star_match_sql_spec(stored_star, odd_folder, analyse):
    assert_matches_sql(
        analyse(stored_star), odd_folder, build_sql_spec(analyse.__name__)
    )


@pytest.mark.parametrize(
    ("analyse", "column", "descending"),
    [
        (exploration.customers_by_country, "total_customers", True),
        (exploration.avg_cost_by_category, "average_cost", True),
        (exploration.revenue_by_customer, "total_revenue", True),
        (exploration.top_products, "total_revenue", True),
        (exploration.bottom_products, "total_revenue", False),
        (exploration.product_hierarchy, "category", False),
        (analysis.sales_by_month, "order_date", False),
        (analysis.category_share, "total_sales", True),
    ],
)
def test_results_are_sorted_with_nulls_lowest(stored_star, analyse, column, descending):
    values = [row[column] for row in analyse(stored_star).collect()]
    assert values == sorted(
        values, key=lambda v: (v is not None, v), reverse=descending
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_skewed_customer_fanout_is_distributed_across_partitions(spark, threshold):
    records = {
        CUSTOMERS: [
            {"cst_id": cst_id, "cst_key": f"K{cst_id}"} for cst_id in (1, 2, 3)
        ],
        DEMOGRAPHICS: [{"cid": "K2", "gen": "F"}] * 1000,
        LOCATIONS: [{"cid": "K2", "cntry": "Peru"}] * 1000,
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for columns in (["customer_id"], ["customer_id", "customer_key"]):
            customers_df = make_star(spark, records).customers(*columns)
            assert max_partition_fraction(customers_df) < 2 / 8
        key_stats = (
            F.min("customer_key"),
            F.max("customer_key"),
            F.count_distinct("customer_key"),
        )
        assert_rows_equal(
            customers_df.groupBy("customer_id").agg(*key_stats),
            [(1, 1, 1, 1), (2, 2, 1_000_001, 1_000_000), (3, 1_000_002, 1_000_002, 1)],
        )


@pytest.mark.parametrize("few", [0, 10_000])
def test_surrogate_keys_match_with_and_without_shuffle(
    spark, odd_folder, monkeypatch, few
):
    monkeypatch.setattr(copies, "FEW_COPIES", few)
    star = get_star_schema(spark, odd_folder)
    for name, df in {
        "dim_customers": star.customers(),
        "dim_products": star.products(),
    }.items():
        assert_matches_sql(df, odd_folder, build_sql_spec(name))
        assert ("Exchange" in get_query_plan(df)) == (few == 0)


def test_read_published_star_rejects_tables_from_different_runs(
    spark, warehouse, empty_folder
):
    silver = get_silver_layer(spark, empty_folder)
    publish_gold(warehouse, silver, AS_OF, STAR_RELATIONS)
    publish_gold(warehouse, silver, AS_OF, ["dim_products"])
    with pytest.raises(TableUnavailable, match="different runs"):
        read_published_star(warehouse)


def test_fact_matches_sql_spec_without_broadcast_joins(spark, odd_folder, as_if_large):
    fact_df = get_star_schema(spark, odd_folder).sales(*FACT_COLUMNS)
    assert_matches_sql(fact_df, odd_folder, build_sql_spec("fact_sales"))


@pytest.mark.parametrize(
    "analyse",
    [
        exploration.total_sales,
        exploration.revenue_by_category,
        analysis.customer_segments,
    ],
)
def test_totals_match_sql_spec_without_broadcast_joins(
    spark, stored_star, odd_folder, as_if_large, analyse
):
    for star in (get_star_schema(spark, odd_folder), stored_star):
        assert_matches_sql(analyse(star), odd_folder, build_sql_spec(analyse.__name__))


@pytest.mark.parametrize(
    "by",
    [
        ("country", "category"),
        ("customer_key", "customer_id", "order_year"),
        ("has_customer", "product_number"),
    ],
)
def test_totals_match_direct_fact_aggregation(spark, stored_star, odd_folder, by):
    fact_df = stored_star.sales(*by, "order_date", "quantity").where("quantity != 1")
    expected = collect_rows(
        fact_df.groupBy(*by).agg(F.count("*"), F.sum("quantity"), F.max("order_date"))
    )
    for star in (get_star_schema(spark, odd_folder), stored_star):
        totals_df = star.totals(
            *by, where="quantity != 1", n=LINE_COUNT, units=UNITS, last=LAST_ORDER_DATE
        )
        assert_rows_equal(totals_df, expected)


def test_queries_read_subtotals_instead_of_fact_when_possible(published, odd_folder):
    star = read_published_star(published, with_subtotals=True)
    expects_fact_scan = {
        exploration.average_price: False,
        exploration.items_by_country: False,
        exploration.top_products: False,
        analysis.customer_segments: False,
        analysis.sales_by_year: True,
    }
    for analyse, expected in expects_fact_scan.items():
        assert ("fact_sales" in get_query_plan(analyse(star))) == expected
        assert_matches_sql(analyse(star), odd_folder, build_sql_spec(analyse.__name__))
    assert "fact_sales" in get_query_plan(star.totals("customer_key", "order_number"))
    fewest_orders_df = exploration.fewest_order_customers(star)
    assert_matches_sql(
        fewest_orders_df, odd_folder, build_sql_spec("fewest_order_customers")
    )


def test_null_erp_join_keys_do_not_trigger_dimension_shuffle(spark):
    records = {
        CUSTOMERS: [{"cst_id": 1, "cst_key": "K1"}, {"cst_id": 2}],
        LOCATIONS: [{"cid": "K1", "cntry": "Chile"}, *[{"cntry": "Peru"}] * 100],
    }
    customers_df = make_star(spark, records).customers("customer_key", "country")
    assert "Exchange" not in get_query_plan(customers_df)
    assert_rows_equal(customers_df, [(1, "Chile"), (2, None)])
