"""Customer and product reports.

Both aggregate dated fact rows to one row per surrogate key before joining the dimension, so the
join is one-to-one regardless of data skew. Order lines with an unmatched customer or product are
grouped into one row with a null key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.arithmetic import stable_round, sum_or_zero, integer_divide
from starloom.functions.dates import calendar_month_diff, calendar_year_diff
from starloom.functions.text import full_name
from starloom.operators.grouping import GroupingStrategy
from starloom.plans.measures import LAST_ORDER_DATE, SALES
from starloom.plans.segments import (
    AGE_GROUPS,
    LOYALTY,
    PERFORMANCE_TIERS,
    Bands,
    LoyaltyRule,
)
from starloom.plans.star import HAS_ORDER_DATE, StarSchema

ACTIVITY_COLUMNS = ("order_number", "order_date", "sales_amount", "quantity")


def report_customers(
    star: StarSchema,
    as_of: date,
    loyalty: LoyaltyRule = LOYALTY,
    age_groups: Bands = AGE_GROUPS,
) -> DataFrame:
    """Report totals, age group, recency, segment and average spend for each customer with sales."""
    sales = star.sales("customer_key", "product_ref", *ACTIVITY_COLUMNS)
    totals = aggregate_activity(sales, "customer_key", total_products="product_ref")
    customers = star.customers(
        "customer_key", "customer_number", "first_name", "last_name", "birthdate"
    )
    return (
        totals.join(customers, "customer_key", "left")
        .withColumn("age", calendar_year_diff("birthdate", as_of))
        .select(
            "customer_key",
            "customer_number",
            full_name("first_name", "last_name").alias("customer_name"),
            "age",
            age_groups.label("age").alias("age_group"),
            "total_orders",
            "total_sales",
            "total_quantity",
            "total_products",
            "last_order_date",
            calendar_month_diff("last_order_date", as_of).alias("recency"),
            "lifespan",
            loyalty.label("lifespan", "total_sales").alias("customer_segment"),
            _sales_per_order().alias("avg_order_value"),
            _sales_per_month().alias("average_monthly_spend"),
        )
    )


def report_products(
    star: StarSchema, as_of: date, tiers: Bands = PERFORMANCE_TIERS
) -> DataFrame:
    """Report totals, recency, performance tier and average revenue for each product with sales."""
    sales = star.sales("product_key", "customer_ref", *ACTIVITY_COLUMNS)
    totals = aggregate_activity(sales, "product_key", total_customers="customer_ref")
    products = star.products(
        "product_key", "product_name", "category", "subcategory", "cost"
    )
    return totals.join(products, "product_key", "left").select(
        *products.columns,
        F.col("last_order_date").alias("last_sales_date"),
        calendar_month_diff("last_order_date", as_of).alias("recency_in_months"),
        tiers.label("total_sales").alias("products_segment"),
        "lifespan",
        "total_orders",
        "total_customers",
        "total_sales",
        "total_quantity",
        stable_round(F.col("unit_revenue"), 1).alias("avg_selling_price"),
        _sales_per_order().alias("avg_order_value"),
        _sales_per_month().alias("average_monthly_revenue"),
    )


CUSTOMER_REPORT = "report_customers"
PRODUCT_REPORT = "report_products"
REPORTS = {CUSTOMER_REPORT: report_customers, PRODUCT_REPORT: report_products}


def aggregate_activity(
    sales: DataFrame, group_key: str, **distinct_cols: str
) -> DataFrame:
    """Aggregate order count, sales, units, unit revenue, last order date and lifespan per key.

    Only lines with an order date are included. ``distinct_cols`` adds distinct counts, mapping
    each output column name to the source column to count.
    """
    dated_sales = sales.where(HAS_ORDER_DATE).select(
        group_key, *distinct_cols.values(), *ACTIVITY_COLUMNS
    )
    distinct_counts = {"total_orders": "order_number", **distinct_cols}
    unit_revenue = F.try_divide("sales_amount", "quantity")
    subtotals = GroupingStrategy(dated_sales, group_key).subtotals(
        dated_sales,
        distinct_counts,
        total_sales=F.sum("sales_amount"),
        total_quantity=F.sum("quantity"),
        first_day=F.min("order_date"),
        last_day=F.max("order_date"),
        unit_revenues=F.sum(unit_revenue),
        lines_with_units=F.count(unit_revenue),
    )
    return subtotals.groupBy(group_key).agg(
        *(
            F.sum(name).alias(name)
            for name in (*distinct_counts, "total_sales", "total_quantity")
        ),
        F.max("last_day").alias("last_order_date"),
        calendar_month_diff(F.min("first_day"), F.max("last_day")).alias("lifespan"),
        F.try_divide(F.sum("unit_revenues"), F.sum("lines_with_units")).alias(
            "unit_revenue"
        ),
    )


def aggregate_buyer_activity(star: StarSchema) -> DataFrame:
    """Return the last order date, order count and total spend per known customer with dated sales.

    The values match the customer report, except that a null total spend becomes 0.
    """
    orders = star.totals(
        "customer_key",
        "order_number",
        where=HAS_ORDER_DATE,
        sales=SALES,
        day=LAST_ORDER_DATE,
    )
    return (
        orders.where("customer_key IS NOT NULL")
        .groupBy("customer_key")
        .agg(
            F.max("day").alias("last_order_date"),
            F.count("order_number").alias("total_orders"),
            sum_or_zero("sales").alias("total_sales"),
        )
    )


def _sales_per_order() -> Column:
    avg_order_value = integer_divide("total_sales", "total_orders")
    return F.when(F.col("total_orders") > 0, avg_order_value).otherwise(0)


def _sales_per_month() -> Column:
    return integer_divide("total_sales", F.greatest("lifespan", F.lit(1)))
