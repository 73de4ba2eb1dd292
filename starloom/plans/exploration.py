"""Exploratory analysis of the star schema: profiling, KPIs, breakdowns and rankings.

All queries include sales without an order date. Order lines with an unmatched customer or product
form a null group, which is included in rankings. Products are ranked by name, so products that
share a name are aggregated together.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.arithmetic import sum_or_zero, integer_mean, integer_divide
from starloom.functions.dates import calendar_year_diff
from starloom.operators.profiling import profile_exact
from starloom.operators.snapshots import snapshot
from starloom.plans import measures
from starloom.plans.star import StarSchema


def column_profile(star: StarSchema) -> DataFrame:
    """Profile each customer dimension column: position, type, null count and distinct count."""
    return profile_exact(star.customers()).drop("row_count")


def distinct_countries(star: StarSchema) -> DataFrame:
    """Return distinct customer countries. Null means no location; ``n/a`` means a blank country."""
    return star.customers("country").distinct()


def product_hierarchy(star: StarSchema) -> DataFrame:
    """Return the sorted, distinct combinations of category, subcategory and product name."""
    levels = ("category", "subcategory", "product_name")
    return star.products(*levels).distinct().orderBy(*levels)


def order_date_range(star: StarSchema) -> DataFrame:
    """Return the first and last order dates and their difference in calendar years."""
    date_bounds = star.totals(
        first_order_date=measures.FIRST_ORDER_DATE,
        last_order_date=measures.LAST_ORDER_DATE,
    )
    return date_bounds.withColumn(
        "order_range_years", calendar_year_diff("first_order_date", "last_order_date")
    )


def customer_age_range(star: StarSchema, as_of: date) -> DataFrame:
    """Return the earliest and latest birth dates and the ages reached in the ``as_of`` year."""
    min_birthdate = F.min("birthdate")
    max_birthdate = F.max("birthdate")
    return star.customers("birthdate").agg(
        min_birthdate.alias("oldest_customer"),
        max_birthdate.alias("youngest_customer"),
        calendar_year_diff(min_birthdate, as_of).alias("oldest_customer_age"),
        calendar_year_diff(max_birthdate, as_of).alias("youngest_customer_age"),
    )


def total_sales(star: StarSchema) -> DataFrame:
    """Return total revenue across all fact rows."""
    return star.totals(total_sales=measures.SALES)


def total_quantity(star: StarSchema) -> DataFrame:
    """Return total units sold across all fact rows."""
    return star.totals(total_quantity=measures.UNITS)


def average_price(star: StarSchema) -> DataFrame:
    """Return the unweighted mean unit price of the order lines, truncated to an integer."""
    price_totals = star.totals(
        prices=measures.PRICE_SUM, priced_lines=measures.PRICED_LINE_COUNT
    )
    return price_totals.select(
        integer_divide("prices", "priced_lines").alias("average_price")
    )


def total_orders(star: StarSchema) -> DataFrame:
    """Count distinct order numbers."""
    return star.totals("order_number").agg(
        F.count("order_number").alias("total_orders")
    )


def total_products(star: StarSchema) -> DataFrame:
    """Count the rows in the product dimension."""
    return star.products("product_number").agg(F.count("*").alias("total_products"))


def total_customers(star: StarSchema) -> DataFrame:
    """Count the rows in the customer dimension."""
    return star.customers("customer_id").agg(F.count("*").alias("total_customers"))


def ordering_customers(star: StarSchema) -> DataFrame:
    """Count the known customers who have placed an order."""
    return star.totals("customer_ref").agg(
        F.count("customer_ref").alias("ordering_customers")
    )


def kpi_summary(star: StarSchema, distinct_customers: bool = False) -> DataFrame:
    """Return the seven KPIs as name/value rows.

    By default, ``TotalCustomersPlaceOrder`` follows the published definition and counts the order
    lines of known customers. Set ``distinct_customers`` to count those customers instead.
    """
    group_col = "customer_ref" if distinct_customers else "has_customer"
    buyer_count = F.when(
        F.isnotnull(group_col), 1 if distinct_customers else F.col("lines")
    )
    subtotals = star.totals(
        group_col,
        lines=measures.LINE_COUNT,
        sales=measures.SALES,
        units=measures.UNITS,
        prices=measures.PRICE_SUM,
        priced_lines=measures.PRICED_LINE_COUNT,
    )
    sales_kpis = subtotals.agg(
        F.sum("sales").alias("TotalSales"),
        F.sum("units").alias("TotalQuantity"),
        integer_divide(F.sum("prices"), F.sum("priced_lines")).alias("AveragePrice"),
        sum_or_zero(buyer_count).alias("TotalCustomersPlaceOrder"),
    )
    return (
        sales_kpis.unpivot([], None, "measure_name", "measure_value")
        .union(total_orders(star).selectExpr("'TotalOrders'", "*"))
        .union(total_products(star).selectExpr("'TotalProduct'", "*"))
        .union(total_customers(star).selectExpr("'TotalCustomer'", "*"))
    )


def customers_by_country(star: StarSchema) -> DataFrame:
    """Return customer counts per country, in descending order."""
    return _count_by_attributes(star.customers("country"), "total_customers")


def customers_by_gender(star: StarSchema) -> DataFrame:
    """Return customer counts per reconciled gender, in descending order."""
    return _count_by_attributes(star.customers("gender"), "total_customers")


def products_by_category(star: StarSchema) -> DataFrame:
    """Return counts of current products per category, in descending order."""
    return _count_by_attributes(star.products("category"), "total_products")


def avg_cost_by_category(star: StarSchema) -> DataFrame:
    """Return the truncated mean cost per category, descending. Defaulted costs count as 0."""
    by_category = star.products("category", "cost").groupBy("category")
    avg_costs = by_category.agg(integer_mean("cost").alias("average_cost"))
    return avg_costs.orderBy(F.desc("average_cost"))


def revenue_by_category(star: StarSchema) -> DataFrame:
    """Return revenue per product category, in descending order."""
    return _aggregate_revenue(star, "category").orderBy(F.desc("total_revenue"))


def revenue_by_customer(star: StarSchema) -> DataFrame:
    """Return revenue per customer with sales, in descending order."""
    customer_revenue = _get_customer_names(star).join(
        _aggregate_revenue(star, "customer_key"), "customer_key", "right"
    )
    return customer_revenue.orderBy(F.desc("total_revenue"))


def items_by_country(star: StarSchema) -> DataFrame:
    """Return units sold per customer country, in descending order."""
    units_by_country = star.totals("country", total_sold_items=measures.UNITS)
    return units_by_country.orderBy(F.desc("total_sold_items"))


def top_products(star: StarSchema, count: int = 5) -> DataFrame:
    """Return the ``count`` product names with the highest revenue."""
    return (
        _aggregate_revenue(star, "product_name")
        .orderBy(*_revenue_sort_order(ascending=False))
        .limit(count)
    )


def bottom_products(star: StarSchema, count: int = 5) -> DataFrame:
    """Return the ``count`` product names with the lowest revenue, excluding unsold products."""
    return (
        _aggregate_revenue(star, "product_name")
        .orderBy(*_revenue_sort_order(ascending=True))
        .limit(count)
    )


def ranked_products(
    star: StarSchema, count: int = 5, ascending: bool = True
) -> DataFrame:
    """Rank product names by revenue and return the first ``count``.

    The default follows the published definition, in which rank 1 has the lowest revenue.
    """
    selected_products = (
        bottom_products(star, count) if ascending else top_products(star, count)
    )
    rank = F.row_number().over(Window.orderBy(*_revenue_sort_order(ascending)))
    return selected_products.withColumn("rank_products", rank.cast("long"))


def top_customers(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the ``count`` customers with the highest revenue."""
    return _get_top_n_customers(
        star, _aggregate_revenue(star, "customer_key"), F.desc("total_revenue"), count
    )


def fewest_order_customers(star: StarSchema, count: int = 3) -> DataFrame:
    """Return the ``count`` customers with the fewest distinct orders, among those with sales."""
    by_customer = star.totals("customer_key", "order_number").groupBy("customer_key")
    order_counts = by_customer.agg(F.count("order_number").alias("total_orders"))
    return _get_top_n_customers(star, order_counts, F.asc("total_orders"), count)


def _count_by_attributes(df: DataFrame, count_col: str) -> DataFrame:
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias(count_col))
        .orderBy(F.desc(count_col))
    )


def _aggregate_revenue(star: StarSchema, group_col: str) -> DataFrame:
    return star.totals(group_col, total_revenue=measures.SALES)


def _revenue_sort_order(ascending: bool) -> tuple[Column, str]:
    return (F.asc if ascending else F.desc)("total_revenue"), "product_name"


def _get_customer_names(star: StarSchema) -> DataFrame:
    return star.customers("customer_key", "first_name", "last_name")


def _get_top_n_customers(
    star: StarSchema, totals: DataFrame, sort_order: Column, count: int
) -> DataFrame:
    """Select the top N rows before joining customer names, to avoid shuffling the dimension."""
    top_n = snapshot(totals.orderBy(sort_order, "customer_key").limit(count))
    customer_names = _get_customer_names(star).join(
        F.broadcast(top_n), "customer_key", "left_semi"
    )
    top_n_with_names = F.broadcast(customer_names).join(top_n, "customer_key", "right")
    return top_n_with_names.orderBy(sort_order, "customer_key").limit(count)
