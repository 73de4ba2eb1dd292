"""Trends, running totals, year-over-year performance, sales shares and segmentation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.arithmetic import format_percent, integer_mean, integer_divide
from starloom.functions.dates import calendar_month_diff
from starloom.operators.snapshots import snapshot_with_metrics
from starloom.plans.measures import (
    FIRST_ORDER_DATE,
    LAST_ORDER_DATE,
    PRICED_LINE_COUNT,
    PRICE_SUM,
    SALES,
    UNITS,
)
from starloom.plans.segments import COST_RANGES, LOYALTY, Bands, LoyaltyRule
from starloom.plans.star import HAS_ORDER_DATE, StarSchema


def sales_by_year(star: StarSchema) -> DataFrame:
    """Return sales, distinct customers and units per year, in date order."""
    return (
        _aggregate_sales_by_period(star, "order_year")
        .withColumnRenamed("order_year", "year")
        .orderBy("year")
    )


def sales_by_month(star: StarSchema) -> DataFrame:
    """Return sales, distinct customers and units for each month that has orders, in date order."""
    return (
        _aggregate_sales_by_period(star, "order_month")
        .selectExpr(
            "order_month AS order_date",
            "year(order_month) AS year",
            "month(order_month) AS month",
            "* EXCEPT (order_month)",
        )
        .orderBy("order_date")
    )


def running_sales(star: StarSchema) -> DataFrame:
    """Return monthly sales and average price, each with a year-to-date running value.

    The running price is the unweighted mean of the monthly averages, so every month counts
    equally regardless of its sales volume.
    """
    totals_df = star.totals(
        "order_month",
        where=HAS_ORDER_DATE,
        sales=SALES,
        prices=PRICE_SUM,
        priced=PRICED_LINE_COUNT,
    )
    monthly_df = totals_df.select(
        F.col("order_month").alias("order_date"),
        F.col("sales").alias("total_sales"),
        integer_divide("prices", "priced").alias("avg_price"),
    )
    ytd_window = Window.partitionBy(F.year("order_date")).orderBy("order_date")
    return monthly_df.withColumns(
        {
            "running_total_sales": F.sum("total_sales").over(ytd_window),
            "moving_average_price": integer_mean("avg_price", ytd_window),
        }
    )


def product_yoy_performance(
    star: StarSchema, label_by_difference: bool = False
) -> DataFrame:
    """Compare each product name's yearly sales with its average and its previous year with orders.

    As published, ``py_change`` follows the sign of the previous year's sales, so even a decline is
    labelled ``Increase``. Set ``label_by_difference`` to use the sign of the change instead.
    """
    yearly_df = star.totals(
        "order_year", "product_name", where=HAS_ORDER_DATE, current_sales=SALES
    )
    product_window = Window.partitionBy("product_name").orderBy("order_year")
    all_years_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    comparison_df = yearly_df.withColumns(
        {
            "average_sales": integer_mean("current_sales", all_years_window),
            "py_sales": F.lag("current_sales").over(product_window),
        }
    )
    avg_diff = F.expr("current_sales - average_sales")
    yoy_diff = F.expr("current_sales - py_sales")
    trend = yoy_diff if label_by_difference else F.col("py_sales")
    return comparison_df.select(
        *yearly_df.columns,
        "average_sales",
        avg_diff.alias("avg_diff"),
        _label_by_sign(avg_diff, "Above Avg", "Below Avg", "Avg").alias("avg_change"),
        "py_sales",
        yoy_diff.alias("diff_py"),
        _label_by_sign(trend, "Increase", "Decrease", "No change").alias("py_change"),
    )


def category_share(star: StarSchema) -> DataFrame:
    """Return each category's sales and share of overall sales, largest first."""
    categories_df, metrics = snapshot_with_metrics(
        star.totals("category", total_sales=SALES), overall=F.sum("total_sales")
    )
    overall_sales = F.lit(metrics["overall"]).cast("long")
    share = format_percent(F.col("total_sales"), overall_sales)
    shares_df = categories_df.withColumns(
        {"overall_sales": overall_sales, "percentage_of_total": share}
    )
    return shares_df.orderBy(F.desc("total_sales"))


def product_cost_segments(star: StarSchema, ranges: Bands = COST_RANGES) -> DataFrame:
    """Count the current products in each cost range."""
    by_cost_range = star.products("cost").groupBy(
        ranges.label("cost").alias("cost_range")
    )
    return by_cost_range.agg(F.count("*").alias("total_products"))


def customer_segments(star: StarSchema, loyalty: LoyaltyRule = LOYALTY) -> DataFrame:
    """Count VIP, regular and new customers, largest segment first.

    Sales without an order date count as spending here, unlike in the customer report.
    """
    return (
        star.totals(
            "customer_ref",
            spending=SALES,
            first_order=FIRST_ORDER_DATE,
            last_order=LAST_ORDER_DATE,
        )
        .withColumn("lifespan", calendar_month_diff("first_order", "last_order"))
        .groupBy(loyalty.label("lifespan", "spending").alias("customer_segment"))
        .agg(F.count("customer_ref").alias("total_customers"))
        .orderBy(F.desc("total_customers"))
    )


def _aggregate_sales_by_period(star: StarSchema, period_col: str) -> DataFrame:
    return (
        star.totals(
            period_col, "customer_ref", where=HAS_ORDER_DATE, sales=SALES, units=UNITS
        )
        .groupBy(period_col)
        .agg(
            F.sum("sales").alias("total_sales"),
            F.count("customer_ref").alias("total_customers"),
            F.sum("units").alias("total_quantity"),
        )
    )


def _label_by_sign(
    value: Column, positive: str, negative: str, otherwise: str
) -> Column:
    return F.when(value > 0, positive).when(value < 0, negative).otherwise(otherwise)
