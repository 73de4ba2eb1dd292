"""Product revenue, margin and market basket analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.arithmetic import WIDE_INTEGER, sum_or_zero, integer_divide
from starloom.functions.dates import month_start
from starloom.operators.history import as_of_join, keep_latest
from starloom.operators.joins import Lookup, attach
from starloom.operators.ordering import add_row_numbers
from starloom.operators.pairs import find_frequent_pairs
from starloom.operators.snapshots import snapshot_with_metrics
from starloom.plans.measures import SALES, UNITS
from starloom.plans.segments import Bands
from starloom.plans.star import HAS_ORDER_DATE, StarSchema


def margin_at_order_date(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue, cost and margin per product line, using costs as of the order date.

    Takes the cleansed order lines and product versions. Lines that predate their product's first
    version, or have no matching product, are reported with a null product line and cost.
    """
    daily_sales = (
        sales.dropna(subset=["sls_order_dt", "sls_sales", "sls_quantity"])
        .groupBy(F.col("sls_prd_key").alias("prd_key"), "sls_order_dt")
        .agg(
            F.count("*").alias("lines"),
            F.sum("sls_sales").alias("amount"),
            F.sum("sls_quantity").alias("units"),
        )
    )
    # A cleansed version is valid until the next one starts. After filtering out versions that were
    # superseded on their start date, the as-of join does not need to check end dates.
    valid_versions = products.where("prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt")
    tiebreak_cols = ["prd_id", "prd_cost", "prd_line"]
    version_key = ["prd_key", "prd_start_dt"]
    versions = keep_latest(
        valid_versions.select(*version_key, *tiebreak_cols), version_key, tiebreak_cols
    )
    return (
        as_of_join(
            daily_sales,
            versions.drop("prd_id"),
            "prd_key",
            "sls_order_dt",
            "prd_start_dt",
        )
        .groupBy(
            month_start("sls_order_dt").alias("order_month"),
            F.col("prd_line").alias("product_line"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("amount").alias("revenue"),
            F.expr("sum(units * prd_cost) AS total_cost"),
        )
        .withColumn("margin", F.expr("revenue - total_cost"))
    )


def abc_classes(
    star: StarSchema, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive dated sales and assign ABC classes by cumulative revenue share.

    A product is in class A if the products ranked above it account for less than ``a_percent`` of
    the total, in class B if they account for less than ``b_percent``, and otherwise in class C.
    """
    product_sales = star.totals("product_key", where=HAS_ORDER_DATE, total_sales=SALES)
    positive_sales, metrics = snapshot_with_metrics(
        product_sales.where("product_key IS NOT NULL AND total_sales > 0"),
        overall=F.sum("total_sales"),
    )
    grand_total = metrics["overall"] or 1
    thresholds = {
        "A": (grand_total * a_percent - 1) // 100,
        "B": (grand_total * b_percent - 1) // 100,
    }
    sort_cols = [F.desc("total_sales"), "product_key"]
    return (
        add_row_numbers(
            positive_sales, sort_cols, "sales_rank", {"cumulative_sales": "total_sales"}
        )
        .withColumn("cumulative_share", F.col("cumulative_sales") / grand_total)
        .withColumn("held_before", F.expr("cumulative_sales - total_sales"))
        .withColumn(
            "abc_class", Bands(thresholds, beyond="C", missing="C").label("held_before")
        )
        .drop("held_before")
    )


def price_volume_bridge(star: StarSchema) -> DataFrame:
    """Build a year-over-year price/volume revenue bridge for each category.

    Products sold in only one of the two years are new or lost. For the others, the volume effect is
    the change in units at the prior year's mean price, truncated per product, and the price effect
    is the residual. Only lines with an order date, an amount and a positive quantity are included.
    """
    line_filter = f"{HAS_ORDER_DATE} AND sales_amount IS NOT NULL AND quantity > 0"
    product_cols = ("product_ref", "category")
    yearly_sales = star.totals(
        *product_cols, "order_year", where=line_filter, sales=SALES, units=UNITS
    )
    measure_cols = ("sales", "units", "old_sales", "old_units")
    stacked = yearly_sales.selectExpr(
        *product_cols,
        "stack(2, order_year, sales, units, NULL, NULL, order_year + 1, NULL, NULL, sales, units)"
        f" AS (order_year, {', '.join(measure_cols)})",
    )
    yoy_sales = stacked.groupBy(*product_cols, "order_year").agg(
        *(F.sum(c).alias(c) for c in measure_cols)
    )
    units_delta = F.expr("units - old_units").cast(WIDE_INTEGER)
    volume_effect = integer_divide(units_delta * F.col("old_sales"), "old_units")
    components = {
        "previous_sales": F.col("old_sales"),
        "new_sales": F.when(F.isnull("old_sales"), F.col("sales")),
        "lost_sales": F.when(F.isnull("sales"), F.col("old_sales")),
        "volume_effect": volume_effect,
        "price_effect": F.expr("sales - old_sales") - volume_effect,
        "current_sales": F.col("sales"),
    }
    agg_exprs = (
        sum_or_zero(component).alias(name) for name, component in components.items()
    )
    bridges, year_bounds = snapshot_with_metrics(
        yoy_sales.groupBy("order_year", "category").agg(*agg_exprs),
        first=F.min("order_year") + 1,
        last=F.max("order_year") - 1,
    )
    return bridges.where(
        F.col("order_year").between(year_bounds["first"], year_bounds["last"])
    )


def basket_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product number pairs that co-occur in at least ``min_orders`` orders, with their lift.

    A lift above 1 means that two products co-occur more often than expected under independence.
    """
    basket_items = sales.selectExpr("sls_ord_num AS basket", "sls_prd_key AS item")
    return find_frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )


def frequent_subcategory_sets(
    sales: DataFrame,
    star: StarSchema,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Mine frequent subcategory itemsets with FP-growth to find bundle candidates.

    An itemset must appear in at least ``min_orders`` orders and at least ``min_support`` of the
    orders with a known subcategory. Basket size is bounded by the number of subcategories,
    regardless of how many lines an order has.
    """
    subcategories = star.products("product_number", "subcategory").dropna()
    order_lines = sales.selectExpr(
        "sls_ord_num", "sls_prd_key AS product_number"
    ).dropna()
    baskets, metrics = snapshot_with_metrics(
        attach(order_lines, Lookup.computed(subcategories.distinct(), "product_number"))
        .where("subcategory IS NOT NULL")
        .groupBy("sls_ord_num")
        .agg(F.collect_set("subcategory").alias("items"))
        .select("items"),
        count=F.count("*"),
    )
    basket_count = max(metrics["count"], 1)
    min_count = max(min_orders, math.ceil(min_support * basket_count))
    # FPGrowth converts minSupport to a count by rounding up. Subtract 0.5 so that
    # floating-point error cannot raise the threshold.
    fp_growth = FPGrowth(minSupport=min((min_count - 0.5) / basket_count, 1.0))
    return (
        fp_growth.fit(baskets)
        .freqItemsets.where(F.col("freq") >= min_count)
        .selectExpr(
            "sort_array(items) AS subcategories",
            "size(items) AS set_size",
            "freq AS order_count",
            f"freq / {basket_count} AS support",
        )
    )
