"""Sales aggregates for dashboards: cube, rolling windows, shipping times and approximations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.arithmetic import sum_or_zero
from starloom.functions.dates import month_start
from starloom.functions.sketches import distinct_sketch, estimate_distinct_count
from starloom.operators.cube import cube
from starloom.operators.ordering import add_row_numbers
from starloom.operators.snapshots import snapshot_with_metrics
from starloom.plans.measures import LINE_COUNT, SALES, Measure
from starloom.plans.star import HAS_ORDER_DATE, StarSchema

CUBE_DIMENSIONS = ("order_year", "country", "category")
ORDER_VALUE_PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# An epoch day later than any real date, used for open-ended intervals.
OPEN_END_SENTINEL = 2**31 - 1


def sales_cube(star: StarSchema) -> DataFrame:
    """Aggregate lines, sales and exact distinct orders and customers by year, country and category.

    All subtotals are included. ``grouping_level`` is a bitmask of the rolled-up dimensions (4 for
    year, 2 for country, 1 for category), which distinguishes a subtotal from an actual null value.
    """
    return cube(
        star.sales(*CUBE_DIMENSIONS, "order_number", "customer_ref", "sales_amount"),
        CUBE_DIMENSIONS,
        sums={"line_count": F.lit(1), "total_sales": F.col("sales_amount")},
        distinct_counts={
            "total_orders": "order_number",
            "total_customers": "customer_ref",
        },
    )


def rolling_daily_sales(sales: DataFrame, days: int = 30) -> DataFrame:
    """Compute sales per calendar day, plus sales and distinct customers over a trailing window.

    Expects cleansed order lines. A customer is active from an order date until the window expires
    or their next order date, whichever is first. These intervals never overlap, so the distinct
    count reduces to a sum, and only daily aggregates need to be exploded across the window.
    """
    next_order_date = F.lead("day").over(
        Window.partitionBy("sls_cust_id").orderBy("day")
    )
    active_intervals, date_bounds = snapshot_with_metrics(
        sales.where("sls_order_dt IS NOT NULL")
        .groupBy("sls_cust_id", F.col("sls_order_dt").alias("day"))
        .agg(F.sum("sls_sales").alias("amount"))
        .withColumn("stretch", F.least(F.datediff(next_order_date, "day"), F.lit(days)))
        .groupBy("day", "stretch")
        .agg(
            F.sum("amount").alias("amount"), F.count("sls_cust_id").alias("customers")
        ),
        first=F.coalesce(F.unix_date(F.min("day")), F.lit(0)),
        last=F.coalesce(F.unix_date(F.max("day")), F.lit(-1)),
    )
    date_spine = sales.sparkSession.range(
        date_bounds["first"], date_bounds["last"] + 1
    ).selectExpr("date_from_unix_date(int(id)) AS sales_date")
    exploded = (
        active_intervals.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .withColumn("sales_date", F.date_add("day", "age"))
        .where(F.unix_date("sales_date") <= date_bounds["last"])
    )
    return (
        exploded.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("sales_date")
        .agg(
            sum_or_zero(F.expr("if(age = 0, amount, 0)")).alias("daily_sales"),
            sum_or_zero("amount").alias(f"sales_{days}d"),
            sum_or_zero(F.expr("if(age < stretch, customers, 0)")).alias(
                f"customers_{days}d"
            ),
        )
    )


def daily_order_backlog(sales: DataFrame) -> DataFrame:
    """Compute the unshipped and overdue backlog for each day from the first order to the last.

    Expects cleansed order lines. A line is open from its order date until its shipping date, or
    indefinitely if it has none. Only the interval endpoints are emitted as deltas, and running
    totals give the daily values.
    """
    lines = sales.where("sls_order_dt IS NOT NULL").selectExpr(
        "sls_ord_num",
        "unix_date(sls_order_dt) AS opens",
        f"coalesce(unix_date(sls_ship_dt), {OPEN_END_SENTINEL}) AS closes",
        f"greatest(opens, coalesce(unix_date(sls_due_dt) + 1, {OPEN_END_SENTINEL})) AS falls_due",
        "sls_sales AS amount",
    )
    intervals, date_bounds = snapshot_with_metrics(
        lines.groupBy("opens", "closes", "falls_due").agg(
            F.count("*").alias("lines"), sum_or_zero("amount").alias("amount")
        ),
        first=F.expr("coalesce(min(opens), 0)"),
        last=F.expr("coalesce(max(opens), -1)"),
    )
    dfs = [
        sales.sparkSession.range(date_bounds["first"], date_bounds["last"] + 1).toDF(
            "day"
        ),
        _intervals_to_deltas(_merge_open_intervals(lines), "opens", open_orders="1L"),
        _intervals_to_deltas(
            intervals, "opens", open_lines="lines", open_amount="amount"
        ),
        _intervals_to_deltas(
            intervals, "falls_due", overdue_lines="lines", overdue_amount="amount"
        ),
    ]
    deltas = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    delta_columns = {name: f"{name}_change" for name in deltas.columns if name != "day"}
    daily = deltas.where(F.col("day") <= date_bounds["last"]).groupBy("day")
    daily = daily.agg(
        *(F.sum(name).alias(alias) for name, alias in delta_columns.items())
    )
    running_totals = add_row_numbers(daily, ["day"], "place", delta_columns)
    return running_totals.selectExpr(
        "date_from_unix_date(int(day)) AS backlog_date", *delta_columns
    )


def _merge_open_intervals(lines: DataFrame) -> DataFrame:
    """Return each order's open intervals, trimmed to remove overlaps so they can be summed."""
    open_lines = lines.where("sls_ord_num IS NOT NULL AND opens < closes")
    intervals = open_lines.groupBy("sls_ord_num", "opens").agg(
        F.max("closes").alias("closes")
    )
    order_window = Window.partitionBy("sls_ord_num").orderBy("opens")
    prev_max_end = F.max("closes").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals.withColumn("opens", F.greatest("opens", prev_max_end))


def _intervals_to_deltas(
    intervals: DataFrame, start_col: str, **exprs: str
) -> DataFrame:
    """Emit a positive delta on each interval's start day and a negative delta on its end day."""
    events = intervals.where(f"{start_col} < closes").selectExpr(
        "*", f"stack(2, {start_col}, 1, closes, -1) AS (day, sign)"
    )
    return events.selectExpr(
        "day", *(f"sign * {expr} AS {name}" for name, expr in exprs.items())
    )


def shipping_performance(star: StarSchema) -> DataFrame:
    """Count shipped and late lines by order month and country, with exact days-to-ship percentiles.

    A line counts as shipped if its shipping date is on or after its order date. Percentiles come
    from a histogram of whole days, which avoids sorting or buffering a group's individual lines.
    """
    group_cols = ("order_month", "country")
    is_shipped = "shipping_date >= order_date"
    histogram = star.totals(
        *group_cols,
        "days_to_ship",
        where=HAS_ORDER_DATE,
        lines=LINE_COUNT,
        shipped=Measure(F.sum, f"if({is_shipped}, 1L, 0L)"),
        late=Measure(F.sum, f"if({is_shipped} AND shipping_date > due_date, 1L, 0L)"),
    )
    window = Window.partitionBy(*group_cols).orderBy("days_to_ship")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("shipped").over(window),
            "total": F.sum("shipped").over(full_window),
        }
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("lines").alias("line_count"),
        F.sum("shipped").alias("shipped_lines"),
        F.sum("late").alias("late_lines"),
        F.expr(
            "min(days_to_ship) FILTER (WHERE 100 * reached >= 50 * total) AS median_days"
        ),
        F.expr(
            "min(days_to_ship) FILTER (WHERE 100 * reached >= 95 * total) AS p95_days"
        ),
    )


def order_value_quantiles(
    star: StarSchema, percents: Sequence[int] = ORDER_VALUE_PERCENTILES
) -> DataFrame:
    """Compute approximate order value percentiles per country using bounded-size sketches."""
    probabilities = [percent / 100 for percent in percents]
    not_null_filter = "order_number IS NOT NULL AND sales_amount IS NOT NULL"
    return (
        star.totals("country", "order_number", where=not_null_filter, value=SALES)
        .groupBy("country")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        .select("*", F.posexplode("values").alias("place", "order_value"))
        .withColumn("percent", F.get(F.lit(list(percents)), "place"))
        .select("country", "percent", "order_count", "order_value")
    )


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Build monthly distinct-count sketches of customers and orders from cleansed order lines."""
    return (
        sales.where("sls_order_dt IS NOT NULL")
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            distinct_sketch("sls_cust_id").alias("customers"),
            distinct_sketch("sls_ord_num").alias("orders"),
        )
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per month, year and overall from monthly sketches."""
    periods = sketches.selectExpr(
        """stack(3, 'month', order_month, 'year', trunc(order_month, 'year'), 'all', NULL)
           AS (grain, period_start)""",
        "*",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("line_count").alias("line_count"),
        estimate_distinct_count("customers").alias("approx_customers"),
        estimate_distinct_count("orders").alias("approx_orders"),
    )
