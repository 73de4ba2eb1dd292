"""Monthly sales forecasts per subcategory, using a linear trend with seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.arithmetic import sum_or_zero
from starloom.functions.dates import calendar_month_diff
from starloom.operators.snapshots import snapshot_with_metrics
from starloom.plans.measures import SALES
from starloom.plans.star import StarSchema

SEASONS = 12
MIN_HISTORY_MONTHS = 2 * SEASONS


def subcategory_sales_forecast(
    star: StarSchema, as_of: date, horizon: int = 12
) -> DataFrame:
    """Forecast ``horizon`` months of sales, starting with the ``as_of`` month, from prior months.

    Each subcategory's monthly sales are fitted by least squares on the month index, with an
    intercept per calendar month. All subcategories share one training period, starting at the first
    month with any sale; months without sales count as 0. Forecasts are clipped at 0. Returns no
    rows if there is less than two years of history.
    """
    start = as_of.replace(day=1)
    monthly_sales = star.totals(
        "subcategory", "order_month", where=f"order_date < '{start}'", sales=SALES
    )
    # ``time`` is the month offset from the first forecast month, so it is negative for history.
    history, metrics = snapshot_with_metrics(
        monthly_sales.select(
            "subcategory",
            calendar_month_diff(start, "order_month").alias("time"),
            "sales",
        ),
        earliest=F.min("time"),
    )
    history_months = -(metrics["earliest"] or 0)
    training_df = history.where(F.lit(history_months >= MIN_HISTORY_MONTHS))
    return (
        _fit(_fill_missing_months(training_df, history_months))
        .withColumn("time", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .where(F.pmod("time", SEASONS) == F.col("season"))
        .select(
            "subcategory",
            F.add_months(F.lit(start), "time").alias("forecast_month"),
            F.expr(
                "greatest(mean_sales + slope * (time - mean_time), 0) AS forecast_sales"
            ),
            F.lit(history_months).alias("history_months"),
        )
    )


def _fill_missing_months(history: DataFrame, history_months: int) -> DataFrame:
    """Return one row per subcategory and historical month, filling gaps with zero sales."""
    month_offsets = F.explode(F.sequence(F.lit(-history_months), F.lit(-1)))
    month_spine = (
        history.select("subcategory").distinct().withColumn("time", month_offsets)
    )
    filled = history.unionByName(month_spine, allowMissingColumns=True)
    return filled.groupBy("subcategory", "time").agg(
        sum_or_zero("sales").alias("sales")
    )


def _fit(monthly_sales: DataFrame) -> DataFrame:
    """Fit a linear trend per subcategory and calendar month.

    With an intercept per season, each least-squares line passes through its season's means, and
    all lines of a subcategory share the pooled within-season slope.
    """
    season_stats = monthly_sales.groupBy(
        "subcategory", F.pmod("time", SEASONS).alias("season")
    ).agg(
        F.avg("time").alias("mean_time"),
        F.avg("sales").alias("mean_sales"),
        F.regr_sxy("sales", "time").alias("covariation"),
        F.regr_sxx("sales", "time").alias("variation"),
    )
    window = Window.partitionBy("subcategory")
    slope = F.sum("covariation").over(window) / F.sum("variation").over(window)
    return season_stats.withColumn("slope", slope)
