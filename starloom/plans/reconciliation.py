"""Reconcile fact table totals against the raw feed and against previous totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.arithmetic import sum_or_zero
from starloom.functions.dates import parse_yyyymmdd, month_start
from starloom.operators.checks import labelled_union
from starloom.operators.cleansing import repair_amount, repair_price
from starloom.plans.gold import DIMENSIONS, Dimension, to_order_lines
from starloom.plans.measures import LINE_COUNT, SALES
from starloom.plans.silver import LINE_VALUE_COLUMNS
from starloom.plans.star import StarSchema


def layer_reconciliation(raw_sales: DataFrame, star: StarSchema) -> DataFrame:
    """Compare monthly line counts and revenue in the raw feed, after repairs and in the fact table.

    Lines without an order date are grouped under a null month. The source and fact table are
    aggregated independently, so a stale or incomplete fact table shows up as a discrepancy.
    """
    amount = repair_amount(*LINE_VALUE_COLUMNS)
    price = repair_price(*LINE_VALUE_COLUMNS)
    is_unchanged = F.equal_null("sls_sales", amount) & F.equal_null("sls_price", price)
    source_totals = raw_sales.groupBy(
        month_start(parse_yyyymmdd("sls_order_dt")).alias("month")
    ).agg(
        F.count("*").alias("source_lines"),
        F.sum("sls_sales").alias("raw_sales"),
        F.count_if(~is_unchanged).alias("repaired_lines"),
        F.sum(amount).alias("cleansed_sales"),
    )
    fact_totals = (
        star.totals(
            "order_month", "has_customer", "has_product", lines=LINE_COUNT, sales=SALES
        )
        .groupBy("order_month")
        .agg(
            F.sum("lines").alias("fact_rows"),
            F.sum("sales").alias("fact_amount"),
            F.expr("sum(if(has_customer AND has_product, 0, lines)) AS orphan_rows"),
        )
    )
    return (
        source_totals.join(fact_totals, F.equal_null("month", "order_month"), "full")
        .selectExpr(
            "coalesce(month, order_month) AS order_month",
            "* EXCEPT (month, order_month)",
        )
        .fillna(0)
    )


def dimension_fanout(sales: DataFrame, star: StarSchema) -> DataFrame:
    """Report duplicate natural keys in the dimensions and the revenue overcounted by join fan-out.

    ``sales`` contains the cleansed order lines. Each dimension is evaluated independently.
    """
    order_lines = to_order_lines(sales)

    def compute_fanout(dimension: Dimension) -> DataFrame:
        natural_key = dimension.natural_key
        sales_by_key = order_lines.groupBy(natural_key).agg(
            F.count("*").alias("sales_lines"),
            F.sum("sales_amount").alias("sales_amount"),
        )
        return (
            star.repeated_keys(dimension)
            .join(sales_by_key, natural_key, "left")
            .fillna(0, ["sales_lines", "sales_amount"])
            .selectExpr(
                f"string({natural_key}) AS natural_key",
                f"* EXCEPT ({natural_key})",
                "sales_amount * (dimension_rows - 1) AS excess_amount",
            )
        )

    return labelled_union(
        {dim.name: compute_fanout(dim) for dim in DIMENSIONS}, "dimension"
    )


def diff_order_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``removed`` and ``added`` rows with counts in ``copies``. Comparison is null-safe."""
    signed_rows = before.selectExpr("*", "-1 AS sign").unionByName(
        after.selectExpr("*", "1 AS sign")
    )
    net_counts = signed_rows.groupBy(*before.columns).agg(
        F.sum("sign").alias("balance")
    )
    return net_counts.where("balance != 0").selectExpr(
        "if(balance < 0, 'removed', 'added') AS change",
        "abs(balance) AS copies",
        *before.columns,
    )


def sales_restatement(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute line counts and revenue per order month before and after applying ``changes``.

    ``changes`` is the output of :func:`diff_order_lines`. Lines without an order date are grouped
    under a null month. A corrected line counts as one removed and one added.
    """
    baseline = sales.selectExpr(
        "'before' AS change", "1L AS copies", "sls_order_dt", "sls_sales"
    )
    combined = baseline.unionByName(changes, allowMissingColumns=True)
    weights = {
        kind: f"if(change = '{kind}', copies, 0)"
        for kind in ("before", "removed", "added")
    }
    weights["after"] = "if(change = 'removed', -copies, copies)"
    return combined.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        *(
            sum_or_zero(F.expr(f"{weight} * {value}")).alias(f"{measure}_{kind}")
            for measure, value in (("lines", "1"), ("sales", "sls_sales"))
            for kind, weight in weights.items()
        ),
        F.count_distinct("sls_ord_num").alias("changed_orders"),
    )
