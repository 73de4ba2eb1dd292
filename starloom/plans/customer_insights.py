"""Customer analytics: cohort retention, RFM scoring, segment migration and identity resolution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_month_diff
from starloom.operators.components import connected_components
from starloom.operators.joins import Lookup, attach
from starloom.operators.ordering import add_row_numbers
from starloom.operators.snapshots import snapshot_with_metrics
from starloom.plans.measures import FIRST_ORDER_DATE, LAST_ORDER_DATE, SALES
from starloom.plans.reports import aggregate_buyer_activity
from starloom.plans.segments import LOYALTY, LoyaltyRule
from starloom.plans.star import HAS_ORDER_DATE, StarSchema

RFM_LEVELS = 5


def cohort_retention(star: StarSchema) -> DataFrame:
    """Return monthly active customers, retention and sales for each first-purchase month cohort."""
    active_months_df = (
        star.totals("customer_ref", "order_month", where=HAS_ORDER_DATE, sales=SALES)
        .where("customer_ref IS NOT NULL")
        .withColumn(
            "cohort_month",
            F.min("order_month").over(Window.partitionBy("customer_ref")),
        )
    )
    months_since = calendar_month_diff("cohort_month", "order_month").alias(
        "months_since"
    )
    cohort_activity_df = active_months_df.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales")
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity_df.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "total_sales",
    )


def rfm_scores(star: StarSchema) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value.

    A score is the value's quintile, based on the number of buyers strictly below it, so equal
    values always get the same score.
    """
    buyers_df, metrics = snapshot_with_metrics(
        aggregate_buyer_activity(star), count=F.count("*")
    )
    measures = {
        "r_score": F.unix_date("last_order_date").cast("long"),
        "f_score": F.col("total_orders"),
        "m_score": F.col("total_sales"),
    }
    return buyers_df.withColumns(
        _build_quantile_scores(buyers_df, metrics["count"], measures)
    )


def _build_quantile_scores(
    df: DataFrame, row_count: int, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Compute exact quantile thresholds and build a score expression for each measure.

    Only the distinct values of each measure are sorted, never the rows themselves, and only one
    threshold per measure and score is collected.
    """
    values_df = df.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    histogram_df = values_df.groupBy("measure", "value").count()
    ranked_df = add_row_numbers(
        histogram_df, ["measure", "value"], "place", {"reached": "count"}
    )
    count_below = f"(reached - count - bigint(measure) * {row_count})"
    score = F.expr(
        f"int(1 + {RFM_LEVELS} * {count_below} div {max(row_count, 1)}) AS score"
    )
    thresholds = (
        ranked_df.groupBy("measure", score).agg(F.min("value").alias("least")).collect()
    )

    names = list(measures)
    scores = {name: F.lit(1) for name in names}
    for threshold in sorted(thresholds):
        name = names[threshold.measure]
        scores[name] = F.when(
            measures[name] >= threshold.least, threshold.score
        ).otherwise(scores[name])
    return scores


def segment_migration(star: StarSchema, loyalty: LoyaltyRule = LOYALTY) -> DataFrame:
    """Count customers by their year-end segment and their previous year-end segment.

    A customer is counted in every year from their first order on. Segments only change in years
    with orders, so inactive years are forward-filled after customers are aggregated to counts.
    """
    measures = {
        "sales": SALES,
        "first_order": FIRST_ORDER_DATE,
        "last_order": LAST_ORDER_DATE,
    }
    yearly_df = star.totals(
        "customer_ref", "order_year", where=HAS_ORDER_DATE, **measures
    )
    customer_window = Window.partitionBy("customer_ref").orderBy("order_year")
    history_cols = {
        "lifespan": calendar_month_diff(
            F.min("first_order").over(customer_window), "last_order"
        ),
        "spending": F.sum("sales").over(customer_window),
        "next_order_year": F.lead("order_year").over(customer_window),
    }
    transitions_df, metrics = snapshot_with_metrics(
        yearly_df.where("customer_ref IS NOT NULL")
        .withColumns(history_cols)
        .withColumn("segment", loyalty.label("lifespan", "spending"))
        .withColumn("earlier_segment", F.lag("segment").over(customer_window))
        .groupBy("order_year", "next_order_year", "earlier_segment", "segment")
        .count(),
        last_year=F.max("order_year"),
    )
    end_year = F.coalesce(F.col("next_order_year") - 1, F.lit(metrics["last_year"]))
    return (
        transitions_df.withColumn("year", F.explode(F.sequence("order_year", end_year)))
        .groupBy(
            "year",
            F.expr("if(year = order_year, earlier_segment, segment) AS from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .agg(F.sum("count").alias("total_customers"))
    )


def identity_groups(raw_customers_df: DataFrame) -> DataFrame:
    """Group the customer ids that share a customer number, directly or transitively.

    Superseded records are included, since these links come from reopened accounts. Each group is
    identified by its smallest id. Blank customer numbers never link ids.
    """
    customers_df = raw_customers_df.where("cst_id IS NOT NULL").select(
        "cst_id", "cst_key"
    )
    non_blank_df = customers_df.where("trim(cst_key) != ''")
    # Linking each id to the smallest id with the same customer number needs only one edge per id.
    shared_numbers_df = (
        non_blank_df.groupBy("cst_key")
        .agg(
            F.min("cst_id").alias("first_holder"), F.max("cst_id").alias("last_holder")
        )
        .where("first_holder < last_holder")
        .drop("last_holder")
    )
    edges_df = attach(
        non_blank_df, Lookup.computed(shared_numbers_df, "cst_key", unique=True)
    )
    components_df = connected_components(
        edges_df.select("cst_id", "first_holder")
    ).toDF("cst_id", "group_id")

    group_sizes_df = components_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members_df = (
        customers_df.select("cst_id")
        .distinct()
        .join(components_df, "cst_id", "left")
        .selectExpr("cst_id", "coalesce(group_id, cst_id) AS group_id")
    )
    return attach(
        members_df, Lookup.computed(group_sizes_df, "group_id", unique=True)
    ).selectExpr("cst_id", "group_id", "coalesce(group_size, 1) AS group_size")
