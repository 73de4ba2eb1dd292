"""Summary tables in the live layer, updated incrementally from the sales feed.

Customer segments are a running aggregate in Spark's state store. The other summaries need a join
or a deduplication, which on a stream would send every row of a hot key to one task. Instead, they
pre-aggregate each micro-batch and merge the result into the table. A summary is partitioned by
its key, so a batch reads and rewrites only the partitions that hold its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import month_start, calendar_month_diff
from starloom.operators.joins import Lookup, join_lookup_to_subtotals
from starloom.operators.merging import merge_into
from starloom.plans import quality, silver
from starloom.plans.gold import to_order_lines
from starloom.plans.segments import LOYALTY, LoyaltyRule
from starloom.plans.star import HAS_ORDER_DATE, StarSchema
from starloom.sources.feeds import DELIVERED_AT
from starloom.sources.partitioning import BUCKET_COLUMN, HashPartitioning
from starloom.sources.records import from_records
from starloom.sources.tables import Table
from starloom.sources.warehouse import LIVE, Warehouse
from starloom.streaming import batches
from starloom.streaming.batches import AVAILABLE_NOW_TRIGGER, Trigger

CUSTOMER_SEGMENTS = "customer_segments"
MONTHLY_SALES = "monthly_sales"
LATEST_ORDERS = "latest_orders"
FEED_QUALITY = "feed_quality"

SCHEMAS = {
    CUSTOMER_SEGMENTS: "customer_id bigint, first_order_date date, last_order_date date, "
    "lifespan int, total_sales bigint, customer_segment string",
    MONTHLY_SALES: "order_month date, category string, line_count bigint, total_sales bigint, "
    "total_quantity bigint",
    LATEST_ORDERS: "order_number string, message_count bigint, last_delivered_at timestamp_ntz, "
    "line_count bigint, unshipped_lines bigint, order_value bigint",
    FEED_QUALITY: "delivery_date date, line_count bigint, bad_date_lines bigint, "
    "inconsistent_lines bigint, repeated_lines bigint",
}


def read_summary(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the current contents of a summary table."""
    return warehouse.table(LIVE, name).read().drop(BUCKET_COLUMN)


def track_customer_segments(
    warehouse: Warehouse,
    raw_lines: DataFrame,
    loyalty: LoyaltyRule = LOYALTY,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain one row per customer ID with first and last order dates, total sales and segment."""
    segments_df = (
        to_order_lines(silver.sales(raw_lines))
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            calendar_month_diff(F.min("order_date"), F.max("order_date")).alias(
                "lifespan"
            ),
            F.sum("sales_amount").alias("total_sales"),
        )
        .withColumn("customer_segment", loyalty.label("lifespan", "total_sales"))
    )
    table, partitioning = _get_or_create_summary_table(
        warehouse, CUSTOMER_SEGMENTS, "customer_id"
    )

    def write_batch(updates_df: DataFrame, _: int) -> None:
        merge_into(table, updates_df, ["customer_id"], partitioning)

    return batches.start(
        warehouse, CUSTOMER_SEGMENTS, segments_df, write_batch, trigger
    )


def track_monthly_sales(
    warehouse: Warehouse,
    raw_lines: DataFrame,
    star: StarSchema,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain line count, sales and quantity totals by order month and product category."""
    category_lookup = Lookup.computed(
        star.products("product_number", "category"), "product_number"
    )
    keys = ["order_month", "category"]
    measures = ["line_count", "total_sales", "total_quantity"]

    def compute_partials(batch_df: DataFrame, _: int) -> DataFrame:
        product_totals_df = _sum_measures(
            batch_df, ["order_month", "product_number"], measures
        )
        return join_lookup_to_subtotals(product_totals_df, category_lookup)

    def combine(partials_df: DataFrame) -> DataFrame:
        return _sum_measures(partials_df, keys, measures)

    dated_lines_df = to_order_lines(silver.sales(raw_lines)).where(HAS_ORDER_DATE)
    lines_df = dated_lines_df.select(
        month_start("order_date").alias("order_month"),
        "product_number",
        F.lit(1).alias("line_count"),
        F.col("sales_amount").alias("total_sales"),
        F.col("quantity").alias("total_quantity"),
    )
    return _start_incremental_aggregation(
        warehouse, MONTHLY_SALES, lines_df, keys, compute_partials, combine, trigger
    )


def track_latest_orders(
    warehouse: Warehouse, changes: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain one row per order number that summarises its latest message.

    A message is the set of rows with the same order number and delivery time. It may span several
    batches, and messages may arrive out of order.
    """
    dedup_state_dir = batches.get_state_dir(warehouse, f"{LATEST_ORDERS}_seen")
    keys = ["order_number"]
    timestamp_column = "last_delivered_at"
    message_keys = [*keys, timestamp_column]
    measures = ["line_count", "unshipped_lines", "order_value"]

    def compute_partials(batch_df: DataFrame, batch_id: int) -> DataFrame:
        messages_df = _sum_measures(batch_df, message_keys, measures)
        flagged_df = batches.mark_first_seen(
            dedup_state_dir, messages_df, message_keys, timestamp_column, batch_id
        )
        return flagged_df.withColumn("message_count", F.col("first_seen").cast("int"))

    def combine(partials_df: DataFrame) -> DataFrame:
        return (
            _sum_measures(partials_df, message_keys, ["message_count", *measures])
            .groupBy(*keys)
            .agg(
                F.sum("message_count").alias("message_count"),
                F.max(F.struct(timestamp_column, *measures)).alias("latest"),
            )
            .select(*keys, "message_count", "latest.*")
        )

    lines_df = silver.sales(changes.where("sls_ord_num IS NOT NULL")).selectExpr(
        "sls_ord_num AS order_number",
        f"{DELIVERED_AT} AS {timestamp_column}",
        "1 AS line_count",
        "int(sls_ship_dt IS NULL) AS unshipped_lines",
        "sls_sales AS order_value",
    )
    return _start_incremental_aggregation(
        warehouse, LATEST_ORDERS, lines_df, keys, compute_partials, combine, trigger
    )


def monitor_feed_quality(
    warehouse: Warehouse, changes: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Count raw lines per delivery date: total, invalid dates, inconsistent values, duplicates."""
    dedup_state_dir = batches.get_state_dir(warehouse, f"{FEED_QUALITY}_seen")
    keys = ["delivery_date"]
    count_exprs = {
        "line_count": F.col("copies"),
        "bad_date_lines": _multiplicity_if(quality.has_invalid_dates()),
        "inconsistent_lines": _multiplicity_if(quality.has_inconsistent_values()),
        "repeated_lines": F.expr("copies - int(first_seen)"),
    }

    def compute_partials(batch_df: DataFrame, batch_id: int) -> DataFrame:
        distinct_df = batch_df.groupBy(*batch_df.columns).agg(
            F.count("*").alias("copies")
        )
        flagged_df = batches.mark_first_seen(
            dedup_state_dir, distinct_df, batch_df.columns, DELIVERED_AT, batch_id
        )
        return flagged_df.withColumns(
            {"delivery_date": F.to_date(DELIVERED_AT), **count_exprs}
        )

    def combine(partials_df: DataFrame) -> DataFrame:
        return _sum_measures(partials_df, keys, list(count_exprs))

    return _start_incremental_aggregation(
        warehouse, FEED_QUALITY, changes, keys, compute_partials, combine, trigger
    )


def _start_incremental_aggregation(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    keys: Sequence[str],
    compute_partials: Callable[[DataFrame, int], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that merges each batch's partial aggregates into a summary table.

    ``combine`` reduces the partial aggregates to one row per key. The batch ID is committed
    atomically with the data, so a replayed batch is skipped if it has already been applied.
    """
    table, partitioning = _get_or_create_summary_table(warehouse, name, keys[0])

    def merge_aggregates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return combine(existing_df.unionByName(updates_df))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.notes().get("batch") != batch_id:
            updates_df = combine(compute_partials(batch_df, batch_id))
            merge_into(
                table,
                updates_df,
                keys,
                partitioning,
                merge_aggregates,
                {"batch": batch_id},
            )

    return batches.start(warehouse, name, stream_df, write_batch, trigger)


def _get_or_create_summary_table(
    warehouse: Warehouse, name: str, partition_key: str
) -> tuple[Table, HashPartitioning]:
    """Return a summary table and its partitioning.

    A missing table is created empty so that it can be read before any data arrives.
    """
    table = warehouse.table(LIVE, name)
    partitioning = HashPartitioning(partition_key)
    if not table.exists():
        partitioning.replace(table, from_records(warehouse.spark, [], SCHEMAS[name]))
    return table, partitioning


def _sum_measures(
    df: DataFrame, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_by).agg(*(F.sum(name).alias(name) for name in measures))


def _multiplicity_if(condition: Column) -> Column:
    return F.when(condition, F.col("copies")).otherwise(0)
