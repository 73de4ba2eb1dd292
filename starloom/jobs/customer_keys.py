"""Customer surrogate keys that are stable across loads, for external systems to reference.

The dimension's own keys are regenerated on every load. This key map is append-only: existing ids
keep their keys, and new ids get the next keys in the sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordering import add_row_numbers
from starloom.operators.snapshots import temporary_snapshots
from starloom.sources.feeds import DELIVERED_AT
from starloom.sources.warehouse import OPS, Warehouse

KEY_MAP_TABLE = "customer_key_map"
KEY_MAP_COLUMNS = ("customer_id", "customer_key", "first_delivered_at")

ASSIGNMENT_COLUMN = "dwh_assignment"
"""Partition column. Each batch of new ids adds one partition and leaves the others unchanged."""


def assign_customer_keys(warehouse: Warehouse, customers_df: DataFrame) -> None:
    """Assign a surrogate key to each id in the raw customer records that doesn't have one yet.

    Keys continue the sequence without gaps, ordered by each id's earliest ``delivered_at`` and
    then by id. Full-load records lack that column and are ordered by id only.
    """
    table = warehouse.table(OPS, KEY_MAP_TABLE)
    delivered_at = (
        DELIVERED_AT
        if DELIVERED_AT in customers_df.columns
        else "CAST(NULL AS timestamp_ntz)"
    )
    ids_df = (
        customers_df.where("cst_id IS NOT NULL")
        .groupBy(F.col("cst_id").alias("customer_id"))
        .agg(F.expr(f"min({delivered_at}) AS first_delivered_at"))
    )
    with temporary_snapshots(warehouse.spark):
        if not table.exists():
            table.replace(
                _generate_surrogate_keys(ids_df, last_key=0, assignment=0),
                ASSIGNMENT_COLUMN,
            )
            return
        key_map_df = table.read()
        last_key, assignment = key_map_df.selectExpr(
            "coalesce(max(customer_key), 0)",
            f"coalesce(max({ASSIGNMENT_COLUMN}), 0) + 1",
        ).first()
        new_keys_df = _generate_surrogate_keys(
            ids_df.join(key_map_df, "customer_id", "left_anti"), last_key, assignment
        )
        if not new_keys_df.isEmpty():
            table.rewrite_partitions(new_keys_df, [assignment])


def has_customer_keys(warehouse: Warehouse) -> bool:
    """Check whether the key map table exists. If it does, merges add new customers to it."""
    return warehouse.table(OPS, KEY_MAP_TABLE).exists()


def read_customer_keys(warehouse: Warehouse) -> DataFrame:
    """Read the mapping from customer id to stable surrogate key."""
    return warehouse.table(OPS, KEY_MAP_TABLE).read().select(*KEY_MAP_COLUMNS)


def _generate_surrogate_keys(
    ids_df: DataFrame, last_key: int, assignment: int
) -> DataFrame:
    return add_row_numbers(
        ids_df, ["first_delivered_at", "customer_id"], "place"
    ).selectExpr(
        "customer_id",
        f"place + {last_key} AS customer_key",
        "first_delivered_at",
        f"{assignment} AS {ASSIGNMENT_COLUMN}",
    )
