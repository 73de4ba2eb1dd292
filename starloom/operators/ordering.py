"""Global row numbers and running totals without a single-partition window.

The rows are range-partitioned on the sort key. One summary row per partition gives each
partition's starting offset, and the rest is computed within partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starloom.functions.arithmetic import sum_or_zero
from starloom.operators.snapshots import snapshot


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Number the rows 1 to N in the given order. Tied rows get consecutive numbers.

    ``running_totals`` maps additional output columns to the integer columns that they sum, from the
    first row up to and including the current one.
    """
    running_totals = running_totals or {}
    partitioned_df = _sort_into_range_partitions(df, order_by)
    sum_exprs = [
        sum_or_zero(source_col).alias(total_col)
        for total_col, source_col in running_totals.items()
    ]
    # Collects only one row per partition, regardless of table size.
    partition_stats = sorted(
        partitioned_df.groupBy("_range")
        .agg(
            F.expr("min(_position) AS first_position"),
            F.expr("count(*) AS size"),
            *sum_exprs,
        )
        .collect()
    )

    row_offsets = {
        stats["_range"]: preceding_rows + 1 - stats["first_position"]
        for stats, preceding_rows in zip(
            partition_stats, _compute_partition_offsets(partition_stats, "size")
        )
    }
    new_cols = {output_col: F.col("_position") + _lookup_by_partition(row_offsets)}
    for total_col, source_col in running_totals.items():
        window = Window.partitionBy("_range").orderBy("_position")
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        total_offsets = dict(
            zip(
                (stats["_range"] for stats in partition_stats),
                _compute_partition_offsets(partition_stats, total_col),
            )
        )
        new_cols[total_col] = F.coalesce(
            F.sum(source_col).over(window), F.lit(0)
        ) + _lookup_by_partition(total_offsets)
    return partitioned_df.withColumns(new_cols).drop("_origin", "_range", "_position")


def _sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and checkpoint the result, since range bounds are resampled on every run.

    Using the source partition id as a tiebreaker lets a long run of ties span several partitions.
    """
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return snapshot(sorted_df.withColumns(position_cols))


def _compute_partition_offsets(partition_stats: Sequence[Row], field: str) -> list[int]:
    return list(accumulate((stats[field] for stats in partition_stats), initial=0))


def _lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up each row's range partition in an array literal with one entry per partition."""
    entries = ", ".join(
        f"{values.get(index, 0)}L" for index in range(max(values, default=0) + 1)
    )
    return F.expr(f"array({entries})[_range]")
