"""Cube aggregation with exact distinct counts that doesn't replicate its input per grouping set.

Spark's built-in cube over three dimensions with two distinct counts shuffles up to 24 copies of
every row. Here each counted value is deduplicated to one row per finest-grain cell, and its first
occurrence in each coarser cell is flagged. Distinct counts then become sums of flags, so only the
aggregated cells have to be replicated for the subtotals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUPING_LEVEL_COLUMN = "grouping_level"


def cube(
    df: DataFrame,
    dims: Sequence[str],
    sums: Mapping[str, Column],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Aggregate by every subset of the dimensions in ``dims``.

    ``sums`` maps output columns to the expressions to sum. ``distinct_counts`` maps output columns
    to the columns whose distinct non-null values are counted, and must not be empty.
    ``grouping_level`` matches Spark's ``grouping_id``: it has a bit set for each rolled-up
    dimension, with the last dimension as the least significant bit.
    """
    counted = list(distinct_counts.values())
    grouping_sets = [
        keys for size in range(len(dims), -1, -1) for keys in combinations(dims, size)
    ]
    flags = {keys: f"_first_{index}" for index, keys in enumerate(grouping_sets)}

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    def build_value_struct(column: str) -> Column:
        values = (
            F.when(F.lit(name == column), F.col(name)).alias(name) for name in counted
        )
        measures = (
            F.when(F.lit(column == counted[0]), sums[name]).alias(name) for name in sums
        )
        return F.struct(*values, *measures)

    def build_subtotal_struct(keys: tuple[str, ...]) -> Column:
        level = sum(2**bit for bit, dim in enumerate(reversed(dims)) if dim not in keys)
        dim_values = (F.when(F.lit(dim in keys), F.col(dim)).alias(dim) for dim in dims)
        counts = (
            F.expr(f"if({flags[keys]}, `{name}`, 0)").alias(name)
            for name in distinct_counts
        )
        return F.struct(F.lit(level).alias(GROUPING_LEVEL_COLUMN), *dim_values, *counts)

    # After the first aggregation, even a heavily skewed value has at most one row per cube cell.
    return (
        df.select(*dims, F.inline(F.array(*map(build_value_struct, counted))))
        .groupBy(*counted, *dims)
        .agg(*sum_columns(*sums))
        .withColumns(
            {
                flags[keys]: flag
                for keys, flag in _first_occurrence_flags(
                    grouping_sets, counted
                ).items()
            }
        )
        .groupBy(*dims, *flags.values())
        .agg(
            *sum_columns(*sums),
            *(F.count(c).alias(name) for name, c in distinct_counts.items()),
        )
        .select(*sums, F.inline(F.array(*map(build_subtotal_struct, grouping_sets))))
        .groupBy(GROUPING_LEVEL_COLUMN, *dims)
        .agg(*sum_columns(*sums, *distinct_counts))
    )


def _first_occurrence_flags(
    grouping_sets: Sequence[tuple[str, ...]], counted: Sequence[str]
) -> dict[tuple[str, ...], Column]:
    """Build a flag per grouping set that marks the first occurrence of a value in each cell.

    ``grouping_sets`` must be ordered largest first. One sort order serves every grouping set that
    is a prefix of it, so a few sorts cover them all.
    """
    finest, *coarser = grouping_sets
    rotations = [finest[start:] + finest[:start] for start in range(len(finest))]
    flags = {finest: F.lit(True)}
    for keys in coarser:
        sort_order = next(
            (o for o in rotations if set(o[: len(keys)]) == set(keys)), keys
        )
        window = Window.partitionBy(*counted).orderBy(*sort_order)
        flags[keys] = F.isnull(F.lag(F.lit(True)).over(window))
        for dim in keys:
            flags[keys] |= ~F.equal_null(dim, F.lag(dim).over(window))
    return flags
