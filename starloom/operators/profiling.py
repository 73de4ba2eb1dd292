"""Profile every column of a table in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.sketches import distinct_sketch

Statistic = Callable[[str], Column]
"""Takes a column name and returns an aggregate expression for that column."""


def profile_columns(df: DataFrame, statistics: Mapping[str, Statistic]) -> DataFrame:
    """Return one profile row per column, even for an empty table.

    Each row has the column's name, 1-based position and type, the table's row count, the column's
    null count, and the given statistics.
    """
    column_profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"{ordinal} AS ordinal"),
            F.lit(data_type).alias("data_type"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(*) - count(`{name}`) AS null_count"),
            *(statistic(name).alias(label) for label, statistic in statistics.items()),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def profile_exact(df: DataFrame) -> DataFrame:
    """Profile columns with exact distinct counts, shuffling each distinct value once."""
    return profile_columns(df, {"distinct_count": F.count_distinct})


def profile_approximate(df: DataFrame) -> DataFrame:
    """Profile columns with HLL distinct estimates, shuffling one sketch per task and column."""
    return profile_columns(
        df, {"approx_distinct": lambda c: F.hll_sketch_estimate(distinct_sketch(c))}
    )


def profile_ranges(df: DataFrame) -> DataFrame:
    """Profile min, max and total string length to detect shifted or truncated fields."""
    return profile_columns(
        df,
        {
            "min_value": lambda name: F.expr(f"string(min(`{name}`))"),
            "max_value": lambda name: F.expr(f"string(max(`{name}`))"),
            "total_length": lambda name: F.expr(
                f"coalesce(sum(length(string(`{name}`))), 0)"
            ),
        },
    )
