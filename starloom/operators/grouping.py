"""Grouping for aggregates that gain little from map-side combining, such as distinct counts.

A plain ``groupBy`` partially aggregates each input split in a hash table, which for such aggregates
grows to many times the split size and spills. Here the rows are first repartitioned into partitions
of bounded size, with hot keys salted to handle skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starloom.operators.joins import KeySample, with_salt_counts
from starloom.session import get_shuffle_partitions

SALT_COLUMN = "_piece"
ROWS_PER_TASK = 1_000_000


class GroupingStrategy:
    """Skew-aware grouping for data with the key distribution of ``rows`` and ``times`` its size."""

    def __init__(self, rows: DataFrame, key: str, times: int = 1) -> None:
        sample = KeySample(rows, key)
        min_partitions = math.ceil(times * sample.estimated_rows / ROWS_PER_TASK)
        self._key = key
        self._tasks = max(min_partitions, get_shuffle_partitions(rows.sparkSession))
        self._hot_keys = sample.hot_keys(self._tasks)

    def by_value(self, rows: DataFrame, column: str) -> GroupedData:
        """Group by the key and ``column``. All groups of a non-skewed key share one partition."""
        salted = self._with_pieces(rows).select(
            *rows.columns, _compute_salt(column).alias(SALT_COLUMN)
        )
        return self._grouped(salted, column)

    def subtotals(
        self, rows: DataFrame, distinct: Mapping[str, str], **aggs: Column
    ) -> DataFrame:
        """Return partial aggregates for the caller to merge: one row per key, several for hot keys.

        ``distinct`` maps output columns to the columns whose distinct non-null values are counted.
        Equal values get the same salt, so the partial counts sum exactly. ``aggs`` are aggregates
        of the other columns, and must ignore all-null rows.
        """
        counted = list(distinct.values())
        column_salts = {
            name: _compute_salt(name if name in counted else counted[0])
            for name in rows.columns
            if name != self._key
        }
        # Replicate a hot key's row for each counted value's salt, keeping each column in only one
        # replica to avoid double counting.
        salts = F.explode(F.array_distinct(F.array(*map(_compute_salt, counted))))
        masked = [
            F.when(F.col(SALT_COLUMN) == salt, F.col(name)).alias(name)
            for name, salt in column_salts.items()
        ]
        salted = (
            self._with_pieces(rows)
            .withColumn(SALT_COLUMN, salts)
            .select(SALT_COLUMN, self._key, *masked)
        )
        counts = {
            name: F.size(F.collect_set(column)) for name, column in distinct.items()
        }
        return self._grouped(salted).agg(
            *(c.alias(name) for name, c in (counts | aggs).items())
        )

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        if self._hot_keys is None:
            return rows.withColumn("_pieces", F.lit(1))
        return with_salt_counts(rows, self._key, self._hot_keys)

    def _grouped(self, salted: DataFrame, *extra_keys: str) -> GroupedData:
        # Without an explicit partition count, Spark is free to coalesce small shuffle partitions.
        partition_args = (
            [self._tasks]
            if self._tasks > get_shuffle_partitions(salted.sparkSession)
            else []
        )
        return salted.repartition(*partition_args, self._key, SALT_COLUMN).groupBy(
            self._key, SALT_COLUMN, *extra_keys
        )


def _compute_salt(column: str) -> Column:
    return F.pmod(F.xxhash64(column), "_pieces")
