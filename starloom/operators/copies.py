"""Represent duplicate rows as one row with a count, and expand them again at the end.

Duplicates fan out in joins. Carrying counts avoids that cost, whereas the expanded rows would all
be produced in one task, since identical rows can't be partitioned by any key or hash.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import get_shuffle_partitions

COPIES_COLUMN = "copies"
BLOCK_ROWS = 1_000

# Up to this many copies per row are expanded within the existing partitions to avoid a shuffle.
FEW_COPIES = 32


class CountedRows(NamedTuple):
    """Rows with their duplicate count in ``copies``. ``most`` is an upper bound on that count."""

    rows: DataFrame
    most: int

    @property
    def has_few_copies(self) -> bool:
        """Whether the counts are small enough to expand without a shuffle."""
        return self.most <= FEW_COPIES

    def select(self, *columns: str) -> CountedRows:
        """Select the given columns, retaining the count column."""
        return self._replace(rows=self.rows.select(*columns, COPIES_COLUMN))

    def expanded(self) -> DataFrame:
        """Return one row per copy, without the count column."""
        if not self.has_few_copies:
            return expand_copies(self.rows, COPIES_COLUMN).drop(COPIES_COLUMN)
        return self.rows.withColumn(
            COPIES_COLUMN, F.explode(F.sequence(F.lit(1), COPIES_COLUMN))
        ).drop(COPIES_COLUMN)


def count_copies(rows: DataFrame, column: str) -> DataFrame:
    """Deduplicate the rows, storing each one's number of occurrences in ``column``."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(column))


def expand_copies(rows: DataFrame, column: str) -> DataFrame:
    """Repeat each row by the count in ``column``, replacing the count with a zero-based copy index.

    Blocks of copies are repartitioned across tasks before being exploded into rows.
    """
    blocks = rows.selectExpr(
        "*", f"explode(sequence(0L, {column} - 1, {BLOCK_ROWS})) AS _first"
    )
    repartitioned = blocks.repartition(get_shuffle_partitions(rows.sparkSession))
    copy_indices = f"sequence(_first, least(_first + {BLOCK_ROWS}, {column}) - 1)"
    return repartitioned.withColumn(column, F.explode(F.expr(copy_indices))).drop(
        "_first"
    )
