"""Fact table measures used by the analyses. All support partial aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """An aggregate over the fact table.

    Attributes:
        combine: ``sum``, ``min`` or ``max``, applied to both single rows and partial aggregates.
        of_row: SQL expression for each row's value, over the fact table's non-key columns.
    """

    combine: Callable[[str], Column]
    of_row: str

    @property
    def is_additive(self) -> bool:
        """Whether the measure is a sum, and therefore affected by duplicate rows."""
        return self.combine is F.sum


LINE_COUNT = Measure(F.sum, "1L")
SALES = Measure(F.sum, "sales_amount")
UNITS = Measure(F.sum, "quantity")
PRICE_SUM = Measure(F.sum, "price")
PRICED_LINE_COUNT = Measure(F.sum, "bigint(price IS NOT NULL)")
FIRST_ORDER_DATE = Measure(F.min, "order_date")
LAST_ORDER_DATE = Measure(F.max, "order_date")

STANDARD_MEASURES = (
    LINE_COUNT,
    SALES,
    UNITS,
    PRICE_SUM,
    PRICED_LINE_COUNT,
    FIRST_ORDER_DATE,
    LAST_ORDER_DATE,
)


def roll_up(
    df: DataFrame, group_cols: Iterable[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Merge the partial aggregates of each named measure into one row per group."""
    if not measures:
        return df.select(*group_cols).distinct()
    return df.groupBy(*group_cols).agg(
        *(m.combine(name).alias(name) for name, m in measures.items())
    )
