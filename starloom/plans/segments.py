"""Business rules for customer and product segmentation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Labelled buckets over consecutive integer ranges.

    Attributes:
        up_to: Mapping of each label to its inclusive upper bound, in ascending order.
        beyond: Label for values above the highest bound.
        missing: Label for null values.
    """

    up_to: Mapping[str, int]
    beyond: str
    missing: str

    def label(self, column: str) -> Column:
        """Return an expression that maps the column's value to its bucket label."""
        value = F.col(column)
        label_expr = F.when(value.isNull(), self.missing)
        for name, upper_bound in self.up_to.items():
            label_expr = label_expr.when(value <= upper_bound, name)
        return label_expr.otherwise(self.beyond)


@dataclass(frozen=True)
class LoyaltyRule:
    """Rule that classifies customers as VIP, Regular or New.

    Customers whose orders span more than ``months`` are VIP if their total sales exceed ``spend``
    and Regular otherwise. All others are New, including those with a null lifespan or total sales.
    """

    months: int = 12
    spend: int = 5000

    def label(self, lifespan_col: str, total_sales_col: str) -> Column:
        """Return the segment expression for the given lifespan (in months) and sales columns."""
        return F.expr(f"""CASE
            WHEN `{lifespan_col}` > {self.months} AND `{total_sales_col}` IS NOT NULL
            THEN if(`{total_sales_col}` > {self.spend}, 'VIP', 'Regular')
            ELSE 'New' END""")


# Published labels and thresholds. Dashboards match on the exact text, including the uneven spacing.
AGE_GROUPS = Bands(
    {"Under 20": 19, "20 -29": 29, "30 -39": 39, "40 -49": 49},
    beyond="Above 50",
    missing="Above 50",
)
COST_RANGES = Bands(
    {"Below 100": 99, "100 - 500": 500, "500 - 1000": 1000},
    beyond="Above 1000",
    missing="Above 1000",
)
PERFORMANCE_TIERS = Bands(
    {"Low Performer": 9_999, "Mid Performer": 50_000},
    beyond="High Performer",
    missing="Low Performer",
)
LOYALTY = LoyaltyRule()
