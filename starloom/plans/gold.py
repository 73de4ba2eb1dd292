"""Gold-layer star schema: the customer dimension, product dimension and sales fact table.

Natural key uniqueness is not enforced. A customer with two ERP rows has two dimension rows, so
each of that customer's order lines appears twice in the fact table. The fan-out check in
:mod:`starloom.plans.reconciliation` reports these duplicate keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.operators.cleansing import coalesce_known
from starloom.operators.copies import (
    COPIES_COLUMN,
    CountedRows,
    count_copies,
    expand_copies,
)
from starloom.operators.joins import Lookup, attach
from starloom.operators.ordering import add_row_numbers
from starloom.operators.snapshots import observe_metrics, snapshot
from starloom.sources import feeds
from starloom.sources.feeds import Layer

FACT_TABLE = "fact_sales"
FACT_SCHEMA = (
    "order_number string, product_key bigint, customer_key bigint, order_date date, "
    "shipping_date date, due_date date, sales_amount bigint, quantity bigint, price bigint"
)
FACT_COLUMNS = tuple(column_ddl.split()[0] for column_ddl in FACT_SCHEMA.split(","))


class Matching(Enum):
    """Comparison mode for string join keys. Output values are not normalised in either mode."""

    EXACT = "{}"
    LENIENT = "lower(rtrim({}))"
    """Ignore case and trailing spaces, as many relational databases do."""

    def comparable(self, column: str) -> str:
        """Return the SQL expression that normalises ``column`` for key comparison."""
        return self.value.format(column)


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table.

    Attributes:
        name: Table name in the gold layer.
        key: Surrogate key column, numbered consecutively from 1.
        natural_key: Column that order lines reference.
        attributes: All columns except the surrogate key, in output order.
        key_order: Leading sort columns for surrogate key assignment.
        integrate: Function that derives the attributes and ``copies`` counts from the silver layer.
    """

    name: str
    key: str
    natural_key: str
    attributes: tuple[str, ...]
    key_order: tuple[str, ...]
    integrate: Callable[[Layer, Matching], CountedRows]

    @property
    def columns(self) -> tuple[str, ...]:
        """All column names, in output order."""
        return (self.key, *self.attributes)

    def counted(
        self, silver: Layer, matching: Matching = Matching.EXACT
    ) -> CountedRows:
        """Return rows without surrogate keys, each representing ``copies`` identical rows."""
        return self.integrate(silver, matching).select(*self.attributes)

    def rows(self, silver: Layer, matching: Matching = Matching.EXACT) -> DataFrame:
        """Return all rows, including duplicates, without surrogate keys."""
        return self.counted(silver, matching).expanded()

    def build(self, silver: Layer, matching: Matching = Matching.EXACT) -> DataFrame:
        """Build the dimension and assign surrogate keys.

        The remaining attributes break ties in ``key_order``, so keys are deterministic.
        """
        sort_cols = list(dict.fromkeys((*self.key_order, *self.attributes)))
        counted_rows = self.counted(silver, matching)
        if counted_rows.has_few_copies:
            return add_row_numbers(counted_rows.expanded(), sort_cols, self.key).select(
                *self.columns
            )
        ranked = add_row_numbers(
            counted_rows.rows, sort_cols, "place", {"last_key": COPIES_COLUMN}
        )
        expanded = expand_copies(ranked, COPIES_COLUMN)
        return expanded.selectExpr(
            f"last_key - {COPIES_COLUMN} AS {self.key}", *self.attributes
        )


def integrate_customers(silver: Layer, matching: Matching) -> CountedRows:
    """Enrich CRM customers with ERP birth date and country. CRM gender takes precedence."""
    join_key_expr = f"{matching.comparable('cid')} AS link"
    erp_tables = {
        "births": silver(feeds.DEMOGRAPHICS).selectExpr(
            join_key_expr, "bdate AS birthdate", "gen AS erp_gender"
        ),
        "places": silver(feeds.LOCATIONS).selectExpr(join_key_expr, "cntry AS country"),
    }
    customers = silver(feeds.CUSTOMERS).selectExpr(
        f"{matching.comparable('cst_key')} AS link",
        "cst_id AS customer_id",
        "cst_key AS customer_number",
        "cst_firstname AS first_name",
        "cst_lastname AS last_name",
        "cst_marital_status AS marital_status",
        "cst_gndr AS crm_gender",
        "cst_create_date AS create_date",
    )
    joined, max_copies = _left_join_with_counts(customers, erp_tables)
    return CountedRows(
        coalesce_known(joined, "gender", primary="crm_gender", fallback="erp_gender"),
        max_copies,
    )


def integrate_products(silver: Layer, matching: Matching) -> CountedRows:
    """Enrich the current version of each product with its ERP category attributes."""
    categories = silver(feeds.CATEGORIES).selectExpr(
        f"{matching.comparable('id')} AS link",
        "cat AS category",
        "subcat AS subcategory",
        "maintenance",
    )
    current_versions = silver(feeds.PRODUCTS).where("prd_end_dt IS NULL")
    products = current_versions.selectExpr(
        f"{matching.comparable('cat_id')} AS link",
        "prd_id AS product_id",
        "cat_id AS category_id",
        "prd_key AS product_number",
        "prd_nm AS product_name",
        "prd_cost AS cost",
        "prd_line AS product_line",
        "prd_start_dt AS start_date",
    )
    return _left_join_with_counts(products, {"listings": categories})


def _left_join_with_counts(
    df: DataFrame, lookup_tables: dict[str, DataFrame]
) -> CountedRows:
    """Left-join lookups on ``link``. Identical matches multiply ``copies`` instead of adding rows.

    All inputs are materialised once, concurrently, because sampling and sorting read them again.
    """

    def build_lookup(name: str) -> tuple[Lookup, int]:
        joinable_rows = lookup_tables[name].where("link IS NOT NULL")
        deduplicated, observation = observe_metrics(
            count_copies(joinable_rows, name), most=F.max(name)
        )
        return Lookup.computed(deduplicated, "link"), observation.get["most"] or 1

    tasks = [
        partial(snapshot, df),
        *(partial(build_lookup, name) for name in lookup_tables),
    ]
    df, *lookup_results = run_concurrently(df.sparkSession, tasks)
    lookups, max_counts = zip(*lookup_results)
    copies = F.expr(" * ".join(f"coalesce({name}, 1)" for name in lookup_tables))
    return CountedRows(
        attach(df, *lookups).withColumn(COPIES_COLUMN, copies), math.prod(max_counts)
    )


def to_order_lines(sales: DataFrame, *extra_exprs: str) -> DataFrame:
    """Map cleansed order lines to the star schema's column names, keeping the natural keys."""
    return sales.selectExpr(
        "sls_ord_num AS order_number",
        "sls_prd_key AS product_number",
        "sls_cust_id AS customer_id",
        "sls_order_dt AS order_date",
        "sls_ship_dt AS shipping_date",
        "sls_due_dt AS due_date",
        "sls_sales AS sales_amount",
        "sls_quantity AS quantity",
        "sls_price AS price",
        *extra_exprs,
    )


DIM_CUSTOMER = Dimension(
    name="dim_customers",
    key="customer_key",
    natural_key="customer_id",
    attributes=(
        "customer_id",
        "customer_number",
        "first_name",
        "last_name",
        "country",
        "gender",
        "marital_status",
        "birthdate",
        "create_date",
    ),
    key_order=("customer_id",),
    integrate=integrate_customers,
)
DIM_PRODUCT = Dimension(
    name="dim_products",
    key="product_key",
    natural_key="product_number",
    attributes=(
        "product_id",
        "product_number",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
        "start_date",
    ),
    key_order=("start_date", "product_number"),
    integrate=integrate_products,
)
DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER)
