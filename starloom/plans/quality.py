"""Data quality checks for the bronze (raw) and silver (cleansed) layers.

Most checks return violating rows and pass if there are none. Listing checks are informational and
return a column's distinct values for manual review.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators import checks, cleansing
from starloom.plans import silver
from starloom.sources import feeds
from starloom.sources.feeds import Feed, Layer
from starloom.sources.warehouse import BRONZE, SILVER

# Bounds for date range checks. Sales dates are compared as raw yyyymmdd integers.
EARLIEST_BIRTHDATE = date(1924, 1, 1)
EARLIEST_DATE = 19000101
LATEST_DATE = 20500101

DUE_DATE_COLUMNS = ("sls_due_dt",)


@dataclass(frozen=True)
class Layers:
    """Inputs to the checks: the bronze and silver layers of one load, and the reference date."""

    bronze: Layer
    silver: Layer
    as_of: date


@dataclass(frozen=True)
class CheckTarget:
    """The table and columns that a generic check runs against."""

    layer: str
    feed: Feed
    columns: tuple[str, ...]

    def rows(self, layers: Layers) -> DataFrame:
        """Return the table to check."""
        return (layers.bronze if self.layer == BRONZE else layers.silver)(self.feed)


KEY_TARGETS = {
    "bronze.cst_id": CheckTarget(BRONZE, feeds.CUSTOMERS, ("cst_id",)),
    "silver.cst_id": CheckTarget(SILVER, feeds.CUSTOMERS, ("cst_id",)),
    "silver.prd_id": CheckTarget(SILVER, feeds.PRODUCTS, ("prd_id",)),
}
TEXT_TARGETS = {
    "bronze.cst_firstname": CheckTarget(BRONZE, feeds.CUSTOMERS, ("cst_firstname",)),
    "silver.cst_firstname": CheckTarget(SILVER, feeds.CUSTOMERS, ("cst_firstname",)),
    "silver.prd_nm": CheckTarget(SILVER, feeds.PRODUCTS, ("prd_nm",)),
    "bronze.sls_ord_num": CheckTarget(BRONZE, feeds.SALES, ("sls_ord_num",)),
    "bronze.categories": CheckTarget(
        BRONZE, feeds.CATEGORIES, ("cat", "subcat", "maintenance")
    ),
}
CODE_TARGETS = (
    CheckTarget(BRONZE, feeds.CUSTOMERS, ("cst_gndr", "cst_marital_status")),
    CheckTarget(SILVER, feeds.CUSTOMERS, ("cst_gndr", "cst_marital_status")),
    CheckTarget(SILVER, feeds.PRODUCTS, ("prd_line",)),
    CheckTarget(BRONZE, feeds.DEMOGRAPHICS, ("gen",)),
    CheckTarget(BRONZE, feeds.CATEGORIES, ("maintenance",)),
)


def has_invalid_dates(in_range: Sequence[str] = DUE_DATE_COLUMNS) -> Column:
    """Flag raw order lines with an out-of-range date or an order date after the ship or due date.

    ``in_range`` lists the date columns to range-check, by default only the due date.
    """
    conditions = [
        f"{name} NOT BETWEEN {EARLIEST_DATE} AND {LATEST_DATE}" for name in in_range
    ]
    return F.expr(
        " OR ".join([*conditions, "sls_order_dt > least(sls_ship_dt, sls_due_dt)"])
    )


def has_inconsistent_values() -> Column:
    """Flag raw order lines with null or non-positive values, or with amount != quantity * price."""
    return F.expr("""
        (sls_quantity > 0 AND sls_price > 0 AND sls_sales = bigint(sls_quantity) * sls_price)
        IS NOT TRUE""")


def primary_key(layers: Layers) -> DataFrame:
    """Find duplicate or null IDs in raw customers, cleansed customers and cleansed products."""
    violations = {
        name: checks.find_primary_key_violations(target.rows(layers), *target.columns)
        for name, target in KEY_TARGETS.items()
    }
    return checks.labelled_union(violations, "target")


def untrimmed_text(layers: Layers, side: str = "both") -> DataFrame:
    """Find names, order numbers and categories with untrimmed spaces.

    ``side`` selects which end to check: ``leading``, ``trailing`` or ``both``.
    """
    violations = {
        name: checks.find_padded_values(target.rows(layers), target.columns, side)
        for name, target in TEXT_TARGETS.items()
    }
    return checks.labelled_union(violations, "target")


def value_domains(layers: Layers) -> DataFrame:
    """List the distinct values of categorical columns before and after cleansing."""
    domains = [
        checks.get_distinct_values(target.rows(layers), target.columns).selectExpr(
            f"concat('{target.layer}.', column_name) AS target", "value"
        )
        for target in CODE_TARGETS
    ]
    return reduce(DataFrame.unionByName, domains)


def invalid_cost(layers: Layers) -> DataFrame:
    """Find cleansed product versions with a null or negative cost."""
    versions = layers.silver(feeds.PRODUCTS).select("prd_id", "prd_cost")
    return versions.where("prd_cost < 0 OR prd_cost IS NULL")


def inverted_validity(layers: Layers) -> DataFrame:
    """Find cleansed product versions that end before they start, e.g. due to tied start dates."""
    versions = layers.silver(feeds.PRODUCTS).select(
        "prd_id", "prd_start_dt", "prd_end_dt"
    )
    return versions.where("prd_start_dt > prd_end_dt")


def orphan_sales(layers: Layers) -> DataFrame:
    """Find raw order lines whose customer or product (any version) is not in the silver layer."""
    parent_keys = {
        "sls_prd_key": layers.silver(feeds.PRODUCTS).select("prd_key"),
        "sls_cust_id": layers.silver(feeds.CUSTOMERS).select("cst_id"),
    }
    return checks.find_foreign_key_violations(
        layers.bronze(feeds.SALES).select(*parent_keys), parent_keys
    )


def invalid_sales_dates(
    layers: Layers, in_range: Sequence[str] = DUE_DATE_COLUMNS
) -> DataFrame:
    """Return the date columns of raw order lines with out-of-order or out-of-range dates."""
    invalid_lines = layers.bronze(feeds.SALES).where(has_invalid_dates(in_range))
    return invalid_lines.select(*silver.SALES_DATE_COLUMNS)


def sales_consistency(layers: Layers) -> DataFrame:
    """Return each inconsistent amount, quantity and price combination with its repaired values."""
    invalid_lines = layers.bronze(feeds.SALES).where(has_inconsistent_values())
    return (
        invalid_lines.select(*silver.LINE_VALUE_COLUMNS)
        .distinct()
        .selectExpr(
            "*", "bigint(sls_sales) AS old_sales", "bigint(sls_price) AS old_price"
        )
        .transform(cleansing.repair_lines, *silver.LINE_VALUE_COLUMNS)
        .select("old_sales", "sls_sales", "sls_quantity", "old_price", "sls_price")
    )


def unmatched_erp_customers(layers: Layers) -> DataFrame:
    """Find raw demographic rows whose prefix-stripped ID matches no cleansed customer number."""
    demographics = cleansing.strip_prefix(
        layers.bronze(feeds.DEMOGRAPHICS), "cid", silver.ERP_ID_PREFIX
    )
    customer_numbers = layers.silver(feeds.CUSTOMERS).select("cst_key")
    return checks.find_foreign_key_violations(demographics, {"cid": customer_numbers})


def birthdate_range(layers: Layers) -> DataFrame:
    """Find raw demographic rows with a birth date that is implausibly early or in the future."""
    is_in_range = F.col("bdate").between(EARLIEST_BIRTHDATE, layers.as_of)
    return layers.bronze(feeds.DEMOGRAPHICS).where(~is_in_range)


def country_preview(layers: Layers) -> DataFrame:
    """List the sorted, distinct countries after cleansing, to reveal unmapped spellings."""
    countries = silver.locations(layers.bronze(feeds.LOCATIONS)).select("cntry")
    return countries.distinct().orderBy("cntry")


@dataclass(frozen=True)
class QualityCheck:
    """Definition of a check in the data quality suite.

    Attributes:
        name: Name under which the results are stored and summarised.
        find: Function that runs the check and returns its result rows.
        targets: Values of the ``target`` column, if the check is evaluated per target.
        is_listing: Whether the results are informational rather than violations.
    """

    name: str
    find: Callable[[Layers], DataFrame]
    targets: tuple[str, ...] = ()
    is_listing: bool = False


QUALITY_CHECKS = (
    QualityCheck("dq_primary_key", primary_key, tuple(KEY_TARGETS)),
    QualityCheck("dq_untrimmed_text", untrimmed_text, tuple(TEXT_TARGETS)),
    QualityCheck(
        "dq_value_domains",
        value_domains,
        tuple(
            f"{target.layer}.{name}"
            for target in CODE_TARGETS
            for name in target.columns
        ),
        is_listing=True,
    ),
    QualityCheck("dq_invalid_cost", invalid_cost),
    QualityCheck("dq_inverted_validity", inverted_validity),
    QualityCheck("dq_orphan_sales", orphan_sales),
    QualityCheck("dq_invalid_sales_dates", invalid_sales_dates),
    QualityCheck("dq_sales_consistency", sales_consistency),
    QualityCheck("dq_unmatched_erp_customers", unmatched_erp_customers),
    QualityCheck("dq_birthdate_range", birthdate_range),
    QualityCheck("dq_country_preview", country_preview, is_listing=True),
)
