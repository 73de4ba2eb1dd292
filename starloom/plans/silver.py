"""Cleansing transformations from raw tables to silver tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import cleansing
from starloom.operators.history import derive_validity_end, keep_latest
from starloom.sources import feeds
from starloom.sources.feeds import Feed, Layer

# Mappings from each label to its source codes. The "Maried" misspelling is intentional: existing
# reports and their filters depend on it.
MARITAL_STATUSES = {"Single": ["S"], "Maried": ["M"]}
CRM_GENDERS = {"Female": ["F"], "Male": ["M"]}
ERP_GENDERS = {"Female": ["F", "Female"], "Male": ["M", "Male"]}
PRODUCT_LINES = {
    "Mountain": ["M"],
    "Road": ["R"],
    "Other Sales": ["S"],
    "Touring": ["T"],
}
COUNTRIES = {
    "Germany": ["DE", "Germany"],
    "United States": ["US", "USA", "United States"],
}

# Key formats used by the source systems.
ERP_ID_PREFIX = "NAS"
ERP_ID_SEPARATOR = "-"
CATEGORY_ID_LENGTH = 5

NAME_COLUMNS = ("cst_firstname", "cst_lastname")
SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
LINE_VALUE_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")
VERSION_TIE_BREAKERS = ("prd_id", "prd_nm", "prd_cost", "prd_line")
PRODUCT_COLUMNS = (
    "prd_id",
    "cat_id",
    "prd_key",
    "prd_nm",
    "prd_cost",
    "prd_line",
    "prd_start_dt",
    "prd_end_dt",
)

SOURCE_KEY = "dwh_source_key"
"""The original, unsplit product key. Versions are partitioned by it because splitting is lossy."""


def latest_records(records: DataFrame) -> DataFrame:
    """Return the most recently created record for each customer id, dropping null ids."""
    valid_records = records.where("cst_id IS NOT NULL")
    return keep_latest(valid_records, ["cst_id"], ["cst_create_date", "cst_key"])


def customers(raw: DataFrame) -> DataFrame:
    """Trim names, map codes to labels and deduplicate to the latest record per customer id."""
    return (
        raw.transform(cleansing.trim_text, NAME_COLUMNS)
        .transform(cleansing.decode, "cst_marital_status", MARITAL_STATUSES)
        .transform(cleansing.decode, "cst_gndr", CRM_GENDERS)
        .transform(latest_records)
    )


def cleanse_product_versions(raw: DataFrame) -> DataFrame:
    """Apply row-level cleansing to product versions. End dates remain unreliable at this stage."""
    return (
        raw.withColumn(SOURCE_KEY, F.col("prd_key"))
        .transform(cleansing.split_key, "prd_key", "cat_id", CATEGORY_ID_LENGTH)
        .transform(cleansing.default_amount, "prd_cost")
        .transform(cleansing.decode, "prd_line", PRODUCT_LINES)
    )


def derive_version_end_dates(versions: DataFrame) -> DataFrame:
    """Set each cleansed version's end date to the day before the next version starts."""
    return derive_validity_end(
        versions, SOURCE_KEY, "prd_start_dt", "prd_end_dt", VERSION_TIE_BREAKERS
    )


def products(raw: DataFrame, with_source_key: bool = False) -> DataFrame:
    """Return all product versions with category id, cost, product line and derived end date."""
    columns = [*PRODUCT_COLUMNS, SOURCE_KEY] if with_source_key else PRODUCT_COLUMNS
    return derive_version_end_dates(cleanse_product_versions(raw)).select(*columns)


def sales(raw: DataFrame) -> DataFrame:
    """Parse dates and repair amounts on all order lines. Also supports streaming DataFrames."""
    parsed = cleansing.parse_yyyymmdd_columns(raw, SALES_DATE_COLUMNS)
    return cleansing.repair_lines(parsed, *LINE_VALUE_COLUMNS)


def demographics(raw: DataFrame, as_of: date) -> DataFrame:
    """Normalise ids to the CRM format, null out future birth dates and standardise gender."""
    return (
        raw.transform(cleansing.strip_prefix, "cid", ERP_ID_PREFIX)
        .transform(cleansing.null_future_dates, "bdate", as_of)
        .transform(cleansing.decode, "gen", ERP_GENDERS)
    )


def locations(raw: DataFrame) -> DataFrame:
    """Normalise ids to the CRM format and standardise known country names."""
    normalised = cleansing.strip_separator(raw, "cid", ERP_ID_SEPARATOR)
    return cleansing.standardise_labels(normalised, "cntry", COUNTRIES)


def build_silver_view(raw: Layer, as_of: date, with_source_key: bool = False) -> Layer:
    """Build the silver layer as a lazy view over a raw layer."""
    transforms = {
        feeds.CUSTOMERS: customers,
        feeds.PRODUCTS: lambda df: products(df, with_source_key),
        feeds.SALES: sales,
        feeds.DEMOGRAPHICS: lambda df: demographics(df, as_of),
        feeds.LOCATIONS: locations,
        feeds.CATEGORIES: lambda df: df,
    }

    def cleanse(feed: Feed) -> DataFrame:
        return transforms[feed](raw(feed))

    return cleanse
