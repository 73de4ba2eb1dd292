"""Apply each cleansing and modelling rule in isolation to show exactly what it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import cleansing, history
from starloom.operators.ordering import add_row_numbers
from starloom.plans import gold, silver
from starloom.queries.extracts import as_of, get_silver_layer
from starloom.sources.feeds import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    read_feed,
)


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw customers, keeping the latest record per ID."""
    return silver.latest_records(read_feed(spark, folder, CUSTOMERS))


def trim_names(spark: SparkSession, folder: str) -> DataFrame:
    """Trim leading and trailing spaces from the names in raw customer records."""
    return cleansing.trim_text(read_feed(spark, folder, CUSTOMERS), silver.NAME_COLUMNS)


def decode_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Map marital status codes to labels in raw customer records."""
    customers_df = read_feed(spark, folder, CUSTOMERS)
    return cleansing.decode(customers_df, "cst_marital_status", silver.MARITAL_STATUSES)


def decode_crm_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Map gender codes to labels in raw customer records."""
    customers_df = read_feed(spark, folder, CUSTOMERS)
    return cleansing.decode(customers_df, "cst_gndr", silver.CRM_GENDERS)


def split_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Split the key of each raw product version into a product number and a category ID."""
    products_df = read_feed(spark, folder, PRODUCTS)
    return cleansing.split_key(
        products_df, "prd_key", "cat_id", silver.CATEGORY_ID_LENGTH
    )


def default_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null costs with 0 in raw product versions."""
    return cleansing.default_amount(read_feed(spark, folder, PRODUCTS), "prd_cost")


def decode_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Map product line codes to labels in raw product versions."""
    products_df = read_feed(spark, folder, PRODUCTS)
    return cleansing.decode(products_df, "prd_line", silver.PRODUCT_LINES)


def derive_validity_end(spark: SparkSession, folder: str) -> DataFrame:
    """End-date each raw product version the day before the next version of its key starts."""
    products_df = read_feed(spark, folder, PRODUCTS)
    return history.derive_validity_end(
        products_df,
        "prd_key",
        "prd_start_dt",
        "prd_end_dt",
        silver.VERSION_TIE_BREAKERS,
    )


def parse_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the three yyyyMMdd integer columns of raw order lines into dates."""
    sales_df = read_feed(spark, folder, SALES)
    return cleansing.parse_yyyymmdd_columns(sales_df, silver.SALES_DATE_COLUMNS)


def repair_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the amounts of raw order lines to be consistent with quantity and price."""
    sales_df = read_feed(spark, folder, SALES)
    return sales_df.withColumn(
        "sls_sales", cleansing.repair_amount(*silver.LINE_VALUE_COLUMNS)
    )


def repair_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the unit price of raw order lines whose recorded price is invalid."""
    sales_df = read_feed(spark, folder, SALES)
    return sales_df.withColumn(
        "sls_price", cleansing.repair_price(*silver.LINE_VALUE_COLUMNS)
    )


def strip_id_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the ERP prefix from the IDs in raw demographic rows."""
    demographics_df = read_feed(spark, folder, DEMOGRAPHICS)
    return cleansing.strip_prefix(demographics_df, "cid", silver.ERP_ID_PREFIX)


def null_future_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Set future birth dates to null in raw demographic rows."""
    demographics_df = read_feed(spark, folder, DEMOGRAPHICS)
    return cleansing.null_future_dates(demographics_df, "bdate", as_of(spark))


def normalize_erp_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the gender values in raw demographic rows."""
    return cleansing.decode(
        read_feed(spark, folder, DEMOGRAPHICS), "gen", silver.ERP_GENDERS
    )


def strip_id_separators(spark: SparkSession, folder: str) -> DataFrame:
    """Strip dashes from the IDs in raw location rows."""
    locations_df = read_feed(spark, folder, LOCATIONS)
    return cleansing.strip_separator(locations_df, "cid", silver.ERP_ID_SEPARATOR)


def normalize_country(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the names of known countries in raw location rows."""
    locations_df = read_feed(spark, folder, LOCATIONS)
    return cleansing.standardise_labels(locations_df, "cntry", silver.COUNTRIES)


def audit_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Add the same load timestamp to every cleansed order line."""
    return cleansing.add_load_timestamp(get_silver_layer(spark, folder)(SALES))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive surrogate keys, starting at 1, to cleansed customers in ID order."""
    return add_row_numbers(
        get_silver_layer(spark, folder)(CUSTOMERS), ["cst_id"], "customer_key"
    )


def gender_survivorship(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's CRM gender, ERP gender and the value chosen by survivorship."""
    customers = gold.integrate_customers(
        get_silver_layer(spark, folder), gold.Matching.EXACT
    )
    return customers.expanded().select(
        "customer_id", "crm_gender", "erp_gender", "gender"
    )
