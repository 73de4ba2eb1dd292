"""Test the silver cleansing rules against manually computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from starloom.operators.cleansing import LOAD_TIMESTAMP_COLUMN, add_load_timestamp
from starloom.plans import silver
from starloom.queries.rules import audit_stamp
from starloom.queries.specification import build_sql_spec
from starloom.sources import feeds
from starloom.sources.records import from_records
from tests.support import (
    AS_OF,
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    make_raw_df,
    collect_rows,
)


def test_customers_are_cleansed_and_deduplicated_to_latest_record(spark):
    old_date = date(2020, 1, 1)
    new_date = date(2020, 2, 1)
    raw_rows = [
        (1, "K1", "Old", "Name", "S", "F", old_date),
        (1, " K1", " Ann ", "  ", " m", "f ", new_date),
        (1, "K1", "Undated", "Name", "S", "F", None),
        (2, "K2", " Zoe", None, "Single", "Female", old_date),
        (2, "K2", "Bob", None, "S", "M", old_date),
        (None, "K3", "No", "Id", "S", "M", new_date),
    ]
    assert_rows_equal(
        silver.customers(from_records(spark, raw_rows, feeds.CUSTOMERS.schema)),
        [
            (1, " K1", "Ann", "", "Maried", "Female", new_date),
            (2, "K2", "Zoe", None, "n/a", "n/a", old_date),
        ],
    )


def test_product_end_dates_are_derived_per_raw_product_key(spark):
    first_date = date(2020, 1, 1)
    second_date = date(2021, 1, 1)
    raw_rows = [
        (1, "AB-CD-XY-1", " Tent", None, " r", first_date, first_date),
        (2, "AB-CD-XY-1", "Tent", -5, "x", second_date, first_date),
        (3, "AB_CD-XY-1", "Tent", 7, "S", first_date, None),
        (4, "AB", None, 0, None, None, None),
    ]
    assert_rows_equal(
        silver.products(from_records(spark, raw_rows, feeds.PRODUCTS.schema)),
        [
            (1, "AB_CD", "XY-1", " Tent", 0, "Road", first_date, date(2020, 12, 31)),
            (2, "AB_CD", "XY-1", "Tent", -5, "n/a", second_date, None),
            (3, "AB_CD", "XY-1", "Tent", 7, "Other Sales", first_date, None),
            (4, "AB", "", None, 0, "n/a", None, None),
        ],
    )


def test_amount_and_price_are_both_corrected_from_raw_values(spark):
    expected_by_input = {
        (100, 2, 50): (100, 50),
        (None, 2, 50): (100, 50),
        (-100, 2, 50): (100, 50),
        (101, 2, None): (101, 50),
        (-7, 2, None): (-7, -3),
        (90, 2, -50): (100, 45),
        (None, 2, -50): (100, None),
        (100, 2, 0): (0, 50),
        (100, 0, 50): (0, 50),
        (100, 0, None): (None, None),
        (100, None, 50): (100, 50),
        (1, 100_000, 100_000): (10**10, 100_000),
        (-(2**31), -1, -(2**31)): (-(2**31), 2**31),
    }
    raw_df = make_raw_df(
        spark,
        feeds.SALES,
        [dict(zip(silver.LINE_VALUE_COLUMNS, v)) for v in expected_by_input],
    )
    assert collect_rows(silver.sales(raw_df).select("sls_sales", "sls_price")) == list(
        expected_by_input.values()
    )


def test_sales_cleansing_has_no_shuffle_or_python_udf(spark, sample_folder):
    plan = get_query_plan(
        silver.sales(feeds.read_feed(spark, sample_folder, feeds.SALES))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_demographics_cleansing_strips_id_prefix_and_nulls_future_birth_dates(spark):
    old_date = date(1900, 1, 1)
    future_date = AS_OF + timedelta(days=1)
    raw_rows = [
        ("NASK1", AS_OF, " male "),
        ("nasNASK2", future_date, "F"),
        (None, old_date, "\tM"),
    ]
    assert_rows_equal(
        silver.demographics(
            from_records(spark, raw_rows, feeds.DEMOGRAPHICS.schema), AS_OF
        ),
        [("K1", AS_OF, "Male"), ("NASK2", None, "Female"), (None, old_date, "n/a")],
    )


def test_location_cleansing_is_idempotent(spark):
    raw_rows = [
        ("K-1-", " usa"),
        ("K2", "de"),
        (None, " "),
        ("K4", None),
        ("K5", " New  zealand "),
    ]
    expected = [
        ("K1", "United States"),
        ("K2", "Germany"),
        (None, "n/a"),
        ("K4", "n/a"),
        ("K5", "New  zealand"),
    ]
    cleansed_df = silver.locations(
        from_records(spark, raw_rows, feeds.LOCATIONS.schema)
    )
    assert_rows_equal(cleansed_df, expected)
    assert_rows_equal(silver.locations(cleansed_df), expected)


def test_load_timestamp_is_stored_in_utc(spark):
    noon_in_tokyo = datetime(2026, 1, 1, 12, tzinfo=timezone(timedelta(hours=9)))
    assert add_load_timestamp(spark.range(1), noon_in_tokyo).first()[
        LOAD_TIMESTAMP_COLUMN
    ] == datetime(2026, 1, 1, 3)


def test_all_rows_in_load_share_current_timestamp(spark, odd_folder):
    timestamped_df = audit_stamp(spark, odd_folder)
    [(loaded_at,)] = timestamped_df.select(LOAD_TIMESTAMP_COLUMN).distinct().collect()
    age = datetime.now(timezone.utc) - loaded_at.replace(tzinfo=timezone.utc)
    assert timedelta(0) <= age < timedelta(minutes=5)
    assert_matches_sql(
        timestamped_df.drop(LOAD_TIMESTAMP_COLUMN),
        odd_folder,
        build_sql_spec("silver_sales"),
    )
