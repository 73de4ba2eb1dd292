from __future__ import annotations

from datetime import date

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.history import (
    as_of_join,
    derive_validity_end,
    keep_latest,
    keep_latest_with_ties,
)
from starloom.sources.records import from_records
from tests.support import (
    assert_rows_equal,
    max_partition_fraction,
    get_query_plan,
    collect_rows,
)

JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)
RECORDS = [
    (1, JAN, "z"),
    (1, FEB, None),
    (1, FEB, "a"),
    (1, None, "z"),
    (2, None, None),
]


def test_keep_latest_returns_entire_row_and_breaks_ties_by_greatest_value(spark):
    df = from_records(spark, RECORDS, "id int, day date, name string")
    assert_rows_equal(
        keep_latest(df, ["id"], ["day"]), [(1, FEB, "a"), (2, None, None)]
    )


def test_keep_latest_allows_column_pruning(spark, tmp_path):
    path = str(tmp_path / "records")
    from_records(spark, RECORDS, "id int, day date, name string").write.parquet(path)
    latest_dates_df = keep_latest(spark.read.parquet(path), ["id"], ["day"]).select(
        "id", "day"
    )
    assert "ReadSchema: struct<id:int,day:date>" in get_query_plan(latest_dates_df)


def test_keep_latest_with_ties_retains_all_tied_rows(spark):
    df = from_records(spark, RECORDS * 2, "id int, day date, name string")
    expected = [(1, FEB, None), (1, FEB, "a"), (2, None, None)] * 2
    assert_rows_equal(keep_latest_with_ties(df, "id", ["day"]), expected)


def test_validity_ends_one_day_before_next_version_starts(spark):
    versions = [
        ("a", FEB, 1),
        ("a", JAN, 2),
        ("a", FEB, 3),
        (None, None, 4),
        (None, MAR, 5),
    ]
    df = from_records(spark, versions, "key string, start date, id int")
    end_dates_df = derive_validity_end(df, "key", "start", "end", ["id"]).select(
        "id", "end"
    )
    end_of_jan = date(2024, 1, 31)
    end_of_feb = date(2024, 2, 29)
    assert_rows_equal(
        end_dates_df,
        [(2, end_of_jan), (1, end_of_jan), (3, None), (4, end_of_feb), (5, None)],
    )


def test_derive_validity_end_avoids_skew_and_matches_lead_window(spark, as_if_large):
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, NULL, id % 3001) AS key",
        "if(id % 13 = 0, NULL, date_add(DATE '2024-01-01', int(id % 7))) AS start",
        "nullif(id % 5, 0) AS detail",
    )
    result_df = derive_validity_end(df, "key", "start", "end", ["detail"])
    next_start = F.lead("start").over(
        Window.partitionBy("key").orderBy("start", "detail")
    )
    assert_rows_equal(
        result_df, collect_rows(df.withColumn("end", F.date_sub(next_start, 1)))
    )
    assert (
        max_partition_fraction(result_df.where("end IS NULL OR end <= start + 7")) < 0.3
    )


def test_as_of_join_matches_version_effective_on_event_date(spark):
    event_dates = [date(2023, 12, 31), JAN, date(2024, 1, 31), FEB, MAR]
    events_df = from_records(
        spark,
        [("a", day) for day in event_dates] + [("b", MAR), (None, MAR)],
        "key string, day date",
    )
    versions_df = from_records(
        spark,
        [
            ("a", JAN, 10),
            ("a", FEB, None),
            ("a", MAR, 30),
            ("a", None, 99),
            (None, JAN, 99),
        ],
        "key string, start date, cost int",
    )
    expected = [
        ("a", day, cost) for day, cost in zip(event_dates, [None, 10, 10, None, 30])
    ]
    assert_rows_equal(
        as_of_join(events_df, versions_df, "key", "day", "start"),
        [*expected, ("b", MAR, None), (None, MAR, None)],
    )
