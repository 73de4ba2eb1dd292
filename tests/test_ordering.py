from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starloom.operators.ordering import add_row_numbers
from tests.support import max_partition_fraction, get_query_plan, collect_rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_and_running_totals_follow_global_order(
    spark, as_if_large, partitions
):
    df = spark.range(0, 3000, numPartitions=partitions).selectExpr(
        "if(id % 11 = 0, NULL, id * 7919 % 500) AS value",
        "id",
        "nullif(id % 9 - 4, 0) AS amount",
    )
    numbered_df = add_row_numbers(
        df, [F.desc("value"), "id"], "place", {"so_far": "amount"}
    )

    sorted_rows = sorted(
        collect_rows(df), key=lambda r: (r[0] is None, -(r[0] or 0), r[1])
    )
    running_totals = accumulate(amount or 0 for _, _, amount in sorted_rows)
    expected = [
        (*row, n, total)
        for n, (row, total) in enumerate(zip(sorted_rows, running_totals), start=1)
    ]
    assert collect_rows(numbered_df.orderBy("place")) == expected
    assert "SinglePartition" not in get_query_plan(numbered_df)


def test_duplicate_rows_get_consecutive_numbers_without_partition_skew(
    spark, as_if_large
):
    df = spark.range(0, 4000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id) AS value"
    )
    numbered_df = add_row_numbers(df, ["value"], "place")
    duplicates_df = numbered_df.where("value = -1")
    assert sorted(row.place for row in duplicates_df.collect()) == list(range(1, 2001))
    assert max_partition_fraction(numbered_df) < 0.25


def test_empty_input_returns_no_rows_with_expected_schema(spark):
    numbered_df = add_row_numbers(spark.range(0), ["id"], "place", {"so_far": "id"})
    assert numbered_df.dtypes == [
        ("id", "bigint"),
        ("place", "bigint"),
        ("so_far", "bigint"),
    ]
    assert numbered_df.isEmpty()
