from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators import grouping
from starloom.plans.reports import REPORTS
from tests.support import AS_OF, assert_rows_equal, get_query_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third a null key."""
    return spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 + id % 100 END AS key",
        "string(nullif(id % 701, 5)) AS one",
        "nullif(id % 499, 7) AS other",
        "id AS amount",
    )


def test_hot_keys_are_split_into_buckets_with_additive_distinct_counts(
    skewed, as_if_large
):
    distinct_columns = {"ones": "one", "others": "other"}
    subtotals_df = grouping.GroupingStrategy(skewed, "key").subtotals(
        skewed, distinct_columns, total=F.sum("amount"), lines=F.count("amount")
    )
    baseline_aggs = (
        *map(F.count_distinct, distinct_columns.values()),
        F.sum("amount"),
        F.count("*"),
    )
    assert_rows_equal(
        subtotals_df.groupBy("key").sum(*distinct_columns, "total", "lines"),
        collect_rows(skewed.groupBy("key").agg(*baseline_aggs)),
    )
    assert subtotals_df.agg(F.max("lines")).first()[0] < 6000 / 8


@pytest.mark.parametrize("name", REPORTS)
def test_report_distinct_counts_avoid_expand_node(stored_star, name):
    assert "Expand" not in get_query_plan(REPORTS[name](stored_star, AS_OF))


def test_partition_and_bucket_counts_scale_with_row_count(
    skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)
    strategy = grouping.GroupingStrategy(skewed, "key")
    subtotals_df = strategy.subtotals(skewed, {"ones": "one"}, lines=F.count("amount"))
    by_partition = subtotals_df.select(
        F.spark_partition_id().alias("task"), "lines"
    ).groupBy("task")
    partition_sizes = [
        row_count for _, row_count in by_partition.sum("lines").collect()
    ]
    assert (
        sum(partition_sizes) == 6000
        and len(partition_sizes) > 40
        and max(partition_sizes) < 500
    )
