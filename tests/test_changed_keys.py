"""Tests for filtering rows by changed keys when the key set is too large to broadcast."""

from __future__ import annotations

from dataclasses import replace

import pytest

from starloom.operators import joins, merging
from starloom.operators.merging import KeySet, filter_by_keys, exclude_by_keys
from tests.support import assert_rows_equal


def test_unchanged_keys_are_filtered_before_shuffle(spark, as_if_large, monkeypatch):
    shuffled_row_counts = []

    def spy_attach(df, lookup, **kwargs):
        shuffled_row_counts.append(df.count())
        return joins.attach(df, lookup, **kwargs)

    monkeypatch.setattr(merging, "attach", spy_attach)
    df = spark.range(5000)
    changed_keys = KeySet(spark.range(50), "id")
    assert (
        filter_by_keys(df, changed_keys).count(),
        exclude_by_keys(df, changed_keys).count(),
    ) == (50, 4950)
    assert max(shuffled_row_counts) < 60


@pytest.mark.parametrize(
    "words, kind", [(1, "bigint"), (1024, "bigint"), (1024, "int")]
)
def test_key_filters_handle_hash_collisions_nulls_duplicates_and_narrower_types(
    spark, as_if_large, monkeypatch, words, kind
):
    monkeypatch.setattr(merging, "HASH_WORDS", words)
    df = spark.range(400).selectExpr("id", "nullif(id % 200, 0) AS key")
    large_keys = KeySet(
        spark.range(30).selectExpr(f"{kind}(nullif(id, 0)) AS key"), "key"
    )
    small_keys = KeySet(spark.range(390, 400), "id")
    small_keys.lookup = replace(small_keys.lookup, small=True)
    all_rows = {(row_id, row_id % 200 or None) for row_id in range(400)}
    matched_rows = {
        (row_id, key) for row_id, key in all_rows if row_id % 200 < 30 or row_id >= 390
    }
    assert_rows_equal(filter_by_keys(df, large_keys, small_keys), matched_rows)
    assert_rows_equal(
        exclude_by_keys(df, large_keys, small_keys), all_rows - matched_rows
    )
