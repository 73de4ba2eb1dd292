"""Batched, out-of-order and replayed merges produce the same result as a single merge."""

from __future__ import annotations

from datetime import datetime

import pytest
from starloom.jobs.customer_keys import assign_customer_keys, read_customer_keys
from starloom.jobs.silver import load_silver
from starloom.sources.feeds import CUSTOMERS, LOCATIONS, PRODUCTS, SALES, read_raw_layer
from starloom.sources.records import from_records
from tests.support import assert_rows_equal


def test_surrogate_keys_are_stable_across_loads(spark, warehouse):
    def make_batch_df(*records):
        return from_records(spark, records, "cst_id bigint, delivered_at timestamp_ntz")

    monday, tuesday, friday = (datetime(2026, 1, day) for day in (5, 6, 9))
    full_load_df = from_records(spark, [(50,), (20,), (20,), (None,)], "cst_id bigint")
    first_batch_df = make_batch_df(
        (7, tuesday), (90, monday), (3, tuesday), (90, tuesday), (20, monday)
    )
    for batch_df in (
        full_load_df,
        first_batch_df,
        first_batch_df,
        make_batch_df((1, friday), (7, friday)),
        full_load_df,
    ):
        assign_customer_keys(warehouse, batch_df)
    assert_rows_equal(
        read_customer_keys(warehouse),
        [
            (20, 1, None),
            (50, 2, None),
            (90, 3, monday),
            (3, 4, tuesday),
            (7, 5, tuesday),
            (1, 6, friday),
        ],
    )
