from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators import key_blocks
from starloom.operators.joins import BROADCAST_LIMIT_CONF, Lookup, attach
from starloom.operators.ordering import add_row_numbers
from starloom.plans.silver import build_silver_view
from starloom.plans.star import DerivedStar
from starloom.sources import feeds
from tests.support import (
    AS_OF,
    assert_rows_equal,
    get_query_plan,
    make_raw_layer,
    collect_rows,
    settings,
)

EXTREME_IDS_EXPR = f"CASE n WHEN 2 THEN {2**63 - 1} WHEN 3 THEN {-(2**63)} ELSE n END"


@pytest.fixture(autouse=True)
def room_for_a_thousand_plain_rows(spark):
    with settings(spark, {BROADCAST_LIMIT_CONF: "24000"}):
        yield


def build_and_verify_lookup(spark, id_expr):
    """Compress a lookup of IDs with gaps, duplicates and a null; verify it against a left join."""
    numbers_df = spark.range(-1500, 1500).selectExpr("nullif(id, 1) AS n")
    repeat_count_expr = "CASE WHEN n % 7 = 0 THEN 0 WHEN n % 64 = 0 THEN 3 WHEN n % 50 = 0 THEN 2 ELSE 1 END"
    ids_df = numbers_df.selectExpr(
        f"explode(array_repeat({id_expr}, {repeat_count_expr})) AS id"
    )
    lookup_df = add_row_numbers(ids_df, ["id"], "key")
    df = numbers_df.selectExpr("n AS line", f"{id_expr} AS id").union(
        spark.sql("SELECT 0, 77777")
    )
    lookup = key_blocks.compress_lookup(Lookup.computed(lookup_df, "id"))
    joined_df = attach(df, lookup)
    expected_df = df.join(lookup_df, "id", "left")
    assert joined_df.dtypes == expected_df.dtypes
    assert_rows_equal(joined_df, collect_rows(expected_df))
    return lookup


@pytest.mark.parametrize("spelling", ["n", "n * 1000003", EXTREME_IDS_EXPR])
def test_compression_fits_oversized_lookup_in_broadcast_limit_and_preserves_keys(
    spark, spelling
):
    assert build_and_verify_lookup(spark, spelling).small


@pytest.mark.parametrize("spelling", ["xxhash64(n)", "if(n < 1400, 5, n)"])
def test_sparse_or_heavily_duplicated_ids_fall_back_to_shuffle_join(spark, spelling):
    assert not build_and_verify_lookup(spark, spelling).small


def test_large_customer_key_lookup_does_not_shuffle_order_lines(spark):
    lines = [{"sls_ord_num": f"SO{n}", "sls_cust_id": n} for n in (0, 4, 5997)]
    seed_layer = make_raw_layer(spark, {feeds.CUSTOMERS: [{}], feeds.SALES: lines})
    raw_dfs = {feed: seed_layer(feed) for feed in feeds.FEEDS}
    customer_ids = F.expr("explode(sequence(0L, 5997L, 3L))")
    raw_dfs[feeds.CUSTOMERS] = raw_dfs[feeds.CUSTOMERS].withColumn(
        "cst_id", customer_ids
    )
    star = DerivedStar(spark, build_silver_view(raw_dfs.get, AS_OF))
    fact_df = star.sales("order_number", "customer_key")
    assert "Exchange\n" not in get_query_plan(fact_df).replace("BroadcastExchange", "")
    assert_rows_equal(fact_df, [("SO0", 1), ("SO4", None), ("SO5997", 2000)])
