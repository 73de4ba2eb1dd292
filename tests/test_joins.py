from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators.checks import find_foreign_key_violations
from starloom.operators.joins import (
    BROADCAST_LIMIT_CONF,
    SAMPLE_FRACTION_CONF,
    Lookup,
    attach,
)
from starloom.operators.snapshots import stored_snapshot
from tests.support import (
    assert_rows_equal,
    max_partition_fraction,
    get_query_plan,
    collect_rows,
    settings,
)


def make_skewed_df(spark, hot_key="7"):
    """Return 6000 rows: a third are duplicates of one row; a tenth of the rest have keys >= 900."""
    return spark.range(0, 6000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 1000) AS key", "if(id % 3 = 0, 0, id) AS line"
    )


def make_lookup_df(spark):
    """Return a lookup table with keys 0 to 899, the first 100 duplicated, and one null key."""
    return spark.range(1001).selectExpr(
        "if(id < 1000, id % 900, NULL) AS key", "id AS detail"
    )


def test_lookup_within_size_limit_is_broadcast(spark):
    lookup = Lookup.computed(make_lookup_df(spark), "key")
    joined_df = attach(make_skewed_df(spark), lookup)
    assert lookup.small
    assert "hashpartitioning" not in get_query_plan(joined_df)
    assert_rows_equal(
        joined_df,
        collect_rows(make_skewed_df(spark).join(make_lookup_df(spark), "key", "left")),
    )


def test_size_estimate_includes_string_bytes(spark):
    long_strings_df = spark.range(10).selectExpr(
        "id AS key", "repeat('x', 10000) AS text"
    )
    with settings(spark, {BROADCAST_LIMIT_CONF: "50000"}):
        assert Lookup.computed(long_strings_df.select("key"), "key").small
        assert not Lookup.computed(long_strings_df, "key").small


def test_highly_compressed_large_lookup_is_not_broadcast(spark):
    duplicates_df = stored_snapshot(
        spark.range(4_000_000).selectExpr("'K1' AS key", "'Peru' AS place")
    )
    assert not Lookup.stored(duplicates_df, "key").small
    assert Lookup.stored(stored_snapshot(duplicates_df.limit(1000)), "key").small


def test_left_side_hot_key_is_spread_across_partitions(spark, as_if_large):
    df = make_skewed_df(spark)
    lookup_df = make_lookup_df(spark)
    joined_df = attach(df, Lookup.stored(lookup_df, "key"))
    baseline_df = df.join(lookup_df, "key", "left")
    assert joined_df.columns == baseline_df.columns
    assert_rows_equal(joined_df, collect_rows(baseline_df))
    assert max_partition_fraction(baseline_df) > 0.5
    assert max_partition_fraction(joined_df) < 0.3


def test_null_keys_are_spread_across_partitions_and_never_match(spark, as_if_large):
    df = make_skewed_df(spark, hot_key="NULL")
    lookup_df = make_lookup_df(spark)
    joined_df = attach(df, Lookup.stored(lookup_df, "key"))
    assert_rows_equal(joined_df, collect_rows(df.join(lookup_df, "key", "left")))
    assert max_partition_fraction(joined_df) < 0.3


def test_lookup_side_hot_key_is_spread_across_partitions(spark, as_if_large):
    df = spark.range(1200).selectExpr("id AS key", "id AS detail")
    lookup_df = make_skewed_df(spark)
    joined_df = attach(df, Lookup.stored(lookup_df, "key"))
    assert_rows_equal(joined_df, collect_rows(df.join(lookup_df, "key", "left")))
    assert max_partition_fraction(joined_df) < 0.3


def test_hot_key_on_both_sides_emits_each_pair_once(spark, as_if_large):
    df = spark.range(150).selectExpr("if(id < 60, 1, id) AS key", "id % 5 AS line")
    lookup_df = spark.range(90).selectExpr(
        "if(id < 40, 1, id) AS key", "id % 3 AS detail"
    )
    joined_df = attach(df, Lookup.stored(lookup_df, "key"))
    assert_rows_equal(joined_df, collect_rows(df.join(lookup_df, "key", "left")))


def test_uniform_keys_are_joined_without_salting(spark, as_if_large):
    df = spark.range(6000).selectExpr("id % 1000 AS key", "id AS line")
    joined_df = attach(df, Lookup.stored(make_lookup_df(spark), "key"))
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_rows_equal(
        joined_df, collect_rows(df.join(make_lookup_df(spark), "key", "left"))
    )


def test_lookup_over_size_limit_is_not_auto_broadcast(spark):
    df = spark.range(6000).selectExpr("id % 1000 AS key", "id AS line")
    with settings(spark, {BROADCAST_LIMIT_CONF: "100", SAMPLE_FRACTION_CONF: "1"}):
        assert "Broadcast" not in get_query_plan(
            attach(df, Lookup.computed(make_lookup_df(spark), "key"))
        )


def test_struct_keys_treat_null_fields_as_equal(spark, as_if_large):
    df = make_skewed_df(spark, hot_key="NULL").select(
        F.struct("key").alias("key"), "line"
    )
    lookup_df = make_lookup_df(spark).select(F.struct("key").alias("key"), "detail")
    joined_df = attach(df, Lookup.computed(lookup_df, "key"))
    assert joined_df.where("key.key IS NULL AND detail = 1000").count() == 2000


def test_lookup_of_known_size_uses_hash_join_with_bounded_partition_size(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("starloom.operators.joins.HASHED_BYTES_PER_TASK", 1200)
    df = make_skewed_df(spark)
    lookup_df = make_lookup_df(spark)
    joined_df = attach(df, Lookup.computed(lookup_df, "key"))
    assert "Sort" not in get_query_plan(joined_df)
    assert joined_df.select(F.spark_partition_id()).distinct().count() == 21
    assert_rows_equal(joined_df, collect_rows(df.join(lookup_df, "key", "left")))


def test_skewed_lookup_of_known_size_avoids_shuffled_hash_join(spark, as_if_large):
    df = make_lookup_df(spark)
    lookup_df = make_skewed_df(spark)
    joined_df = attach(df, Lookup.computed(lookup_df, "key"))
    assert "ShuffledHashJoin" not in get_query_plan(joined_df)
    assert_rows_equal(joined_df, collect_rows(df.join(lookup_df, "key", "left")))


def test_foreign_key_check_avoids_sort(spark, as_if_large):
    df = make_skewed_df(spark)
    violations_df = find_foreign_key_violations(
        df, {"key": make_lookup_df(spark).select("key")}
    )
    assert "Sort" not in get_query_plan(violations_df)
    assert_rows_equal(violations_df, collect_rows(df.where("key >= 900")))
