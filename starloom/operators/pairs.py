"""Exact co-occurrence counts of item pairs, for baskets of any size.

Enumerating a basket's pairs is quadratic in its size, so only small baskets are fully enumerated,
and only after infrequent items are pruned. Large baskets use prefix filtering on the support
threshold (Chaudhuri, Ganti and Kaushik, 2006). If a pair must share s baskets, each item can
exclude its s - 1 largest from candidate generation: neither item excludes the smallest basket that
a frequent pair shares, so the pair is still found there. The excluded baskets are then only probed
for known candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.operators.joins import Lookup, attach, key_set
from starloom.operators.snapshots import observe_metrics, snapshot, stored_snapshot

DEFAULT_CHUNK_SIZE = 200


def find_frequent_pairs(
    df: DataFrame, min_baskets: int, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Find all pairs ``item_a < item_b`` that share at least ``min_baskets`` baskets.

    ``df`` has the columns ``basket`` and ``item``; duplicates and nulls are ignored. Each pair has
    a co-occurrence count ``baskets``, per-item counts ``baskets_a`` and ``baskets_b``, and ``lift``.
    ``chunk_size`` bounds how many items of a basket a task holds at a time, and does not affect
    the result.
    """
    basket_items_df = stored_snapshot(df.select("basket", "item").dropna().distinct())
    sizes_df, basket_observation = observe_metrics(
        basket_items_df.groupBy("basket").agg(F.count("*").alias("size")),
        total=F.count("*"),
    )
    support_df = basket_items_df.groupBy("item").agg(F.count("*").alias("support"))
    large_baskets, frequent_items = run_concurrently(
        df.sparkSession,
        [
            lambda: _to_lookup(sizes_df.where(F.col("size") > chunk_size)),
            lambda: _to_lookup(support_df.where(F.col("support") >= min_baskets)),
        ],
    )
    eligible_df = (
        attach(basket_items_df, frequent_items)
        .where("support IS NOT NULL")
        .select("basket", "item")
    )
    pairs_df = _count_pairs(eligible_df, large_baskets, min_baskets, chunk_size)
    frequent_pairs_df = stored_snapshot(pairs_df.where(F.col("baskets") >= min_baskets))
    support_lookups = [
        frequent_items.renamed(f"item_{side}", f"baskets_{side}") for side in "ab"
    ]
    lift = f"double(baskets) * {basket_observation.get['total']} / (double(baskets_a) * baskets_b)"
    return attach(frequent_pairs_df, *support_lookups).selectExpr(
        "item_a", "item_b", "baskets", "baskets_a", "baskets_b", f"{lift} AS lift"
    )


def _count_pairs(
    basket_items_df: DataFrame, large_baskets: Lookup, min_baskets: int, chunk_size: int
) -> DataFrame:
    """Return exact counts for a superset of the pairs in at least ``min_baskets`` baskets."""
    if large_baskets.table.isEmpty():
        return _sum_pair_counts(_generate_small_basket_pairs(basket_items_df))
    with_size_df = attach(basket_items_df, large_baskets)
    large_basket_items_df = snapshot(with_size_df.where("size IS NOT NULL"))
    excluded_df = snapshot(_get_largest_baskets(large_basket_items_df, min_baskets - 1))
    prefix_df = snapshot(
        large_basket_items_df.join(excluded_df, ["basket", "item"], "left_anti")
    )
    small_basket_pairs_df = _generate_small_basket_pairs(
        with_size_df.where("size IS NULL")
    )
    candidates_df = stored_snapshot(
        _sum_pair_counts(
            small_basket_pairs_df.unionByName(
                _generate_chunked_pairs(prefix_df, chunk_size)
            )
        )
    )
    return _sum_pair_counts(
        candidates_df.unionByName(
            _match_excluded_baskets(candidates_df, excluded_df, large_basket_items_df)
        )
    )


def _to_lookup(aggregated_df: DataFrame) -> Lookup:
    """Build a lookup from an aggregate that is grouped by its first column."""
    return Lookup.computed(aggregated_df, aggregated_df.columns[0], unique=True)


def _sum_pair_counts(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets"))


def _generate_small_basket_pairs(basket_items_df: DataFrame) -> DataFrame:
    # Repartition first: a map-side collect_list adds overhead without reducing the shuffle size.
    return (
        basket_items_df.repartition("basket")
        .groupBy("basket")
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
        .selectExpr("items", "posexplode(items) AS (place, item_a)")
        .selectExpr(
            "item_a",
            "explode(slice(items, place + 2, size(items))) AS item_b",
            "1L AS baskets",
        )
    )


def _get_largest_baskets(basket_items_df: DataFrame, limit: int) -> DataFrame:
    """Return each item's ``limit`` largest baskets. Spark applies the limit before the shuffle."""
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked_df = basket_items_df.withColumn("rank", F.row_number().over(size_window))
    return ranked_df.where(F.col("rank") <= limit).select("basket", "item")


def _generate_chunked_pairs(basket_items_df: DataFrame, chunk_size: int) -> DataFrame:
    """Generate item pairs by chunking each basket and distributing the chunk pairs across tasks."""
    chunk_counts_df = basket_items_df.groupBy("basket").agg(
        F.ceil(F.count("*") / chunk_size).alias("width")
    )
    chunks_df = (
        attach(basket_items_df, _to_lookup(chunk_counts_df))
        .groupBy("basket", "width", F.expr("pmod(xxhash64(item), width) AS chunk"))
        .agg(F.collect_list("item").alias("items"))
    )
    left_df = chunks_df.selectExpr(
        "basket",
        "chunk AS x",
        "explode(sequence(chunk, width - 1)) AS y",
        "items AS x_items",
    )
    right_df = chunks_df.selectExpr(
        "basket", "explode(sequence(0L, chunk)) AS x", "chunk AS y", "items AS y_items"
    )
    return (
        left_df.join(right_df.hint("merge"), ["basket", "x", "y"])
        .selectExpr("x = y AS same_chunk", "explode(x_items) AS one", "y_items")
        .selectExpr("same_chunk", "one", "explode(y_items) AS other")
        .where("NOT same_chunk OR one < other")
        .selectExpr(
            "least(one, other) AS item_a",
            "greatest(one, other) AS item_b",
            "1L AS baskets",
        )
    )


def _match_excluded_baskets(
    candidates_df: DataFrame, excluded_df: DataFrame, basket_items_df: DataFrame
) -> DataFrame:
    """Return a row per candidate pair and basket that has both items but was excluded by either."""
    excluded_by_item = _to_lookup(
        excluded_df.groupBy("item").agg(F.collect_list("basket").alias("aside"))
    )
    excluded_lookups = [
        excluded_by_item.renamed(f"item_{side}", f"aside_{side}") for side in "ab"
    ]
    probes_df = attach(candidates_df, *excluded_lookups).selectExpr(
        "item_a", "item_b", "explode(array_union(aside_a, aside_b)) AS basket"
    )
    membership_lookup = key_set(
        basket_items_df.selectExpr("struct(basket, item) AS member"),
        "member",
        "present",
    )
    for side in "ab":
        keyed_df = probes_df.selectExpr(
            "*", f"struct(basket, item_{side} AS item) AS member"
        )
        probes_df = (
            attach(keyed_df, membership_lookup)
            .where("present")
            .drop("member", "present")
        )
    return probes_df.selectExpr("item_a", "item_b", "1L AS baskets")
