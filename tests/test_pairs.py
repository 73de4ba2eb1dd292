from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from starloom.operators.pairs import find_frequent_pairs
from starloom.sources.records import from_records
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("min_baskets", "chunk_size"), [(3, 100), (3, 4), (1, 4), (5, 12)]
)
def test_pair_counts_match_brute_force_for_any_chunk_size(
    spark, min_baskets, chunk_size
):
    rng = random.Random(1)
    sizes = [1, 2, 2, 3, 3, 4] * 20 + [5, 9, 9, 14, 25, 25, 40]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    duplicate_and_null_rows = [*basket_items[:30], (None, 1), (None, 2), (0, None)]
    df = from_records(
        spark, basket_items + duplicate_and_null_rows, "basket int, item int"
    )
    pairs_df = find_frequent_pairs(df, min_baskets, chunk_size)
    item_counts = Counter(item for _, item in basket_items)
    assert_rows_equal(
        pairs_df,
        [
            (
                a,
                b,
                pair_count,
                item_counts[a],
                item_counts[b],
                pair_count * len(baskets) / (item_counts[a] * item_counts[b]),
            )
            for (a, b), pair_count in pair_counts.items()
            if pair_count >= min_baskets
        ],
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    """Enumerating all pairs in the two large baskets would produce ten billion rows."""
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    small_baskets_df = from_records(
        spark, [(2, 5), (2, 9), (3, 5), (3, 9), (3, 8), (3, -1)], "b long, i long"
    )
    pairs_df = find_frequent_pairs(large_baskets_df.union(small_baskets_df), 3).select(
        "item_a", "item_b", "baskets"
    )
    assert_rows_equal(pairs_df, [(5, 9, 4), (5, 8, 3), (8, 9, 3)])
