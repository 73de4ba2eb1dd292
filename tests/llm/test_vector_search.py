from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import queries, vector_search
from starloom.llm.specification import NEAREST_VECTORS_SQL
from starloom.llm.vector_search import quantize, top_k
from starloom.sources.records import from_records
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        dot_products = (matrix @ matrix[query_id]).tolist()
        candidates = [
            (-score, vec_id)
            for vec_id, score in enumerate(dot_products)
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def uneven(chance, count):
    """Generate vectors with widely varying norms and most of their variance in a few dimensions."""
    base_vectors = chance.normal(size=(count, 12)) * 300 / np.arange(1, 13)
    return (base_vectors * chance.lognormal(size=(count, 1))).astype(np.int64)


def tied(chance, count):
    """Generate heavily duplicated vectors, with one vector making up a third of the rows."""
    matrix = chance.integers(-1, 2, size=(count, 4))
    matrix[::3] = 1
    return matrix


def huge(chance, count):
    """Generate vectors whose dot products exceed double precision and differ in the last digits."""
    return chance.integers(0, 4, size=(count, 3)) * [0, 1, 1] + [2**30, 0, 0]


@pytest.mark.parametrize(
    ("make", "shard"), [(uneven, 10**6), (uneven, 900), (tied, 300), (huge, 900)]
)
def test_top_k_matches_brute_force(spark, make, shard):
    matrix = make(np.random.default_rng(0), 1_500)
    vectors_df = from_records(spark, enumerate(matrix.tolist()), SCHEMA)
    top_k_df = top_k(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 4, max_shard_values=shard
    )
    assert_rows_equal(top_k_df, brute_force_top_k(matrix, range(0, 1_500, 10), 4))


def test_bounds_prune_most_pairs_before_exact_scoring(monkeypatch):
    matrix = uneven(np.random.default_rng(1), 20_000)
    scored_candidates = []
    shard = vector_search._Vectors(
        np.arange(len(matrix)), matrix, np.linalg.norm(matrix, axis=1)
    )
    original_exact_scores = vector_search._exact_scores
    monkeypatch.setattr(
        vector_search,
        "_exact_scores",
        lambda *args: scored_candidates.extend(args[1]) or original_exact_scores(*args),
    )
    vector_search._search(shard.take(slice(50)), shard, k=5, exclude_self=True)
    assert len(scored_candidates) < 0.03 * 50 * len(matrix)


def test_handles_edge_case_rows(spark):
    rows = [(1, [2, 1]), (2, [1]), (2, [1]), (2, [3]), (5, [])]
    rows += [(3, None), (4, [1, None]), (None, [9])]
    vectors_df = with_conflicting_columns(
        from_records(spark, rows, SCHEMA), "id", "shard", "score"
    )
    queries_df = vectors_df.where("vec_id IN (1, 3, 4)")
    assert_rows_equal(top_k(queries_df, vectors_df, 5), [(1, 1, 2, 6), (1, 2, 5, 0)])
    assert_rows_equal(
        top_k(queries_df, vectors_df, 2, exclude_self=False),
        [(1, 1, 2, 6), (1, 2, 1, 5)],
    )
    assert top_k(queries_df, vectors_df.limit(0), 5).collect() == []
    assert top_k(vectors_df.limit(0), vectors_df, 5).collect() == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [-0.001, 0.5, float("nan"), float("-inf"), None]
    embeddings_df = from_records(spark, [(values,)], "embedding array<float>")
    assert collect_rows(embeddings_df.select(quantize(F.col("embedding"), 256))) == [
        ([-1, 128, *[None] * 3],)
    ]


def test_query_matches_sql_on_sample_data(spark, sample_folder):
    top_k_df = queries.nearest_vectors(spark, sample_folder)
    assert_matches_sql(top_k_df, sample_folder, NEAREST_VECTORS_SQL)
