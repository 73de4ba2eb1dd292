"""Exact top-k inner product search, with pruning based on FEXIPRO (Li et al., 2017).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard for one block, scanning vectors by descending norm and pruning on two bounds:

* No later score can exceed ``|query| * |vector|``, so a query stops once its k-th score is higher.
* In the basis of the shard's singular vectors, the leading coordinates dominate the inner product.
  By Cauchy-Schwarz, the remaining coordinates add at most the product of the residual norms.

The bounds only select candidate pairs. Scores use integer arithmetic, so they are exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import column, prepare_workers
from starloom.llm.ragged import Ragged
from starloom.session import get_shuffle_partitions

MAX_SHARD_VALUES = 2**21
MIN_SHARD_ROWS = 1_024
STRIP_ROWS = 256
QUERY_BATCH_SIZE = 512
SCORING_BATCH_VALUES = 2**20

# Partial inner products use the coordinates that capture this fraction of a shard's squared norm.
HEAD_ENERGY = 0.85

# Bounds are relaxed by this fraction of ``|query| * |vector|``, well above any rounding error.
BOUND_TOLERANCE = 1e-9

HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is not a valid int64."""
    scaled = F.transform(vector, lambda component: component.cast("double") * scale)
    return F.transform(
        scaled, lambda value: F.when(F.abs(value) < 2.0**63, F.floor(value))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    key: str = "vec_id",
    vector_col: str = "vector",
    exclude_self: bool = True,
    max_shard_values: int = MAX_SHARD_VALUES,
) -> DataFrame:
    """Return the ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Both inputs need an integer id and an integer array; other columns are ignored. Ties go to the
    smaller id. Rows with a null id, array or component are dropped. Shorter arrays are zero-padded.
    Rows that share an id are deduplicated, keeping the highest score. A query with no candidates
    returns no rows. Scores that could overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = vectors.sparkSession
    prepare_workers(spark)
    queries = _select_valid_vectors(queries, key, vector_col)
    vectors = _select_valid_vectors(vectors, key, vector_col)
    (n_queries, query_width), (n_vectors, width) = _shape(queries), _shape(vectors)
    width = max(query_width, width, 1)
    rows_per_partition = max(max_shard_values // width, 1)
    n_blocks = n_queries // rows_per_partition + 1
    parallelism = min(n_vectors // MIN_SHARD_ROWS, get_shuffle_partitions(spark))
    n_shards = max(n_vectors // rows_per_partition + 1, parallelism)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search(
            _Vectors.of(block, width), _Vectors.of(shard, width), k, exclude_self
        )

    hits = (
        _replicate_to_grid(queries, ("block", n_blocks), ("shard", n_shards))
        .groupBy("block", "shard")
        .cogroup(
            _replicate_to_grid(
                vectors, ("shard", n_shards), ("block", n_blocks)
            ).groupBy("block", "shard")
        )
        .applyInArrow(search_shard, HIT_SCHEMA)
    )
    hits_by_pair = hits.repartition("query_id").groupBy("query_id", "vec_id")
    max_scores = hits_by_pair.agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _select_valid_vectors(rows: DataFrame, key: str, vector_col: str) -> DataFrame:
    typed = rows.select(
        column(key).cast("long"), column(vector_col).cast("array<long>")
    )
    return typed.toDF("id", "vector").where(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )


def _shape(rows: DataFrame) -> tuple[int, int]:
    return tuple(rows.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first())


def _replicate_to_grid(
    rows: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> DataFrame:
    """Hash-partition rows along one grid axis and replicate them along the other."""
    bucketed = rows.withColumn(
        hash_axis[0], F.pmod(F.xxhash64("id", "vector"), hash_axis[1]).cast("int")
    )
    return bucketed.withColumn(
        replica_axis[0], F.explode(F.sequence(F.lit(0), F.lit(replica_axis[1] - 1)))
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> _Vectors:
        vectors = Ragged.from_lists(table["vector"].combine_chunks())
        values = np.zeros((len(vectors), width), np.int64)
        values[np.arange(width) < vectors.lengths[:, None]] = vectors.values
        return cls(table["id"].to_numpy(), values, np.linalg.norm(values, axis=1))

    def take(self, rows: np.ndarray | slice) -> _Vectors:
        return _Vectors(*(field[rows] for field in self))

    def bounding(self, head: np.ndarray, tail: np.ndarray) -> np.ndarray:
        """Return reduced vectors whose inner products are upper bounds on the scores.

        Each bound is the sum of the partial inner product, the residual bound and the tolerance.
        """
        residuals = np.linalg.norm(self.values @ tail, axis=1)
        return np.column_stack(
            [self.values @ head, residuals, self.lengths * BOUND_TOLERANCE**0.5]
        )


def _search(block: _Vectors, shard: _Vectors, k: int, exclude_self: bool) -> pa.Table:
    shard = shard.take(np.lexsort((shard.ids, -shard.lengths)))
    head, tail = _principal_axes(shard.values.astype(float))
    shard_bounds = shard.bounding(head, tail)
    results = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(block.ids), QUERY_BATCH_SIZE):
        queries = block.take(slice(offset, offset + QUERY_BATCH_SIZE))
        hits = _scan(
            queries, queries.bounding(head, tail), shard, shard_bounds, k, exclude_self
        )
        results.append([queries.ids[hits[0]], hits[1], hits[2]])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _principal_axes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the right singular vectors, split into leading and residual axes."""
    axes, energies, _ = np.linalg.svd(values.T @ values)
    n_leading = np.searchsorted(np.cumsum(energies), HEAD_ENERGY * energies.sum()) + 1
    return axes[:, :n_leading], axes[:, n_leading:]


def _scan(
    queries: _Vectors,
    query_bounds: np.ndarray,
    shard: _Vectors,
    shard_bounds: np.ndarray,
    k: int,
    exclude_self: bool,
) -> np.ndarray:
    """Return the top-k hits as an array with three rows: query index, vector id and score."""
    hits = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    for offset in range(0, len(shard.ids), STRIP_ROWS):
        active = np.flatnonzero(
            queries.lengths * shard.lengths[offset] * (1 + BOUND_TOLERANCE)
            >= thresholds
        )
        if not len(active):
            break
        bounds = query_bounds[active] @ shard_bounds[offset : offset + STRIP_ROWS].T
        query_rows, shard_rows = np.nonzero(bounds >= thresholds[active, None])
        query_rows = active[query_rows]
        shard_rows = offset + shard_rows
        if exclude_self:
            not_self = queries.ids[query_rows] != shard.ids[shard_rows]
            query_rows = query_rows[not_self]
            shard_rows = shard_rows[not_self]

        scores = _exact_scores(queries, query_rows, shard, shard_rows)
        new_hits = np.array([query_rows, shard.ids[shard_rows], scores])[
            :, scores >= thresholds[query_rows]
        ]
        hits, ranks = _top_k_hits(np.hstack([hits, new_hits]), k)
        thresholds[hits[0, ranks == k]] = hits[2, ranks == k]
    return hits


def _exact_scores(
    queries: _Vectors, askers: np.ndarray, shard: _Vectors, rows: np.ndarray
) -> np.ndarray:
    if (
        queries.lengths[askers] * shard.lengths[rows] * (1 + BOUND_TOLERANCE) >= 2.0**63
    ).any():
        raise OverflowError("The vectors are too long for 64-bit scores.")
    scores = np.empty(len(rows), np.int64)
    batch_size = SCORING_BATCH_VALUES // shard.values.shape[1] + 1
    for offset in range(0, len(rows), batch_size):
        batch = slice(offset, offset + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", queries.values[askers[batch]], shard.values[rows[batch]]
        )
    return scores


def _top_k_hits(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top-k hits and their ranks, keeping the highest score per vector id."""
    hits = hits[:, np.lexsort((-hits[2], hits[1], hits[0]))]
    hits = hits[:, np.diff(hits[:2], prepend=-1).any(axis=0)]
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) + 1
    return hits[:, ranks <= k], ranks[ranks <= k]
