"""Find signatures that share a key without enumerating candidate pairs.

Signatures that share a key form a bucket. A skewed bucket may hold a large part of the corpus, so
buckets are always split across tasks or reduced with a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.minhash import MinHash
from starloom.llm.ragged import Ragged
from starloom.operators.snapshots import stored_snapshot

# Buckets are joined in pieces of at most this many rows to limit skew.
PIECE_ROWS = 256


class Buckets:
    """LSH buckets for the keys shared by multiple (``id``, ``signature``) rows."""

    def __init__(self, signatures: DataFrame, scheme: MinHash) -> None:
        def generate_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = scheme.keys(scheme.matrix(Ragged.from_texts(batch["signature"])))
                ids = np.repeat(batch["id"].to_numpy(), keys.shape[1])
                yield pa.record_batch({"key": keys.ravel(), "id": ids})

        keys = signatures.select("id", "signature").mapInArrow(
            generate_keys, "key long, id long"
        )
        shared_keys = keys.orderBy("key", "id").mapInArrow(
            _drop_singleton_keys, "key long, piece long, id long, mates long"
        )
        centrality = F.sum("mates").over(Window.partitionBy("id")).alias("centrality")
        self._members = stored_snapshot(
            shared_keys.select("key", "piece", "id", centrality)
        )

    def anchors(self) -> DataFrame:
        """Map each ``id`` that shares a key to its ``anchor``, the most central id in its buckets.

        Variants of a text therefore cluster around one anchor, the one most similar to the others.
        """
        bucket_anchors = self._with_summary(
            self._members, F.max(F.struct("centrality", "id"))
        )
        return bucket_anchors.groupBy("id").agg(F.max("summary")["id"].alias("anchor"))

    def partners(self, groups: DataFrame) -> DataFrame:
        """Given each id's ``group``, pair each ``id`` with every ``partner`` group in its buckets."""
        summaries = self._with_summary(
            self._members.join(groups, "id"), F.collect_set("group")
        )
        distinct = F.array_distinct(F.flatten(F.collect_set("summary")))
        return (
            summaries.groupBy("id")
            .agg(distinct.alias("all"))
            .selectExpr("id", "explode(all) partner")
        )

    def _with_summary(self, members: DataFrame, aggregate: Column) -> DataFrame:
        """Aggregate each bucket of two or more rows and join the result to its members by piece."""
        buckets = members.groupBy("key").agg(
            aggregate.alias("summary"),
            F.expr("count(*) size"),
            F.expr("collect_set(piece) pieces"),
        )
        pieces = buckets.where("size > 1").selectExpr(
            "key", "explode(pieces) piece", "summary"
        )
        return self._members.join(pieces.hint("merge"), ["key", "piece"]).select(
            "id", "summary"
        )


def _drop_singleton_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows whose key occurs only once. The input must be sorted by key.

    The first and last rows of each batch are always kept, because their keys may span batches.
    """
    for batch in batches:
        keys = batch["key"].to_numpy()
        ids = batch["id"].to_numpy()
        run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        run_lengths = np.diff(run_starts, append=len(keys))
        rows = np.arange(len(keys))
        peer_counts = np.repeat(run_lengths - 1, run_lengths)
        pieces = ids[rows - (rows - np.repeat(run_starts, run_lengths)) % PIECE_ROWS]
        keep_mask = peer_counts > 0
        keep_mask[[0, -1]] = True
        members = pa.record_batch(
            {"key": keys, "piece": pieces, "id": ids, "mates": peer_counts}
        )
        yield members.filter(keep_mask)
