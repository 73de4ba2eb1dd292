"""Prune near-duplicate candidates without pairwise comparisons.

A shingle is private if it occurs in only one of the documents. Private shingles add to the union of
any pair but never to its intersection, so two documents can only reach a Jaccard similarity of t if

    private(A) / shared(A) + private(B) / shared(B) <= (1 - t) / t

Pages generated from the same template share most MinHash keys but rarely satisfy this bound.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import Results, map_text_batches
from starloom.llm.minhash import MinHash
from starloom.llm.ragged import Ragged


def find_dissimilar_documents(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ids whose ratio of private to shared shingles exceeds half of the bound.

    ``docs`` must have ``id``, ``text`` and ``n_shingles`` columns. No two returned documents are
    similar to each other. Those that exceed the full bound are flagged ``isolated`` and are not
    similar to any other input row. Ids with multiple rows are excluded. Runtime is linear in the
    text size, and partial aggregation reduces a frequent shingle to one count per task.
    """

    def hash_shingles(texts: Ragged) -> Results:
        return [[hashes.view(np.int64) for hashes in minhash.hashed_sets(texts)]]

    hashed = map_text_batches(
        docs.select("id", "text"), "text", hash_shingles, "shingles array<long>"
    )
    by_shingle = hashed.selectExpr("id", "explode(shingles) AS shingle").groupBy(
        "shingle"
    )
    private = by_shingle.agg(
        F.min("id").alias("id"), F.count("*").alias("holders")
    ).where("holders = 1")
    private_counts = private.groupBy("id").agg(F.count("*").alias("private"))
    sizes = docs.groupBy("id").agg(
        F.max("n_shingles").alias("size"), F.count("*").alias("texts")
    )

    scaled_private = minhash.percent * F.col("private")
    bound = (100 - minhash.percent) * (F.col("size") - F.col("private"))
    stats = sizes.where("texts = 1").join(private_counts, "id")
    return stats.where(2 * scaled_private > bound).select(
        "id", (scaled_private > bound).alias("isolated")
    )
