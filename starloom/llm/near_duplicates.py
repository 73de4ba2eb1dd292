"""Cluster documents whose word shingle sets are similar, directly or transitively.

1. An aggregate deduplicates documents with identical sets, leaving one representative per set.
2. A multi-index Hamming join on MinHash signatures finds candidates among the representatives and
   groups them by anchor.
3. Members of very large groups are compared with their anchor in blocks. Those connected to it form
   a core, which needs no further internal comparisons. This step is linear in the group size.
4. If many documents remain outside a core, such as pages generated from one template, those with
   too many unique shingles to match are pruned. This step is exact and also linear.
5. Each candidate is compared with the blocks of the groups it shares a key with. A task takes two
   blocks, filters by signature distance, verifies on the full sets, and emits one edge per document.
6. The connected components of these edges are the clusters.

No bucket, group or candidate list is capped, and no task holds more than two blocks.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import column, map_text_batches
from starloom.llm.hamming_join import Buckets
from starloom.llm.minhash import SKETCH_SCHEMA, MinHash
from starloom.llm.private_shingles import find_dissimilar_documents
from starloom.llm.ragged import Ragged
from starloom.operators.components import connected_components
from starloom.operators.joins import Lookup, attach
from starloom.operators.snapshots import materialize_result, stored_snapshot

BLOCK_BYTES = 1024 * 1024

# Above this many blocks, counting a group's shingles shuffles less data than comparing its blocks.
CROWD_BLOCKS = 8

# A group is keyed by its anchor and one of these ``ring`` values. CORE members are already
# connected, and no two REMOTE documents can match each other.
CORE, LOOSE, REMOTE = range(3)


def near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    key: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the smallest id in the document's cluster, and that document is kept.
    Matching ignores ASCII case. A text that is null or has no words matches nothing. Neither does a
    row with a null id, which is kept and has a null component. Duplicate rows get the same result;
    different texts with the same id may be treated as one document. Other columns are ignored.
    """
    texts = docs.select(
        column(key).cast("long").alias("id"), column(text_col).alias("text")
    )

    def assign_components() -> DataFrame:
        sketches = stored_snapshot(_with_sketches(texts, scheme).drop("text"))
        by_digest = sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy(
            "digest", "signature"
        )
        representatives = stored_snapshot(by_digest.agg(F.min("id").alias("id")))
        edges = _find_verified_edges(
            texts, Buckets(representatives, scheme), scheme, block_bytes
        )

        roots = connected_components(edges).toDF("id", "root").hint("merge")
        components = representatives.join(roots, "id", "left").selectExpr(
            "digest", "nvl(root, id) AS root"
        )
        return attach(
            sketches.drop("signature"),
            Lookup(components, "digest", small=False, unique=True),
        ).select(
            F.col("id").alias(key),
            "n_shingles",
            F.expr("nvl2(id, nvl(root, id), NULL) AS component_id"),
            F.expr("nvl(root = id, true) AS kept"),
        )

    return materialize_result(docs.sparkSession, assign_components)


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per kept id, plus every row with a null id, preserving all columns."""
    labels = near_duplicates(docs, scheme, key, text_col).toDF(
        "id", "size", "component", "kept"
    )
    by_id = (
        labels.dropna()
        .groupBy("id")
        .agg(F.expr("bool_or(kept) kept"), F.expr("count(*) n"))
    )
    duplicates = Lookup.computed(
        by_id.where("NOT kept OR n > 1").drop("n"), "id", unique=True
    )

    rows = docs.select(column(key).cast("long").alias("id"), F.struct("*").alias("row"))
    flagged = attach(rows, duplicates)
    deduped = flagged.where("kept IS NULL").select("row")
    if not duplicates.table.where("kept").isEmpty():
        longest = F.max_by(
            "row", F.struct(F.length(F.col("row")[text_col]), F.col("row")[text_col])
        )
        deduped = deduped.union(
            flagged.where("kept").groupBy("id").agg(longest).drop("id")
        )
    return deduped.select("row.*")


def _with_sketches(texts: DataFrame, scheme: MinHash) -> DataFrame:
    return map_text_batches(texts, "text", scheme.sketch, SKETCH_SCHEMA)


def _find_verified_edges(
    texts: DataFrame, buckets: Buckets, scheme: MinHash, block_bytes: int
) -> DataFrame:
    """Return verified edges that connect every similar pair of representatives."""
    anchored = attach(texts, Lookup.computed(buckets.anchors(), "id", unique=True))
    candidates = _with_sketches(anchored.where("anchor IS NOT NULL").distinct(), scheme)
    sized = candidates.withColumn(
        "bytes", F.octet_length("text") + F.octet_length("signature")
    )
    candidates = stored_snapshot(sized.where("n_shingles > 0").drop("digest"))

    core_edges = stored_snapshot(
        _confirmed(_tiles_around_anchors(candidates, block_bytes), scheme)
    )
    groups = candidates.join(core_edges, "id", "left").selectExpr(
        "id",
        f"struct(anchor, if(reached_from = anchor, {CORE}, {LOOSE}) AS ring) AS group",
    )
    groups = _prune_groups(
        candidates, stored_snapshot(groups), buckets, scheme, block_bytes
    )
    tiles = _tiles_between_groups(candidates, groups, buckets, block_bytes)
    return core_edges.union(_confirmed(tiles, scheme))


def _prune_groups(
    candidates: DataFrame,
    groups: DataFrame,
    buckets: Buckets,
    scheme: MinHash,
    block_bytes: int,
) -> DataFrame:
    """Drop isolated members of large LOOSE groups and move other dissimilar members to REMOTE.

    Shingles are counted over each large group and all documents that share a key with it.
    """
    loose = candidates.join(groups.where(F.col("group.ring") == LOOSE), "id")
    oversized = _block_counts(loose, "group", block_bytes).where(
        F.col("blocks") > CROWD_BLOCKS
    )
    large_groups = Lookup.computed(
        oversized.selectExpr("group", "true AS crowded"), "group", unique=True
    )
    if large_groups.table.isEmpty():
        return groups

    partners = attach(
        buckets.partners(groups).toDF("id", "group"), large_groups, keys_like=groups
    )
    dissimilar = find_dissimilar_documents(
        candidates.join(partners.where("crowded"), "id", "semi"), scheme
    )
    flagged = attach(groups, large_groups).join(dissimilar, "id", "left")
    ring = F.expr(f"if(crowded AND isolated IS NOT NULL, {REMOTE}, group.ring)")
    retained = flagged.where("(crowded AND isolated) IS NOT TRUE")
    return stored_snapshot(
        retained.select("id", F.col("group").withField("ring", ring).alias("group"))
    )


def _block_counts(candidates: DataFrame, group: str, block_bytes: int) -> DataFrame:
    return candidates.groupBy(group).agg(
        F.ceil(F.sum("bytes") / block_bytes).alias("blocks")
    )


def _assign_block() -> Column:
    return F.pmod(F.xxhash64("id"), "blocks").alias("block")


def _explode_blocks() -> Column:
    return F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block")


def _tiles_around_anchors(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles that pair each block of a multi-block group with the group's anchor."""
    oversized = _block_counts(candidates, "anchor", block_bytes).where("blocks > 1")
    large_groups = Lookup.computed(oversized, "anchor", unique=True)
    members = attach(candidates, large_groups).where(
        "blocks IS NOT NULL AND id != anchor"
    )
    anchors = attach(candidates.withColumn("anchor", F.col("id")), large_groups)
    rows = members.select("*", _assign_block()).union(
        anchors.select("*", _explode_blocks())
    )
    return rows.selectExpr("*", "struct(anchor, block) AS tile", "id = anchor AS side")


def _tiles_between_groups(
    candidates: DataFrame, groups: DataFrame, buckets: Buckets, block_bytes: int
) -> DataFrame:
    """Replicate each candidate once per block of every group that it shares a key with."""
    grouped = candidates.join(groups, "id")
    sizes = Lookup.computed(
        _block_counts(grouped, "group", block_bytes), "group", unique=True
    )
    members = attach(grouped, sizes, keys_like=groups)
    members = members.withColumn("own", F.struct("group", _assign_block()))
    partners = attach(
        buckets.partners(groups).toDF("id", "group"), sizes, keys_like=groups
    )
    partner_blocks = partners.select("*", _explode_blocks()).selectExpr(
        "id", "struct(group, block) AS other"
    )
    same_core = F.expr(f"own.group = other.group AND own.group.ring = {CORE}")
    both_remote = F.expr(f"own.group.ring = {REMOTE} AND other.group.ring = {REMOTE}")
    comparisons = members.join(partner_blocks, "id").where(~same_core & ~both_remote)
    return comparisons.selectExpr(
        "*", "sort_array(array(own, other)) AS tile", "own < other AS side"
    )


def _confirmed(tiles: DataFrame, scheme: MinHash) -> DataFrame:
    def find_edges(rows: pa.Table) -> pa.Table:
        return _Tile(rows, scheme).links()

    projected = tiles.select("tile", "side", "id", "text", "signature")
    return projected.groupBy("tile").applyInArrow(
        find_edges, "id long, reached_from long"
    )


class _Tile:
    """Two blocks of documents to compare, or a single block that is compared with itself."""

    def __init__(self, rows: pa.Table, scheme: MinHash) -> None:
        self._rows = rows.drop_columns("tile").sort_by("id")
        self._scheme = scheme
        signatures = Ragged.from_texts(self._rows["signature"].combine_chunks())
        self._signatures = scheme.matrix(signatures)

    def links(self) -> pa.Table:
        """Find edges by traversing the similarity graph from each document on the smaller side.

        Each document is visited at most once.
        """
        ids = self._rows["id"].to_numpy()
        sides = self._rows["side"].to_numpy()
        seeds = min(
            (np.flatnonzero(sides == side) for side in np.unique(sides)[::-1]), key=len
        )
        roots = np.full(len(ids), -1)
        for seed in seeds.tolist():
            if roots[seed] >= 0:
                continue
            roots[seed], frontier = seed, [seed]
            while frontier and len(unvisited := np.flatnonzero(roots < 0)):
                matches = self._similar(frontier.pop(), unvisited)
                roots[matches] = seed
                frontier += matches.tolist()
        has_edge = (roots >= 0) & (ids[roots] != ids)
        return pa.table({"id": ids[has_edge], "reached_from": ids[roots[has_edge]]})

    def _similar(self, row: int, others: np.ndarray) -> np.ndarray:
        distances = np.count_nonzero(
            self._signatures[others] != self._signatures[row], axis=1
        )
        candidates = others[distances <= self._scheme.plausible_distance]
        if not len(candidates):
            return candidates
        query_set = self._sets.take(np.array([row])).values
        candidate_sets = self._sets.take(candidates)
        overlap = candidate_sets.with_values(
            np.isin(candidate_sets.values, query_set, kind="table")
        ).sums()
        return candidates[
            100 * overlap
            >= self._scheme.percent
            * (len(query_set) + candidate_sets.lengths - overlap)
        ]

    @cached_property
    def _sets(self) -> Ragged:
        return self._scheme.exact_sets(
            Ragged.from_texts(self._rows["text"].combine_chunks())
        )
