"""Upsert rows by key into a stored, partitioned table.

Only partitions that lose or gain rows are rewritten, each of them once, and every change is
atomic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import attach, key_set
from starloom.operators.snapshots import snapshot_with_metrics, snapshot
from starloom.sources.partitioning import Partitioning
from starloom.sources.tables import CommitMetadata, Table

Resolver = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes the existing and incoming rows for the changed keys and returns the rows to keep."""

# Number of 64-bit words in a large key set's hash bitmap: 24 MB as rows, regardless of set size.
HASH_WORDS = 2**20


class KeySet:
    """The distinct values of a key in a DataFrame, with null-safe matching."""

    def __init__(self, rows: DataFrame, *key: Column | str) -> None:
        self.identity = F.struct(*key)
        self.lookup = key_set(
            rows.select(self.identity.alias("_key")), "_key", "_listed"
        )

    def screen(self, rows: DataFrame) -> DataFrame:
        """Set ``_possible`` on all matching rows without a shuffle, allowing false positives."""
        keyed_df = rows.withColumn("_key", self.identity)
        if self.lookup.small:
            probed_df = attach(keyed_df, self.lookup)
            match_condition = "_listed IS NOT NULL"
        elif dict(keyed_df.dtypes)["_key"] != dict(self.lookup.table.dtypes)["_key"]:
            # Equal values of different types have different hashes, so the bitmap can't be used.
            probed_df, match_condition = keyed_df, "true"
        else:
            probed_df = _with_bitmap_position(keyed_df).join(
                F.broadcast(self._hashes), "_word", "left"
            )
            match_condition = "coalesce(_marks & _bit, 0) != 0"
        return probed_df.withColumn(
            "_possible", F.expr(f"_possible OR {match_condition}")
        ).select(*rows.columns)

    @cached_property
    def _hashes(self) -> DataFrame:
        by_word = _with_bitmap_position(self.lookup.table).groupBy("_word")
        return snapshot(by_word.agg(F.bit_or("_bit").alias("_marks")))


def filter_by_keys(rows: DataFrame, *key_sets: KeySet) -> DataFrame:
    """Return the rows that match any of the key sets (a semi join)."""
    candidates_df, _ = _prefilter_by_keys(rows, key_sets)
    return _flag_key_matches(candidates_df, key_sets).where("_chosen").drop("_chosen")


def exclude_by_keys(rows: DataFrame, *key_sets: KeySet) -> DataFrame:
    """Return the rows that match none of the key sets (an anti join)."""
    candidates_df, non_candidates_df = _prefilter_by_keys(rows, key_sets)
    unmatched_df = (
        _flag_key_matches(candidates_df, key_sets).where("NOT _chosen").drop("_chosen")
    )
    return (
        unmatched_df
        if non_candidates_df is None
        else non_candidates_df.unionByName(unmatched_df)
    )


def merge_into(
    table: Table,
    incoming_df: DataFrame,
    key: Sequence[Column | str],
    partitioning: Partitioning,
    resolver: Resolver | None = None,
    notes: CommitMetadata = {},
) -> int:
    """Upsert the incoming rows by key, and return the resulting row count for those keys.

    By default they replace all existing rows with the same key. Rows with unchanged keys are never
    passed to ``resolver``.
    """
    existing_df = table.read()
    partition_col = partitioning.column
    incoming_df, metrics = _snapshot_with_partitions(table, incoming_df, partitioning)
    if not metrics["rows"]:
        return 0
    changed_keys = KeySet(incoming_df, *key)
    matched_partitions = metrics["partitions"]
    if not partitioning.follows_key:
        matched_partitions = _collect_partition_values(
            filter_by_keys(existing_df, changed_keys), partition_col
        )
    if resolver is not None:
        matched_df = filter_by_keys(
            existing_df.where(F.col(partition_col).isin(matched_partitions)),
            changed_keys,
        )
        resolved_df = resolver(
            matched_df.drop(partition_col), incoming_df.drop(partition_col)
        )
        incoming_df, metrics = _snapshot_with_partitions(
            table, resolved_df, partitioning
        )
    _rewrite_partitions(
        table,
        [changed_keys],
        incoming_df,
        partition_col,
        {*matched_partitions, *metrics["partitions"]},
        notes,
    )
    return metrics["rows"]


def replace_rows(
    table: Table,
    key_sets: Sequence[KeySet],
    incoming_df: DataFrame,
    partitioning: Partitioning,
) -> int:
    """Delete rows matching any key set, insert the incoming rows, and return the insert count."""
    partition_col = partitioning.column
    matched_partitions = _collect_partition_values(
        filter_by_keys(table.read(), *key_sets), partition_col
    )
    incoming_df, metrics = _snapshot_with_partitions(table, incoming_df, partitioning)
    _rewrite_partitions(
        table,
        key_sets,
        incoming_df,
        partition_col,
        {*matched_partitions, *metrics["partitions"]},
        {},
    )
    return metrics["rows"]


def _prefilter_by_keys(
    rows: DataFrame, key_sets: Sequence[KeySet]
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows into candidate matches and any non-matches that can skip the shuffle join."""
    if all(keys.lookup.small for keys in key_sets):
        return rows, None
    flagged_df = rows.withColumn("_possible", F.lit(False))
    for keys in key_sets:
        flagged_df = keys.screen(flagged_df)
    candidates_df = flagged_df.where("_possible")
    non_candidates_df = flagged_df.where("NOT _possible")
    return candidates_df.drop("_possible"), non_candidates_df.drop("_possible")


def _with_bitmap_position(keyed_df: DataFrame) -> DataFrame:
    word_index = F.pmod(F.shiftright(F.xxhash64("_key"), 6), HASH_WORDS)
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(_key) & 63))")
    return keyed_df.withColumns({"_word": word_index, "_bit": bit_mask})


def _flag_key_matches(rows: DataFrame, key_sets: Sequence[KeySet]) -> DataFrame:
    flagged_df = rows.withColumn("_chosen", F.lit(False))
    for keys in key_sets:
        keyed_df, key_source_df = (
            df.withColumn("_key", keys.identity) for df in (flagged_df, rows)
        )
        joined_df = attach(keyed_df, keys.lookup, keys_like=key_source_df)
        is_match = F.expr("_chosen OR _listed IS NOT NULL")
        flagged_df = joined_df.withColumn("_chosen", is_match).drop("_key", "_listed")
    return flagged_df


def _snapshot_with_partitions(
    table: Table, rows: DataFrame, partitioning: Partitioning
) -> tuple[DataFrame, dict]:
    partitions = F.collect_set(partitioning.column)
    partitioned_df = partitioning.assign(table, rows)
    return snapshot_with_metrics(
        partitioned_df, partitions=partitions, rows=F.count("*")
    )


def _collect_partition_values(rows: DataFrame, partition_col: str) -> list[int]:
    return rows.agg(F.collect_set(partition_col)).first()[0]


def _rewrite_partitions(
    table: Table,
    key_sets: Sequence[KeySet],
    incoming_df: DataFrame,
    partition_col: str,
    affected_partitions: set[int],
    notes: CommitMetadata,
) -> None:
    if affected_partitions:
        unchanged_df = exclude_by_keys(
            table.read().where(F.col(partition_col).isin(affected_partitions)),
            *key_sets,
        )
        # A streaming session would ignore the hint, so union the rows into the table's session.
        rebalanced_df = (
            unchanged_df.limit(0)
            .unionByName(incoming_df)
            .hint("rebalance", partition_col)
        )
        table.rewrite_partitions(
            unchanged_df.unionByName(rebalanced_df), affected_partitions, notes
        )
