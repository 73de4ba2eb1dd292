"""Look up dense surrogate keys without shuffling the left side of the join.

Surrogate keys assigned in the order of an integer id need not be broadcast with the ids. A block of
neighbouring ids stores only their sorted low bits and the first surrogate key. That takes one to
four bytes per row instead of 24, so a far larger dimension fits the same broadcast limit.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import Lookup, get_broadcast_limit
from starloom.operators.snapshots import snapshot_with_metrics

BLOCK_BYTES = 80

# Each lookup scans its block linearly and explodes the matches for a duplicate id in a single task.
MAX_BLOCK_LENGTH = 2048


class OffsetWidth(NamedTuple):
    """The number of low bits in an id's offset within its block, and the SQL type storing them."""

    bits: int
    kind: str
    kind_bytes: int

    def parts(self, id_col: str) -> dict[str, Column]:
        """Split an id into its block number (``_block``) and offset (``_low``)."""
        full_id = F.col(id_col).cast("bigint")
        offset = full_id.bitwiseAND(2**self.bits - 1).cast(self.kind)
        return {"_block": F.shiftright(full_id, self.bits), "_low": offset}

    def size(self, num_blocks: int, num_entries: int) -> float:
        """Estimate the total size of the blocks in bytes, including a null bit per array entry."""
        return num_blocks * BLOCK_BYTES + num_entries * (self.kind_bytes + 1 / 8)


# Sparser ids need wider offsets for each block to hold enough of them.
OFFSET_WIDTHS = (
    OffsetWidth(7, "tinyint", 1),
    *(OffsetWidth(bits, "smallint", 2) for bits in (11, 15)),
    *(OffsetWidth(bits, "int", 4) for bits in (20, 25, 31)),
)


@dataclass(frozen=True, kw_only=True)
class BlockLookup(Lookup):
    """A surrogate key lookup that broadcasts compressed ``blocks`` instead of its table."""

    blocks: DataFrame
    width: OffsetWidth

    def broadcast_to(self, df: DataFrame) -> DataFrame:
        [surrogate_col] = self.table.drop(self.key).columns
        encoded_df = df.withColumns(self.width.parts(self.key))
        joined_df = encoded_df.join(F.broadcast(self.blocks), "_block", "left").select(
            *df.columns,
            F.expr("_first - 1 + nullif(array_position(_lows, _low), 0) AS _from"),
            F.expr("size(_repeats) - size(array_remove(_repeats, _low)) AS _further"),
        )
        surrogate_keys = F.explode_outer(F.expr("sequence(_from, _from + _further)"))
        return joined_df.select(
            self.key, *df.drop(self.key).columns, surrogate_keys.alias(surrogate_col)
        )


def compress_lookup(lookup: Lookup) -> Lookup:
    """Compress a surrogate key lookup for broadcast, or return it unchanged if it still won't fit.

    Its only non-key column must number the rows without gaps, in the order of its integer join key.
    """
    broadcast_limit = get_broadcast_limit(lookup.table.sparkSession)
    if lookup.small or broadcast_limit < 0:
        return lookup
    [surrogate_col] = lookup.table.drop(lookup.key).columns
    non_null_df = lookup.table.where(F.isnotnull(lookup.key))
    for width in OFFSET_WIDTHS:
        by_block = non_null_df.withColumns(width.parts(lookup.key)).groupBy("_block")
        lengths_df = by_block.count()
        num_blocks, num_rows, max_length = lengths_df.agg(
            F.count("*"), F.sum("count"), F.max("count")
        ).first()
        if (
            not num_blocks
            or max_length > MAX_BLOCK_LENGTH
            or width.size(0, num_rows) > broadcast_limit
        ):
            break
        if width.size(num_blocks, num_rows) > broadcast_limit:
            continue
        offsets = F.sort_array(F.collect_list("_low"))
        offsets_df = by_block.agg(
            F.min(surrogate_col).alias("_first"), offsets.alias("_lows")
        )
        duplicate_offsets = F.expr(
            "filter(_lows, (low, place) -> low = get(_lows, place - 1))"
        )
        blocks_df, metrics = snapshot_with_metrics(
            offsets_df.withColumn("_repeats", duplicate_offsets),
            repeats=F.sum(F.size("_repeats")),
        )
        if width.size(num_blocks, num_rows + metrics["repeats"]) <= broadcast_limit:
            return BlockLookup(
                lookup.table, lookup.key, small=True, blocks=blocks_df, width=width
            )
    return lookup
