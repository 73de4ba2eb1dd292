"""Bin-pack documents into fixed-capacity sequences, splitting only those that exceed the capacity.

The packing plan is computed from the whole corpus's length histogram, which has at most one row per
possible length. Spark then ranks the pieces of each length and assigns them to the planned slots.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import SLICE_BYTES, column, prepare_workers, sanitize_text
from starloom.llm.document_encoder import DocumentEncoder
from starloom.llm.packing_plan import PackingPattern, plan_sequences
from starloom.llm.ragged import Ragged, ranges
from starloom.operators.snapshots import stored_snapshot
from starloom.session import get_shuffle_partitions
from starloom.sources.records import from_records

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SLOT_SCHEMA = "length long, first_rank long, stop_rank long, copies long, first_sequence long, offset long"

BUCKETS_PER_TASK = 8


def chunk_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole texts and split any that exceed ``capacity``, with the remainder first.

    Each piece has ``doc_id``, its index ``piece``, its ``start`` in the document, its ``length``
    and its binary ``ids``. A null or empty text yields one piece containing the end-of-text id.
    Every row is processed, even with a null or duplicate id. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Ragged.from_texts(batch["text"]).slices(SLICE_BYTES):
                yield _chunk_token_ids(
                    batch["doc_id"][rows], encoder_bc.value.encode(texts), capacity
                )

    texts = docs.select(column(key).cast("long"), sanitize_text(text_col)).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(chunk_partition, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add or replace ``sequence_id``, dense from 0, and the contiguous ``offset`` in that sequence.

    All rows and other columns are preserved, and duplicate rows each get a slot. Pieces of equal
    length are assigned in hash order, so the result doesn't depend on partitioning. A row whose
    length is null or outside 1 to ``capacity`` is left unassigned, with both columns null.
    """
    spark = pieces.sparkSession
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    size = column(length_col).cast("long")
    snapshot = stored_snapshot(
        pieces.select(
            F.when(size.between(1, capacity), size).otherwise(0).alias("length"),
            F.struct(*map(column, passthrough_cols)).alias("row"),
            F.xxhash64("*").alias("hash"),
        )
    )
    counts = dict(snapshot.groupBy("length").count().collect())
    patterns = plan_sequences(
        {size: count for size, count in counts.items() if size}, capacity
    )
    slots = F.broadcast(
        from_records(spark, list(_allocate_slots(patterns)), SLOT_SCHEMA)
    ).alias("slot")

    join_condition = F.expr(
        "piece.length = slot.length AND rank >= first_rank AND rank < stop_rank"
    )
    return (
        _rank_within_length(snapshot, counts)
        .alias("piece")
        .join(slots, join_condition, "left")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "slot.offset + (rank - first_rank) % copies * slot.length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
    )


def _chunk_token_ids(doc_ids: pa.Array, ids: Ragged, capacity: int) -> pa.RecordBatch:
    piece_indices = ranges(0, -(-ids.lengths // capacity))
    doc_indices = piece_indices.row_numbers()
    ends = ((ids.lengths - 1) % capacity + 1)[
        doc_indices
    ] + piece_indices.values * capacity
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.values.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": Ragged.from_lengths(ids.values, ends - starts)
            .to_binary()
            .cast(pa.binary()),
        }
    )


def _allocate_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Allocate a range of per-length ranks to each run of equal lengths in a pattern."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            copies = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.repeats
            yield length, first_rank, next_rank[length], copies, first_sequence, offset
            offset += copies * length
        first_sequence += pattern.repeats


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` per length. Frequent lengths are ranked in separate hash buckets.

    There is at most one bucket per length plus a few per task, which bounds both broadcasts.
    """
    spark = pieces.sparkSession
    rows_per_bucket = (
        sum(counts.values()) // (BUCKETS_PER_TASK * get_shuffle_partitions(spark)) + 1
    )
    bucket_counts = [
        (length, -(-count // rows_per_bucket)) for length, count in counts.items()
    ]
    bucketed = pieces.join(
        F.broadcast(from_records(spark, bucket_counts, "length long, buckets long")),
        "length",
    ).withColumn("bucket", F.pmod("hash", "buckets"))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    sizes = bucketed.groupBy("length", "bucket").count()
    offsets = sizes.select(
        "length", "bucket", (running_total - F.col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("hash")
    )
    with_offsets = bucketed.join(F.broadcast(offsets), ["length", "bucket"])
    return with_offsets.select(
        "length", "row", (F.col("before") + row_number - 1).alias("rank")
    )
