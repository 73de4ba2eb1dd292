"""Compressed, random-access storage for a corpus as a single stream of token ids.

The stream is split into chunks of whole documents, and each chunk into fixed-size blocks of ids.
Each block is stored as compressed bit or byte planes. A store is a directory with two Parquet
tables, so Spark's commit protocol applies on any file system:

* ``chunks`` has one row per chunk: its blocks, and the ids and lengths of its documents.
* ``index`` has one row per chunk: its stream offset, document id range and file name. It is
  written last, so its presence means the store is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.batches import SLICE_BYTES, column, prepare_workers, sanitize_text
from starloom.llm.document_encoder import ID_TYPE, DocumentEncoder
from starloom.llm.planes import (
    BIT_PLANES,
    BYTE_PLANES,
    compress_block,
    decompress_block,
)
from starloom.llm.ragged import Ragged
from starloom.operators.ordering import add_row_numbers
from starloom.operators.snapshots import temporary_snapshots

CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "chunk": pa.int32(),
        "shard_offset": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block_ids": pa.int32(),
        "plane_bits": pa.int32(),
        "stored_bytes": pa.int64(),
        "blocks": pa.list_(pa.list_(pa.binary())),
    }
)

# Chunks are large and already compressed. Small row groups limit reader memory usage.
CHUNK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class BlockLayout:
    """Block storage settings: ids per block, bit or byte planes, and zstd compression level."""

    block_ids: int = 65_536
    plane_bits: int = BYTE_PLANES
    level: int = 3

    def __post_init__(self) -> None:
        if self.block_ids < 1 or self.plane_bits not in (BIT_PLANES, BYTE_PLANES):
            raise ValueError(
                "Blocks need at least one id, and planes have 1 or 8 bits."
            )


@dataclass(frozen=True)
class TokenStore:
    """Reader and writer for the token store at ``path``. Writing fails if one already exists.

    Documents are sorted by ascending id, nulls first, with ties broken by content hash. All rows
    are stored, including duplicates. Columns other than id and content are ignored, and an empty
    input produces an empty store.
    """

    spark: SparkSession
    path: str
    layout: BlockLayout = BlockLayout()

    def write_texts(
        self,
        docs: DataFrame,
        encoder: DocumentEncoder,
        key: str = "doc_id",
        text_col: str = "text",
    ) -> None:
        """Encode full texts and store their token ids. Null or empty texts get only the end id."""
        broadcast_encoder = self.spark.sparkContext.broadcast(encoder)

        def split_into_chunks(texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
            for row_slice, chunk_texts in Ragged.from_texts(texts).slices(SLICE_BYTES):
                yield row_slice, broadcast_encoder.value.encode(chunk_texts)

        self._write(
            docs.select(column(key).cast("long"), sanitize_text(text_col)),
            split_into_chunks,
        )

    def write_ids(
        self, docs: DataFrame, key: str = "doc_id", ids_col: str = "ids"
    ) -> None:
        """Store lists of uint32 token ids. Null lists count as empty; invalid ids raise an error."""

        def split_into_chunks(id_lists: pa.Array) -> Iterator[tuple[slice, Ragged]]:
            token_ids = Ragged.from_lists(id_lists)
            if (token_ids.values != token_ids.values.astype(ID_TYPE)).any():
                raise ValueError("Token ids must be unsigned 32-bit integers.")
            return token_ids.slices(SLICE_BYTES // ID_TYPE.itemsize)

        self._write(
            docs.select(column(key).cast("long"), column(ids_col)), split_into_chunks
        )

    def index(self) -> DataFrame:
        """Read the index table, which has one row per chunk."""
        return self.spark.read.parquet(f"{self.path}/index")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` offset, ``n_tokens`` and binary ``ids``."""
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._placed_chunks(self.index()).mapInArrow(_to_documents, schema)

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read stream offsets ``[start, stop)`` as one ``start`` and binary ``ids`` per chunk.

        The index is used to prune files, and only blocks that overlap the range are decompressed.
        """
        overlaps = F.greatest("start", F.lit(start)) < F.least(
            F.expr("start + n_ids"), F.lit(stop)
        )
        entries = self.index().where(overlaps)
        min_shard, max_shard = entries.agg(F.min("shard"), F.max("shard")).first()

        def decompress_range(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches):
                read_start = max(start, chunk["start"])
                token_ids = _decompress(
                    chunk, read_start - chunk["start"], stop - chunk["start"]
                )
                yield pa.record_batch(
                    {"start": [read_start], "ids": [token_ids.tobytes()]}
                )

        chunks = self._placed_chunks(entries).where(
            F.col("shard").between(min_shard, max_shard) & overlaps
        )
        return chunks.mapInArrow(decompress_range, "start long, ids binary")

    def _write(
        self,
        docs: DataFrame,
        split_into_chunks: Callable[[pa.Array], Iterator[tuple[slice, Ragged]]],
    ) -> None:
        prepare_workers(self.spark)
        layout = self.layout

        def compress_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            position = {
                "shard": TaskContext.get().partitionId(),
                "chunk": 0,
                "shard_offset": 0,
            }
            for batch in batches:
                for row_slice, token_ids in split_into_chunks(batch["content"]):
                    chunk = position | _compress(
                        batch["doc_id"][row_slice], token_ids, layout
                    )
                    yield pa.RecordBatch.from_pylist([chunk], CHUNK_SCHEMA)
                    position["chunk"] += 1
                    position["shard_offset"] += chunk["n_ids"]

        sorted_docs = docs.toDF("doc_id", "content").orderBy(
            "doc_id", F.xxhash64("content")
        )
        chunks = sorted_docs.mapInArrow(
            compress_partition, from_arrow_schema(CHUNK_SCHEMA)
        )
        chunks.write.options(**CHUNK_FILE_OPTIONS).parquet(f"{self.path}/chunks")
        self._write_index()

    def _write_index(self) -> None:
        entries = self._chunks().selectExpr(
            *("shard", "chunk", "shard_offset", "n_ids", "stored_bytes"),
            "size(doc_ids) AS n_documents",
            "array_min(doc_ids) AS first_doc_id",
            "array_max(doc_ids) AS last_doc_id",
            "_metadata.file_name AS file",
        )
        with temporary_snapshots(self.spark):
            numbered = add_row_numbers(
                entries, ["shard", "chunk"], "number", {"stop": "n_ids"}
            )
            index = numbered.withColumn("start", F.expr("stop - n_ids")).drop(
                "number", "stop"
            )
            index.write.parquet(f"{self.path}/index")

    def _chunks(self) -> DataFrame:
        reader = self.spark.read.schema(from_arrow_schema(CHUNK_SCHEMA))
        return reader.parquet(f"{self.path}/chunks")

    def _placed_chunks(self, entries: DataFrame) -> DataFrame:
        """Return chunks with their ``start`` offset. The broadcast has one row per write task."""
        prepare_workers(self.spark)
        shards = entries.selectExpr(
            "shard", "start - shard_offset AS shard_start"
        ).distinct()
        joined = self._chunks().join(F.broadcast(shards), "shard")
        return joined.withColumn("start", F.expr("shard_start + shard_offset"))


def _compress(doc_ids: pa.Array, token_ids: Ragged, layout: BlockLayout) -> dict:
    block_size = layout.block_ids
    blocks = [
        compress_block(
            token_ids.values[offset : offset + block_size],
            layout.plane_bits,
            layout.level,
        )
        for offset in range(0, len(token_ids.values), block_size)
    ]
    return {
        "n_ids": len(token_ids.values),
        "doc_ids": doc_ids.to_pylist(),
        "lengths": token_ids.lengths,
        "block_ids": block_size,
        "plane_bits": layout.plane_bits,
        "stored_bytes": sum(len(frame) for frames in blocks for frame in frames),
        "blocks": blocks,
    }


def _decompress(chunk: dict, start: int, stop: int) -> np.ndarray:
    block_size = chunk["block_ids"]
    n_ids = chunk["n_ids"]
    block_start = start - start % block_size
    blocks = [
        decompress_block(
            chunk["blocks"][offset // block_size],
            chunk["plane_bits"],
            min(block_size, n_ids - offset),
        )
        for offset in range(block_start, min(stop, n_ids), block_size)
    ]
    return np.concatenate([np.empty(0, ID_TYPE), *blocks])[
        start - block_start : stop - block_start
    ]


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield from batch.slice(row, 1).to_pylist()


def _to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        token_ids = Ragged.from_lengths(
            _decompress(chunk, 0, chunk["n_ids"]), np.array(chunk["lengths"])
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                "start": chunk["start"] + token_ids.offsets[:-1],
                "n_tokens": token_ids.lengths,
                "ids": token_ids.to_binary().cast(pa.binary()),
            }
        )
