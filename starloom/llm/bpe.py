"""Byte-level BPE encoding and decoding. Both are map-only and require no shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import column, prepare_workers, map_text_batches
from starloom.llm.ragged import Ragged
from starloom.llm.vocabulary import Vocabulary

DECODED_IDS_PER_SLICE = 256 * 1024


def encode(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the token IDs of each full text, matching the vocabulary's original tokenizer.

    Null or empty text yields an empty array. Merge rank ties go to the leftmost pair. All rows,
    including duplicates, keep their other columns; an existing ``ids`` column is replaced.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return map_text_batches(
        df,
        text_col,
        lambda texts: [encode_texts(texts, broadcast_vocab.value).to_lists()],
        "ids array<int>",
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Decode each array of token IDs to bytes, adding or replacing the ``decoded`` column.

    The output is binary because an array may end in the middle of a character. A null array decodes
    to empty bytes. An array containing a null or unknown ID decodes to null.
    """
    prepare_workers(df.sparkSession)
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("binary")
    def decode_id_lists(id_lists: pa.Array) -> pa.Array:
        batches = Ragged.from_lists(id_lists).slices(DECODED_IDS_PER_SLICE)
        return pa.concat_arrays(
            [_decode_ids(batch, broadcast_tokens.value) for _, batch in batches]
        )

    return df.withColumn("decoded", decode_id_lists(column(ids_col)))


def encode_texts(texts: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Return the token IDs of each text, applying BPE merges once per distinct pre-token."""
    pretokens = vocabulary.splitter.split(texts)
    atomic_ids = vocabulary.find(pretokens.distinct, vocabulary.atomic_ids)
    merge_indices = np.flatnonzero(atomic_ids < 0)
    merged_lists = vocabulary.merges.merge(pretokens.distinct.take(merge_indices))

    gather_indices = np.arange(len(atomic_ids))
    gather_indices[merge_indices] = len(atomic_ids) + np.arange(len(merge_indices))
    atomic_lists = Ragged(atomic_ids, np.arange(len(atomic_ids) + 1))
    return pretokens.expand(
        Ragged.concatenate([atomic_lists, merged_lists]).take(gather_indices)
    )


def _decode_ids(ids: Ragged, tokens: Ragged) -> pa.Array:
    is_unknown = (ids.values < 0) | (ids.values >= len(tokens))
    decoded = (
        tokens.take(np.where(is_unknown, 0, ids.values)).joined(ids.offsets).to_binary()
    )
    has_unknown = ids.with_values(is_unknown).sums() > 0
    return decoded.cast(pa.binary()).take(
        pa.array(np.arange(len(ids)), mask=has_unknown)
    )
