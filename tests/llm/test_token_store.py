from __future__ import annotations

import zlib

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException

from starloom.llm import queries
from starloom.llm.document_encoder import DocumentEncoder
from starloom.llm.planes import (
    BIT_PLANES,
    BYTE_PLANES,
    compress_block,
    decompress_block,
)
from starloom.llm.token_store import BlockLayout, TokenStore
from starloom.llm.vocabulary import resolve_tokenizer_path
from starloom.sources.records import from_records
from tests.llm.samples import EDGE_CASE_ROWS, unpack_token_ids, with_conflicting_columns
from tests.support import assert_rows_equal, fetch_sql_rows, inject_task_failures


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(resolve_tokenizer_path(queries.TRAINING_TOKENIZER), end_id=0)


def make_store_entries(documents):
    """Yield the expected token store rows for (doc_id, token_ids) pairs given in stream order."""
    offset = 0
    for doc_id, token_ids in documents:
        yield doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


@pytest.mark.parametrize("plane_bits", [BIT_PLANES, BYTE_PLANES])
@pytest.mark.parametrize("bits", [0, 1, 8, 9, 16, 17, 32])
@pytest.mark.parametrize("count", [1, 8, 1001])
def test_block_round_trips_with_minimum_plane_count(plane_bits, bits, count):
    token_ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, count - 1), 2**bits - 1
    )
    frames = compress_block(token_ids, plane_bits, level=3)
    assert len(frames) == -(-bits // plane_bits)
    assert decompress_block(frames, plane_bits, count).tolist() == token_ids.tolist()


def test_plane_stores_one_byte_or_bit_per_token_id():
    byte_frames = compress_block(np.array([0x0102, 0x0304]), BYTE_PLANES, level=3)
    bit_frames = compress_block(np.array([1, 2, 3]), BIT_PLANES, level=3)
    assert list(map(zstandard.decompress, byte_frames)) == [b"\x02\x04", b"\x01\x03"]
    assert list(map(zstandard.decompress, bit_frames)) == [
        bytes([0b1010_0000]),
        bytes([0b0110_0000]),
    ]


def test_detects_corrupted_frame():
    # The frame is corrupted on purpose.
    frame = bytearray(compress_block(np.arange(200), BYTE_PLANES, level=3)[0])
    frame[100] ^= 1
    with pytest.raises(zstandard.ZstdError):
        decompress_block([bytes(frame)], BYTE_PLANES, 200)


def test_edge_case_rows_are_stored_in_doc_id_order(
    spark, tmp_path, odd_docs, encoder, library_ids, as_if_large
):
    TokenStore(spark, str(tmp_path)).write_texts(
        with_conflicting_columns(odd_docs, "content", "ids"), encoder
    )
    sorted_rows = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0]))
    expected = make_store_entries(
        (doc_id, [*library_ids(text), 0]) for doc_id, text in sorted_rows
    )
    assert_rows_equal(TokenStore(spark, str(tmp_path)).documents(), expected)


def test_reads_ranges_across_blocks_and_shards(spark, tmp_path, as_if_large):
    rows = [
        (doc_id, [2**32 - 1 - doc_id * i for i in range(doc_id % 23)])
        for doc_id in range(90)
    ]
    tokens_df = from_records(
        spark, [(99, None), *reversed(rows)], "doc_id int, ids array<long>"
    )
    store = TokenStore(
        spark, str(tmp_path), BlockLayout(block_ids=7, plane_bits=BIT_PLANES)
    )
    store.write_ids(tokens_df)

    assert store.index().select("shard").distinct().count() > 4
    assert_rows_equal(store.documents(), make_store_entries([*rows, (99, [])]))
    stream = [token for _, token_ids in rows for token in token_ids]
    for start, stop in [(0, 10**6), (13, 14), (100, 731), (5, 5), (10**6, 10**7)]:
        segments = sorted(store.read_range(start, stop).collect())
        assert [
            token
            for _, packed_ids in segments
            for token in unpack_token_ids(packed_ids)
        ] == stream[start:stop]


def test_task_retries_do_not_write_duplicates(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write_ids(
        inject_task_failures(
            spark.range(0, 9, 1, 2).selectExpr("id doc_id", "array(id) ids")
        )
    )
    assert_rows_equal(
        store.documents(), make_store_entries((doc_id, [doc_id]) for doc_id in range(9))
    )


def test_empty_store_is_readable_and_rejects_overwrite(
    spark, tmp_path, no_docs, encoder
):
    store = TokenStore(spark, str(tmp_path))
    store.write_texts(no_docs, encoder)
    assert store.documents().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        store.write_texts(no_docs, encoder)


def test_query_matches_reference_on_sample_data(spark, sample_folder, library_ids):
    doc_rows = fetch_sql_rows(
        sample_folder, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    expected = make_store_entries(
        (doc_id, [*library_ids(text), 0]) for doc_id, text in doc_rows
    )
    assert_rows_equal(
        queries.stored_token_ids(spark, sample_folder),
        [(*metadata, zlib.crc32(packed_ids)) for *metadata, packed_ids in expected],
    )
