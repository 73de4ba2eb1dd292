from __future__ import annotations

import base64
import sys
from functools import cache
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from starloom.llm import bpe, queries
from starloom.llm.batches import SLICE_BYTES
from starloom.llm.document_encoder import DocumentEncoder
from starloom.llm.ragged import Ragged
from starloom.llm.token_counts import count_tokens, find_single_token_ids
from starloom.llm.vocabulary import (
    load_vocabulary,
    parse_definition,
    parse_ranks,
    resolve_tokenizer_path,
)
from starloom.sources.records import from_records
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    get_query_plan,
    collect_rows,
    fetch_sql_rows,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

FRAGMENTS = [
    *"'' \n\t\u00a0\u2003\x1c\x85stmdS1.é日🙂",
    "re",
    "ve",
    "ll",
    "aaa",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)), min_size=1
)


def ranks_vocabulary():
    return load_vocabulary(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))


def json_vocabulary():
    return load_vocabulary(resolve_tokenizer_path(queries.TRAINING_TOKENIZER))


@cache
def tiktoken_encoding() -> tiktoken.Encoding:
    lines = (
        Path(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))
        .read_text()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def document_encoder() -> DocumentEncoder:
    return DocumentEncoder(resolve_tokenizer_path(queries.TRAINING_TOKENIZER), end_id=7)


def tiktoken_ids(text):
    return tiktoken_encoding().encode_ordinary(text or "")


def encode_to_lists(texts, vocabulary):
    return bpe.encode_texts(Ragged.from_texts(texts), vocabulary).to_lists().to_pylist()


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_token_ids_match_reference_tokenizers_for_arbitrary_text(library_ids, texts):
    assert encode_to_lists(texts, ranks_vocabulary()) == list(map(tiktoken_ids, texts))
    assert encode_to_lists(texts, json_vocabulary()) == list(map(library_ids, texts))
    encoded = document_encoder().encode(Ragged.from_texts(texts))
    assert encoded.to_lists().to_pylist() == [[*library_ids(text), 7] for text in texts]


def test_unicode_character_classes_match_reference_tokenizers(library_ids):
    code_points = [*range(0, 0xD800, 3), *range(0xE000, 0x20000, 3)]
    code_points += range(0x20000, sys.maxunicode, 499)
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert encode_to_lists(texts, ranks_vocabulary()) == list(map(tiktoken_ids, texts))
    assert encode_to_lists(texts, json_vocabulary()) == list(map(library_ids, texts))


@pytest.mark.parametrize("unit", ["a", "ab", "the", " ", "=", "é"])
def test_ties_merge_leftmost_within_and_beyond_length_buckets(unit):
    texts = [
        unit * count for count in (*range(1, 70), 127, 128, 129, 255, 256, 257, 5_001)
    ]
    assert encode_to_lists(texts, ranks_vocabulary()) == list(map(tiktoken_ids, texts))


def test_rank_file_matches_whole_pretoken_unreachable_by_merges():
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = (
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(tokens)
    )
    assert encode_to_lists(["abc", "abcd"], parse_ranks("\n".join(lines))) == [
        [256],
        list(b"abcd"),
    ]


def test_vocabulary_entry_unreachable_by_merges_is_not_counted_as_one_token(spark):
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    ids = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.BPE(ids, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    vocabulary = parse_definition(tokenizer.to_str())

    assert set(ids.values()) - set(find_single_token_ids(vocabulary).tolist()) == {
        ids["abc"]
    }
    counts_df = count_tokens(documents(spark, [(1, "abc"), (2, "ab")]), vocabulary)
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), [(1, 2), (2, 1)])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(odd_docs):
    vocabulary = ranks_vocabulary()
    docs_df = with_conflicting_columns(odd_docs, "IDS", "decoded")
    assert collect_rows(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)) == [
        (doc_id, text, (text or "").encode(), "extra", tiktoken_ids(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]


def test_unknown_ids_decode_to_null(spark):
    rows = [(1, None), (2, [None]), (3, [0, 10**6]), (4, [-1]), (5, tiktoken_ids("ok"))]
    decoded_df = bpe.decode(
        from_records(spark, rows, "n int, ids array<int>"), ranks_vocabulary()
    )
    assert_rows_equal(
        decoded_df.drop("ids"), [(1, b""), (2, None), (3, None), (4, None), (5, b"ok")]
    )


def test_count_tokens_handles_edge_case_rows(odd_docs, library_ids):
    assert_rows_equal(
        count_tokens(
            with_conflicting_columns(odd_docs, "n_tokens"), json_vocabulary()
        ).drop("text"),
        [
            (doc_id, "extra", len((t or "").encode()), len(library_ids(t)))
            for doc_id, t in EDGE_CASE_ROWS
        ],
    )


def test_count_tokens_handles_text_over_slice_size_and_invalid_utf8(spark, library_ids):
    text_expr = f"stack(2, repeat(' the', {SLICE_BYTES}), string(X'61FF62')) AS text"
    counts_df = count_tokens(spark.range(1).selectExpr(text_expr), json_vocabulary())
    assert_rows_equal(
        counts_df.select("n_tokens"), [(SLICE_BYTES,), (len(library_ids("a\ufffdb")),)]
    )


def test_empty_input_returns_no_rows(no_docs):
    vocabulary = json_vocabulary()
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).collect() == []
    assert count_tokens(no_docs, vocabulary).collect() == []


def test_token_count_filter_evaluates_udf_once_without_shuffle(spark, sample_folder):
    plan = get_query_plan(
        queries.token_counts(spark, sample_folder).where("over_limit")
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_queries_match_reference_tokenizers_on_sample_data(
    spark, sample_folder, library_ids
):
    expected_round_trips, expected_counts = [], []
    for doc_id, text in fetch_sql_rows(
        sample_folder, "SELECT doc_id, text FROM documents"
    ):
        ids, count = tiktoken_ids(text), len(library_ids(text))
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected_round_trips.append((doc_id, len(ids), *digests))
        expected_counts.append((doc_id, len(text.encode()), count, count > 1024))
    assert_rows_equal(
        queries.bpe_round_trip(spark, sample_folder), expected_round_trips
    )
    assert_rows_equal(queries.token_counts(spark, sample_folder), expected_counts)
