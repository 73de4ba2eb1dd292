from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.packing import assemble_sequences, pack
from starloom.llm.packing_plan import PackingPattern, SumIndex, best_fit, plan_sequences
from starloom.sources.records import from_records
from tests.llm.samples import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    max_partition_fraction,
    collect_rows,
    fetch_sql_rows,
    inject_task_failures,
)

CAPACITY = 40
LENGTHS = st.lists(st.integers(1, CAPACITY), min_size=1, max_size=30)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def expand_patterns(patterns):
    return [pattern.lengths for pattern in patterns for _ in range(pattern.repeats)]


def split_into_chunks(doc_id, token_ids):
    """Yield chunks of up to 1,024 token IDs, aligned to the end, with a checksum for each."""
    ends = sorted(range(len(token_ids), 0, -1024))
    for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, chunk_index, start, end - start, zlib.crc32(
            np.array(token_ids[start:end], "<u4").tobytes()
        )


def count_gapless_sequences(rows, capacity):
    chunks_by_sequence = defaultdict(list)
    for row in rows:
        chunks_by_sequence[row["sequence_id"]].append((row["offset"], row["length"]))
    assert sorted(chunks_by_sequence) == list(range(len(chunks_by_sequence)))
    for chunks in chunks_by_sequence.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(chunks_by_sequence)


@HYPOTHESIS_SETTINGS
@given(LENGTHS)
def test_plan_assigns_each_chunk_once_within_capacity(lengths):
    sequences = expand_patterns(plan_sequences(Counter(lengths), CAPACITY))
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert max(map(sum, sequences)) <= CAPACITY


@HYPOTHESIS_SETTINGS
@given(LENGTHS)
def test_sum_index_finds_smallest_complement_if_one_exists(lengths):
    index = SumIndex(Counter(lengths), CAPACITY)
    remaining = sorted(lengths)
    while remaining:
        *others, longest = remaining
        candidates = (
            subset for size in range(4) for subset in combinations(others, size)
        )
        expected = next(
            (subset for subset in candidates if longest + sum(subset) == CAPACITY), None
        )
        actual = index.complement((longest,))
        assert (actual is None) == (expected is None)
        if actual:
            assert (len(actual), sum(actual)) == (len(expected), sum(expected))
        pattern = index.consume((longest, *(actual or ())))
        for length in pattern.lengths * pattern.repeats:
            remaining.remove(length)


@HYPOTHESIS_SETTINGS
@given(LENGTHS)
def test_batched_best_fit_matches_sequential_best_fit(lengths):
    loads = []
    for length in sorted(lengths * 3, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(
        map(sum, expand_patterns(best_fit(Counter(lengths * 3), CAPACITY)))
    ) == sorted(loads)


def test_exact_complements_use_fewer_sequences_than_best_fit_at_scale():
    length_counts = {4: 6 * 10**9, 3: 12 * 10**9}
    assert plan_sequences(length_counts, 10) == [PackingPattern((4, 3, 3), 6 * 10**9)]
    assert sum(pattern.repeats for pattern in best_fit(length_counts, 10)) == 7 * 10**9


def test_edge_case_rows_are_chunked_packed_and_assembled(odd_docs, library_ids):
    packed_df = pack(
        queries.document_pieces(with_conflicting_columns(odd_docs, "ids", "length")),
        1024,
    )
    rows = packed_df.collect()
    assert_rows_equal(
        [(*row[:4], row["ids_crc32"]) for row in rows],
        [
            chunk
            for doc_id, text in EDGE_CASE_ROWS
            for chunk in split_into_chunks(doc_id, [*library_ids(text), 2])
        ],
    )
    ids_by_sequence = {
        row["sequence_id"]: row["ids"]
        for row in assemble_sequences(packed_df).collect()
    }
    assert len(ids_by_sequence) == count_gapless_sequences(rows, 1024)
    assert all(
        ids_by_sequence[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
        for row in rows
    )


def test_leaves_invalid_lengths_unassigned_and_preserves_other_columns(spark):
    lengths_df = from_records(spark, [(None,), (0,), (11,), (5,), (5,)], "length int")
    packed_df = pack(with_conflicting_columns(lengths_df, "offset", "rank", "row"), 10)
    assert packed_df.columns == [
        "length",
        "rank",
        "row",
        "a.b`c",
        "sequence_id",
        "offset",
    ]
    assert_rows_equal(
        packed_df.select("length", "sequence_id", "offset"),
        [(None, None, None), (0, None, None), (11, None, None), (5, 0, 0), (5, 0, 5)],
    )


def test_skewed_packing_is_balanced_and_deterministic_across_repartitioning_and_retries(
    spark, as_if_large
):
    chunks_df = spark.range(6_000).selectExpr(
        "id", "if(id % 3 > 0, 7, 1 + id % 31) AS length"
    )
    packed_df = pack(chunks_df, 32)
    count_gapless_sequences(packed_df.collect(), 32)
    assert max_partition_fraction(packed_df) < 0.3
    assert_rows_equal(
        pack(inject_task_failures(chunks_df.repartition(3)), 32),
        collect_rows(packed_df),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert pack(queries.document_pieces(no_docs), 1024).collect() == []


def test_query_packing_is_near_optimal_on_sample_data(
    spark, sample_folder, library_ids
):
    doc_rows = fetch_sql_rows(sample_folder, "SELECT doc_id, text FROM documents")
    rows = queries.packed_pieces(spark, sample_folder).collect()
    assert_rows_equal(
        [row[:5] for row in rows],
        [
            chunk
            for doc_id, text in doc_rows
            for chunk in split_into_chunks(doc_id, [*library_ids(text), 2])
        ],
    )
    assert (
        count_gapless_sequences(rows, 1024)
        <= 1.02 * sum(row["length"] for row in rows) / 1024
    )
