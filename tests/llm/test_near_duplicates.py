from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import near_duplicates as grouping
from starloom.llm import queries
from starloom.llm.minhash import MinHash
from starloom.llm.near_duplicates import drop_near_duplicates, near_duplicates
from starloom.llm.private_shingles import find_dissimilar_documents
from starloom.llm.ragged import Ragged
from starloom.sources.records import from_records
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns, words
from tests.support import assert_rows_equal, fetch_sql_rows


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def brute_force_near_duplicates(rows, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _ in rows
    ]


def make_variant(tokens, num_edits, rng):
    variant = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        variant[position] = f"edit{rng.randrange(10**9)}"
    return variant


@pytest.mark.parametrize(("bits", "size", "errors"), [(16, 6, 1), (4, 9, 2), (1, 4, 0)])
def test_signatures_within_guaranteed_distance_share_a_key(bits, size, errors):
    minhash = MinHash(bits=bits, chunk_size=size, chunk_errors=errors)
    rng = np.random.default_rng(0)

    def has_shared_key(flipped_positions):
        left = rng.integers(0, 2**bits, minhash.positions)
        right = left ^ np.isin(np.arange(minhash.positions), flipped_positions)
        return bool(np.intersect1d(*minhash.keys(np.array([left, right]))).size)

    for _ in range(50):
        # Worst case: as many chunks as possible exceed the mismatch tolerance by exactly one.
        starts = rng.permutation(minhash.chunks) * size
        worst_case = [
            start + offset
            for start in starts
            for offset in rng.permutation(size)[: errors + 1]
        ]
        assert has_shared_key(worst_case[: minhash.guaranteed_distance])
        assert not has_shared_key(worst_case)


def test_signature_positions_differ_independently_at_jaccard_distance_rate():
    minhash = MinHash()
    pairs = [
        (range(start, start + 94), range(start + 10, start + 104))
        for start in range(0, 200_000, 200)
    ]
    texts = Ragged.from_texts(
        [" ".join(map(str, tokens)) for pair in pairs for tokens in pair]
    )
    signatures = minhash.matrix(Ragged.from_texts(minhash.sketch(texts)[2]))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(minhash.positions * 0.2, rel=0.03)
    assert distances.var() == pytest.approx(minhash.positions * 0.2 * 0.8, rel=0.15)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    tokens = [str(number) for number in range(104)]
    rows = [
        *EDGE_CASE_ROWS,
        *[(20, "ONE"), (21, "É two"), (22, "é two"), (23, "é\n\ttwo "), (24, "")],
        *[
            (30, " ".join(tokens)),
            (31, " ".join(tokens[:89])),
            (32, " ".join(tokens[16:])),
        ],
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "id", "kept", "digest")
    expected = brute_force_near_duplicates(rows, 85)
    assert [row[2] for row in expected[-8:]] == [3, 21, 22, 22, 24, 30, 30, 32]
    assert_rows_equal(near_duplicates(docs_df, MinHash(85)), expected)


@pytest.mark.parametrize("crowd_blocks", [1, 1_000])
def test_handles_large_clusters_chains_and_shared_passages_in_small_blocks(
    spark, as_if_large, monkeypatch, crowd_blocks
):
    monkeypatch.setattr(grouping, "CROWD_BLOCKS", crowd_blocks)
    rng = random.Random(3)
    dense_base, sparse_base, passage, long_text = (
        words(count, seed=count) for count in (200, 150, 60, 700)
    )
    texts = [
        *(make_variant(dense_base, rng.randrange(3), rng) for _ in range(150)),
        *(make_variant(sparse_base, rng.randint(1, 7), rng) for _ in range(150)),
        *(passage + words(rng.randint(3, 40), seed) for seed in range(1000, 1100)),
        *(long_text[start : start + 100] for start in range(0, 600, 8)),
        *[dense_base] * 100,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    assert_rows_equal(
        near_duplicates(documents(spark, rows), block_bytes=15_000),
        brute_force_near_duplicates(rows, 80),
    )


def test_prunes_documents_only_above_private_shingle_bound(spark):
    # With 80 shared shingles and an 80% threshold, a pair can have up to 20 private shingles in total.
    template = [f"word{i}" for i in range(84)]
    suffix_lengths = [(1, 0), (2, 10), (3, 11), (4, 20), (5, 21), (6, 50), (6, 1)]
    rows = [
        (
            doc_id,
            " ".join(template + [f"own{count}-{i}" for i in range(count)]),
            80 + count,
        )
        for doc_id, count in suffix_lengths
    ]
    docs_df = from_records(spark, rows, "id long, text string, n_shingles long")
    assert_rows_equal(
        find_dissimilar_documents(docs_df, MinHash(80)),
        [(3, False), (4, False), (5, True)],
    )


def test_groups_templated_pages_without_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    template = words(100, seed=5)
    pages = [template + words(rng.randint(30, 60), seed) for seed in range(2000, 2400)]
    texts = [
        *pages,
        *(make_variant(page, 1, rng) for page in pages[:5]),
        *(template + words(length, seed=3000 + length) for length in range(4, 28)),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))

    tile_row_counts = []
    original_confirmed = grouping._confirmed

    def spy_confirmed(tiles_df, minhash):
        tile_row_counts.append(tiles_df.count())
        return original_confirmed(tiles_df, minhash)

    monkeypatch.setattr(grouping, "_confirmed", spy_confirmed)
    assert_rows_equal(
        near_duplicates(documents(spark, rows), block_bytes=15_000),
        brute_force_near_duplicates(rows, 80),
    )
    assert sum(tile_row_counts) < 2 * len(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(odd_docs, "id", "row", "kept")
    )
    assert_rows_equal(
        deduplicated_df,
        [(*row, *["extra"] * 4) for row in dict(EDGE_CASE_ROWS).items() if row[0] != 7],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    rows = fetch_sql_rows(sample_folder, "SELECT doc_id, text FROM documents")
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_folder),
        brute_force_near_duplicates(rows, 85),
    )
