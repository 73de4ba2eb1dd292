from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import pytest

from starloom.llm import queries
from starloom.llm.lm_scoring import PRIOR, fit_models, score_documents
from starloom.llm.vocabulary import load_vocabulary, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, fetch_sql_rows

TARGET_ROWS = [
    (1, make_prose(30, seed=5)),
    (2, None),
    (3, "words that only the target has"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(resolve_tokenizer_path(queries.TRAINING_TOKENIZER))


def build_reference_bigram_model(corpus, total_tokens, vocab_size):
    """Return the mean loss function of a bigram model with counts scaled to ``total_tokens``."""
    bigram_counts = Counter(pair for ids in corpus for pair in pairwise([None, *ids]))
    context_counts = Counter(previous for previous, _ in bigram_counts.elements())
    unigram_counts = Counter(token for _, token in bigram_counts.elements())
    scale = total_tokens / bigram_counts.total()

    def compute_probability(previous, token):
        unigram_prob = (scale * unigram_counts[token] + 1) / (total_tokens + vocab_size)
        scaled_count = scale * bigram_counts[previous, token]
        return (scaled_count + PRIOR * unigram_prob) / (
            scale * context_counts[previous] + PRIOR
        )

    return lambda ids: -sum(
        math.log(compute_probability(*pair)) for pair in pairwise([None, *ids])
    ) / len(ids)


def test_losses_match_reference_model_regardless_of_broadcast_limit(
    spark, odd_docs, vocabulary, library_ids
):
    rows = [
        *EDGE_CASE_ROWS,
        (50, "Neither model has seen this sentence."),
        (51, TARGET_ROWS[2][1]),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "key", "row", "score")
    models = fit_models(documents(spark, TARGET_ROWS), odd_docs, vocabulary)
    scored_rows = collect_rows(score_documents(docs_df, models))
    for limit in (0, 300):
        scored_df = score_documents(docs_df, models, max_broadcast_bigrams=limit)
        assert Counter(collect_rows(scored_df)) == Counter(scored_rows)

    corpora = [
        [library_ids(text) for _, text in corpus]
        for corpus in (TARGET_ROWS, EDGE_CASE_ROWS)
    ]
    total_tokens = sum(map(len, corpora[0]))
    target, background = (
        build_reference_bigram_model(corpus, total_tokens, len(vocabulary.tokens))
        for corpus in corpora
    )
    assert len(scored_rows) == len(rows)
    for doc_id, *metrics in scored_rows:
        ids = library_ids(dict(rows)[doc_id])
        expected_losses = ids and [
            target(ids),
            background(ids),
            target(ids) - background(ids),
        ]
        assert metrics == pytest.approx(
            [len(ids), *(expected_losses or [None] * 3)], abs=1e-5
        )


def test_models_fit_on_empty_input_are_uniform(spark, no_docs, vocabulary):
    models = fit_models(no_docs, no_docs, vocabulary)
    assert score_documents(no_docs, models).collect() == []
    scored_df = score_documents(documents(spark, [(1, "one")]), models)
    uniform_loss = round(math.log(len(vocabulary.tokens)), 4)
    assert_rows_equal(
        scored_df.selectExpr("round(target_loss, 4)", "score"), [(uniform_loss, 0.0)]
    )


def test_held_out_high_quality_documents_score_better_than_low_quality(
    spark, larger_folder
):
    scores = dict(
        queries.cross_entropy_scores(spark, larger_folder)["doc_id", "score"].collect()
    )
    held_out_query = "SELECT doc_id, quality FROM labels WHERE quality = 0 OR toxic = 1"
    labels = fetch_sql_rows(larger_folder, held_out_query)
    high_quality_scores, low_quality_scores = (
        [scores[doc_id] for doc_id, quality in labels if quality == q] for q in (1, 0)
    )
    concordant_pairs = sum(
        positive < negative
        for positive in high_quality_scores
        for negative in low_quality_scores
    )
    assert concordant_pairs >= 0.9 * len(high_quality_scores) * len(low_quality_scores)
