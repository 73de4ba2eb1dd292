from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.crf import ChainModel
from starloom.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    sample_labelled_documents,
    train_line_model,
)
from starloom.sources.records import from_records
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, fetch_sql_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def model(spark, sample_folder):
    tables = (
        queries.read_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )
    return train_line_model(sample_labelled_documents(*tables))


def reference_base_metrics(text):
    tokens = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def path_score(model, features, path):
    transition_score = sum(
        model.transitions[transition] for transition in pairwise(path)
    )
    return np.dot(path, features @ model.weights) + transition_score


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in (1, 2, 3, 7) * 5:
        model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(length, 3))
        paths = np.array(list(product((0, 1), repeat=length)))
        path_weights = np.exp([path_score(model, features, path) for path in paths])

        decoded = model.decode(
            np.vstack([features] * 2), np.array([0, length, length, 2 * length])
        )
        assert decoded.tolist() == paths[path_weights.argmax()].tolist() * 2
        log_partition, marginals, _ = model.marginals(features[None])
        assert log_partition[0] == pytest.approx(np.log(path_weights.sum()))
        assert marginals[0] == pytest.approx(path_weights @ paths / path_weights.sum())


def test_fit_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.random((400, 2)) < 0.5, 6, axis=1)
    features = (labels - 0.5 + rng.normal(size=labels.shape))[..., None]
    model = ChainModel.fit(features[:200], labels[:200])
    decoded = model.decode(features[200:].reshape(-1, 1), np.arange(201) * 12)
    baseline_accuracy = np.mean((features[200:, :, 0] > 0) == labels[200:])
    assert np.mean(decoded == labels[200:].ravel()) > baseline_accuracy + 0.08


def test_base_metrics_match_reference(spark, model):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "é|\t", "\n", "\r\n", "<b>\u00a0 "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    tokens = [f"w{number}" for number in range(85)]
    boundary_cases = [
        tokens[:19],
        tokens[:20],
        tokens + tokens[:15],
        tokens[:84] + tokens[:15],
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate([*texts, *map(" ".join, boundary_cases)])]
    quality_df = evaluate_quality(
        with_conflicting_columns(documents(spark, rows), "kept", "n_words"), model
    )
    assert_rows_equal(
        quality_df.select("doc_id", *BASE),
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in rows],
    )
    assert [reference_base_metrics(text)[-1] for _, text in rows[-4:]] == [
        True,
        False,
        False,
        True,
    ]
    assert quality_df.where("kept AND base_failed").isEmpty()


def test_filters_by_content_line_ratio(spark, model):
    menu = "\n".join(" | ".join(words(14, seed)) for seed in range(4))
    rows = [
        (1, f"{menu}\n\n{make_prose(9, 1)}"),
        (2, f"{make_prose(2, 2)}\n{menu}"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept", "row")
    labels = dict(
        evaluate_quality(docs_df, model)["doc_id", "line_is_content"].collect()
    )
    assert labels == {1: [False] * 4 + [True] * 9, 2: [True] * 2 + [False] * 4, 3: []}
    assert_rows_equal(
        filter_by_quality(docs_df, model), [(*rows[0], "extra", "extra", "extra")]
    )


def test_prose_with_many_numbers_is_content(spark, model):
    text = (
        " ".join(f"{word} {1900 + year}" for year, word in enumerate(words(20, seed=3)))
        + "."
    )
    assert filter_by_quality(documents(spark, [(1, text)]), model).count() == 1


def test_lines_default_to_content_without_labels(spark, odd_docs, no_docs):
    labels_df = from_records(spark, [(None, 0), (6, None)], "doc_id long, quality int")
    neutral_model = train_line_model(sample_labelled_documents(odd_docs, labels_df))
    assert (
        evaluate_quality(odd_docs, neutral_model).where("kept = base_failed").isEmpty()
    )
    assert evaluate_quality(no_docs, neutral_model).collect() == []


def test_predictions_match_held_out_labels(spark, larger_folder):
    docs_df, labels_df = (
        queries.read_table(spark, larger_folder, name)
        for name in ("documents", "labels")
    )
    trained_model = train_line_model(
        sample_labelled_documents(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    quality_df = evaluate_quality(
        docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), trained_model
    )
    accuracy_df = quality_df.where("NOT base_failed").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert accuracy_df.first()[0] >= 0.98


def test_query_matches_reference_on_sample_data(spark, sample_folder):
    doc_rows = fetch_sql_rows(sample_folder, "SELECT doc_id, text FROM documents")
    assert_rows_equal(
        queries.quality_results(spark, sample_folder).select("doc_id", *BASE),
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in doc_rows],
    )
