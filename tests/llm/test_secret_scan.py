"""Tests for secret detection and masking. All credentials in this file are fake."""

from __future__ import annotations

import random
import re
import string
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.randomness import ALPHABET, RandomnessModel, bootstrap_samples
from starloom.llm.secret_scan import mask_secrets, scan_secrets
from starloom.sources.records import from_records
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns, words
from tests.support import assert_rows_equal, get_query_plan, fetch_sql_rows

SECRET_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
HEX = "0123456789abcdef" * 2
KEY = "q7Zr2LxV9pKd4TbW8mYc3HfJ6sNg"


@pytest.fixture(scope="module")
def model(spark, sample_folder):
    docs_df = queries.read_table(spark, sample_folder, "documents")
    return RandomnessModel.train(bootstrap_samples(docs_df))


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_secret_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        *(
            "token",
            "PassWd",
            "api_key",
            "APIKEY",
            "ſecret",
            "to\u212aen",
            "=",
            ":",
            " ",
            '"',
            "'",
        ),
        *("token=", "AKIA", "ABCDEFGH123", "4", HEX[:31], "short", "🙂", "é", "\n"),
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "token=token: abcdefghij", f"🙂 {HEX} " * 20_000]),
    ]
    scanned_rows = scan_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets"), model
    ).collect()
    assert [
        (*row[:3], [s[:3] for s in row["secrets"] if s[0] in SECRET_PATTERNS])
        for row in scanned_rows
    ] == [
        (doc_id, text, "extra", reference_secret_spans(text)) for doc_id, text in rows
    ]


def test_assignment_span_includes_name_and_reports_value_offset(spark, model):
    scanned_row = scan_secrets(
        documents(spark, [(1, f'é token: "{HEX}"')]), model
    ).first()
    pattern_matches = [
        tuple(secret)
        for secret in scanned_row["secrets"]
        if secret["kind"] in SECRET_PATTERNS
    ]
    assert pattern_matches == [("assign", 2, 42, 10), ("hex", 10, 42, 10)]


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = (ALPHABET, string.ascii_letters + string.digits, "0123456789ABCDEF")
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    identifiers = [
        separator.join(words(7, seed))
        for separator in ("", "_", "-", "/")
        for seed in range(100)
    ]
    identifiers += [
        "getUserAccountBalanceById",
        "MAXIMUM_CONNECTION_TIMEOUT",
        "internationalization",
    ]
    identifiers += [
        "usr/local/share/documentation",
        "Donaudampfschifffahrtsgesellschaft",
        "-" * 80,
    ]
    scanned_df = scan_secrets(documents(spark, enumerate(keys + identifiers)), model)
    flagged = {row["text"] for row in scanned_df.where("size(secrets) > 0").collect()}
    assert len(flagged & set(keys)) >= 0.98 * len(keys)
    assert not flagged & set(identifiers)


def test_score_sums_transition_weights_learned_from_labelled_samples(spark):
    samples = [
        ("ababab", True),
        ("aaaaaa", False),
        (None, True),
        ("", False),
        ("é!a", None),
    ]
    trained_model = RandomnessModel.train(
        from_records(spark, samples, "value string, is_random boolean")
    )
    scores = (trained_model.score(F.lit(text)) for text in ("ab", "aa", "aab!", ""))
    ab_score, aa_score, combined_score, empty_score = (
        spark.range(1).select(*scores).first()
    )
    assert (
        ab_score > 0 > aa_score
        and combined_score == pytest.approx(aa_score + ab_score)
        and empty_score == 0
    )


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark, model):
    expected_by_input = {
        f'\ufeff🙂 token = "{HEX}"\ufeff é {KEY}.': '\ufeff🙂 token = "[SECRET]"\ufeff é [SECRET].',
        f"secret:x.{HEX}.AKIAABCDEFGH1234.y!": "secret:[SECRET]!",
        f"{HEX} é " * 20_000: "[SECRET] é " * 20_000,
        HEX: "[SECRET]",
    }
    masked_df = mask_secrets(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(expected_by_input)]), model
    )
    assert_rows_equal(
        masked_df, [*EDGE_CASE_ROWS, *enumerate(expected_by_input.values())]
    )


def test_empty_input_trains_neutral_model(no_docs):
    neutral_model = RandomnessModel.train(bootstrap_samples(no_docs))
    assert set(neutral_model.log_ratios) == {0.0}
    assert scan_secrets(no_docs, neutral_model).collect() == []


def test_query_matches_reference_without_python_udfs_or_shuffles(spark, sample_folder):
    expected = []
    for doc_id, text in fetch_sql_rows(
        sample_folder, "SELECT doc_id, text FROM documents"
    ):
        spans = reference_secret_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                bool(spans),
            )
        )
    findings_df = queries.secret_findings(spark, sample_folder)
    assert_rows_equal(findings_df.withColumn("spans", F.col("spans") != ""), expected)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(findings_df))
