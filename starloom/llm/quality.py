"""Filter training documents by quality, using heuristic rules and their share of content.

A conditional random field (CRF) labels each line as content or boilerplate. The lines of a text are
labelled jointly, so an ambiguous line, such as a heading, takes its label from its neighbours.
Evaluation is map-only; the model has only a few parameters, fitted on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import Results, column, map_text_batches
from starloom.llm.crf import ChainModel
from starloom.llm.ragged import Ragged
from starloom.llm.sampling import bounded_sample, take_by_hash
from starloom.llm.text_statistics import (
    CHARACTER_STARTS,
    LINE_FEATURES,
    SYMBOLS,
    TextStatistics,
)

PASSAGE_LINES = 3
CHAIN_LINES = 12

QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, line_is_content array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample labelled documents as ``text`` and ``is_content`` (true when ``quality`` is 1)."""
    doc_labels = labels.select(
        column(key).alias("key"), (F.col("quality") == 1).alias("is_content")
    )
    sample = bounded_sample(doc_labels.dropna(), max_documents)
    texts = docs.select(column(key).alias("key"), column(text).alias("text"))
    return texts.join(F.broadcast(sample), "key").drop("key")


def train_line_model(examples: DataFrame, max_passages: int = 12_000) -> ChainModel:
    """Train the line classifier on examples whose ``is_content`` label covers the whole ``text``.

    Texts are split into passages of a few lines. Up to ``max_passages`` of these are concatenated
    into training chains, so the model sees both same-label and cross-label transitions. With too
    few lines or only one class, the returned model labels every line as content.
    """
    passages = examples.dropna().selectExpr("is_content", "split(text, '\n') AS lines")
    starts_sql = f"sequence(1, size(lines), {PASSAGE_LINES})"
    slice_sql = f"first -> array_join(slice(lines, first, {PASSAGE_LINES}), '\n')"
    passages = passages.selectExpr(
        "is_content", f"explode(transform({starts_sql}, {slice_sql})) AS text"
    )
    sample = take_by_hash(passages.distinct(), max_passages).withColumn(
        "place", F.xxhash64("*")
    )
    featurized = map_text_batches(
        sample, "text", _extract_line_features, "features array<double>"
    )
    table = featurized.drop("text").toArrow().sort_by("place")

    n_features = len(LINE_FEATURES)
    features = Ragged.from_lists(table["features"].combine_chunks())
    labels = np.repeat(table["is_content"].to_numpy(), features.lengths // n_features)
    labels = labels[: len(labels) - len(labels) % CHAIN_LINES].reshape(-1, CHAIN_LINES)
    if labels.all() or not labels.any():
        return ChainModel(np.zeros(n_features), np.zeros((2, 2)))
    return ChainModel.fit(
        features.values[: labels.size * n_features].reshape(*labels.shape, -1), labels
    )


def evaluate_quality(
    docs: DataFrame,
    model: ChainModel,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Add document-level quality columns, replacing any existing columns with the same names.

    * ``n_words``, ``word_chars`` and ``n_symbols`` count words, word characters and symbols.
    * ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    * ``n_repeat_words`` counts the words in 8-grams that occur more than once in the text.
    * ``base_failed`` is true if there are too few words or too many repeated words.
    * ``line_is_content`` labels each line that contains a word. Ties resolve to content.
    * ``content_share`` is the fraction of ``word_chars`` in content lines.
    * ``kept`` is true if the base rules pass and the content share meets the minimum.

    A text that is null or has no words gets zero for every metric and is not ``kept``. All rows
    are preserved, including duplicates.
    """
    return map_text_batches(
        docs,
        text,
        lambda texts: _evaluate_texts(texts, model, rules),
        QUALITY_RESULT_SCHEMA,
    )


def filter_by_quality(
    docs: DataFrame,
    model: ChainModel,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with every input column unchanged."""
    nested = docs.select(F.struct("*").alias("row"), column(text).alias("text"))
    return evaluate_quality(nested, model, rules).where("kept").select("row.*")


def _extract_line_features(texts: Ragged) -> Results:
    statistics = TextStatistics.of(texts)
    offsets = statistics.text_lines.offsets * len(LINE_FEATURES)
    return [Ragged(statistics.line_features().ravel(), offsets).to_lists()]


def _evaluate_texts(texts: Ragged, model: ChainModel, rules: QualityRules) -> Results:
    statistics = TextStatistics.of(texts)
    n_words = statistics.words.texts.lengths
    n_repeated = statistics.repeated_words()
    failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )

    is_content = model.decode(statistics.line_features(), statistics.text_lines.offsets)
    line_chars = statistics.line_counts(CHARACTER_STARTS)
    word_chars = statistics.per_text(line_chars)
    content_share = statistics.per_text(line_chars * is_content) / np.maximum(
        word_chars, 1
    )
    return (
        n_words,
        word_chars,
        statistics.per_text(statistics.line_counts(SYMBOLS)),
        statistics.per_text(statistics.repeated_lines()),
        n_repeated,
        failed,
        ~failed & (content_share >= rules.min_content_share),
        content_share,
        statistics.text_lines.with_values(is_content).to_lists(),
    )
