"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are fitted, one on target-domain text and one on the general corpus. To keep them
comparable, both use the same tokenizer, so neither has out-of-vocabulary words; both use the same
smoothing; and the background counts are scaled to the target's size. Each model predicts

    P(token | previous) = (count(previous, token) + PRIOR * P(token)) / (count(previous) + PRIOR)

A token's loss is the loss of an unseen bigram, minus a gain if the bigram was seen. The first term
needs only vocabulary-sized vectors. The gains grow with the corpus, so they stay in a DataFrame: a
bounded number of the most frequent are broadcast, and the rest, which have no hot keys, are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    SLICE_BYTES,
    Results,
    column,
    prepare_workers,
    sanitize_text,
    map_text_batches,
)
from starloom.llm.bpe import encode_texts
from starloom.llm.ragged import Ragged
from starloom.llm.vocabulary import Vocabulary
from starloom.operators.snapshots import materialize_result, stored_snapshot

MODELS = ("target", "background")
PRIOR = 20.0

# Losses are summed as integer millionths of a nat, so results don't depend on summation order.
UNITS_PER_NAT = 1_000_000

# A broadcast bigram takes 24 bytes.
MAX_BROADCAST_BIGRAMS = 2**20


@dataclass(frozen=True, eq=False)
class BigramModelPair:
    """A target and a background model. Bigrams are encoded as ``previous << 32 | token``.

    Attributes:
        vocabulary: The tokenizer vocabulary. Its last id plus one marks the start of a text.
        context_losses: Per model, the previous id's contribution to an unseen bigram's loss.
        token_losses: Per model, the token's contribution to an unseen bigram's loss.
        gains: Each seen ``bigram`` with its ``frequency``, ``target`` and ``background`` gain.
    """

    vocabulary: Vocabulary
    context_losses: np.ndarray
    token_losses: np.ndarray
    gains: DataFrame


def fit_models(
    target: DataFrame,
    background: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
) -> BigramModelPair:
    """Fit both models by counting every bigram. A model with no training text is uniform."""
    spark = target.sparkSession
    num_ids = len(vocabulary.tokens) + 1
    counts = stored_snapshot(_count_bigrams(target, background, vocabulary, text_col))
    counts = counts.selectExpr(
        "*", "bigram >> 32 AS previous", f"bigram % {2**32} AS token"
    )
    contexts = _collect_totals(counts, "previous", num_ids)
    tokens = _collect_totals(counts, "token", num_ids)

    target_size, background_size = tokens.sum(axis=1)
    scales = np.array(
        [[1.0], [target_size / background_size if tokens.any(axis=1).all() else 1.0]]
    )
    smoothed = tokens[:, :-1] * scales + 1
    priors = PRIOR * smoothed / smoothed.sum(axis=1, keepdims=True)

    weights = pa.table(
        [np.arange(num_ids - 1), *(scales / priors)], names=["token", *MODELS]
    )
    weighted = counts.alias("seen").join(
        F.broadcast(spark.createDataFrame(weights)).alias("weight"), "token"
    )
    gains = weighted.selectExpr(
        "bigram",
        "seen.background AS frequency",
        *(
            f"bigint(round({UNITS_PER_NAT} * log1p(seen.{model} * weight.{model}))) AS {model}"
            for model in MODELS
        ),
    )
    losses = np.log(contexts * scales + PRIOR), -np.log(priors)
    return BigramModelPair(
        vocabulary,
        *(np.rint(UNITS_PER_NAT * nats).astype(np.int64) for nats in losses),
        gains,
    )


def score_documents(
    docs: DataFrame,
    models: BigramModelPair,
    key: str = "doc_id",
    text_col: str = "text",
    max_broadcast_bigrams: int = MAX_BROADCAST_BIGRAMS,
) -> DataFrame:
    """Return each document's id, ``n_tokens``, both losses, and their difference as ``score``.

    ``target_loss`` and ``background_loss`` are in nats per token. A lower score means the text is
    closer to the target. All three are null for null or empty text. Identical texts get the same
    score, even with null or duplicate ids, and for any broadcast limit. Other columns are ignored.
    """
    spark = docs.sparkSession

    def compute_scores() -> DataFrame:
        is_frequent = F.col("frequency") >= _min_frequency(
            models.gains, max_broadcast_bigrams
        )
        scorer = _Scorer(
            models, models.gains.where(is_frequent).drop("frequency").toArrow()
        )
        scorer_bc = spark.sparkContext.broadcast(scorer)
        partial_losses = map_text_batches(
            docs.select(column(key).alias("key"), column(text_col).alias("text")),
            "text",
            lambda texts: scorer_bc.value.partial_losses(texts),
            "n_tokens long, target long, background long, rare array<long>",
        )
        partial_losses = stored_snapshot(
            partial_losses.drop("text").withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_bigrams = partial_losses.select("row", F.explode("rare").alias("bigram"))
        matched = rare_bigrams.join(
            models.gains.where(~is_frequent).hint("merge"), "bigram"
        )
        rare_gains = matched.groupBy("row").agg(
            *(F.sum(name).alias(f"{name}_gain") for name in MODELS)
        )

        target, background = (
            F.expr(f"{name} - coalesce({name}_gain, 0)") for name in MODELS
        )
        denominator = F.col("n_tokens") * UNITS_PER_NAT
        return partial_losses.join(rare_gains, "row", "left").select(
            F.col("key").alias(key),
            "n_tokens",
            F.try_divide(target, denominator).alias("target_loss"),
            F.try_divide(background, denominator).alias("background_loss"),
            F.try_divide(target - background, denominator).alias("score"),
        )

    return materialize_result(spark, compute_scores)


class _Scorer:
    """The part of the models that is broadcast to every task."""

    def __init__(self, models: BigramModelPair, frequent_gains: pa.Table) -> None:
        self._vocabulary = models.vocabulary
        self._frequent = pd.Index(frequent_gains["bigram"].to_numpy())
        # The index lookup returns -1 for any other bigram, which selects the appended gain of 0.
        gains = [np.append(frequent_gains[model].to_numpy(), 0) for model in MODELS]
        self._models = list(zip(models.context_losses, models.token_losses, gains))

    def partial_losses(self, texts: Ragged) -> Results:
        """Return each text's token count, losses excluding rare-bigram gains, and rare bigrams."""
        bigrams = _extract_bigrams(texts, self._vocabulary)
        codes, distinct = pd.factorize(bigrams.values)
        indices = self._frequent.get_indexer(distinct)
        previous, token = np.divmod(distinct, 2**32)
        losses = (
            bigrams.with_values(
                (contexts[previous] + tokens[token] - gains[indices])[codes]
            ).sums()
            for contexts, tokens, gains in self._models
        )
        return bigrams.lengths, *losses, bigrams.where((indices < 0)[codes]).to_lists()


def _extract_bigrams(texts: Ragged, vocabulary: Vocabulary) -> Ragged:
    ids = encode_texts(texts, vocabulary)
    previous = np.roll(ids.values, 1).astype(np.int64)
    previous[ids.offsets[:-1][ids.lengths > 0]] = len(vocabulary.tokens)
    return ids.with_values(previous << 32 | ids.values)


def _count_bigrams(
    target: DataFrame, background: DataFrame, vocabulary: Vocabulary, text_col: str
) -> DataFrame:
    prepare_workers(target.sparkSession)
    vocabulary_bc = target.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in Ragged.from_texts(batch["text"]).slices(SLICE_BYTES):
                bigram_counts = np.unique(
                    _extract_bigrams(texts, vocabulary_bc.value).values,
                    return_counts=True,
                )
                yield pa.record_batch(list(bigram_counts), names=["bigram", "count"])

    def compute_counts(docs: DataFrame) -> DataFrame:
        texts = docs.select(sanitize_text(text_col).alias("text"))
        return texts.mapInArrow(count_partition, "bigram long, count long")

    counts = compute_counts(target).selectExpr(
        "bigram", "count AS target", "0L AS background"
    )
    counts = counts.union(
        compute_counts(background).selectExpr("bigram", "0L", "count")
    )
    return counts.groupBy("bigram").agg(
        *(F.sum(model).alias(model) for model in MODELS)
    )


def _collect_totals(counts: DataFrame, id_col: str, num_ids: int) -> np.ndarray:
    """Sum the counts per model and id. At most one row per id is collected to the driver."""
    sums = (
        counts.groupBy(id_col)
        .agg(*(F.sum(model).alias(model) for model in MODELS))
        .toArrow()
    )
    totals = np.zeros((len(MODELS), num_ids))
    totals[:, sums[id_col].to_numpy()] = [sums[model].to_numpy() for model in MODELS]
    return totals


def _min_frequency(gains: DataFrame, limit: int) -> int:
    """Return the lowest power-of-two frequency threshold that selects at most ``limit`` bigrams."""
    histogram = (
        gains.where("frequency > 0")
        .groupBy(F.length(F.bin("frequency")))
        .count()
        .collect()
    )
    for bit_length, count in sorted(histogram, reverse=True):
        limit -= count
        if limit < 0:
            return 2**bit_length
    return 1
