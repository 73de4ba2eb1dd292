"""Exact token counting that skips BPE merges for pre-tokens known to be a single token.

A vocabulary entry does not always encode to one token, since the merges may never produce it.
Each entry is therefore encoded once before the job, and only those that yield a single token use
the fast path. The token id list of a text is never materialised.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from starloom.llm.batches import Results, map_text_batches
from starloom.llm.ragged import Ragged
from starloom.llm.vocabulary import Vocabulary


def find_single_token_ids(vocabulary: Vocabulary) -> np.ndarray:
    """Return the ids whose string encodes to a single token as a standalone pre-token."""
    single_token_ids = np.flatnonzero(
        vocabulary.merges.merge(vocabulary.tokens).lengths == 1
    )
    return np.union1d(single_token_ids, vocabulary.atomic_ids)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, without a shuffle.

    Both are 0 for a null or empty text. An added token counts as one token. All rows, including
    duplicates, and all other columns are preserved. Existing columns with these names are replaced.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, find_single_token_ids(vocabulary))
    )
    return map_text_batches(
        docs,
        text_col,
        lambda texts: _count_bytes_and_tokens(texts, *broadcast.value),
        "n_bytes long, n_tokens long",
    )


def _count_bytes_and_tokens(
    texts: Ragged, vocabulary: Vocabulary, single_token_ids: np.ndarray
) -> Results:
    pretokens = vocabulary.splitter.split(texts)
    unmatched = np.flatnonzero(
        vocabulary.find(pretokens.distinct, single_token_ids) < 0
    )
    counts = np.ones(len(pretokens.distinct), np.int64)
    counts[unmatched] = vocabulary.merges.merge(
        pretokens.distinct.take(unmatched)
    ).lengths
    return (
        texts.lengths,
        pretokens.texts.with_values(counts[pretokens.texts.values]).sums(),
    )
