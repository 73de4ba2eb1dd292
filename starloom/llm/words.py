"""Word splitting and n-gram hashing for batches of texts.

Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.llm.ragged import Ragged, ranges


@dataclass(frozen=True, eq=False)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        distinct: The bytes of each distinct word.
        texts: The words of each text, as indices into ``distinct``.
        starts: The byte offset of each word occurrence within the batch.
    """

    distinct: Ragged
    texts: Ragged
    starts: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> Words:
        """Split UTF-8 texts into words."""
        content = texts.values
        in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
        after_boundary = np.append(True, ~in_word)
        after_boundary[texts.offsets] = True
        is_word_start = in_word & after_boundary[:-1]

        starts = np.flatnonzero(is_word_start)
        word_bytes = content[in_word]
        offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
        distinct, codes = Ragged(word_bytes, offsets).distinct()
        return cls(
            distinct, Ragged(codes, np.searchsorted(starts, texts.offsets)), starts
        )


def ascii_lower(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return texts.with_values(np.frombuffer(texts.values.tobytes().lower(), np.uint8))


def number_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of small non-negative integers, with one id per distinct pair."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def hash_windows(
    rows: Ragged,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = number_pairs,
) -> Ragged:
    """Hash each sliding window of ``width`` values per row. Equal windows get equal hashes.

    Each hash combines those of two shorter windows that cover it, so the width doubles per step.
    """
    hashes, current_width = rows.values, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine(hashes[:-step], hashes[step:])
        current_width = current_width + step
    window_starts = ranges(rows.offsets[:-1], np.maximum(rows.lengths - width + 1, 0))
    return window_starts.with_values(hashes[window_starts.values])
