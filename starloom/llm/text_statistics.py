"""Per-text counts and per-line features used by the quality rules."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

from starloom.llm.ragged import Ragged, ranges
from starloom.llm.words import Words, number_pairs, hash_windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# In UTF-8, these bytes begin a character. Non-ASCII characters are treated as letters.
LEAD_BYTES = bytes(range(0xC0, 0x100))
CHARACTER_STARTS = bytes(range(0x80)) + LEAD_BYTES
ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + LEAD_BYTES

# A bias term, two line-level features, then word fractions. All are language-independent.
LINE_FEATURES = (
    "bias",
    "brevity",
    "ends_sentence",
    "only_punctuation",
    "with_symbols",
    "with_digits",
    "in_capitals",
    "exclaiming",
    "same_as_previous",
)


@dataclass(frozen=True, eq=False)
class TextStatistics:
    """A batch of texts, split into words and non-blank lines.

    Attributes:
        words: The words of each text.
        lines: The bytes of each line, without its line break.
        line_words: The words of each line.
        text_lines: The line indices of each text.
    """

    words: Words
    lines: Ragged
    line_words: Ragged
    text_lines: Ragged

    @classmethod
    def of(cls, texts: Ragged) -> TextStatistics:
        """Split UTF-8 texts into words and non-blank lines."""
        words = Words.of(texts)
        newlines = np.flatnonzero(texts.values == ord("\n"))
        boundaries = np.unique(np.concatenate([texts.offsets, newlines, newlines + 1]))
        word_offsets = np.searchsorted(words.starts, boundaries)
        non_blank = np.flatnonzero(np.diff(word_offsets))
        return cls(
            words,
            Ragged.from_texts(
                Ragged(texts.values, boundaries).to_binary().take(non_blank)
            ),
            Ragged(
                words.texts.values,
                np.append(word_offsets[non_blank], len(words.starts)),
            ),
            Ragged(
                np.arange(len(non_blank)),
                np.searchsorted(boundaries[non_blank], texts.offsets),
            ),
        )

    def per_text(self, per_line: np.ndarray) -> np.ndarray:
        """Sum a per-line count or flag for each text."""
        return self.text_lines.with_values(per_line).sums()

    def line_counts(self, target_bytes: bytes) -> np.ndarray:
        """Count occurrences of the target bytes in the words of each line."""
        return self._per_line(self._word_counts(target_bytes))

    def repeated_lines(self) -> np.ndarray:
        """Flag lines that duplicate an earlier line in the same text."""
        line_keys = number_pairs(
            self.text_lines.row_numbers(), self.lines.distinct()[1]
        )
        is_duplicate = np.ones(len(line_keys), bool)
        is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
        return is_duplicate

    def repeated_words(self) -> np.ndarray:
        """Count the words in each text that are covered by an 8-gram repeated within that text."""
        words = self.words.texts
        ngrams = hash_windows(words, REPEAT_WINDOW)
        keys = number_pairs(ngrams.row_numbers(), ngrams.values)
        starts = ranges(words.offsets[:-1], ngrams.lengths).values[
            np.bincount(keys)[keys] > 1
        ]
        covered = np.zeros(len(words.values), bool)
        for offset in range(REPEAT_WINDOW):
            covered[starts + offset] = True
        return words.with_values(covered).sums()

    def line_features(self) -> np.ndarray:
        """Return the ``LINE_FEATURES`` matrix, with one row per line and values in [0, 1]."""
        lines = self.line_words
        distinct = self.words.distinct
        last_bytes = distinct.values[
            distinct.offsets[lines.values[lines.offsets[1:] - 1] + 1] - 1
        ]
        uppercase_counts = self._word_counts(string.ascii_uppercase.encode())
        word_flags = (
            self._word_counts(ALPHANUMERIC) == 0,
            self._word_counts(SYMBOLS) > 0,
            self._word_counts(string.digits.encode()) > 0,
            uppercase_counts
            > np.maximum(self._word_counts(string.ascii_lowercase.encode()), 1),
            self._word_counts(b"!") > 0,
        )
        same_as_previous = lines.values == np.roll(lines.values, 1)
        same_as_previous[lines.offsets[:-1]] = False
        counts = [
            *map(self._per_line, word_flags),
            lines.with_values(same_as_previous).sums(),
        ]
        base_features = (
            np.ones(len(lines)),
            1 / lines.lengths,
            np.isin(last_bytes, list(b".?")),
        )
        return np.column_stack(
            [*base_features, *(count / lines.lengths for count in counts)]
        )

    def _word_counts(self, target_bytes: bytes) -> np.ndarray:
        distinct = self.words.distinct
        return distinct.with_values(
            np.isin(np.arange(256), list(target_bytes))[distinct.values]
        ).sums()

    def _per_line(self, per_distinct_word: np.ndarray) -> np.ndarray:
        return self.line_words.with_values(
            per_distinct_word[self.line_words.values]
        ).sums()
