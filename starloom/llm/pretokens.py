r"""Vectorized pre-tokenization of text batches for byte-level BPE.

The splits match the standard pattern used by byte-level vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Boundaries are derived from the class of each character and its neighbours, without running a regex.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from starloom.llm.ragged import Ragged

OTHER, LETTER, NUMBER, WHITESPACE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", WHITESPACE: r"\s+"}

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

SURROGATES = slice(0xD800, 0xE000)
CHARACTERS_PER_PROBE = 16_384


def character_classes(match_fn: Callable[[str, str], str]) -> np.ndarray:
    """Build a lookup table from code point to character class using the given regex engine.

    Engines support different Unicode versions, so each tokenizer library is probed separately.
    ``match_fn(pattern, text)`` returns the characters of the text that the pattern matches.
    """
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), SURROGATES)
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for start in range(0, len(code_points), CHARACTERS_PER_PROBE):
        text = (
            code_points[start : start + CHARACTERS_PER_PROBE]
            .tobytes()
            .decode("utf-32-le")
        )
        for char_class, pattern in CLASS_PATTERNS.items():
            classes[
                np.frombuffer(match_fn(pattern, text).encode("utf-32-le"), "<u4")
            ] = char_class
    return classes


@dataclass(frozen=True, eq=False)
class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    Attributes:
        distinct: The bytes of each distinct pre-token.
        texts: The pre-tokens of each text, as row indices into ``distinct``.
    """

    distinct: Ragged
    texts: Ragged

    def expand(self, ids: Ragged) -> Ragged:
        """Expand token ids per distinct pre-token into token ids per text."""
        return ids.take(self.texts.values).joined(self.texts.offsets)


@dataclass(frozen=True, eq=False)
class PreTokenizer:
    """Splits texts by character class. Each token in ``specials`` is always its own pre-token."""

    classes: np.ndarray
    specials: tuple[bytes, ...] = ()

    def split(self, texts: Ragged) -> PreTokens:
        """Split texts into pre-tokens. The input must be valid UTF-8."""
        special_spans = self._special_spans(texts)
        boundaries = np.zeros(len(texts.values) + 1, bool)
        boundaries[texts.offsets] = True
        boundaries[special_spans.ravel()] = True

        is_start = self._starts(texts.values, boundaries)
        for start, end in special_spans.tolist():
            is_start[start + 1 : end] = False
        offsets = np.flatnonzero(is_start)
        distinct, codes = Ragged(texts.values, offsets).distinct()
        return PreTokens(
            distinct, Ragged(codes, np.searchsorted(offsets, texts.offsets))
        )

    def _starts(self, content: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token. Matches never cross ``boundaries``."""
        byte_classes = self._byte_classes(content)
        is_start = boundaries.copy()
        is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

        # Split off the last whitespace character before other text; a space prefixes that text.
        is_whitespace = byte_classes == WHITESPACE
        is_run_end = is_whitespace[:-1] & ~is_whitespace[1:] & ~boundaries[1:-1]
        is_prefix_space = is_run_end & (content[:-1] == ord(" "))
        is_start[:-2] |= is_prefix_space
        is_start[1:-1] &= ~is_prefix_space
        standalone_offsets = np.flatnonzero(is_run_end & ~is_prefix_space)
        while (is_continuation := content[standalone_offsets] & 0xC0 == 0x80).any():
            standalone_offsets -= is_continuation
        is_start[standalone_offsets] = True

        apostrophes = np.flatnonzero((content == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~boundaries[matches + offset]]
                matches = matches[content[matches + offset] == letter]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def _byte_classes(self, content: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        byte_classes = np.frombuffer(
            bytearray(content).translate(self.classes[:256]), np.uint8
        )
        lead_offsets = np.flatnonzero(content >= 0xC0)
        widths = 2 + (content[lead_offsets] >= 0xE0) + (content[lead_offsets] >= 0xF0)
        for width in (2, 3, 4):
            byte_offsets = lead_offsets[widths == width] + np.arange(width)[:, None]
            code_points = content[byte_offsets[0]].astype(np.int32) & (0x7F >> width)
            for continuation_offsets in byte_offsets[1:]:
                code_points = code_points << 6 | content[continuation_offsets] & 0x3F
            byte_classes[byte_offsets] = self.classes[code_points]
        return byte_classes

    def _special_spans(self, texts: Ragged) -> np.ndarray:
        spans = []
        if self.specials:
            longest_first = sorted(self.specials, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            content = texts.values.data
            offsets = texts.offsets.tolist()
            for start, end in zip(offsets, offsets[1:]):
                spans += [
                    match.span() for match in pattern.finditer(content, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)
