"""Shingle sets, their b-bit MinHash signatures, and the keys of a multi-index Hamming join.

Two signatures differ in a position with probability at most one minus the similarity of their sets.
A signature is split into m chunks. By the pigeonhole principle, two signatures that differ in fewer
than m * (r + 1) positions have a chunk with at most r mismatches. Each chunk yields one key for
each way to omit r of its positions, so every such pair of signatures is guaranteed to share a key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import xxhash

from starloom.llm.batches import Results
from starloom.llm.ragged import Ragged, ranges
from starloom.llm.words import Words, ascii_lower, number_pairs, hash_windows

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary"
SIGNATURE_TYPE = np.dtype("<u2")
SHINGLE_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class MinHash:
    """The similarity threshold and hashing scheme used to find near-duplicate texts.

    Attributes:
        percent: The minimum Jaccard similarity of two shingle sets, as a percentage.
        shingle_words: The number of words per shingle. A shorter text is a single shingle.
        bits: The number of bits kept from each minimum hash value.
        chunk_size: The number of signature positions per chunk.
        chunk_errors: The number of mismatches that a key tolerates in its chunk.
        miss_rate: The probability that a pair exactly at ``percent`` shares no key. It determines
            the number of chunks. The false negative rate is far lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    bits: int = 16
    chunk_size: int = 6
    chunk_errors: int = 1
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and 0 < self.bits <= 16 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Need 1 to 100 percent, 1 to 16 bits, and a miss rate below 1."
            )
        if not 0 <= self.chunk_errors < self.chunk_size or self.shingle_words < 1:
            raise ValueError(
                "A chunk needs more positions than errors, and a shingle a word."
            )

    @cached_property
    def chunks(self) -> int:
        """The number of chunks in a signature."""
        chunk_miss_rate = max(
            self._chance_of_more(self.chunk_errors, self.chunk_size), self.miss_rate
        )
        return math.ceil(math.log(self.miss_rate, chunk_miss_rate))

    @property
    def positions(self) -> int:
        """The length of a signature."""
        return self.chunks * self.chunk_size

    @property
    def guaranteed_distance(self) -> int:
        """The maximum Hamming distance at which two signatures always share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def plausible_distance(self) -> int:
        """The maximum Hamming distance to verify. Similar pairs exceed it only at the miss rate."""
        distance = self.guaranteed_distance
        while self._chance_of_more(distance, self.positions) > self.miss_rate:
            distance += 1
        return distance

    def sketch(self, texts: Ragged) -> Results:
        """Return the size, digest and signature of each shingle set. Equal sets share a digest."""
        shingle_sets = self.hashed_sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        return (
            list(map(len, shingle_sets)),
            digests,
            list(map(self._signature, shingle_sets)),
        )

    def hashed_sets(self, texts: Ragged) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes that are stable across tasks."""
        words = Words.of(ascii_lower(texts))
        word_bytes = words.distinct.to_binary().to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return list(map(_sorted_unique, self._shingles(words, hashes, _hash_pairs)))

    def exact_sets(self, texts: Ragged) -> Ragged:
        """Return the shingle sets of a batch of texts as collision-free ids instead of hashes."""
        words = Words.of(ascii_lower(texts))
        word_ids = np.arange(len(words.distinct)) + 1
        sets = list(map(_sorted_unique, self._shingles(words, word_ids, number_pairs)))
        return Ragged.from_lengths(np.concatenate(sets), np.array(list(map(len, sets))))

    def matrix(self, signatures: Ragged) -> np.ndarray:
        """View binary signatures as a matrix with one row per signature."""
        return signatures.values.view(SIGNATURE_TYPE).reshape(
            len(signatures), self.positions
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's join keys: one hash per chunk and choice of omitted positions."""
        chunked = signatures.reshape(
            len(signatures), self.chunks, self.chunk_size
        ).astype(np.int64)
        keys = np.einsum("ncp,ckp->nck", chunked + 1, self._key_weights)
        return keys.reshape(len(signatures), -1)

    def _shingles(
        self, words: Words, word_ids: np.ndarray, combine: Callable
    ) -> Ragged:
        """Combine word ids into shingle ids. Texts shorter than a shingle are zero-padded first."""
        lengths = words.texts.lengths
        widths = np.where(lengths > 0, np.maximum(lengths, self.shingle_words), 0)
        padded = Ragged.from_lengths(np.zeros(widths.sum(), word_ids.dtype), widths)
        padded.values[ranges(padded.offsets[:-1], lengths).values] = word_ids[
            words.texts.values
        ]
        return hash_windows(padded, self.shingle_words, combine)

    def _signature(self, shingles: np.ndarray) -> bytes:
        min_hashes = np.full(self.positions, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + SHINGLE_BATCH_SIZE].astype(np.uint32)
            np.minimum(
                min_hashes, (self._permutations * batch).min(axis=1), out=min_hashes
            )
        return (min_hashes % 2**self.bits).astype(SIGNATURE_TYPE).tobytes()

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the 32-bit integers."""
        return (
            _hash_constants("permutation", self.positions).astype(np.uint32)[:, None]
            | 1
        )

    @cached_property
    def _key_weights(self) -> np.ndarray:
        indices = range(self.chunk_size)
        masks = [
            ~np.isin(indices, omitted)
            for omitted in combinations(indices, self.chunk_errors)
        ]
        shape = self.chunks, len(masks), self.chunk_size
        return (
            _hash_constants("key", math.prod(shape)).view(np.int64).reshape(shape)
            * masks
        )

    def _chance_of_more(self, max_mismatches: int, num_positions: int) -> float:
        """Return the probability that a pair exactly at the threshold exceeds ``max_mismatches``."""
        match_prob = self.percent / 100
        pmf = np.polynomial.polynomial.polypow(
            [match_prob, 1 - match_prob], num_positions
        )
        return float(pmf[max_mismatches + 1 :].sum())


def _hash_constants(namespace: str, count: int) -> np.ndarray:
    """Generate pseudorandom 64-bit constants that are the same on every machine."""
    labels = (f"{namespace} {index}".encode() for index in range(count))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, labels), np.uint64, count)


_PAIR_FACTORS = _hash_constants("pair", 2) | 1


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _PAIR_FACTORS[0] + right
    mixed = (mixed ^ mixed >> 32) * _PAIR_FACTORS[1]
    return mixed ^ mixed >> 32


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
