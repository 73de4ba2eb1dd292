"""Load byte-level BPE vocabularies from ``tiktoken`` and ``tokenizers`` files."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import tiktoken
from tokenizers import Regex, pre_tokenizers

from starloom.llm.merging import BpeMergeTable
from starloom.llm.pretokens import PreTokenizer, character_classes
from starloom.llm.ragged import Ragged

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Limit the file size because vocabularies are broadcast.
MAX_FILE_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The pre-tokenizer and lookup tables needed to encode and decode text.

    Attributes:
        splitter: Splits texts into pre-tokens.
        merges: Merges the bytes of a pre-token into token ids.
        tokens: The bytes of each token, indexed by id.
        atomic_ids: Ids of tokens that bypass the merges when a pre-token matches them exactly.
    """

    splitter: PreTokenizer
    merges: BpeMergeTable
    tokens: Ragged
    atomic_ids: np.ndarray

    def find(self, pretokens: Ragged, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the candidate id whose bytes match each pre-token, or -1 if there is none."""
        indices = pc.index_in(
            pretokens.to_binary(), self.tokens.take(candidate_ids).to_binary()
        )
        return np.append(candidate_ids, -1)[indices.fill_null(-1).to_numpy()].astype(
            np.int32
        )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_tokenizer_file(path: str) -> str:
    """Read a vocabulary file, raising ``ValueError`` if it is too large to broadcast."""
    if (size := os.path.getsize(path)) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has {size} bytes; a vocabulary may have {MAX_FILE_BYTES}."
        )
    return Path(path).read_text(encoding="utf-8")


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``.json`` file in ``tokenizers`` format, or any other file as ``tiktoken`` ranks."""
    parse = parse_definition if path.endswith(".json") else parse_ranks
    return parse(read_tokenizer_file(path))


@lru_cache(maxsize=4)
def parse_ranks(lines: str) -> Vocabulary:
    """Parse a ``tiktoken`` rank file.

    Two tokens merge if their concatenation is also a token, whose id is the merge rank.
    """
    entries = (line.split() for line in lines.splitlines() if line)
    token_to_id = {base64.b64decode(token): int(rank) for token, rank in entries}
    ranks = {
        (token_to_id[token[:split]], token_to_id[token[split:]]): rank
        for token, rank in token_to_id.items()
        for split in range(1, len(token))
        if token[:split] in token_to_id and token[split:] in token_to_id
    }
    tokens = _build_token_bytes({rank: token for token, rank in token_to_id.items()})
    merges = BpeMergeTable(_byte_ids(token_to_id), ranks, range(len(tokens)))
    return Vocabulary(
        PreTokenizer(_tiktoken_classes()),
        merges,
        tokens,
        np.array(list(token_to_id.values())),
    )


@lru_cache(maxsize=4)
def parse_definition(definition: str) -> Vocabulary:
    """Parse ``tokenizers`` JSON with an explicit merge list. Added tokens match within texts."""
    config = json.loads(definition)
    _require_plain_byte_level(config)
    vocab = config["model"]["vocab"]
    alphabet = byte_alphabet()
    added_tokens = {
        entry["id"]: entry["content"].encode() for entry in config["added_tokens"]
    }
    token_to_id = {
        bytes(map(alphabet.__getitem__, token_str)): token_id
        for token_str, token_id in vocab.items()
        if alphabet.keys() >= set(token_str)
    }
    raw_merges = config["model"]["merges"]
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges]
    ranks = {
        (vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(pairs)
    }
    return Vocabulary(
        PreTokenizer(_tokenizers_classes(), tuple(added_tokens.values())),
        BpeMergeTable(
            _byte_ids(token_to_id),
            ranks,
            [vocab[left + right] for left, right in pairs],
        ),
        _build_token_bytes(
            {token_id: token for token, token_id in token_to_id.items()} | added_tokens
        ),
        np.array(list(added_tokens), np.int64),
    )


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE definitions.

    Printable, non-space bytes represent themselves; the others use code points from U+0100.
    """
    remapped = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in remapped}
    return printable | {chr(256 + index): byte for index, byte in enumerate(remapped)}


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            entry[option]
            for entry in config["added_tokens"]
            for option in added_token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE with the standard split pattern is supported."
        )


def _byte_ids(token_to_id: Mapping[bytes, int]) -> list[int]:
    return [token_to_id[bytes([byte])] for byte in range(256)]


def _build_token_bytes(tokens: Mapping[int, bytes]) -> Ragged:
    return Ragged.from_texts(
        [tokens.get(token_id) for token_id in range(max(tokens) + 1)]
    )


@cache
def _tiktoken_classes() -> np.ndarray:
    def extract_matches(pattern: str, text: str) -> str:
        ranks = {bytes([byte]): byte for byte in range(256)}
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.decode(encoding.encode_ordinary(text))

    return character_classes(extract_matches)


@cache
def _tokenizers_classes() -> np.ndarray:
    def extract_matches(pattern: str, text: str) -> str:
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        return "".join(match for match, _ in splitter.pre_tokenize_str(text))

    return character_classes(extract_matches)
