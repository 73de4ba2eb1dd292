"""Encode documents to token IDs with the ``tokenizers`` library, caching results per pre-token.

The library spends most of its time pre-tokenizing and tracking offsets that aren't needed here.
Texts are therefore pre-tokenized in bulk, and only a worker's cache misses are sent to the model.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.ragged import Ragged
from starloom.llm.vocabulary import byte_alphabet, parse_definition, read_tokenizer_file

# Token IDs are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

PRETOKEN_CACHE_SIZE = 1_000_000


class DocumentEncoder:
    """Encodes texts and appends ``end_id`` to each, without adding other special tokens."""

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._definition = read_tokenizer_file(tokenizer_path)
        self._splitter = parse_definition(self._definition).splitter
        self._end_id = end_id
        self._known: pa.Table | None = None

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token IDs of each text, followed by the end-of-document ID."""
        pretokens = self._splitter.split(texts)
        return pretokens.expand(self._look_up(pretokens.distinct)).appended(
            self._end_id
        )

    def _look_up(self, pretokens: Ragged) -> Ragged:
        if self._known is None or len(self._known) > PRETOKEN_CACHE_SIZE:
            self._known = self._special_tokens()
        # Build the hash table on the batch's pre-tokens and probe it with the much larger cache.
        matches = pc.index_in(self._known["piece"], pretokens.to_binary())
        hit_indices = matches.drop_null().to_numpy()
        cached_lists = self._known["ids"].filter(matches.is_valid())
        cached_ids = Ragged.from_lists(cached_lists.combine_chunks())

        miss_indices = np.delete(np.arange(len(pretokens)), hit_indices)
        new_pretokens = pretokens.take(miss_indices)
        new_ids = self._tokenize(new_pretokens)
        self._known = pa.concat_tables(
            [self._known, _build_cache_entries(new_pretokens, new_ids)]
        )
        return Ragged.concatenate([cached_ids, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _tokenize(self, pretokens: Ragged) -> Ragged:
        alphabet = byte_alphabet()
        byte_to_char = Ragged.from_texts(sorted(alphabet, key=alphabet.get))
        model_inputs = (
            byte_to_char.take(pretokens.values).joined(pretokens.offsets).to_binary()
        )
        ids, offsets = [], [0]
        for tokens in map(
            self._library.model.tokenize,
            np.asarray(model_inputs.cast(pa.large_string())),
        ):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return Ragged(np.array(ids, ID_TYPE), np.array(offsets))

    def _special_tokens(self) -> pa.Table:
        special_tokens = self._splitter.specials
        ids = np.array(
            [self._library.token_to_id(token.decode()) for token in special_tokens],
            ID_TYPE,
        )
        return _build_cache_entries(
            Ragged.from_texts(special_tokens), Ragged(ids, np.arange(len(ids) + 1))
        )

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _build_cache_entries(pretokens: Ragged, ids: Ragged) -> pa.Table:
    return pa.table({"piece": pretokens.to_binary(), "ids": ids.to_lists()})
