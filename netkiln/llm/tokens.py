"""Tokenize full texts into token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from netkiln.llm.arrays import (
    fixed_size_slices,
    get_byte_buffer,
    concat_ranges,
    lengths_to_offsets,
)
from netkiln.llm.words import split_words

TOKEN_DTYPE = np.dtype("<u4")

# Memory budget for the word-to-token-ids cache in each Python worker.
_WORD_CACHE_BYTES = 32 << 20
_WORD_BATCH_SIZE = 256

_WHITESPACE_TEST_TEXT = " It's  one\ttext,\r\n\nwith\v12 odd\fgaps . "


class _FullTextEncoder:
    """Encodes texts into a flat array of token ids and per-text offsets."""

    def __init__(self, definition: str):
        # Spark already runs one task per core, so tokenizer parallelism is unnecessary.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids_of(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        ids = [np.array(encoding.ids, TOKEN_DTYPE) for (encoding,) in encodings]
        return np.concatenate([np.empty(0, TOKEN_DTYPE), *ids]), lengths_to_offsets(
            np.array([*map(len, ids)], np.int64)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._ids_of(texts.to_pylist())


class _CachedWordEncoder(_FullTextEncoder):
    """Encodes each distinct word once and caches the first words seen, which include the frequent ones."""

    def __init__(self, definition: str):
        super().__init__(definition)
        # Use the space as a separator token, so many words can be encoded in one call and split afterwards.
        self._tokenizer.add_special_tokens([AddedToken(" ", normalized=False)])
        self._space = self._tokenizer.token_to_id(" ")
        self._remembered = (
            pa.array([], pa.string()),
            np.empty(0, np.uint8),
            np.zeros(1, np.int32),
        )

    def _with_new_words(self, new_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of the cached words followed by ``new_words``, caching them if they fit."""
        (cached_words, ids, offsets), word_strings = (
            self._remembered,
            new_words.to_numpy(zero_copy_only=False),
        )
        delimited_ids, _ = self._ids_of(
            " ".join(word_strings[rows]) + " "
            for rows in fixed_size_slices(len(new_words), _WORD_BATCH_SIZE)
        )
        end_offsets = (
            len(ids)
            + np.flatnonzero(delimited_ids == self._space)
            - np.arange(len(new_words))
        )
        ids = np.append(
            ids,
            delimited_ids[delimited_ids != self._space].astype(
                np.min_scalar_type(delimited_ids.max(initial=0))
            ),
        )
        offsets = np.append(offsets, end_offsets.astype(offsets.dtype))
        if (
            cached_words.nbytes + new_words.nbytes + ids.nbytes + offsets.nbytes
            <= _WORD_CACHE_BYTES
        ):
            self._remembered = pa.concat_arrays([cached_words, new_words]), ids, offsets
        return ids, offsets

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(*get_byte_buffer(texts))
        cached_words = self._remembered[0]
        distinct_words = words.distinct.cast(pa.string())
        positions = pc.index_in(cached_words, value_set=distinct_words)
        cache_rows = np.full(len(distinct_words), -1)
        cache_rows[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid()
        )
        cache_misses = np.flatnonzero(cache_rows < 0)
        cache_rows[cache_misses] = len(cached_words) + np.arange(len(cache_misses))
        ids, offsets = self._with_new_words(distinct_words.take(cache_misses))
        starts = offsets[cache_rows][words.codes]
        lengths = (offsets[cache_rows + 1] - offsets[cache_rows])[words.codes]
        return (
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )


@functools.lru_cache(maxsize=1)
def _load_encoder(definition: str, by_words: bool) -> _FullTextEncoder:
    return _CachedWordEncoder(definition) if by_words else _FullTextEncoder(definition)


@dataclass(frozen=True)
class TokenEncoder:
    """A tokenizer's JSON ``definition`` and its end-of-document token id.

    Set ``by_words`` only for tokenizers that discard whitespace and never form a token across it. Each distinct word
    is then encoded once, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    by_words: bool = False

    @staticmethod
    def from_file(path: str, end_id: int, by_words: bool = False) -> TokenEncoder:
        """Load a tokenizer file. Its contents are serialized with the tasks, so executors need no local copy."""
        definition = Path(path).read_text(encoding="utf-8")
        if by_words:
            ids, offsets = _load_encoder(definition, False).encode(
                pa.array([_WHITESPACE_TEST_TEXT, *_WHITESPACE_TEST_TEXT.split()])
            )
            if not np.array_equal(*np.split(ids, offsets[1:2])):
                raise ValueError(
                    f"the tokens of {path} depend on white space, so it cannot encode by words"
                )
        return TokenEncoder(definition, end_id, by_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat token id array and per-text offsets, appending ``end_id`` to each text."""
        ids, offsets = _load_encoder(self.definition, self.by_words).encode(texts)
        pa.default_memory_pool().release_unused()
        return np.insert(
            ids.astype(TOKEN_DTYPE), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))
