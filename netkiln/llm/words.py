"""Split batches of texts into dictionary-encoded words, so expensive operations run once per distinct word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from netkiln.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class WordSpans(NamedTuple):
    """Byte spans and dictionary codes for the words in a batch of texts.

    Word i spans ``starts[i]:stops[i]`` and equals ``distinct[codes[i]]``. Text t contains the words in the index
    range ``bounds[t]:bounds[t + 1]``.
    """

    starts: np.ndarray
    stops: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_segment_ids(np.diff(self.bounds))


def byte_isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``byte_values``."""
    return np.frombuffer(
        bytearray(data).translate(bytes(value in byte_values for value in range(256))),
        bool,
    )


def split_words(
    data: np.ndarray, offsets: np.ndarray, separator_mask: np.ndarray | None = None
) -> WordSpans:
    """Split texts into words on separator bytes (whitespace by default). Words never cross text boundaries."""
    in_word = ~(
        byte_isin(data, WHITESPACE) if separator_mask is None else separator_mask
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    prev_in_word = np.append(False, in_word)
    next_in_word = np.append(in_word, False)
    starts = np.flatnonzero(next_in_word & (is_boundary | ~prev_in_word))
    stops = np.flatnonzero(prev_in_word & (is_boundary | ~next_in_word))
    encoded = to_binary_array(
        data[in_word], lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    return WordSpans(
        starts,
        stops,
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(starts, offsets),
    )
