"""Text quality statistics for any space-delimited language: character classes, word shapes and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from netkiln.llm.arrays import get_byte_buffer, run_starts
from netkiln.llm.words import WHITESPACE, WordSpans, byte_isin, split_words

# Order matters: each byte is assigned to the first class that contains it.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(128, 256)),
    "digit": string.digits.encode(),
    "space": WHITESPACE,
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": bytes(range(128)),
}
_BYTE_TO_CLASS = bytes(
    [value in members for members in _CHARACTER_CLASSES.values()].index(True)
    for value in range(256)
)
_LETTERS = string.ascii_letters.encode() + _CHARACTER_CLASSES["non_ascii"]
_SENTENCE_TERMINATORS = b".!?\"'"

_KEY_BITS = 40
# Odd multiplier for Fibonacci hashing: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _character_class_ratios(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    sizes = np.diff(offsets)
    counts = np.zeros((len(sizes), len(_CHARACTER_CLASSES)))
    for text_counts, start, stop in zip(counts, offsets, offsets[1:]):
        text_counts[:] = np.bincount(classes[start:stop], minlength=len(text_counts))
    return {
        f"{name}_share": count / np.maximum(sizes, 1)
        for name, count in zip(_CHARACTER_CLASSES, counts.T)
    }


def _mean_per_text(words: WordSpans, values: np.ndarray) -> np.ndarray:
    """Average per-word ``values`` over each text, returning 0 for texts with no words."""
    return np.diff(np.append(0, np.cumsum(values))[words.bounds]) / np.maximum(
        np.diff(words.bounds), 1
    )


def _ngram_repetition_ratios(words: WordSpans, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of n-grams that repeat an earlier one and the share of the most frequent one."""
    text_indices = words.owners
    num_ngrams = max(len(words.codes) - n + 1, 0)
    num_texts = len(words.bounds) - 1
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        hashes = (
            hashes + words.codes[offset : offset + num_ngrams].astype(np.uint64)
        ) * _GOLDEN_RATIO_64
    keys = text_indices[:num_ngrams] << _KEY_BITS | (hashes >> 64 - _KEY_BITS).astype(
        np.int64
    )
    keys = np.sort(keys[text_indices[:num_ngrams] == text_indices[n - 1 :]])
    group_starts = run_starts(keys)
    group_text_indices = keys[group_starts] >> _KEY_BITS
    counts = np.diff(group_starts, append=len(keys))
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, group_text_indices, counts)
    totals = np.maximum(np.bincount(group_text_indices, counts, num_texts), 1)
    return (
        np.bincount(group_text_indices, counts - 1, num_texts) / totals,
        max_counts / totals,
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named statistics over each full text. Texts must be non-null, and all statistics are 0 for empty ones."""
    data, offsets = get_byte_buffer(texts)
    words = split_words(data, offsets)
    lines = split_words(data, offsets, byte_isin(data, b"\r\n"))
    lengths = words.stops - words.starts
    text_indices = words.owners
    repeats_previous = np.zeros(len(text_indices), bool)
    repeats_previous[1:] = (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    (repeated_word_ratio, top_word_ratio), (
        repeated_trigram_ratio,
        top_trigram_ratio,
    ) = _ngram_repetition_ratios(words, 1), _ngram_repetition_ratios(words, 3)
    return _character_class_ratios(data, offsets) | {
        "bytes": np.diff(offsets),
        "words": np.diff(words.bounds),
        "word_length": _mean_per_text(words, lengths),
        "short_word_share": _mean_per_text(words, lengths <= 3),
        "long_word_share": _mean_per_text(words, lengths >= 20),
        "letter_first_share": _mean_per_text(
            words, byte_isin(data[words.starts], _LETTERS)
        ),
        "letter_last_share": _mean_per_text(
            words, byte_isin(data[words.stops - 1], _LETTERS)
        ),
        "echoed_word_share": _mean_per_text(words, repeats_previous),
        "repeated_word_share": repeated_word_ratio,
        "top_word_share": top_word_ratio,
        "repeated_triple_share": repeated_trigram_ratio,
        "top_triple_share": top_trigram_ratio,
        "line_length": _mean_per_text(lines, lines.stops - lines.starts),
        "finished_line_share": _mean_per_text(
            lines, byte_isin(data[lines.stops - 1], _SENTENCE_TERMINATORS)
        ),
        "repeated_line_share": _ngram_repetition_ratios(lines, 1)[0],
    }
