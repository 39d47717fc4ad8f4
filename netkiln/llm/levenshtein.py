"""Fuzzy matching of words against a lexicon within a bounded edit distance.

Each word has a Levenshtein automaton (Schulz and Mihov 2002), simulated with one bit mask per edit count
(Wu and Manber 1992): bit j is set if the input so far matches the word's first j characters within that many edits.
A depth-first traversal of the lexicon trie advances the automata for a whole batch of words at once. A word is
dropped when its automaton has no active states, and a branch is pruned when no words remain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from netkiln.llm.arrays import fixed_size_slices, get_byte_buffer, lengths_to_offsets

# A word's state mask must fit in 64 bits, with room for inserted characters.
MAX_TERM_LENGTH = 56
MAX_EDITS = 7

_MASK_BATCH_SIZE = 1 << 21


@dataclass
class _TrieNode:
    """A trie node. ``reach`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[int, _TrieNode] = field(default_factory=dict)
    term: int | None = None
    reach: int = 0


def _advance_states(states: np.ndarray, char_masks: np.ndarray) -> np.ndarray:
    """Consume one character as a match or an edit. ``char_masks`` marks its positions in each word."""
    shifted = states << 1
    next_states = shifted & char_masks
    for edits in range(1, len(states)):
        next_states[edits] |= (
            states[edits - 1] | shifted[edits - 1] | next_states[edits - 1] << 1
        )
    return next_states


class LevenshteinTrie:
    """A trie of distinct terms, each with its own maximum edit distance (insertions, deletions and substitutions)."""

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        if (
            any(not 0 < len(term) <= MAX_TERM_LENGTH for term in terms)
            or max(max_edits, default=0) > MAX_EDITS
        ):
            raise ValueError(
                f"terms must have 1 to {MAX_TERM_LENGTH} letters and allow at most {MAX_EDITS} edits"
            )
        self._max_edits = list(max_edits)
        self._root = _TrieNode(reach=max(max_edits, default=0))
        self._shortest = min(
            (len(term) - edits for term, edits in zip(terms, max_edits)), default=1
        )
        self._longest = max(
            (len(term) + edits for term, edits in zip(terms, max_edits)), default=0
        )
        alphabet = sorted({ord(char) for term in terms for char in term})
        self._letter_numbers = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._letter_numbers[alphabet] = np.arange(1, len(alphabet) + 1)
        self._letters = len(alphabet) + 1
        for term_id, (term, edits) in enumerate(zip(terms, max_edits, strict=True)):
            node = self._root
            for char in term:
                node = node.children.setdefault(
                    int(self._letter_numbers[ord(char)]), _TrieNode()
                )
                node.reach = max(node.reach, edits)
            node.term = term_id

    def _places(
        self, words: pa.Array, lengths: np.ndarray, dtype: np.dtype
    ) -> np.ndarray:
        """Build a mask per character and word, with bit j set if the character occurs at position j (1-based)."""
        code_points = np.frombuffer(
            get_byte_buffer(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_ids = self._letter_numbers.take(code_points, mode="clip")
        starts = lengths_to_offsets(lengths)
        char_masks = np.zeros((self._letters, len(words)), dtype)
        for position in range(lengths.max()):
            word_ids = np.flatnonzero(lengths > position)
            char_masks[char_ids[starts[word_ids] + position], word_ids] |= dtype.type(
                2 << position
            )
        return char_masks

    def _intersect(
        self, words: pa.Array, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        dtype = np.min_scalar_type(1 << self._longest)
        char_masks = self._places(words, lengths, dtype)
        accept_masks = dtype.type(1) << lengths.astype(dtype)
        initial_states = np.array(
            [(2 << edits) - 1 for edits in range(self._root.reach + 1)], dtype
        )
        stack = [
            (
                self._root,
                np.arange(len(words)),
                initial_states[:, None].repeat(len(words), axis=1),
            )
        ]
        while stack:
            node, active, states = stack.pop()
            if node.term is not None:
                accepted = (
                    states[: self._max_edits[node.term] + 1] & accept_masks[active] > 0
                )
                yield active[accepted[-1]], node.term, accepted[:, accepted[-1]].argmax(
                    axis=0
                )
            for char_id, child in node.children.items():
                next_states = _advance_states(
                    states[: child.reach + 1], char_masks[char_id].take(active)
                )
                if len(still_active := np.flatnonzero(next_states[-1] > 0)):
                    stack.append(
                        (
                            child,
                            active.take(still_active),
                            next_states.take(still_active, axis=1),
                        )
                    )

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return all matches as a (3, n) array whose rows are the word index, term index and edit distance."""
        lengths = pc.utf8_length(words).to_numpy()
        candidates = np.flatnonzero(
            (self._shortest <= lengths) & (lengths <= self._longest)
        )
        results = [np.empty((3, 0), np.int64)]
        for batch in (
            candidates[rows]
            for rows in fixed_size_slices(
                len(candidates), _MASK_BATCH_SIZE // self._letters
            )
        ):
            for matched, term_id, edits in self._intersect(
                words.take(batch), lengths[batch]
            ):
                results.append(
                    np.array([batch[matched], np.full(len(edits), term_id), edits])
                )
        return np.concatenate(results, axis=1)
