"""Find exact and fuzzy mentions of lexicon terms in text and extract their context features."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from netkiln.llm.arrays import get_byte_buffer, run_starts
from netkiln.llm.levenshtein import LevenshteinTrie
from netkiln.llm.words import byte_isin, split_words

# Context features and their prior contributions to the log-odds that a mention is abusive.
CONTEXT_PRIORS = {
    "ordinary_looking": 0.0,
    "misspelled": -0.5,
    "maybe_other_word": -5.0,
    "quoted": -6.5,
    "reported": -2.5,
    "negated": -1.5,
    "addressed": 1.5,
    "piled_up": 2.5,
}

# Cue words for reported speech, negation and second-person address in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = (
    "said says wrote writes called calling quoted quote word words term slur insult insults "
    "sagte schrieb nannte wort beleidigung dit écrit traité mot insulte dijo escribió llamó palabra insulto"
).split()
_NEGATION_WORDS = "not never isn aren wasn nicht kein keine nie jamais nunca".split()
_SECOND_PERSON_WORDS = (
    "you your yourself dich dir dein bist tu toi vous espèce tú eres usted".split()
)

# Maximum distance in tokens from a mention to a cue word, a negation, a quotation mark and another term.
_CUE_WINDOW = 5
_NEGATION_WINDOW = 3
_QUOTE_WINDOW = 30
_PILE_WINDOW = 60

# Digits and these symbols replace letters in obfuscated words.
_OBFUSCATION_CHARS = "@$*"
_WORD_BYTES = (
    string.ascii_letters + string.digits + _OBFUSCATION_CHARS
).encode() + bytes(range(128, 256))
_QUOTATION_MARKS = [ord(mark) for mark in '"«»“”„']


class Mentions(NamedTuple):
    """The text index, term index and context bit mask (one bit per ``CONTEXT_PRIORS`` entry) of each mention."""

    texts: np.ndarray
    terms: np.ndarray
    contexts: np.ndarray

    def select(self, rows: np.ndarray) -> Mentions:
        return Mentions(*(column[rows] for column in self))

    def are(self, context: str) -> np.ndarray:
        return (
            unpack_context_flags(self.contexts)[:, list(CONTEXT_PRIORS).index(context)]
            > 0
        )


def unpack_context_flags(contexts: np.ndarray) -> np.ndarray:
    return contexts[:, None] >> np.arange(len(CONTEXT_PRIORS)) & 1


def _find_punctuation(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of separator bytes and the byte offsets of quotation marks.

    Separators are whitespace and punctuation in ASCII, Latin-1 and U+2000 to U+207F.
    """
    is_separator = ~byte_isin(data, _WORD_BYTES)
    latin = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero(data == 0xE2)
    general = general[data[general + 1] <= 0x81]
    is_separator[
        np.concatenate([latin, latin + 1, general, general + 1, general + 2])
    ] = True
    code_points = (
        0x2000 + (data[general + 1] & 1).astype(int) * 64 + (data[general + 2] & 63)
    )
    quotes = [
        latin[np.isin(data[latin + 1], _QUOTATION_MARKS)],
        general[np.isin(code_points, _QUOTATION_MARKS)],
    ]
    return is_separator, np.sort(
        np.concatenate([np.flatnonzero(data == ord('"')), *quotes])
    )


class TokenizedTexts:
    """A batch of valid UTF-8 texts as lowercase, dictionary-encoded tokens.

    Token i belongs to text ``owners[i]`` and has the value ``distinct[codes[i]]``.
    """

    def __init__(self, texts: pa.Array):
        data, self._offsets = get_byte_buffer(texts)
        is_separator, self._marks = _find_punctuation(data)
        self._words = split_words(data, self._offsets, is_separator)
        normalized = pc.utf8_trim(
            pc.utf8_lower(self._words.distinct.cast(pa.string())), "*"
        ).dictionary_encode()
        self.distinct, self.codes = (
            normalized.dictionary,
            normalized.indices.to_numpy()[self._words.codes],
        )
        self.owners = self._words.owners

    def is_listed(self, words: list[str] | pa.Array) -> np.ndarray:
        """Return a mask of the distinct tokens that appear in ``words``."""
        return pc.is_in(self.distinct, pa.array(words, pa.string())).to_numpy(
            zero_copy_only=False
        )

    def neighbours(self, positions: np.ndarray, offset: int) -> np.ndarray:
        """Return the code of the token at ``offset`` from each position, or -1 if that falls outside the text."""
        bounds = self._words.bounds
        text_ids = self.owners[positions]
        targets = positions + offset
        in_bounds = (bounds[text_ids] <= targets) & (targets < bounds[text_ids + 1])
        return np.where(in_bounds, self.codes.take(targets, mode="clip"), -1)

    def has_near(
        self, positions: np.ndarray, vocab_mask: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        """Check whether the window around each position contains a distinct token selected by ``vocab_mask``."""
        vocab_mask = np.append(vocab_mask, False)
        return np.any(
            [
                vocab_mask[self.neighbours(positions, i)]
                for i in range(-before, after + 1)
                if i
            ],
            axis=0,
        )

    def is_quoted(self, positions: np.ndarray) -> np.ndarray:
        """Check whether each position is inside a quotation that opens and closes within the quote window."""
        if not len(self._marks):
            return np.zeros(len(positions), bool)
        text_ids = self.owners[positions]
        first_quotes = np.searchsorted(self._marks, self._offsets)
        closing = np.searchsorted(self._marks, self._words.starts[positions])
        in_quotes = ((closing - first_quotes[text_ids]) % 2 == 1) & (
            closing < first_quotes[text_ids + 1]
        )
        opens_at, closes_at = np.searchsorted(self._words.starts, self._marks).take(
            [closing - 1, closing], mode="clip"
        )
        return (
            in_quotes
            & (positions - opens_at < _QUOTE_WINDOW)
            & (closes_at - positions <= _QUOTE_WINDOW)
        )


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Longer terms tolerate more edits before matching other words."""
    return 0 if len(term) < 4 else 1 if len(term) < 9 else 2


def _has_adjacent_mention(
    positions: np.ndarray, texts: np.ndarray, terms: np.ndarray, confident: np.ndarray
) -> np.ndarray:
    """Flag confident mentions whose previous or next confident mention is of a different term and within the window."""
    left = np.flatnonzero(confident)[:-1]
    right = np.flatnonzero(confident)[1:]
    result = np.zeros(len(positions), bool)
    in_window = (texts[left] == texts[right]) & (
        positions[right] - positions[left] <= _PILE_WINDOW
    )
    paired = in_window & (terms[left] != terms[right])
    result[left[paired]] = result[right[paired]] = True
    return result


class MentionFinder:
    """Matches terms and their misspellings.

    ``allowlist`` holds benign words that are close to a term and must not match. ``confusable`` flags terms that
    resemble ordinary words. A fuzzy match on such a term is treated as ambiguous, as it may be another ordinary word,
    unless it is obfuscated with digits or symbols.
    """

    def __init__(self, terms: list[str], confusable: np.ndarray, allowlist: list[str]):
        self.terms = terms
        self._crowded = confusable
        self._ordinary = allowlist
        self._lexicon = LevenshteinTrie(
            terms, [max_edit_distance(term) for term in terms]
        )

    def _closest_terms(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the closest term (or -1) and its edit distance per distinct token. Ties go to the earlier term."""
        word_ids, term_ids, edits = self._lexicon.matches(tokens.distinct)
        order = np.lexsort((term_ids, edits, word_ids))
        best = order[run_starts(word_ids[order])]
        closest, distance = np.full((2, len(tokens.distinct)), -1)
        closest[word_ids[best]], distance[word_ids[best]] = term_ids[best], edits[best]
        return np.where(tokens.is_listed(self._ordinary), -1, closest), distance

    def find(self, texts: pa.Array) -> Mentions:
        """Find the mentions in a batch of texts, deduplicated by text, term and context."""
        tokens = TokenizedTexts(texts)
        closest, distance = self._closest_terms(tokens)
        positions = np.flatnonzero((closest >= 0)[tokens.codes])
        codes = tokens.codes[positions]
        is_alpha = pc.utf8_is_alpha(tokens.distinct).to_numpy(zero_copy_only=False)
        confusable = np.append(self._crowded, False)[closest]
        ambiguous = (distance > 0) & is_alpha & confusable
        flags = {
            "ordinary_looking": confusable[codes],
            "misspelled": distance[codes] > 0,
            "maybe_other_word": ambiguous[codes],
            "quoted": tokens.is_quoted(positions),
            "reported": tokens.has_near(
                positions,
                tokens.is_listed(_REPORTED_SPEECH_WORDS),
                _CUE_WINDOW,
                _CUE_WINDOW,
            ),
            "negated": tokens.has_near(
                positions, tokens.is_listed(_NEGATION_WORDS), _NEGATION_WINDOW, 0
            ),
            "addressed": tokens.has_near(
                positions,
                tokens.is_listed(_SECOND_PERSON_WORDS),
                _CUE_WINDOW,
                _CUE_WINDOW,
            ),
            "piled_up": _has_adjacent_mention(
                positions, tokens.owners[positions], closest[codes], ~ambiguous[codes]
            ),
        }
        contexts = sum(
            flags[name].astype(np.int64) << bit
            for bit, name in enumerate(CONTEXT_PRIORS)
        )
        return Mentions(
            *np.unique(
                np.array([tokens.owners[positions], closest[codes], contexts]), axis=1
            )
        )
