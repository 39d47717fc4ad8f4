"""Text cleaning and tokenization using Spark's built-in string and array functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from netkiln.functions.columns import ColumnLike, as_column

# Unicode punctuation and numbers are stripped; space, tab, CR, LF and form feed separate tokens.
_STRIP_CHARS = r"\p{P}\p{N}"
_SEPARATORS = r" \t\r\n\f"


def normalize_text(
    text: ColumnLike, strip_pattern: str = f"[{_STRIP_CHARS}]"
) -> Column:
    """Remove matches of ``strip_pattern`` and lowercase the result."""
    stripped = F.regexp_replace(text, strip_pattern, "")
    # The root collation keeps lowercasing independent of the executor's locale.
    return F.collate(F.lower(F.collate(stripped, "UNICODE")), "UTF8_BINARY")


def tokenize(text: ColumnLike, separator_pattern: str = f"[{_SEPARATORS}]") -> Column:
    """Split text into non-empty tokens. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator_pattern), "")


def words(text: ColumnLike) -> Column:
    """Normalize and tokenize text with the default cleaner and tokenizer."""
    return tokenize(normalize_text(text))


def has_words(text: ColumnLike) -> Column:
    """Return whether ``words(text)`` is non-empty. Stops at the first match, so filters can skip tokenization."""
    return F.coalesce(
        as_column(text).rlike(f"[^{_STRIP_CHARS}{_SEPARATORS}]"), F.lit(False)
    )


def characters(text: ColumnLike) -> Column:
    """Split text into one token per non-separator code point, for scripts written without spaces."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"[^{_SEPARATORS}]"), 0
    )


def strip_digits(text: ColumnLike) -> Column:
    """Remove only ASCII digits from text. Can be used as an ``Analyzer`` cleaner."""
    return F.regexp_replace(text, "[0-9]+", "")


def remove_stop_words(tokens: ColumnLike, stop_words: Sequence[str] = ()) -> Column:
    """Remove stop words, preserving the order and duplicates of the remaining tokens."""
    if not stop_words:
        return as_column(tokens)
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))


def ngrams(tokens: ColumnLike, max_n: int = 1) -> Column:
    """All single tokens, then all pairs of neighbours, and so on up to ``longest``, joined by spaces."""
    if max_n < 1:
        raise ValueError("the longest n-gram must have at least one token")
    if max_n == 1:
        return as_column(tokens)

    def build_ngrams(unigrams: Column) -> Column:
        ngram_arrays = [unigrams]
        for n in range(2, max_n + 1):
            count = F.greatest(F.size(unigrams) - n + 1, F.lit(0))
            prefixes = F.slice(ngram_arrays[-1], 1, count)
            suffixes = F.slice(unigrams, n, count)
            ngram_arrays.append(
                F.zip_with(
                    prefixes,
                    suffixes,
                    lambda left, right: F.concat(left, F.lit(" "), right),
                )
            )
        return F.concat(*ngram_arrays)

    # Bind the tokens to a lambda variable so they are evaluated once, however often ``build_ngrams`` references them.
    return F.transform(F.array(tokens), build_ngrams)[0]


_BUILT_IN_FUNCTION_NAMES = {
    function: function.__name__
    for function in (normalize_text, strip_digits, tokenize, characters)
}


@dataclass(frozen=True)
class Analyzer:
    """Pipeline that converts text to terms. The cleaner and tokenizer can be any Column-to-Column functions."""

    cleaner: Callable[[Column], Column] = normalize_text
    tokenizer: Callable[[Column], Column] = tokenize
    stop_words: Sequence[str] = ()
    longest_ngram: int = 1

    def __call__(self, text: ColumnLike) -> Column:
        tokens = self.tokenizer(self.cleaner(as_column(text)))
        return ngrams(remove_stop_words(tokens, self.stop_words), self.longest_ngram)

    def to_settings(self) -> dict:
        """Return JSON-serializable settings. A user-defined cleaner or tokenizer is recorded only as "custom"."""
        names = {
            field: _BUILT_IN_FUNCTION_NAMES.get(getattr(self, field), "custom")
            for field in ("cleaner", "tokenizer")
        }
        return names | {
            "stop_words": list(self.stop_words),
            "longest_ngram": self.longest_ngram,
        }

    @staticmethod
    def from_settings(settings: dict, **custom: Callable[[Column], Column]) -> Analyzer:
        """Restore an analyzer from ``to_settings``. Pass ``cleaner`` or ``tokenizer`` if and only if it was custom."""
        required = [
            field for field in ("cleaner", "tokenizer") if settings[field] == "custom"
        ]
        if sorted(custom) != required:
            raise ValueError(
                f"the saved settings need the custom functions {required}, but were given {sorted(custom)}"
            )
        built_ins = {
            name: function for function, name in _BUILT_IN_FUNCTION_NAMES.items()
        }
        cleaner, tokenizer = (
            custom.get(field) or built_ins[settings[field]]
            for field in ("cleaner", "tokenizer")
        )
        return Analyzer(
            cleaner, tokenizer, tuple(settings["stop_words"]), settings["longest_ngram"]
        )
