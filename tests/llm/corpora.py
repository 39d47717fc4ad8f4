"""Small synthetic corpora for the tests."""

import random

from netkiln.runtime import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "id",
    "size",
    "score",
    "label",
    "fingerprint",
    "shard",
    "offset",
    "start",
    "digest",
    "_salt",
)

_SYLLABLES = "ba ke li mo nu ra se ti vo zu ña ö".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "ÉCLAIR École İ Σ 😀😀 日本語 é ́x",
    "nul\x00byte\x1fand separators\x85",
    "it's <|endoftext|> 12,345 'll",
]


def generate_prose(seed: int, num_words: int) -> str:
    rng, sentences = random.Random(seed), []
    for start in range(0, num_words, 9):
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(min(9, num_words - start))
        )
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).rstrip()


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_documents_df(spark, rows: list[tuple]):
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows and add the conflicting columns."""
    df = create_small_df(spark, [(*row, None)[:3] for row in rows], DOCUMENT_SCHEMA)
    return with_conflicting_columns(df)
