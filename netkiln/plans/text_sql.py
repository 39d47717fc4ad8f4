"""Independent DuckDB SQL reference implementations of the text queries."""


def _tokens(text: str) -> str:
    cleaned = (
        rf"lower(regexp_replace(coalesce({text}, ''), '[\p{{P}}\p{{N}}]', '', 'g'))"
    )
    return rf"regexp_extract_all({cleaned}, '[^ \t\r\n\f]+')"


def _ngrams(n: int) -> str:
    return f"[array_to_string(tokens[i:i + {n - 1}], ' ') FOR i IN range(1, len(tokens) + {2 - n})]"


def _assign_ids(source: str, key_col: str, first_id: int) -> str:
    rank = f"row_number() OVER (ORDER BY freq DESC, {key_col})"
    return f"SELECT {key_col}, freq, ({rank} + {first_id - 1})::INT AS {key_col}_id FROM {source}"


def _counts(source: str) -> str:
    return f"(SELECT token, count(*) AS freq FROM (SELECT unnest(tokens) AS token FROM {source}) GROUP BY token)"


def encoded(source: str, vocabulary: str) -> str:
    """Build a subquery returning ``id`` and the token ID list ``ids`` for each row of ``source`` that has tokens."""
    return f"""(
        SELECT id, list(coalesce(token_id, 1) ORDER BY place) AS ids
        FROM (SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM {source})
        LEFT JOIN {vocabulary} USING (token)
        GROUP BY id)"""


_LINES = f"""(
    SELECT line_id AS id, file_name, fields, {_tokens("fields[1]")} AS label_tokens, {_tokens("fields[2]")} AS tokens
    FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM corpus_lines))"""
EXAMPLES = f"""(
    SELECT id, fields[1] AS written_label, label_tokens[1] AS label, tokens
    FROM {_LINES} WHERE len(label_tokens) > 0 AND len(tokens) > 0)"""
_DOCUMENTS = f"(SELECT doc_id AS id, lang, {_tokens('text')} AS tokens FROM documents)"
INCOMING = f"(SELECT DISTINCT text_id AS id, *, {_tokens('body')} AS tokens FROM incoming_texts)"
SAVED_WORDS = (
    "(SELECT token, freq, token_index AS token_id FROM saved_vocab WHERE kind = 'word')"
)
SAVED_LABELS = "(SELECT token AS label, token_index AS label_id FROM saved_vocab WHERE kind = 'label')"

LABELED_LINES = (
    f"SELECT fields[1] AS label, fields[2] AS text FROM {_LINES} WHERE len(fields) >= 2"
)

REJECTED_LINES_PER_FILE = f"""
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (len(fields) < 2) AS malformed,
    count(*) FILTER (len(fields) >= 2 AND len(label_tokens) = 0) AS no_label,
    count(*) FILTER (len(fields) >= 2 AND len(label_tokens) > 0 AND len(tokens) = 0) AS no_tokens,
    count(*) FILTER (len(label_tokens) > 0 AND len(tokens) > 0) AS examples,
    count(*) FILTER (len(fields) > 2) AS extra_fields
FROM {_LINES} GROUP BY file_name"""

DOCUMENT_TOKENS = f"SELECT id AS doc_id, lang AS label, tokens, len(tokens)::INT AS n_tokens FROM {_DOCUMENTS}"

TOKENS_WITHOUT_STOP_WORDS = f"""
SELECT id AS doc_id, kept AS tokens, (n - len(kept))::INT AS removed
FROM (
    SELECT id, len(tokens) AS n,
        [t FOR t IN tokens IF t NOT IN ('the', 'of', 'and', 'is', 'le', 'la', 'de', 'der', 'und', 'el')] AS kept
    FROM {_DOCUMENTS})"""

NGRAMS_UP_TO_THREE = f"""
SELECT text_id, {_ngrams(1)} || {_ngrams(2)} || {_ngrams(3)} AS grams, len(grams)::INT AS n_grams FROM {INCOMING}"""

CHARACTER_COUNTS = rf"""
SELECT token, count(*) AS freq, count(DISTINCT id) AS texts
FROM (SELECT id, unnest(regexp_extract_all(body, '[^0-9 \t\r\n\f]')) AS token FROM {INCOMING})
GROUP BY token"""

WORD_VOCABULARY = _assign_ids(_counts(EXAMPLES), "token", 2)

PRUNED_VOCABULARY = f"{_assign_ids(_counts(_DOCUMENTS), 'token', 2)} WHERE freq >= 5 QUALIFY token_id < 20002"

LABEL_VOCABULARIES = f"""
SELECT variant, label, count(*) AS freq,
    (row_number() OVER (PARTITION BY variant ORDER BY count(*) DESC, label) - 1)::INT AS label_id
FROM (SELECT unnest(['first_token', 'verbatim']) AS variant, unnest([label, written_label]) AS label FROM {EXAMPLES})
GROUP BY variant, label"""

MERGED_VOCABULARY = f"""
SELECT token, coalesce(saved.freq, 0) + coalesce(counted.freq, 0) AS freq, saved.token_id IS NULL AS is_new,
    coalesce(
        saved.token_id,
        max(saved.token_id) OVER () + row_number() OVER (PARTITION BY saved.token_id ORDER BY counted.freq DESC, token)
    )::INT AS token_id
FROM {SAVED_WORDS} saved FULL JOIN {_counts(EXAMPLES)} counted USING (token)"""

CORPUS_DIMENSIONS = f"""
SELECT count(*) AS examples, coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens,
    (SELECT count(*) FROM {_counts(EXAMPLES)}) AS words, count(DISTINCT label) AS classes,
    max(len(tokens))::INT AS max_length, 1 - sum(len(tokens)) / (count(*) * max(len(tokens))) AS padding_share
FROM {EXAMPLES}"""

VOCABULARY_COVERAGE = f"""
WITH counts AS {_counts(_DOCUMENTS)},
rarest AS (
    SELECT min(freq) AS freq
    FROM (SELECT id, unnest(tokens) AS token FROM {_DOCUMENTS}) JOIN counts USING (token) GROUP BY id)
SELECT min_count,
    (SELECT count(*) FROM counts WHERE freq >= min_count) AS words,
    (SELECT coalesce(sum(freq), 0) FROM counts WHERE freq >= min_count)::BIGINT AS covered_tokens,
    (SELECT coalesce(sum(freq) FILTER (freq >= min_count), 0) / sum(freq) FROM counts) AS coverage,
    (SELECT count(*) FROM rarest WHERE freq >= min_count) AS full_documents
FROM (SELECT unnest([1, 2, 5, 10, 100]) AS min_count)"""

ENCODED_TEXTS = f"""
SELECT text_id, coalesce(ids, []) AS token_ids, [i FOR i IN coalesce(ids, []) IF i != 1] AS known_ids,
    (len(token_ids) - len(known_ids))::INT AS n_unknown
FROM {INCOMING} LEFT JOIN {encoded(INCOMING, SAVED_WORDS)} USING (id)"""

ENCODED_LABELS = f"""
SELECT id AS line_id, label, label_id,
    CASE WHEN label_id IS NOT NULL THEN [(i = label_id)::INT FOR i IN range(classes)] END AS one_hot
FROM (SELECT *, (SELECT count(*) FROM {SAVED_LABELS}) AS classes FROM {EXAMPLES})
LEFT JOIN {SAVED_LABELS} USING (label)"""

PADDED_TEXTS = f"""
SELECT id AS text_id, least(len(ids), 32)::INT AS length,
    [coalesce(ids[i + 1], 0) FOR i IN range(32)] AS token_ids,
    [(i < len(ids))::INT FOR i IN range(32)] AS feature_mask,
    [(i + 1 = least(len(ids), 32))::INT FOR i IN range(32)] AS label_mask,
    len(ids) > 32 AS truncated
FROM {encoded(INCOMING, SAVED_WORDS)}"""

SEQUENCE_RECORDS = f"""
WITH examples AS {EXAMPLES},
classes AS ({_assign_ids("(SELECT label, count(*) AS freq FROM examples GROUP BY label)", "label", 0)}),
records AS (
    SELECT id, ids, len(ids) AS n, label_id, max(len(ids)) OVER () AS t, (SELECT count(*) FROM classes) AS k
    FROM examples JOIN {encoded("examples", f"({WORD_VOCABULARY})")} USING (id) JOIN classes USING (label))
SELECT id AS line_id, n::INT AS length, label_id, list_resize(ids, t, 0) AS token_ids,
    [(i < n)::INT FOR i IN range(t)] AS feature_mask,
    [(i = n - 1)::INT FOR i IN range(t)] AS label_mask,
    [(i = label_id * t + n - 1)::INT FOR i IN range(k * t)] AS label_grid
FROM records"""

HELD_OUT_TERM_IDS = f"""
WITH terms AS (SELECT id, {_ngrams(1)} || {_ngrams(2)} AS tokens FROM {_DOCUMENTS}),
held_out AS (SELECT * FROM terms WHERE id % 5 = 0),
vocabulary AS ({_assign_ids(_counts("terms WHERE id % 5 != 0"), "token", 2)} WHERE freq >= 2)
SELECT id AS doc_id, coalesce(ids, []) AS term_ids, len([i FOR i IN coalesce(ids, []) IF i = 1])::INT AS n_unknown
FROM held_out LEFT JOIN {encoded("held_out", "vocabulary")} USING (id)"""

# Exact values that the sketch queries approximate.
EXACT_NGRAM_COUNTS = " UNION ALL ".join(
    f"""SELECT {n} AS n, count(*) AS occurrences, count(DISTINCT gram) AS distinct_grams
    FROM (SELECT unnest({_ngrams(n)}) AS gram FROM {_DOCUMENTS})""" for n in (1, 2, 3)
)
EXACT_TOKEN_COUNTS = f"SELECT * FROM {_counts(_DOCUMENTS)}"
EXACT_LENGTHS = (
    f"SELECT label, list(len(tokens)) AS pool FROM {EXAMPLES} GROUP BY label"
)
