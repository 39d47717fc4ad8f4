"""Independent DuckDB SQL reference implementations of the queries in ``netkiln.plans.examples``."""

from netkiln.plans.text_sql import EXAMPLES, SAVED_LABELS, SAVED_WORDS, encoded


def all_finite(values: str) -> str:
    return f"coalesce(len({values}) > 0 AND len([v FOR v IN {values} IF isfinite(v)]) = len({values}), false)"


def _header_field(position: int) -> str:
    return f"try_cast('0x' || digits[{8 * position + 1}:{8 * position + 8}] AS BIGINT)"


_FILES = f"""(
    SELECT *, octet_length(payload) AS size, {_header_field(0)} AS magic, {_header_field(1)} AS n,
        {_header_field(2)} AS height, {_header_field(3)} AS width
    FROM (SELECT *, hex(payload) AS digits FROM idx_files))"""

_SHARDS = f"""(
    SELECT shard_id, i.split, i.n, i.digits[33:] AS pixel_digits, l.digits[17:] AS label_digits,
        greatest(i.modified_at, l.modified_at) AS ready_at, coalesce(i.size, 0) + coalesce(l.size, 0) AS n_bytes,
        CASE
            WHEN i.size IS NULL OR l.size IS NULL THEN 'missing_file'
            WHEN i.size < 16 OR l.size < 8 OR (i.magic, i.height, i.width, l.magic) != (2051, 28, 28, 2049)
                THEN 'bad_header'
            WHEN i.size != 16 + 784 * i.n OR l.size != 8 + l.n THEN 'bad_size'
            WHEN i.n != l.n THEN 'count_mismatch'
            WHEN NOT regexp_full_match(l.digits[17:], '(0[0-9])*') THEN 'bad_label'
            ELSE 'ok'
        END AS status
    FROM (FROM {_FILES} WHERE kind = 'images') i FULL JOIN (FROM {_FILES} WHERE kind = 'labels') l USING (shard_id))"""

SHARD_IMAGES = f"""(
    SELECT shard_id, image_no::INT AS image_no, split, ready_at, ('0x' || label_byte)::INT AS label,
        [('0x' || pair)::INT FOR pair IN regexp_extract_all(image, '..')] AS pixels
    FROM (
        SELECT shard_id, split, ready_at, unnest(range(n)) AS image_no,
            unnest(regexp_extract_all(label_digits, '..')) AS label_byte,
            unnest([pixel_digits[1568 * i + 1:1568 * (i + 1)] FOR i IN range(n)]) AS image
        FROM {_SHARDS} WHERE status = 'ok'))"""

_VALID_IMAGES = """(
    SELECT DISTINCT * FROM digit_images
    WHERE len(pixels) = 784 AND len([p FOR p IN pixels IF p BETWEEN 0 AND 255]) = 784)"""

DECODED_IMAGES = f"SELECT shard_id, image_no, split, label, pixels FROM {SHARD_IMAGES}"

SHARD_STATUS = f"SELECT shard_id, status, CASE WHEN status = 'ok' THEN n END AS images, n_bytes FROM {_SHARDS}"

IMAGE_SET_CHECKSUMS = f"""
SELECT split, label, count(*) AS images, min(image_id) AS first_id, max(image_id) AS last_id,
    sum(list_sum([p / 255 * place FOR p, place IN pixels])) AS checksum
FROM {_VALID_IMAGES} WHERE label BETWEEN 0 AND 9 AND split IN ('train', 'test') GROUP BY split, label"""

NESTED_IMAGES = f"""
SELECT image_id, [[[(p / 255)::FLOAT FOR p IN pixels[28 * r + 1:28 * r + 28]] FOR r IN range(28)]] AS features,
    CASE WHEN label BETWEEN 0 AND 9 THEN [(i = label)::INT FOR i IN range(10)] END AS target
FROM {_VALID_IMAGES}"""

DENSE_ROW_STATUS = f"""
SELECT row_id, status, CASE WHEN status = 'ok' THEN x END AS features, CASE WHEN status = 'ok' THEN y END AS targets
FROM (
    SELECT DISTINCT row_id, features AS x, targets AS y,
        CASE
            WHEN features IS NULL OR targets IS NULL THEN 'missing'
            WHEN len(features) != 2 OR len(targets) != 1 THEN 'wrong_width'
            WHEN {all_finite("(features || targets)")} THEN 'ok'
            ELSE 'not_finite'
        END AS status
    FROM dense_rows)"""

LINE_NUMBERS = """
SELECT line_id, file_name, row_number() OVER (ORDER BY file_name, line_id) - 1 AS row_index,
    row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS line_no
FROM corpus_lines"""

PAIRS_BY_POSITION = """
SELECT row_index, doc_id, vec_id, label
FROM (SELECT row_number() OVER (ORDER BY doc_id) - 1 AS row_index, doc_id FROM documents)
JOIN (SELECT row_number() OVER (ORDER BY vec_id) - 1 AS row_index, vec_id, label FROM embeddings) USING (row_index)"""

MINIBATCH_ASSIGNMENT = f"""
SELECT row_id, (batch % 8)::INT AS worker, (batch // 8 % 5)::INT AS step, batch // 40 AS round_no,
    (count(*) OVER (PARTITION BY batch))::INT AS batch_rows
FROM (
    SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1) // 32 AS batch
    FROM ({DENSE_ROW_STATUS}) WHERE status = 'ok')"""

PADDED_MINIBATCHES = f"""
WITH examples AS (
    SELECT *, (row_number() OVER (ORDER BY id) - 1) // 32 AS batch_no
    FROM {EXAMPLES} JOIN {SAVED_LABELS} USING (label)),
widths AS (
    SELECT *, max(len(ids)) OVER (PARTITION BY batch_no) AS width
    FROM examples JOIN {encoded("examples", SAVED_WORDS)} USING (id))
SELECT batch_no, max(width)::INT AS width, list(len(ids)::INT ORDER BY id) AS lengths,
    list(label_id ORDER BY id) AS label_ids, list(list_resize(ids, widths.width, 0) ORDER BY id) AS token_ids
FROM widths GROUP BY batch_no"""
