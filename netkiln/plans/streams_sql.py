"""Independent DuckDB SQL reference queries for the final results of the streaming jobs."""

from netkiln.plans.examples_sql import SHARD_IMAGES, all_finite
from netkiln.plans.text_sql import EXAMPLES, INCOMING, SAVED_WORDS, encoded

TOKEN_AND_EXAMPLE_COUNTS = f"""
SELECT token, count(*) AS freq, count(DISTINCT id) AS examples
FROM (SELECT id, unnest(tokens) AS token FROM {EXAMPLES}) GROUP BY token"""

UNKNOWN_WORD_RATES = f"""
SELECT make_timestamp(epoch_us(coalesce(sent_at, received_at)))::DATE AS day, channel, count(*) AS texts,
    sum(len(tokens))::BIGINT AS n_tokens, coalesce(sum(len([i FOR i IN ids IF i = 1])), 0)::BIGINT AS n_unknown,
    n_unknown / nullif(n_tokens, 0) AS unknown_rate
FROM {INCOMING} LEFT JOIN {encoded(INCOMING, SAVED_WORDS)} USING (id) GROUP BY 1, 2"""

INGESTED_SHARDS = f"""
SELECT shard_id, split, ready_at, len(digits) AS images,
    [len([d FOR d IN digits IF d = i]) FOR i IN range(10)] AS label_counts, pixel_sum
FROM (
    SELECT shard_id, split, ready_at, list(label) AS digits, sum(list_sum(pixels))::BIGINT AS pixel_sum
    FROM {SHARD_IMAGES} GROUP BY ALL)"""

LOSS_WINDOWS = """
SELECT run_id, to_timestamp((epoch_us(logged_at) // 300000000 - slides_back) * 300) AS window_start,
    count(*) AS minibatches, sum(n_examples)::BIGINT AS examples, sum(loss * n_examples) / sum(n_examples) AS loss
FROM (SELECT *, unnest([0, 1]) AS slides_back FROM (SELECT DISTINCT * FROM step_losses))
WHERE isfinite(loss) AND n_examples > 0 GROUP BY 1, 2"""

RUN_STATUS = """
SELECT run_id, epoch, round_no, step, CASE WHEN isfinite(steps.loss) THEN steps.loss END AS loss,
    min(logged_at) OVER run AS started_at, max(logged_at) OVER run AS last_seen_at,
    coalesce(bool_or(NOT isfinite(steps.loss)) OVER run, false) AS diverged
FROM step_losses steps WINDOW run AS (PARTITION BY run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round_no DESC, step DESC, attempt DESC, worker DESC) = 1"""

LATEST_WEIGHTS = f"""
SELECT run_id, layer, tensor, chunk, iteration, taken_at, vals
FROM weight_snapshots WHERE {all_finite("vals")}
QUALIFY row_number() OVER (PARTITION BY run_id, layer, tensor, chunk ORDER BY iteration DESC) = 1"""
