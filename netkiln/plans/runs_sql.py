"""Independent DuckDB SQL reference implementations of the queries in ``netkiln.plans.runs``."""

from netkiln.plans.examples_sql import all_finite

_OUTPUTS = f"""(
    SELECT DISTINCT *, coalesce({all_finite("outputs")} AND label >= 0 AND label < len(outputs), false) AS usable,
        list_max(outputs) AS confidence, (list_position(outputs, list_max(outputs)) - 1)::INT AS prediction
    FROM eval_outputs)"""
_SCORED = f"(SELECT *, label = prediction AS hit FROM {_OUTPUTS} WHERE usable)"
_ACCURACIES = f"""(
    SELECT run_id, epoch, avg(hit::INT) FILTER (split = 'train') AS train_accuracy,
        avg(hit::INT) FILTER (split = 'test') AS test_accuracy
    FROM {_SCORED} GROUP BY run_id, epoch)"""
_STEPS = """(
    SELECT * FROM step_losses
    QUALIFY row_number() OVER (PARTITION BY run_id, round_no, step, worker ORDER BY attempt DESC) = 1
        AND isfinite(loss) AND n_examples > 0)"""
_WORKER_PARAM_VALUES = f"""(
    SELECT * EXCLUDE (vals), unnest(vals) AS value, generate_subscripts(vals, 1) AS place
    FROM (SELECT DISTINCT * FROM worker_params WHERE n_examples > 0 AND {all_finite("vals")}))"""
_SNAPSHOT_VALUES = """(
    SELECT * EXCLUDE (vals), unnest(vals) AS value, generate_subscripts(vals, 1) AS place
    FROM (SELECT DISTINCT * FROM weight_snapshots))"""
_FINITE_VALUES = f"(SELECT * FROM {_SNAPSHOT_VALUES} WHERE isfinite(value))"
_TENSOR_KEYS = "run_id, iteration, layer, tensor"

CONFUSION_MATRIX = f"SELECT run_id, epoch, split, label, prediction, count(*) AS examples FROM {_SCORED} GROUP BY ALL"

EPOCH_ACCURACY = f"""
SELECT run_id, epoch, split, count(*) FILTER (usable) AS examples, count(*) FILTER (NOT usable) AS skipped,
    count(*) FILTER (usable AND label = prediction) AS correct,
    avg((label = prediction)::INT) FILTER (usable) AS accuracy,
    avg(CASE WHEN usable THEN -ln(greatest(outputs[label + 1], 1e-10)) END) AS cross_entropy
FROM {_OUTPUTS} GROUP BY run_id, epoch, split"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, epoch, split, class AS label, count(*) FILTER (is_label) AS support,
        avg(hit::INT) FILTER (NOT is_label) AS "precision", avg(hit::INT) FILTER (is_label) AS recall,
        avg(hit::INT) AS f1
    FROM (
        SELECT run_id, epoch, split, hit, unnest([label, prediction]) AS class, unnest([true, false]) AS is_label
        FROM {_SCORED})
    GROUP BY run_id, epoch, split, class)
SELECT * FROM classes
UNION ALL
SELECT run_id, epoch, split, -1, sum(support)::BIGINT, avg("precision"), avg(recall), avg(f1)
FROM classes GROUP BY run_id, epoch, split"""

BEST_EPOCH = f"""
SELECT run_id, epoch, test_accuracy, train_accuracy,
    first_value(epoch) OVER latest AS last_epoch, first_value(test_accuracy) OVER latest AS last_accuracy
FROM {_ACCURACIES} WHERE test_accuracy IS NOT NULL
WINDOW latest AS (PARTITION BY run_id ORDER BY epoch DESC)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY test_accuracy DESC, epoch) = 1"""

WORST_MISTAKES = f"""
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY confidence DESC, example_id))::INT AS place,
    epoch, example_id, label, prediction, confidence
FROM (SELECT * FROM {_SCORED} QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))
WHERE NOT hit QUALIFY place <= 10"""

PREDICTION_CHANGES = f"""
WITH scored AS {_SCORED}
SELECT b.run_id, b.epoch, b.split, count(*) AS pairs, count(*) FILTER (a.prediction != b.prediction) AS changed,
    count(*) FILTER (b.hit AND NOT a.hit) AS gained, count(*) FILTER (a.hit AND NOT b.hit) AS lost
FROM scored a JOIN scored b ON (a.run_id, a.example_id, a.epoch) = (b.run_id, b.example_id, b.epoch - 1)
GROUP BY ALL"""

LOSS_HISTORY = f"""
SELECT *, avg(loss) OVER (PARTITION BY run_id ORDER BY round_no, step ROWS 9 PRECEDING) AS smoothed
FROM (
    SELECT run_id, round_no, step, max(epoch) AS epoch, count(*) AS workers, sum(n_examples)::BIGINT AS examples,
        sum(loss * n_examples) / sum(n_examples) AS loss
    FROM {_STEPS} GROUP BY run_id, round_no, step)"""

LEARNING_CURVES = f"""
SELECT run_id, epoch, loss, train_accuracy, test_accuracy
FROM (SELECT run_id, epoch, sum(loss * n_examples) / sum(n_examples) AS loss FROM {_STEPS} GROUP BY run_id, epoch)
FULL JOIN {_ACCURACIES} USING (run_id, epoch)"""

DIVERGED_RUNS = f"""
WITH runs AS (
    SELECT run_id, count(*) AS bad_steps, min(logged_at) AS first_bad_at
    FROM (SELECT DISTINCT * FROM step_losses WHERE NOT isfinite(loss)) GROUP BY run_id),
qualifying AS (
    SELECT run_id, iteration FROM weight_snapshots JOIN runs USING (run_id)
    GROUP BY run_id, iteration HAVING bool_and(taken_at < first_bad_at AND {all_finite("vals")}))
SELECT run_id, bad_steps, first_bad_at, max(iteration) AS restore_iteration
FROM runs LEFT JOIN qualifying USING (run_id) GROUP BY ALL"""

WORKER_THROUGHPUT = """
SELECT run_id, worker, count(*) AS minibatches, count(*) FILTER (attempt > 0) AS replayed, sum(n)::BIGINT AS examples,
    (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS seconds,
    (sum(n) FILTER (place > 1)) / nullif(seconds, 0) AS examples_per_second
FROM (
    SELECT *, CASE WHEN n_examples > 0 THEN n_examples ELSE 0 END AS n,
        row_number() OVER (PARTITION BY run_id, worker ORDER BY logged_at, round_no, step, attempt) AS place
    FROM (SELECT DISTINCT * FROM step_losses))
GROUP BY run_id, worker"""

AVERAGED_PARAMETERS = f"""
SELECT run_id, round_no, layer, tensor, slot, chunk, max(workers) AS workers, max(examples)::BIGINT AS examples,
    list(mean ORDER BY place) AS mean_vals, list(weighted ORDER BY place) AS weighted_vals
FROM (
    SELECT run_id, round_no, layer, tensor, slot, chunk, place, count(*) AS workers, sum(n_examples) AS examples,
        avg(value) AS mean, sum(value * n_examples) / sum(n_examples) AS weighted
    FROM {_WORKER_PARAM_VALUES} GROUP BY ALL)
GROUP BY run_id, round_no, layer, tensor, slot, chunk"""

WORKER_DRIFT = f"""
SELECT run_id, round_no, worker, count(*) AS n_values, sqrt(sum(gap * gap)) AS distance, max(abs(gap)) AS max_gap
FROM (
    SELECT *, value - avg(value) OVER (PARTITION BY run_id, round_no, layer, tensor, chunk, place) AS gap
    FROM {_WORKER_PARAM_VALUES} WHERE slot = 'value')
GROUP BY ALL"""

TENSOR_STATISTICS = f"""
SELECT {_TENSOR_KEYS}, count(finite) AS n_values, count(place) - count(finite) AS n_bad, avg(finite) AS mean,
    stddev_pop(finite) AS stddev, avg(abs(finite)) AS mean_abs, min(finite) AS min_value, max(finite) AS max_value
FROM (SELECT DISTINCT {_TENSOR_KEYS} FROM weight_snapshots)
LEFT JOIN (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM {_SNAPSHOT_VALUES}) USING ({_TENSOR_KEYS})
GROUP BY {_TENSOR_KEYS}"""

ROUND_WAITS = """
WITH marked AS (
    SELECT *, attempt = max(attempt) OVER (PARTITION BY run_id, round_no, step, worker) AS is_final
    FROM (SELECT DISTINCT * FROM step_timings)),
timed AS (FROM marked WHERE load_ms >= 0 AND compute_ms >= 0),
busy AS (
    SELECT run_id, round_no, worker, sum(load_ms) AS loading, sum(compute_ms) AS computing,
        sum(load_ms + compute_ms) AS ms, max(sum(load_ms + compute_ms)) OVER (PARTITION BY run_id, round_no) AS longest
    FROM timed WHERE is_final GROUP BY run_id, round_no, worker),
replays AS (SELECT run_id, round_no, sum(load_ms + compute_ms) AS lost FROM timed WHERE NOT is_final GROUP BY ALL)
SELECT run_id, round_no, count(*) AS workers, sum(loading)::BIGINT AS load_ms, sum(computing)::BIGINT AS compute_ms,
    max(ms)::BIGINT AS round_ms, min(worker) FILTER (ms = longest) AS slowest_worker,
    sum(longest - ms)::BIGINT AS wait_ms, sum(longest - ms) / nullif(sum(longest), 0) AS wait_share,
    coalesce(max(lost), 0)::BIGINT AS replayed_ms
FROM busy LEFT JOIN replays USING (run_id, round_no)
GROUP BY run_id, round_no"""

UPDATE_STATISTICS = f"""
WITH timeline AS (
    SELECT *, lag(iteration) OVER (PARTITION BY run_id, layer, tensor ORDER BY iteration) AS previous_iteration
    FROM (SELECT DISTINCT {_TENSOR_KEYS} FROM weight_snapshots)),
earlier AS (
    SELECT run_id, layer, tensor, chunk, place, iteration AS previous_iteration, value AS was FROM {_FINITE_VALUES})
SELECT {_TENSOR_KEYS}, previous_iteration, count(*) AS n_updates, avg(abs(value - was)) AS mean_abs_update,
    stddev_pop(value - was) AS stddev_update, avg(abs(value - was)) / nullif(avg(abs(value)), 0) AS update_ratio
FROM {_FINITE_VALUES} JOIN timeline USING ({_TENSOR_KEYS})
JOIN earlier USING (run_id, layer, tensor, chunk, place, previous_iteration)
GROUP BY {_TENSOR_KEYS}, previous_iteration"""

TENSOR_HISTOGRAMS = f"""
WITH ranged AS (
    SELECT *, min(value) OVER whole AS low, max(value) OVER whole AS high
    FROM {_FINITE_VALUES} WINDOW whole AS (PARTITION BY {_TENSOR_KEYS})),
binned AS (
    SELECT {_TENSOR_KEYS}, low, high,
        list(CASE WHEN low = high THEN 0 ELSE least(floor(20 * (value - low) / (high - low)), 19) END) AS bins
    FROM ranged GROUP BY ALL)
SELECT {_TENSOR_KEYS}, low, high, [len([b FOR b IN bins IF b = i]) FOR i IN range(20)] AS counts FROM binned"""

# All finite weights per run and layer, used as ground truth for the approximate percentile query.
EXACT_WEIGHTS = f"SELECT run_id, layer, list(value) AS pool FROM {_FINITE_VALUES} GROUP BY run_id, layer"
