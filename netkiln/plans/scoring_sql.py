"""Independent DuckDB SQL reference implementations of the queries on saved dense networks."""

from netkiln.plans.examples_sql import all_finite

_TENSORS = """(
    SELECT network, layer, tensor, slot, shape, flatten(list(vals ORDER BY chunk)) AS vals
    FROM network_weights GROUP BY network, layer, tensor, slot, shape)"""


def _dense(source: str, network: str, layer: int, activation: str = "z") -> str:
    """Build a subquery that applies one dense layer to the list column ``x`` of ``source``."""
    lookup = f"SELECT vals FROM {_TENSORS} WHERE (network, layer, slot) = ('{network}', {layer}, 'value') AND tensor"
    pre_activations = "[bias + list_sum([value * w[(i - 1) * len(b) + j] FOR value, i IN x]) FOR bias, j IN b]"
    return f"""(
        SELECT * EXCLUDE (w, b) REPLACE ([{activation} FOR z IN {pre_activations}] AS x)
        FROM (SELECT *, ({lookup} = 'w') AS w, ({lookup} = 'b') AS b FROM {source}))"""


def _two_layers(
    table: str, id_col: str, features_col: str, n_features: int, network: str
) -> str:
    is_valid = f"len({features_col}) = {n_features} AND {all_finite(features_col)}"
    inputs = f"(SELECT DISTINCT {id_col}, {features_col}::DOUBLE[] AS x FROM {table} WHERE {is_valid})"
    return _dense(_dense(inputs, network, 0, "greatest(z, 0)"), network, 1)


PREDICTED_VALUES = f"""
SELECT row_id, x[1] AS prediction
FROM (SELECT DISTINCT row_id FROM dense_rows)
LEFT JOIN {_two_layers("dense_rows", "row_id", "features", 2, "xor_rough")} USING (row_id)"""

PREDICTED_CLASSES = f"""
SELECT vec_id, [exp(z) / list_sum([exp(other) FOR other IN x]) FOR z IN x] AS probabilities,
    (list_position(x, list_max(x)) - 1)::INT AS prediction
FROM embeddings LEFT JOIN {_two_layers("embeddings", "vec_id", "embedding", 64, "vector_mlp")} USING (vec_id)"""

REGRESSION_ERRORS = f"""
SELECT set_id, count(*) AS examples, avg((prediction - target) ^ 2) AS mse, avg(abs(prediction - target)) AS mae,
    CASE WHEN count(DISTINCT target) > 1 THEN 1 - mse / var_pop(target) END AS r2
FROM (SELECT DISTINCT row_id, set_id, targets[1] AS target FROM dense_rows WHERE len(targets) = 1)
JOIN ({PREDICTED_VALUES}) USING (row_id)
WHERE isfinite(target) AND prediction IS NOT NULL GROUP BY set_id"""

LAYER_SUMMARY = """
WITH RECURSIVE shapes AS (
    SELECT network, layers, -1 AS layer, input_shape AS shape FROM networks
    UNION ALL
    SELECT network, layers, layer + 1,
        CASE WHEN spec.kind IN ('conv', 'pool') THEN [
            CASE WHEN spec.kind = 'conv' THEN spec.n_out ELSE shape[1] END,
            (shape[2] - spec.kernel) // spec.stride + 1,
            (shape[3] - spec.kernel) // spec.stride + 1
        ] ELSE [spec.n_out] END
    FROM (SELECT *, layers[layer + 2] AS spec FROM shapes WHERE layer + 1 < len(layers))),
sizes AS (SELECT network, layer, sum(len(vals)) AS size FROM network_weights WHERE slot = 'value' GROUP BY ALL)
SELECT network, layer, layers[layer + 1].kind AS kind, layers[layer + 1].activation AS activation,
    shape AS output_shape, coalesce(size, 0)::BIGINT AS n_params,
    (sum(size) OVER (PARTITION BY network))::BIGINT AS total_params
FROM shapes LEFT JOIN sizes USING (network, layer) WHERE layer >= 0"""

TENSOR_CHECKSUMS = f"""
SELECT network, unnest(CASE WHEN slot = 'value' THEN [true, false] ELSE [true] END) AS with_updater,
    layer, tensor, slot, layers[layer + 1].kind AS kind, shape, len(vals) AS n_values,
    list_sum([v * place FOR v, place IN vals]) AS checksum
FROM {_TENSORS} JOIN networks USING (network)"""
