"""Test that held-out rows do not leak into saved artifacts, and that vocabularies include every training word."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from netkiln.plans import training
from netkiln.sources import models
from netkiln.sources.tables import TABLES
from tests import brute_force

# Synthetic replacement values for the held-out rows of each table.
_HELD_OUT_MUTATIONS = {
    "corpus_lines": (
        lambda row: row["line_id"] % 5 == 0,
        {"line": "unheard\tnovel words novel words novel words"},
    ),
    "documents": (
        lambda row: row["doc_id"] % 5 == 0,
        {"text": "novel words " * 9, "lang": "xx"},
    ),
    "digit_images": (
        lambda row: row["split"] == "test",
        {"pixels": [200] * 784, "label": 7},
    ),
    "dense_rows": (
        lambda row: row["row_id"] % 5 == 0,
        {"features": [5.0, -5.0], "targets": [9.0]},
    ),
}


class Saved(Exception):
    """Raised with the artifacts a query was about to save, so the rest of the query is skipped."""


@pytest.fixture(scope="module")
def altered_dir(tmp_path_factory, tiny_dir):
    output_dir = tmp_path_factory.mktemp("altered")
    for name in TABLES:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        if name in _HELD_OUT_MUTATIONS:
            is_held_out, overrides = _HELD_OUT_MUTATIONS[name]
            rows = [
                row | overrides if is_held_out(row) else row
                for row in table.to_pylist()
            ]
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def saved_by(spark, monkeypatch):
    """Run a query up to its save call and return the network state, plus any vocabulary rows and analyzer."""

    def intercept_save_model(spark, model, *_, **__):
        raise Saved(model.network.state)

    def intercept_save_classifier(classifier, *_, **__):
        vocabularies = (
            sorted(df.collect()) for df in (classifier.words, classifier.labels)
        )
        raise Saved(classifier.model.network.state, *vocabularies, classifier.analyzer)

    monkeypatch.setattr(training, models.save_model.__name__, intercept_save_model)
    for module in ("plans.training", "jobs.text"):
        monkeypatch.setattr(
            f"netkiln.{module}.{models.save_text_classifier.__name__}",
            intercept_save_classifier,
        )

    def run_until_save(query, data_dir):
        with pytest.raises(Saved) as exc_info:
            query(spark, data_dir)
        return exc_info.value.args

    return run_until_save


@pytest.mark.parametrize(
    "query",
    [
        training.text_holdout_classifier,
        training.text_train_and_serve_job,
        training.language_classifier,
        training.text_model_refresh,
        training.image_holdout_classifier,
        training.xor_holdout_regressor,
    ],
)
def test_held_out_rows_do_not_affect_weights_or_vocabularies(
    saved_by, tiny_dir, altered_dir, query
):
    (state, *vocabularies), (altered_state, *altered_vocabularies) = saved_by(
        query, tiny_dir
    ), saved_by(query, altered_dir)
    assert vocabularies == altered_vocabularies
    np.testing.assert_allclose(state, altered_state, atol=1e-7)


def test_saved_vocabulary_contains_every_training_word(saved_by, tiny_dir):
    _, word_vocabulary, *_ = saved_by(training.text_holdout_classifier, tiny_dir)
    train_tokens = (
        example["tokens"]
        for example in brute_force.read_text_examples(tiny_dir)
        if example["line_id"] % 5
    )
    assert {row.token for row in word_vocabulary} == set(chain(*train_tokens))
