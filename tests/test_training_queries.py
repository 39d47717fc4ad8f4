"""Test training queries: exact ones against the reference implementation on edge cases, the rest by model quality."""

from collections import Counter, defaultdict
from itertools import chain, pairwise

import numpy as np
import pytest

from netkiln.plans import training
from tests import brute_force
from tests.brute_force import ReferenceNetwork, column_values
from tests.compare import assert_same_rows


def run_reference_descent(network, rows, steps):
    for _ in range(steps):
        network.train(column_values(rows, "features"), column_values(rows, "targets"))
    return network


def compute_loss(network, rows):
    return network.gradient(
        column_values(rows, "features"), column_values(rows, "targets")
    )[0]


def read_training_images(data_dir):
    return [
        (image["features"], image["label"])
        for image in brute_force.read_valid_images(data_dir, "train")
    ]


def test_xor_regression_job(spark, odd_dir):
    rows = brute_force.read_valid_dense_rows(odd_dir)
    outputs = run_reference_descent(
        ReferenceNetwork.saved(odd_dir, "xor_start"), rows, 500
    ).predict(column_values(rows, "features"))
    expected = [
        {"row_id": row["row_id"], "target": row["targets"][0], "prediction": output}
        for row, (output,) in zip(rows, outputs)
    ]
    assert_same_rows(training.xor_regression_job(spark, odd_dir), expected)


def test_averaged_regressor_training(spark, sample_dir):
    network = ReferenceNetwork.saved(sample_dir, "xor_wide")
    network.train_by_averaging(
        [
            (r["features"], r["targets"])
            for r in brute_force.read_valid_dense_rows(sample_dir)
        ],
        32,
        10,
    )
    expected = [
        {"layer": layer, "tensor": tensor, "value_no": index, "weight": weight}
        for (layer, tensor), slots in network.state.items()
        for index, weight in enumerate(slots["value"].ravel())
    ]
    assert_same_rows(training.averaged_regressor_training(spark, sample_dir), expected)


def test_averaging_frequency_sweep(spark, sample_dir):
    rows = brute_force.read_valid_dense_rows(sample_dir)
    expected = []
    for frequency in (1, 5, 20):
        network = ReferenceNetwork.saved(sample_dir, "xor_wide")
        examples = [(row["features"], row["targets"]) for row in rows]
        rounds = network.train_by_averaging(examples, 32, 20 // frequency, frequency)
        expected.append(
            {
                "frequency": frequency,
                "rounds": len(rounds),
                "loss": compute_loss(network, rows),
            }
        )
    assert_same_rows(training.averaging_frequency_sweep(spark, sample_dir), expected)


@pytest.mark.parametrize("tables", ["sample", "odd"], indirect=True)
def test_averaged_softmax_training(spark, tables):
    settings = {
        "input_shape": [784],
        "layers": [{"kind": "dense", "activation": "softmax"}],
    }
    settings |= {"updater": "adam", "learning_rate": 0.1, "l2": 0.0005, "steps_done": 0}
    shapes = {"w": (784, 10), "b": (10,)}
    state = {
        (0, name): dict.fromkeys(["value", "m", "v"], np.zeros(shape))
        for name, shape in shapes.items()
    }
    expected = ReferenceNetwork(settings, state).train_by_averaging(
        read_training_images(tables), 32, 4
    )
    assert_same_rows(
        training.averaged_softmax_training(spark, tables), expected, tolerance=1e-7
    )


def test_text_training_resume(spark, odd_dir):
    examples = brute_force.read_encoded_examples(odd_dir)
    expected = ReferenceNetwork.saved(odd_dir, "review_lstm").train_by_averaging(
        examples, 32, 4
    )
    assert_same_rows(training.text_training_resume(spark, odd_dir), expected)


def test_image_training_resume(spark, sample_dir):
    expected = ReferenceNetwork.saved(sample_dir, "digits_classic").train_by_averaging(
        read_training_images(sample_dir), 64, 4
    )
    assert_same_rows(training.image_training_resume(spark, sample_dir), expected)


def test_fixed_worker_training_job(spark, odd_dir):
    examples = brute_force.read_encoded_examples(odd_dir)
    network = ReferenceNetwork.saved(odd_dir, "review_lstm")
    (texts, labels), initial_state, expected = (
        zip(*examples),
        ReferenceNetwork.saved(odd_dir, "review_lstm").state,
        [],
    )
    for epoch in range(2):
        epoch_stats = network.train_on_workers(examples, 32, 8)
        correct = int((network.predict(texts).argmax(axis=1) == labels).sum())
        expected.append(
            {
                "epoch": epoch,
                **epoch_stats,
                "correct": correct,
                "moved": network.distance_from(initial_state),
            }
        )
    assert_same_rows(training.fixed_worker_training_job(spark, odd_dir), expected)


def test_early_stopping_job(spark, sample_dir):
    network = ReferenceNetwork.saved(sample_dir, "digits_strided")
    test = brute_force.read_valid_images(sample_dir, "test")
    train = read_training_images(sample_dir)
    labels = column_values(test, "label")
    expected = []
    while len(expected) < 2 or (
        len(expected) < 10 and expected[-1]["loss"] <= 0.9 * expected[-2]["loss"]
    ):
        network.train_on_workers(train, 32, 8)
        outputs = network.predict(column_values(test, "features"))
        loss = -np.log(outputs[range(len(test)), labels]).mean()
        accuracy = (outputs.argmax(axis=1) == labels).mean()
        metrics = {"examples": len(test), "loss": loss, "accuracy": accuracy}
        expected.append({"epoch": len(expected), **metrics, "is_best": False})
    min(expected, key=lambda row: row["loss"])["is_best"] = True
    assert_same_rows(training.early_stopping_job(spark, sample_dir), expected)


def test_plateau_decay_training(spark, odd_dir):
    rows = brute_force.read_valid_dense_rows(odd_dir)
    expected = []
    network = ReferenceNetwork.saved(odd_dir, "xor_wide", learning_rate=1.0)
    for epoch in range(30):
        loss = compute_loss(network, rows)
        if expected and loss > 0.999 * expected[-1]["loss"]:
            network.settings["learning_rate"] /= 2
        expected.append(
            {
                "epoch": epoch,
                "loss": loss,
                "learning_rate": network.settings["learning_rate"],
            }
        )
        run_reference_descent(network, rows, 1)
    assert expected[-1]["learning_rate"] < 1
    assert_same_rows(training.plateau_decay_training(spark, odd_dir), expected)


def test_learning_rate_sweep(spark, odd_dir):
    rows = brute_force.read_valid_dense_rows(odd_dir)
    expected = []
    train = [row for row in rows if row["row_id"] % 5]
    test = [row for row in rows if not row["row_id"] % 5]
    for rate in (0.01, 0.03, 0.1, 0.2):
        for name in ("xor_start", "xor_wide"):
            network = run_reference_descent(
                ReferenceNetwork.saved(odd_dir, name, learning_rate=rate), train, 50
            )
            losses = {
                "train_loss": compute_loss(network, train),
                "test_loss": compute_loss(network, test),
            }
            expected.append(
                {"network": name, "learning_rate": rate, **losses, "is_best": False}
            )
    min(expected, key=lambda row: row["test_loss"])["is_best"] = True
    assert_same_rows(training.learning_rate_sweep(spark, odd_dir), expected)


def test_per_set_regressors(spark, odd_dir):
    rows_by_set, expected = defaultdict(list), []
    for row in brute_force.read_valid_dense_rows(odd_dir):
        rows_by_set[row["set_id"]].append(row)
    for set_id, rows in rows_by_set.items():
        network = run_reference_descent(
            ReferenceNetwork.saved(odd_dir, "xor_start"), rows, 500
        )
        truth_table = network.predict([(0, 0), (0, 1), (1, 0), (1, 1)]).ravel().tolist()
        loss = compute_loss(network, rows)
        expected.append(
            {
                "set_id": set_id,
                "examples": len(rows),
                "loss": max(loss, 1e-9),
                "truth_table": truth_table,
            }
        )
    assert_same_rows(training.per_set_regressors(spark, odd_dir), expected)


def test_text_gradient_norms(spark, odd_dir):
    _, gradients = ReferenceNetwork.saved(odd_dir, "review_lstm").gradient(
        *zip(*brute_force.read_encoded_examples(odd_dir))
    )
    expected = [
        {"layer": layer, "tensor": name, "n_values": g.size}
        | {"gradient_norm": (g**2).sum() ** 0.5, "max_abs": abs(g).max()}
        for (layer, name), g in gradients.items()
    ]
    assert_same_rows(training.text_gradient_norms(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        training.xor_regression_job,
        training.averaged_softmax_training,
        training.text_training_resume,
        training.image_training_resume,
        training.fixed_worker_training_job,
        training.early_stopping_job,
        training.averaging_frequency_sweep,
        training.plateau_decay_training,
        training.learning_rate_sweep,
        training.per_set_regressors,
        training.text_gradient_norms,
        training.training_stats_feed,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_text_classifier_job_reports_the_corpus_dimensions(spark, tiny_dir):
    examples = brute_force.read_text_examples(tiny_dir)
    texts = column_values(examples, "tokens")
    dimensions = (
        len(texts),
        len(set().union(*texts)),
        len(set(column_values(examples, "label"))),
        max(map(len, texts)),
    )
    epochs = sorted(training.text_classifier_job(spark, tiny_dir).collect())
    assert [row[:5] for row in epochs] == [(0, *dimensions), (1, *dimensions)]
    assert all(row.accuracy == row.correct / row.examples for row in epochs)


def test_image_classifier_job_counts_every_training_image_once(spark, odd_dir):
    report = training.image_classifier_job(spark, odd_dir).toPandas()
    totals = report.groupby("epoch")[["support", "predicted"]].sum()
    assert len(report) == 20 and (totals == len(read_training_images(odd_dir))).all(
        axis=None
    )


def test_image_holdout_job_meets_accuracy_threshold(spark, sample_dir):
    report = training.image_holdout_job(spark, sample_dir).toPandas()
    totals = report.groupby("epoch").sum()
    assert len(report) == 100 and (totals.support == totals.predicted).all()
    assert totals.correct[9] / totals.support[9] >= 0.7


def test_exported_set_training_meets_accuracy_threshold(spark, sample_dir):
    totals = training.exported_set_training(spark, sample_dir).toPandas().sum()
    assert totals.support == totals.predicted and totals.correct / totals.support >= 0.8


def test_ngram_text_classifier_indexes_frequent_ngrams_and_meets_accuracy_threshold(
    spark, sample_dir
):
    texts = [
        [*tokens, *pairwise(tokens)]
        for tokens in column_values(
            brute_force.read_text_examples(sample_dir), "tokens"
        )
    ]
    n_terms = sum(freq >= 5 for freq in Counter(chain(*texts)).values())
    last_epoch = max(training.ngram_text_classifier(spark, sample_dir).collect())
    assert (last_epoch.examples, last_epoch.words, last_epoch.max_length) == (
        len(texts),
        n_terms,
        max(map(len, texts)),
    )
    assert last_epoch.accuracy >= 0.78


def test_restarted_training_matches_uninterrupted_training(spark, sample_dir):
    report = (
        training.text_classifier_restart(spark, sample_dir)
        .toPandas()
        .set_index(["variant", "epoch"])
        .sort_index()
    )
    np.testing.assert_allclose(
        report.loc["restarted"], report.loc["straight"], rtol=1e-9
    )
    assert (
        report.examples.tolist()
        == [len(brute_force.read_text_examples(sample_dir))] * 4
    )
    assert report.loss["straight", 1] < report.loss["straight", 0]


def test_text_holdout_classifier_meets_accuracy_threshold(spark, sample_dir):
    predictions = training.text_holdout_classifier(spark, sample_dir).toPandas()
    holdout_ids = [
        line_id
        for line_id in column_values(
            brute_force.read_text_examples(sample_dir), "line_id"
        )
        if line_id % 5 == 0
    ]
    assert (
        sorted(predictions.line_id) == holdout_ids
        and predictions.confidence.between(0, 1, "right").all()
    )
    assert (predictions.prediction == predictions.label).mean() >= 0.78


def test_text_train_and_serve_job_uses_training_vocabulary_and_meets_accuracy_threshold(
    spark, sample_dir
):
    def rank_by_frequency(texts):
        return sorted(
            Counter(chain(*texts)).items(), key=lambda entry: (-entry[1], entry[0])
        )

    examples = brute_force.read_text_examples(sample_dir)
    train = [example["tokens"] for example in examples if example["line_id"] % 5]
    stop_words = dict(rank_by_frequency(train)[:5])

    def extract_terms(tokens):
        filtered_tokens = [token for token in tokens if token not in stop_words]
        return filtered_tokens + [
            " ".join(bigram) for bigram in pairwise(filtered_tokens)
        ]

    vocab = {
        term: index
        for index, (term, freq) in enumerate(
            rank_by_frequency(map(extract_terms, train)), 2
        )
        if freq >= 3
    }
    expected = {
        example["line_id"]: [
            vocab[term] for term in extract_terms(example["tokens"]) if term in vocab
        ]
        for example in examples
        if example["line_id"] % 5 == 0
    }
    predictions = training.text_train_and_serve_job(spark, sample_dir).collect()
    assert {row.line_id: row.term_ids for row in predictions} == expected
    assert all((row.prediction is None) == (not row.term_ids) for row in predictions)
    assert np.mean([row.prediction == row.label for row in predictions]) >= 0.78


def test_language_classifier_meets_accuracy_threshold(spark, sample_dir):
    predictions = training.language_classifier(spark, sample_dir).toPandas()
    assert (predictions.prediction == predictions.lang).mean() >= 0.85


def test_language_classifier_predicts_exactly_the_documents_with_tokens(spark, odd_dir):
    predictions = training.language_classifier(spark, odd_dir).collect()
    documents = [
        d
        for d in brute_force.read_rows(odd_dir, "documents")
        if d["doc_id"] % 5 == 0 or d["lang"] is None
    ]
    expected = {
        document["doc_id"]: bool(brute_force.tokens(document["text"]))
        for document in documents
    }
    assert {row.doc_id: row.prediction is not None for row in predictions} == expected


def test_text_model_refresh_meets_accuracy_threshold_and_preserves_old_model(
    spark, sample_dir
):
    predictions = (
        training.text_model_refresh(spark, sample_dir).toPandas().sort_values("line_id")
    )
    holdout_tokens = [
        example["tokens"]
        for example in brute_force.read_text_examples(sample_dir)
        if example["line_id"] % 5 == 0
    ]
    assert [*predictions.old_prediction] == [
        label for label, _ in brute_force.classify_reviews(sample_dir, holdout_tokens)
    ]
    assert (predictions.prediction == predictions.label).mean() >= 0.8


def test_refreshed_model_outperforms_old_model_and_predicts_new_label_on_large_corpus(
    spark, large_dir
):
    predictions = training.text_model_refresh(spark, large_dir).toPandas()
    assert (predictions.prediction == predictions.label).sum() > (
        predictions.old_prediction == predictions.label
    ).sum()
    assert set(predictions.prediction) - set(
        brute_force.read_vocab_indices(large_dir, "label")
    )


def test_image_holdout_classifier_meets_accuracy_threshold(spark, sample_dir):
    predictions = training.image_holdout_classifier(spark, sample_dir).toPandas()
    assert len(predictions) == sum(
        image["split"] == "test" for image in brute_force.read_valid_images(sample_dir)
    )
    assert (predictions.prediction == predictions.label)[
        predictions.label.notna()
    ].mean() >= 0.8


def test_xor_holdout_regressor_meets_mse_threshold(spark, sample_dir):
    predictions = training.xor_holdout_regressor(spark, sample_dir).toPandas()
    assert ((predictions.prediction - predictions.target) ** 2).mean(
        skipna=False
    ) <= 0.06


def test_training_stats_feed_covers_every_iteration(spark, odd_dir):
    feed = training.training_stats_feed(spark, odd_dir).toPandas()
    iterations = feed.groupby(["round_no", "worker", "step"])
    assert iterations.n_examples.first().sum() == len(read_training_images(odd_dir))
    assert (
        set(iterations.size()) == {8 + 8 + 6}
        and (feed.seconds > 0).all()
        and feed.logged_at.notna().all()
    )
    assert (feed.counts.map(sum) == feed.n_values).all() and feed["mean"].between(
        feed.low, feed.high
    ).all()
    probabilities = feed[(feed.measure == "activations") & (feed.layer == 5)]
    np.testing.assert_allclose(probabilities["mean"], 0.1, rtol=1e-5)
