"""Training queries for text classifiers, image classifiers and regressors."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.functions.images import is_valid_label, is_valid_image
from netkiln.jobs.images import (
    export_images,
    train_image_classifier,
    train_until_stalled,
    train_with_test_set,
)
from netkiln.jobs.regression import (
    fit_regressor,
    sweep_averaging_frequencies,
    sweep_learning_rates,
)
from netkiln.jobs.text import (
    continue_text_training,
    score_texts,
    train_restartably,
    train_text_classifier,
)
from netkiln.nn import presets
from netkiln.nn.model import Model, init_model
from netkiln.nn.network import Network
from netkiln.nn.presets import SHUFFLE_SEED
from netkiln.operators.corpus import labeled_examples
from netkiln.operators.encoding import encode_examples
from netkiln.operators.evaluation import class_metrics, confusion_matrix
from netkiln.operators.scoring import (
    TextClassifier,
    predict_classes,
    predict_text,
    predict_values,
)
from netkiln.operators.vocabulary import build_vocabulary
from netkiln.plans import inputs
from netkiln.runtime import (
    run_concurrently,
    materialize,
    scratch_folder,
    create_small_df,
    union_all,
)
from netkiln.sources.commits import write_table
from netkiln.sources.corpus import write_corpus_lines
from netkiln.sources.examples import read_examples
from netkiln.sources.models import (
    classifier_locations,
    load_catalog,
    load_model,
    load_spec,
    save_model,
    save_text_classifier,
)
from netkiln.sources.tables import load_table, spread_if_small, table_path
from netkiln.training import recipes
from netkiln.training.descent import (
    MaterializedBatches,
    run_gradient_descent,
    compute_gradient_norms,
    with_gradient_descent,
)
from netkiln.training.fit import FitResult, fit_network
from netkiln.training.log import TrainingLog
from netkiln.training.shallow import fit_per_set, predict_shallow
from netkiln.training.shares import Schedule

# Hyperparameters for a text network that is small enough to train in seconds but still learns.
_COMPACT_LSTM = {
    "embedding": 16,
    "hidden": 16,
    "learning_rate": 0.03,
    "l2": 0.0002,
    "precision": "float64",
}


def _text_schedule(batch_size: int, **kwargs) -> Schedule:
    return Schedule(batch_size, seed=SHUFFLE_SEED, by_length=True, **kwargs)


def _save(spark: SparkSession, model: Model) -> None:
    save_model(spark, model, scratch_folder(spark, "model"))


def _save_classifier(spark: SparkSession, classifier: TextClassifier) -> None:
    save_text_classifier(
        classifier, *classifier_locations(scratch_folder(spark, "classifier"))
    )


def _round_summaries(spark: SparkSession, fit: FitResult) -> DataFrame:
    schema = "epoch int, round_no int, examples long, loss double, moved double"
    return create_small_df(spark, fit.rounds, schema).drop("epoch")


def text_classifier_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the full-size text classifier on a corpus folder for two epochs and report accuracy per epoch."""
    locations = inputs.export_corpus_files(spark, sf_dir), *classifier_locations(
        scratch_folder(spark, "classifier")
    )
    return train_text_classifier(spark, 640, 2, *locations)


def image_classifier_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the strided network on the stored images for two epochs and report training metrics per epoch."""
    images_path = table_path(sf_dir, "digit_images")
    return train_image_classifier(
        spark, images_path, 2, scratch_folder(spark, "model"), 64
    )


def image_holdout_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the classic network on raw IDX files for ten epochs and report test metrics per epoch."""
    idx_path = inputs.export_idx_files(spark, sf_dir)
    return train_with_test_set(
        spark, idx_path, scratch_folder(spark, "run"), frequency=10
    )


def exported_set_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the image pipeline end to end: export the raw files, train on the train split, evaluate on the test split."""
    dataset_path = scratch_folder(spark, "image-sets")
    model_path = scratch_folder(spark, "model")
    export_images(spark, inputs.export_idx_files(spark, sf_dir), dataset_path)
    train_image_classifier(
        spark, dataset_path, 2, model_path, 16, workers=4, learning_rate=0.005
    )
    test = spread_if_small(
        read_examples(spark, dataset_path, "test"), dataset_path, "id"
    ).select("features", "label")
    return class_metrics(
        confusion_matrix(predict_classes(load_model(spark, model_path), test))
    )


def ngram_text_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a compact text classifier on unigrams and bigrams that occur at least five times."""
    locations = inputs.export_corpus_files(spark, sf_dir), *classifier_locations(
        scratch_folder(spark, "classifier")
    )
    vocab_options = {"longest_ngram": 2, "min_count": 5}
    return train_text_classifier(
        spark, 64, 2, *locations, frequency=25, **vocab_options, **_COMPACT_LSTM
    )


def text_train_and_serve_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train with stop words, bigrams and a minimum count, then score held-out texts using only the saved artifacts."""
    lines = load_table(spark, sf_dir, "corpus_lines")
    is_holdout = inputs.is_held_out("line_id")
    folder = scratch_folder(spark, "run")
    corpus_path = f"{folder}/corpus"
    texts_path = f"{folder}/texts"
    locations = classifier_locations(folder)
    write_corpus_lines(lines.filter(~is_holdout), corpus_path)
    top_words = build_vocabulary(
        labeled_examples(lines.filter(~is_holdout)), max_size=5
    ).collect()
    opts = {
        "stop_words": sorted(row.token for row in top_words),
        "longest_ngram": 2,
        "min_count": 3,
        "use_unk": False,
    }
    train_text_classifier(
        spark, 64, 2, corpus_path, *locations, frequency=25, **opts, **_COMPACT_LSTM
    )

    holdout = labeled_examples(lines.filter(is_holdout)).selectExpr(
        "line_id AS text_id", "label", "text AS body"
    )
    texts = write_table(holdout, texts_path)
    scored = score_texts(
        spark, *locations, texts_path, f"{folder}/predictions", with_term_ids=True
    )
    return texts.join(scored, "text_id").selectExpr(
        "text_id AS line_id", "label", "term_ids", "prediction"
    )


def fixed_worker_training_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the saved review classifier for two more epochs on eight workers; report rounds and metrics per epoch."""
    locations = (
        *inputs.review_locations(sf_dir),
        table_path(sf_dir, "corpus_lines"),
        scratch_folder(spark, "run"),
    )
    settings = {"workers": 8, "batch_size": 32, "frequency": 5, "epochs": 2}
    return continue_text_training(
        spark, *locations, **settings, network=inputs.REVIEW_NETWORK
    ).drop("accuracy")


def early_stopping_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume training the saved strided network, stopping early when an epoch improves test loss by less than 10%."""
    locations = sf_dir, table_path(sf_dir, "digit_images"), scratch_folder(spark, "run")
    return train_until_stalled(
        spark, *locations, epochs=10, min_improvement=0.1, network="digits_strided"
    )


def xor_regression_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the smallest regressor to all valid numeric rows with 500 full-batch steps, and score each row."""
    rows_path = table_path(sf_dir, "dense_rows")
    return fit_regressor(
        spark,
        rows_path,
        scratch_folder(spark, "run"),
        start_at=sf_dir,
        network="xor_start",
    )


def text_classifier_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a text classifier twice: once uninterrupted, and once with a restart during the second epoch."""
    examples = materialize(inputs.corpus_examples(spark, sf_dir))
    schedule = _text_schedule(batch_size=64, workers=6)
    train = partial(
        train_restartably, examples, schedule=schedule, epochs=2, **_COMPACT_LSTM
    )

    def train_uninterrupted() -> DataFrame:
        return train(scratch_folder(spark, "run"))

    def train_with_restart() -> DataFrame:
        folder = scratch_folder(spark, "run")
        train(folder, stop_after=(1, 0))
        return train(folder)

    variants = zip(
        ("straight", "restarted"),
        run_concurrently(spark, train_uninterrupted, train_with_restart),
    )
    return union_all(
        epoch_metrics.select(F.lit(name).alias("variant"), "*")
        for name, epoch_metrics in variants
    )


def averaged_regressor_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a saved regressor for one epoch of ten parameter averaging rounds, save it, and return its weights."""
    initial_model = load_model(spark, sf_dir, "xor_wide")
    model = fit_network(
        inputs.dense_examples(spark, sf_dir),
        initial_model,
        Schedule(batch_size=32, rounds=10),
    ).model
    _save(spark, model)
    weights = [
        (tensor.layer, tensor.name, *indexed_weight)
        for tensor in model.spec.tensors
        for indexed_weight in enumerate(model.network.weights[tensor.span])
    ]
    return create_small_df(
        spark, weights, "layer int, tensor string, value_no int, weight double"
    )


def averaging_frequency_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare a regressor's round count and loss when averaging parameters every 1, 5 or 20 minibatches."""
    initial_model = load_model(spark, sf_dir, "xor_wide")
    return sweep_averaging_frequencies(
        inputs.dense_examples(spark, sf_dir), initial_model, frequencies=(1, 5, 20)
    )


def averaged_softmax_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a zero-initialized linear image baseline for 4 rounds; report loss and update norm per round."""
    initial_model = Model(Network.zeros(presets.linear_softmax(precision="float64")))
    images = inputs.training_images(spark, sf_dir)
    log = TrainingLog(spark, scratch_folder(spark, "log"))
    fit = recipes.fit_image_classifier(
        images, initial_model, Schedule(batch_size=32, rounds=4), log=log
    )
    _save(spark, fit.model)
    return _round_summaries(spark, fit)


def text_training_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume the saved review classifier from its Adam state for 4 rounds; report loss and update norm per round."""
    examples = inputs.corpus_examples(spark, sf_dir)
    pretrained = inputs.review_classifier(spark, sf_dir)
    classifier, fit = recipes.fit_text_classifier(
        examples, pretrained, Schedule(batch_size=32, rounds=4)
    )
    _save(spark, classifier.model)
    return _round_summaries(spark, fit)


def image_training_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume the saved classic network from its momentum state for 4 rounds; report loss and update norm per round."""
    images = inputs.training_images(spark, sf_dir)
    pretrained = load_model(spark, sf_dir, "digits_classic")
    fit = recipes.fit_image_classifier(
        images, pretrained, Schedule(batch_size=64, rounds=4)
    )
    _save(spark, fit.model)
    return _round_summaries(spark, fit)


def plateau_decay_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train for 30 full-batch epochs, starting at learning rate 1 and halving it whenever the loss plateaus."""
    initial_network = with_gradient_descent(
        load_model(spark, sf_dir, "xor_wide").network, learning_rate=1.0
    )
    examples = MaterializedBatches(
        inputs.dense_examples(spark, sf_dir).select("features", "label")
    )
    (result,) = run_gradient_descent(
        examples, [initial_network], steps=30, plateau_decay=0.5
    )
    history = [
        (epoch, *metrics)
        for epoch, metrics in enumerate(zip(result.losses, result.learning_rates))
    ]
    return create_small_df(
        spark, history, "epoch int, loss double, learning_rate double"
    )


def learning_rate_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train regressors of two widths at four learning rates, and flag the one with the lowest held-out error."""
    examples = inputs.dense_examples(spark, sf_dir)
    held_out = inputs.is_held_out("id")
    models = load_catalog(spark, sf_dir, "xor_start", "xor_wide")
    return sweep_learning_rates(
        examples.filter(~held_out),
        examples.filter(held_out),
        models,
        (0.01, 0.03, 0.1, 0.2),
        50,
    )


def per_set_regressors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save one small regressor per dataset, and return its loss and predictions for the four binary inputs."""
    network = with_gradient_descent(
        load_model(spark, sf_dir, "xor_start").network, learning_rate=0.01
    )
    fitted = fit_per_set(inputs.dense_examples(spark, sf_dir), network, steps=500)
    predictions = (
        predict_shallow("weights", network.spec, features)
        for features in ((0, 0), (0, 1), (1, 0), (1, 1))
    )
    return write_table(fitted, scratch_folder(spark, "regressors")).select(
        "set_id",
        "examples",
        F.greatest("loss", F.lit(1e-9)).alias("loss"),
        F.array(*predictions).alias("truth_table"),
    )


def text_gradient_norms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved review classifier's full-corpus gradient norms to detect vanishing or exploding gradients."""
    classifier = inputs.review_classifier(spark, sf_dir)
    examples = encode_examples(
        inputs.corpus_examples(spark, sf_dir), classifier.word_ids, classifier.labels
    )
    return compute_gradient_norms(classifier.model, examples)


def text_holdout_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a compact text classifier on 80% of the corpus, and score the held-out 20%."""
    examples = materialize(inputs.corpus_examples(spark, sf_dir))
    is_holdout = inputs.is_held_out("id")
    train = examples.filter(~is_holdout)
    untrained = recipes.build_text_classifier(train, **_COMPACT_LSTM)
    classifier, _ = recipes.fit_text_classifier(
        train, untrained, _text_schedule(batch_size=64), epochs=4
    )
    _save_classifier(spark, classifier)
    predictions = predict_text(classifier, examples.filter(is_holdout))
    return predictions.select(
        F.col("id").alias("line_id"), "label", "prediction", "confidence"
    )


def language_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a document language classifier, and score the held-out and unlabeled documents."""
    documents = materialize(inputs.tokenized_documents(spark, sf_dir))
    to_predict = inputs.is_held_out("doc_id") | F.col("lang").isNull()
    train = documents.filter(~to_predict & (F.size("tokens") > 0)).withColumnsRenamed(
        {"doc_id": "id", "lang": "label"}
    )
    hyperparams = _COMPACT_LSTM | {
        "embedding": 8,
        "hidden": 12,
        "learning_rate": 0.05,
        "l2": 0.0,
    }
    untrained = recipes.build_text_classifier(train, min_count=4, **hyperparams)
    classifier, _ = recipes.fit_text_classifier(
        train, untrained, _text_schedule(batch_size=24, frequency=20), epochs=3
    )
    _save_classifier(spark, classifier)
    return predict_text(classifier, documents.filter(to_predict)).select(
        "doc_id", "lang", "prediction"
    )


def text_model_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend the saved review classifier with new words and classes, fine-tune it, and score with both versions."""
    examples = materialize(inputs.corpus_examples(spark, sf_dir))
    is_holdout = inputs.is_held_out("id")
    train = examples.filter(~is_holdout)
    baseline = inputs.review_classifier(spark, sf_dir)
    network = baseline.model.network.with_settings(learning_rate=0.015, l2=0.0001)
    extended = recipes.extend_text_classifier(
        replace(baseline, model=Model(network)), train
    )
    refreshed, _ = recipes.fit_text_classifier(
        train, extended, _text_schedule(batch_size=64, frequency=10), epochs=2
    )
    _save_classifier(spark, refreshed)
    scored = predict_text(
        baseline,
        examples.filter(is_holdout).withColumn("old_tokens", F.col("tokens")),
        "old_tokens",
    )
    rescored = predict_text(
        refreshed,
        scored.withColumnRenamed("prediction", "old_prediction").drop("confidence"),
    )
    return rescored.select(
        F.col("id").alias("line_id"), "label", "old_prediction", "prediction"
    )


def image_holdout_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a network from scratch with the saved strided architecture, save it, and score the test images."""
    spec = replace(
        load_spec(spark, sf_dir, "digits_strided"),
        updater="adam",
        learning_rate=0.005,
        precision="float32",
    )
    train = inputs.training_images(spark, sf_dir)
    schedule = Schedule(batch_size=16, seed=SHUFFLE_SEED)
    model = recipes.fit_image_classifier(train, spec, schedule, epochs=6).model
    _save(spark, model)
    test = load_table(
        spark,
        sf_dir,
        "digit_images",
        where=(F.col("split") == "test") & is_valid_image("pixels"),
    )
    labeled = test.select(
        "image_id",
        F.when(is_valid_label("label"), F.col("label")).alias("label"),
        "pixels",
    )
    return predict_classes(model, labeled, "pixels").drop("probabilities")


def xor_holdout_regressor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a regressor wide enough to learn XOR, and score the held-out rows."""
    examples = inputs.dense_examples(spark, sf_dir)
    is_holdout = inputs.is_held_out("id")
    spec = presets.mlp_regressor(
        inputs=2, hidden_widths=(30,), updater="adam", learning_rate=0.03
    )
    untrained = init_model(spark, spec, presets.REGRESSOR_SEED)
    schedule = Schedule(batch_size=32, frequency=50, seed=SHUFFLE_SEED)
    model = fit_network(
        examples.filter(~is_holdout), untrained, schedule, epochs=3
    ).model
    _save(spark, model)
    return predict_values(
        model,
        examples.filter(is_holdout).selectExpr(
            "id AS row_id", "label[0] AS target", "features"
        ),
    )


def training_stats_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the strided network for one epoch and return dashboard statistics per worker and iteration.

    Each row has the iteration's loss and timing, and the moments and histogram of one layer's weights, weight
    updates, or activations.
    """
    log = TrainingLog(spark, scratch_folder(spark, "log"), watched_workers=np.inf)
    schedule = Schedule(batch_size=64, seed=SHUFFLE_SEED)
    spec = presets.lenet_strided(learning_rate=0.003)
    recipes.fit_image_classifier(
        inputs.training_images(spark, sf_dir), spec, schedule, log=log
    )
    return log.layer_statistics().drop("run_id", "attempt")
