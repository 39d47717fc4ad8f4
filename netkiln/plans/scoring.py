"""Scoring, evaluation and inspection queries for saved networks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.functions.arrays import argmax
from netkiln.functions.images import is_valid_image
from netkiln.jobs.images import (
    evaluate_image_classifier,
    load_image_classifier,
    score_images,
)
from netkiln.jobs.text import enlarge_embedding, evaluate_text_classifier, score_texts
from netkiln.operators import evaluation, parameters, scoring
from netkiln.operators.batching import SPLITS
from netkiln.operators.encoding import count_unknown
from netkiln.plans import inputs
from netkiln.runtime import scratch_folder, union_all
from netkiln.sources.models import (
    classifier_locations,
    load_catalog,
    load_model,
    open_catalog,
    open_model,
)
from netkiln.sources.tables import load_table, scan_table, table_path

_MAX_CONCURRENT_MODELS = 4


def text_scoring_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the incoming texts with the saved review classifier and write the predictions to a table."""
    texts_path = table_path(sf_dir, "incoming_texts")
    output_path = scratch_folder(spark, "predictions")
    return score_texts(
        spark,
        *inputs.review_locations(sf_dir),
        texts_path,
        output_path,
        inputs.REVIEW_NETWORK,
    )


def large_embedding_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend the saved review classifier's embedding to all corpus unigrams and bigrams, then score incoming texts."""
    lines_path = table_path(sf_dir, "corpus_lines")
    texts_path = table_path(sf_dir, "incoming_texts")
    folder = scratch_folder(spark, "enlarged")
    enlarge_embedding(
        spark,
        *inputs.review_locations(sf_dir),
        lines_path,
        folder,
        network=inputs.REVIEW_NETWORK,
    )
    scored = score_texts(
        spark,
        *classifier_locations(folder),
        texts_path,
        f"{folder}/predictions",
        with_term_ids=True,
    )
    count_cols = F.col("n_tokens").alias("n_terms"), count_unknown("term_ids").alias(
        "n_unknown"
    )
    return scored.select("text_id", *count_cols, "prediction", "confidence")


def image_scoring_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every valid image with the saved strided network and write the probabilities to a table."""
    images_path = table_path(sf_dir, "digit_images")
    return score_images(
        spark,
        sf_dir,
        images_path,
        scratch_folder(spark, "predictions"),
        "digits_strided",
    )


def text_evaluation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the saved review classifier on each corpus class, including classes not seen in training."""
    lines = load_table(spark, sf_dir, "corpus_lines")
    return evaluate_text_classifier(
        inputs.review_classifier(spark, sf_dir), lines, scratch_folder(spark, "report")
    )


def image_evaluation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved classic network's precision, recall and F1 per digit on the train and test sets."""
    model = load_image_classifier(spark, sf_dir, "digits_classic")
    images = inputs.labeled_images_with_duplicates(spark, sf_dir, *SPLITS)
    return evaluate_image_classifier(model, images, scratch_folder(spark, "report"))


def predict_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every numeric row with a saved regressor; the prediction is null for invalid features."""
    rows = load_table(spark, sf_dir, "dense_rows").select("row_id", "features")
    return scoring.predict_values(load_model(spark, sf_dir, "xor_rough"), rows)


def predict_vector_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a saved dense classifier's probabilities and class for each stored vector; null for invalid vectors."""
    vectors = load_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return scoring.predict_classes(
        load_model(spark, sf_dir, "vector_mlp"), vectors, "embedding"
    ).drop("confidence")


def activation_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the saved strided network's activations over all valid images to detect dead or saturated layers."""
    images = load_table(spark, sf_dir, "digit_images", where=is_valid_image("pixels"))
    return scoring.activation_stats(
        load_image_classifier(spark, sf_dir, "digits_strided").network, images, "pixels"
    )


def network_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the correctness and agreement of the two saved convolutional networks per digit on the test set."""
    images = inputs.labeled_images_with_duplicates(spark, sf_dir, "test").select(
        "image_id", "label", "pixels"
    )
    strided, classic = load_catalog(
        spark, sf_dir, "digits_strided", "digits_classic"
    ).values()
    outputs = scoring.with_outputs(
        strided, images, "pixels", "strided", beside={"classic": classic}
    )
    scored = outputs.withColumns(
        {name: argmax(name) for name in ("strided", "classic")}
    )
    return evaluation.compare_predictions(
        scored.dropDuplicates(["image_id"]), "strided", "classic", name="images"
    )


def regression_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a saved regressor's error metrics for each dataset."""
    rows = inputs.dense_examples(spark, sf_dir).select(
        "set_id", "features", F.col("label")[0].alias("target")
    )
    scored = scoring.predict_values(load_model(spark, sf_dir, "xor_rough"), rows)
    return evaluation.regression_errors(scored, ["set_id"]).drop("target_variance")


def model_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each saved network's layers with their output shapes and parameter counts."""
    return parameters.model_summary(
        scan_table(spark, sf_dir, "networks"),
        scan_table(spark, sf_dir, "network_weights"),
    )


def model_save_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save every network with and without updater state, reload both copies, and return a checksum per tensor."""

    def round_trip_weights(name: str) -> DataFrame:
        stored = open_catalog(spark, sf_dir, name)[name]
        weight_dfs = []
        for with_updater in (True, False):
            location = scratch_folder(spark, "model")
            stored.save(location, with_updater=with_updater)
            loaded = open_model(spark, location)
            kind = F.lit([layer.kind for layer in loaded.spec.layers])[F.col("layer")]
            metadata_cols = {
                "network": F.lit(name),
                "with_updater": F.lit(loaded.with_updater),
                "kind": kind,
            }
            weight_dfs.append(loaded.chunks.withColumns(metadata_cols))
        return union_all(weight_dfs)

    names = [
        row.network
        for row in scan_table(spark, sf_dir, "networks").select("network").collect()
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_MODELS) as pool:
        weights = union_all(
            pool.map(inheritable_thread_target(spark)(round_trip_weights), names)
        )
    return parameters.tensor_checksums(
        weights, ["network", "with_updater", "layer", "tensor", "slot", "kind", "shape"]
    )
