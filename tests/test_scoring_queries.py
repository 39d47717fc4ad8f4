"""Test scoring queries for saved recurrent and convolutional networks against the reference implementation."""

from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from netkiln.operators.scoring import with_outputs
from netkiln.plans import scoring, streams
from netkiln.sources.models import load_model
from tests import brute_force
from tests.brute_force import ReferenceNetwork, column_values
from tests.compare import assert_same_rows


def classify_images(data_dir, network_name, images):
    return (
        ReferenceNetwork.saved(data_dir, network_name)
        .predict(column_values(images, "features"))
        .argmax(axis=1)
        .tolist()
    )


@pytest.fixture(scope="module")
def scored_texts(odd_dir):
    texts = brute_force.read_rows(odd_dir, "incoming_texts", "text_id")
    token_lists = [brute_force.tokens(text["body"]) for text in texts]
    results = iter(
        brute_force.classify_reviews(
            odd_dir, [tokens for tokens in token_lists if tokens]
        )
    )
    return [
        (text, len(tokens), *(next(results) if tokens else (None, None)))
        for text, tokens in zip(texts, token_lists)
    ]


def test_text_scoring_job(spark, odd_dir, scored_texts):
    expected = [
        {
            "text_id": text["text_id"],
            "n_tokens": n_tokens,
            "prediction": prediction,
            "confidence": confidence,
        }
        for text, n_tokens, prediction, confidence in scored_texts
    ]
    assert_same_rows(scoring.text_scoring_job(spark, odd_dir), expected)


def test_large_embedding_job(spark, odd_dir):
    def extract_terms(tokens):
        return tokens + [" ".join(bigram) for bigram in pairwise(tokens)]

    network = ReferenceNetwork.saved(odd_dir, "review_lstm")
    saved_vocab = brute_force.read_vocab_indices(odd_dir, "word")
    embedding = network.state[0, "w"]
    labels = {
        index: name
        for name, index in brute_force.read_vocab_indices(odd_dir, "label").items()
    }
    new_terms = set().union(
        *(
            extract_terms(example["tokens"])
            for example in brute_force.read_text_examples(odd_dir)
        )
    ) - set(saved_vocab)
    vocab = saved_vocab | {
        term: index for index, term in enumerate(new_terms, len(embedding["value"]))
    }
    new_vectors = [
        embedding["value"][[saved_vocab.get(word, 1) for word in term.split(" ")]].mean(
            axis=0
        )
        for term in new_terms
    ]
    embedding["value"] = np.vstack([embedding["value"], *new_vectors])

    texts = brute_force.read_rows(odd_dir, "incoming_texts", "text_id")
    encoded = [
        [vocab.get(term, 1) for term in extract_terms(brute_force.tokens(text["body"]))]
        for text in texts
    ]
    outputs = iter(network.predict(list(filter(None, encoded))))
    expected = []
    for text, term_ids in zip(texts, encoded):
        result = (
            (labels[(row := next(outputs)).argmax()], float(row.max()))
            if term_ids
            else (None, None)
        )
        counts = {
            "text_id": text["text_id"],
            "n_terms": len(term_ids),
            "n_unknown": term_ids.count(1),
        }
        expected.append(counts | dict(zip(("prediction", "confidence"), result)))
    assert_same_rows(scoring.large_embedding_job(spark, odd_dir), expected)


def test_stream_text_scoring(spark, odd_dir, scored_texts):
    hourly_confidences = defaultdict(list)
    for text, n_tokens, prediction, confidence in scored_texts:
        if n_tokens:
            hour = (text["sent_at"] or text["received_at"]).replace(
                minute=0, second=0, microsecond=0
            )
            hourly_confidences[hour, prediction].append(confidence)
    expected = [
        {
            "hour_start": hour,
            "prediction": prediction,
            "texts": len(confidences),
            "mean_confidence": fmean(confidences),
        }
        for (hour, prediction), confidences in hourly_confidences.items()
    ]
    assert_same_rows(streams.stream_text_scoring(spark, odd_dir), expected)


def test_text_evaluation_job(spark, odd_dir):
    examples = brute_force.read_text_examples(odd_dir)
    labels = column_values(examples, "label")
    results = brute_force.classify_reviews(odd_dir, column_values(examples, "tokens"))
    confusion_counts = Counter(zip(labels, (prediction for prediction, _ in results)))
    expected = [
        {"label": label, "prediction": prediction, "examples": n}
        | {"share": n / labels.count(label), "known_label": label in ("pos", "neg")}
        for (label, prediction), n in confusion_counts.items()
    ]
    assert_same_rows(scoring.text_evaluation_job(spark, odd_dir), expected)


def test_image_scoring_job(spark, odd_dir):
    images = brute_force.read_valid_images(odd_dir)
    outputs = ReferenceNetwork.saved(odd_dir, "digits_strided").predict(
        column_values(images, "features")
    )
    expected = [
        {
            "image_id": image["image_id"],
            "probabilities": row.tolist(),
            "prediction": int(row.argmax()),
        }
        for image, row in zip(images, outputs)
    ]
    assert_same_rows(scoring.image_scoring_job(spark, odd_dir), expected)


def test_image_evaluation_job(spark, odd_dir):
    expected = []
    for split in ("train", "test"):
        images = brute_force.read_valid_images(odd_dir, split)
        labels = column_values(images, "label")
        predictions = classify_images(odd_dir, "digits_classic", images)
        for label in range(10):
            support = labels.count(label)
            predicted = predictions.count(label)
            correct = [*zip(labels, predictions)].count((label, label))
            denominators = {
                "precision": predicted,
                "recall": support,
                "f1": (support + predicted) / 2,
            }
            counts = {
                "split": split,
                "label": label,
                "support": support,
                "predicted": predicted,
                "correct": correct,
            }
            expected.append(
                counts
                | {name: correct / n if n else None for name, n in denominators.items()}
            )
    assert_same_rows(scoring.image_evaluation_job(spark, odd_dir), expected)


def test_image_evaluation_reports_every_split_and_label_for_empty_input(
    spark, empty_dir
):
    report = scoring.image_evaluation_job(spark, empty_dir).collect()
    assert len(report) == 20 and {(row.support, row.f1) for row in report} == {
        (0, None)
    }


def test_stream_image_evaluation(spark, odd_dir):
    images = [
        image
        for image in brute_force.read_valid_images(odd_dir)
        if image["label"] in range(10)
    ]
    confusion_counts = Counter(
        zip(
            column_values(images, "label"),
            classify_images(odd_dir, "digits_strided", images),
        )
    )
    expected = [
        {"label": label, "prediction": prediction, "images": n}
        for (label, prediction), n in confusion_counts.items()
    ]
    assert_same_rows(streams.stream_image_evaluation(spark, odd_dir), expected)


@pytest.mark.parametrize(("network", "width"), [("xor_rough", 2), ("vector_mlp", 64)])
def test_integer_vectors_are_not_treated_as_pixels(spark, tiny_dir, network, width):
    model = load_model(spark, tiny_dir, network)
    integer_df = spark.range(-2, 300, 50).select(
        "id", F.array_repeat("id", width).alias("features")
    )
    double_df = integer_df.withColumn(
        "features", F.col("features").cast("array<double>")
    )
    assert_same_rows(
        with_outputs(model, integer_df).dropna(), with_outputs(model, double_df)
    )


def test_network_comparison(spark, odd_dir):
    images = brute_force.read_valid_images(odd_dir, "test")
    outcomes = {
        (True, True): "both_right",
        (True, False): "only_strided",
        (False, True): "only_classic",
    }
    counts = defaultdict(
        lambda: dict.fromkeys(["images", *outcomes.values(), "neither", "agree"], 0)
    )
    predictions = (
        classify_images(odd_dir, network, images)
        for network in ("digits_strided", "digits_classic")
    )
    for label, strided, classic in zip(column_values(images, "label"), *predictions):
        counts[label]["images"] += 1
        counts[label][
            outcomes.get((strided == label, classic == label), "neither")
        ] += 1
        counts[label]["agree"] += strided == classic
    expected = [
        {"label": label, **label_counts} for label, label_counts in counts.items()
    ]
    assert_same_rows(scoring.network_comparison(spark, odd_dir), expected)


def test_activation_stats(spark, odd_dir):
    network = ReferenceNetwork.saved(odd_dir, "digits_strided")
    outputs = network.activations(
        column_values(brute_force.read_valid_images(odd_dir), "features")
    )
    expected = [
        {
            "layer": index,
            "kind": layer["kind"],
            "n_values": values.size,
            "mean": values.mean(),
            "stddev": values.std(),
        }
        | {"max_value": values.max(), "zero_share": (values < 1e-9).mean()}
        for index, (layer, values) in enumerate(
            zip(network.settings["layers"], outputs)
        )
    ]
    assert_same_rows(scoring.activation_stats(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        scoring.text_scoring_job,
        scoring.text_evaluation_job,
        scoring.image_scoring_job,
        scoring.network_comparison,
        scoring.activation_stats,
        streams.stream_text_scoring,
        streams.stream_image_evaluation,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
