"""Preset network architectures. Keyword arguments override any ``NetworkSpec`` field, such as ``learning_rate``."""

from __future__ import annotations

from collections.abc import Sequence

from netkiln.functions.images import NUM_DIGIT_CLASSES, DIGIT_IMAGE_SHAPE
from netkiln.nn.spec import Layer, NetworkSpec

# Default seeds for weight initialization in each network family, and for shuffling examples.
TEXT_SEED = 1234
IMAGE_SEED = 123
REGRESSOR_SEED = 1234567
SHUFFLE_SEED = 12345

# Default training settings for the classifiers.
_ADAM = {"updater": "adam", "learning_rate": 0.1, "l2": 0.0005, "precision": "float32"}
_NESTEROV = {
    "updater": "nesterov",
    "learning_rate": 0.01,
    "l2": 0.0005,
    "precision": "float32",
}


def text_lstm(
    embedding_rows: int,
    classes: int,
    embedding: int = 512,
    hidden: int = 512,
    **settings,
) -> NetworkSpec:
    """Build a text classifier: an embedding, a softsign peephole LSTM, and a softmax on the final hidden state."""
    layers = (
        Layer("embedding", embedding, activation="identity"),
        Layer("lstm", hidden, activation="softsign"),
        Layer("dense", classes, activation="softmax"),
    )
    return NetworkSpec((), layers, embedding_rows=embedding_rows, **_ADAM | settings)


def _lenet_layers(
    activation: str, second_stride: int, classes: int
) -> tuple[Layer, ...]:
    pool = Layer("pool", kernel=2, stride=2)
    return (
        Layer("conv", 20, kernel=5, stride=1, activation=activation),
        pool,
        Layer("conv", 50, kernel=5, stride=second_stride, activation=activation),
        pool,
        Layer("dense", 500, activation="relu"),
        Layer("dense", classes, activation="softmax"),
    )


def lenet_strided(
    shape: tuple[int, ...] = DIGIT_IMAGE_SHAPE,
    classes: int = NUM_DIGIT_CLASSES,
    **settings,
) -> NetworkSpec:
    """Build a LeNet with two ReLU convolutions, the second at stride 2, trained with Adam."""
    return NetworkSpec(shape, _lenet_layers("relu", 2, classes), **_ADAM | settings)


def lenet_classic(
    shape: tuple[int, ...] = DIGIT_IMAGE_SHAPE,
    classes: int = NUM_DIGIT_CLASSES,
    **settings,
) -> NetworkSpec:
    """Build a LeNet with two linear convolutions at stride 1, trained with Nesterov momentum."""
    return NetworkSpec(
        shape, _lenet_layers("identity", 1, classes), **_NESTEROV | settings
    )


def linear_softmax(
    shape: tuple[int, ...] = DIGIT_IMAGE_SHAPE,
    classes: int = NUM_DIGIT_CLASSES,
    **settings,
) -> NetworkSpec:
    """Build a single-layer softmax classifier, the baseline for deeper models."""
    return NetworkSpec(
        shape, (Layer("dense", classes, activation="softmax"),), **_ADAM | settings
    )


def mlp_regressor(
    inputs: int = 2, hidden_widths: Sequence[int] = (2,), outputs: int = 1, **settings
) -> NetworkSpec:
    """Build an MLP with ReLU hidden layers and a linear output."""
    layers = [Layer("dense", width, activation="relu") for width in hidden_widths]
    return NetworkSpec(
        (inputs,), (*layers, Layer("dense", outputs, activation="identity")), **settings
    )
