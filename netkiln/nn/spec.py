"""Network specification: layers, training settings, and the tensor layout derived from them."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

# Per-weight state slots for each updater (optimizer). The first slot is the weight itself.
UPDATER_SLOTS = {
    "sgd": ("value",),
    "nesterov": ("value", "velocity"),
    "adam": ("value", "m", "v"),
}

_LAYER_KINDS = ("dense", "conv", "pool", "embedding", "lstm")
_HIDDEN_ACTIVATIONS = (None, "identity", "relu", "softsign")


@dataclass(frozen=True)
class Layer:
    """Configuration of one layer. Fields that do not apply to its kind are None."""

    kind: str
    n_out: int | None = None
    kernel: int | None = None
    stride: int | None = None
    activation: str | None = None

    def output_shape(self, input_shape: tuple[int, ...]) -> tuple[int, ...]:
        if self.kind not in ("conv", "pool"):
            return (self.n_out,)
        if len(input_shape) != 3 or min(input_shape[1:]) < self.kernel:
            raise ValueError(f"{self} cannot take an input of shape {input_shape}")
        channels = self.n_out if self.kind == "conv" else input_shape[0]
        return (
            channels,
            *((size - self.kernel) // self.stride + 1 for size in input_shape[1:]),
        )

    def tensor_shapes(self, input_shape: tuple[int, ...]) -> dict[str, tuple[int, ...]]:
        """Return the shapes of weights ``w``, biases ``b``, and LSTM recurrent weights ``r`` and peepholes ``p``."""
        n_in, n_out = math.prod(input_shape), self.n_out
        match self.kind:
            case "dense":
                return {"w": (n_in, n_out), "b": (n_out,)}
            case "conv":
                return {
                    "w": (n_out, input_shape[0], self.kernel, self.kernel),
                    "b": (n_out,),
                }
            case "embedding":
                return {"w": (n_in, n_out)}
            case "lstm":
                return {
                    "w": (n_in, 4 * n_out),
                    "r": (n_out, 4 * n_out),
                    "p": (3, n_out),
                    "b": (4 * n_out,),
                }
        return {}


@dataclass(frozen=True)
class Tensor:
    """A tensor's shape and offset in the flat weight vector."""

    layer: int
    name: str
    shape: tuple[int, ...]
    start: int

    @cached_property
    def span(self) -> slice:
        return slice(self.start, self.start + math.prod(self.shape))


@dataclass(frozen=True)
class NetworkSpec:
    """A stack of layers and its training settings.

    ``input_shape`` is ``(n,)`` for vectors, ``(channels, height, width)`` for images and empty for token
    sequences, whose ids must be less than ``embedding_rows``. A network that ends in softmax is trained with
    cross-entropy, any other with mean squared error. ``gradient_limit`` clips the gradient element-wise,
    so that an exploding gradient from one text cannot corrupt the average across workers.
    """

    input_shape: tuple[int, ...]
    layers: tuple[Layer, ...]
    updater: str = "sgd"
    learning_rate: float = 0.01
    l2: float = 0.0
    embedding_rows: int = 0
    precision: str = "float64"
    gradient_limit: float | None = None

    def __post_init__(self) -> None:
        kinds = [layer.kind for layer in self.layers]
        if self.updater not in UPDATER_SLOTS:
            raise ValueError(f"unknown updater {self.updater!r}")
        if not set(kinds) <= set(_LAYER_KINDS) or kinds[-1:] != ["dense"]:
            raise ValueError(
                f"layers must be of the kinds {_LAYER_KINDS} and end in a dense one, not {kinds}"
            )
        prefix = ["embedding", "lstm"] if self.reads_sequences else []
        if kinds[: len(prefix)] != prefix or {"embedding", "lstm"} & set(
            kinds[len(prefix) :]
        ):
            raise ValueError(
                "sequence networks, and only they, start with one embedding and one LSTM layer"
            )
        for layer in self.layers[:-1] if self.classifies else self.layers:
            if layer.activation not in _HIDDEN_ACTIVATIONS:
                raise ValueError(f"unsupported activation in {layer}")

    @classmethod
    def from_dict(cls, data: dict) -> NetworkSpec:
        """Deserialize a specification from parsed JSON or a table row, ignoring unknown keys."""
        kwargs = {
            field.name: data[field.name] for field in fields(cls) if field.name in data
        }
        layers = tuple(Layer(**layer) for layer in data["layers"])
        return cls(
            **kwargs | {"input_shape": tuple(data["input_shape"]), "layers": layers}
        )

    @property
    def reads_sequences(self) -> bool:
        return not self.input_shape

    @property
    def reads_images(self) -> bool:
        return len(self.input_shape) == 3

    @property
    def classifies(self) -> bool:
        return self.layers[-1].activation == "softmax"

    @property
    def n_outputs(self) -> int:
        return self.layers[-1].n_out

    @property
    def embedding_width(self) -> int:
        return self.layers[0].n_out if self.reads_sequences else 0

    @property
    def slots(self) -> tuple[str, ...]:
        return UPDATER_SLOTS[self.updater]

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(self.precision)

    @cached_property
    def tensors(self) -> tuple[Tensor, ...]:
        tensors, start = [], 0
        input_shape = self.input_shape or (self.embedding_rows,)
        for index, layer in enumerate(self.layers):
            for name, shape in layer.tensor_shapes(input_shape).items():
                tensors.append(Tensor(index, name, shape, start))
                start += math.prod(shape)
            input_shape = layer.output_shape(input_shape)
        return tuple(tensors)

    @property
    def n_weights(self) -> int:
        return self.tensors[-1].span.stop

    def state_bytes(self, n_weights: int) -> int:
        """Return the size in bytes of ``n_weights`` weights, including their updater state."""
        return n_weights * len(self.slots) * self.dtype.itemsize
