"""A slow, single-process reference implementation of the networks and their training, independent of the library.

Only the forward pass is written by hand, using padded batches and full copies of every tensor. Gradients come
from generic reverse-mode automatic differentiation.
"""

import copy
import itertools
import re
import unicodedata
from math import isfinite

import numpy as np
import pyarrow.parquet as pq


class AutogradValue:
    """An array node in the computation graph. Each parent is paired with a function that backpropagates to it."""

    _serials = itertools.count()

    def __init__(self, data, parents=()):
        self.data, self.parents, self.serial = (
            np.asarray(data, float),
            parents,
            next(self._serials),
        )

    def _shrink(self, gradient):
        gradient = gradient.sum(axis=tuple(range(gradient.ndim - self.data.ndim)))
        return gradient.sum(
            axis=tuple(i for i, n in enumerate(self.data.shape) if n == 1),
            keepdims=True,
        )

    def __add__(self, other):
        return AutogradValue(
            self.data + other.data, [(self, self._shrink), (other, other._shrink)]
        )

    def __mul__(self, other):
        parents = [
            (self, lambda g: self._shrink(g * other.data)),
            (other, lambda g: other._shrink(g * self.data)),
        ]
        return AutogradValue(self.data * other.data, parents)

    def __matmul__(self, other):
        return AutogradValue(
            self.data @ other.data,
            [(self, lambda g: g @ other.data.T), (other, lambda g: self.data.T @ g)],
        )

    def apply(self, function, derivative):
        return AutogradValue(
            function(self.data), [(self, lambda g: g * derivative(self.data))]
        )

    def pick(self, index_fn):
        """Gather elements by applying ``index_fn``, any selection or rearrangement, to an array of flat indices."""
        size, shape = self.data.size, self.data.shape
        indices = index_fn(np.arange(size).reshape(shape))
        parent = (
            self,
            lambda g: np.bincount(indices.ravel(), g.ravel(), size).reshape(shape),
        )
        return AutogradValue(self.data.ravel()[indices], [parent])

    def gradients(self, output_grad):
        grads, pending = {self: output_grad}, {self}
        while pending:
            node = max(pending, key=lambda candidate: candidate.serial)
            pending.remove(node)
            for parent, grad_fn in node.parents:
                grads[parent] = grads.get(parent, 0) + grad_fn(grads[node])
                pending.add(parent)
        return grads


def _activate(name, z):
    if name == "relu":
        return z.apply(lambda a: np.maximum(a, 0), lambda a: a > 0)
    if name == "softsign":
        return z.apply(lambda a: a / (1 + abs(a)), lambda a: 1 / (1 + abs(a)) ** 2)
    if name == "sigmoid":
        return z.apply(
            lambda a: 1 / (1 + np.exp(-a)), lambda a: np.exp(-a) / (1 + np.exp(-a)) ** 2
        )
    return z


def _sliding_windows(array, layer):
    """Expand [example, channel, row, column] into windows of shape [example, channel, row, column, kernel cell]."""
    kernel, stride = layer["kernel"], layer["stride"]
    views = np.lib.stride_tricks.sliding_window_view(array, (kernel, kernel), (2, 3))[
        :, :, ::stride, ::stride
    ]
    return views.reshape(*views.shape[:4], -1)


def _conv(layer, tensors, x):
    n, _, height, width, _ = _sliding_windows(x.data, layer).shape
    patches = x.pick(
        lambda a: _sliding_windows(a, layer)
        .transpose(0, 2, 3, 1, 4)
        .reshape(n * height * width, -1)
    )
    z = patches @ tensors["w"].pick(lambda a: a.reshape(len(a), -1).T) + tensors["b"]
    return _activate(
        layer["activation"],
        z.pick(lambda a: a.reshape(n, height, width, -1).transpose(0, 3, 1, 2)),
    )


def _pool(layer, tensors, x):
    max_indices = _sliding_windows(x.data, layer).argmax(axis=-1)[..., None]
    return x.pick(
        lambda a: np.take_along_axis(_sliding_windows(a, layer), max_indices, -1)[
            ..., 0
        ]
    )


def _dense(layer, tensors, x):
    return _activate(
        layer["activation"],
        x.pick(lambda a: a.reshape(len(a), -1)) @ tensors["w"] + tensors["b"],
    )


def _embedding(layer, tensors, sequences):
    padded_ids = np.array(list(itertools.zip_longest(*sequences, fillvalue=0)))
    unique_ids, inverse = np.unique(padded_ids, return_inverse=True)
    embeddings = tensors["w"].pick(lambda a: a[unique_ids])
    return [
        (embeddings.pick(lambda a, idx=idx: a[idx]), (ids > 0)[:, None])
        for ids, idx in zip(padded_ids, inverse)
    ]


def _lstm(layer, tensors, steps):
    h = c = AutogradValue(np.zeros((len(steps[0][1]), layer["n_out"])))
    p = [tensors["p"].pick(lambda a, row=row: a[row]) for row in range(3)]
    for x, mask in steps:
        z = x @ tensors["w"] + h @ tensors["r"] + tensors["b"]
        i, f, g, o = (
            z.pick(lambda a, gate=gate: np.hsplit(a, 4)[gate]) for gate in range(4)
        )
        c = _activate("sigmoid", f + p[1] * c) * c + _activate(
            "sigmoid", i + p[0] * c
        ) * _activate("softsign", g)
        h = _activate("sigmoid", o + p[2] * c) * _activate(
            "softsign", c
        ) * AutogradValue(mask) + h * AutogradValue(~mask)
    return h


_FORWARD_BY_LAYER_KIND = {
    "conv": _conv,
    "pool": _pool,
    "dense": _dense,
    "embedding": _embedding,
    "lstm": _lstm,
}


class ReferenceNetwork:
    """A reference network whose ``state`` maps (layer, tensor) to a dict of arrays keyed by slot."""

    def __init__(self, settings: dict, state: dict):
        self.settings, self.state = settings, state
        self.classifies = settings["layers"][-1]["activation"] == "softmax"

    @classmethod
    def saved(cls, data_dir: str, name: str, **overrides):
        (settings,) = (
            row for row in read_rows(data_dir, "networks") if row["network"] == name
        )
        chunks = pq.read_table(
            f"{data_dir}/network_weights.parquet", filters=[("network", "=", name)]
        ).to_pandas()
        state = {}
        for (layer, tensor, slot), rows in chunks.sort_values("chunk").groupby(
            ["layer", "tensor", "slot"]
        ):
            state.setdefault((int(layer), tensor), {})[slot] = np.hstack(
                [*rows["vals"]]
            ).reshape(rows["shape"].iloc[0])
        return cls(settings | overrides, state)

    def _trace(self, inputs):
        params = {
            key: AutogradValue(slots["value"]) for key, slots in self.state.items()
        }
        shape = self.settings["input_shape"]
        outputs = [AutogradValue(np.reshape(inputs, (-1, *shape))) if shape else inputs]
        for index, layer in enumerate(self.settings["layers"]):
            tensors = {
                name: param
                for (layer_index, name), param in params.items()
                if layer_index == index
            }
            outputs.append(
                _FORWARD_BY_LAYER_KIND[layer["kind"]](layer, tensors, outputs[-1])
            )
        return params, outputs[1:]

    def _final(self, z):
        return (
            np.exp(z) / np.exp(z).sum(axis=1, keepdims=True) if self.classifies else z
        )

    def activations(self, inputs):
        *hidden, last = self._trace(inputs)[1]
        return [*(output.data for output in hidden), self._final(last.data)]

    def predict(self, inputs):
        return self._final(self._trace(inputs)[1][-1].data)

    def gradient(self, inputs, labels):
        params, (*_, last) = self._trace(inputs)
        outputs = self._final(last.data)
        if self.classifies:
            one_hot = np.eye(outputs.shape[1])[list(labels)]
            loss = -np.log(outputs[one_hot == 1]).mean()
            output_grad = (outputs - one_hot) / len(outputs)
        else:
            loss = np.mean((outputs - labels) ** 2)
            output_grad = 2 * (outputs - labels) / outputs.size
        grads = last.gradients(output_grad)
        return float(loss), {key: grads[param] for key, param in params.items()}

    def train(self, inputs, labels):
        loss, gradients = self.gradient(inputs, labels)
        self.settings["steps_done"] += 1
        lr = self.settings["learning_rate"]
        t = self.settings["steps_done"]
        for key, slots in self.state.items():
            g = gradients[key] + (
                0 if key[1] == "b" else self.settings["l2"] * slots["value"]
            )
            if self.settings["updater"] == "nesterov":
                slots["velocity"] = 0.9 * slots["velocity"] - lr * g
                slots["value"] = slots["value"] + 0.9 * slots["velocity"] - lr * g
            elif self.settings["updater"] == "adam":
                slots["m"], slots["v"] = (
                    0.9 * slots["m"] + 0.1 * g,
                    0.999 * slots["v"] + 0.001 * g**2,
                )
                scale = np.sqrt(slots["v"] / (1 - 0.999**t)) + 1e-8
                slots["value"] = (
                    slots["value"] - lr * (slots["m"] / (1 - 0.9**t)) / scale
                )
            else:
                slots["value"] = slots["value"] - lr * g
        return loss

    def distance_from(self, state: dict) -> float:
        return float(
            sum(
                ((self.state[key]["value"] - state[key]["value"]) ** 2).sum()
                for key in state
            )
            ** 0.5
        )

    def _train_round(self, worker_batches: list[tuple]) -> float:
        """Train one replica per worker, average their state, and return the loss summed over all examples."""
        replicas = [copy.deepcopy(self) for _ in worker_batches]
        sizes = [sum(map(len, batches)) for batches in worker_batches]
        loss = sum(
            len(batch) * replica.train(*zip(*batch))
            for replica, batches in zip(replicas, worker_batches)
            for batch in batches
        )
        for key, slots in self.state.items():
            for slot in slots:
                slots[slot] = np.average(
                    [replica.state[key][slot] for replica in replicas], 0, sizes
                )
        return loss

    def train_by_averaging(
        self, examples: list[tuple], batch_size: int, rounds: int, frequency: int = 5
    ) -> list[dict]:
        """Train one epoch on (features, label) pairs in order, and return a summary of each round."""
        initial_state = copy.deepcopy(self.state)
        summaries = []
        shards = list(itertools.batched(examples, frequency * batch_size))
        for round_no in range(min(rounds, len(shards))):
            round_shards = shards[round_no::rounds]
            loss = self._train_round(
                [tuple(itertools.batched(shard, batch_size)) for shard in round_shards]
            )
            self.settings["steps_done"] += frequency
            n_examples = sum(map(len, round_shards))
            distance = self.distance_from(initial_state)
            summaries.append(
                {
                    "round_no": round_no,
                    "examples": n_examples,
                    "loss": loss / n_examples,
                    "moved": distance,
                }
            )
        return summaries

    def train_on_workers(
        self, examples: list[tuple], batch_size: int, workers: int, frequency: int = 5
    ) -> dict:
        """Train one epoch, assigning minibatches round-robin to a fixed number of workers."""
        rounds = list(
            itertools.batched(
                itertools.batched(examples, batch_size), workers * frequency
            )
        )
        loss = 0
        for batches in rounds:
            loss += self._train_round(
                [
                    batches[worker::workers]
                    for worker in range(min(workers, len(batches)))
                ]
            )
            self.settings["steps_done"] += len(batches[::workers])
        return {
            "rounds": len(rounds),
            "examples": len(examples),
            "loss": loss / len(examples),
        }


def read_rows(data_dir: str, table_name: str, key: str | None = None) -> list[dict]:
    """Read a table's rows, deduplicated and sorted by ``key`` if one is given."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return (
        [row for _, row in sorted({row[key]: row for row in rows}.items())]
        if key
        else rows
    )


def tokens(text: str | None) -> list[str]:
    cleaned = "".join(
        character
        for character in text or ""
        if unicodedata.category(character)[0] not in "PN"
    )
    return re.findall(r"[^ \t\r\n\f]+", cleaned.lower())


def read_text_examples(data_dir: str) -> list[dict]:
    examples = []
    for row in read_rows(data_dir, "corpus_lines", "line_id"):
        label, text, *_ = (tokens(field) for field in [*row["line"].split("\t"), ""])
        if label and text:
            examples.append(
                {"line_id": row["line_id"], "label": label[0], "tokens": text}
            )
    return examples


def read_vocab_indices(data_dir: str, kind: str) -> dict[str, int]:
    return {
        row["token"]: row["token_index"]
        for row in read_rows(data_dir, "saved_vocab")
        if row["kind"] == kind
    }


def read_encoded_examples(data_dir: str) -> list[tuple]:
    word_ids = read_vocab_indices(data_dir, "word")
    label_ids = read_vocab_indices(data_dir, "label")
    valid_examples = (
        example
        for example in read_text_examples(data_dir)
        if example["label"] in label_ids
    )
    return [
        (
            [word_ids.get(token, 1) for token in example["tokens"]],
            label_ids[example["label"]],
        )
        for example in valid_examples
    ]


def classify_reviews(data_dir: str, texts: list[list[str]]) -> list[tuple[str, float]]:
    """Return the saved review classifier's label and confidence for each non-empty list of tokens."""
    word_ids = read_vocab_indices(data_dir, "word")
    label_names = {i: name for name, i in read_vocab_indices(data_dir, "label").items()}
    outputs = ReferenceNetwork.saved(data_dir, "review_lstm").predict(
        [[word_ids.get(t, 1) for t in text] for text in texts]
    )
    return [(label_names[row.argmax()], float(row.max())) for row in outputs]


def read_valid_images(data_dir: str, *splits: str) -> list[dict]:
    """Read valid images with normalized ``features``. If ``splits`` are given, keep only their labelled images."""
    return [
        row | {"features": np.array(row["pixels"]) / 255}
        for row in read_rows(data_dir, "digit_images", "image_id")
        if len(row["pixels"] or []) == 784
        and all(pixel in range(256) for pixel in row["pixels"])
        if not splits or row["split"] in splits and row["label"] in range(10)
    ]


def read_valid_dense_rows(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_rows(data_dir, "dense_rows", "row_id")
        if (len(row["features"] or []), len(row["targets"] or [])) == (2, 1)
        if all(
            value is not None and isfinite(value)
            for value in row["features"] + row["targets"]
        )
    ]


def column_values(rows: list[dict], col_name: str) -> list:
    return [row[col_name] for row in rows]
