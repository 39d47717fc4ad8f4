"""All-to-all exchange of partial averaging results between barrier tasks, through a shared folder."""

from __future__ import annotations

import itertools
import pickle
import time
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext

from netkiln.sources import files

# Polling interval bounds in seconds. A task waiting for a file backs off by a tenth of the elapsed wait time.
_SHORTEST_PAUSE, _LONGEST_PAUSE = 0.0002, 0.05

# Writes smaller than this are buffered.
_WRITE_CHUNK_BYTES = 1 << 15


def pack(payload: object) -> list[bytes | memoryview]:
    """Serialize a payload into chunks to write in order: a size header, zero-copy array buffers and the pickle data."""
    buffers: list[pickle.PickleBuffer] = []
    pickled = pickle.dumps(payload, 5, buffer_callback=buffers.append)
    views = [buffer.raw() for buffer in buffers]
    return [np.array([len(views), *map(len, views)], "<i8").tobytes(), *views, pickled]


def unpack(data: bytes) -> object:
    """Deserialize a payload produced by ``pack``. Its arrays are read-only views of ``data``."""
    n_buffers = int.from_bytes(data[:8], "little")
    view = memoryview(data)
    offsets = list(
        itertools.accumulate(
            np.frombuffer(data, "<i8", n_buffers, 8).tolist(),
            initial=8 * (n_buffers + 1),
        )
    )
    return pickle.loads(
        view[offsets[-1] :],
        buffers=[view[start:stop] for start, stop in itertools.pairwise(offsets)],
    )


class Exchange:
    """One task's endpoint of the exchange. Each stage attempt uses its own paths, so retries never read stale files."""

    def __init__(self, folder_uri: str):
        context = BarrierTaskContext.get()
        attempt_ids = context.allGather(str(context.taskAttemptId()))
        self.task = context.partitionId()
        self.tasks = len(attempt_ids)
        self._filesystem, root = files.task_filesystem(folder_uri)
        self._folder = f"{root}/{min(attempt_ids)}"
        self._turn = 0
        self._filesystem.create_dir(f"{self._folder}/{self.task}")

    def _path(self, sender: int, sequence_no: int) -> str:
        return f"{self._folder}/{sender}/{sequence_no}"

    def _open(self, sender: int) -> pa.NativeFile:
        start_time = time.monotonic()
        while True:
            try:
                return self._filesystem.open_input_file(self._path(sender, self._turn))
            except FileNotFoundError:
                # If the sender fails, Spark kills this task too.
                time.sleep(
                    min(
                        max((time.monotonic() - start_time) / 10, _SHORTEST_PAUSE),
                        _LONGEST_PAUSE,
                    )
                )

    def _send(self, payloads: Sequence) -> None:
        serialized = [
            [] if receiver == self.task else pack(payload)
            for receiver, payload in enumerate(payloads)
        ]
        offsets = np.cumsum(
            [8 * (self.tasks + 1), *(sum(map(len, chunks)) for chunks in serialized)],
            dtype="<i8",
        )
        path = self._path(self.task, self._turn)
        with self._filesystem.open_output_stream(
            f"{path}.unfinished", None, _WRITE_CHUNK_BYTES
        ) as sink:
            for chunk in itertools.chain([offsets.tobytes()], *serialized):
                sink.write(chunk)
        self._filesystem.move(f"{path}.unfinished", path)

    def _receive(self, sender: int) -> object:
        with self._open(sender) as source:
            start, stop = np.frombuffer(
                source.read_at(16, 8 * self.task), "<i8"
            ).tolist()
            return unpack(source.read_at(stop - start, start))

    def swap[T](self, payloads: Sequence[T]) -> list[T]:
        """Send one payload to each task and return the payload received from each task."""
        self._send(payloads)
        received = [
            payloads[sender] if sender == self.task else self._receive(sender)
            for sender in range(self.tasks)
        ]
        if self._turn:
            # Safe to delete: every task has sent in this exchange, so all have finished reading the previous one.
            self._filesystem.delete_file(self._path(self.task, self._turn - 1))
        self._turn += 1
        return received
