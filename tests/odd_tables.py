"""Build small test datasets: the smallest sample plus hand-written edge-case rows, and empty tables.

All texts, files and numbers here are synthetic, and many are deliberately corrupted.
"""

import struct
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from netkiln.sources.tables import TABLES

_UNMODIFIED_TABLES = ("networks", "network_weights", "saved_vocab")
_INVALID_ARRAYS = [None, [], [None, 0.5], [nan, 0.5], [0.5, inf], [-inf, 0.5]]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\f",
    "123 !!! ½",
    "The THE, the-of",
    "the of and",
    "one",
    "no break vertical\x0btab é 😀😀 $+<= 𝐀 ａ",
    "line\nbreak\r\nbael, zua\fbael",
    "bael " * 32,
    "zua bael " * 700,
]


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 3, 1, 23, 50, tzinfo=UTC) + timedelta(minutes=minutes)


def make_idx_images_file(
    n: int, magic: int = 2051, side: int = 28, extra: int = 0
) -> bytes:
    return struct.pack(">4i", magic, n, side, 28) + bytes(
        i * 7 % 256 for i in range(784 * max(n, 0) + extra)
    )


def make_idx_labels_file(
    labels: list[int], magic: int = 2049, n: int | None = None
) -> bytes:
    return struct.pack(">2i", magic, len(labels) if n is None else n) + bytes(labels)


def _corpus_lines() -> list[tuple]:
    lines = [
        "",
        "\t",
        "no tab",
        "pos\t",
        "pos\t\t\t",
        "\tno label",
        "1\tdigits",
        "pos\t123 !!!",
        "pos\t\textra",
    ]
    lines += [
        "POS.\tbael\textra\t",
        '"neg" review\t"quoted \\ text',
        "other\t𝐀 ａ",
        "pos\t ",
        "\ufeffpos\tmarked",
    ]
    return [
        (-index, "Odd é.tsv", line)
        for index, line in enumerate(lines + ["neg\tzua zua"] * 250)
    ]


def _idx_files() -> list[tuple]:
    shards = [
        (make_idx_images_file(600), make_idx_labels_file([i % 10 for i in range(600)])),
        (make_idx_images_file(256), make_idx_labels_file([9] * 256)),
        (make_idx_images_file(0), make_idx_labels_file([])),
        (make_idx_images_file(1), None),
        (None, make_idx_labels_file([1])),
        (b"", make_idx_labels_file([1])),
        (make_idx_images_file(1), b"\x00\x00\x08"),
        (make_idx_images_file(1, magic=2049), make_idx_labels_file([1])),
        (make_idx_images_file(1, side=27), make_idx_labels_file([1])),
        (make_idx_images_file(1, extra=1), make_idx_labels_file([1])),
        (make_idx_images_file(-1), make_idx_labels_file([], n=-1)),
        (make_idx_images_file(1), make_idx_labels_file([1], n=2**31 - 1)),
        (make_idx_images_file(2), make_idx_labels_file([1])),
        (make_idx_images_file(2), make_idx_labels_file([1, 10])),
        (make_idx_images_file(2), make_idx_labels_file([200, 1])),
    ]
    return [
        (
            shard_id,
            kind,
            split,
            f"odd-{shard_id}-{kind}",
            timestamp_at(shard_id + delay),
            payload,
        )
        for shard_id, payloads in enumerate(shards, start=-3)
        for kind, split, delay, payload in zip(
            ("images", "labels"), ("test", "train"), (0, 3000), payloads
        )
        if payload is not None
    ]


def _digit_images() -> list[tuple]:
    valid_pixels = [i % 256 for i in range(784)]
    invalid_images = [
        None,
        [],
        valid_pixels[1:],
        [*valid_pixels, 0],
        [None, *valid_pixels[1:]],
        [None] * 784,
        [-1, *valid_pixels[1:]],
        [256, *valid_pixels[1:]],
    ]
    rows = [(pixels, 3, "train") for pixels in invalid_images] + [
        ([0] * 784, 0, "train"),
        ([255] * 784, 9, "test"),
    ]
    rows += [
        (valid_pixels, label, split)
        for label in (None, -1, 10, 4)
        for split in ("train", "test", "Train", None)
    ]
    rows_with_ids = [(-index, *row) for index, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[9:10] * 50


def _dense_rows() -> list[tuple]:
    rows = [
        (1, features, [1.0]) for features in [*_INVALID_ARRAYS, [1.0], [1.0, 0.0, 1.0]]
    ]
    rows += [
        (2, [1.0, 0.0], targets) for targets in (None, [], [None], [nan], [1.0, 0.0])
    ]
    rows += [(3, [0.0, 0.0], [0.0])] + [(4, [0.25 * i, 1.0], [0.1]) for i in range(3)]
    rows_with_ids = [(-index, *row) for index, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[-1:] * 150


def _eval_outputs() -> list[tuple]:
    rows = [(0, outputs) for outputs in _INVALID_ARRAYS] + [
        (label, [0.5, 0.5]) for label in (None, -1, 2, 0, 1)
    ]
    rows += [(0, [0.0, 1.0])] * 12
    scored_rows = [
        (-1, epoch, index, "test", *row, timestamp_at(0))
        for epoch in (0, 1, 3)
        for index, row in enumerate(rows)
    ]
    invalid_last_epoch = [(-1, 4, 0, "val", 0, None, timestamp_at(0))]
    run_with_perfect_last_epoch = [
        (-2, 0, 0, "val", 0, [0.1, 0.9], timestamp_at(0)),
        (-2, 1, 0, "train", 0, [0.9, 0.1], timestamp_at(0)),
    ]
    return (
        scored_rows
        + invalid_last_epoch
        + run_with_perfect_last_epoch
        + scored_rows[-1:] * 200
    )


def _step_losses() -> list[tuple]:
    rounds = [*range(4093, 4099), 9000, 2**31 - 1]
    long_run = [
        (-1, 0, round_no, step, 0, 0, 8, 1 / (1 + step), timestamp_at(step))
        for round_no in rounds
        for step in range(5)
    ]
    retried_run = [(-2, 0, 0, step, 0, 0, 8, 0.5, timestamp_at(0)) for step in range(5)]
    invalid_metrics = [(8, None), (8, nan), (8, -inf), (0, 0.1), (None, 0.1)]
    retried_run += [
        (-2, 1, 0, step, 0, 1, *metrics, timestamp_at(10))
        for step, metrics in enumerate(invalid_metrics)
    ]
    return (
        long_run
        + retried_run
        + retried_run[6:7] * 150
        + [(-3, 0, 0, 0, 0, 0, None, None, timestamp_at(5))]
    )


def _step_timings() -> list[tuple]:
    durations = [(0, 0), (None, 5), (5, None), (-1, 9), (3, 4), (4, 3)]
    tied_rows = [
        (-1, 0, 0, worker, 0, None, *timings)
        for worker, timings in enumerate(durations)
    ]
    retry_rows = [
        (-1, 1, 0, worker, 1, "a", *timings)
        for worker, timings in enumerate(durations[:4])
    ]
    first_attempt_rows = [
        (-1, round_no, 0, worker, 0, "b", 10, 20)
        for round_no in (1, 2)
        for worker in (1, 2)
    ]
    null_timing_rows = [(-1, 2, 0, worker, 3, "a", None, None) for worker in (1, 2)]
    return tied_rows + retry_rows + first_attempt_rows * 40 + null_timing_rows


def _worker_params() -> list[tuple]:
    worker_updates = [(5, vals) for vals in _INVALID_ARRAYS] + [
        (0, [9.0]),
        (None, [9.0]),
        (3, [0.1]),
        (7, [0.3, 0.7, 0.1]),
    ]
    rows = [
        (-1, 0, worker, n, timestamp_at(0), 0, "w", "value", [2], 0, vals)
        for worker, (n, vals) in enumerate(worker_updates)
    ]
    return rows + rows[-1:] * 80


def _weight_snapshots() -> list[tuple]:
    snapshots = [
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, 2.0, 3.0],
        *_INVALID_ARRAYS,
        [0.5, 0.25],
        [0.5],
    ]
    rows = [
        (-2, 3000 * index, timestamp_at(index), 0, "w", 0, vals)
        for index, vals in enumerate(snapshots)
    ]
    return rows + [(-2, 6000, timestamp_at(2), 0, "w", 1, [4.0])] + rows[2:3] * 50


def _build_edge_case_rows() -> dict[str, list[tuple]]:
    incoming_rows = [
        (-index, None, None if index % 2 else timestamp_at(0), timestamp_at(20), text)
        for index, text in enumerate(_EDGE_CASE_TEXTS)
    ]
    vectors = [
        None,
        [],
        [0.5] * 63,
        [None] + [0.5] * 63,
        [nan] * 64,
        [0.0] * 64,
        [0.0] * 64,
    ]
    return {
        "corpus_lines": _corpus_lines(),
        "incoming_texts": incoming_rows + incoming_rows[4:5] * 60,
        "documents": [
            (-5 * index, text, None if index % 2 else "en")
            for index, text in enumerate(_EDGE_CASE_TEXTS, 1)
        ],
        "digit_images": _digit_images(),
        "idx_files": _idx_files(),
        "dense_rows": _dense_rows(),
        "embeddings": [
            (-index, vector, None) for index, vector in enumerate(vectors, 1)
        ],
        "lineitem": [
            (1, None, 1.0, 0.0, 0.0),
            (5, 1.0, nan, 0.0, 0.0),
            (6, 1.0, 1.0, 0.0, inf),
        ],
        "eval_outputs": _eval_outputs(),
        "step_losses": _step_losses(),
        "step_timings": _step_timings(),
        "worker_params": _worker_params(),
        "weight_snapshots": _weight_snapshots(),
    }


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    edge_case_rows = _build_edge_case_rows()
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name == "lineitem":
            table = table.select(
                ["l_orderkey", "l_quantity", "l_extendedprice", "l_discount", "l_tax"]
            )
        edge_case_table = pa.Table.from_pylist(
            [
                dict(zip(table.column_names, row))
                for row in edge_case_rows.get(name, [])
            ],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in _UNMODIFIED_TABLES else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
