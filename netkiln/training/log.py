"""Persistent log of a training run's iterations, evaluations and checkpoints."""

from __future__ import annotations

import json
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.nn.model import Model
from netkiln.nn.network import Network
from netkiln.runtime import (
    arrow_table,
    run_concurrently,
    run_in_background,
    create_empty_df,
    create_small_df,
    union_all,
)
from netkiln.sources import files
from netkiln.sources.commits import live_commits, new_commit, next_commits
from netkiln.sources.models import read_model, write_body_in_task, write_model
from netkiln.training.averaging import RoundSummary
from netkiln.training.blocks import write_block
from netkiln.training.monitor import (
    AVERAGES,
    ITERATION_SCHEMA,
    ITERATIONS,
    STATISTICS_SCHEMA,
    parse_reports,
    compute_weight_statistics,
)

EVALUATION_SCHEMA = "epoch int, label int, prediction int, examples long"

_ROUND_STATISTICS_SCHEMA = f"epoch int, round_no int, {STATISTICS_SCHEMA}"
_LOGGED_ITERATION_SCHEMA = (
    f"run_id long, attempt int, epoch int, round_no int, {ITERATION_SCHEMA}"
)

# Without checkpointing, the log is flushed after each epoch or segment, and after this many non-barrier rounds.
_LOG_INTERVAL = 16

# A run keeps this many of the most recent checkpoints it has written and deletes its older ones.
MAX_RETAINED_CHECKPOINTS = 3


@dataclass(frozen=True)
class TrainingLog:
    """Tables that are appended to during training and that a dashboard can read at any time.

    If ``checkpoint_every`` is set, the model is saved at that interval of rounds and after each epoch, and a new run
    at the same location resumes from the latest checkpoint. A checkpoint is committed atomically with the
    iterations that produced it, so a restart neither loses nor duplicates any. ``watch_average`` records statistics of
    the averaged network after every round. Iterations from the first ``watched_workers`` workers of each round
    include the same statistics for the worker's model replica and its activations.
    """

    spark: SparkSession
    location: str
    checkpoint_every: int | None = None
    watch_average: bool = False
    watched_workers: float = 0
    run_id: int = 0

    def start(self) -> None:
        """Start a new run, superseding anything earlier runs logged at this location."""
        with new_commit(self.spark, self.location) as folder:
            files.write_json(self.spark, f"{folder}/run.json", {"run_id": self.run_id})

    def record(self, tables: dict[str, DataFrame], model: Model, progress: dict) -> str:
        """Write the results of one or more rounds in a single commit tagged with its contents, and return its folder."""
        contents = [*tables, "checkpoint"] if self.checkpoint_every else tables
        with new_commit(self.spark, self.location, ".".join(contents)) as folder:
            writes = [
                partial(df.write.parquet, f"{folder}/{name}")
                for name, df in tables.items()
            ]
            if self.checkpoint_every:
                files.write_json(
                    self.spark, f"{folder}/checkpoint/progress.json", progress
                )
                writes.append(
                    partial(write_model, self.spark, model, f"{folder}/checkpoint")
                )
            run_concurrently(self.spark, *writes)
        return folder

    def _folders(self, name: str) -> list[str]:
        commits = live_commits(self.spark, self.location)
        return [
            f"{commit.folder}/{name}"
            for commit in commits
            if name in commit.tag.split(".")
        ]

    def _read(self, table_name: str, schema: str) -> DataFrame:
        folders = self._folders(table_name)
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def iterations(self) -> DataFrame:
        """Return one row per minibatch, with its loss and timing."""
        return self._read("iterations", _LOGGED_ITERATION_SCHEMA)

    def layer_statistics(self) -> DataFrame:
        """Return one row per monitored minibatch, layer, measure and tensor."""
        return self.iterations().select("*", F.inline("stats")).drop("stats")

    def average_statistics(self) -> DataFrame:
        """Return one row per round, layer, measure and tensor of the averaged network."""
        return self._read("averages", _ROUND_STATISTICS_SCHEMA)

    def evaluations(self) -> DataFrame:
        """Return the confusion matrix for each evaluated epoch."""
        return self._read("evaluation", EVALUATION_SCHEMA)

    def last_checkpoint(self) -> tuple[Model, dict] | None:
        """Load the latest committed checkpoint's model and progress, or ``None`` if absent or checkpointing is off."""
        folders = self._folders("checkpoint") if self.checkpoint_every else []
        if not folders:
            return None
        return read_model(self.spark, folders[-1]), files.read_json(
            self.spark, f"{folders[-1]}/progress.json"
        )


class SegmentLog:
    """Executor-side log for one segment. Tasks commit its checkpoints directly, except for the final round's."""

    def __init__(self, log: TrainingLog, rounds: range, progress: dict):
        self.watch_average = log.watch_average
        self.watched_workers = log.watched_workers
        self._run = {"run_id": log.run_id, "attempt": 0}
        schemas = {ITERATIONS: _LOGGED_ITERATION_SCHEMA} | (
            {AVERAGES: _ROUND_STATISTICS_SCHEMA} if log.watch_average else {}
        )
        self._schemas = {
            name: arrow_table([], schema).schema for name, schema in schemas.items()
        }
        self._commits: dict[int, tuple[str, str]] = {}
        self._written: list[str] = []
        if log.checkpoint_every and (
            checkpoint_rounds := rounds[
                log.checkpoint_every - 1 : -1 : log.checkpoint_every
            ]
        ):
            tag = ".".join([*schemas, "checkpoint"])
            self._commits = dict(
                zip(
                    checkpoint_rounds,
                    next_commits(log.spark, log.location, tag, len(checkpoint_rounds)),
                )
            )
            self._uri = files.make_folder(log.spark, log.location)
            self._progress = progress

    def commits_after(self, round_no: int) -> bool:
        return round_no in self._commits

    def commits_later(self, round_no: int) -> bool:
        return round_no < next(reversed(self._commits), -1)

    def remaining_folders(self) -> list[str]:
        """Return the commit folders that retain their checkpoint when the segment ends, relative to the log location."""
        return [folder for folder, _ in self._commits.values()][
            -MAX_RETAINED_CHECKPOINTS:
        ]

    def _make_folder(self, round_no: int, name: str) -> str:
        uri = f"{self._uri}/{self._commits[round_no][0]}/{name}"
        filesystem, path = files.task_filesystem(uri)
        filesystem.create_dir(path)
        return uri

    def write_block(
        self, round_no: int, block: int, token_ids: np.ndarray, rows: np.ndarray
    ) -> None:
        """Write a task's embedding rows to the given round's checkpoint."""
        write_block(
            self._make_folder(round_no, "checkpoint/embedding"), block, token_ids, rows
        )

    def commit(
        self,
        rounds: list[RoundSummary],
        reports: list[dict],
        average_stats: list[dict],
        body: Network,
        embedding_rows: int,
    ) -> None:
        """Commit the checkpoint for the segment's ``rounds`` so far. Call from one task, after all blocks are written."""
        folder, marker = self._commits[rounds[-1].round_no]
        checkpoint_uri = self._make_folder(rounds[-1].round_no, "checkpoint")
        write_body_in_task(checkpoint_uri, body, embedding_rows)
        with files.create_in_task(checkpoint_uri, "progress.json") as sink:
            sink.write(
                json.dumps(
                    self._progress | {"rounds": self._progress["rounds"] + rounds}
                ).encode()
            )
        iterations = [
            report
            | self._run
            | {"logged_at": datetime.fromisoformat(report["logged_at"])}
            for report in reports
        ]
        for (name, schema), rows in zip(
            self._schemas.items(), (iterations, average_stats)
        ):
            with files.create_in_task(
                self._uri, f"{folder}/{name}/rows.parquet"
            ) as sink:
                pq.write_table(pa.Table.from_pylist(rows, schema), sink)
        with files.create_in_task(self._uri, marker):
            self._written.append(checkpoint_uri)
        if len(self._written) > MAX_RETAINED_CHECKPOINTS:
            filesystem, path = files.task_filesystem(self._written.pop(0))
            filesystem.delete_dir(path)


class LogWriter:
    """Buffers round results and writes them to the log in order, in the background while training continues."""

    def __init__(self, log: TrainingLog):
        self._log = log
        self.watched_workers = log.watched_workers
        self._iterations: list[DataFrame] = []
        self._averages: list[dict] = []
        self._stretch: dict[str, DataFrame] = {}
        self._checkpoints: list[str] = []
        self._writing: Future | None = None

    def __enter__(self) -> LogWriter:
        return self

    def __exit__(self, *_) -> None:
        self.wait()

    @property
    def is_due(self) -> bool:
        return bool(self._stretch) or len(self._iterations) >= (
            self._log.checkpoint_every or _LOG_INTERVAL
        )

    def add(
        self,
        epoch: int,
        round_no: int,
        iterations_df: DataFrame,
        model_before: Model,
        model_after: Model,
    ) -> None:
        """Buffer one round's results, given the model before and after the round."""
        key_exprs = (
            f"{self._log.run_id}L AS run_id",
            "0 AS attempt",
            f"{epoch} AS epoch",
            f"{round_no} AS round_no",
        )
        self._iterations.append(iterations_df.selectExpr(*key_exprs, "*"))
        if self._log.watch_average:
            statistics = compute_weight_statistics(
                model_after.network, model_before.network.weights
            )
            self._averages += (
                entry | {"epoch": epoch, "round_no": round_no} for entry in statistics
            )

    def begin_stretch(self, rounds: range, progress: dict) -> SegmentLog:
        """Create the ``SegmentLog`` for the tasks that train the given rounds."""
        if self._log.checkpoint_every:
            self.wait()
        return SegmentLog(self._log, rounds, progress)

    def add_stretch(self, segment_log: SegmentLog, reports_df: DataFrame) -> None:
        """Buffer the rounds that a segment's tasks did not commit. They must be written before the next segment."""
        run_columns = {
            "run_id": F.lit(self._log.run_id).cast("long"),
            "attempt": F.lit(0),
        }
        self._stretch = {
            ITERATIONS: parse_reports(
                reports_df, ITERATIONS, _LOGGED_ITERATION_SCHEMA
            ).withColumns(run_columns)
        }
        if self._log.watch_average:
            self._stretch[AVERAGES] = parse_reports(
                reports_df, AVERAGES, _ROUND_STATISTICS_SCHEMA
            )
        self._checkpoints += (
            f"{self._log.location}/{folder}/checkpoint"
            for folder in segment_log.remaining_folders()
        )

    def _record(
        self, tables: dict[str, DataFrame], model: Model, progress: dict
    ) -> None:
        folder = self._log.record(tables, model, progress)
        if self._log.checkpoint_every:
            self._checkpoints.append(f"{folder}/checkpoint")
        while len(self._checkpoints) > MAX_RETAINED_CHECKPOINTS:
            filesystem, path = files.resolve(self._log.spark, self._checkpoints.pop(0))
            filesystem.delete(path, True)

    def write(self, evaluation: DataFrame | None, model: Model, progress: dict) -> None:
        """Flush the buffered rounds to the log asynchronously."""
        tables = self._stretch or {
            "iterations": union_all(self._iterations).hint("rebalance")
        }
        if evaluation is not None:
            tables["evaluation"] = evaluation
        if self._averages:
            tables["averages"] = create_small_df(
                self._log.spark, self._averages, _ROUND_STATISTICS_SCHEMA
            ).coalesce(1)
        self.wait()
        self._writing = run_in_background(
            self._log.spark, partial(self._record, tables, model, progress)
        )
        self._iterations, self._averages, self._stretch = [], [], {}

    def wait(self) -> None:
        """Block until the pending write completes, and re-raise its exception if it failed."""
        pending_write, self._writing = self._writing, None
        if pending_write:
            pending_write.result()
