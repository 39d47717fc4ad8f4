"""Command-line interface: ``python -m netkiln <job> <arguments>``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from netkiln.jobs import images, regression, streams, text
from netkiln.runtime import build_session

_MAX_DISPLAY_ROWS = 200


def _positive_int(value: str) -> int:
    if not value.isdecimal() or int(value) < 1:
        raise argparse.ArgumentTypeError(f"{value!r} is not a positive whole number")
    return int(value)


# Arguments are passed to jobs by keyword, so each key must match the job's parameter name.
_ARGUMENTS = {
    "batch_size": {"type": _positive_int, "help": "examples per minibatch"},
    "epochs": {"type": _positive_int, "help": "passes over the training set"},
    "steps": {"type": _positive_int, "help": "full-batch steps"},
    "learning_rate": {"type": float, "help": "overrides the network's learning rate"},
    "gradient_limit": {
        "type": float,
        "help": "clip every element of the gradient to this size",
    },
    "plateau_decay": {
        "type": float,
        "help": "factor for the rate after an epoch whose loss did not fall",
    },
    "min_improvement": {
        "type": float,
        "help": "the share by which an epoch must lower the test loss to go on",
    },
    "workers": {
        "type": _positive_int,
        "help": "copies that train side by side; set it to the cores you want to use",
    },
    "frequency": {
        "type": _positive_int,
        "help": "minibatches that a worker trains on between two averagings",
    },
    "min_count": {
        "type": _positive_int,
        "help": "terms seen less often are left out of the vocabulary",
    },
    "stop_words": {"nargs": "+", "help": "words to drop from every text"},
    "longest_ngram": {
        "type": _positive_int,
        "help": "also use runs of up to this many words as terms",
    },
    "use_unk": {
        "action": argparse.BooleanOptionalAction,
        "help": "mark unlisted terms as unknown, or drop them",
    },
    "with_term_ids": {
        "action": "store_true",
        "help": "also store the network's input for each text",
    },
    "embedding": {"type": _positive_int, "help": "width of the embedding"},
    "hidden": {"type": _positive_int, "help": "width of the LSTM"},
    "inputs": {"type": _positive_int, "help": "number of features"},
    "hidden_widths": {
        "type": _positive_int,
        "nargs": "+",
        "help": "widths of the hidden layers",
    },
    "outputs": {"type": _positive_int, "help": "number of targets"},
    "seed": {"type": int, "help": "seed of the shuffle"},
    "network": {
        "help": "read the model location as a catalog and take this network from it"
    },
    "overwrite": {
        "action": "store_true",
        "help": "replace what the output location holds",
    },
    "follow": {
        "action": "store_true",
        "help": "keep running, instead of stopping once caught up",
    },
    "stream": {"choices": sorted(streams.STREAMS), "help": "the streaming job"},
    "corpus_at": {"help": "folder of label<TAB>text files"},
    "files_at": {
        "help": "folder of IDX image and label files, plain or gzip-compressed"
    },
    "landing_at": {"help": "folder in which Parquet files arrive"},
    "lines_at": {
        "help": "Parquet table with line_id and line, which is label<TAB>text"
    },
    "texts_at": {"help": "Parquet table with text_id and body"},
    "images_at": {"help": "Parquet table of images"},
    "rows_at": {"help": "Parquet table with row_id, features and targets"},
    "sets_at": {"help": "location of the train and test sets"},
    "model_at": {"help": "location of the model"},
    "start_at": {"help": "location of a model to start from"},
    "words_at": {"help": "location of the word vocabulary"},
    "labels_at": {"help": "location of the label vocabulary"},
    "predictions_at": {"help": "location of the predictions table"},
    "output_at": {"help": "folder for everything that the job writes"},
    "reports_at": {
        "help": "folder for rejected input and the training log; by default beside the model"
    },
}

# Command name -> (job function, positional arguments, optional arguments).
_COMMANDS: dict[str, tuple[Callable[..., DataFrame], str, str]] = {
    "train-text": (
        text.train_text_classifier,
        "batch_size epochs corpus_at model_at words_at labels_at",
        "reports_at workers frequency stop_words longest_ngram min_count use_unk "
        "embedding hidden learning_rate plateau_decay gradient_limit",
    ),
    "continue-text": (
        text.continue_text_training,
        "model_at words_at labels_at lines_at output_at",
        "workers batch_size frequency epochs network",
    ),
    "enlarge-embedding": (
        text.enlarge_embedding,
        "model_at words_at labels_at lines_at output_at",
        "longest_ngram network",
    ),
    "score-texts": (
        text.score_texts,
        "model_at words_at labels_at texts_at predictions_at",
        "network with_term_ids",
    ),
    "export-images": (
        images.export_images,
        "files_at sets_at",
        "batch_size seed overwrite",
    ),
    "import-images": (
        images.import_images,
        "files_at sets_at",
        "batch_size seed overwrite",
    ),
    "train-images": (
        images.train_image_classifier,
        "images_at epochs model_at batch_size",
        "reports_at workers frequency plateau_decay learning_rate",
    ),
    "train-images-with-test": (
        images.train_with_test_set,
        "files_at output_at",
        "epochs batch_size workers frequency",
    ),
    "train-images-until-stalled": (
        images.train_until_stalled,
        "start_at images_at output_at",
        "epochs min_improvement batch_size workers frequency network",
    ),
    "score-images": (
        images.score_images,
        "model_at images_at predictions_at",
        "network",
    ),
    "fit-regressor": (
        regression.fit_regressor,
        "rows_at output_at",
        "steps learning_rate start_at network inputs hidden_widths outputs",
    ),
    "stream": (
        streams.run_stream,
        "stream landing_at output_at",
        "follow model_at words_at labels_at network",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="netkiln", description="Train, apply and monitor neural networks on Spark."
    )
    parser.add_argument(
        "--rows",
        type=_positive_int,
        default=_MAX_DISPLAY_ROWS,
        help="how many rows of the result to show",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, required, options) in _COMMANDS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for argument in required.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        for option in options.split():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **_ARGUMENTS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job and show the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    num_rows = args.pop("rows")
    job, _, _ = _COMMANDS[command]
    spark = SparkSession.getActiveSession() or build_session(f"netkiln {command}")
    result_df = job(spark, **args)
    result_df.orderBy(result_df.columns[:2]).show(num_rows)
