"""Jobs that train, apply and evaluate the recurrent text classifier."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netkiln.functions.text import Analyzer, normalize_text, tokenize
from netkiln.jobs.reports import EpochReports, summarize_model
from netkiln.jobs.settings import reports_for, require_epochs
from netkiln.nn.presets import SHUFFLE_SEED
from netkiln.operators.corpus import (
    labeled_examples,
    max_sequence_length,
    rejected_lines,
)
from netkiln.operators.evaluation import accuracy, confusion_matrix
from netkiln.operators.losses import epoch_losses
from netkiln.operators.scoring import TextClassifier, predict_text
from netkiln.operators.vocabulary import build_vocabularies, vocabulary_size
from netkiln.runtime import materialize, union_all
from netkiln.sources.commits import (
    KeyedTable,
    last_commit,
    quarantine,
    read_table,
    write_table,
)
from netkiln.sources.corpus import identified_lines, read_corpus_lines
from netkiln.sources.examples import require_columns
from netkiln.sources.models import (
    classifier_locations,
    load_text_classifier,
    save_text_classifier,
)
from netkiln.sources.tables import spread_distinct, spread_if_small
from netkiln.sources.vocabularies import from_stored, to_stored
from netkiln.training.log import TrainingLog
from netkiln.training.recipes import (
    add_ngram_embeddings,
    fit_text_classifier,
    build_text_classifier,
    init_text_classifier,
)
from netkiln.training.shares import (
    DEFAULT_AVERAGING_FREQUENCY,
    DEFAULT_WORKERS,
    Schedule,
)


def parse_text_examples(
    lines_df: DataFrame, analyzer: Analyzer | None = None
) -> DataFrame:
    """Parse valid lines into examples with ``id``, ``label`` and ``tokens`` columns."""
    return labeled_examples(lines_df, analyzer).select(
        F.col("line_id").alias("id"), "label", "tokens"
    )


def _read_line_table(
    spark: SparkSession, lines_at: str, quarantine_at: str
) -> DataFrame:
    lines_df = read_table(spark, lines_at)
    require_columns(lines_df, {"line_id": "bigint", "line": "string"}, lines_at)
    quarantine(rejected_lines(lines_df), quarantine_at)
    return spread_if_small(lines_df, lines_at, "line_id")


def _train_and_report(
    examples: DataFrame,
    classifier: TextClassifier,
    schedule: Schedule,
    reports_at: str,
    **fit_options,
) -> tuple[TextClassifier, DataFrame]:
    spark = examples.sparkSession
    reports = EpochReports(spark, f"{reports_at}/epochs")
    log = TrainingLog(spark, f"{reports_at}/log")
    trained, _ = fit_text_classifier(
        examples,
        classifier,
        schedule,
        evaluate=True,
        log=log,
        after_epoch=reports.add_evaluated,
        **fit_options,
    )
    return trained, reports.table()


def train_text_classifier(
    spark: SparkSession,
    batch_size: int,
    epochs: int,
    corpus_at: str,
    model_at: str,
    words_at: str,
    labels_at: str,
    *,
    reports_at: str | None = None,
    workers: int = DEFAULT_WORKERS,
    frequency: int = DEFAULT_AVERAGING_FREQUENCY,
    plateau_decay: float | None = None,
    cleaner: Callable[[Column], Column] = normalize_text,
    tokenizer: Callable[[Column], Column] = tokenize,
    stop_words: Sequence[str] = (),
    longest_ngram: int = 1,
    min_count: int = 1,
    use_unk: bool = True,
    **network,
) -> DataFrame:
    """Train a classifier on a directory of labelled lines, overwriting any saved model and vocabularies.

    Returns corpus statistics and the training accuracy per epoch. Rejected lines, per-iteration losses and epoch
    reports are written to ``reports_at``; the epoch reports are also printed. All text preprocessing settings are
    saved with the model. ``network`` overrides settings of the ``text_lstm`` preset.
    """
    require_epochs(epochs)
    schedule = Schedule(
        batch_size, frequency, workers, seed=SHUFFLE_SEED, by_length=True
    )
    analyzer = Analyzer(cleaner, tokenizer, stop_words, longest_ngram)
    reports_at = reports_at or reports_for(model_at)
    lines_df = read_corpus_lines(spark, corpus_at)
    quarantine(rejected_lines(lines_df), f"{reports_at}/quarantine")
    examples = materialize(
        parse_text_examples(identified_lines(lines_df, corpus_at), analyzer)
    )
    untrained = replace(
        build_text_classifier(examples, min_count, **network),
        analyzer=analyzer,
        use_unk=use_unk,
    )
    classifier, reports_df = _train_and_report(
        examples,
        untrained,
        schedule,
        reports_at,
        epochs=epochs,
        plateau_decay=plateau_decay,
    )
    save_text_classifier(classifier, model_at, words_at, labels_at, overwrite=True)
    return reports_df.select(
        "epoch",
        "examples",
        F.lit(vocabulary_size(classifier.words)).cast("long").alias("words"),
        F.lit(classifier.model.spec.n_outputs).cast("long").alias("classes"),
        F.lit(max_sequence_length(examples)).alias("max_length"),
        "correct",
        "accuracy",
    )


def continue_text_training(
    spark: SparkSession,
    model_at: str,
    words_at: str,
    labels_at: str,
    lines_at: str,
    output_at: str,
    workers: int = DEFAULT_WORKERS,
    batch_size: int = 32,
    frequency: int = DEFAULT_AVERAGING_FREQUENCY,
    epochs: int = 1,
    network: str | None = None,
    **custom: Callable[[Column], Column],
) -> DataFrame:
    """Continue training a saved classifier on a table of ``line_id`` and ``line``.

    Lines are processed in id order, with minibatches assigned to workers round-robin. Lines with an unknown label
    are skipped. Writes the classifier, rejected lines, training log and epoch reports to ``output_at``. The epoch
    reports are also printed and returned.
    """
    require_epochs(epochs)
    schedule = Schedule(batch_size, frequency, workers, interleaved=True)
    pretrained = load_text_classifier(
        spark, model_at, words_at, labels_at, network, **custom
    )
    examples = parse_text_examples(
        _read_line_table(spark, lines_at, f"{output_at}/quarantine"),
        pretrained.analyzer,
    )
    classifier, reports_df = _train_and_report(
        examples, pretrained, schedule, output_at, epochs=epochs
    )
    save_text_classifier(classifier, *classifier_locations(output_at), overwrite=True)
    return reports_df


def enlarge_embedding(
    spark: SparkSession,
    model_at: str,
    words_at: str,
    labels_at: str,
    lines_at: str,
    output_at: str,
    longest_ngram: int = 2,
    network: str | None = None,
    **custom: Callable[[Column], Column],
) -> DataFrame:
    """Extend a saved classifier's embedding to cover every word and n-gram in a table of ``line_id`` and ``line``.

    Writes the extended classifier, rejected lines and the reloaded model's per-layer parameter counts to
    ``output_at``. Returns the parameter counts.
    """
    pretrained = load_text_classifier(
        spark, model_at, words_at, labels_at, network, **custom
    )
    examples = labeled_examples(
        _read_line_table(spark, lines_at, f"{output_at}/quarantine")
    )
    output_paths = classifier_locations(output_at)
    save_text_classifier(
        add_ngram_embeddings(pretrained, examples, longest_ngram),
        *output_paths,
        overwrite=True,
    )
    pretrained.release()
    model = load_text_classifier(spark, *output_paths, **custom).model
    return write_table(
        summarize_model(spark, model, network or "classifier"),
        f"{output_at}/summary",
        overwrite=True,
    )


def train_restartably(
    examples: DataFrame,
    folder: str,
    schedule: Schedule,
    epochs: int,
    checkpoint_every: int = 1,
    stop_after: tuple[int, int] | None = None,
    **network,
) -> DataFrame:
    """Train a text classifier, resuming from the latest checkpoint in ``folder`` if there is one.

    The vocabularies are written before the first round and read back on every call. The final classifier is saved
    to the same folder. Returns the example count, loss and training accuracy for each completed epoch.
    """
    spark = examples.sparkSession
    vocabularies_at = f"{folder}/vocabularies"
    if not last_commit(spark, vocabularies_at):
        write_table(
            union_all(map(to_stored, build_vocabularies(examples))),
            vocabularies_at,
            overwrite=True,
        )
    vocab_df = read_table(spark, vocabularies_at)
    untrained = init_text_classifier(
        from_stored(vocab_df, "word"), from_stored(vocab_df, "label"), **network
    )
    log = TrainingLog(spark, f"{folder}/log", checkpoint_every)
    classifier, fit_result = fit_text_classifier(
        examples,
        untrained,
        schedule,
        evaluate=True,
        epochs=epochs,
        log=log,
        stop_after=stop_after,
    )
    if fit_result.finished:
        save_text_classifier(classifier, *classifier_locations(folder), overwrite=True)
    accuracy_df = accuracy(fit_result.evaluations, ["epoch"]).select(
        "epoch", "accuracy"
    )
    return epoch_losses(log.iterations()).drop("run_id").join(accuracy_df, "epoch")


def score_texts(
    spark: SparkSession,
    model_at: str,
    words_at: str,
    labels_at: str,
    texts_at: str,
    predictions_at: str,
    network: str | None = None,
    with_term_ids: bool = False,
    **custom: Callable[[Column], Column],
) -> DataFrame:
    """Classify a table of ``text_id`` and ``body``, upsert the predictions by id and return the predictions table.

    Text is preprocessed with the settings saved with the model; only a custom ``cleaner`` or ``tokenizer`` must be
    passed again. ``with_term_ids`` also stores the term ids fed to the network.
    """
    classifier = load_text_classifier(
        spark, model_at, words_at, labels_at, network, **custom
    )
    texts_df = read_table(spark, texts_at)
    ids_col = "term_ids" if with_term_ids else None
    require_columns(texts_df, {"text_id": "bigint", "body": "string"}, texts_at)
    deduped_df = spread_distinct(
        texts_df.select("text_id", "body"), texts_at, "text_id"
    )
    tokenized_df = deduped_df.select(
        "text_id", classifier.analyzer("body").alias("tokens")
    )
    scored_df = predict_text(
        classifier, tokenized_df.withColumn("n_tokens", F.size("tokens")), ids=ids_col
    )
    predictions = KeyedTable(spark, predictions_at, ["text_id"])
    predictions.upsert(
        scored_df.select(
            "text_id", "n_tokens", "prediction", "confidence", *filter(None, [ids_col])
        )
    )
    classifier.release()
    return predictions.read()


def evaluate_text_classifier(
    classifier: TextClassifier, lines_df: DataFrame, report_at: str
) -> DataFrame:
    """Write and return the confusion matrix with per-label proportions, including labels unknown to the model."""
    confusion_df = confusion_matrix(
        predict_text(classifier, labeled_examples(lines_df).select("label", "tokens"))
    )
    known_labels_df = classifier.labels.select(
        "label", F.lit(True).alias("known_label")
    )
    share = F.col("examples") / F.sum("examples").over(Window.partitionBy("label"))
    report_df = (
        confusion_df.withColumn("share", share)
        .join(known_labels_df, "label", "left")
        .fillna({"known_label": False})
    )
    return write_table(report_df, report_at, overwrite=True)
