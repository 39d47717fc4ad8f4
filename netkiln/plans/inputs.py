"""Cleaned input views shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.functions.text import Analyzer
from netkiln.jobs.text import parse_text_examples
from netkiln.operators.examples import (
    image_training_examples,
    is_labeled_image,
    is_valid_dense_row,
)
from netkiln.operators.scoring import TextClassifier
from netkiln.runtime import scratch_folder
from netkiln.sources.corpus import write_corpus_lines
from netkiln.sources.idx_folders import write_idx_files
from netkiln.sources.models import load_text_classifier
from netkiln.sources.tables import load_table, scan_table, spread_if_small, table_path
from netkiln.sources.vocabularies import from_stored

REVIEW_NETWORK = "review_lstm"

# Rows of dense_rows have two features and one target.
DENSE_WIDTHS = (2, 1)


def is_held_out(id_col: str) -> Column:
    """Return a predicate that holds out every fifth ID from training, for later prediction."""
    return F.col(id_col) % 5 == 0


def corpus_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_text_examples(load_table(spark, sf_dir, "corpus_lines"))


def tokenized_documents(
    spark: SparkSession, sf_dir: str, analyzer: Analyzer = Analyzer()
) -> DataFrame:
    return load_table(spark, sf_dir, "documents").select(
        "doc_id", "lang", analyzer("text").alias("tokens")
    )


def tokenized_incoming(
    spark: SparkSession, sf_dir: str, analyzer: Analyzer = Analyzer()
) -> DataFrame:
    return load_table(spark, sf_dir, "incoming_texts").select(
        "text_id", analyzer("body").alias("tokens")
    )


def saved_vocabulary(spark: SparkSession, sf_dir: str, kind: str) -> DataFrame:
    return from_stored(scan_table(spark, sf_dir, "saved_vocab"), kind)


def review_locations(sf_dir: str) -> tuple[str, str, str]:
    """Return the paths of the review classifier's model catalog and its two vocabularies."""
    return sf_dir, table_path(sf_dir, "saved_vocab"), table_path(sf_dir, "saved_vocab")


def review_classifier(spark: SparkSession, sf_dir: str) -> TextClassifier:
    return load_text_classifier(spark, *review_locations(sf_dir), REVIEW_NETWORK)


def labeled_images(spark: SparkSession, sf_dir: str, *splits: str) -> DataFrame:
    return load_table(spark, sf_dir, "digit_images", where=is_labeled_image(*splits))


def labeled_images_with_duplicates(
    spark: SparkSession, sf_dir: str, *splits: str
) -> DataFrame:
    """Return labeled images including duplicates, since it is cheaper to deduplicate the predictions."""
    images = scan_table(spark, sf_dir, "digit_images").filter(is_labeled_image(*splits))
    return spread_if_small(images, table_path(sf_dir, "digit_images"), "image_id")


def training_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    return image_training_examples(
        scan_table(spark, sf_dir, "digit_images").filter(is_labeled_image("train"))
    )


def dense_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid dense rows as ``id``, ``set_id``, ``features`` and ``label``."""
    valid_rows = load_table(
        spark, sf_dir, "dense_rows", where=is_valid_dense_row(*DENSE_WIDTHS)
    )
    return valid_rows.withColumnsRenamed({"row_id": "id", "targets": "label"})


def export_corpus_files(spark: SparkSession, sf_dir: str) -> str:
    """Export the corpus lines, unchanged, to a new directory of text files."""
    output_dir = scratch_folder(spark, "corpus")
    write_corpus_lines(load_table(spark, sf_dir, "corpus_lines"), output_dir)
    return output_dir


def export_idx_files(spark: SparkSession, sf_dir: str) -> str:
    """Export the raw image and label files, unchanged, to a new directory."""
    output_dir = scratch_folder(spark, "idx")
    write_idx_files(load_table(spark, sf_dir, "idx_files"), output_dir)
    return output_dir
