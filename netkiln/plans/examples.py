"""Queries that decode, validate, store, index and batch examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.functions.images import scale_pixels, unpack_pixels
from netkiln.jobs.images import export_images
from netkiln.nn.presets import SHUFFLE_SEED
from netkiln.operators import batching, examples
from netkiln.operators.encoding import encode_examples
from netkiln.operators.numbering import join_by_position, with_group_index
from netkiln.plans import inputs
from netkiln.runtime import materialize, scratch_folder, union_all
from netkiln.sources.commits import quarantine, write_table
from netkiln.sources.examples import read_examples, write_examples
from netkiln.sources.idx import audit_shards
from netkiln.sources.idx_folders import read_idx_images
from netkiln.sources.tables import load_table, scan_table


def idx_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the raw IDX files and read them back as one row per labeled image, quarantining invalid shards."""
    images = read_idx_images(
        spark,
        inputs.export_idx_files(spark, sf_dir),
        scratch_folder(spark, "quarantine"),
    )
    return images.select(
        "shard_id",
        "image_no",
        "split",
        "label",
        unpack_pixels("pixels").alias("pixels"),
    )


def idx_shard_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation status of each pair of raw image and label files."""
    return audit_shards(scan_table(spark, sf_dir, "idx_files"))


def image_export_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the IDX images as shuffled train and test sets in batches of 32, and list the exported rows."""
    exported = export_images(
        spark,
        inputs.export_idx_files(spark, sf_dir),
        scratch_folder(spark, "image-sets"),
    )
    feature_sum = F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x)
    return exported.select(
        "shard_id",
        "image_no",
        "split",
        "label",
        feature_sum.alias("feature_sum"),
        "batch_no",
    )


def image_store_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the labeled images by split, read each split back, and compute a checksum per split and label."""
    images = inputs.labeled_images(spark, sf_dir, *batching.SPLITS)
    path = scratch_folder(spark, "image-sets")
    features = scale_pixels("pixels").alias("features")
    write_examples(
        images.select(F.col("image_id").alias("id"), features, "label", "split"), path
    )
    loaded = union_all(read_examples(spark, path, split) for split in batching.SPLITS)
    values = loaded.select(
        "split", "label", "id", F.posexplode("features").alias("position", "value")
    )
    return values.groupBy("split", "label").agg(
        F.count_if(F.col("position") == 0).alias("images"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.sum((F.col("position") + 1) * F.col("value")).alias("checksum"),
    )


def image_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate, scale and reshape flat pixel arrays into network input with one-hot targets."""
    quarantine(
        examples.invalid_images(scan_table(spark, sf_dir, "digit_images")),
        scratch_folder(spark, "quarantine"),
    )
    return examples.image_examples(load_table(spark, sf_dir, "digit_images")).select(
        "image_id", "features", "target"
    )


def dense_example_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate dense rows against the declared widths, write the valid ones, and return each row's status."""
    validated = examples.validate_dense_rows(
        load_table(spark, sf_dir, "dense_rows"), *inputs.DENSE_WIDTHS
    )
    write_table(
        validated.filter(F.col("status") == "ok").drop("status"),
        scratch_folder(spark, "dense-examples"),
    )
    return validated.select("row_id", "status", "features", "targets")


def line_numbering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign consecutive indices to corpus lines, both globally and within each file."""
    lines = scan_table(spark, sf_dir, "corpus_lines").select("line_id", "file_name")
    return with_group_index(lines, ["file_name"], ["line_id"], "line_no")


def positional_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join documents to labels by row position, since the tables share no join key."""
    documents = scan_table(spark, sf_dir, "documents").select("doc_id")
    labels = scan_table(spark, sf_dir, "embeddings").select("vec_id", "label")
    return join_by_position(documents, labels, ["doc_id"], ["vec_id"])


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep existing train/test assignments, and deterministically assign 20% of the remaining images to test."""
    images = (
        scan_table(spark, sf_dir, "digit_images").select("image_id", "split").distinct()
    )
    return batching.train_test_split(images, "image_id", 0.2, SHUFFLE_SEED).select(
        "image_id", "given_split", "split"
    )


def epoch_shuffle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each image's position in a seeded shuffle for each of two epochs."""
    images = scan_table(spark, sf_dir, "digit_images").select("image_id").distinct()
    return batching.shuffle_examples(images, "image_id", SHUFFLE_SEED, epochs=2).select(
        "epoch", "image_id", "place"
    )


def minibatch_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign valid dense rows, in order, to minibatches of 32 distributed round-robin across eight workers."""
    valid_rows = scan_table(spark, sf_dir, "dense_rows").filter(
        examples.is_valid_dense_row(*inputs.DENSE_WIDTHS)
    )
    return batching.assign_minibatches(
        valid_rows.select("row_id").distinct(), ["row_id"], batch_size=32, workers=8
    )


def padded_minibatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and batch the examples with a known label, padding each minibatch to its longest sequence."""
    vocabularies = (
        inputs.saved_vocabulary(spark, sf_dir, kind) for kind in ("word", "label")
    )
    encoded = materialize(
        encode_examples(inputs.corpus_examples(spark, sf_dir), *vocabularies)
    )
    return batching.padded_minibatches(encoded, batch_size=32)
