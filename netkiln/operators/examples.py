"""Validate image rows and dense numeric rows, and convert them to examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkiln.functions.arrays import all_finite, is_finite_vector, one_hot
from netkiln.functions.images import (
    NUM_DIGIT_CLASSES,
    DIGIT_IMAGE_SHAPE,
    image_validation_error,
    is_valid_label,
    is_valid_image,
    reshape_pixels,
    pack_pixels,
    scale_pixels,
)


def is_labeled_image(*splits: str) -> Column:
    """Check that a row has valid ``pixels`` and a digit ``label``, and is in one of ``splits`` if any are given."""
    is_valid = is_valid_label("label") & is_valid_image("pixels")
    return F.col("split").isin(*splits) & is_valid if splits else is_valid


def invalid_images(
    images: DataFrame, shape: tuple[int, ...] = DIGIT_IMAGE_SHAPE
) -> DataFrame:
    """Return the rows whose ``pixels`` are not a valid image of the given shape, with the rejection ``reason``."""
    return images.withColumn("reason", image_validation_error("pixels", shape)).filter(
        F.col("reason").isNotNull()
    )


def image_examples(
    images: DataFrame,
    shape: tuple[int, ...] = DIGIT_IMAGE_SHAPE,
    num_classes: int = NUM_DIGIT_CLASSES,
) -> DataFrame:
    """Return valid images with scaled, reshaped ``features`` and a one-hot ``target`` (null for an invalid label)."""
    scaled = images.filter(is_valid_image("pixels", shape)).withColumn(
        "features", scale_pixels("pixels")
    )
    reshaped = reshape_pixels(F.col("features").cast("array<float>"), shape)
    return scaled.withColumns(
        {"features": reshaped, "target": one_hot("label", num_classes)}
    )


def image_training_examples(images: DataFrame) -> DataFrame:
    """Convert valid, labeled images to deduplicated training rows of ``id``, ``features`` and ``label``.

    Pixels are packed into bytes before deduplication, which cuts the shuffle to a quarter of its size.
    """
    packed = images.select(
        F.col("image_id").alias("id"), pack_pixels("pixels").alias("features"), "label"
    )
    return packed.distinct()


def is_valid_dense_row(feature_width: int, target_width: int) -> Column:
    """Check that ``features`` and ``targets`` have the expected widths and only finite values."""
    return is_finite_vector("features", feature_width) & is_finite_vector(
        "targets", target_width
    )


def dense_status(feature_width: int, target_width: int) -> Column:
    """Return a row's validation status: ``ok``, ``missing``, ``wrong_width`` or ``not_finite``."""
    return (
        F.when(F.col("features").isNull() | F.col("targets").isNull(), "missing")
        .when(
            (F.size("features") != feature_width) | (F.size("targets") != target_width),
            "wrong_width",
        )
        .when(all_finite("features") & all_finite("targets"), "ok")
        .otherwise("not_finite")
    )


def validate_dense_rows(
    df: DataFrame, feature_width: int, target_width: int
) -> DataFrame:
    """Add each row's validation ``status``, and set the features and targets of invalid rows to null."""
    validated = df.withColumn("status", dense_status(feature_width, target_width))
    return validated.withColumns(
        {
            name: F.when(F.col("status") == "ok", F.col(name))
            for name in ("features", "targets")
        }
    )
