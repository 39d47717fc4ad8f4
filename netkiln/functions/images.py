"""Validation, scaling and reshaping for images stored as flat pixel arrays or raw bytes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from netkiln.functions.columns import ColumnLike, as_column

# Defaults for greyscale handwritten digits. The shape is (channels, height, width).
DIGIT_IMAGE_SHAPE = (1, 28, 28)
NUM_DIGIT_CLASSES = 10
MAX_PIXEL = 255


def image_validation_error(
    pixels: ColumnLike,
    shape: tuple[int, ...] = DIGIT_IMAGE_SHAPE,
    max_value: int = MAX_PIXEL,
) -> Column:
    """Return the reason a flat pixel array is not a valid image of the given shape, or null if it is valid."""
    return (
        F.when(as_column(pixels).isNull(), "missing")
        .when(F.size(pixels) != math.prod(shape), "wrong_size")
        .when(
            (F.array_min(pixels) < 0) | (F.array_max(pixels) > max_value),
            "out_of_range",
        )
        .when(F.array_contains(pixels, -1).isNull(), "null_pixel")
    )


def is_valid_image(
    pixels: ColumnLike, shape: tuple[int, ...] = DIGIT_IMAGE_SHAPE
) -> Column:
    return image_validation_error(pixels, shape).isNull()


def is_valid_label(label: ColumnLike, num_classes: int = NUM_DIGIT_CLASSES) -> Column:
    """Return whether a label is non-null and in the range [0, num_classes - 1]."""
    return as_column(label).isNotNull() & as_column(label).between(0, num_classes - 1)


def scale_pixels(pixels: ColumnLike) -> Column:
    """Scale pixel values from [0, 255] to doubles in [0, 1]."""
    return F.transform(
        as_column(pixels).cast("array<double>"), lambda pixel: pixel / float(MAX_PIXEL)
    )


def pixel_sum(scaled: ColumnLike) -> Column:
    """Compute the sum of an image's original [0, 255] pixel values from its scaled values."""
    return F.round(
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x) * MAX_PIXEL
    ).cast("long")


def reshape_pixels(
    values: ColumnLike, shape: tuple[int, ...] = DIGIT_IMAGE_SHAPE
) -> Column:
    """Reshape a flat, row-major array into nested arrays of shape (channels, height, width)."""
    channels, height, width = shape
    rows = [F.slice(values, row * width + 1, width) for row in range(channels * height)]
    return F.array(
        *(
            F.array(*rows[start : start + height])
            for start in range(0, len(rows), height)
        )
    )


def unpack_pixels(packed: ColumnLike, scaled: bool = False) -> Column:
    """Decode a non-null binary column into arrays of unsigned byte values, optionally scaled to [0, 1]."""

    def unpack(images: pa.Array) -> pa.Array:
        images = images.cast(pa.binary())
        _, offsets, data = images.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(images) + 1, 4 * images.offset)
        pixels = np.frombuffer(data, np.uint8)
        return pa.ListArray.from_arrays(
            offsets, pixels / MAX_PIXEL if scaled else pixels.astype(np.int32)
        )

    return F.arrow_udf(unpack, "array<double>" if scaled else "array<int>")(packed)


def pack_pixels(pixels: ColumnLike) -> Column:
    """Encode valid pixel arrays as binary, which is a quarter of the size and much cheaper to shuffle and store."""

    def pack(images: pa.Array) -> pa.Array:
        offsets = images.offsets.to_numpy()
        data = images.flatten().to_numpy().astype(np.uint8)
        buffers = [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(images), buffers)

    return F.arrow_udf(pack, "binary")(pixels)
