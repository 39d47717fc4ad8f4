"""Validation, padding and masking for numeric arrays. Avoids higher-order functions so that codegen still applies."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from netkiln.functions.columns import ColumnLike, as_column


def is_finite(value: ColumnLike) -> Column:
    """Return true unless the value is null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def all_finite(values: ColumnLike) -> Column:
    """Return whether a floating-point array is non-empty and contains only finite values."""
    # array_contains returns null, not false, when the value is absent and the array contains a null.
    no_null_or_nan = F.array_contains(values, math.nan).eqNullSafe(False)
    return (
        no_null_or_nan & is_finite(F.array_min(values)) & is_finite(F.array_max(values))
    )


def is_finite_vector(values: ColumnLike, size: int) -> Column:
    """Return whether an array has exactly ``size`` elements, all finite."""
    return all_finite(values) & (F.size(values) == size)


def argmax(values: ColumnLike) -> Column:
    """Return the zero-based index of the maximum value. Ties resolve to the lowest index."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def _repeat(value: int, count: Column) -> Column:
    return F.array_repeat(F.lit(value), count)


def one_hot(index: ColumnLike, size: ColumnLike | int) -> Column:
    """Return a one-hot integer array of length ``size`` with a 1 at ``index``, or null if it is out of range."""
    index, size = as_column(index), as_column(size)
    vector = F.concat(
        _repeat(0, index), F.array(F.lit(1)), _repeat(0, size - index - 1)
    )
    return F.when((index >= 0) & (index < size), vector)


def pad_sequences(ids: ColumnLike, max_length: ColumnLike | int) -> Column:
    """Right-pad ids with zeros to ``max_length``. Longer sequences are truncated on the right."""
    max_length = as_column(max_length)
    return F.concat(F.slice(ids, 1, max_length), _repeat(0, max_length - F.size(ids)))


def feature_mask(length: ColumnLike, max_length: int) -> Column:
    """Return a mask with 1 for the first ``length`` tokens and 0 for the padding."""
    length = as_column(length)
    return F.concat(_repeat(1, length), _repeat(0, max_length - length))


def label_mask(length: ColumnLike, max_length: int) -> Column:
    """Return a mask with 1 only at the last non-padding token, where a sequence classifier emits its output."""
    return one_hot(as_column(length) - 1, max_length)


def one_hot_labels(
    label_id: ColumnLike,
    num_classes: int,
    length: ColumnLike | int = 1,
    max_length: int = 1,
) -> Column:
    """Return a row-major (class, time step) matrix with a single 1 at the label and the last non-padding token.

    With the default ``length`` and ``max_length``, this is a standard one-hot target.
    """
    return one_hot(
        as_column(label_id) * max_length + as_column(length) - 1,
        num_classes * max_length,
    )
