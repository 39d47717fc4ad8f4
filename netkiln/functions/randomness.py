"""Deterministic pseudo-random values hashed from a row's id, so they are stable across task retries and reruns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netkiln.functions.columns import ColumnLike, as_column


def shuffle_key(row_id: ColumnLike, seed: int, epoch: ColumnLike | int = 0) -> Column:
    """Return a sort key that orders rows pseudo-randomly, with a different order for each seed and epoch."""
    return F.xxhash64(F.lit(f"shuffle:{seed}"), as_column(epoch), row_id)


def uniform_draw(row_id: ColumnLike, seed: int) -> Column:
    """Return a uniform value in [0, 1) that is independent of ``shuffle_key``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"draw:{seed}"), row_id), 11) / float(
        1 << 53
    )
