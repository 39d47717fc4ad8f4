"""Many-to-one joins that neither broadcast blindly nor send a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from netkiln.functions.columns import ColumnLike
from netkiln.runtime import materialize, task_slots

BROADCAST_BYTES = 64 << 20

_SALTS_PER_SLOT = 4


def _size_in_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(_size_in_bytes(value[field.name], field.dataType) for field in kind)
    if isinstance(kind, (StringType, BinaryType)):
        return 8 + F.zeroifnull(F.octet_length(value)).cast("long")
    if isinstance(kind, ArrayType):
        return 8 + 8 * F.zeroifnull(F.array_size(value)).cast("long")
    return F.lit(8)


def measure_size_bytes(df: DataFrame) -> int:
    """The size of a table of scalars, strings, structs and numeric arrays, by reading it rather than by estimate."""
    return df.agg(
        F.zeroifnull(F.sum(_size_in_bytes(F.struct("*"), df.schema)))
    ).first()[0]


def salted_join(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnLike,
    how: str = "inner",
) -> DataFrame:
    """Join on the keys plus a salt drawn from ``spread_by``, which splits a hot key over all tasks.

    A row of ``one`` is copied only to the salts that its key really has, so rare keys are not multiplied.
    """
    salted = many.withColumn(
        "_salt",
        F.pmod(F.xxhash64(spread_by), _SALTS_PER_SLOT * task_slots(many.sparkSession)),
    )
    copies = salted.select(*keys, "_salt").distinct().join(one, list(keys))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")


class LookupTable:
    """A table with a row per key, computed and measured once for any number of joins."""

    def __init__(self, one: DataFrame, keys: Sequence[str]):
        self._one = materialize(one)
        self._keys = list(keys)
        self._is_small = measure_size_bytes(self._one) <= BROADCAST_BYTES

    def join(
        self, many: DataFrame, spread_by: ColumnLike, how: str = "inner"
    ) -> DataFrame:
        """Add the table's columns to ``many``: by broadcast if it measured small, else salted."""
        if self._is_small:
            return many.join(F.broadcast(self._one), self._keys, how)
        return salted_join(many, self._one, self._keys, spread_by, how)


def lookup_join(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnLike,
    how: str = "inner",
) -> DataFrame:
    """Add the columns of ``one``, which has a row per key, through a ``LookupTable``."""
    return LookupTable(one, keys).join(many, spread_by, how)
