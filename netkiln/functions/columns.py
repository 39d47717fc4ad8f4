"""Argument handling shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike | int) -> Column:
    """Convert a column name to a column reference and a number to a literal. Columns pass through unchanged."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def integer_divide(dividend: ColumnLike, divisor: int) -> Column:
    """Perform integer division that is exact for all longs, unlike division via doubles."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))
