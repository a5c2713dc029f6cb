"""Expressions over short fixed-length arrays, unrolled to stay within whole-stage codegen."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_to_columns(vector: Column | str, length: int) -> list[Column]:
    """Return one column per array element."""
    array = F.col(vector) if isinstance(vector, str) else vector
    return [array[i] for i in range(length)]


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns from left to right."""
    return reduce(operator.add, columns)


def dot(left: Column | str, right: Column | str, length: int) -> Column:
    """Return the dot product of two arrays."""
    return sum_columns(
        map(
            operator.mul,
            array_to_columns(left, length),
            array_to_columns(right, length),
        )
    )


def argmax(vector: Column) -> Column:
    """Return the zero-based index of the largest element, choosing the first on ties."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")
