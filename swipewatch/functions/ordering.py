"""Column expressions for comparing rows and searching sorted arrays."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return struct fields that sort by the given columns in order, with nulls last."""
    return [
        field
        for name in columns
        for field in (F.isnull(name).alias(f"{name}_is_null"), F.col(name))
    ]


def count_up_to(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements less than or equal to ``value`` using binary search.

    The array must be sorted ascending, and ``size`` is its length. Returns 0 for a null value.
    """
    strides = [1 << bit for bit in reversed(range(max(size.bit_length(), 1)))]

    def binary_search(target: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            can_advance = F.try_element_at(sorted_array, count + stride) <= target
            return F.when(can_advance, count + stride).otherwise(count)

        return F.aggregate(F.lit(strides), F.lit(0), advance)

    # Bind the value to a lambda argument so it is evaluated once rather than once per stride.
    return F.transform(F.array(value), binary_search)[0]


def values_where(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Given (condition, value) pairs, return an array of the values whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(condition, value) for condition, value in cases])
    )
