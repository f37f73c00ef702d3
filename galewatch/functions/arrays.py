"""Array helpers compatible with whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so downstream filters reuse its result instead of inlining it."""
    return F.explode(F.array(value))


def with_sorted_rank(
    df: DataFrame, name: str, value: Column, sorted_array: Column, max_size: int
) -> DataFrame:
    """Add column ``name`` with the number of elements in the ascending ``sorted_array`` that are <= ``value``.

    Uses a binary search with one projection per step. Supports arrays of up to ``max_size`` elements.
    """
    rank = F.col(name)
    df = df.withColumn(name, F.lit(0))
    for bit in reversed(range(max_size.bit_length())):
        candidate = rank + 2**bit
        df = df.withColumn(
            name,
            F.when(
                F.try_element_at(sorted_array, candidate) <= value, candidate
            ).otherwise(rank),
        )
    return df


def mean_of_elements(name: str, size: int) -> Column:
    """Return the mean of a fixed-size array column."""
    return F.expr(
        f"({' + '.join(f'`{name}`[{index}]' for index in range(size))}) / {size}"
    )
