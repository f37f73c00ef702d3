"""Rolling aggregates for large sliding windows that avoid Spark's recomputation of the full frame for every row."""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def rolling_count(condition: Column, n_preceding: int, window: WindowSpec) -> Column:
    """Count matches in the current and ``n_preceding`` previous rows, as a difference of two running counts."""
    match_count = F.count_if(condition)
    running_count = match_count.over(window.rowsBetween(Window.unboundedPreceding, 0))
    return running_count - match_count.over(
        window.rowsBetween(Window.unboundedPreceding, -n_preceding - 1)
    )


def rolling_mean(name: str, n_preceding: int, window: WindowSpec) -> Column:
    """Compute the equivalent of ``avg`` over the current and ``n_preceding`` previous rows.

    Combines block sums shared by overlapping frames, costing about 2 * sqrt(frame size) operations
    per row. A difference of running sums would be cheaper, but a single very large value would then
    cause precision loss in all subsequent rows.
    """
    stride = math.isqrt(n_preceding + 1)
    n_covered = n_preceding // stride * stride
    block_sum = F.sum(name).over(window.rowsBetween(1 - stride, 0))
    zero = F.lit(0.0)
    partial_sums = [
        F.lag(block_sum, offset).over(window) for offset in range(0, n_covered, stride)
    ]
    partial_sums.append(F.sum(name).over(window.rowsBetween(-n_preceding, -n_covered)))
    total = sum((F.coalesce(partial_sum, zero) for partial_sum in partial_sums), zero)
    return F.try_divide(total, rolling_count(F.isnotnull(name), n_preceding, window))
