"""Numeric expressions that handle dirty data safely, with or without ANSI mode."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def is_missing(value: Column | str) -> Column:
    """Return true if the value is null or NaN."""
    return F.isnull(value) | F.isnan(value)


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null for null. NaN yields false, as Spark orders it above infinity."""
    return F.abs(value) < INFINITY


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(value, F.lit(None))


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def flag_above(score: Column, threshold: Column | float) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0. A null score yields null."""
    return (score > threshold).cast("int")


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute the F1 score from confusion matrix counts, returning 0 where it is undefined."""
    return F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0))
