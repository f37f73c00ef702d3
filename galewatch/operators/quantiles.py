"""Score cutoffs for a given contamination, i.e. the fraction of rows to flag."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.functions.numeric import INFINITY, any_of
from galewatch.operators.lookups import join_lookup
from galewatch.operators.ordering import OrderedRows
from galewatch.storage.workspace import stage

# An approximate quantile has a relative rank error of at most 1 / accuracy. Brackets allow ten times that.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 10 / _SKETCH_ACCURACY
# In smaller groups the margin is only a few rows wide, so all rows are ranked.
_MIN_ROWS_TO_BRACKET = 10_000


def compute_exact_cutoffs(
    scores: DataFrame, group_cols: Sequence[str], contaminations: Sequence[float]
) -> DataFrame:
    """Return ``n_scores`` and the ``cutoff`` (the ``1 - contamination`` quantile) per group and ``contamination``.

    The cutoff is interpolated linearly between the two neighbouring scores. A quantile sketch first
    brackets each quantile, and only the scores inside the brackets, about 0.2% for each, are shuffled
    and ranked. ``scores`` is read twice and its ``score`` column must be finite.
    """
    brackets = stage(_estimate_quantile_brackets(scores, group_cols, contaminations))
    score = F.col("score")
    bounds = [
        (F.col("lows")[index], F.col("highs")[index])
        for index in range(len(contaminations))
    ]
    # A score outside all brackets only shifts ranks, so clamp it to the upper bound of the bracket below it.
    clamped_score = F.greatest(
        F.lit(-INFINITY), *(F.when(high < score, high) for _, high in bounds)
    )
    value = F.when(
        any_of(score.between(low, high) for low, high in bounds), score
    ).otherwise(clamped_score)
    bracketed = join_lookup(
        scores, brackets, group_cols, ["score", F.spark_partition_id()]
    )
    value_counts = stage(
        bracketed.groupBy(*group_cols, "n_scores", value.alias("value")).count()
    )
    ranked = (
        OrderedRows.of(value_counts, group_cols, ["value"])
        .accumulate(sums={"n_below": F.col("count")})
        .rows
    )

    # Decimal arithmetic keeps integer positions exact; with doubles they could fall just below the integer.
    position = (1 - F.col("share")) * (F.col("n_scores") - 1)
    rates = F.array(
        *(F.lit(Decimal(str(rate))).cast("decimal(13, 12)") for rate in contaminations)
    )
    lower, upper = (
        F.max(F.when(F.col("n_below") <= rank, F.col("value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    cutoff = F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position % 1).cast("double")
    )
    return (
        ranked.withColumn("share", F.explode(rates))
        .groupBy(*group_cols, "share", "n_scores")
        .agg(cutoff.alias("cutoff"))
        .select(
            *group_cols,
            F.col("share").cast("double").alias("contamination"),
            "n_scores",
            "cutoff",
        )
    )


def compute_approximate_cutoffs(
    scores: DataFrame, group_cols: Sequence[str], contamination: float
) -> DataFrame:
    """Return ``n_scores`` and an approximate ``cutoff`` per group in one pass, with a rank error within 0.01%."""
    cutoff = F.percentile_approx("score", 1 - contamination, _SKETCH_ACCURACY)
    return scores.groupBy(*group_cols).agg(
        F.count("*").alias("n_scores"), cutoff.alias("cutoff")
    )


def _estimate_quantile_brackets(
    scores: DataFrame, group_cols: Sequence[str], contaminations: Sequence[float]
) -> DataFrame:
    if not all(0 <= rate <= 1 for rate in contaminations):
        raise ValueError("contamination must lie between 0 and 1")
    quantiles = [
        1 - rate + sign * _BRACKET_MARGIN for sign in (-1, 1) for rate in contaminations
    ]
    sketch = F.percentile_approx(
        "score",
        [min(max(quantile, 0.0), 1.0) for quantile in quantiles],
        _SKETCH_ACCURACY,
    )
    bounds = [
        F.when(
            F.lit(0 < quantile < 1) & (F.col("n_scores") >= _MIN_ROWS_TO_BRACKET),
            F.col("sketch")[index],
        )
        for index, quantile in enumerate(quantiles)
    ]
    lower_bounds = F.array(
        *(bound.otherwise(-INFINITY) for bound in bounds[: len(contaminations)])
    )
    upper_bounds = F.array(
        *(bound.otherwise(INFINITY) for bound in bounds[len(contaminations) :])
    )
    sketches = scores.groupBy(*group_cols).agg(
        F.count("*").alias("n_scores"), sketch.alias("sketch")
    )
    return sketches.select(
        *group_cols, "n_scores", lower_bounds.alias("lows"), upper_bounds.alias("highs")
    )
