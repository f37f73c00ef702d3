"""Ranking metrics: how well scores rank positives above negatives, regardless of time.

Inputs are *points*: rows with a finite ``score`` and a ``label`` of 0 or 1. ``group_cols`` lists the
non-null columns that identify each evaluated detector or model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.functions.arrays import with_sorted_rank
from galewatch.operators.lookups import join_lookup
from galewatch.operators.ordering import OrderedRows
from galewatch.storage.workspace import stage

# Added to the curve's F1 denominator so that F1 is 0 when precision and recall are both 0.
F1_EPSILON = 1e-8

_BIN_EDGES = 1023


def compute_score_curve(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per distinct score, as ``threshold``, with the metrics for flagging ``score >= threshold``.

    The metrics are ``tp``, ``fp``, ``precision``, ``recall``, ``false_positive_rate`` and ``f1``.
    ``positives`` and ``negatives`` count the points at the threshold; ``n_positives`` and
    ``n_negatives`` are the group totals.
    """
    counts = points.groupBy(*group_cols, as_threshold(F.col("score"))).agg(
        *_class_counts()
    )
    return _build_curve(stage(counts), group_cols)


def compute_binned_curve(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return about 2,000 exact rows of ``compute_score_curve`` per group, without sorting the points.

    Bin edges are approximate quantiles of the positives' scores, and each edge gets its own bin, so
    no other bin holds more than about 0.1% of the positives, regardless of scale or ties. Treating
    a bin as a tie then changes ROC AUC by under 0.001, the best F1 by under 0.003 and the average
    precision by under 0.007. ``points`` is read twice.
    """
    score = F.col("score")
    n_edges_below = F.col("_bin")
    quantiles = F.expr(
        f"array({', '.join(f'{index / (_BIN_EDGES - 1)}D' for index in range(_BIN_EDGES))})"
    )
    edges = stage(
        points.where("label = 1")
        .groupBy(*group_cols)
        .agg(F.percentile_approx(score, quantiles).alias("_edges"))
    )
    salt_cols = ["score", F.spark_partition_id()]
    edges_size = edges.count() * (_BIN_EDGES // 10)
    with_edges = join_lookup(points, edges, group_cols, salt_cols, "left", edges_size)
    binned = with_sorted_rank(with_edges, "_bin", score, F.col("_edges"), _BIN_EDGES)
    is_on_edge = (F.get("_edges", n_edges_below - 1) == score).alias("_on_edge")
    counts = binned.groupBy(*group_cols, "_bin", is_on_edge).agg(
        as_threshold(F.min(score)), *_class_counts()
    )
    return _build_curve(stage(counts.drop("_bin", "_on_edge")), group_cols)


def compute_ranking_metrics(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate a score curve into one row of ranking metrics per group.

    ``pr_auc`` is the average precision, computed as a stepwise sum. ``roc_auc`` counts ties as half and
    is null if only one class is present. ``best_threshold`` is the lowest threshold that reaches ``best_f1``;
    ``fp_above`` counts the negatives strictly above it and ``fp_from`` those at or above it.
    """
    best = F.max(
        F.struct(
            "f1",
            (-F.col("threshold")).alias("preference"),
            "threshold",
            "fp",
            "negatives",
        )
    )
    n_positives = F.sum("positives")
    n_negatives = F.sum("negatives")
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("tp") - F.col("positives") / 2)
    )
    return curve.groupBy(*group_cols).agg(
        (n_positives + n_negatives).alias("n_points"),
        n_positives.alias("n_positives"),
        _divide_or_zero(
            F.sum(F.col("precision") * F.col("positives")), n_positives
        ).alias("pr_auc"),
        F.try_divide(concordant_pairs, n_positives.cast("double") * n_negatives).alias(
            "roc_auc"
        ),
        best["f1"].alias("best_f1"),
        best["threshold"].alias("best_threshold"),
        (best["fp"] - best["negatives"]).alias("fp_above"),
        best["fp"].alias("fp_from"),
    )


def sum_above_thresholds(
    counts: DataFrame, group_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add each count column's cumulative sum over higher thresholds and its group total.

    ``counts`` must be staged, with one row per ``threshold``. Column ``x`` yields ``x_above`` and ``n_x``.
    """
    descending = OrderedRows.of(
        counts.withColumn("_descent", -F.col("threshold")), group_cols, ["_descent"]
    )
    cumulative = descending.accumulate(
        sums={f"{name}_above": F.col(name) for name in count_cols},
        totals={f"n_{name}": F.col(name) for name in count_cols},
    )
    return cumulative.rows.drop("_descent")


def as_threshold(score: Column) -> Column:
    """Alias a score as ``threshold``. Adding zero normalises -0.0 to 0.0."""
    return (score + 0.0).alias("threshold")


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    ]


def _build_curve(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    tp = F.col("positives_above") + F.col("positives")
    fp = F.col("negatives_above") + F.col("negatives")
    precision = tp / (tp + fp)
    recall = _divide_or_zero(tp, F.col("n_positives"))
    metrics = {
        "tp": tp,
        "fp": fp,
        "precision": precision,
        "recall": recall,
        "false_positive_rate": F.try_divide(fp, "n_negatives"),
        "f1": 2 * precision * recall / (precision + recall + F1_EPSILON),
    }
    cumulative = sum_above_thresholds(counts, group_cols, ["positives", "negatives"])
    return cumulative.withColumns(metrics).drop("positives_above", "negatives_above")


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
