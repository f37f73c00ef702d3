"""Point-adjusted evaluation: a fault spans many readings and counts as detected if any of them is flagged.

Inputs are *points*: rows with a finite ``score``, a ``label`` of 0 or 1, and a ``step`` that numbers
the points of each series consecutively. ``group_cols`` names the non-null columns that identify the
evaluated detector or model, and ``series`` those that identify a series within a group. Points
are read more than once, so they should come from a stored or staged table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.columns import TURBINE_PARTITION_COLUMNS
from galewatch.functions.arrays import evaluate_once
from galewatch.functions.numeric import INFINITY, f1_from_counts
from galewatch.operators.lookups import join_lookup
from galewatch.operators.ranking import (
    as_threshold,
    compute_ranking_metrics,
    compute_score_curve,
    sum_above_thresholds,
)
from galewatch.operators.steps import (
    RunMeasure,
    find_runs,
    explode_run_steps,
    with_holdout_start,
)
from galewatch.storage.workspace import stage

COUNT_COLUMNS = ("n_points", "n_positives", "n_segments")
METRIC_COLUMNS = (
    "pr_auc",
    "roc_auc",
    "best_f1",
    "best_threshold",
    "point_adjusted_f1",
    "avg_detection_latency_steps",
)
REPORT_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in METRIC_COLUMNS),
    ]
)

_MODE_COLUMNS = ("inclusive", "close_trailing")


@dataclass(frozen=True)
class EvaluationMode:
    """Options for handling evaluation edge cases.

    ``inclusive`` flags points whose score equals the threshold. ``close_trailing`` counts a run of
    positives at the end of a series as a segment; otherwise a segment must be followed by a negative.
    """

    inclusive: bool = False
    close_trailing: bool = False

    def flagged(self) -> Column:
        score = F.col("score")
        threshold = F.col("best_threshold")
        return score >= threshold if self.inclusive else score > threshold


def evaluate(
    points: DataFrame,
    group_cols: Sequence[str] = (),
    series: Sequence[str] = TURBINE_PARTITION_COLUMNS,
    mode: EvaluationMode = EvaluationMode(),
) -> DataFrame:
    """Return one row per non-empty group, with the ``COUNT_COLUMNS`` and ``METRIC_COLUMNS``.

    Points are flagged at the threshold with the best F1. For ``point_adjusted_f1``, one flagged point
    flags its entire segment. Latency is the mean number of steps before the first flag across
    detected segments, or infinity if none is detected.
    """
    if not group_cols:
        single_group = points.select(
            evaluate_once(F.lit(0)).alias("_all"), *series, "step", "score", "label"
        )
        return evaluate(single_group, ["_all"], series, mode).drop("_all")
    report = _with_adjusted_metrics(
        _stage_ranking_metrics(points, group_cols), points, group_cols, series, [mode]
    )
    return report.select(*group_cols, *COUNT_COLUMNS, *METRIC_COLUMNS)


def compare_modes(
    points: DataFrame,
    group_cols: Sequence[str],
    series: Sequence[str] = TURBINE_PARTITION_COLUMNS,
) -> DataFrame:
    """Compute each group's point-adjusted counts, F1 and latency under all four modes in one pass."""
    modes = [
        EvaluationMode(inclusive, close_trailing)
        for inclusive in (False, True)
        for close_trailing in (False, True)
    ]
    return _with_adjusted_metrics(
        _stage_ranking_metrics(points, group_cols), points, group_cols, series, modes
    ).select(
        *group_cols,
        *_MODE_COLUMNS,
        "n_segments",
        "tp",
        "fp",
        "fn",
        "point_adjusted_f1",
        "avg_detection_latency_steps",
    )


def count_segment_hits(
    points: DataFrame,
    group_cols: Sequence[str],
    time: str,
    series: Sequence[str] = TURBINE_PARTITION_COLUMNS,
    mode: EvaluationMode = EvaluationMode(),
) -> DataFrame:
    """Return one row per segment, with its number of flagged points and the time of the first detection."""
    time_measures = {
        "started_at": (F.min, F.col(time)),
        "detected_at": (F.min, F.when(mode.flagged(), F.col(time))),
    }
    runs = _find_positive_runs(
        points,
        _stage_ranking_metrics(points, group_cols),
        group_cols,
        series,
        [mode],
        time_measures,
    )
    return runs.where("is_segment").select(
        *group_cols,
        *series,
        "start_step",
        "end_step",
        "started_at",
        "n_flagged",
        "latency_steps",
        "detected_at",
    )


def apply_point_adjustment(
    points: DataFrame,
    group_cols: Sequence[str],
    series: Sequence[str] = TURBINE_PARTITION_COLUMNS,
    mode: EvaluationMode = EvaluationMode(),
) -> DataFrame:
    """Add ``flag`` at the best threshold, and ``adjusted_flag``, which also flags all points of detected segments."""
    ranking_metrics = _stage_ranking_metrics(points, group_cols)
    keys = [*group_cols, *series]
    detected = _find_positive_runs(
        points, ranking_metrics, group_cols, series, [mode]
    ).where("is_segment AND n_flagged > 0")
    detected_steps = explode_run_steps(detected, keys).withColumn(
        "adjusted_flag", F.lit(1)
    )
    flagged = _with_threshold(points, ranking_metrics, group_cols).withColumn(
        "flag", mode.flagged().cast("int")
    )
    adjusted = flagged.join(detected_steps, [*keys, "step"], "left")
    return adjusted.select(
        *points.columns,
        "flag",
        F.coalesce("adjusted_flag", "flag").alias("adjusted_flag"),
    )


def find_best_adjusted_threshold(
    points: DataFrame,
    group_cols: Sequence[str],
    series: Sequence[str] = TURBINE_PARTITION_COLUMNS,
) -> DataFrame:
    """Find the lowest ``threshold`` among each group's scores that maximizes the point-adjusted F1.

    A segment is flagged exactly when its maximum score is, so it is treated as one point with that score,
    weighted by its length. Cumulative sums over the scores then give the confusion counts at every threshold.
    """
    keys = [*group_cols, *series]
    count_cols = ["positives", "negatives", "segments"]
    runs = stage(
        find_runs(points, keys, F.col("label") == 1, {"peak": (F.max, F.col("score"))})
    )
    segments = runs.where("closed").selectExpr(
        *group_cols,
        "peak AS score",
        "end_step - start_step AS positives",
        "0 AS negatives",
        "1 AS segments",
    )
    trailing_runs = runs.where("NOT closed").select(
        *keys, F.col("start_step").alias("trailing_from")
    )
    single_points = join_lookup(
        points, trailing_runs, keys, ["step"], "left"
    ).selectExpr(
        *group_cols,
        "score",
        "if(step >= trailing_from, 1, 0) AS positives",
        "1 - label AS negatives",
        "0 AS segments",
    )
    by_threshold = single_points.unionByName(segments).groupBy(
        *group_cols, as_threshold(F.col("score"))
    )
    threshold_counts = stage(
        by_threshold.agg(*(F.sum(name).alias(name) for name in count_cols))
    )

    tp = F.col("positives_above")
    fp = F.col("negatives_above")
    fn = F.col("n_positives") - tp
    f1 = f1_from_counts(tp, fp, fn).alias("point_adjusted_f1")
    metrics = F.struct(
        "threshold",
        f1,
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        F.col("segments_above").alias("n_detected"),
    )
    best = F.max_by(metrics, F.struct(f1, -F.col("threshold"))).alias("best")
    return (
        sum_above_thresholds(threshold_counts, group_cols, count_cols)
        .groupBy(*group_cols)
        .agg(best)
        .select(*group_cols, "best.*")
    )


def evaluate_holdout(
    points: DataFrame,
    group_cols: Sequence[str],
    series: Sequence[str] = TURBINE_PARTITION_COLUMNS,
    tuning_fraction: Fraction = Fraction(7, 10),
    mode: EvaluationMode = EvaluationMode(),
) -> DataFrame:
    """Tune each group's threshold on the first ``tuning_fraction`` of every series and evaluate it on the rest."""
    split_points = with_holdout_start(points, [*group_cols, *series], tuning_fraction)
    tuning_metrics = _stage_ranking_metrics(
        split_points.where("step < holdout_start"), group_cols
    )
    test_points = split_points.where("step >= holdout_start")
    is_positive = F.col("label") == 1
    test_counts = stage(
        _with_threshold(test_points, tuning_metrics, group_cols)
        .groupBy(*group_cols, "best_threshold")
        .agg(
            F.count("*").alias("n_test"),
            F.count_if(is_positive).alias("n_positives"),
            F.count_if(is_positive & mode.flagged()).alias("plain_tp"),
            F.count_if(~is_positive & EvaluationMode(inclusive=False).flagged()).alias(
                "fp_above"
            ),
            F.count_if(~is_positive & EvaluationMode(inclusive=True).flagged()).alias(
                "fp_from"
            ),
        )
    )
    report = _with_adjusted_metrics(
        test_counts, test_points, group_cols, series, [mode]
    )
    tp = F.col("plain_tp")
    fn = F.col("n_positives") - F.col("plain_tp")
    return report.join(
        tuning_metrics.select(*group_cols, "n_points", "best_f1"), list(group_cols)
    ).select(
        *group_cols,
        F.col("n_points").alias("n_tune"),
        "n_test",
        F.col("best_threshold").alias("threshold"),
        F.col("best_f1").alias("tune_f1"),
        tp.alias("tp"),
        "fp",
        fn.alias("fn"),
        f1_from_counts(tp, F.col("fp"), fn).alias("test_f1"),
        "point_adjusted_f1",
        "avg_detection_latency_steps",
    )


def _stage_ranking_metrics(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return stage(
        compute_ranking_metrics(compute_score_curve(points, group_cols), group_cols)
    )


def _with_threshold(
    points: DataFrame, ranking_metrics: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return join_lookup(
        points,
        ranking_metrics.select(*group_cols, "best_threshold"),
        group_cols,
        ["step"],
    )


def _explode_modes(df: DataFrame, modes: Sequence[EvaluationMode]) -> DataFrame:
    mode_structs = F.array(
        *(F.struct(F.lit(mode.inclusive), F.lit(mode.close_trailing)) for mode in modes)
    )
    return df.select("*", F.inline(mode_structs).alias(*_MODE_COLUMNS))


def _find_positive_runs(
    points: DataFrame,
    ranking_metrics: DataFrame,
    group_cols: Sequence[str],
    series: Sequence[str],
    modes: Sequence[EvaluationMode],
    measures: dict[str, RunMeasure] | None = None,
) -> DataFrame:
    """Return one row per run of positives and mode, with ``is_segment``, ``n_flagged`` and ``latency_steps``."""
    measures = dict(measures or {})
    for suffix, mode in (
        ("above", EvaluationMode(inclusive=False)),
        ("from", EvaluationMode(inclusive=True)),
    ):
        measures[f"n_{suffix}"] = (F.sum, mode.flagged().cast("int"))
        measures[f"first_{suffix}"] = (F.min, F.when(mode.flagged(), F.col("step")))
    runs = find_runs(
        _with_threshold(points, ranking_metrics, group_cols),
        [*group_cols, *series],
        F.col("label") == 1,
        measures,
    )
    return _explode_modes(runs, modes).selectExpr(
        "*",
        "closed OR close_trailing AS is_segment",
        "if(inclusive, n_from, n_above) AS n_flagged",
        "if(inclusive, first_from, first_above) - start_step AS latency_steps",
    )


def _with_adjusted_metrics(
    ranking_metrics: DataFrame,
    points: DataFrame,
    group_cols: Sequence[str],
    series: Sequence[str],
    modes: Sequence[EvaluationMode],
) -> DataFrame:
    """Repeat each row of ``ranking_metrics`` per mode and add the point-adjusted confusion counts, F1 and latency.

    Point adjustment does not affect negatives, so the false positive count comes from ``ranking_metrics``.
    """
    keys = [*group_cols, *_MODE_COLUMNS]
    segment_metrics = (
        _find_positive_runs(points, ranking_metrics, group_cols, series, modes)
        .groupBy(*keys)
        .agg(
            F.count_if("is_segment").alias("n_segments"),
            F.expr(
                "sum(if(is_segment AND n_flagged > 0, end_step - start_step, n_flagged))"
            ).alias("tp"),
            F.expr("avg(latency_steps) FILTER (WHERE is_segment)").alias(
                "avg_detection_latency_steps"
            ),
        )
    )
    return (
        _explode_modes(ranking_metrics, modes)
        .join(segment_metrics, keys, "left")
        .fillna({"n_segments": 0, "tp": 0, "avg_detection_latency_steps": INFINITY})
        .selectExpr(
            "*", "if(inclusive, fp_from, fp_above) AS fp", "n_positives - tp AS fn"
        )
        .withColumn(
            "point_adjusted_f1", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn"))
        )
    )
