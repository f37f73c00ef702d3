"""Jobs that evaluate external detectors' scores against human-assigned labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.columns import TURBINE_PARTITION_COLUMNS
from galewatch.functions.numeric import is_finite
from galewatch.operators.evaluation import (
    METRIC_COLUMNS,
    REPORT_SCHEMA,
    apply_point_adjustment,
    find_best_adjusted_threshold,
    compare_modes,
    evaluate,
    evaluate_holdout,
    count_segment_hits,
)
from galewatch.operators.lookups import join_lookup
from galewatch.operators.ordering import OrderedRows
from galewatch.operators.quantiles import (
    compute_approximate_cutoffs,
    compute_exact_cutoffs,
)
from galewatch.operators.ranking import (
    compute_binned_curve,
    compute_ranking_metrics,
    compute_score_curve,
)
from galewatch.plans.features import feed_features
from galewatch.plans.results import output_schema
from galewatch.sources.tables import read_table
from galewatch.storage.job_run import JobRun
from galewatch.storage.run_log import RunLog, unpivot_metrics
from galewatch.storage.workspace import new_staging_path, stage

_DETECTOR_KEYS = ["detector"]
_SERIES_KEYS = ["detector", "turbine_id"]


def record_report(run_log: RunLog, report: DataFrame, run_name: Column) -> DataFrame:
    """Materialise an evaluation report, log each row's metrics as a run, and return the report."""
    report = stage(report)
    run_log.record_metrics(unpivot_metrics(report, run_name, METRIC_COLUMNS))
    return report


def evaluate_model(
    run: JobRun,
    name: str,
    scored: DataFrame,
    score_col: str,
    series_cols: Sequence[str] = TURBINE_PARTITION_COLUMNS,
) -> DataFrame:
    """Evaluate one model's scores against the rule-based labels, and log the metrics under the run."""
    points = scored.select(
        *series_cols,
        "step",
        F.col("anomaly").alias("label"),
        F.col(score_col).alias("score"),
    )
    report = record_report(
        run.log, evaluate(points, series=series_cols), F.lit(run.name(name))
    )
    return report.select(F.lit(name).alias("run_name"), "*")


@output_schema(f"detector string, {REPORT_SCHEMA}")
def evaluation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and log each detector's ranking metrics, best F1, point-adjusted F1 and detection latency."""
    run_log = RunLog(
        spark, f"{output or new_staging_path(spark, 'evaluation_report')}/runs"
    )
    report = evaluate(_read_ordered_points(spark, data_dir), _DETECTOR_KEYS)
    return record_report(run_log, report, F.concat(F.lit("evaluation:"), "detector"))


@output_schema(f"detector string, turbine_id bigint, {REPORT_SCHEMA}")
def evaluation_by_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detector per turbine, to find where it fails or needs a turbine-specific threshold."""
    return evaluate(_read_ordered_points(spark, data_dir), _SERIES_KEYS, series=())


@output_schema(
    "detector string, inclusive boolean, close_trailing boolean, n_segments bigint, tp bigint, fp bigint, "
    "fn bigint, point_adjusted_f1 double, avg_detection_latency_steps double"
)
def evaluation_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the time-aware metrics change when threshold ties are flagged or open fault segments are counted."""
    return compare_modes(_read_ordered_points(spark, data_dir), _DETECTOR_KEYS)


@output_schema(
    "detector string, threshold double, tp bigint, fp bigint, precision double, recall double, "
    "false_positive_rate double, f1 double"
)
def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, false positive rate and F1 at every possible threshold of each detector."""
    return compute_score_curve(
        _deduplicate_scores(_read_labelled_points(spark, data_dir)), _DETECTOR_KEYS
    )


@output_schema(
    "detector string, reading_id bigint, turbine_id bigint, step bigint, verdict int, flag int, adjusted_flag int"
)
def point_adjusted_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag points at each detector's best threshold, then extend any detection to its whole segment."""
    return apply_point_adjustment(
        _read_ordered_points(spark, data_dir), _DETECTOR_KEYS
    ).withColumnRenamed("label", "verdict")


@output_schema(
    "detector string, turbine_id bigint, start_step bigint, end_step bigint, started_at timestamp, "
    "n_flagged bigint, latency_steps bigint, detected_at timestamp"
)
def segment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each true fault segment was detected, and the detection latency in readings."""
    return count_segment_hits(
        _read_ordered_points(spark, data_dir), _DETECTOR_KEYS, time="measured_at"
    )


@output_schema(
    "detector string, threshold double, point_adjusted_f1 double, tp bigint, fp bigint, fn bigint, n_detected bigint"
)
def best_point_adjusted_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each detector's alarm threshold by point-adjusted F1 rather than plain F1."""
    return find_best_adjusted_threshold(
        _read_ordered_points(spark, data_dir), _DETECTOR_KEYS
    )


@output_schema(
    "detector string, n_tune bigint, n_test bigint, threshold double, tune_f1 double, tp bigint, fp bigint, "
    "fn bigint, test_f1 double, point_adjusted_f1 double, avg_detection_latency_steps double"
)
def holdout_threshold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each detector's threshold on the first 70% of every series, and evaluate it on the rest."""
    return evaluate_holdout(_read_ordered_points(spark, data_dir), _DETECTOR_KEYS)


@output_schema(
    "detector string, reading_id bigint, turbine_id bigint, timestamp timestamp, step bigint, point_no bigint, "
    "anomaly int, score double"
)
def align_point_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join separately stored scores to their readings' rule-based labels and timestamps for evaluation."""
    scores = _deduplicate_scores(_read_finite_scores(spark, data_dir)).select(
        "detector", "reading_id", "score"
    )
    labels = feed_features(spark, data_dir).select(
        "reading_id", "turbine_id", "timestamp", "step", "anomaly"
    )
    return (
        OrderedRows.of(stage(scores.join(labels, "reading_id")), _SERIES_KEYS, ["step"])
        .numbered("point_no")
        .rows
    )


@output_schema(
    "detector string, contamination_pct int, n_scores bigint, cutoff double, n_flagged bigint, "
    "n_confirmed bigint, n_missed bigint"
)
def contamination_cutoffs(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Compute exact score cutoffs for several alarm rates, and count the alarms and confirmed faults at each."""
    scores = stage(
        _deduplicate_scores(_read_finite_scores(spark, data_dir)).select(
            "detector", "score", "verdict"
        )
    )
    cutoffs = stage(
        compute_exact_cutoffs(
            scores, _DETECTOR_KEYS, [percent / 100 for percent in percents]
        )
    )
    percent = (
        F.round(F.col("contamination") * 100).cast("int").alias("contamination_pct")
    )
    is_flagged = F.col("score") > F.col("cutoff")
    is_fault = F.col("verdict") == 1
    return (
        join_lookup(scores, cutoffs, _DETECTOR_KEYS, ["score", F.spark_partition_id()])
        .groupBy("detector", percent, "n_scores", "cutoff")
        .agg(
            F.count_if(is_flagged).alias("n_flagged"),
            F.count_if(is_flagged & is_fault).alias("n_confirmed"),
            F.count_if(~is_flagged & is_fault).alias("n_missed"),
        )
    )


@output_schema("detector string, n_scores bigint, cutoff double")
def approx_contamination_cutoff(
    spark: SparkSession, data_dir: str, contamination: float = 0.05
) -> DataFrame:
    """Estimate each detector's cutoff for an alarm rate from a quantile sketch."""
    return compute_approximate_cutoffs(
        _deduplicate_scores(_read_finite_scores(spark, data_dir)),
        _DETECTOR_KEYS,
        contamination,
    )


@output_schema(
    "detector string, n_points bigint, n_positives bigint, pr_auc double, roc_auc double, best_f1 double, "
    "threshold double"
)
def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ranking metrics and a near-optimal threshold when the exact curve would be too large."""
    points = stage(
        _deduplicate_scores(_read_labelled_points(spark, data_dir)).select(
            "detector", "score", "label"
        )
    )
    return compute_ranking_metrics(
        compute_binned_curve(points, _DETECTOR_KEYS), _DETECTOR_KEYS
    ).withColumnRenamed("best_threshold", "threshold")


def _read_finite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detector_scores").where(is_finite("score"))


def _read_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_finite_scores(spark, data_dir)
        .where("verdict IN (0, 1)")
        .withColumnRenamed("verdict", "label")
    )


def _deduplicate_scores(scores: DataFrame) -> DataFrame:
    return scores.dropDuplicates(["detector", "reading_id"])


def _read_ordered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    ordered_points = OrderedRows.of(
        _read_labelled_points(spark, data_dir),
        _SERIES_KEYS,
        ["measured_at", "reading_id"],
    )
    return stage(ordered_points.distinct().numbered("step").rows)
