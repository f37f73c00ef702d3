"""Jobs that summarise the rule labels and compare them with logged faults."""

from __future__ import annotations

import itertools
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.functions.rules import RuleThresholds, build_rule_conditions
from galewatch.operators.faults import (
    evaluate_rules_against_faults,
    label_with_faults,
    get_valid_fault_entries,
)
from galewatch.operators.labels import (
    find_anomaly_runs,
    count_rule_hits,
    sweep_rule_limits,
)
from galewatch.plans.features import feed_features
from galewatch.plans.results import output_schema
from galewatch.sources.tables import read_readings, read_table, get_timestamped_readings


@output_schema(
    "turbine_id bigint, n_readings bigint, n_underperformance bigint, n_negative_power bigint, "
    "n_sudden_drop bigint, n_anomalies bigint, anomaly_rate double"
)
def rule_hit_counts(
    spark: SparkSession, data_dir: str, limits: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Count anomalous readings per turbine, in total and by rule."""
    return count_rule_hits(feed_features(spark, data_dir), limits=limits)


@output_schema(
    "turbine_id bigint, start_step bigint, end_step bigint, started_at timestamp, ended_at timestamp, "
    "min_power_deviation double"
)
def anomaly_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each turbine's consecutive anomalies into segments, keeping only those followed by a normal reading."""
    return find_anomaly_runs(feed_features(spark, data_dir)).where("closed")


@output_schema(
    "deviation_limit int, power_limit int, delta_limit int, n_anomalies bigint, n_turbines bigint, n_segments bigint"
)
def rule_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies and segments for every combination of 0.5x, 1x and 2x the default thresholds."""
    threshold_grid = (
        (threshold / 2, threshold, threshold * 2)
        for threshold in astuple(RuleThresholds())
    )
    sweep_df = sweep_rule_limits(
        feed_features(spark, data_dir),
        [
            RuleThresholds(*thresholds)
            for thresholds in itertools.product(*threshold_grid)
        ],
    )
    return sweep_df.withColumns(
        {
            name: F.col(name).cast("int")
            for name in sweep_df.columns
            if name.endswith("_limit")
        }
    )


@output_schema(
    "reading_id bigint, turbine_id bigint, timestamp timestamp, fault int, n_entries bigint, fault_id bigint"
)
def fault_log_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label readings from logged fault periods, for fleets that have real fault records."""
    readings_df = get_timestamped_readings(read_readings(spark, data_dir)).select(
        "reading_id", "turbine_id", "timestamp"
    )
    return label_with_faults(
        readings_df, get_valid_fault_entries(read_table(spark, data_dir, "fault_log"))
    )


@output_schema(
    "rule string, tp bigint, fp bigint, fn bigint, tn bigint, precision double, recall double"
)
def rule_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision and recall against logged faults, per rule and for all rules combined."""
    rules = {**build_rule_conditions(), "any": F.col("anomaly") == 1}
    rule_flags_df = (
        feed_features(spark, data_dir)
        .withColumns(rules)
        .select("reading_id", "turbine_id", "timestamp", *rules)
    )
    labelled_df = label_with_faults(
        rule_flags_df, get_valid_fault_entries(read_table(spark, data_dir, "fault_log"))
    )
    return evaluate_rules_against_faults(
        labelled_df, {name: F.col(name) for name in rules}
    )
