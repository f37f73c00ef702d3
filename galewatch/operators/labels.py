"""Summaries of the rule labels in a feature table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.columns import TURBINE_PARTITION_COLUMNS, POWER
from galewatch.functions.rules import RuleThresholds, build_rule_conditions, rule_label
from galewatch.operators.steps import find_runs, look_back
from galewatch.storage.workspace import create_local_dataframe

# Maps each rule's input column to its threshold column, in the field order of ``RuleThresholds``.
_RULE_LIMIT_COLUMNS = {
    "power_deviation": "deviation_limit",
    POWER: "power_limit",
    "power_delta": "delta_limit",
}


def count_rule_hits(
    features: DataFrame,
    series: Sequence[str] = TURBINE_PARTITION_COLUMNS,
    limits: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Count the readings per series that match each rule and that match any rule."""
    return features.groupBy(*series).agg(
        F.count("*").alias("n_readings"),
        *(
            F.count_if(condition).alias(f"n_{rule}")
            for rule, condition in build_rule_conditions(limits).items()
        ),
        F.sum(rule_label(limits)).alias("n_anomalies"),
        F.avg(rule_label(limits)).alias("anomaly_rate"),
    )


def find_anomaly_runs(
    features: DataFrame, series: Sequence[str] = TURBINE_PARTITION_COLUMNS
) -> DataFrame:
    """Find runs of anomalous readings. For a ``closed`` run, ``ended_at`` is the timestamp of the next normal reading."""
    measures = {
        "started_at": (F.min, F.col("timestamp")),
        "min_power_deviation": (F.min, F.col("power_deviation")),
    }
    return find_runs(
        features,
        series,
        F.col("anomaly") == 1,
        measures,
        closing={"ended_at": F.col("timestamp")},
    )


def sweep_rule_limits(
    features: DataFrame, candidates: Sequence[RuleThresholds]
) -> DataFrame:
    """Return one row per candidate with its ``n_anomalies``, ``n_turbines`` and closed ``n_segments``.

    Each value can be bucketed by the lowest candidate threshold above it, and a segment ends wherever an
    anomalous reading precedes a normal one. Readings are therefore pre-aggregated by their own and the
    previous reading's buckets, and only those counts are evaluated against each candidate.
    """
    grid = sorted({tuple(map(float, astuple(limits))) for limits in candidates})
    limit_cols = list(_RULE_LIMIT_COLUMNS.values())
    bucket_exprs = [
        f"CASE {' '.join(f'WHEN {input_col} < {limit}D THEN {limit}D' for limit in sorted(set(limits)))} END AS {name}"
        for (input_col, name), limits in zip(_RULE_LIMIT_COLUMNS.items(), zip(*grid))
    ]
    bucketed = features.selectExpr(
        "turbine_id", "step", f"struct({', '.join(bucket_exprs)}) AS own"
    )
    with_previous = look_back(
        bucketed,
        TURBINE_PARTITION_COLUMNS,
        1,
        lambda window: {"previous": F.lag("own").over(window)},
    )
    bucket_counts = with_previous.groupBy("turbine_id", "own", "previous").count()

    is_anomaly, prev_is_anomaly = (
        F.expr(
            f"({' OR '.join(f'{struct_col}.{name} <= {name}' for name in limit_cols)}) IS TRUE"
        )
        for struct_col in ("own", "previous")
    )
    grid_df = create_local_dataframe(
        features.sparkSession, grid, ", ".join(f"{name} double" for name in limit_cols)
    )
    exploded_grid = F.inline(
        F.array(*(F.struct(*map(F.lit, limits)) for limits in grid))
    ).alias(*limit_cols)
    by_turbine = (
        bucket_counts.select("*", exploded_grid)
        .groupBy(*limit_cols, "turbine_id")
        .agg(
            F.sum(F.when(is_anomaly, F.col("count"))).alias("n_anomalies"),
            F.sum(F.when(prev_is_anomaly & ~is_anomaly, F.col("count"))).alias(
                "n_segments"
            ),
        )
    )
    totals = by_turbine.groupBy(*limit_cols).agg(
        F.sum("n_anomalies").alias("n_anomalies"),
        F.count("n_anomalies").alias("n_turbines"),
        F.sum("n_segments").alias("n_segments"),
    )
    return grid_df.join(totals, limit_cols, "left").fillna(0)
