"""Data quality checks and profiling for the raw feed and the features built from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.columns import TURBINE_PARTITION_COLUMNS, FEATURES, MEASURES
from galewatch.functions.clock import HOUR
from galewatch.functions.numeric import any_of

_PROFILE_ACCURACY = 2_000


def compute_feed_quality(
    readings: DataFrame, late_after_seconds: int = HOUR
) -> DataFrame:
    """Count duplicates, invalid and repeated timestamps, missing values and late arrivals per turbine.

    Rows are rolled up by reading, then timestamp, then turbine, with partial aggregation at each level.
    """
    checks = {
        "n_bad_time": F.isnull("timestamp"),
        "n_null": any_of(map(F.isnull, MEASURES)),
        "n_nan": any_of(map(F.isnan, MEASURES)),
        "n_late": F.unix_micros("received_at") - F.unix_micros("timestamp")
        > late_after_seconds * 10**6,
    }
    flags = (condition.alias(name) for name, condition in checks.items())
    by_reading = readings.groupBy(
        "turbine_id", "timestamp", "reading_id", *flags
    ).count()
    by_timestamp = by_reading.groupBy("turbine_id", "timestamp").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_readings"),
        F.greatest(F.count("timestamp") - 1, F.lit(0)).alias("n_repeated_time"),
        *(F.count_if(name).alias(name) for name in checks),
    )
    count_cols = (
        "n_rows",
        "n_readings",
        "n_bad_time",
        "n_repeated_time",
        "n_null",
        "n_nan",
        "n_late",
    )
    return by_timestamp.groupBy("turbine_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def profile_features(
    df: DataFrame,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = TURBINE_PARTITION_COLUMNS,
    feature_cols: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quantiles (0.05% rank error), per group and ``feature``."""
    profiles = []
    for feature in feature_cols:
        value = F.col(feature).cast("double")
        profiles.append(
            F.struct(
                F.lit(feature).alias("feature"),
                F.count(value).alias("n_values"),
                F.min(value).alias("min_value"),
                F.percentile_approx(
                    value, list(quantiles.values()), _PROFILE_ACCURACY
                ).alias("sketch"),
                F.max(value).alias("max_value"),
            )
        )
    by_feature = (
        df.groupBy(*group_cols)
        .agg(F.array(*profiles).alias("profiles"))
        .select(*group_cols, F.inline("profiles"))
    )
    quantile_columns = (
        F.col("sketch")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return by_feature.select(
        *group_cols, "feature", "n_values", "min_value", *quantile_columns, "max_value"
    )
