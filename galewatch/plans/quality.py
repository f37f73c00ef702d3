"""Jobs that check feed data quality and resample irregular series to the cadence the features assume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galewatch.columns import CORE_MEASURE_SCHEMA
from galewatch.operators.cadence import (
    compute_time_window_features,
    find_gaps,
    compute_monthly_capacity_factors,
    resample,
)
from galewatch.operators.quality import profile_features, compute_feed_quality
from galewatch.plans.features import feed_features
from galewatch.plans.results import output_schema
from galewatch.sources.tables import read_readings, read_table, get_timestamped_readings


@output_schema(
    "turbine_id bigint, n_rows bigint, n_readings bigint, n_bad_time bigint, n_repeated_time bigint, "
    "n_null bigint, n_nan bigint, n_late bigint, first_at timestamp, last_at timestamp"
)
def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, unparseable or repeated timestamps, missing values and late arrivals per turbine."""
    return compute_feed_quality(read_readings(spark, data_dir))


@output_schema(
    "turbine_id bigint, last_seen_at timestamp, resumed_at timestamp, gap_minutes bigint, missing_slots bigint"
)
def cadence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the ten-minute cadence, which row-based window frames and sequences silently span."""
    return find_gaps(read_readings(spark, data_dir))


@output_schema(
    f"turbine_id bigint, slot_start timestamp, n_readings bigint, {CORE_MEASURE_SCHEMA}"
)
def ten_minute_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular, higher-frequency or re-sent readings to ten-minute averages."""
    return resample(get_timestamped_readings(read_readings(spark, data_dir)))


@output_schema(
    "reading_id bigint, turbine_id bigint, timestamp timestamp, n_power bigint, power_rolling_mean_1h double, "
    "power_rolling_std_1h double, n_wind bigint, wind_rolling_mean_24h double"
)
def clock_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling features over time-based windows instead of row-based windows."""
    return compute_time_window_features(read_readings(spark, data_dir))


@output_schema(
    "turbine_id bigint, month_start date, site_name string, rated_power_kw double, n_readings bigint, "
    "capacity_factor double, n_above_rated bigint"
)
def rated_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly capacity factors from each turbine's rated power and count readings that exceed it."""
    return compute_monthly_capacity_factors(
        get_timestamped_readings(read_readings(spark, data_dir)),
        read_table(spark, data_dir, "turbines"),
    )


@output_schema(
    "turbine_id bigint, feature string, n_values bigint, min_value double, p01 double, p50 double, p99 double, "
    "max_value double"
)
def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each turbine's feature distributions to help tune rule thresholds and detect sensor issues."""
    return profile_features(
        feed_features(spark, data_dir), {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    )
