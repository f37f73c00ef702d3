"""Time-based operations on readings, for series with gaps, repeated timestamps or a cadence other than ten minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from galewatch.columns import (
    TIME_ORDER_COLUMNS,
    TURBINE_PARTITION_COLUMNS,
    CORE_MEASURES,
    POWER,
    WIND_SPEED,
)
from galewatch.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    truncate_timestamp,
    utc_month_start,
)
from galewatch.functions.numeric import is_finite, is_missing, nan_to_null
from galewatch.operators.features import DEFAULT_RATED_POWER_KW
from galewatch.operators.lookups import join_lookup
from galewatch.operators.ordering import OrderedRows
from galewatch.sources.tables import get_timestamped_readings
from galewatch.storage.workspace import stage

SLOT_SECONDS = 10 * MINUTE


def find_gaps(readings: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Return one row per pair of consecutive timestamps of a turbine with at least one empty slot between them."""
    timestamps = OrderedRows.of(
        readings.select("turbine_id", "timestamp"),
        TURBINE_PARTITION_COLUMNS,
        ["timestamp"],
    )
    pairs = timestamps.look_back(
        1, lambda window: {"last_seen_at": F.lag("timestamp").over(window)}
    ).rows

    def period_diff(seconds: int) -> Column:
        return period_index("timestamp", seconds) - period_index(
            "last_seen_at", seconds
        )

    return pairs.select(
        "turbine_id",
        "last_seen_at",
        F.col("timestamp").alias("resumed_at"),
        period_diff(MINUTE).alias("gap_minutes"),
        (period_diff(slot_seconds) - 1).alias("missing_slots"),
    ).where("missing_slots > 0")


def resample(readings: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Average deduplicated, timestamped readings per turbine and slot, ignoring null and NaN values."""
    return readings.groupBy(
        "turbine_id", truncate_timestamp("timestamp", slot_seconds).alias("slot_start")
    ).agg(
        F.count("*").alias("n_readings"),
        *(F.avg(nan_to_null(name)).alias(name) for name in CORE_MEASURES),
    )


def compute_monthly_capacity_factors(
    readings: DataFrame, turbines: DataFrame
) -> DataFrame:
    """Compute monthly capacity factors from deduplicated, timestamped readings and each turbine's rated power."""
    rating = F.col("rated_power_kw")
    effective_rating = F.when(is_finite(rating) & (rating > 0), rating).otherwise(
        DEFAULT_RATED_POWER_KW
    )
    with_ratings = join_lookup(
        readings.where(~is_missing(POWER)),
        turbines,
        ["turbine_id"],
        ["timestamp"],
        "left",
    )
    return (
        with_ratings.withColumns(
            {
                "rated_power_kw": effective_rating,
                "month_start": utc_month_start("timestamp"),
            }
        )
        .groupBy("turbine_id", "month_start", "site_name", "rated_power_kw")
        .agg(
            F.count("*").alias("n_readings"),
            (F.avg(POWER) / rating).alias("capacity_factor"),
            F.count_if(F.col(POWER) > rating).alias("n_above_rated"),
        )
    )


def compute_time_window_features(readings: DataFrame) -> DataFrame:
    """Compute 1-hour and 24-hour rolling features for each timestamped reading, with inclusive bounds.

    Any number of readings can share a timestamp, so features are computed once per timestamp. Each feature
    row is then sorted just before its readings and forward-filled, because a join would send them all to one task.
    """
    keys = readings.select("reading_id", "turbine_id", "timestamp")
    window_features = stage(
        _aggregate_windows_by_timestamp(get_timestamped_readings(readings))
    )
    timeline = OrderedRows.of(
        keys.unionByName(window_features, allowMissingColumns=True),
        TURBINE_PARTITION_COLUMNS,
        TIME_ORDER_COLUMNS,
    )
    forward_filled = (
        timeline.distinct().accumulate(maxima={"latest": F.col("frame")}).rows
    )
    return forward_filled.dropna(subset=["reading_id", "latest"]).select(
        "reading_id", "turbine_id", "latest.*"
    )


def _aggregate_windows_by_timestamp(readings: DataFrame) -> DataFrame:
    """Compute rolling aggregates over one row per timestamp, partitioned by day to bound the window size."""
    power = nan_to_null(POWER)
    wind = nan_to_null(WIND_SPEED)
    by_timestamp = readings.groupBy("turbine_id", "timestamp").agg(
        F.count(power).alias("n"),
        F.when(F.min(power) == F.max(power), F.min(power))
        .otherwise(F.avg(power))
        .alias("mean"),
        (F.var_pop(power) * F.count(power)).alias("squares"),
        F.count(wind).alias("n_wind"),
        F.coalesce(F.sum(wind), F.lit(0.0)).alias("wind_sum"),
    )
    # Replicate each row into the next day so that a daily partition holds every row its window frames need.
    replicated = by_timestamp.withColumn(
        "days_ago", F.explode(F.lit([0, 1]))
    ).withColumns(
        {
            "day": period_index("timestamp", DAY) + F.col("days_ago"),
            "second": F.unix_seconds("timestamp"),
        }
    )
    day_window = Window.partitionBy("turbine_id", "day")
    windowed = replicated.withColumn(
        "frame",
        F.struct(
            "timestamp",
            *_last_hour_aggregates(day_window),
            *_last_day_aggregates(day_window),
        ),
    )
    return windowed.where("days_ago = 0").select("turbine_id", "timestamp", "frame")


def _last_hour_aggregates(day_window: WindowSpec) -> list[Column]:
    """Combine per-timestamp power statistics into a 1-hour rolling count, mean and standard deviation.

    The sum of squares between timestamps is expressed with covariances, which are numerically stable in Spark
    and exactly 0 for equal values. A difference of sums of squares would be neither.
    """
    frame = day_window.orderBy("second").rangeBetween(-HOUR, 0)
    subtotal = F.col("n") * F.col("mean")
    n_power = F.sum("n").over(frame)
    mean = F.try_divide(F.sum(subtotal).over(frame), n_power)
    covariance = F.covar_pop(subtotal, "mean").over(frame) - mean * F.covar_pop(
        "n", "mean"
    ).over(frame)
    sum_of_squares = F.sum("squares").over(frame) + F.count("mean").over(frame) * F.abs(
        covariance
    )
    return [
        n_power.alias("n_power"),
        mean.alias("power_rolling_mean_1h"),
        F.sqrt(F.try_divide(sum_of_squares, n_power - 1)).alias("power_rolling_std_1h"),
    ]


def _last_day_aggregates(day_window: WindowSpec) -> list[Column]:
    """Compute the 24-hour wind count and mean at any cadence from two running sums: today so far and the rest of yesterday."""
    asc_window = day_window.orderBy("second")
    desc_window = day_window.orderBy(F.pmod("second", F.lit(DAY)).desc())

    def rolling_sum(name: str) -> Column:
        today_sum = F.sum(F.when(F.col("days_ago") == 0, F.col(name))).over(asc_window)
        return today_sum + F.sum(
            F.when(F.col("days_ago") == 1, F.col(name)).otherwise(0)
        ).over(desc_window)

    n_wind = rolling_sum("n_wind")
    return [
        n_wind.alias("n_wind"),
        F.try_divide(rolling_sum("wind_sum"), n_wind).alias("wind_rolling_mean_24h"),
    ]
