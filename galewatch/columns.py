"""Column names shared by the readings and feature tables."""

RAW_TIMESTAMP = "date_time"
WIND_SPEED = "wind_speed_m_s"
POWER = "lv_activepower_kw"
EXPECTED_POWER = "theoretical_power_curve_kwh"
WIND_DIRECTION = "wind_direction_deg"

CORE_MEASURES = (WIND_SPEED, POWER, EXPECTED_POWER)
MEASURES = (*CORE_MEASURES, WIND_DIRECTION)
REQUIRED_COLUMNS = (RAW_TIMESTAMP, *CORE_MEASURES)

# Input features for both models. This order defines the feature indices in scalers, trees and sequences.
FEATURES = (
    "wind_speed_m_s",
    "lv_activepower_kw",
    "theoretical_power_curve_kwh",
    "power_deviation",
    "capacity_factor",
    "power_rolling_mean_1h",
    "power_rolling_std_1h",
    "power_delta",
    "hour",
    "month",
)

# Default partition key and sort order for a time series of readings.
TURBINE_PARTITION_COLUMNS = ("turbine_id",)
TIME_ORDER_COLUMNS = ("timestamp", "reading_id")


def build_double_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


# DDL schema fragments.
CORE_MEASURE_SCHEMA = build_double_schema(CORE_MEASURES)
MEASURE_SCHEMA = build_double_schema(MEASURES)
READING_SCHEMA = (
    f"reading_id bigint, turbine_id bigint, timestamp timestamp, {MEASURE_SCHEMA}"
)
DERIVED_SCHEMA = (
    "power_rolling_mean_1h double, power_rolling_std_1h double, wind_rolling_mean_24h double, "
    "power_deviation double, capacity_factor double, hour int, day_of_week int, month int, "
    "power_lag_1 double, power_delta double, anomaly int"
)
