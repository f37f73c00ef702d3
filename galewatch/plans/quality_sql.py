"""DuckDB SQL equivalents of the data quality and cadence jobs."""

from galewatch.columns import CORE_MEASURES, MEASURES
from galewatch.plans.features_sql import DISTINCT_READINGS

TIMED_READINGS = f"""
    SELECT * REPLACE ({", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in MEASURES)})
    FROM ({DISTINCT_READINGS})
    WHERE timestamp IS NOT NULL"""

READING_QUALITY = f"""
    SELECT turbine_id, n_rows, count(*) AS n_readings, count(*) - count(timestamp) AS n_bad_time,
           count(timestamp) - count(DISTINCT timestamp) AS n_repeated_time,
           count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in MEASURES)}) AS n_null,
           count(*) FILTER ({" OR ".join(f"isnan({name})" for name in MEASURES)}) AS n_nan,
           count(*) FILTER (received_at > timestamp + INTERVAL 1 HOUR) AS n_late,
           min(timestamp) AS first_at, max(timestamp) AS last_at
    FROM ({DISTINCT_READINGS})
    JOIN (SELECT turbine_id, count(*) AS n_rows FROM scada_readings GROUP BY ALL) USING (turbine_id)
    GROUP BY ALL"""

CADENCE_GAPS = f"""
    SELECT *, date_diff('minute', last_seen_at, resumed_at) AS gap_minutes,
           (floor(epoch(resumed_at) / 600) - floor(epoch(last_seen_at) / 600) - 1)::BIGINT AS missing_slots
    FROM (
        SELECT turbine_id, lag(timestamp) OVER (PARTITION BY turbine_id ORDER BY timestamp) AS last_seen_at,
               timestamp AS resumed_at
        FROM ({TIMED_READINGS})
    )
    WHERE missing_slots > 0"""

TEN_MINUTE_MEANS = f"""
    SELECT turbine_id, time_bucket(INTERVAL 10 MINUTE, timestamp) AS slot_start, count(*) AS n_readings,
           {", ".join(f"avg({name}) AS {name}" for name in CORE_MEASURES)}
    FROM ({TIMED_READINGS})
    GROUP BY ALL"""

CLOCK_WINDOW_FEATURES = f"""
    SELECT reading_id, turbine_id, timestamp,
           count(lv_activepower_kw) OVER last_hour AS n_power,
           avg(lv_activepower_kw) OVER last_hour AS power_rolling_mean_1h,
           list_stddev_samp(list(lv_activepower_kw) OVER last_hour) AS power_rolling_std_1h,
           count(wind_speed_m_s) OVER last_day AS n_wind,
           avg(wind_speed_m_s) OVER last_day AS wind_rolling_mean_24h
    FROM ({TIMED_READINGS})
    WINDOW last_hour AS (PARTITION BY turbine_id ORDER BY timestamp RANGE INTERVAL 1 HOUR PRECEDING),
           last_day AS (PARTITION BY turbine_id ORDER BY timestamp RANGE INTERVAL 24 HOUR PRECEDING)"""

RATED_CAPACITY_FACTORS = f"""
    SELECT turbine_id, date_trunc('month', timestamp)::DATE AS month_start, site_name, rating AS rated_power_kw,
           count(*) AS n_readings, avg(lv_activepower_kw / rating) AS capacity_factor,
           count(*) FILTER (lv_activepower_kw > rating) AS n_above_rated
    FROM (
        SELECT *, if(isfinite(rated_power_kw) AND rated_power_kw > 0, rated_power_kw, 3600) AS rating
        FROM ({TIMED_READINGS}) LEFT JOIN turbines USING (turbine_id)
        WHERE lv_activepower_kw IS NOT NULL
    )
    GROUP BY ALL"""
