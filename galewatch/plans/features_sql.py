"""DuckDB SQL equivalents of the feature jobs. Timestamps are timezone-naive UTC."""

from galewatch.columns import FEATURES, MEASURES

MEASURE_LIST = ", ".join(MEASURES)
FEATURE_VECTOR = f"[{', '.join(FEATURES)}]::DOUBLE[]"
FEATURE_NAMES = str(list(FEATURES))
DERIVED_LIST = """power_rolling_mean_1h, power_rolling_std_1h, wind_rolling_mean_24h, power_deviation, capacity_factor,
    hour, day_of_week, month, power_lag_1, power_delta"""

PARSED_TIME = """
    CASE WHEN regexp_full_match(date_time, '[0-9]{2} [0-9]{2} [0-9]{4} ([01][0-9]|2[0-3]):[0-9]{2}')
         THEN try_strptime(date_time, '%d %m %Y %H:%M') END"""

DISTINCT_READINGS = f"""
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at), {PARSED_TIME} AS timestamp
    FROM scada_readings"""


def annotated_readings_sql(
    readings: str, window_spec: str, required_columns: str = MEASURE_LIST
) -> str:
    """Build a query that adds the features, label, ``raw_step`` and ``kept`` flag to every reading."""
    return f"""
    SELECT *,
           len(list_filter([{required_columns}, {DERIVED_LIST}]::DOUBLE[], lambda v: v IS NULL OR isnan(v))) = 0 AS kept,
           (power_deviation < -500 OR lv_activepower_kw < -10 OR power_delta < -1000)::INT AS anomaly
    FROM (
        SELECT *,
               row_number() OVER series - 1 AS raw_step,
               avg(lv_activepower_kw) OVER last_hour AS power_rolling_mean_1h,
               if(isnan(power_rolling_mean_1h), 'NaN'::DOUBLE,
                  stddev_samp(lv_activepower_kw) FILTER (NOT isnan(lv_activepower_kw)) OVER last_hour)
                   AS power_rolling_std_1h,
               avg(wind_speed_m_s) OVER ({window_spec} ROWS 144 PRECEDING) AS wind_rolling_mean_24h,
               lv_activepower_kw - theoretical_power_curve_kwh AS power_deviation,
               lv_activepower_kw / 3600 AS capacity_factor,
               hour(timestamp)::INT AS hour,
               dayofweek(timestamp)::INT + 1 AS day_of_week,
               month(timestamp)::INT AS month,
               lag(lv_activepower_kw) OVER series AS power_lag_1,
               lv_activepower_kw - power_lag_1 AS power_delta
        FROM ({readings})
        WINDOW series AS ({window_spec}), last_hour AS ({window_spec} ROWS 6 PRECEDING)
    )"""


def annotated_by_turbine_sql(readings: str) -> str:
    return annotated_readings_sql(
        readings, "PARTITION BY turbine_id ORDER BY timestamp NULLS FIRST, reading_id"
    )


def labelled_features_sql(readings: str) -> str:
    return f"""
    SELECT reading_id, turbine_id, row_number() OVER (PARTITION BY turbine_id ORDER BY raw_step) - 1 AS step,
           timestamp, {MEASURE_LIST}, {DERIVED_LIST}, anomaly
    FROM ({annotated_by_turbine_sql(readings)})
    WHERE kept"""


def unpivot_features_sql(features: str) -> str:
    """Build a query that unpivots each input row into one row per feature, with ``slot``, ``feature`` and ``value``."""
    return f"""
    SELECT *, unnest(range(10))::INT AS slot, unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VECTOR}) AS value
    FROM ({features})"""


LABELLED_FEATURES = labelled_features_sql(DISTINCT_READINGS)

SINGLE_SERIES_FEATURES = f"""
    SELECT reading_id, raw_step, row_number() OVER (ORDER BY raw_step) - 1 AS step,
           timestamp, {MEASURE_LIST}, {DERIVED_LIST}, anomaly
    FROM ({annotated_readings_sql(DISTINCT_READINGS, "ORDER BY timestamp NULLS FIRST, reading_id")})
    WHERE kept"""

DROPPED_READINGS = f"""
    SELECT reading_id, turbine_id, raw_step, timestamp,
           CASE WHEN timestamp IS NULL THEN 'bad_time'
                WHEN coalesce(isnan({" + ".join(MEASURES)}), true) THEN 'missing_value'
                WHEN raw_step = 0 THEN 'first_row'
                WHEN coalesce(isnan(power_lag_1), true) THEN 'previous_power'
                ELSE 'nan_in_frame' END AS reason
    FROM ({annotated_by_turbine_sql(DISTINCT_READINGS)})
    WHERE NOT kept"""

FEATURE_TABLE_CHANGES = f"""
    WITH old AS ({labelled_features_sql(f"FROM ({DISTINCT_READINGS}) WHERE received_at < TIMESTAMP '2024-01-01'")}),
    new AS ({LABELLED_FEATURES}),
    marked AS (
        SELECT reading_id, turbine_id, timestamp,
               bool_or(received_at >= TIMESTAMP '2024-01-01') OVER (
                   PARTITION BY turbine_id ORDER BY timestamp NULLS FIRST, reading_id
                   ROWS BETWEEN 144 PRECEDING AND 1 PRECEDING) AS after_arrival
        FROM ({DISTINCT_READINGS})
    )
    SELECT reading_id, marked.turbine_id, marked.timestamp,
           CASE WHEN old.step IS NULL THEN 'insert' WHEN new.step IS NULL THEN 'delete' ELSE 'update' END AS change,
           new.power_rolling_mean_1h, new.power_rolling_std_1h, new.wind_rolling_mean_24h,
           new.power_lag_1, new.power_delta, new.anomaly
    FROM old FULL JOIN new USING (reading_id) JOIN marked USING (reading_id)
    WHERE change <> 'update' OR after_arrival"""

SCALER = f"""
    SELECT slot, feature, count(*) AS n_rows, avg(value) AS mean,
           if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM ({unpivot_features_sql(LABELLED_FEATURES)})
    GROUP BY ALL"""

STANDARDISED_FEATURES = f"""
    SELECT reading_id, turbine_id, step, anomaly, list((value - mean) / scale ORDER BY slot) AS features
    FROM ({unpivot_features_sql(LABELLED_FEATURES)}) JOIN ({SCALER}) USING (slot)
    GROUP BY ALL"""

SLIDING_SEQUENCES = f"""
    SELECT reading_id, turbine_id, step, anomaly,
           first_value(reading_id) OVER sequence AS first_reading_id,
           last_value(reading_id) OVER sequence AS last_reading_id,
           list(features[2]) OVER sequence AS power_sequence,
           avg(list_dot_product(features, features) / 10) OVER sequence AS mean_square
    FROM ({STANDARDISED_FEATURES})
    WINDOW sequence AS (PARTITION BY turbine_id ORDER BY step ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING)
    QUALIFY step >= 48"""
