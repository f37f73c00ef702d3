"""DuckDB SQL equivalents of the label jobs."""

from galewatch.plans.features_sql import DISTINCT_READINGS, LABELLED_FEATURES


def anomaly_segments_sql(features: str) -> str:
    """Build a query for runs of consecutive anomalies that are followed by a normal row."""
    return f"""
    WITH features AS ({features}),
    runs AS (
        SELECT turbine_id, min(step) AS start_step, max(step) + 1 AS end_step, min(timestamp) AS started_at,
               min(power_deviation) AS min_power_deviation
        FROM (
            SELECT *, step - row_number() OVER (PARTITION BY turbine_id ORDER BY step) AS run
            FROM features WHERE anomaly = 1
        )
        GROUP BY turbine_id, run
    )
    SELECT runs.turbine_id, start_step, end_step, started_at, features.timestamp AS ended_at, min_power_deviation
    FROM runs JOIN features ON features.turbine_id = runs.turbine_id AND features.step = runs.end_step"""


RULE_HIT_COUNTS = f"""
    SELECT turbine_id, count(*) AS n_readings,
           count(*) FILTER (power_deviation < -500) AS n_underperformance,
           count(*) FILTER (lv_activepower_kw < -10) AS n_negative_power,
           count(*) FILTER (power_delta < -1000) AS n_sudden_drop,
           count(*) FILTER (anomaly = 1) AS n_anomalies,
           n_anomalies / n_readings AS anomaly_rate
    FROM ({LABELLED_FEATURES})
    GROUP BY turbine_id"""

ANOMALY_SEGMENTS = anomaly_segments_sql(LABELLED_FEATURES)

RULE_LIMIT_SWEEP = f"""
    WITH limits AS (
        FROM (VALUES (-250), (-500), (-1000)) AS d(deviation_limit),
             (VALUES (-5), (-10), (-20)) AS p(power_limit),
             (VALUES (-500), (-1000), (-2000)) AS s(delta_limit)
    ),
    judged AS (
        SELECT deviation_limit, power_limit, delta_limit, turbine_id,
               power_deviation < deviation_limit OR lv_activepower_kw < power_limit OR power_delta < delta_limit AS hit,
               lag(hit) OVER (
                   PARTITION BY deviation_limit, power_limit, delta_limit, turbine_id ORDER BY step) AS after_hit
        FROM limits LEFT JOIN ({LABELLED_FEATURES}) ON true
    )
    SELECT deviation_limit, power_limit, delta_limit, count(*) FILTER (hit) AS n_anomalies,
           count(DISTINCT turbine_id) FILTER (hit) AS n_turbines, count(*) FILTER (after_hit AND NOT hit) AS n_segments
    FROM judged
    GROUP BY ALL"""

USABLE_FAULT_ENTRIES = """
    SELECT DISTINCT fault_id, turbine_id,
           make_timestamp(epoch_us(started_at)) AS started_at, make_timestamp(epoch_us(ended_at)) AS ended_at
    FROM fault_log
    WHERE turbine_id IS NOT NULL AND started_at < ended_at"""

FAULT_LABELS = f"""
    SELECT reading_id, reading.turbine_id, timestamp, (count(entry.fault_id) > 0)::INT AS fault,
           count(entry.fault_id) AS n_entries, first(entry.fault_id ORDER BY started_at, entry.fault_id) AS fault_id
    FROM ({DISTINCT_READINGS}) AS reading
    LEFT JOIN ({USABLE_FAULT_ENTRIES}) AS entry
        ON entry.turbine_id = reading.turbine_id AND started_at <= timestamp AND timestamp < ended_at
    WHERE timestamp IS NOT NULL
    GROUP BY ALL"""

RULE_LABEL_AGREEMENT = f"""
    WITH fired AS (
        SELECT rule, fault = 1 AS faulty,
               CASE rule WHEN 'underperformance' THEN power_deviation < -500
                         WHEN 'negative_power' THEN lv_activepower_kw < -10
                         WHEN 'sudden_drop' THEN power_delta < -1000
                         ELSE anomaly = 1 END AS fires
        FROM (VALUES ('underperformance'), ('negative_power'), ('sudden_drop'), ('any')) AS rules(rule)
        LEFT JOIN (FROM ({LABELLED_FEATURES}) JOIN ({FAULT_LABELS}) USING (reading_id)) ON true
    )
    SELECT rule, count(*) FILTER (fires AND faulty) AS tp, count(*) FILTER (fires AND NOT faulty) AS fp,
           count(*) FILTER (NOT fires AND faulty) AS fn, count(*) FILTER (NOT fires AND NOT faulty) AS tn,
           tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
    FROM fired
    GROUP BY rule"""
