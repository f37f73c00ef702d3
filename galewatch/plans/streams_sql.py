"""DuckDB reference queries for the streaming jobs' output tables after all input has been processed."""

from galewatch.columns import CORE_MEASURES
from galewatch.plans.features_sql import (
    DISTINCT_READINGS,
    LABELLED_FEATURES,
    unpivot_features_sql,
    labelled_features_sql,
)
from galewatch.plans.ingestion_sql import CSV_READINGS
from galewatch.plans.labels_sql import anomaly_segments_sql
from galewatch.plans.quality_sql import TIMED_READINGS
from galewatch.plans.scoring_sql import forest_scores_sql
from galewatch.plans.serving_sql import ANSWERS, COMPLETE_RECORDS, REQUESTS

CSV_LEDGER = f"""
    SELECT file_id, turbine_id, count(*) AS n_rows, count(*) - count(timestamp) AS n_bad_time,
           count(*) FILTER (coalesce(isnan({" + ".join(CORE_MEASURES)}), true)) AS n_incomplete,
           min(timestamp) AS first_at, max(timestamp) AS last_at
    FROM ({CSV_READINGS})
    GROUP BY ALL"""

CURRENT_FEATURES = f"SELECT * EXCLUDE (step) FROM ({LABELLED_FEATURES})"

HOURLY_RULE_COUNTS = f"""
    SELECT turbine_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS n_readings,
           count(*) FILTER (lv_activepower_kw - theoretical_power_curve_kwh < -500) AS n_underperformance,
           count(*) FILTER (lv_activepower_kw < -10) AS n_negative_power, avg(lv_activepower_kw) AS mean_power
    FROM ({TIMED_READINGS})
    GROUP BY ALL"""

_ACCEPTED_READINGS = f"""
    FROM ({DISTINCT_READINGS})
    WHERE timestamp IS NOT NULL
    QUALIFY coalesce(timestamp > max(timestamp) OVER (
        PARTITION BY turbine_id ORDER BY received_at, timestamp, reading_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)"""

ACCEPTED_FEATURES = labelled_features_sql(_ACCEPTED_READINGS)

FOREST_ALERTS = f"""
    SELECT reading_id, turbine_id, timestamp, received_at, score, anomaly
    FROM ({forest_scores_sql(ACCEPTED_FEATURES, "reading_id")})
    JOIN (SELECT reading_id, received_at FROM ({DISTINCT_READINGS})) USING (reading_id)
    WHERE flag = 1"""

CLOSED_SEGMENTS = f"""
    SELECT turbine_id, started_at, ended_at, end_step - start_step AS n_readings, min_power_deviation
    FROM ({anomaly_segments_sql(ACCEPTED_FEATURES)})"""

SERVED_STATISTICS = f"""
    SELECT slot, feature, count(*) AS n_rows, avg(value) AS mean,
           if(min(value) = max(value), 1, stddev_pop(value)) AS scale, min(value) AS min_value, max(value) AS max_value
    FROM ({unpivot_features_sql(COMPLETE_RECORDS)})
    GROUP BY ALL"""

DAILY_TRAFFIC = f"""
    SELECT caller, make_timestamp(epoch_us(received_at))::DATE AS day, count(*) AS n_requests,
           count(*) FILTER (status = 'rejected') AS n_rejected,
           coalesce(sum(list_count(scores)), 0)::BIGINT AS n_scored,
           coalesce(sum(len(scores) - list_count(scores)), 0)::BIGINT AS n_unscored,
           coalesce(sum(list_sum(anomalies)), 0)::BIGINT AS n_flagged,
           n_flagged / nullif(n_scored, 0) AS flag_rate, sum(list_sum(scores)) / nullif(n_scored, 0) AS mean_score
    FROM ({REQUESTS}) JOIN ({ANSWERS}) USING (request_id)
    GROUP BY caller, day"""
