"""DuckDB reference queries for the jobs that score with a saved isolation forest."""

from galewatch.plans.evaluation_sql import evaluation_report_sql
from galewatch.plans.features_sql import (
    FEATURE_NAMES,
    FEATURE_VECTOR,
    LABELLED_FEATURES,
)
from galewatch.plans.labels_sql import FAULT_LABELS, USABLE_FAULT_ENTRIES


def latest_forest_sql(stage: str) -> str:
    return f"FROM model_versions WHERE model_name = 'forest' AND stage = '{stage}' ORDER BY model_version DESC LIMIT 1"


PRODUCTION_FOREST = latest_forest_sql("Production")


def _average_path_length_sql(n: str) -> str:
    return f"""CASE WHEN {n} <= 1 THEN 0 WHEN {n} = 2 THEN 1
                    ELSE 2 * (ln({n} - 1) + 0.5772156649) - 2 * ({n} - 1) / {n} END"""


def forest_scores_sql(
    source_sql: str, key_columns: str, models_sql: str = PRODUCTION_FOREST
) -> str:
    """Build SQL that scores each row with each model, adding ``model_version``, ``vector``, ``score`` and ``flag``."""
    return f"""
    WITH RECURSIVE models AS ({models_sql}),
    nodes AS MATERIALIZED (
        SELECT model_id, tree_no, unnest(nodes, recursive := true) FROM forest_trees SEMI JOIN models USING (model_id)
    ),
    inputs AS MATERIALIZED (
        SELECT given.*, model_id, model_version, cutoff,
               list_transform({FEATURE_VECTOR}, lambda value, i: (value - means[i]) / scales[i]) AS vector
        FROM ({source_sql}) AS given, models
    ),
    walk AS (
        SELECT {key_columns}, model_id, vector, tree_no, n_rows AS root_rows, node_id
        FROM inputs JOIN nodes USING (model_id)
        WHERE node_id = 1
        UNION ALL
        SELECT {key_columns}, model_id, vector, tree_no, root_rows, 2 * node_id + (vector[slot + 1] > split)::INT
        FROM walk JOIN nodes USING (model_id, tree_no, node_id)
        WHERE slot IS NOT NULL
    ),
    scores AS (
        SELECT {key_columns}, model_id,
               pow(2, -favg((depth + {_average_path_length_sql("n_rows")}) / {_average_path_length_sql("root_rows")})) AS score
        FROM walk JOIN nodes USING (model_id, tree_no, node_id)
        WHERE slot IS NULL
        GROUP BY ALL
    )
    SELECT *, (score > cutoff)::INT AS flag FROM inputs JOIN scores USING ({key_columns}, model_id)"""


_SCORED_READINGS = forest_scores_sql(LABELLED_FEATURES, "reading_id")

FOREST_SCORES = f"""
    SELECT reading_id, turbine_id, step, timestamp, anomaly, model_version, score, flag FROM ({_SCORED_READINGS})"""

TOP_ANOMALIES = f"""
    SELECT turbine_id, rank::INT AS rank, reading_id, timestamp, score, flag, anomaly,
           {FEATURE_NAMES}[place] AS top_feature, vector[place] AS top_value
    FROM (
        SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY round(score, 9) DESC, step) AS rank,
               list_transform(vector, lambda value: round(abs(value), 9)) AS sizes,
               list_position(sizes, list_max(sizes)) AS place
        FROM ({_SCORED_READINGS})
    )
    WHERE rank <= 10"""

ALARM_EPISODES = f"""
    SELECT turbine_id, min(step) AS start_step, max(step) + 1 AS end_step, min(timestamp) AS first_at,
           max(timestamp) AS last_at, bool_or(step = last_step) AS still_open, max(score) AS peak_score,
           count(*) FILTER (anomaly = 1) AS n_anomalies
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY turbine_id, flag ORDER BY step) AS run,
               max(step) OVER (PARTITION BY turbine_id) AS last_step
        FROM ({FOREST_SCORES})
    )
    WHERE flag = 1
    GROUP BY turbine_id, run"""

FAULT_DETECTION_DELAYS = f"""
    SELECT fault_id, entry.turbine_id, count(step) AS n_readings, count(*) FILTER (flag = 1) AS n_flagged,
           min(timestamp) FILTER (flag = 1) AS detected_at, min(step) FILTER (flag = 1) - min(step) AS latency_steps,
           (epoch_us(detected_at) - epoch_us(started_at)) / 60e6 AS delay_minutes
    FROM ({USABLE_FAULT_ENTRIES}) AS entry
    LEFT JOIN ({FOREST_SCORES}) AS reading
        ON entry.turbine_id = reading.turbine_id AND started_at <= timestamp AND timestamp < ended_at
    GROUP BY fault_id, entry.turbine_id, started_at"""

_POINTS_BY_LABELS = f"""
    SELECT unnest(['rules', 'fault_log']) AS labels, unnest([anomaly, fault]) AS verdict,
           turbine_id, step, round(score, 9) AS score
    FROM ({FOREST_SCORES}) JOIN ({FAULT_LABELS}) USING (reading_id, turbine_id)"""

FOREST_FAULT_EVALUATION = evaluation_report_sql(_POINTS_BY_LABELS, "labels")
