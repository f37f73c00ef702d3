"""DuckDB reference queries for the scoring request jobs."""

from galewatch.columns import FEATURES
from galewatch.plans.features_sql import unpivot_features_sql
from galewatch.plans.scoring_sql import (
    PRODUCTION_FOREST,
    latest_forest_sql,
    forest_scores_sql,
)


def _parse_number_sql(name: str) -> str:
    is_number = f"json_type(record, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"if({is_number}, try_cast(record ->> '$.{name}' AS DOUBLE), NULL) AS {name}"


REQUESTS = "SELECT DISTINCT * FROM scoring_requests"

_RECORDS = f"""
    SELECT request_id, caller, pos::INT AS pos, {", ".join(map(_parse_number_sql, FEATURES))},
           {" + ".join(FEATURES)} IS NOT NULL AS complete
    FROM (
        SELECT request_id, caller, unnest(range(len(records))) AS pos, unnest(records) AS record
        FROM (SELECT *, json_extract(if(json_valid(payload), payload, NULL), '$.data[*]') AS records FROM ({REQUESTS}))
        WHERE len(list_filter(records, lambda item: json_type(item) <> 'OBJECT')) = 0
    )"""

COMPLETE_RECORDS = f"FROM ({_RECORDS}) WHERE complete"

REQUEST_RECORDS = f"SELECT * EXCLUDE (caller) FROM ({_RECORDS})"

SCORED_RECORDS = f"""
    SELECT request_id, pos, (SELECT model_version {PRODUCTION_FOREST}) AS model_version, score, flag
    FROM (
        FROM ({_RECORDS})
        WHERE EXISTS ({PRODUCTION_FOREST})
        QUALIFY {" AND ".join(f"count({name}) OVER (PARTITION BY request_id) > 0" for name in FEATURES)}
    )
    LEFT JOIN ({forest_scores_sql(COMPLETE_RECORDS, "request_id, pos")}) USING (request_id, pos)"""

ANSWERS = f"""
    SELECT request_id, if(scores IS NULL, 'rejected', 'ok') AS status, coalesce(n_records, 0)::INT AS n_records,
           anomalies, scores
    FROM ({REQUESTS})
    LEFT JOIN (SELECT request_id, count(*) AS n_records FROM ({_RECORDS}) GROUP BY ALL) USING (request_id)
    LEFT JOIN (
        SELECT request_id, list(flag ORDER BY pos) AS anomalies, list(score ORDER BY pos) AS scores
        FROM ({SCORED_RECORDS})
        GROUP BY ALL
    ) USING (request_id)
    WHERE EXISTS ({PRODUCTION_FOREST})"""

FOREST_VERSION_COMPARISON = f"""
    SELECT production.caller, count(*) AS n_records,
           count(*) FILTER (production.flag = 1 AND staging.flag = 1) AS n_both,
           count(*) FILTER (production.flag > staging.flag) AS n_production_only,
           count(*) FILTER (production.flag < staging.flag) AS n_staging_only,
           avg(abs(production.score - staging.score)) AS mean_score_gap,
           max(abs(production.score - staging.score)) AS max_score_gap
    FROM ({forest_scores_sql(COMPLETE_RECORDS, "request_id, pos")}) AS production
    JOIN ({forest_scores_sql(COMPLETE_RECORDS, "request_id, pos", latest_forest_sql("Staging"))}) AS staging USING (request_id, pos)
    GROUP BY ALL"""

FEATURE_DRIFT = f"""
    SELECT caller, feature, count(*) AS n_values, avg(standardised) AS mean_shift,
           stddev_pop(standardised) AS spread_ratio, count(*) FILTER (abs(standardised) > 3) AS n_extreme
    FROM (
        SELECT caller, feature, (value - means[slot + 1]) / scales[slot + 1] AS standardised
        FROM ({unpivot_features_sql(COMPLETE_RECORDS)}), ({PRODUCTION_FOREST})
    )
    GROUP BY ALL"""
