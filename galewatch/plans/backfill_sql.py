"""DuckDB SQL reference implementation of the backfill summary."""

from galewatch.plans.scoring_sql import FOREST_SCORES

MONTHLY_SCORE_SUMMARY = f"""
    SELECT turbine_id, date_trunc('month', timestamp)::DATE AS month_start, model_version, count(*) AS n_scored,
           count(*) FILTER (flag = 1) AS n_flagged, avg(score) AS mean_score, max(score) AS max_score
    FROM ({FOREST_SCORES})
    GROUP BY ALL"""
