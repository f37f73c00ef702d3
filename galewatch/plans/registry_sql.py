"""DuckDB SQL equivalents of the model registry jobs."""

from galewatch.plans.evaluation_sql import ranking_metrics_sql
from galewatch.plans.features_sql import LABELLED_FEATURES
from galewatch.plans.scoring_sql import (
    FOREST_SCORES,
    PRODUCTION_FOREST,
    forest_scores_sql,
)

_VERSIONS_WITH_SIZES = """
    SELECT *,
           (SELECT count(*) FROM forest_trees WHERE model_id = entry.model_id) AS n_trees,
           (SELECT coalesce(sum(len(nodes)), 0)::BIGINT FROM forest_trees WHERE model_id = entry.model_id) AS n_nodes,
           (SELECT coalesce(sum(len(weights)), 0)::BIGINT FROM network_weights WHERE model_id = entry.model_id)
               AS n_weights
    FROM model_versions AS entry"""

NEWEST_MODELS_BY_STAGE = f"""
    SELECT model_name, stage, model_id, model_version, means, scales, cutoff, n_trees, n_nodes, n_weights
    FROM ({_VERSIONS_WITH_SIZES})
    QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name, stage)"""

FORESTS_AFTER_RECALIBRATION = f"""
    WITH forests AS (FROM ({_VERSIONS_WITH_SIZES}) WHERE model_name = 'forest')
    SELECT model_version, stage, false AS is_new, cutoff, means, scales, n_trees, n_nodes FROM forests
    UNION ALL
    SELECT (SELECT max(model_version) + 1 FROM forests), 'None', true, new_cutoff, means, scales, n_trees, n_nodes
    FROM forests, (SELECT quantile_cont(score, 0.95) AS new_cutoff FROM ({FOREST_SCORES}))
    WHERE model_id = (SELECT model_id {PRODUCTION_FOREST}) AND new_cutoff IS NOT NULL"""

_LIVE_FORESTS = (
    "FROM model_versions WHERE model_name = 'forest' AND stage <> 'Archived'"
)
_CANDIDATE_POINTS = f"""
    SELECT model_version, round(score, 9) AS score, anomaly AS verdict
    FROM ({forest_scores_sql(LABELLED_FEATURES, "reading_id", _LIVE_FORESTS)})"""

STAGES_AFTER_PROMOTION = f"""
    WITH candidates AS MATERIALIZED ({ranking_metrics_sql(_CANDIDATE_POINTS, "model_version")})
    SELECT model_version, stage AS old_stage,
           CASE WHEN model_version = winner THEN 'Production'
                WHEN stage = 'Production' AND winner IS NOT NULL THEN 'Archived'
                ELSE stage END AS new_stage,
           pr_auc
    FROM model_versions LEFT JOIN candidates USING (model_version),
         (SELECT first(model_version ORDER BY pr_auc DESC, model_version DESC) AS winner FROM candidates)
    WHERE model_name = 'forest'"""
