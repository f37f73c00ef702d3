"""DuckDB reference queries for the run tracking jobs."""

from galewatch.plans.evaluation_sql import EVALUATION_REPORT

EPOCH_LOSS = """
    SELECT run_id, epoch_no, count(*) AS n_batches, avg(loss) AS train_loss
    FROM (
        FROM batch_losses
        WHERE loss IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_id, epoch_no, batch_no ORDER BY logged_at DESC, loss DESC) = 1
    )
    GROUP BY ALL"""

RUN_METRICS = f"""
    SELECT 'evaluation:' || detector AS run_name, metric, 0 AS step, value
    FROM ({EVALUATION_REPORT}) UNPIVOT INCLUDE NULLS (
        value FOR metric IN (pr_auc, roc_auc, best_f1, best_threshold, point_adjusted_f1, avg_detection_latency_steps))
    UNION ALL
    SELECT 'training:' || run_id, 'train_loss', epoch_no, train_loss FROM ({EPOCH_LOSS})"""
