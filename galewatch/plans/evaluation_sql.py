"""DuckDB SQL equivalents of the evaluation jobs.

``points`` is a query that returns the ``group`` columns, ``turbine_id``, ``step``, ``score`` and ``verdict``.
"""

from galewatch.plans.features_sql import LABELLED_FEATURES

_SCORES = """
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(measured_at)) AS measured_at)
    FROM detector_scores
    WHERE isfinite(score)"""

_POINTS = f"""
    SELECT *, row_number() OVER (PARTITION BY detector, turbine_id ORDER BY measured_at, reading_id) - 1 AS step
    FROM ({_SCORES})
    WHERE verdict IN (0, 1)"""

_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"


def score_curve_sql(points: str, group: str) -> str:
    return f"""
    SELECT *, tp / (tp + fp) AS precision, coalesce(tp / nullif(max(tp) OVER whole, 0), 0) AS recall,
           fp / nullif(max(fp) OVER whole, 0) AS false_positive_rate,
           2 * precision * recall / (precision + recall + 1e-8) AS f1
    FROM (
        SELECT DISTINCT {group}, score + 0 AS threshold,
               count(*) FILTER (verdict = 1) OVER at_least AS tp, count(*) FILTER (verdict = 0) OVER at_least AS fp
        FROM ({points})
        WINDOW at_least AS (PARTITION BY {group} ORDER BY score DESC)
    )
    WINDOW whole AS (PARTITION BY {group})"""


def ranking_metrics_sql(points: str, group: str) -> str:
    """Build a query for average precision (step sum), ROC AUC (trapezoidal rule) and the best-F1 threshold."""
    return f"""
    SELECT {group}, max(tp + fp) AS n_points, max(tp) AS n_positives,
           sum(precision * (recall - recall_before)) AS pr_auc,
           if(max(tp) > 0, sum((false_positive_rate - rate_before) * (recall + recall_before) / 2), NULL) AS roc_auc,
           max(f1) AS best_f1, first(threshold ORDER BY f1 DESC, threshold) AS best_threshold
    FROM (
        SELECT *, lag(recall, 1, 0) OVER falling AS recall_before,
               lag(false_positive_rate, 1, 0) OVER falling AS rate_before
        FROM ({score_curve_sql(points, group)})
        WINDOW falling AS (PARTITION BY {group} ORDER BY threshold DESC)
    )
    GROUP BY ALL"""


def _point_adjustment_sql(
    points: str,
    ranking_metrics: str,
    group: str,
    inclusive: bool = False,
    close_trailing: bool = False,
) -> str:
    """Build a query that adds each point's flag, point-adjusted flag and the bounds of its run of equal verdicts."""
    return f"""
    SELECT *, min(step) OVER run AS start_step, max(step) OVER run + 1 AS end_step,
           min(step) FILTER (flag = 1) OVER run - start_step AS latency_steps,
           verdict = 1 AND ({close_trailing} OR end_step <= last_step) AS in_segment,
           if(in_segment AND latency_steps IS NOT NULL, 1, flag) AS adjusted_flag
    FROM (
        SELECT *, (score {">=" if inclusive else ">"} best_threshold)::INT AS flag,
               step - row_number() OVER (PARTITION BY {group}, turbine_id, verdict ORDER BY step) AS run_no,
               max(step) OVER (PARTITION BY {group}, turbine_id) AS last_step
        FROM ({points}) JOIN ({ranking_metrics}) USING ({group})
    )
    WINDOW run AS (PARTITION BY {group}, turbine_id, verdict, run_no)"""


def _confusion_counts_sql(flag_column: str) -> str:
    return f"""count(*) FILTER ({flag_column} = 1 AND verdict = 1) AS tp, count(*) FILTER ({flag_column} = 1 AND verdict = 0) AS fp,
           count(*) FILTER ({flag_column} = 0 AND verdict = 1) AS fn"""


def _adjusted_metrics_sql(adjusted_points: str, group: str) -> str:
    return f"""
    SELECT {group}, count(*) FILTER (in_segment AND step = start_step) AS n_segments,
           {_confusion_counts_sql("adjusted_flag")}, {_F1} AS point_adjusted_f1,
           coalesce(avg(latency_steps) FILTER (in_segment AND step = start_step), 'inf'::DOUBLE)
               AS avg_detection_latency_steps
    FROM ({adjusted_points})
    GROUP BY {group}"""


def evaluation_report_sql(points: str, group: str) -> str:
    return f"""
    WITH points AS MATERIALIZED ({points}), ranking AS ({ranking_metrics_sql("FROM points", group)})
    SELECT {group}, n_points, n_positives, n_segments, pr_auc, roc_auc, best_f1, best_threshold,
           point_adjusted_f1, avg_detection_latency_steps
    FROM ranking JOIN ({_adjusted_metrics_sql(_point_adjustment_sql("FROM points", "FROM ranking", group), group)}) USING ({group})"""


_RANKING_METRICS = ranking_metrics_sql(_POINTS, "detector")
_ADJUSTED_POINTS = _point_adjustment_sql(_POINTS, _RANKING_METRICS, "detector")

EVALUATION_REPORT = evaluation_report_sql(_POINTS, "detector")

EVALUATION_BY_TURBINE = evaluation_report_sql(_POINTS, "detector, turbine_id")

EVALUATION_MODES = " UNION ALL ".join(
    f"""
    SELECT detector, {inclusive} AS inclusive, {close_trailing} AS close_trailing, * EXCLUDE (detector)
    FROM ({_adjusted_metrics_sql(_point_adjustment_sql(_POINTS, _RANKING_METRICS, "detector", inclusive, close_trailing), "detector")})"""
    for inclusive in (False, True)
    for close_trailing in (False, True)
)

PRECISION_RECALL_CURVE = score_curve_sql(_POINTS, "detector")

POINT_ADJUSTED_FLAGS = f"SELECT detector, reading_id, turbine_id, step, verdict, flag, adjusted_flag FROM ({_ADJUSTED_POINTS})"

SEGMENT_LATENCY = f"""
    SELECT detector, turbine_id, start_step, end_step, arg_min(measured_at, step) AS started_at,
           count(*) FILTER (flag = 1) AS n_flagged, latency_steps,
           arg_min(measured_at, step) FILTER (flag = 1) AS detected_at
    FROM ({_ADJUSTED_POINTS})
    WHERE in_segment
    GROUP BY ALL"""

BEST_POINT_ADJUSTED_THRESHOLD = f"""
    WITH points AS MATERIALIZED (
        SELECT *, if(in_segment, max(score) OVER (PARTITION BY detector, turbine_id, start_step), score) AS deciding
        FROM ({_ADJUSTED_POINTS})
    ),
    tried AS (
        SELECT *, (deciding > threshold)::INT AS flagged
        FROM (SELECT DISTINCT detector, score + 0 AS threshold FROM points) JOIN points USING (detector)
    ),
    outcomes AS (
        SELECT detector, threshold, {_confusion_counts_sql("flagged")}, {_F1} AS point_adjusted_f1,
               count(*) FILTER (flagged = 1 AND in_segment AND step = start_step) AS n_detected
        FROM tried
        GROUP BY detector, threshold
    )
    SELECT detector, threshold, point_adjusted_f1, tp, fp, fn, n_detected
    FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY detector ORDER BY point_adjusted_f1 DESC, threshold) = 1"""

_TEST_POINTS = _point_adjustment_sql(
    "FROM points WHERE NOT tunes", "FROM tuned", "detector"
)

HOLDOUT_EVALUATION = f"""
    WITH points AS (
        SELECT *, step < 7 * count(*) OVER (PARTITION BY detector, turbine_id) // 10 AS tunes FROM ({_POINTS})
    ),
    tuned AS ({ranking_metrics_sql("FROM points WHERE tunes", "detector")}),
    plain AS (
        SELECT detector, count(*) AS n_test, {_confusion_counts_sql("flag")}, {_F1} AS test_f1
        FROM ({_TEST_POINTS})
        GROUP BY detector
    )
    SELECT detector, n_points AS n_tune, n_test, best_threshold AS threshold, best_f1 AS tune_f1,
           plain.tp, plain.fp, plain.fn, test_f1, point_adjusted_f1, avg_detection_latency_steps
    FROM tuned JOIN plain USING (detector) JOIN ({_adjusted_metrics_sql(_TEST_POINTS, "detector")}) USING (detector)"""

ALIGNED_POINT_SCORES = f"""
    SELECT detector, reading_id, feature.turbine_id, timestamp, step,
           row_number() OVER (PARTITION BY detector, feature.turbine_id ORDER BY step) - 1 AS point_no, anomaly, score
    FROM ({_SCORES}) JOIN ({LABELLED_FEATURES}) AS feature USING (reading_id)"""

CONTAMINATION_CUTOFFS = f"""
    WITH cutoffs AS (
        SELECT detector, contamination_pct, (100 - contamination_pct) * (len(sorted) - 1) AS hundredths,
               sorted[hundredths // 100 + 1] AS below, sorted[(hundredths + 99) // 100 + 1] AS above,
               below + (above - below) * (hundredths % 100 / 100) AS cutoff
        FROM (SELECT detector, list(score ORDER BY score) AS sorted FROM ({_SCORES}) GROUP BY ALL),
             (VALUES (1), (2), (5), (10)) AS rates(contamination_pct)
    )
    SELECT detector, contamination_pct, count(*) AS n_scores, cutoff, count(*) FILTER (score > cutoff) AS n_flagged,
           count(*) FILTER (score > cutoff AND verdict = 1) AS n_confirmed,
           count(*) FILTER (score <= cutoff AND verdict = 1) AS n_missed
    FROM ({_SCORES}) JOIN cutoffs USING (detector)
    GROUP BY ALL"""
