"""Tests on small synthetic inputs with hand-calculated expected results."""

import json
import math

import pytest

from galewatch.columns import FEATURES
from galewatch.plans import evaluation, labels, quality, serving, tracking
from tests.comparing import assert_same_rows
from tests.making import NAN, at, format_slot_time, write_tables


def make_reading(reading_id, slot, power=1000.0, wind=5.0, expected=None):
    return (
        reading_id,
        1,
        format_slot_time(slot),
        wind,
        power,
        power if expected is None else expected,
        90.0,
        at(slot),
    )


def make_detector_scores(y_true, scores):
    return [
        (n, "d", 1, at(n), score, label)
        for n, (label, score) in enumerate(zip(y_true, scores, strict=True))
    ]


def fault(fault_id, start, end):
    return (fault_id, 1, at(start), at(end), None, None)


@pytest.fixture
def check(spark, data_dir, tmp_path):
    """Return a job output checker. The Production forest has one tree, which isolates high power one level earlier."""
    leaves = [(3, 1, None, None, 1), (4, 2, None, None, 1), (5, 2, None, None, 1)]
    nodes = [(1, 0, 1, 10.0, 2), (2, 1, 1, -99.0, 1), *leaves]
    tree = [
        dict(zip(("node_id", "depth", "slot", "split", "n_rows"), node))
        for node in nodes
    ]
    scaler = [5.0, 1000.0, *[0.0] * 8], [2.0, 100.0, *[1e9] * 8]
    models = {
        "forest_trees": [(1, 0, tree)],
        "model_versions": [(1, "forest", 1, "Production", at(0), *scaler, 0.4)],
    }

    def assert_job_output(job, expected, where="true", **tables):
        actual_df = job(
            spark, write_tables(tmp_path, data_dir, **models, **tables)
        ).where(where)
        assert_same_rows(
            actual_df,
            [dict(zip(actual_df.columns, row, strict=True)) for row in expected],
            1e-7,
        )

    return assert_job_output


def test_gap_requires_completely_empty_time_slot(check):
    readings = [make_reading(n, slot) for n, slot in enumerate([0, 1.9, 3, 3, 7.5])]
    check(
        quality.cadence_gaps,
        [(1, at(1.9), at(3), 11, 1), (1, at(3), at(7.5), 45, 3)],
        scada_readings=readings,
    )


def test_resampling_averages_non_missing_values(check):
    readings = [
        make_reading(1, 0, 100.0),
        make_reading(1, 0, 100.0),
        make_reading(2, 0.9, 400.0, NAN),
        make_reading(3, 2, NAN, None, 7.0),
    ]
    expected = [(1, at(0), 2, 5.0, 250.0, 250.0), (1, at(2), 1, None, None, 7.0)]
    check(quality.ten_minute_resample, expected, scada_readings=readings)


def test_fault_interval_includes_start_and_excludes_end(check):
    expected = [
        (0, 1, at(0), 0, 0, None),
        (1, 1, at(1), 1, 1, 9),
        (2, 1, at(2), 1, 2, 9),
        (3, 1, at(3), 1, 1, 4),
    ]
    faults = [fault(9, 1, 3), fault(4, 2, 9), fault(2, 3, 0)]
    check(
        labels.fault_log_labels,
        expected,
        scada_readings=[make_reading(n, n) for n in range(4)],
        fault_log=faults,
    )


def test_lower_threshold_flags_fewer_anomalies_and_can_split_segments(check):
    shortfalls = [0, 600, 300, 1000, 0, 1200]
    readings = [
        make_reading(n, n, expected=1000.0 + shortfall)
        for n, shortfall in enumerate(shortfalls)
    ]
    expected = [
        (-250, -10, -1000, 4, 1, 1),
        (-500, -10, -1000, 3, 1, 2),
        (-1000, -10, -1000, 1, 1, 0),
    ]
    check(
        labels.rule_limit_sweep,
        expected,
        "power_limit = -10 AND delta_limit = -1000",
        scada_readings=readings,
    )


def test_holdout_evaluation_uses_threshold_from_training_split(check):
    scores = make_detector_scores(
        [0, 1, 1, 0, 0, 0, 0, 1, 1, 0],
        [0.1, 0.9, 0.5, 0.6, 0.2, 0.1, 0.1, 0.5, 0.7, 0.8],
    )
    expected = [("d", 7, 3, 0.5, 4 / 5, 1, 1, 1, 2 / 4, 4 / 5, 1.0)]
    check(evaluation.holdout_threshold_evaluation, expected, detector_scores=scores)


def test_point_adjustment_detects_entire_segment_from_one_high_score(check):
    scores = make_detector_scores(
        [0, 1, 1, 1, 0, 1, 0, 0], [0.4, 0.1, 0.9, 0.1, 0.5, 0.3, 0.6, 0.2]
    )
    check(
        evaluation.best_point_adjusted_threshold,
        [("d", 0.6, 6 / 7, 3, 0, 1, 1)],
        detector_scores=scores,
    )


def test_feature_drift_is_standardised_with_model_scaler(check):
    records = [
        dict.fromkeys(FEATURES, 0) | {"wind_speed_m_s": wind}
        for wind in (5, 11, 17, None)
    ]
    requests = [(1, "app", at(0), json.dumps({"data": records}))] * 2
    expected = [("app", "wind_speed_m_s", 3, 3.0, math.sqrt(6), 1)]
    check(
        serving.request_feature_drift,
        expected,
        "feature = 'wind_speed_m_s'",
        scoring_requests=requests,
    )


def test_epoch_loss_deduplicates_batches_and_weights_them_equally(check):
    batches = [
        (0, 0, 128, 9.0),
        (0, 0, 128, 1.0),
        (0, 1, 2, 4.0),
        (0, 1, 2, None),
        (1, 0, 128, NAN),
    ]
    batch_losses = [(1, *batch, at(n)) for n, batch in enumerate(batches)]
    check(
        tracking.epoch_loss, [(1, 0, 2, 2.5), (1, 1, 1, NAN)], batch_losses=batch_losses
    )
