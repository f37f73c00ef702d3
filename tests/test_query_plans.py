"""Tests for physical plan properties that determine whether a job scales."""

import re
from pathlib import Path

import pytest

from galewatch.plans import features, labels, quality, registry
from tests.event_log import collect_executed_nodes


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [labels.rule_hit_counts, labels.anomaly_segments],
    ids=lambda job: job.__name__,
)
def test_short_series_are_shuffled_once(spark, data_dir, job):
    assert get_executed_plan(job(spark, data_dir)).count("Exchange") == 1


def test_long_series_is_scanned_twice_and_shuffled_once(
    spark, larger_data_dir, tmp_path
):
    nodes = collect_executed_nodes(
        spark, tmp_path, lambda: features.single_series_features(spark, larger_data_dir)
    )
    rows_per_scan = [
        node.metrics["number of output rows"]
        for node in nodes
        if re.match("FileScan.*date_time", node.text)
    ]
    assert len(rows_per_scan) == 2
    assert (
        sum(node.metrics.get("shuffle records written", 0) for node in nodes)
        < 1.2 * rows_per_scan[0]
    )


def test_unused_rolling_features_are_not_computed(spark, data_dir):
    assert not re.search(
        r"stddev|sum\(wind_speed",
        get_executed_plan(labels.rule_hit_counts(spark, data_dir)),
    )


def test_scans_prune_unused_columns(spark, data_dir):
    assert (
        "ReadSchema: struct<turbine_id:bigint,date_time:string>"
        in get_executed_plan(quality.cadence_gaps(spark, data_dir))
    )
