"""Tests that restarted jobs produce the same results as uninterrupted runs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from galewatch.plans import (
    backfill,
    backfill_sql,
    features,
    registry,
    serving_sql,
    streams_sql,
)
from galewatch.session import session_setting
from galewatch.sources.tables import BATCH_BYTES_SETTING, read_feed_stream, read_table
from galewatch.storage.model_store import ModelRegistry
from galewatch.streaming.live import AnomalySegmentJob
from galewatch.streaming.replay import replay
from galewatch.streaming.requests import RequestScoringJob
from galewatch.streaming.revised import FeatureTableRefreshJob, HourlyRuleCountJob
from tests.comparing import assert_same_rows, run_sql
from tests.making import at, record_calls, interrupted, format_slot_time, write_tables


@pytest.mark.parametrize(
    ("n_deliveries", "n_parts", "n_batches"), [(1, 1, 1), (None, 1, 3), (None, 20, 20)]
)
def test_batch_count_scales_with_input_size(
    spark, data_dir, output, n_deliveries, n_parts, n_batches
):
    job = RequestScoringJob(
        spark, output, ModelRegistry.from_tables(spark, data_dir).load_forest()
    )
    n_bytes = Path(data_dir, "scoring_requests.parquet").stat().st_size
    with session_setting(spark, BATCH_BYTES_SETTING, n_bytes // n_parts + 1):
        replay(spark, data_dir, "scoring_requests", job, n_deliveries)
    assert len(list(Path(output).glob("records/batch=*"))) == n_batches
    assert_same_rows(job.records.read(), run_sql(serving_sql.SCORED_RECORDS, data_dir))


def test_file_backlog_is_processed_in_bounded_batches(
    spark, data_dir, tmp_path, output
):
    job = HourlyRuleCountJob(spark, output)
    landing_dir = str(tmp_path / "landing")
    read_table(spark, data_dir, "scada_readings").repartition(3).write.parquet(
        landing_dir
    )
    with session_setting(spark, BATCH_BYTES_SETTING, 1):
        job.catch_up(read_feed_stream(spark, landing_dir, "scada_readings"))
    assert len(list(Path(output).glob("table/commit=*"))) == 3
    assert_same_rows(
        job.table.read(), run_sql(streams_sql.HOURLY_RULE_COUNTS, data_dir)
    )


def test_feature_refresh_handles_out_of_order_readings(
    spark, data_dir, tmp_path, output
):
    job = FeatureTableRefreshJob(spark, output)
    landing_dir = str(tmp_path / "landing")
    feed_df = read_table(spark, data_dir, "scada_readings").withColumn(
        "lot", F.pmod(F.hash("reading_id"), F.lit(1000))
    )
    # Write most readings first, then late arrivals scattered through the series, then only duplicates.
    for predicate in ("lot >= 12", "lot BETWEEN 2 AND 14", "lot < 2", "lot > 500"):
        feed_df.where(predicate).write.mode("append").parquet(landing_dir)
        job.catch_up(read_feed_stream(spark, landing_dir, "scada_readings"))
    assert_same_rows(
        job.features.read(), run_sql(streams_sql.CURRENT_FEATURES, data_dir)
    )


def test_open_segment_persists_across_batches_without_its_turbine(
    spark, data_dir, tmp_path, output
):
    def make_reading(turbine, slot, power):
        return (
            100 * turbine + slot,
            turbine,
            format_slot_time(slot),
            5.0,
            power,
            0.0,
            90.0,
            at(slot),
        )

    batches = [
        [make_reading(1, 0, 0.0), make_reading(1, 1, -20.0)],
        [make_reading(2, 2, 0.0)],
        [make_reading(1, 3, -50.0), make_reading(1, 4, -30.0)],
        [make_reading(1, 5, 0.0), make_reading(1, 6, -20.0)],
    ]
    job = AnomalySegmentJob(spark, output)
    landing_dir = str(tmp_path / "landing")
    segment_counts = []
    for batch_id, batch in enumerate(batches):
        batch_dir = write_tables(
            tmp_path / f"delivery-{batch_id}", data_dir, scada_readings=batch
        )
        read_table(spark, batch_dir, "scada_readings").write.mode("append").parquet(
            landing_dir
        )
        job.catch_up(read_feed_stream(spark, landing_dir, "scada_readings"))
        segment_counts.append(job.segments.read().count())
    assert segment_counts == [0, 0, 0, 1]
    expected = {
        "turbine_id": 1,
        "started_at": at(1),
        "ended_at": at(5),
        "n_readings": 3,
        "min_power_deviation": -50.0,
    }
    assert_same_rows(job.segments.read(), [expected])


def test_resumed_backfill_reprocesses_at_most_one_month(
    spark, data_dir, output, monkeypatch
):
    def get_files_by_month():
        return {
            path.parent.name: path.name
            for path in Path(output).glob("monthly_scores/scores/*/*.parquet")
        }

    with interrupted(backfill.MonthlyScoreStore, "rewrite", on_call=3, afterwards=True):
        backfill.backfill_forest_scores(spark, data_dir, output)
    before = get_files_by_month()
    feature_calls = record_calls(monkeypatch, backfill, "feed_features")
    summary_df = backfill.backfill_forest_scores(spark, data_dir, output)
    assert_same_rows(summary_df, run_sql(backfill_sql.MONTHLY_SCORE_SUMMARY, data_dir))
    after = get_files_by_month()
    assert [before[month] == after[month] for month in sorted(before)] == [
        True,
        True,
        False,
    ] and not feature_calls

    store = backfill.MonthlyScoreStore(spark, f"{output}/monthly_scores")
    month = summary_df.first().month_start
    n_rows = store.read().count()
    model = ModelRegistry.from_tables(spark, data_dir).load_forest()
    store.rewrite(features.feed_features(spark, data_dir), model, [month])
    assert store.read().count() == n_rows
    assert {name for name, _ in get_files_by_month().items() ^ after.items()} == {
        f"month_start={month}"
    }
