"""Jobs that replay an input table through a streaming job and return its output table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from galewatch.operators.incremental import STORED_FEATURES
from galewatch.plans.results import output_schema
from galewatch.sources.archive import restore_exports
from galewatch.sources.csv_files import stream_lines
from galewatch.sources.tables import read_table
from galewatch.storage.model_store import ModelNotFoundError, open_registry
from galewatch.storage.workspace import new_staging_path
from galewatch.streaming.csv_ingest import LEDGER_SCHEMA, CsvIngestJob
from galewatch.streaming.live import (
    ALERTS_SCHEMA,
    ERRORS_SCHEMA,
    SEGMENTS_SCHEMA,
    AnomalySegmentJob,
    ForestAlertJob,
    ReconstructionErrorJob,
)
from galewatch.streaming.replay import MIN_DELIVERIES, replay
from galewatch.streaming.requests import (
    SCORED_RECORDS_SCHEMA,
    RequestScoringJob,
    ServingStatisticsJob,
    ServingMonitorJob,
)
from galewatch.streaming.revised import FeatureTableRefreshJob, HourlyRuleCountJob

_MAX_FILES_PER_BATCH = 100_000


@output_schema(LEDGER_SCHEMA)
def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive in a landing folder and return the per-file ingestion ledger."""
    folder = _get_job_folder(spark, output, "stream_csv_ingest")
    exports_df = read_table(spark, data_dir, "scada_exports")
    job = CsvIngestJob(spark, folder, restore_exports(exports_df, f"{folder}/landing"))
    files_per_batch = min(
        math.ceil(exports_df.count() / MIN_DELIVERIES) or 1, _MAX_FILES_PER_BATCH
    )
    job.catch_up(stream_lines(spark, job.landing, files_per_batch))
    return job.ledger.read()


@output_schema(STORED_FEATURES)
def stream_labelled_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the feature table incrementally, recomputing rows whose window frames include late readings."""
    job = FeatureTableRefreshJob(
        spark, _get_job_folder(spark, output, "stream_labelled_features")
    )
    replay(spark, data_dir, "scada_readings", job)
    return job.features.read()


@output_schema(HourlyRuleCountJob.schema)
def stream_hourly_rule_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly counts of underperformance and negative power per turbine."""
    job = HourlyRuleCountJob(
        spark, _get_job_folder(spark, output, "stream_hourly_rule_counts")
    )
    replay(spark, data_dir, "scada_readings", job)
    return job.table.read()


@output_schema(ALERTS_SCHEMA, empty_on=ModelNotFoundError)
def stream_forest_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_store: str | None = None,
) -> DataFrame:
    """Score the raw feed with the Production forest and emit alerts, which are never retracted."""
    forest = open_registry(spark, data_dir, model_store).load_forest()
    job = ForestAlertJob(
        spark, _get_job_folder(spark, output, "stream_forest_alerts"), forest
    )
    replay(spark, data_dir, "scada_readings", job)
    return job.alerts.read()


@output_schema(ERRORS_SCHEMA, empty_on=ModelNotFoundError)
def stream_reconstruction_errors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_store: str | None = None,
) -> DataFrame:
    """Score each turbine's latest sequence with the Production autoencoder as readings arrive."""
    model = open_registry(spark, data_dir, model_store).load_autoencoder()
    job = ReconstructionErrorJob(
        spark, _get_job_folder(spark, output, "stream_reconstruction_errors"), model
    )
    replay(spark, data_dir, "scada_readings", job)
    return job.errors.read()


@output_schema(SEGMENTS_SCHEMA)
def stream_anomaly_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each segment of consecutive rule-based anomalies as soon as a normal reading closes it."""
    job = AnomalySegmentJob(
        spark, _get_job_folder(spark, output, "stream_anomaly_segments")
    )
    replay(spark, data_dir, "scada_readings", job)
    return job.segments.read()


@output_schema(SCORED_RECORDS_SCHEMA, empty_on=ModelNotFoundError)
def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_store: str | None = None,
) -> DataFrame:
    """Score incoming requests with the Production forest, processing each record exactly once."""
    forest = open_registry(spark, data_dir, model_store).load_forest()
    job = RequestScoringJob(
        spark, _get_job_folder(spark, output, "stream_score_requests"), forest
    )
    replay(spark, data_dir, "scoring_requests", job)
    return job.records.read()


@output_schema(ServingStatisticsJob.schema)
def stream_scaler_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running means and scales of request features to refresh a scaler without rereading history."""
    job = ServingStatisticsJob(
        spark, _get_job_folder(spark, output, "stream_scaler_statistics")
    )
    replay(spark, data_dir, "scoring_requests", job)
    return job.table.read()


@output_schema(ServingMonitorJob.schema, empty_on=ModelNotFoundError)
def stream_serving_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_store: str | None = None,
) -> DataFrame:
    """Track each caller's daily volume, rejections and alarm rate while requests are scored."""
    forest = open_registry(spark, data_dir, model_store).load_forest()
    job = ServingMonitorJob(
        spark, _get_job_folder(spark, output, "stream_serving_monitor"), forest
    )
    replay(spark, data_dir, "scoring_requests", job)
    return job.table.read()


def _get_job_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return a per-job folder, since each stream needs its own checkpoint even when the output folder is shared."""
    return f"{output}/{job_name}" if output else new_staging_path(spark, job_name)
