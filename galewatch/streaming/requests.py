"""Streaming jobs for scoring requests. Requests are deduplicated by ID, however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.models.forest import Forest
from galewatch.operators.serving import (
    REJECTED_REQUESTS_SCHEMA,
    answer_requests,
    aggregate_daily_traffic,
    rejected_requests,
    explode_scored_records,
    compute_serving_statistics,
)
from galewatch.sources.requests import get_complete_records
from galewatch.storage.batch_table import BatchTable
from galewatch.storage.workspace import stage
from galewatch.streaming.job import StreamAggregationJob, StreamJob, deduplicate_stream

SCORED_RECORDS_SCHEMA = (
    "request_id bigint, pos int, model_version int, score double, flag int"
)


class RequestScoringJob(StreamJob):
    """Appends scored records from accepted requests to ``records``, and rejected requests to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str, forest: Forest):
        super().__init__(output)
        self.forest = forest
        self.records = BatchTable(spark, f"{output}/records", SCORED_RECORDS_SCHEMA)
        self.quarantine = BatchTable(
            spark, f"{output}/quarantine", REJECTED_REQUESTS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return answer_requests(deduplicate_stream(stream, "request_id"), self.forest)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        responses = stage(batch)
        version = F.lit(self.forest.version).cast("int")
        self.quarantine.write(rejected_requests(responses), batch_id)
        self.records.write(
            explode_scored_records(responses).withColumn("model_version", version),
            batch_id,
        )


class ServingMonitorJob(StreamAggregationJob):
    """Aggregates daily request volume, rejections and flag rate per caller."""

    schema = (
        "caller string, day date, n_requests bigint, n_rejected bigint, n_scored bigint, n_unscored bigint, "
        "n_flagged bigint, flag_rate double, mean_score double"
    )
    key = ("caller", "day")

    def __init__(self, spark: SparkSession, output: str, forest: Forest):
        super().__init__(spark, output)
        self.forest = forest

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate_daily_traffic(
            answer_requests(deduplicate_stream(stream, "request_id"), self.forest)
        )


class ServingStatisticsJob(StreamAggregationJob):
    """Maintains running statistics of serving features. ``collect_scaler`` builds a scaler from the table."""

    schema = "slot int, feature string, n_rows bigint, mean double, scale double, min_value double, max_value double"
    key = ("slot",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_serving_statistics(
            get_complete_records(
                deduplicate_stream(stream.select("request_id", "payload"), "request_id")
            )
        )
