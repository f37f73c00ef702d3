"""Streaming jobs on the live feed that accept out-of-order readings and update their tables as late data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.columns import POWER
from galewatch.functions.clock import HOUR, truncate_timestamp
from galewatch.functions.numeric import nan_to_null
from galewatch.functions.rules import (
    RuleThresholds,
    power_deviation,
    build_rule_conditions,
)
from galewatch.operators.features import FeatureSettings
from galewatch.operators.incremental import (
    ReadingHistory,
    feature_store,
    revised_readings,
)
from galewatch.sources.tables import prepare_readings
from galewatch.storage.workspace import stage
from galewatch.streaming.job import StreamAggregationJob, StreamJob, deduplicate_stream


class FeatureTableRefreshJob(StreamJob):
    """Incrementally updates the labelled feature table to match a full rebuild from all readings so far.

    An arbitrarily late reading can change subsequent rows, so the job's state is the full history. It is
    stored as a table, from which each micro-batch reads only the days around its own readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: FeatureSettings = FeatureSettings(),
    ):
        super().__init__(output)
        self.settings = settings
        self.features = feature_store(spark, f"{output}/features")
        self.history = ReadingHistory(spark, f"{output}/history")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = stage(
            revised_readings(
                prepare_readings(batch), self.history, batch_id, self.settings
            )
        )
        self.features.merge(updates, deleted=F.isnotnull("drop_reason"))
        self.history.add(updates.where("is_new"), batch_id)


class HourlyRuleCountJob(StreamAggregationJob):
    """Counts matches of the two stateless rules, underperformance and negative power, per turbine and hour."""

    schema = (
        "turbine_id bigint, hour_start timestamp, n_readings bigint, n_underperformance bigint, "
        "n_negative_power bigint, mean_power double"
    )
    key = ("turbine_id", "hour_start")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        limits: RuleThresholds = RuleThresholds(),
    ):
        super().__init__(spark, output)
        self.limits = limits

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour = truncate_timestamp("timestamp", HOUR).alias("hour_start")
        deviation = power_deviation().alias("power_deviation")
        readings = prepare_readings(stream).select(
            "reading_id", "turbine_id", hour, POWER, deviation
        )
        conditions = build_rule_conditions(self.limits)
        return (
            deduplicate_stream(readings, "reading_id")
            .where("hour_start IS NOT NULL")
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("n_readings"),
                *(
                    F.count_if(conditions[rule]).alias(f"n_{rule}")
                    for rule in ("underperformance", "negative_power")
                ),
                F.avg(nan_to_null(POWER)).alias("mean_power"),
            )
        )
