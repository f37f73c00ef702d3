"""Serving and monitoring of scoring requests. Everything except the reports supports both batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.columns import FEATURES
from galewatch.functions.arrays import evaluate_once
from galewatch.functions.clock import utc_date
from galewatch.functions.payloads import build_response_json
from galewatch.models.forest import Forest
from galewatch.operators.scaling import (
    Scaler,
    stddev_or_default,
    feature_name_for_slot,
    stable_mean,
)
from galewatch.sources.requests import with_records

REJECTED_REQUESTS_SCHEMA = "request_id bigint, caller string, received_at timestamp, payload string, reason string"

# A value whose absolute z-score exceeds this counts as extreme.
_EXTREME_Z_SCORE = 3


def answer_requests(requests: DataFrame, forest: Forest) -> DataFrame:
    """Score requests, adding ``n_records`` and either ``scores`` and ``anomalies`` or a rejection ``reason``.

    A record with a null feature gets null in both arrays. A request stays one row throughout, so its
    records keep their order without a shuffle. Only rejected requests keep their ``payload``.
    """
    if forest.scaler.features != FEATURES:
        raise ValueError(
            "requests carry the ten standard features, but the forest was fitted on others"
        )
    is_accepted = F.isnull("reason")
    return (
        with_records(requests)
        .withColumn("reason", evaluate_once(_rejection_reason()))
        .withColumn("payload", F.when(~is_accepted, F.col("payload")))
        .withColumn("n_records", F.coalesce(F.array_size("records"), F.lit(0)))
        .withColumn("scores", forest.score_lists(F.when(is_accepted, F.col("records"))))
        .withColumn("anomalies", F.transform("scores", forest.flag))
        .drop("records")
    )


def rejected_requests(results: DataFrame) -> DataFrame:
    return results.where("reason IS NOT NULL").select(
        "request_id", "caller", "received_at", "payload", "reason"
    )


def build_responses(results: DataFrame) -> DataFrame:
    """Build the JSON ``response`` for each accepted request."""
    body = build_response_json(F.col("anomalies"), F.col("scores"))
    return results.where("reason IS NULL").select("request_id", body.alias("response"))


def explode_scored_records(results: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per record, with its ``pos``, ``score`` and ``flag``."""
    records = results.select(
        "request_id",
        F.posexplode(F.arrays_zip("scores", "anomalies")).alias("pos", "record"),
    )
    return records.selectExpr(
        "request_id", "pos", "record.scores AS score", "record.anomalies AS flag"
    )


def aggregate_daily_traffic(results: DataFrame) -> DataFrame:
    """Aggregate requests, rejections, scored and unscored records, and the alarm rate per caller and UTC day."""
    scores = F.coalesce(F.array_compact("scores"), F.array())
    per_request = results.select(
        "caller",
        utc_date("received_at").alias("day"),
        "reason",
        F.size(scores).alias("n_scored"),
        F.coalesce(F.array_size("scores") - F.size(scores), F.lit(0)).alias(
            "n_unscored"
        ),
        F.coalesce(
            F.array_size(F.filter("anomalies", lambda flag: flag == 1)), F.lit(0)
        ).alias("n_flagged"),
        F.aggregate(scores, F.lit(0.0), lambda total, score: total + score).alias(
            "score_sum"
        ),
    )
    return per_request.groupBy("caller", "day").agg(
        F.count("*").alias("n_requests"),
        F.count("reason").alias("n_rejected"),
        *(F.sum(name).alias(name) for name in ("n_scored", "n_unscored", "n_flagged")),
        F.try_divide(F.sum("n_flagged"), F.sum("n_scored")).alias("flag_rate"),
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("mean_score"),
    )


def compute_serving_statistics(records: DataFrame) -> DataFrame:
    """Compute the scaler statistics and value range of each feature from complete records."""
    values = records.select(F.posexplode(F.array(*FEATURES)).alias("slot", "value"))
    return values.groupBy("slot").agg(
        feature_name_for_slot(),
        F.count("*").alias("n_rows"),
        stable_mean("value").alias("mean"),
        stddev_or_default("value", if_constant=1.0).alias("scale"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def compute_feature_drift(
    records: DataFrame, scaler: Scaler, group_col: str = "caller"
) -> DataFrame:
    """Measure the drift of complete records from the scaler's training data, per ``group_col`` and feature.

    Without drift, ``mean_shift`` is near 0 and ``spread_ratio`` near 1.
    """
    values = records.select(
        group_col, F.posexplode(scaler.vector()).alias("slot", "value")
    )
    return (
        values.groupBy(group_col, "slot")
        .agg(
            feature_name_for_slot(scaler.features),
            F.count("*").alias("n_values"),
            stable_mean("value").alias("mean_shift"),
            stddev_or_default("value", if_constant=0.0).alias("spread_ratio"),
            F.count_if(F.abs("value") > _EXTREME_Z_SCORE).alias("n_extreme"),
        )
        .drop("slot")
    )


def compare_forests(
    records: DataFrame, production: Forest, staging: Forest
) -> DataFrame:
    """Compare the flags and scores of two forests on complete records, per caller."""
    scored = records.select(
        "caller", production.score().alias("old"), staging.score().alias("new")
    )
    production_flag = production.flag(F.col("old")) == 1
    staging_flag = staging.flag(F.col("new")) == 1
    score_diff = F.abs(F.col("old") - F.col("new"))
    return scored.groupBy("caller").agg(
        F.count("*").alias("n_records"),
        F.count_if(production_flag & staging_flag).alias("n_both"),
        F.count_if(production_flag & ~staging_flag).alias("n_production_only"),
        F.count_if(~production_flag & staging_flag).alias("n_staging_only"),
        F.avg(score_diff).alias("mean_score_gap"),
        F.max(score_diff).alias("max_score_gap"),
    )


def _rejection_reason() -> Column:
    records = F.col("records")
    missing_features = F.filter(
        F.lit(list(FEATURES)),
        lambda _, index: F.forall(
            records, lambda record: F.isnull(F.get(record, index))
        ),
    )
    return (
        F.when(F.isnull("payload"), "no_payload")
        .when(records.isNull(), "malformed_payload")
        .when(F.size(records) == 0, "no_records")
        .when(
            F.size(missing_features) > 0,
            F.concat(F.lit("missing_features: "), F.array_join(missing_features, ", ")),
        )
    )
