"""Batch jobs that process the scoring requests table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.columns import FEATURES, build_double_schema
from galewatch.operators.serving import (
    answer_requests,
    compare_forests,
    compute_feature_drift,
    rejected_requests,
    build_responses,
)
from galewatch.plans.results import output_schema
from galewatch.sources.requests import (
    get_complete_records,
    explode_records,
    read_distinct_requests,
)
from galewatch.storage.model_store import STAGING, ModelNotFoundError, open_registry
from galewatch.storage.workspace import new_staging_path, stage, write_table


@output_schema(
    f"request_id bigint, pos int, {build_double_schema(FEATURES)}, complete boolean"
)
def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON scoring requests into typed feature rows, each with its position in the payload."""
    return explode_records(read_distinct_requests(spark, data_dir))


@output_schema(
    "request_id bigint, status string, n_records int, anomalies array<int>, scores array<double>",
    empty_on=ModelNotFoundError,
)
def score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_store: str | None = None,
) -> DataFrame:
    """Score each request with the Production forest, write JSON responses and quarantine invalid requests."""
    forest = open_registry(spark, data_dir, model_store).load_forest()
    results_df = stage(answer_requests(read_distinct_requests(spark, data_dir), forest))
    output = output or new_staging_path(spark, "score_requests")
    write_table(rejected_requests(results_df), f"{output}/rejected_requests")
    write_table(build_responses(results_df), f"{output}/responses")
    return results_df.withColumn(
        "status", F.when(F.isnull("reason"), "ok").otherwise("rejected")
    )


@output_schema("request_id bigint, response string", empty_on=ModelNotFoundError)
def json_responses(
    spark: SparkSession, data_dir: str, model_store: str | None = None
) -> DataFrame:
    """Return the JSON response body for each accepted request, ready to write to any sink."""
    forest = open_registry(spark, data_dir, model_store).load_forest()
    return build_responses(
        answer_requests(read_distinct_requests(spark, data_dir), forest)
    )


@output_schema(
    "caller string, n_records bigint, n_both bigint, n_production_only bigint, n_staging_only bigint, "
    "mean_score_gap double, max_score_gap double",
    empty_on=ModelNotFoundError,
)
def forest_version_comparison(
    spark: SparkSession, data_dir: str, model_store: str | None = None
) -> DataFrame:
    """Compare the Staging and Production forests on past requests to show which callers a release would affect."""
    registry = open_registry(spark, data_dir, model_store)
    records_df = get_complete_records(read_distinct_requests(spark, data_dir))
    return compare_forests(
        records_df, registry.load_forest(), registry.load_forest(stage=STAGING)
    )


@output_schema(
    "caller string, feature string, n_values bigint, mean_shift double, spread_ratio double, n_extreme bigint",
    empty_on=ModelNotFoundError,
)
def request_feature_drift(
    spark: SparkSession, data_dir: str, model_store: str | None = None
) -> DataFrame:
    """Compare each caller's features with the Production forest's training data to detect drift or wrong units."""
    scaler = open_registry(spark, data_dir, model_store).load_scaler()
    return compute_feature_drift(
        get_complete_records(read_distinct_requests(spark, data_dir)), scaler
    )
