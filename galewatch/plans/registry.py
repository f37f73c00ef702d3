"""Jobs that inspect the model registry and release new versions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.functions.rules import RuleThresholds
from galewatch.operators.ranking import compute_ranking_metrics, compute_score_curve
from galewatch.operators.scaling import NotEnoughDataError
from galewatch.plans.features import feed_features, compute_feed_fingerprint
from galewatch.plans.results import output_schema, skipping
from galewatch.sources.tables import read_readings
from galewatch.storage.model_store import (
    ARCHIVED,
    FOREST,
    ModelNotFoundError,
    ModelStore,
    ModelRegistry,
    open_registry,
)
from galewatch.storage.workspace import (
    create_local_dataframe,
    new_staging_path,
    task_count,
)

# Average precisions equal to this many decimals are tied; smaller differences are noise from summation order.
_TIE_DECIMALS = 12
# Scores are nearly all distinct, so aggregating by score holds about one entry per input row in each task.
_SCORES_PER_TASK = 500_000


@output_schema(
    "model_name string, stage string, model_id bigint, model_version int, means array<double>, "
    "scales array<double>, cutoff double, n_trees bigint, n_nodes bigint, n_weights bigint"
)
def load_models_by_stage(
    spark: SparkSession, data_dir: str, model_store: str | None = None
) -> DataFrame:
    """Return the latest version for each model name and stage, with its scaler parameters and model size."""
    registry = open_registry(spark, data_dir, model_store)
    return registry.with_sizes(registry.newest_by_stage())


@output_schema(
    "model_version int, stage string, is_new boolean, cutoff double, means array<double>, scales array<double>, "
    "n_trees bigint, n_nodes bigint"
)
def register_recalibrated_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    contamination: float = 0.05,
) -> DataFrame:
    """Register a new version of the Production forest, with a cutoff that flags 5% of current readings by default."""
    feed_fingerprint = compute_feed_fingerprint(spark, data_dir)
    stored_registry = run.models.registry()
    return stored_registry.with_sizes(stored_registry.versions_of(FOREST)).withColumn(
        "is_new", F.col("run_id").eqNullSafe(run.id)
    )
