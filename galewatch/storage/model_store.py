"""Model registry: named, versioned models with a lifecycle stage, plus their trees or weights."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from galewatch.columns import TURBINE_PARTITION_COLUMNS, FEATURES
from galewatch.models.autoencoder import TENSOR_SCHEMA, Autoencoder
from galewatch.models.forest import TREE_SCHEMA, Forest
from galewatch.operators.features import FeatureSettings
from galewatch.operators.scaling import Scaler
from galewatch.operators.sequences import SEQUENCE_LENGTH
from galewatch.sources.tables import SCHEMAS, read_table
from galewatch.storage import files
from galewatch.storage.keyed_table import KeyedTable
from galewatch.storage.workspace import create_local_dataframe

FOREST = "forest"
AUTOENCODER = "autoencoder"

UNSTAGED, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)

_VERSIONS_SCHEMA = (
    f"{SCHEMAS['model_versions']}, features array<string>, sequence_length int, run_id string, "
    "feature_settings string, series array<string>"
)
# Cap model size because a loaded model is sent to every task. Default models have ~30,000 nodes and ~60,000 weights.
_MAX_MODEL_ELEMENTS = 10_000_000


class ModelNotFoundError(LookupError):
    """No registered version matches the requested name and stage or version number."""


@dataclass(frozen=True)
class ModelRegistry:
    """Read-only access to registered models. Loading a model collects only that model to the driver."""

    versions: DataFrame
    trees: DataFrame
    tensors: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> ModelRegistry:
        """Build a registry from the input tables, whose models all use the default feature and sequence settings."""
        versions = read_table(spark, data_dir, "model_versions").withColumns(
            {
                "features": F.lit(list(FEATURES)),
                "sequence_length": F.when(
                    F.col("model_name") == AUTOENCODER, SEQUENCE_LENGTH
                ),
                "run_id": F.lit(None).cast("string"),
                "feature_settings": F.lit(FeatureSettings().to_json()),
                "series": F.when(
                    F.col("model_name") == AUTOENCODER,
                    F.lit(list(TURBINE_PARTITION_COLUMNS)),
                ),
            }
        )
        trees, tensors = (
            read_table(spark, data_dir, name)
            for name in ("forest_trees", "network_weights")
        )
        return cls(versions, trees, tensors)

    def versions_of(self, name: str) -> DataFrame:
        return self.versions.where(F.col("model_name") == name)

    def newest_by_stage(self) -> DataFrame:
        """Return the latest version for each model name and stage."""
        value_columns = [
            name
            for name in self.versions.columns
            if name not in ("model_name", "stage")
        ]
        latest = F.max_by(F.struct(*value_columns), "model_version").alias("newest")
        return (
            self.versions.groupBy("model_name", "stage")
            .agg(latest)
            .select("model_name", "stage", "newest.*")
        )

    def with_sizes(self, versions: DataFrame) -> DataFrame:
        """Add ``n_trees``, ``n_nodes`` and ``n_weights`` to rows of the versions table."""
        tree_counts = self.trees.groupBy("model_id").agg(
            F.count("*").alias("n_trees"), F.sum(F.size("nodes")).alias("n_nodes")
        )
        weight_counts = self.tensors.groupBy("model_id").agg(
            F.sum(F.size("weights")).alias("n_weights")
        )
        joined = versions.join(tree_counts, "model_id", "left").join(
            weight_counts, "model_id", "left"
        )
        return joined.fillna(0, ["n_trees", "n_nodes", "n_weights"])

    def load_scaler(
        self, name: str = FOREST, stage: str = PRODUCTION, version: int | None = None
    ) -> Scaler:
        """Load a model's scaler without its trees or weights."""
        return _scaler_from_entry(self._resolve(name, stage, version))

    def load_forest(
        self, name: str = FOREST, stage: str = PRODUCTION, version: int | None = None
    ) -> Forest:
        """Load a forest by version, defaulting to the latest version in ``stage``."""
        entry = self._resolve(name, stage, version)
        trees = _collect_model_parts(self.trees, "nodes", entry, "a forest")
        feature_settings = FeatureSettings.from_json(entry.feature_settings)
        return Forest(
            _scaler_from_entry(entry),
            trees,
            entry.cutoff,
            entry.model_version,
            feature_settings,
        )

    def load_autoencoder(
        self,
        name: str = AUTOENCODER,
        stage: str = PRODUCTION,
        version: int | None = None,
    ) -> Autoencoder:
        """Load an autoencoder by version, defaulting to the latest version in ``stage``."""
        entry = self._resolve(name, stage, version)
        weights = Autoencoder.weights_from_table(
            _collect_model_parts(self.tensors, "weights", entry, "an autoencoder")
        )
        return Autoencoder(
            _scaler_from_entry(entry),
            weights,
            entry.sequence_length,
            entry.cutoff,
            entry.model_version,
            TURBINE_PARTITION_COLUMNS if entry.series is None else tuple(entry.series),
            FeatureSettings.from_json(entry.feature_settings),
        )

    def _resolve(self, name: str, stage: str, version: int | None) -> Row:
        condition = (
            F.col("stage") == stage
            if version is None
            else F.col("model_version") == version
        )
        entry = (
            self.versions_of(name)
            .where(condition)
            .orderBy(F.desc("model_version"))
            .drop("created_at")
            .first()
        )
        if entry is None:
            requested = f"in stage {stage!r}" if version is None else str(version)
            raise ModelNotFoundError(f"model {name!r} has no version {requested}")
        return entry


class ModelStore:
    """A directory-backed model registry. Concurrent writers are not supported.

    Trees and weights are written before the row in the versions table, so a version becomes
    visible only once it is fully written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._versions = KeyedTable(
            spark,
            f"{path}/model_versions",
            _VERSIONS_SCHEMA,
            ["model_name", "model_version"],
        )

    def registry(self) -> ModelRegistry:
        """Return a registry of the store's current contents."""
        return ModelRegistry(
            self._versions.read(),
            self._parts("forest_trees"),
            self._parts("network_weights"),
        )

    def start_from(self, source: ModelRegistry, name: str) -> None:
        """Copy all versions of a model from another registry, unless that name is already registered."""
        max_id, max_version, _ = self._highest_numbers(name)
        if max_version is not None:
            return
        versions = source.versions_of(name)
        min_source_id = (
            versions.agg(F.min("model_id")).first()[0] if max_id is not None else None
        )
        new_id = F.col("model_id") + (
            0 if min_source_id is None else max_id + 1 - min_source_id
        )
        for table, parts in (
            ("forest_trees", source.trees),
            ("network_weights", source.tensors),
        ):
            self._write_parts(
                table,
                parts.join(versions, "model_id", "left_semi").withColumn(
                    "model_id", new_id
                ),
            )
        self._versions.merge(versions.withColumn("model_id", new_id))

    def register(
        self, name: str, model: Forest | Autoencoder, run_id: str, stage: str = UNSTAGED
    ) -> int:
        """Save a model as the next version of ``name`` and return the version number.

        Idempotent per run and model name: repeating the call returns the existing version.
        """
        _validate_stage(stage)
        max_id, max_version, existing_version = self._highest_numbers(name, run_id)
        if existing_version is not None:
            return existing_version
        model_id = (max_id or 0) + 1
        version = (max_version or 0) + 1
        if isinstance(model, Forest):
            table = "forest_trees"
            sequence_length = None
            series = None
            parts = self.spark.createDataFrame(model.trees, TREE_SCHEMA)
        else:
            table = "network_weights"
            sequence_length = model.sequence_length
            series = model.series
            parts = self.spark.createDataFrame(model.weight_table(), TENSOR_SCHEMA)
        self._write_parts(
            table, parts.coalesce(1).withColumn("model_id", F.lit(model_id))
        )
        scaler_params = (model.scaler.means, model.scaler.scales)
        version_info = (model_id, name, version, stage, datetime.now(UTC))
        training_metadata = (
            model.scaler.features,
            sequence_length,
            run_id,
            model.feature_settings.to_json(),
            series,
        )
        self._versions.merge_rows(
            [(*version_info, *scaler_params, model.cutoff, *training_metadata)]
        )
        return version

    def set_stages(self, name: str, stages: Mapping[int, str]) -> None:
        """Atomically transition versions of a model to new stages."""
        entries = self._versions.read().where(
            (F.col("model_name") == name) & F.col("model_version").isin(*stages)
        )
        entries_by_version = {
            entry["model_version"]: entry for entry in entries.toArrow().to_pylist()
        }
        for version, stage in stages.items():
            _validate_stage(stage)
            if version not in entries_by_version:
                raise ModelNotFoundError(f"model {name!r} has no version {version}")
            entries_by_version[version]["stage"] = stage
        self._versions.merge_rows(
            tuple(entry.values()) for entry in entries_by_version.values()
        )

    def promote(self, name: str, version: int) -> None:
        """Promote a version to Production and archive the model's other Production versions."""
        serving = (
            self.registry()
            .versions_of(name)
            .where(F.col("stage") == PRODUCTION)
            .select("model_version")
        )
        self.set_stages(
            name,
            {
                **{entry.model_version: ARCHIVED for entry in serving.collect()},
                version: PRODUCTION,
            },
        )

    def _highest_numbers(self, name: str, run_id: str | None = None) -> Row:
        """Return the max model ID, the max version of ``name``, and its version registered by ``run_id``."""
        version = F.when(F.col("model_name") == name, F.col("model_version"))
        run_version = F.when(F.col("run_id") == run_id, version)
        return (
            self._versions.read()
            .agg(F.max("model_id"), F.max(version), F.max(run_version))
            .first()
        )

    def _parts(self, table: str) -> DataFrame:
        if not files.exists(self.spark, f"{self.path}/{table}"):
            return create_local_dataframe(self.spark, [], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(f"{self.path}/{table}")

    def _write_parts(self, table: str, parts: DataFrame) -> None:
        writer = parts.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("model_id").parquet(f"{self.path}/{table}")


def open_registry(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> ModelRegistry:
    """Open the registry at ``store_path``, or build one from the input tables if no path is given."""
    return (
        ModelStore(spark, store_path).registry()
        if store_path
        else ModelRegistry.from_tables(spark, data_dir)
    )


def _collect_model_parts(
    parts: DataFrame, column: str, entry: Row, model_type: str
) -> pa.Table:
    df = parts.where(F.col("model_id") == entry.model_id).drop("model_id")
    size = df.agg(F.sum(F.size(column))).first()[0]
    label = f"version {entry.model_version} of {entry.model_name!r}"
    if not size:
        raise ModelNotFoundError(f"{label} is not {model_type}")
    if size > _MAX_MODEL_ELEMENTS:
        raise ValueError(
            f"{label} has {size:,} {column}, too many to send to every task"
        )
    return df.toArrow()


def _scaler_from_entry(entry: Row) -> Scaler:
    return Scaler(tuple(entry.means), tuple(entry.scales), tuple(entry.features))


def _validate_stage(stage: str) -> None:
    if stage not in STAGES:
        raise ValueError(
            f"unknown stage {stage!r}; expected one of {', '.join(STAGES)}"
        )
