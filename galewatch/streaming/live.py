"""Append-only streaming jobs on the live feed.

A reading is accepted only if it is newer than all earlier arrivals for its turbine, so duplicates,
repeated timestamps, out-of-order readings and unparseable timestamps are dropped. Micro-batches must
arrive in ``received_at`` order.

Per-turbine state is stored in a small table between micro-batches instead of using a per-key stateful
function. Such a function would process all of a high-volume turbine's readings in one task, whereas the
batch operators split them across tasks and compute exactly the features that the models were trained on.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galewatch.columns import (
    TIME_ORDER_COLUMNS,
    TURBINE_PARTITION_COLUMNS,
    READING_SCHEMA,
    build_double_schema,
)
from galewatch.models.autoencoder import Autoencoder
from galewatch.models.forest import Forest
from galewatch.operators.features import FeatureSettings, annotate_readings
from galewatch.operators.lookups import join_lookup
from galewatch.operators.ordering import OrderedRows
from galewatch.operators.steps import find_runs
from galewatch.sources.tables import prepare_readings
from galewatch.storage.batch_table import BatchTable
from galewatch.storage.workspace import stage
from galewatch.streaming.job import StreamJob

_SEQUENCE_KEY_SCHEMA = (
    "reading_id bigint, turbine_id bigint, step bigint, timestamp timestamp"
)

ALERTS_SCHEMA = "reading_id bigint, turbine_id bigint, timestamp timestamp, received_at timestamp, score double, anomaly int"
ERRORS_SCHEMA = f"{_SEQUENCE_KEY_SCHEMA}, error double, flag int"
SEGMENTS_SCHEMA = "turbine_id bigint, started_at timestamp, ended_at timestamp, n_readings bigint, min_power_deviation double"


class _LiveFeatureJob(StreamJob):
    """Computes features for each micro-batch's accepted readings, with window frames that span earlier batches."""

    def __init__(self, spark: SparkSession, output: str, settings: FeatureSettings):
        super().__init__(output)
        self.settings = settings
        self._recent = BatchTable(
            spark, f"{output}/state/recent_readings", READING_SCHEMA
        )

    @abstractmethod
    def process_features(self, features: DataFrame, batch_id: int) -> None:
        """Process the micro-batch's complete readings. ``step`` is a zero-based index per turbine and batch."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_state = self._recent.carried_into(batch_id)
        incoming = prepare_readings(batch).select(
            *previous_state.columns, "received_at"
        )
        # State rows have a null received_at, which sorts them first and distinguishes them from new readings.
        combined = previous_state.unionByName(incoming, allowMissingColumns=True)
        ordered = OrderedRows.of(
            combined, TURBINE_PARTITION_COLUMNS, ["received_at", *TIME_ORDER_COLUMNS]
        ).distinct()
        with_latest = ordered.accumulate(maxima={"latest": F.col("timestamp")}).rows
        accepted = stage(
            with_latest.where(
                "coalesce(timestamp > latest, timestamp IS NOT NULL)"
            ).drop("latest")
        )
        self._recent.write(_get_latest_rows(accepted, self.settings.history), batch_id)

        annotated = annotate_readings(
            OrderedRows.of(accepted, TURBINE_PARTITION_COLUMNS, ["timestamp"]),
            self.settings,
        )
        new_readings = annotated.where(
            F.isnotnull("received_at") & F.isnull("drop_reason")
        )
        self.process_features(new_readings.numbered("step").rows, batch_id)


class ForestAlertJob(_LiveFeatureJob):
    """Appends every reading that the forest flags to ``alerts``."""

    def __init__(self, spark: SparkSession, output: str, forest: Forest):
        super().__init__(spark, output, forest.feature_settings)
        self.forest = forest
        self.alerts = BatchTable(spark, f"{output}/alerts", ALERTS_SCHEMA)

    def process_features(self, features: DataFrame, batch_id: int) -> None:
        self.alerts.write(self.forest.transform(features).where("flag = 1"), batch_id)


class ReconstructionErrorJob(_LiveFeatureJob):
    """Appends the reconstruction error of the sequence preceding each turbine reading to ``errors``."""

    def __init__(self, spark: SparkSession, output: str, model: Autoencoder):
        super().__init__(spark, output, model.feature_settings)
        self.model = replace(model, series=TURBINE_PARTITION_COLUMNS)
        self.errors = BatchTable(spark, f"{output}/errors", ERRORS_SCHEMA)
        sequence_schema = (
            f"{_SEQUENCE_KEY_SCHEMA}, {build_double_schema(model.scaler.features)}"
        )
        self._last_sequence = BatchTable(
            spark, f"{output}/state/last_sequence", sequence_schema
        )

    def process_features(self, features: DataFrame, batch_id: int) -> None:
        previous_state = self._last_sequence.carried_into(batch_id)
        step_offsets = previous_state.groupBy("turbine_id").agg(
            (F.max("step") + 1).alias("n_earlier")
        )
        with_offsets = join_lookup(
            features, stage(step_offsets), TURBINE_PARTITION_COLUMNS, ["step"], "left"
        )
        renumbered = with_offsets.withColumn(
            "step", F.expr("step + coalesce(n_earlier, 0)")
        )
        combined = stage(
            previous_state.unionByName(renumbered.select(previous_state.columns))
        )
        self.errors.write(
            self.model.errors(
                combined, ["reading_id", "turbine_id", "step", "timestamp"]
            ),
            batch_id,
        )
        self._last_sequence.write(
            _get_latest_rows(combined, self.model.sequence_length), batch_id
        )


class AnomalySegmentJob(_LiveFeatureJob):
    """Appends each run of consecutive rule anomalies to ``segments`` in the batch where a normal reading ends it."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: FeatureSettings = FeatureSettings(),
    ):
        super().__init__(spark, output, settings)
        self.segments = BatchTable(spark, f"{output}/segments", SEGMENTS_SCHEMA)
        self._open_runs = BatchTable(
            spark, f"{output}/state/open_runs", SEGMENTS_SCHEMA
        )

    def process_features(self, features: DataFrame, batch_id: int) -> None:
        # Prepend each open run as a single anomalous row that holds the aggregates of its readings so far.
        open_runs = self._open_runs.carried_into(batch_id).selectExpr(
            "turbine_id",
            "0L AS step",
            "1 AS anomaly",
            "started_at",
            "n_readings",
            "min_power_deviation",
        )
        new_rows = features.selectExpr(
            "turbine_id", "step + 1", "anomaly", "timestamp", "1L", "power_deviation"
        )
        agg_functions = {
            "started_at": F.min,
            "n_readings": F.sum,
            "min_power_deviation": F.min,
        }
        aggs = {name: (agg_fn, F.col(name)) for name, agg_fn in agg_functions.items()}
        end_columns = {"ended_at": F.col("started_at")}
        runs = stage(
            find_runs(
                open_runs.union(new_rows),
                TURBINE_PARTITION_COLUMNS,
                F.col("anomaly") == 1,
                aggs,
                end_columns,
            )
        )
        self.segments.write(runs.where("closed"), batch_id)
        self._open_runs.write(runs.where("NOT closed"), batch_id)


def _get_latest_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Return the latest ``n_rows`` rows per turbine. Spark also applies the limit before the shuffle."""
    recency_rank = F.row_number().over(
        Window.partitionBy("turbine_id").orderBy(F.desc("timestamp"))
    )
    return df.withColumn("_age", recency_rank).where(F.col("_age") <= n_rows)
