"""LSTM autoencoder that flags sequences with a high reconstruction error as anomalies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.columns import TURBINE_PARTITION_COLUMNS
from galewatch.functions.numeric import flag_above
from galewatch.models.lstm import LSTMAutoencoder, Weights
from galewatch.operators.features import FeatureSettings
from galewatch.operators.quantiles import compute_exact_cutoffs
from galewatch.operators.scaling import NotEnoughDataError, Scaler
from galewatch.operators.sequences import SequenceSpec, map_sequences
from galewatch.storage.workspace import stage

TENSOR_SCHEMA = "tensor string, shape array<int>, weights array<double>"

_BATCH_WIDTHS = (32, 128, 256)


@dataclass(frozen=True)
class Autoencoder:
    """A fitted autoencoder: scaler, network weights and reconstruction error cutoff.

    Methods expect rows with non-null features, built with ``feature_settings`` and indexed by ``step`` within
    ``series``. They pass through ``keep_cols`` for each row that has a sequence, and run inference in double
    precision without dropout.
    """

    scaler: Scaler
    weights: Weights
    sequence_length: int
    cutoff: float
    version: int | None = None
    series: Sequence[str] = TURBINE_PARTITION_COLUMNS
    feature_settings: FeatureSettings = FeatureSettings()

    def encode(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Encode each sequence as a ``latent`` vector."""
        return self._apply(
            df,
            keep_cols,
            lambda network, batch: [network.encode(batch)],
            "latent array<double>",
        )

    def reconstruct(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return each feature's unscaled last-step reconstruction (``expected_last``) and MSE (``feature_errors``)."""
        means, scales = self._scaler_columns()

        def reconstruct_batch(
            network: LSTMAutoencoder, batch: np.ndarray
        ) -> list[np.ndarray]:
            reconstructed = network.reconstruct(batch)
            return [
                reconstructed[-1] * scales + means,
                np.square(reconstructed - batch).mean(axis=0),
            ]

        return self._apply(
            df,
            keep_cols,
            reconstruct_batch,
            "expected_last array<double>, feature_errors array<double>",
        )

    def errors(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return the mean squared reconstruction ``error`` and anomaly ``flag`` for each sequence."""

        def compute_mse(
            network: LSTMAutoencoder, batch: np.ndarray
        ) -> list[np.ndarray]:
            return [np.square(network.reconstruct(batch) - batch).mean(axis=(0, 1))]

        return self._with_flag(self._apply(df, keep_cols, compute_mse, "error double"))

    def errors_and_baselines(
        self, df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return each sequence's ``error`` and ``mean_square``, the baseline error of an all-zero reconstruction."""

        def compute_mse(
            network: LSTMAutoencoder, batch: np.ndarray
        ) -> list[np.ndarray]:
            return [
                np.square(residual).mean(axis=(0, 1))
                for residual in (network.reconstruct(batch) - batch, batch)
            ]

        return self._apply(
            df, keep_cols, compute_mse, "error double, mean_square double"
        )

    def calibrate(
        self, df: DataFrame, contamination: float, keep_cols: Sequence[str] = ()
    ) -> tuple[Autoencoder, DataFrame]:
        """Return a copy calibrated to flag a ``contamination`` fraction of sequences, and the staged ``errors``."""
        errors = stage(self.errors(df, keep_cols).withColumn("_all", F.lit(0)))
        cutoffs = compute_exact_cutoffs(
            errors.withColumnRenamed("error", "score"), ["_all"], [contamination]
        ).collect()
        if not cutoffs:
            raise NotEnoughDataError("a cutoff needs at least one sequence")
        model = replace(self, cutoff=cutoffs[0].cutoff, version=None)
        return model, model._with_flag(errors.drop("_all"))

    def weight_table(self) -> pa.Table:
        """Serialise the weights to an Arrow table with ``TENSOR_SCHEMA``."""
        shapes = pa.array(
            [tensor.shape for tensor in self.weights.values()], pa.list_(pa.int32())
        )
        values = pa.array(
            [tensor.astype(np.float64).ravel() for tensor in self.weights.values()]
        )
        return pa.table(
            {"tensor": list(self.weights), "shape": shapes, "weights": values}
        )

    @staticmethod
    def weights_from_table(tensors: pa.Table) -> Weights:
        entries = zip(
            tensors["tensor"].to_pylist(),
            tensors["shape"].to_pylist(),
            tensors["weights"],
        )
        return dict(
            sorted(
                (name, values.values.to_numpy().reshape(shape))
                for name, shape, values in entries
            )
        )

    def _with_flag(self, errors: DataFrame) -> DataFrame:
        return errors.withColumn("flag", flag_above(F.col("error"), self.cutoff))

    def _scaler_columns(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.array(self.scaler.means)[:, None],
            np.array(self.scaler.scales)[:, None],
        )

    def _apply(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        batch_fn: Callable[[LSTMAutoencoder, np.ndarray], list[np.ndarray]],
        result_schema: str,
    ) -> DataFrame:
        weights = {
            name: tensor.astype(np.float64) for name, tensor in self.weights.items()
        }
        means, scales = self._scaler_columns()
        # Per-task cache, populated lazily so that chunks in the same task reuse the networks' buffers.
        networks: dict[int, LSTMAutoencoder] = {}

        def run_inference(sequences: np.ndarray) -> list[np.ndarray]:
            outputs = []
            for start in range(0, sequences.shape[2], _BATCH_WIDTHS[-1]):
                batch = np.ascontiguousarray(
                    (sequences[:, :, start : start + _BATCH_WIDTHS[-1]] - means)
                    / scales
                )
                width = next(
                    width for width in _BATCH_WIDTHS if width >= batch.shape[2]
                )
                if width not in networks:
                    networks[width] = LSTMAutoencoder(weights, len(batch), width)
                outputs.append(batch_fn(networks[width], batch))
            return [np.concatenate(parts, axis=-1) for parts in zip(*outputs)]

        sequence_spec = SequenceSpec(self.sequence_length, self.series)
        return map_sequences(
            df,
            self.scaler.features,
            keep_cols,
            run_inference,
            result_schema,
            sequence_spec,
        )
