"""Experiment tracking: the parameters and metrics of named runs, as long-format tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.storage.keyed_table import KeyedTable

_PARAMETERS_SCHEMA = "run_name string, parameter string, value string"
_METRICS_SCHEMA = "run_name string, metric string, step int, value double"


class RunLog:
    """Parameters and metrics keyed by run name. Logging a run again replaces only that run's rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._parameters = KeyedTable(
            spark, f"{path}/parameters", _PARAMETERS_SCHEMA, ["run_name"]
        )
        self._metrics = KeyedTable(
            spark, f"{path}/metrics", _METRICS_SCHEMA, ["run_name"]
        )

    def record_parameters(
        self, run_name: str, parameters: Mapping[str, object]
    ) -> None:
        """Log a run's parameters. Non-string values are serialized as JSON."""
        self._parameters.merge_rows(
            (run_name, name, value if isinstance(value, str) else json.dumps(value))
            for name, value in parameters.items()
        )

    def record_losses(self, losses_by_run: Mapping[str, Sequence[float]]) -> None:
        """Log each run's training loss for every epoch so far."""
        self._metrics.merge_rows(
            (run_name, "train_loss", epoch, loss)
            for run_name, losses in losses_by_run.items()
            for epoch, loss in enumerate(losses)
        )

    def record_metrics(self, metrics: DataFrame) -> None:
        """Log rows of ``run_name``, ``metric``, ``step`` and ``value`` for any number of runs."""
        self._metrics.merge(metrics.sortWithinPartitions("run_name"))

    def parameters(self, run_name: str | None = None) -> DataFrame:
        return _filter_by_run(self._parameters.read(), run_name)

    def metrics(self, run_name: str | None = None) -> DataFrame:
        return _filter_by_run(self._metrics.read(), run_name)


def unpivot_metrics(
    report: DataFrame, run_name: Column, metric_columns: Sequence[str]
) -> DataFrame:
    """Unpivot a report with one column per metric into the long format that ``record_metrics`` expects."""
    wide_df = report.select(
        run_name.alias("run_name"), F.lit(0).alias("step"), *metric_columns
    )
    return wide_df.unpivot(
        ["run_name", "step"], list(metric_columns), "metric", "value"
    )


def _filter_by_run(df: DataFrame, run_name: str | None) -> DataFrame:
    return df if run_name is None else df.where(F.col("run_name") == run_name)
