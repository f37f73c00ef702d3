"""Jobs that track training and evaluation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.plans.evaluation import evaluation_report
from galewatch.plans.results import output_schema
from galewatch.sources.tables import read_table
from galewatch.storage.run_log import RunLog
from galewatch.storage.workspace import new_staging_path


@output_schema("run_id bigint, epoch_no int, n_batches bigint, train_loss double")
def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the logged batch losses per run and epoch.

    If a batch was logged again after a restart, its latest loss is used. All batches have equal weight,
    including a partial final batch.
    """
    losses_df = read_table(spark, data_dir, "batch_losses").where("loss IS NOT NULL")
    latest_loss = F.max(F.struct("logged_at", "loss"))["loss"]
    batches_df = losses_df.groupBy("run_id", "epoch_no", "batch_no").agg(
        latest_loss.alias("loss")
    )
    return batches_df.groupBy("run_id", "epoch_no").agg(
        F.count("*").alias("n_batches"), F.avg("loss").alias("train_loss")
    )


@output_schema("run_name string, metric string, step int, value double")
def record_run_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record each detector's metrics and each training run's loss curve, and return the run log's metrics."""
    output = output or new_staging_path(spark, "record_run_metrics")
    evaluation_report(spark, data_dir, output)
    losses_df = epoch_loss(spark, data_dir).selectExpr(
        "concat('training:', run_id) AS run_name",
        "'train_loss' AS metric",
        "epoch_no AS step",
        "train_loss AS value",
    )
    run_log = RunLog(spark, f"{output}/runs")
    run_log.record_metrics(losses_df)
    return run_log.metrics()
