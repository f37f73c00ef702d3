"""Replay historical data through a streaming job for backfills or testing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.functions.arrays import with_sorted_rank
from galewatch.sources.tables import max_batch_bytes, read_feed_stream, read_table
from galewatch.storage import files
from galewatch.storage.workspace import read_or_create_table
from galewatch.streaming.job import StreamJob

MIN_DELIVERIES = 3
_SKETCH_POINTS_PER_DELIVERY = 32


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: StreamJob,
    n_deliveries: int | None = None,
) -> None:
    """Replay an input table through a job in roughly equal partitions (deliveries), ordered by ``received_at``.

    By default, enough deliveries are created to stay within ``max_batch_bytes``. The job restarts from its
    checkpoint for each delivery, as it would under a scheduler, and processes it as one micro-batch. An
    interrupted replay resumes with the remaining deliveries.
    """
    pending_dir = f"{job.output}/replay/pending"
    landing_dir = f"{job.output}/replay/landing"

    def build_deliveries() -> DataFrame:
        n_required = math.ceil(
            files.get_size_bytes(spark, f"{data_dir}/{table}.parquet")
            / max_batch_bytes(spark)
        )
        return _assign_deliveries(
            read_table(spark, data_dir, table),
            n_deliveries or max(n_required, MIN_DELIVERIES),
        )

    read_or_create_table(spark, pending_dir, build_deliveries, "delivery")
    if files.exists(spark, landing_dir):
        job.catch_up(read_feed_stream(spark, landing_dir, table, is_bounded=False))
    for index in sorted(
        int(path.rpartition("=")[2])
        for path in files.glob(spark, f"{pending_dir}/delivery=*")
    ):
        files.commit_path(
            spark, f"{pending_dir}/delivery={index}", f"{landing_dir}/delivery-{index}"
        )
        job.catch_up(read_feed_stream(spark, landing_dir, table, is_bounded=False))


def _assign_deliveries(df: DataFrame, n_deliveries: int) -> DataFrame:
    """Add a ``delivery`` column by ``received_at`` quantile. Rows with the same arrival time share a delivery."""
    arrival_micros = F.unix_micros("received_at")
    quantiles = F.expr(
        f"array({', '.join(f'{index / n_deliveries}D' for index in range(n_deliveries))})"
    )
    bounds = df.agg(
        F.percentile_approx(
            arrival_micros, quantiles, _SKETCH_POINTS_PER_DELIVERY * n_deliveries
        )
    )
    with_bounds = df.withColumn("_starts", bounds.scalar())
    return with_sorted_rank(
        with_bounds, "delivery", arrival_micros, F.col("_starts"), n_deliveries
    ).drop("_starts")
