"""Backfill of historical scores into a table partitioned by month."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.functions.clock import utc_month_start
from galewatch.models.forest import Forest
from galewatch.plans.features import (
    LABELLED_KEY_SCHEMA,
    LABELLED_KEYS,
    feed_features,
    compute_feed_fingerprint,
)
from galewatch.plans.results import output_schema
from galewatch.storage import files
from galewatch.storage.job_run import JobRun, job_run
from galewatch.storage.keyed_table import KeyedTable
from galewatch.storage.model_store import ModelNotFoundError, open_registry
from galewatch.storage.workspace import (
    as_schema,
    create_local_dataframe,
    read_or_create_table,
)

_SCORES_SCHEMA = f"{LABELLED_KEY_SCHEMA}, timestamp timestamp, model_version int, score double, flag int, month_start date"


class MonthlyScoreStore:
    """Scores partitioned by month, with a table tracking which run and model version last completed each month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._scores_path = f"{path}/scores"
        progress_schema = "month_start date, run_id string, model_version int"
        self._ledger = KeyedTable(
            spark, f"{path}/finished_months", progress_schema, ["month_start"]
        )

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self._scores_path):
            return create_local_dataframe(self.spark, [], _SCORES_SCHEMA)
        return self.spark.read.schema(_SCORES_SCHEMA).parquet(self._scores_path)

    def backfill(
        self, features: Callable[[], DataFrame], forest: Forest, run: JobRun
    ) -> None:
        """Score and commit each month this run has not completed, one at a time. Features are checkpointed per run."""

        def build_monthly_features() -> DataFrame:
            month = utc_month_start("timestamp").alias("part")
            df = features().select(
                *LABELLED_KEYS, "timestamp", *forest.scaler.features, month
            )
            return df.hint("rebalance", "part")

        features_df = read_or_create_table(
            self.spark,
            f"{run.progress_folder}/features",
            build_monthly_features,
            "part",
        )
        completed_months = {
            row.month_start
            for row in self._ledger.read().where(F.col("run_id") == run.id).collect()
        }
        for month in sorted(
            {row.part for row in features_df.select("part").distinct().collect()}
            - completed_months
        ):
            self.rewrite(features_df.where(F.col("part") == month), forest, [month])
            self._ledger.merge_rows([(month, run.id, forest.version)])

    def rewrite(
        self, features: DataFrame, forest: Forest, months: Sequence[date]
    ) -> None:
        """Overwrite the score partitions for the given months, leaving all others untouched."""
        with_month = features.withColumn("month_start", utc_month_start("timestamp"))
        scored = forest.transform(with_month.where(F.col("month_start").isin(*months)))
        versioned = scored.withColumn(
            "model_version", F.lit(forest.version).cast("int")
        )
        # Rebalancing keeps the file count per month low, while still splitting a month too large for one task.
        rebalanced = versioned.select(as_schema(_SCORES_SCHEMA).names).hint(
            "rebalance", "month_start"
        )
        writer = rebalanced.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("month_start").parquet(self._scores_path)


@output_schema(
    "turbine_id bigint, month_start date, model_version int, n_scored bigint, n_flagged bigint, "
    "mean_score double, max_score double",
    empty_on=ModelNotFoundError,
)
def backfill_forest_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_store: str | None = None,
) -> DataFrame:
    """Run a resumable backfill of all history with the Production forest, and summarise it per turbine and month."""
    forest = open_registry(spark, data_dir, model_store).load_forest()
    inputs = (
        compute_feed_fingerprint(spark, data_dir),
        forest.version,
        forest.scaler,
        forest.cutoff,
    )
    with job_run(spark, output, "backfill_forest_scores", *inputs) as run:
        score_store = MonthlyScoreStore(spark, f"{run.output}/monthly_scores")
        score_store.backfill(
            lambda: feed_features(spark, data_dir, forest.feature_settings), forest, run
        )
    return (
        score_store.read()
        .groupBy("turbine_id", "month_start", "model_version")
        .agg(
            F.count("*").alias("n_scored"),
            F.sum("flag").alias("n_flagged"),
            F.avg("score").alias("mean_score"),
            F.max("score").alias("max_score"),
        )
    )
