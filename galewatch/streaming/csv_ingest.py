"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.columns import CORE_MEASURES
from galewatch.functions.numeric import any_of, is_missing
from galewatch.session import session_setting
from galewatch.sources.csv_files import (
    CSV_READINGS,
    REJECTED_FILES,
    announced_lines,
    parse_files,
)
from galewatch.storage.batch_table import BatchTable
from galewatch.storage.workspace import task_count
from galewatch.streaming.job import StreamJob

LEDGER_SCHEMA = (
    "file_id bigint, turbine_id bigint, n_rows bigint, n_bad_time bigint, n_incomplete bigint, "
    "first_at timestamp, last_at timestamp"
)


class CsvIngestJob(StreamJob):
    """Parses ``stream_lines`` from the landing directory into typed readings, a quarantine table and a file ledger.

    File streams emit no rows for zero-byte files, so each micro-batch adds a blank line for each of its files.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        landing_dir: str,
        aliases: DataFrame | None = None,
    ):
        super().__init__(output)
        self.landing, self.aliases = landing_dir, aliases
        self.readings = BatchTable(spark, f"{output}/readings", CSV_READINGS)
        self.quarantine = BatchTable(spark, f"{output}/quarantine", REJECTED_FILES)
        self.ledger = BatchTable(spark, f"{output}/ledger", LEDGER_SCHEMA)

    def catch_up(self, stream: DataFrame) -> None:
        # Cap file listing parallelism: Spark uses one task per file, which is slower than reading small files.
        spark = stream.sparkSession
        with session_setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            task_count(spark),
        ):
            super().catch_up(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.unionByName(
            announced_lines(batch.sparkSession, self.checkpoint, batch_id)
        )
        parsed = parse_files(lines, self.aliases)
        self.quarantine.write(parsed.rejected, batch_id)
        readings = self.readings.write(parsed.readings, batch_id)
        file_stats = readings.groupBy("file_id", "turbine_id").agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("timestamp")).alias("n_bad_time"),
            F.count_if(any_of(map(is_missing, CORE_MEASURES))).alias("n_incomplete"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        self.ledger.write(file_stats, batch_id)
