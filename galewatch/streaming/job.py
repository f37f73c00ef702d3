"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from galewatch.session import session_setting
from galewatch.storage.keyed_table import KeyedTable

# There is no watermark, so state grows without bound. Default to RocksDB to keep it on disk.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one output directory.

    Spark retries an uncommitted micro-batch after a restart, so ``process`` must be
    idempotent.
    """

    output_mode = "append"

    def __init__(self, output: str):
        self.output = output
        self.checkpoint = f"{output}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the result of one micro-batch of the prepared stream."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a processing-time trigger, or with ``availableNow`` if no ``interval`` is given."""
        base_writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        writer = (
            base_writer.trigger(processingTime=interval)
            if interval
            else base_writer.trigger(availableNow=True)
        )
        spark = stream.sparkSession
        with session_setting(
            spark,
            _STATE_STORE_SETTING,
            spark.conf.get(_STATE_STORE_SETTING, None) or _ROCKSDB_PROVIDER,
        ):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()


class StreamAggregationJob(StreamJob):
    """A streaming aggregation that upserts each micro-batch's updated groups into ``table``."""

    output_mode = "update"
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(output)
        self.table = KeyedTable(spark, f"{output}/table", self.schema, self.key)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``. Duplicates can be arbitrarily late, so there is no watermark and keys never expire.

    Streaming deduplication has no map-side step, and a stream allows no partial aggregation before it.
    Duplicates are therefore first dropped within each Arrow batch, sending only the keys to Python. This
    prevents a heavily duplicated row from overloading a single task.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        return pa.array(~keys.to_pandas().duplicated())

    return stream.where(is_first_occurrence.asNondeterministic()(key)).dropDuplicates(
        [key]
    )
