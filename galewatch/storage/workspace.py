"""Helpers for materializing intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galewatch.session import session_setting
from galewatch.storage import files

Stager = Callable[[DataFrame], DataFrame]

# Config key and default for the maximum number of narrow rows to broadcast.
BROADCAST_ROWS_SETTING = "spark.galewatch.maxBroadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = 200_000

_TASKS_PER_CORE = 3
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="galewatch-"))
    return configured_dir or sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/galewatch/{prefix}-{uuid.uuid4().hex}"
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint to avoid recomputing results that are read several times."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_table(rows: DataFrame) -> DataFrame:
    """Like ``stage``, but write Parquet so that reads of a large table benefit from column pruning."""
    return _write_staged(rows, new_staging_path(rows.sparkSession, "staged"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stager]:
    """Yield a function like ``stage_table`` whose tables are deleted when the context exits.

    Shuffle files are no longer needed once a table is written, so immediate shuffle cleanup is enabled.
    """

    def stage_temp_table(rows: DataFrame) -> DataFrame:
        with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            return _write_staged(rows, f"{temp_dir}/{uuid.uuid4().hex}")

    with files.temporary_folder(
        spark, f"{get_checkpoint_dir(spark).rstrip('/')}/galewatch"
    ) as temp_dir:
        yield stage_temp_table


def read_or_create_table(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame], *partition_by: str
) -> DataFrame:
    """Read the table at ``path``, first computing and atomically committing it if it does not exist."""
    if not files.exists(spark, path):
        rows = compute()
        temp_path = files.make_temp_path(path)
        rows.write.parquet(temp_path, partitionBy=list(partition_by))
        files.create(spark, f"{temp_path}/_schema.json", rows.schema.json().encode())
        files.commit_path(spark, temp_path, path)
    schema = StructType.fromJson(
        json.loads(files.read_bytes(spark, f"{path}/_schema.json"))
    )
    return spark.read.schema(schema).parquet(path)


def fingerprint(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and a content checksum, both independent of row order and partitioning."""
    n_rows, checksum = rows.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return n_rows, int(checksum or 0)


def _write_staged(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Like ``stage``, but write Parquet partitioned by ``partition_column`` to enable partition pruning."""
    path = new_staging_path(rows.sparkSession, "staged")
    rows.write.partitionBy(partition_column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, row_weight: int = 1) -> DataFrame:
    """Count a materialized table and add a broadcast hint if it is small. Each row counts as ``row_weight`` rows.

    Larger tables are returned unchanged and use a shuffle join, where adaptive query execution splits skewed keys.
    """
    return (
        F.broadcast(rows)
        if can_broadcast(rows.sparkSession, rows.count() * row_weight)
        else rows
    )


def can_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Return whether ``n_rows`` narrow rows are within the session's broadcast threshold."""
    return n_rows <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_MAX_BROADCAST_ROWS))
    )


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite a job's output table and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def build_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from a small collection of tuples."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan, so reading it needs no Python worker."""
    schema = as_schema(schema)
    return spark.createDataFrame(build_arrow_table(rows, schema), schema)


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def get_max_scan_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest file scan in the query plan, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    relations = (scan.relation() for scan in scans)
    sizes = (
        rel.sizeInBytes()
        for rel in relations
        if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return max(sizes, default=0)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for work that is CPU-heavy relative to its input size and must not be coalesced.

    Several tasks per core balance the load when some finish early.
    """
    min_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(min_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
