"""Schemas and readers for the input tables, each stored as a ``<name>.parquet`` file or folder in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from galewatch.columns import MEASURES, REQUIRED_COLUMNS, RAW_TIMESTAMP
from galewatch.functions.clock import parse_timestamp

SCHEMAS = {
    "scada_readings": (
        "reading_id bigint, turbine_id bigint, date_time string, wind_speed_m_s double, lv_activepower_kw double, "
        "theoretical_power_curve_kwh double, wind_direction_deg double, received_at timestamp"
    ),
    "scada_exports": "file_id bigint, turbine_id bigint, file_name string, uploaded_at timestamp, csv_text string",
    "scoring_requests": "request_id bigint, caller string, received_at timestamp, payload string",
    "detector_scores": (
        "reading_id bigint, detector string, turbine_id bigint, measured_at timestamp, score double, verdict int"
    ),
    "fault_log": (
        "fault_id bigint, turbine_id bigint, started_at timestamp, ended_at timestamp, fault_code string, remark string"
    ),
    "batch_losses": "run_id bigint, epoch_no int, batch_no int, batch_rows int, loss double, logged_at timestamp",
    "turbines": "turbine_id bigint, site_name string, rated_power_kw double",
    "header_aliases": "vendor_header string, standard_header string",
    "model_versions": (
        "model_id bigint, model_name string, model_version int, stage string, created_at timestamp, "
        "means array<double>, scales array<double>, cutoff double"
    ),
    "forest_trees": (
        "model_id bigint, tree_no int, "
        "nodes array<struct<node_id: int, depth: int, slot: int, split: double, n_rows: int>>"
    ),
    "network_weights": "model_id bigint, tensor string, shape array<int>, weights array<double>",
}

# By default, a file stream ignores files modified more than a week before the newest file.
LANDING_READ_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

BATCH_BYTES_SETTING = "spark.galewatch.maxBatchBytes"
_BATCH_BYTES_PER_CORE = 128 * 2**20


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an unsupported type."""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_feed_stream(
    spark: SparkSession, folder: str, table_name: str, is_bounded: bool = True
) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``, using an input table's declared schema.

    A backlog is read oldest file first, in micro-batches of ``max_batch_bytes`` if ``is_bounded``, else all at once.
    """
    rate_limit_options = (
        {"maxBytesPerTrigger": max_batch_bytes(spark)} if is_bounded else {}
    )
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**LANDING_READ_OPTIONS, **rate_limit_options)
        .parquet(folder)
    )


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch, which defaults to one 128 MiB partition per core."""
    default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all SCADA readings, including duplicates, validate their schema and add ``timestamp``."""
    return prepare_readings(spark.read.parquet(f"{data_dir}/scada_readings.parquet"))


def prepare_readings(raw_df: DataFrame) -> DataFrame:
    """Validate the schema, cast the measures to double and add ``timestamp``."""
    missing_columns = [name for name in REQUIRED_COLUMNS if name not in raw_df.columns]
    if missing_columns:
        raise SchemaError(
            f"readings lack the required columns: {', '.join(missing_columns)}"
        )
    measure_columns = [name for name in MEASURES if name in raw_df.columns]
    non_numeric_columns = [
        name
        for name in measure_columns
        if not isinstance(raw_df.schema[name].dataType, NumericType)
    ]
    if non_numeric_columns:
        raise SchemaError(f"measures must be numeric: {', '.join(non_numeric_columns)}")
    # Skip no-op casts: they leave an alias in the plan, which can prevent Spark from reusing a shuffle exchange.
    columns_to_cast = (
        name
        for name, dtype in raw_df.dtypes
        if name in measure_columns and dtype != "double"
    )
    typed_df = raw_df.withColumns(
        {name: F.col(name).cast("double") for name in columns_to_cast}
    )
    return typed_df.withColumn("timestamp", parse_timestamp(F.col(RAW_TIMESTAMP)))


def get_timestamped_readings(readings_df: DataFrame) -> DataFrame:
    """Deduplicate readings by ``reading_id`` and drop those with a null timestamp."""
    return readings_df.dropDuplicates(["reading_id"]).where(
        F.col("timestamp").isNotNull()
    )
