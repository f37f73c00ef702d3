"""Read and parse scoring requests with JSON payloads of the form ``{"data": [record, ...]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.columns import FEATURES
from galewatch.functions.arrays import evaluate_once
from galewatch.functions.payloads import parse_records
from galewatch.sources.tables import read_table


def read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring requests, deduplicated by ``request_id``."""
    return read_table(spark, data_dir, "scoring_requests").dropDuplicates(
        ["request_id"]
    )


def with_records(requests_df: DataFrame) -> DataFrame:
    """Add a ``records`` column with the payload's feature vectors in order, or null if the payload is invalid."""
    return requests_df.withColumn(
        "records", evaluate_once(parse_records(F.col("payload")))
    )


def explode_records(requests_df: DataFrame) -> DataFrame:
    """Return one row per record, with its position ``pos``, the ten features and a ``complete`` flag."""
    metadata_columns = [name for name in requests_df.columns if name != "payload"]
    records_df = with_records(requests_df).select(
        *metadata_columns, F.posexplode("records").alias("pos", "record")
    )
    feature_exprs = [
        f"record[{index}] AS {name}" for index, name in enumerate(FEATURES)
    ]
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))
    return records_df.selectExpr(*metadata_columns, "pos", *feature_exprs).withColumn(
        "complete", is_complete
    )


def get_complete_records(requests_df: DataFrame) -> DataFrame:
    """Return the records that have no null features."""
    return explode_records(requests_df).where("complete")
