"""Helpers for reading corpus tables, sampling labels and preserving document columns through an operator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default maximum number of labelled documents used to train a classifier.
MAX_EXAMPLES = 200_000

# Name of the struct in which ``nest_columns`` stores a document's original columns.
ORIGINAL = "original"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for the ``max_examples`` labelled ids with the lowest hashes.

    Labels other than 0 and 1, null ids, and ids with conflicting labels are excluded.
    """
    valid = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .where("label in (0, 1)")
        .dropna()
    )
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sampled = (
        label_ranges.where("label = highest")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(sampled.drop("highest")), "doc_id"
    )


def nest_columns(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``text`` and ``extra_cols``, nesting all columns except ``text`` in a struct to avoid name collisions."""
    nested_cols = (
        docs[_quote_identifier(name)] for name in docs.columns if name != "text"
    )
    return docs.select("text", *extra_cols, F.struct(*nested_cols).alias(ORIGINAL))


def unnest_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the original columns from the output of ``nest_columns``."""
    return df.select(
        *(
            name if name == "text" else F.col(ORIGINAL)[name].alias(name)
            for name in columns
        )
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
