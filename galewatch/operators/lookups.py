"""Lookup table joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.storage.workspace import can_broadcast, stage

_KEY, _SALT = "_lookup_key", "_lookup_salt"
_SHARES_PER_PARTITION = 2


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str | Column],
    how: str = "inner",
    lookup_size: int | None = None,
) -> DataFrame:
    """Join to a staged or stored ``lookup``, using a broadcast join if it is small and ``join_salted`` otherwise.

    ``lookup_size`` is its equivalent size in narrow rows, for tables whose row count would understate it.
    """
    if not can_broadcast(
        df.sparkSession, lookup.count() if lookup_size is None else lookup_size
    ):
        return join_salted(df, lookup, join_keys, salt_cols, how)
    return (
        _with_join_key(df, join_keys)
        .join(
            F.broadcast(_with_join_key(lookup, join_keys).drop(*join_keys)), _KEY, how
        )
        .drop(_KEY)
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti shuffle join, salting hot keys to avoid skew.

    A key with more rows than the target bucket size is salted by the hash of ``salt_cols``, and its lookup rows
    are replicated for each salt. There cannot be more hot keys than buckets, which bounds the collected list.
    Finding them takes one extra pass over ``df``.
    """
    df = _with_join_key(df, join_keys)
    lookup = _with_join_key(lookup, join_keys).drop(*join_keys)
    key_hash = F.xxhash64(F.col(_KEY).cast(df.schema[_KEY].dataType.simpleString()))
    n_salts = _salt_counts(df, key_hash)
    salted = df.withColumn(
        _SALT, F.when(n_salts > 1, F.pmod(F.xxhash64(*salt_cols), n_salts)).otherwise(0)
    )
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [_KEY, _SALT], how).drop(_KEY, _SALT)


def _salt_counts(df: DataFrame, key_hash: Column) -> Column:
    """Return the number of salts per key, rounded up to a power of two so that only a few ``isin`` checks are needed."""
    n_buckets = _SHARES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = stage(df.groupBy(key_hash.alias("key")).count())
    bucket_size = (key_counts.agg(F.sum("count")).first()[0] or 0) // n_buckets + 1
    by_exponent = key_counts.where(F.col("count") > bucket_size).groupBy(
        F.ceil(F.log2(F.col("count") / bucket_size))
    )
    n_salts = F.lit(1).cast("bigint")
    for exponent, hashes in by_exponent.agg(F.collect_list("key")).collect():
        n_salts = F.when(key_hash.isin(hashes), 2**exponent).otherwise(n_salts)
    return n_salts


def _with_join_key(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    return df.withColumn(
        _KEY,
        F.struct(*(F.col(name).alias(f"key_{i}") for i, name in enumerate(join_keys))),
    )
