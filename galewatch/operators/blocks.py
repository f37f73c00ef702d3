"""Range-partition long series into blocks to mitigate data skew.

An oversized series is split at sampled values of its sort key. The choice of boundaries affects
only load balancing, never the results.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from galewatch.functions.arrays import evaluate_once, with_sorted_rank
from galewatch.functions.numeric import all_of, any_of
from galewatch.storage.workspace import create_local_dataframe

# Block ID: 0 for an unsplit series, and consecutive positive integers within a split series.
BLOCK_COLUMN = "_block"

# Session config key for the maximum rows of one series per task. Defaults to the input row count
# divided by the number of cores, clamped to the bounds below.
MAX_SERIES_ROWS_SETTING = "spark.galewatch.maxSeriesRows"
_SERIES_ROWS_BOUNDS = (100_000, 2_000_000)
_TASK_ROWS_BOUNDS = (25_000, 2_000_000)

_BLOCKS_PER_SHARE = 4
_SAMPLES_PER_BLOCK = 16
# The block size grows to keep the block count within this limit. This bounds the sample (about a million
# keys), the boundary list and all per-block summaries, regardless of input size.
_MAX_BLOCKS = 2**16
_MAX_SERIES_IN_FILTER = 16
_SERIES_STRIDE = 2**32

Key = dict[str, object]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BlockPartitioner:
    """Splits long series into blocks. ``cuts`` holds each long series' sorted boundary keys, about one block apart."""

    series: tuple[str, ...]
    key_type: StructType
    n_tasks: int
    cuts: tuple[list[Key], ...] = ()
    cut_share: float = 0.0

    @classmethod
    def plan(cls, keys: DataFrame, series_cols: tuple[str, ...]) -> BlockPartitioner:
        """Detect long series and choose their block boundaries from a single sample of ``keys``.

        ``keys`` holds the series columns followed by the sort columns. The sampling fraction requires a
        row count, which does not need a full scan for a stored table.
        """
        spark = keys.sparkSession
        key_type = keys.schema.toNullable()
        n_rows = keys.count()
        n_tasks = _task_count(spark, n_rows)
        limit = _get_max_series_rows(spark, n_rows, series_cols)
        if n_rows <= limit:
            return cls(series_cols, key_type, n_tasks)
        block_size = max(limit // _BLOCKS_PER_SHARE, n_rows // _MAX_BLOCKS, 1)
        if block_size > limit:
            _log.warning(
                "%d rows take blocks of %d, beyond the limit of %d; they will spill",
                n_rows,
                block_size,
                limit,
            )
        sampled = _select_boundary_keys(keys, block_size)
        by_series = (
            list(bounds)
            for _, bounds in groupby(
                sampled, lambda key: [key[name] for name in series_cols]
            )
        )
        boundaries = tuple(
            bounds for bounds in by_series if len(bounds) >= _BLOCKS_PER_SHARE - 1
        )
        return cls(
            series_cols,
            key_type,
            n_tasks,
            boundaries,
            sum(map(len, boundaries)) / max(len(sampled), 1),
        )

    @property
    def has_hot_key(self) -> bool:
        """Whether a single key has enough rows to fill a block. Range partitioning cannot split those rows."""
        return any(
            first == second
            for bounds in self.cuts
            for first, second in pairwise(bounds)
        )

    @property
    def cuts_most_rows(self) -> bool:
        return self.cut_share > 0.5

    def partition_keys(self) -> tuple[str, ...]:
        """Return the partition columns.

        If no series is split, use only the series columns so that downstream per-series operations avoid a shuffle.
        """
        return (
            self.series
            if self.series and not self.cuts
            else (*self.series, BLOCK_COLUMN)
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN`` using a binary search over the sorted block start keys."""
        if not self.cuts:
            return df.withColumn(BLOCK_COLUMN, F.lit(0))
        starts, n_starts = self._starts(df.sparkSession)
        subqueries = {
            "_starts": starts.select("starts.key").scalar(),
            "_bases": starts.select("starts.base").scalar(),
        }
        keyed = df.withColumns({"_key": F.struct(*self.key_type.names), **subqueries})
        ranked = with_sorted_rank(
            keyed, "_rank", F.col("_key"), F.col("_starts"), n_starts
        )
        index = F.col("_rank") - 1
        same_series = [
            F.get("_starts", index)[name].eqNullSafe(F.col(name))
            for name in self.series
        ]
        block_id = F.coalesce(
            F.when(all_of([index >= 0, *same_series]), F.get("_bases", index) + index),
            F.lit(0),
        )
        return ranked.select(*df.columns, evaluate_once(block_id).alias(BLOCK_COLUMN))

    def narrow_to_cut_series(self, df: DataFrame) -> DataFrame:
        """Return a superset of the rows that belong to split series.

        If split series hold most of the rows, skip the filter so that Spark can reuse the shuffle of the full input.
        """
        if self.cuts_most_rows:
            return df
        if len(self.cuts) > _MAX_SERIES_IN_FILTER:
            return df.where(F.col(BLOCK_COLUMN) > 0)
        first_keys = (bounds[0] for bounds in self.cuts)
        return df.where(
            any_of(
                all_of(F.col(name).eqNullSafe(key[name]) for name in self.series)
                for key in first_keys
            )
        )

    def _starts(self, spark: SparkSession) -> tuple[DataFrame, int]:
        """Return a single-row DataFrame with the sorted array of block ``starts``, and the array's length.

        The first block of each series starts at the key whose sort columns are all null.
        """
        starts = []
        for series_no, bounds in enumerate(self.cuts, start=1):
            min_key = {
                name: value if name in self.series else None
                for name, value in bounds[0].items()
            }
            starts += [
                {"key": key, "base": series_no * _SERIES_STRIDE}
                for key, _ in groupby([min_key, *bounds])
            ]
        start_type = StructType().add("key", self.key_type).add("base", "long")
        df = create_local_dataframe(
            spark, [(starts,)], StructType().add("starts", ArrayType(start_type))
        )
        return df.select(F.sort_array("starts").alias("starts")), len(starts)


def block_summary_window() -> WindowSpec:
    """Return a window that partitions per-block summaries by series."""
    return Window.partitionBy(F.expr(f"{BLOCK_COLUMN} div {_SERIES_STRIDE}"))


def _task_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a few tasks per core to balance series of different lengths, within the bounds on rows per task."""
    max_tasks, min_tasks = (
        math.ceil(n_rows / rows_per_task) for rows_per_task in _TASK_ROWS_BOUNDS
    )
    return max(
        min(_BLOCKS_PER_SHARE * spark.sparkContext.defaultParallelism, max_tasks),
        min(min_tasks, 2 * _MAX_BLOCKS),
        2,
    )


def _get_max_series_rows(
    spark: SparkSession, n_rows: int, series_cols: tuple[str, ...]
) -> int:
    rows_per_core = n_rows // spark.sparkContext.defaultParallelism
    # Split a single-series table regardless of its size; otherwise only one core would be used.
    min_rows, max_rows = (
        _SERIES_ROWS_BOUNDS if series_cols else (1, _SERIES_ROWS_BOUNDS[1])
    )
    return int(
        spark.conf.get(MAX_SERIES_ROWS_SETTING, None)
        or min(max(rows_per_core, min_rows), max_rows)
    )


def _select_boundary_keys(keys: DataFrame, block_size: int) -> list[Key]:
    stride = min(_SAMPLES_PER_BLOCK, block_size)
    sample = keys.sample(stride / block_size, seed=0).toArrow()
    sample = sample.sort_by(
        [(name, "ascending") for name in sample.column_names], null_placement="at_start"
    )
    return sample[stride - 1 :: stride].to_pylist() if len(sample) >= stride else []
