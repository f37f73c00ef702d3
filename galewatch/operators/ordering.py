"""Window operations on series of any length, without sending a long series to a single task.

A window partitioned by series works well as long as every series is short. Long series are split
into blocks instead. Windows then run per block, and results stay exact across block boundaries:
lookback frames use overlap rows replicated from the preceding blocks, and running aggregates add
the totals of those blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from galewatch.operators.blocks import (
    BLOCK_COLUMN,
    BlockPartitioner,
    block_summary_window,
)
from galewatch.storage.workspace import stage

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
_ALL_ROWS_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped into series and sorted by ``order``, ascending with nulls first.

    Rows of a series that tie on ``order`` must be exact duplicates.
    """

    _rows: DataFrame
    order: tuple[str, ...]
    blocks: BlockPartitioner
    _is_gathered: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        series: Sequence[str],
        order_cols: Sequence[str],
        sizing_df: DataFrame | None = None,
    ) -> OrderedRows:
        """Measure the size of each series and split the long ones into blocks.

        This may scan the key columns. If ``df`` is expensive to compute, pass as ``sizing_df`` a cheaper
        DataFrame that contains at least the same keys.
        """
        partitioner = BlockPartitioner.plan(
            (df if sizing_df is None else sizing_df).select(*series, *order_cols),
            tuple(series),
        )
        return cls(partitioner.assign(df), tuple(order_cols), partitioner)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(BLOCK_COLUMN)

    def where(self, condition: Column) -> OrderedRows:
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> OrderedRows:
        return replace(self, _rows=self._rows.withColumns(dict(columns)))

    def joined_to(self, lookup: DataFrame, join_key: str) -> OrderedRows:
        """Left-join a small ``lookup`` with at most one row per ``join_key``, broadcasting it to avoid a shuffle."""
        return replace(
            self, _rows=self._rows.join(F.broadcast(lookup), join_key, "left")
        )

    def distinct(self) -> OrderedRows:
        """Deduplicate rows, reusing the shuffle that the windows already require."""
        return self._continued(
            self._first_copies(self._gathered(self._without_hot_copies()))
        )

    def look_back(self, n_rows: int, window_columns: WindowColumns) -> OrderedRows:
        """Deduplicate rows, then add window columns whose frames cover at most ``n_rows`` preceding rows."""
        df = self._without_hot_copies()
        if self.blocks.cuts_most_rows:
            # The overlap rows reuse the main shuffle, and a union of co-partitioned inputs needs no further shuffle.
            df = self._dealt(df)
            df = df.unionByName(
                self._dealt(self._borrowed(df, n_rows)), allowMissingColumns=True
            )
        elif self.blocks.cuts:
            df = self._dealt(
                df.unionByName(
                    stage(self._borrowed(df, n_rows)), allowMissingColumns=True
                )
            )
        else:
            df = self._gathered(df)
        windowed = self._first_copies(df).withColumns(
            dict(window_columns(self._window()))
        )
        return self._continued(
            windowed.where(F.isnull("_borrowed")).drop("_borrowed")
            if self.blocks.cuts
            else windowed
        )

    def accumulate(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
    ) -> OrderedRows:
        """Add integer ``sums`` and ``maxima`` over all preceding rows, and ``totals`` over the whole series."""
        specs = (
            (sums, F.sum, _PRECEDING_ROWS_FRAME),
            (maxima, F.max, _PRECEDING_ROWS_FRAME),
            (totals, F.sum, _ALL_ROWS_FRAME),
        )
        aggregates = [
            _WindowAggregate(name, value, *spec)
            for columns, *spec in specs
            for name, value in (columns or {}).items()
        ]
        partitioned = self._gathered(self._rows)
        window = self._window()
        df = partitioned.withColumns(
            {agg.name: agg.over(window, agg.value) for agg in aggregates}
        )
        if self.blocks.cuts:
            # Safe to broadcast: there is one row per block, and the number of blocks is capped.
            df = df.join(
                F.broadcast(self._from_other_blocks(aggregates)), BLOCK_COLUMN, "left"
            )
            df = df.withColumns(
                {
                    agg.name: agg.joined(F.col("_carried")[agg.name])
                    for agg in aggregates
                }
            )
        return self._continued(df.drop("_carried"))

    def numbered(self, name: str) -> OrderedRows:
        """Add each row's zero-based position in its series."""
        return self.accumulate(sums={name: F.lit(1)})

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.blocks.partition_keys()).orderBy(*self.order)

    def _gathered(self, df: DataFrame) -> DataFrame:
        return df if self._is_gathered else self._dealt(df)

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.blocks.n_tasks, *self.blocks.partition_keys())

    def _continued(self, partitioned: DataFrame) -> OrderedRows:
        return replace(self, _rows=partitioned, _is_gathered=True)

    def _without_hot_copies(self) -> DataFrame:
        """Deduplicate map-side in a separate pass if the duplicates of one row would overload a task."""
        if not self.blocks.has_hot_key:
            return self._rows
        return stage(
            self._rows.dropDuplicates([*self.blocks.series, BLOCK_COLUMN, *self.order])
        )

    def _first_copies(self, partitioned: DataFrame) -> DataFrame:
        window = self._window()
        is_first = F.row_number().over(window) == F.rank().over(window)
        return partitioned.withColumn("_first", is_first).where("_first").drop("_first")

    def _borrowed(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Return overlap rows: each block's last rows, replicated to every later block starting within ``n_rows`` of them."""
        desc_window = Window.partitionBy(*self.blocks.partition_keys()).orderBy(
            *(F.desc(name) for name in self.order)
        )
        tail_rows = (
            self.blocks.narrow_to_cut_series(df)
            .withColumn("_from_end", F.dense_rank().over(desc_window))
            .where(F.col("_from_end") <= n_rows)
            # Referencing the rank prevents predicate pushdown below the shuffle, which would break exchange reuse.
            .where(F.least("_from_end", BLOCK_COLUMN) > 0)
            .dropDuplicates([BLOCK_COLUMN, "_from_end"])
        )
        lead_block = F.lead(BLOCK_COLUMN, n_rows).over(
            block_summary_window().orderBy(BLOCK_COLUMN, F.desc("_from_end"))
        )
        with_last_block = tail_rows.withColumn(
            "_reach",
            F.coalesce(lead_block, F.max(BLOCK_COLUMN).over(block_summary_window())),
        )
        return (
            with_last_block.where(F.col("_reach") > F.col(BLOCK_COLUMN))
            .withColumn(
                BLOCK_COLUMN, F.explode(F.sequence(F.col(BLOCK_COLUMN) + 1, "_reach"))
            )
            .withColumn("_borrowed", F.lit(True))
            .drop("_from_end", "_reach")
        )

    def _from_other_blocks(self, aggregates: Sequence[_WindowAggregate]) -> DataFrame:
        """Compute each aggregate's cross-block carry-over, as ``_carried``, for every block of a split series."""
        by_block = self.blocks.narrow_to_cut_series(self._rows).groupBy(BLOCK_COLUMN)
        summaries = by_block.agg(
            *(agg.aggregate(agg.value).alias(agg.name) for agg in aggregates)
        )
        block_window = block_summary_window().orderBy(BLOCK_COLUMN)
        carry_over = F.struct(
            *(agg.over(block_window, agg.name).alias(agg.name) for agg in aggregates)
        )
        return summaries.select(
            BLOCK_COLUMN, F.when(F.col(BLOCK_COLUMN) > 0, carry_over).alias("_carried")
        )


@dataclass(frozen=True)
class _WindowAggregate:
    """A window aggregate computed in two phases: within each block, then across blocks."""

    name: str
    value: Column
    aggregate: Callable[[Column | str], Column]
    frame: tuple[int, int]

    def over(self, window: WindowSpec, value: Column | str) -> Column:
        result = self.aggregate(value).over(window.rowsBetween(*self.frame))
        return F.coalesce(result, F.lit(0)) if self.aggregate is F.sum else result

    def joined(self, carry_over: Column) -> Column:
        block_value = F.col(self.name)
        if self.frame == _ALL_ROWS_FRAME:
            return F.coalesce(carry_over, block_value)
        return (
            block_value + F.coalesce(carry_over, F.lit(0))
            if self.aggregate is F.sum
            else F.greatest(block_value, carry_over)
        )
