"""Operators for series whose rows are numbered by consecutive ``step`` values.

A row's chunk is derived directly from its step, so a series of any length can be partitioned into
fixed-size chunks without scanning the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from galewatch.functions.numeric import floor_div
from galewatch.operators.lookups import join_lookup
from galewatch.storage.workspace import stage, task_count

CHUNK_COLUMN = "_chunk"
CHUNK_ROWS = 250_000

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
RunMeasure = tuple[Callable[[Column | str], Column], Column]


def split_into_chunks(df: DataFrame, lookback: int, chunk_size: int) -> DataFrame:
    """Add ``CHUNK_COLUMN`` and duplicate the ``lookback`` rows preceding each chunk into that chunk."""
    chunk_ids = F.expr(
        f"sequence(step div {chunk_size}, (step + {lookback}) div {chunk_size})"
    )
    return df.withColumn(CHUNK_COLUMN, F.explode(chunk_ids))


def look_back(
    df: DataFrame,
    series_cols: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    chunk_size: int = CHUNK_ROWS,
) -> DataFrame:
    """Add window columns whose frames reach at most ``lookback`` steps back."""
    window = Window.partitionBy(*series_cols, CHUNK_COLUMN).orderBy("step")
    windowed = split_into_chunks(df, lookback, chunk_size).withColumns(
        dict(build_columns(window))
    )
    return windowed.where(f"{CHUNK_COLUMN} = step div {chunk_size}").drop(CHUNK_COLUMN)


def find_runs(
    df: DataFrame,
    series_cols: Sequence[str],
    active: Column,
    measures: Mapping[str, RunMeasure] | None = None,
    closing: Mapping[str, Column] | None = None,
    chunk_size: int = CHUNK_ROWS,
) -> DataFrame:
    """Return one row per maximal run of steps ``[start_step, end_step)`` in which ``active`` is true.

    ``closed`` indicates whether an inactive row follows. ``measures`` are aggregated over the run, and
    ``closing`` values are taken from that following row.

    This is a gaps-and-islands query: a run and its closing row share the same count of preceding inactive
    rows. Runs are aggregated within chunks, and only partial runs at chunk boundaries (at most two per
    chunk) are merged per series, so no single task has to process a long series or a long run.
    """
    is_active, step = F.col("_active"), F.col("step")
    aggregations: dict[str, RunMeasure] = {
        "start_step": (F.min, step),
        "end_step": (F.max, step + is_active.cast("int")),
        "closed": (F.max, ~is_active),
        **{
            name: (agg_func, F.when(is_active, value))
            for name, (agg_func, value) in (measures or {}).items()
        },
        **{
            name: (F.max, F.when(~is_active, value))
            for name, value in (closing or {}).items()
        },
    }
    chunk_window = Window.partitionBy(*series_cols, CHUNK_COLUMN).orderBy("step")
    may_close_run = F.lag(is_active, default=True).over(chunk_window)
    partial_runs = (
        df.withColumns(
            {"_active": active, CHUNK_COLUMN: F.expr(f"step div {chunk_size}")}
        )
        .withColumns(
            {
                "_run": _count_before(~is_active, chunk_window),
                "_may_close": may_close_run,
            }
        )
        .where("_active OR _may_close")
        .groupBy(*series_cols, CHUNK_COLUMN, "_run")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregations.items()
            )
        )
    )
    # Partial runs that may span chunks are merged in a shared chunk, -1. The rest are complete and keep their chunk.
    is_complete = F.col("closed") & (F.col("start_step") % chunk_size != 0)
    merge_window = Window.partitionBy(*series_cols, CHUNK_COLUMN).orderBy("start_step")
    return (
        partial_runs.withColumn(
            CHUNK_COLUMN, F.when(is_complete, F.col(CHUNK_COLUMN)).otherwise(-1)
        )
        .withColumn("_run", _count_before(F.col("closed"), merge_window))
        .groupBy(*series_cols, CHUNK_COLUMN, "_run")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in aggregations.items()
            )
        )
        .where("end_step > start_step")
        .drop(CHUNK_COLUMN, "_run")
    )


def explode_run_steps(
    runs: DataFrame, series_cols: Sequence[str], chunk_size: int = CHUNK_ROWS
) -> DataFrame:
    """Explode runs into one row per ``step``. Long runs are first chunked and repartitioned across tasks."""
    chunk_starts = F.explode(
        F.expr(f"sequence(start_step, end_step - 1, {chunk_size})")
    )
    chunks = runs.select(
        *series_cols, "end_step", chunk_starts.alias("first")
    ).repartition(task_count(runs.sparkSession))
    steps = F.explode(
        F.expr(f"sequence(first, least(first + {chunk_size}, end_step) - 1)")
    )
    return chunks.select(*series_cols, steps.alias("step"))


def with_holdout_start(
    df: DataFrame, series_cols: Sequence[str], train_fraction: Fraction
) -> DataFrame:
    """Add ``holdout_start``: the step after the first ``train_fraction`` of a series' rows, rounded down."""
    holdout_start = F.min("step") + floor_div(
        F.count("*") * train_fraction.numerator, train_fraction.denominator
    )
    split_points = stage(
        df.groupBy(*series_cols).agg(holdout_start.alias("holdout_start"))
    )
    if not series_cols:
        return df.withColumn(
            "holdout_start", F.lit(split_points.first().holdout_start).cast("bigint")
        )
    return join_lookup(df, split_points, series_cols, ["step"])


def _count_before(condition: Column, window: WindowSpec) -> Column:
    return F.count_if(condition).over(window.rowsBetween(Window.unboundedPreceding, -1))
