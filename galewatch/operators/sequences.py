"""Sliding-window sequences over series whose rows are numbered by ``step``.

Overlapping sequences duplicate every row many times, so they are built only after the last shuffle.
Rows are shuffled in chunks, each including the lookback rows that its first sequence needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galewatch.columns import TURBINE_PARTITION_COLUMNS
from galewatch.operators.steps import CHUNK_COLUMN, split_into_chunks
from galewatch.storage.workspace import as_schema, get_max_scan_bytes, task_count

# Eight hours of readings at the usual sampling interval.
SEQUENCE_LENGTH = 48

_CHUNK_ROWS = 512
# About a million readings, whose sequences take a task a few minutes to process.
_STORED_BYTES_PER_TASK = 32 * 2**20


@dataclass(frozen=True)
class SequenceSpec:
    """Configuration for building sliding-window sequences.

    A sequence takes its key and label from the row immediately after it, which it does not contain.
    With ``includes_own_row`` it is keyed by its last row instead.
    """

    length: int = SEQUENCE_LENGTH
    series: Sequence[str] = TURBINE_PARTITION_COLUMNS
    includes_own_row: bool = False

    @property
    def history(self) -> int:
        """Number of preceding rows required for a complete sequence."""
        return self.length - self.includes_own_row


def with_sequences(
    df: DataFrame, columns: Sequence[str], spec: SequenceSpec = SequenceSpec()
) -> DataFrame:
    """Add an ``x_sequence`` array for each given column ``x``, keeping only rows with a complete sequence."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("step", F.struct(*df.columns).alias("row")))
    )["row"]
    chunks = _group_by_chunk(df, spec).agg(sorted_rows.alias("_rows"))
    target_rows = F.posexplode(F.slice("_rows", spec.history + 1, _CHUNK_ROWS)).alias(
        "_start", "_row"
    )
    exploded = chunks.select(
        "_rows", *(F.col("_rows")[name].alias(f"_{name}") for name in columns)
    ).select("*", target_rows)
    sequence_cols = (
        F.slice(f"_{name}", F.col("_start") + 1, spec.length).alias(f"{name}_sequence")
        for name in columns
    )
    return exploded.select("_row.*", *sequence_cols)


def map_sequences(
    df: DataFrame,
    input_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    func: Callable[[np.ndarray], Sequence[np.ndarray]],
    result_schema: str,
    spec: SequenceSpec = SequenceSpec(),
) -> DataFrame:
    """Apply ``func`` to all complete sequences, returning ``passthrough_cols`` followed by the result columns.

    ``func`` receives a chunk's sequences of ``input_cols`` with shape ``(time, input, sequence)``. It returns
    one array per column of ``result_schema``, with shape ``(sequence,)`` or ``(element, sequence)``.
    """
    lookback, length = spec.history, spec.length
    schema = StructType(
        [*df.select(*passthrough_cols).schema, *as_schema(result_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_chunk(chunk: pa.Table) -> pa.Table:
        if len(chunk) <= lookback:
            return arrow_schema.empty_table()
        chunk = chunk.sort_by("step")
        values = np.stack(
            [chunk[name].to_numpy() for name in input_cols], dtype=np.float64
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            values, len(chunk) - lookback, axis=1
        )
        results = func(windows[:, :length].transpose(1, 0, 2))
        return pa.table(
            [
                *chunk.select(passthrough_cols).slice(lookback).columns,
                *map(_to_arrow, results),
            ],
            schema=arrow_schema,
        )

    required_cols = dict.fromkeys(
        [*spec.series, "step", *passthrough_cols, *input_cols]
    )
    return _group_by_chunk(df.select(*required_cols), spec).applyInArrow(
        process_chunk, schema
    )


def _group_by_chunk(df: DataFrame, spec: SequenceSpec) -> GroupedData:
    keys = [*spec.series, CHUNK_COLUMN]
    chunked = split_into_chunks(df, spec.history, _CHUNK_ROWS)
    n_partitions = max(
        task_count(df.sparkSession), get_max_scan_bytes(df) // _STORED_BYTES_PER_TASK
    )
    return chunked.repartition(n_partitions, *keys).groupBy(*keys)


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, len(values), dtype=np.int32), values.T.ravel()
    )
