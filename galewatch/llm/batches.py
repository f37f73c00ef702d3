"""Helpers for applying vectorized functions to a DataFrame in size-bounded Arrow slices."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galewatch.llm.arrays import find_runs
from galewatch.session import session_setting
from galewatch.storage.workspace import as_schema

Columns = Sequence[np.ndarray | pa.Array | list]

SLICE_BYTES = 2 * 2**20
# For operations that benefit from combining duplicates within a slice.
LARGE_SLICE_BYTES = 6 * 2**20
# Slightly under four slices, so that the last row of a batch rarely overflows into a fifth.
_BATCH_BYTES = 8 * 10**6


def limit_arrow_batch_bytes(
    spark: SparkSession, n_bytes: int = _BATCH_BYTES
) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batches sent to Python to about ``n_bytes``.

    By default a batch has up to 10,000 texts. The JVM holds two off-heap copies of it, and Python a third copy.
    """
    return session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", n_bytes)


def slice_bounds(
    values: pa.Array, n_bytes: int = SLICE_BYTES
) -> Iterable[tuple[int, int]]:
    """Return ``(start, length)`` for slices of about ``n_bytes`` of strings or lists. Values are never split."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        (values.value_lengths() if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )
    return zip(
        *find_runs(np.cumsum(sizes, dtype=np.int64) * (8 if is_list else 1) // n_bytes)
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates through malloc, and glibc only trims the top of its heap automatically.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    sized_by: str = "text",
    n_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. The columns it returns may have any number of rows."""
    schema = as_schema(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slice_bounds(batch[sized_by], n_bytes):
                yield to_record_batch(func(batch.slice(start, length)), arrow_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from process_batches(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    kept: Sequence[str] = ("doc_id",),
    n_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Pass through the ``kept`` columns and append the columns that ``func`` derives from each row's text."""
    input_df = docs.select(*dict.fromkeys([*kept, "text"]))
    output_schema = StructType([*input_df.select(*kept).schema, *as_schema(schema)])

    def append_columns(batch: pa.RecordBatch) -> Columns:
        return [*batch.select(kept).columns, *func(batch["text"])]

    return map_slices(input_df, append_columns, output_schema, n_bytes=n_bytes)
