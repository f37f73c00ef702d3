"""Shuffle one record per word of a corpus as compressed arrays instead of rows.

As Spark rows, these records would be several times the size of the corpus. Instead, a task emits one row per
shard, with its records for that shard packed into the ``parcel`` column. Shards are sized to fit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from galewatch.llm.arrays import mix64, find_runs, group_indices_by_label
from galewatch.llm.batches import Columns, to_record_batch
from galewatch.storage.workspace import as_schema

Records = list[np.ndarray]

PACKED_BLOCK_SCHEMA = "shard int, parcel binary"

# Session config keys: the target number of records per shard, and the maximum number of shards a task writes to.
SHARD_RECORDS_KEY = "spark.galewatch.llm.shardRecords"
FAN_OUT_KEY = "spark.galewatch.llm.fanOut"
_DEFAULT_SHARD_RECORDS = 1_000_000
_DEFAULT_FAN_OUT = 4096
_MAX_TASKS = 100_000


def get_records_per_shard(spark: SparkSession) -> int:
    return int(spark.conf.get(SHARD_RECORDS_KEY, str(_DEFAULT_SHARD_RECORDS)))


@dataclass(frozen=True)
class Sharding:
    """Hash-partitions records. When ``n_shards`` exceeds ``fan_out``, a multi-stage shuffle avoids tiny blocks."""

    n_shards: int
    fan_out: int

    @classmethod
    def for_records(cls, spark: SparkSession, n_records: int) -> Sharding:
        n_shards = max(
            math.ceil(n_records / get_records_per_shard(spark)),
            spark.sparkContext.defaultParallelism,
        )
        return cls(n_shards, int(spark.conf.get(FAN_OUT_KEY, str(_DEFAULT_FAN_OUT))))

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return ((mix64(keys) >> 32) * np.uint64(self.n_shards) >> 32).astype(
            np.min_scalar_type(self.n_shards)
        )

    def scatter(self, shards: np.ndarray, records: Sequence[np.ndarray]) -> Columns:
        """Return ``PACKED_BLOCK_SCHEMA`` columns that route each record to its shard. Must run inside a task."""
        return self._send(shards, records, self._spans()[0])

    def relayed(
        self, blocks_df: DataFrame, combine: Callable[[Records], Records] | None = None
    ) -> DataFrame:
        """Route the blocks from ``scatter`` through every shuffle stage except the last.

        ``combine`` optionally merges records at each stage. Its input and output have the shard ID as first column.
        """
        for span in self._spans()[1:]:

            def forward_records(_: int, records: Records, span: int = span) -> Columns:
                shards, *records = combine(records) if combine else records
                return self._send(shards, records, span)

            blocks_df = _apply(
                self.by_shard(blocks_df), forward_records, PACKED_BLOCK_SCHEMA
            )
        return blocks_df

    def reduce(
        self,
        blocks_df: DataFrame,
        reducer: Callable[[int, Records], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``reducer`` to the ID and records of each shard that receives a block from ``relayed``."""
        return _apply(self.by_shard(blocks_df), reducer, schema)

    def by_shard(self, df: DataFrame) -> GroupedData:
        """Group rows by ``shard``, distributing the shards evenly across tasks."""
        return df.repartitionById(min(self.n_shards, _MAX_TASKS), "shard").groupBy(
            "shard"
        )

    def _spans(self) -> list[int]:
        """Return the size of the shard range that a record is routed to at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.n_shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _send(
        self, shards: np.ndarray, records: Sequence[np.ndarray], span: int
    ) -> Columns:
        target_shards = shards
        if span > 1:
            records = [shards.astype(np.int64), *records]
            range_starts = records[0] // span * span
            target_shards = range_starts + TaskContext.get().partitionId() % np.minimum(
                span, self.n_shards - range_starts
            )
        indices_by_shard = group_indices_by_label(target_shards)
        return [
            list(indices_by_shard),
            [
                pack([column[indices] for column in records])
                for indices in indices_by_shard.values()
            ],
        ]


def pack(records: Sequence[np.ndarray]) -> bytes:
    """Pack 64-bit integer columns using run-length encoding, compressing each byte plane separately."""
    header, planes = [len(records)], []
    for column in records:
        starts, lengths = find_runs(column)
        for part in (
            (column[starts], lengths)
            if 2 * len(starts) <= len(column)
            else (column, lengths[:0])
        ):
            part = np.ascontiguousarray(part).view(np.uint64)
            width = (int(part.max(initial=0)).bit_length() + 7) // 8
            part_planes = [
                _compress_plane(plane.tobytes())
                for plane in part.view(np.uint8).reshape(-1, 8).T[:width]
            ]
            header += [len(part), width, *map(len, part_planes)]
            planes += part_planes
    return b"".join([np.array([len(header), *header], np.uint32).tobytes(), *planes])


def unpack(blocks: pa.Array | pa.ChunkedArray) -> Records:
    """Decode one or more packed blocks into columns of signed integers."""
    return [
        np.concatenate(parts)
        for parts in zip(*(_unpack_block(block.as_py()) for block in blocks))
    ]


def _compress_plane(plane: bytes) -> bytes:
    return min(plane, pa.compress(plane, "zstd", asbytes=True), key=len)


def _unpack_block(block: bytes) -> Records:
    n_header_values = int(np.frombuffer(block, np.uint32, 1)[0])
    header = iter(np.frombuffer(block, np.uint32, n_header_values, 4).tolist())
    offset = 4 * (n_header_values + 1)
    parts = []
    for _ in range(2 * next(header)):
        length, width = next(header), next(header)
        part = np.zeros((length, 8), np.uint8)
        for byte in range(width):
            plane = block[offset : (offset := offset + next(header))]
            part[:, byte] = np.frombuffer(
                plane if len(plane) == length else pa.decompress(plane, length, "zstd"),
                "u1",
            )
        parts.append(part.view(np.int64).ravel())
    return [
        np.repeat(values, lengths) if len(lengths) else values
        for values, lengths in zip(parts[::2], parts[1::2])
    ]


def _apply(
    grouped_blocks: GroupedData, reducer: Callable[[int, Records], Columns], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(as_schema(schema))

    def reduce_shard(key, blocks):
        return pa.table(
            to_record_batch(
                reducer(key[0].as_py(), unpack(blocks["parcel"])), arrow_schema
            )
        )

    return grouped_blocks.applyInArrow(reduce_shard, schema)
